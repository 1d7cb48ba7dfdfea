"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))


def jaccard_similarity(a: str | None, b: str | None) -> float:
    left, right = (
        {name[i : i + 3] for i in range(len(name or "") - 2)} for name in (a, b)
    )
    return len(left & right) / len(left | right) if left and right else 0.0


def build_adjacency(edges: Iterable[tuple]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def bfs_levels(start: Hashable, adjacency: dict[Hashable, set]) -> list[set]:
    """Return the reachable nodes grouped by distance from `start`, beginning at distance 0."""
    levels, visited = [{start}], {start}
    while (
        frontier := {neighbour for node in levels[-1] for neighbour in adjacency[node]}
        - visited
    ):
        levels.append(frontier)
        visited |= frontier
    return levels


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict[Hashable, frozenset]:
    adjacency = build_adjacency(edges)
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            members = frozenset().union(*bfs_levels(node, adjacency))
            component_by_node.update(dict.fromkeys(members, members))
    return component_by_node


def greedy_match(
    candidates: Iterable[tuple[str, str, float]],
) -> list[tuple[str, str, float]]:
    matches = []
    matched_left = set()
    matched_right = set()
    for left, right, score in sorted(
        candidates, key=lambda pair: (-pair[2], pair[0], pair[1])
    ):
        if left not in matched_left and right not in matched_right:
            matches.append((left, right, score))
            matched_left.add(left)
            matched_right.add(right)
    return matches


def dbscan(
    points: dict[str, tuple[float, float]], radius_m: int = 150, min_points: int = 8
) -> list[tuple]:
    neighbours = {
        a: {b for b in points if haversine_metres(points[a], points[b]) <= radius_m}
        for a in points
    }
    cores = {a for a in points if len(neighbours[a]) >= min_points}
    labels = {
        a: min(cluster)
        for a, cluster in components(
            cores, ((a, b) for a in cores for b in neighbours[a] & cores)
        ).items()
    }
    roles = {
        a: "core" if a in cores else "border" if neighbours[a] & cores else "noise"
        for a in points
    }
    return [
        (a, roles[a], min(map(labels.get, neighbours[a] & cores), default=None))
        for a in points
    ]

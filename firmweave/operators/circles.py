"""Bulk radius counts and nearest-neighbour searches using k-d trees.

Spark partitions centres and targets into tiles by grid cell and joins the tiles. Each task builds a
k-d tree per target tile. A node whose bounding box is fully within the radius contributes its total
weight, and only nodes crossing the boundary are expanded, so a query over n targets costs about O(sqrt(n)).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmweave.concurrency import run_concurrently
from firmweave.operators.joins import anti_join, lookup
from firmweave.operators.merge import union_tagged
from firmweave.operators.ranking import add_row_numbers
from firmweave.operators.spatial import (
    ARC_CORRECTION,
    AXES,
    POSITION,
    in_space,
    longest_chord,
    search_grid,
    with_cells_within,
    with_own_cell,
)
from firmweave.sources.scratch import materialize

# A cell with more centres or targets than this is split into several tiles, from south to north.
CENTRES_PER_TILE = 2_048
TARGETS_PER_TILE = 32_768
_CENTRES_PER_BATCH = 512
_RESULT_SCHEMA = "latitude double, longitude double, weight bigint, at_centre bigint, distance_m bigint, id string"
_NO_MATCH = np.iinfo(np.int64).max


def count_within_radius(
    centres: DataFrame,
    targets: DataFrame,
    radius_m: int,
    same: Sequence[str] = (),
    skip_centre: bool = False,
) -> DataFrame:
    """Aggregate the targets (`id`, `weight`) within the radius of each distinct centre, matching on the `same` columns.

    Returns one row per centre and tile with matching targets: their total `weight`, the weight located
    exactly `at_centre`, and the `nearest` target by rounded distance, then id. With `skip_centre`,
    targets exactly at the centre are excluded from `nearest`.
    """
    grid = search_grid(radius_m)
    cell_keys = [*same, "cell"]
    centre_cells = with_cells_within(centres, grid, radius_m)
    target_cells = with_own_cell(targets, grid)
    tile_sizes = {"centre": CENTRES_PER_TILE, "target": TARGETS_PER_TILE}
    tile_counts = (
        F.expr(f"ceil(count_if(side = '{side}') / {size}) AS {side}_tiles")
        for side, size in tile_sizes.items()
    )
    tagged_cells = union_tagged(
        {
            "centre": centre_cells.select(*cell_keys),
            "target": target_cells.select(*cell_keys),
        },
        "side",
    )
    hot_cells = materialize(
        tagged_cells.groupBy(*cell_keys)
        .agg(*tile_counts)
        .filter("centre_tiles * target_tiles > 1")
    )
    has_hot_cells = not hot_cells.isEmpty()
    join_keys = [*cell_keys, "centre_tile", "target_tile"]

    def build_tiles(
        points: DataFrame, side: str, other_side: str, *extra_columns: str
    ) -> DataFrame:
        points_agg = F.collect_list(F.struct(*POSITION, *AXES, *extra_columns)).alias(
            f"{side}s"
        )
        sparse_points = (
            anti_join(points, hot_cells, cell_keys) if has_hot_cells else points
        )
        unsplit_tiles = in_space(sparse_points).groupBy(*cell_keys).agg(points_agg)
        unsplit_tiles = unsplit_tiles.selectExpr(
            "*", "0L AS centre_tile", "0L AS target_tile"
        )
        if not has_hot_cells:
            return unsplit_tiles
        numbered = add_row_numbers(
            lookup(points, hot_cells, cell_keys, "inner"), cell_keys, POSITION, "number"
        )
        tile_index = F.expr(f"(number - 1) DIV {tile_sizes[side]} AS {side}_tile")
        split_tiles = (
            in_space(numbered)
            .groupBy(*cell_keys, f"{other_side}_tiles", tile_index)
            .agg(points_agg)
        )
        replicated_tiles = split_tiles.selectExpr(
            "*", f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile"
        )
        return unsplit_tiles.unionByName(replicated_tiles.drop(f"{other_side}_tiles"))

    centre_tiles, target_tiles = run_concurrently(
        centres.sparkSession,
        lambda: build_tiles(centre_cells, "centre", "target"),
        lambda: build_tiles(target_cells, "target", "centre", "id", "weight"),
    )
    tile_pairs = centre_tiles.join(target_tiles.hint("merge"), join_keys).select(
        *same, "centres", "targets"
    )
    schema = StructType(
        [*tile_pairs.select(*same).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    result = tile_pairs.mapInArrow(
        partial(_search_tiles, longest_chord(radius_m) ** 2, skip_centre), schema
    )
    return result.withColumn(
        "nearest", F.when(F.isnotnull("id"), F.struct("distance_m", "id"))
    ).drop("distance_m", "id")


class _KDTreeLevel(NamedTuple):
    """The k-d tree nodes at one depth. A node with several targets has children `child` and `child + 1` in the next level."""

    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray
    lowest_rank: np.ndarray
    child: np.ndarray
    is_split: np.ndarray

    def chords_squared(
        self, points: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum squared chord distance from each point to its node's bounding box."""
        below = self.low[:, nodes] - points
        above = points - self.high[:, nodes]
        return (np.maximum(below, above).clip(0) ** 2).sum(axis=0), (
            np.minimum(below, above) ** 2
        ).sum(axis=0)

    def opened(
        self, centres: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        has_children = self.is_split[nodes]
        return (
            np.repeat(centres[has_children], 2),
            (self.child[nodes[has_children], None] + [0, 1]).ravel(),
        )


def _build_kd_trees(
    points: np.ndarray, weights: np.ndarray, ranks: np.ndarray, sizes: np.ndarray
) -> list[_KDTreeLevel]:
    """Build one k-d tree per consecutive run of `sizes` points, level by level, splitting nodes on their widest axis."""
    levels, indices = [], np.arange(len(weights))
    while len(sizes):
        offsets = np.cumsum(sizes) - sizes
        coords = points[:, indices]
        is_split = sizes > 1
        low = np.minimum.reduceat(coords, offsets, axis=1)
        high = np.maximum.reduceat(coords, offsets, axis=1)
        node_stats = np.add.reduceat(weights[indices], offsets), np.minimum.reduceat(
            ranks[indices], offsets
        )
        levels.append(
            _KDTreeLevel(
                low, high, *node_stats, 2 * (np.cumsum(is_split) - 1), is_split
            )
        )

        node_ids = np.repeat(np.arange(len(sizes)), sizes)
        split_coords = coords[
            (high - low).argmax(axis=0)[node_ids], np.arange(len(node_ids))
        ]
        indices = indices[np.lexsort((split_coords, node_ids))][is_split[node_ids]]
        sizes = ((sizes[is_split, None] + [0, 1]) // 2).ravel()
    return levels


def _sum_weights_within_radius(
    levels: list[_KDTreeLevel], points: np.ndarray, roots: np.ndarray, limit: float
) -> np.ndarray:
    total = np.zeros(len(roots), np.int64)
    centres = np.arange(len(roots))
    nodes = roots
    for level in levels:
        min_dist_sq, max_dist_sq = level.chords_squared(points[:, centres], nodes)
        np.add.at(
            total,
            centres[max_dist_sq < limit],
            level.weight[nodes[max_dist_sq < limit]],
        )
        on_boundary = (min_dist_sq < limit) & (max_dist_sq >= limit)
        centres, nodes = level.opened(centres[on_boundary], nodes[on_boundary])
    return total


def _find_nearest(
    levels: list[_KDTreeLevel],
    targets_by_rank: np.ndarray,
    points: np.ndarray,
    roots: np.ndarray,
    limit: float,
    skip_centre: bool,
) -> np.ndarray:
    """Return each centre's nearest target packed into an int64: rounded distance in the high 32 bits, rank in the low."""

    def pack_sort_key(chord_squared: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        arc = np.sqrt(chord_squared) * (1 + chord_squared * ARC_CORRECTION)
        return np.where(
            chord_squared < limit, (arc + 0.5).astype(np.int64) << 32 | ranks, _NO_MATCH
        )

    best = np.full(len(roots), _NO_MATCH)
    centres = np.arange(len(roots))
    nodes = roots
    for level in levels:
        coords, ranks = points[:, centres], level.lowest_rank[nodes]
        dist_sq = ((targets_by_rank[:, ranks] - coords) ** 2).sum(axis=0)
        np.minimum.at(
            best,
            centres,
            np.where(
                skip_centre & (dist_sq == 0), _NO_MATCH, pack_sort_key(dist_sq, ranks)
            ),
        )
        can_improve = (
            pack_sort_key(level.chords_squared(coords, nodes)[0], ranks) < best[centres]
        )
        centres, nodes = level.opened(centres[can_improve], nodes[can_improve])
    return best


def _search_tiles(
    limit: float, skip_centre: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centres, targets = batch["centres"].flatten(), batch["targets"].flatten()
        centre_coords, target_coords = (
            np.stack([side.field(axis) for axis in AXES]) for side in (centres, targets)
        )
        id_order = pc.sort_indices(targets.field("id")).to_numpy()
        sizes = batch["targets"].value_lengths().to_numpy()
        levels = _build_kd_trees(
            target_coords, targets.field("weight").to_numpy(), id_order.argsort(), sizes
        )
        targets_by_rank = target_coords[:, id_order]

        roots = np.repeat(np.arange(len(batch)), batch["centres"].value_lengths())
        weight, at_centre, best = np.empty((3, len(roots)), np.int64)
        for start in range(0, len(roots), _CENTRES_PER_BATCH):
            chunk = slice(start, start + _CENTRES_PER_BATCH)
            weight[chunk] = _sum_weights_within_radius(
                levels, centre_coords[:, chunk], roots[chunk], limit
            )
            at_centre[chunk] = _sum_weights_within_radius(
                levels, centre_coords[:, chunk], roots[chunk], np.finfo(float).tiny
            )
            best[chunk] = _find_nearest(
                levels,
                targets_by_rank,
                centre_coords[:, chunk],
                roots[chunk],
                limit,
                skip_centre,
            )

        nearest_ids = (
            targets.field("id")
            .take(id_order)
            .take(pa.array(best & 0xFFFFFFFF, mask=best == _NO_MATCH))
        )
        columns = {name: batch[name].take(roots) for name in batch.column_names[:-2]}
        columns |= {name: centres.field(name) for name in POSITION}
        columns |= {
            "weight": weight,
            "at_centre": at_centre,
            "distance_m": best >> 32,
            "id": nearest_ids,
        }
        yield pa.record_batch(columns).filter(weight > 0)

"""Connected components and shortest paths, without collecting any node's adjacency list in a single task."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.joins import anti_join, semi_join, lookup
from firmweave.operators.merge import filter_linked, union_all
from firmweave.operators.sieve import join_with_bloom_bypass, bloom_semi_join
from firmweave.sources.scratch import materialize, release, supersede

# Maximum number of graph rows assigned to a single task.
ROWS_PER_TASK = 500_000
# Most searches finish within this many BFS steps. Needing more indicates long chains.
_STEPS_BEFORE_SPLITTING = 6


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    key: str,
    out: str = "component",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Label each row of `nodes` with its connected component.

    `edges` has two columns of node keys and is treated as undirected. The label is an arbitrary node of the component.

    Each iteration contracts the graph by merging nodes with their neighbours. The graph shrinks by a
    constant factor, so the number of iterations is logarithmic even for long chains, and their total
    cost is little more than that of the first. Once at most `rows_per_task` edges remain, a single
    task finishes in memory. Leaves are pruned before the first iteration and inherit the label of
    their only neighbour.
    """
    graph = materialize(_normalize_edges(edges.toDF("a", "b")))
    leaves, contractions = None, []
    while graph.count() > rows_per_task:
        if leaves is None:
            leaves, graph = _prune_leaves(graph)
            continue
        mapping = materialize(_merge_neighbours(graph, seed=len(contractions)))
        contractions.append(mapping)
        graph = supersede(
            graph,
            _normalize_edges(_relabel(_relabel(graph, "a", mapping), "b", mapping)),
        )

    labels = supersede(
        graph,
        graph.coalesce(1).mapInArrow(
            _label_in_memory, graph.toDF("node", "label").schema
        ),
    )
    # Compose the smallest mappings first so that the largest is joined only once.
    for mapping in reversed(contractions):
        labels = _relabel(mapping, "label", labels)
    changed_labels = labels.where("node != label")
    if leaves is not None:
        non_leaf_labels = materialize(changed_labels)
        changed_labels = supersede(
            non_leaf_labels,
            non_leaf_labels.unionByName(
                _relabel_sparse(leaves, "label", non_leaf_labels)
            ),
        )
    return _relabel_sparse(nodes.withColumn(out, F.col(key)), out, changed_labels)


def compute_component_labels(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, given edges from `a` to `b`. Indices start at 0."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        labels_differ = labels[a] != labels[b]
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
    return labels


def partition_graph(
    rows: DataFrame, edges: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Assign each `node` in column `key` to a connected partition (`part`) of at most `max_rows` rows.

    A component within the limit becomes one partition. Larger components are contracted while the merged
    nodes stay within it. Nodes that exceed the limit on their own are omitted.
    """
    row_counts = rows.groupBy(F.col(key).alias("node")).count()
    nodes = materialize(connected_components(row_counts, edges, "node", out="part"))

    def find_oversized(assignments: DataFrame, part: str) -> DataFrame:
        return (
            assignments.groupBy(part)
            .agg(F.sum("count").alias("total"))
            .where(F.col("total") > max_rows)
        )

    oversized = materialize(find_oversized(nodes, "part"))
    if oversized.isEmpty():
        return nodes.drop("count")
    partitions = [
        anti_join(nodes, oversized, "part").withColumn(
            "part", F.expr("'whole ' || part")
        )
    ]
    eligible = semi_join(nodes, oversized, "part").where(F.col("count") <= max_rows)
    active = materialize(eligible.withColumn("part", F.col("node")))
    graph = materialize(_normalize_edges(edges.toDF("a", "b")))
    for seed in count():
        graph = supersede(
            graph,
            semi_join(semi_join(graph, active, {"a": "part"}), active, {"b": "part"}),
        )
        if graph.isEmpty():
            partitions.append(active.withColumn("part", F.expr(f"'{seed} ' || part")))
            return materialize(union_all(partitions).select("node", "part"))
        mapping = materialize(_merge_neighbours(graph, seed))
        proposed = supersede(
            active, _relabel(active.withColumn("next", F.col("part")), "next", mapping)
        )
        rejected = materialize(find_oversized(proposed, "next"))
        # A merged node may reuse the id of a partition finalized here, so prefix these ids to avoid collisions.
        finalized = semi_join(proposed, rejected, "next").withColumn(
            "part", F.expr(f"'{seed} ' || part")
        )
        partitions.append(materialize(finalized))
        active = supersede(
            proposed,
            anti_join(proposed, rejected, "next").selectExpr(
                "node", "count", "next part"
            ),
        )
        graph = supersede(
            graph,
            _normalize_edges(_relabel(_relabel(graph, "a", mapping), "b", mapping)),
        )
        release(mapping)


def find_nearest_sources(
    endpoints: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the minimum `hops` to each reachable non-source `node`, and the lowest `source` at that distance.

    `endpoints` has one row per `node` and `link` it belongs to, with `is_left` giving its side of the
    link. A link connects all its left nodes to all its right nodes. `source` holds the node's name
    for source nodes and is null otherwise.

    Runs a multi-source breadth-first search. Each step propagates one source name across each link and
    continues with the unvisited nodes. Long chains would need one step per node, so after a few steps
    the graph is split into task-sized partitions, and each iteration traverses a whole partition.
    """
    frontiers = []
    for hops in range(1, _STEPS_BEFORE_SPLITTING + 1):
        outgoing = filter_linked(endpoints, "source").groupBy(
            "link", F.expr("NOT is_left AS is_left")
        )
        unvisited = endpoints.where("source IS NULL").select("node", "link", "is_left")
        messages = lookup(
            unvisited,
            outgoing.agg(F.min("source").alias("source")),
            ["link", "is_left"],
            "inner",
        )
        updated = lookup(
            unvisited,
            messages.groupBy("node").agg(F.min("source").alias("source")),
            "node",
        )
        endpoints = supersede(endpoints, updated) if frontiers else materialize(updated)
        frontiers.append(
            materialize(
                filter_linked(endpoints, "source").selectExpr(
                    "node", "source", f"{hops}L AS hops"
                )
            )
        )
        if frontiers[-1].isEmpty():
            return union_all(frontiers).distinct()
    return union_all(
        [
            *frontiers,
            _search_partitioned_graph(
                endpoints.drop("source"), frontiers[-1], rows_per_task
            ),
        ]
    ).distinct()


def _search_partitioned_graph(
    endpoints: DataFrame, frontier: DataFrame, rows_per_task: int
) -> DataFrame:
    """Relax node labels until convergence. Links too large for any partition are traversed between iterations."""
    min_links = endpoints.groupBy("node").agg(F.min("link").alias("lowest"))
    adjacent_links = lookup(endpoints, min_links, "node").select("link", "lowest")
    endpoints = materialize(
        lookup(
            endpoints,
            partition_graph(endpoints, adjacent_links, "link", rows_per_task),
            {"link": "node"},
        )
    )
    best = materialize(frontier.distinct().withColumn("improved", F.lit(True)))
    while not best.where("improved").isEmpty():
        active = lookup(endpoints, best.where("improved"), "node", "inner")
        active_partitions = lookup(
            semi_join(endpoints, active, "part"), best.drop("improved"), "node"
        )
        local_labels = active_partitions.groupBy("part").applyInPandas(
            _search_partition, "node string, source string, hops bigint"
        )
        outgoing = active.where("part IS NULL").groupBy(
            "link", F.expr("NOT is_left AS is_left")
        )
        messages = outgoing.agg(
            F.expr("min(struct(hops + 1 AS hops, source)) AS label")
        )
        propagated_labels = lookup(
            endpoints.where("part IS NULL"), messages, ["link", "is_left"], "inner"
        ).select("node", "label.*")
        labels = union_all(
            [best.withColumn("improved", F.lit(False)), local_labels, propagated_labels]
        ).fillna(True, "improved")
        min_labels = labels.groupBy("node").agg(
            F.min(F.struct("hops", "source", "improved")).alias("label")
        )
        best = supersede(best, min_labels.select("node", "label.*"))
    return best.drop("improved")


def _search_partition(part: pd.DataFrame) -> pd.DataFrame:
    nodes_by_side = defaultdict(list)
    adjacent_sides = defaultdict(list)
    for endpoint in part.itertuples():
        nodes_by_side[endpoint.link, endpoint.is_left].append(endpoint.node)
        adjacent_sides[endpoint.node].append((endpoint.link, not endpoint.is_left))

    labelled = part.dropna(subset="source").astype({"hops": int})
    heap = sorted(set(zip(labelled["hops"], labelled["source"], labelled["node"])))
    visited = {}
    while heap:
        hops, source, node = heapq.heappop(heap)
        if node not in visited:
            visited[node] = node, source, hops
            for neighbour in (
                neighbour
                for side in adjacent_sides[node]
                for neighbour in nodes_by_side.pop(side, ())
            ):
                heapq.heappush(heap, (hops + 1, source, neighbour))
    return pd.DataFrame(visited.values(), columns=["node", "source", "hops"])


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        encoded_nodes = pa.concat_arrays(
            [batch[side] for side in "ab" for batch in edge_batches]
        ).dictionary_encode()
        labels = compute_component_labels(
            len(encoded_nodes.dictionary),
            *encoded_nodes.indices.to_numpy().reshape(2, -1),
        )
        yield pa.record_batch(
            {
                "node": encoded_nodes.dictionary,
                "label": encoded_nodes.dictionary.take(labels),
            }
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _prune_leaves(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each leaf `node` whose only neighbour (its `label`) has a lower key, and the graph without those leaves."""
    by_node = graph.selectExpr("stack(2, b, a, a, NULL) AS (node, label)").groupBy(
        "node"
    )
    nodes = by_node.agg(
        F.max("label").alias("label"), F.expr("count(*) = 1 AS is_leaf")
    )
    leaf_candidates = materialize(filter_linked(nodes, "label"))
    pruned_graph = bloom_semi_join(
        graph, leaf_candidates.where("NOT is_leaf"), {"b": "node"}
    )
    return leaf_candidates.where("is_leaf").drop("is_leaf"), supersede(
        graph, pruned_graph
    )


def _merge_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `label` shared with nearby nodes, for one round of graph contraction.

    Each node points to its first neighbour in a seeded random order. Pointer chains end in two-node cycles, so
    each node picks whichever of its parent and grandparent sorts first, then takes that node's label.
    """
    directed_edges = graph.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    first_neighbour = (
        f"min_by(neighbour, struct(xxhash64({seed}, neighbour), neighbour))"
    )
    pointers = directed_edges.groupBy("node").agg(F.expr(f"{first_neighbour} AS label"))
    two_hops = _relabel(pointers.selectExpr("*", "label AS next"), "next", pointers)
    labels = two_hops.selectExpr(
        "node",
        f"if(xxhash64({seed}, label) < xxhash64({seed}, next), label, next) AS label",
    )
    return _relabel(labels, "label", labels)


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup(rows, labels.withColumnRenamed("label", "_label"), {column: "node"})
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _relabel_sparse(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Apply `_relabel` with a Bloom prefilter. Intended for materialized `labels` that cover few of the nodes."""
    return join_with_bloom_bypass(
        rows,
        labels,
        {column: "node"},
        lambda candidates: _relabel(candidates, column, labels),
    )

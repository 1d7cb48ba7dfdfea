"""Parallel greedy one-to-one matching that produces the same result as the sequential algorithm."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.operators.graph import ROWS_PER_TASK, partition_graph
from firmweave.operators.joins import anti_join, semi_join, lookup
from firmweave.operators.merge import union_all
from firmweave.operators.ranking import first_per_key, add_row_numbers
from firmweave.sources.scratch import materialize, supersede

# An iteration that leaves more than this fraction of candidates unresolved has usually stalled on ties.
_STALL_RATIO = 0.5
_SIDES = ("left", "right")


def set_fingerprint(*columns: str) -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash of a set of distinct rows."""
    return F.concat_ws(
        ":", *(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *columns))) for seed in (1, 2))
    )


def greedy_matching(
    members: DataFrame, candidates: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Match left ids to right ids in order of `score` descending, then `left_id`, then `right_id`.

    Ids with the same candidates are grouped to avoid enumerating their pairs. `members` holds each
    `id` with its `side` ('left' or 'right') and `group`; `candidates` holds one `score` for each
    candidate pair of `left_group` and `right_group`.

    The sequential algorithm always accepts a pair that ranks first for both of its ids, so each
    iteration accepts all mutual best pairs and removes their ids. Ties and long chains can slow this
    to one match per iteration. In that case the groups are split into connected partitions of at most
    `rows_per_task` rows, and each iteration matches as much as every partition can decide on its own.
    For groups that no partition can resolve, blocks of tied candidates are matched in bulk.
    """
    matches: list[DataFrame] = []
    unmatched = members
    previous_count = math.inf
    partitions = None
    candidates = materialize(_add_min_unmatched_ids(candidates, unmatched))
    while candidate_count := candidates.count():
        pairs = _find_mutual_best_pairs(candidates)
        if candidate_count > _STALL_RATIO * previous_count:
            active_members = semi_join(
                unmatched, _unpivot_sides(candidates), ["side", "group"]
            )
            graph_rows = union_all(
                [active_members, _unpivot_sides(candidates)]
            ).selectExpr("*", "side || group AS node")
            if partitions is None:
                edges = candidates.selectExpr(
                    "'left' || left_group", "'right' || right_group"
                )
                partitions = partition_graph(graph_rows, edges, "node", rows_per_task)
            else:
                pairs = pairs.unionByName(
                    _match_tied_blocks(candidates, active_members)
                )
            local_pairs = (
                lookup(graph_rows, partitions, "node", "inner")
                .groupBy("part")
                .applyInPandas(_match_partition, pairs.schema)
            )
            pairs = union_all([*matches, pairs, local_pairs]).distinct()
            matches = []
        matches.append(materialize(pairs))
        unmatched = anti_join(members, _matched_ids(union_all(matches)), ["side", "id"])
        previous_count = candidate_count
        candidates = supersede(
            candidates, _add_min_unmatched_ids(candidates, unmatched)
        )
    return union_all([*matches, candidates.select("left_id", "right_id", "score")])


def _matched_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, 'left', left_id, 'right', right_id) AS (side, id)"
    )


def _add_min_unmatched_ids(candidates: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Add each group's minimum unmatched id, dropping candidates where either group is fully matched."""
    min_ids = unmatched.groupBy("side", "group").agg(F.min("id").alias("id"))
    remaining = candidates.select("left_group", "right_group", "score")
    for side in _SIDES:
        side_min_ids = min_ids.where(F.col("side") == side).selectExpr(
            "group", f"id AS {side}_id"
        )
        remaining = lookup(remaining, side_min_ids, {f"{side}_group": "group"}, "inner")
    return remaining


def _unpivot_sides(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(
        "*",
        "stack(2, 'left', left_group, right_group, 'right', right_group, left_group) AS (side, group, partner)",
    )


def _find_mutual_best_pairs(candidates: DataFrame) -> DataFrame:
    best_per_group = first_per_key(
        _unpivot_sides(candidates),
        ["side", "group"],
        [F.desc("score"), "left_id", "right_id"],
    )
    return (
        best_per_group.groupBy("left_id", "right_id", "score")
        .count()
        .where("count = 2")
        .drop("count")
    )


def _match_partition(part: pd.DataFrame) -> pd.DataFrame:
    """Run the sequential algorithm on one partition, returning only matches that can't depend on other partitions.

    Once a candidate involving an external group is reached, the local group's state is also treated as unknown.
    """
    unmatched_ids = defaultdict(list)
    for member in (
        part[part["score"].isna()].sort_values("id", ascending=False).itertuples()
    ):
        unmatched_ids[member.side, member.group].append(member.id)
    candidates = part.dropna(subset="score").itertuples()
    heap = sorted(
        {
            (-row.score, (row.left_id, row.right_id), (row.left_group, row.right_group))
            for row in candidates
        }
    )

    known_groups, pairs = set(unmatched_ids), []
    while heap:
        neg_score, ids, group_names = heapq.heappop(heap)
        groups = list(zip(_SIDES, group_names))
        id_stacks = [
            unmatched_ids.get(group, [min_id]) for group, min_id in zip(groups, ids)
        ]
        if not all(id_stacks):
            continue
        if (min_ids := tuple(stack[-1] for stack in id_stacks)) != ids:
            heapq.heappush(heap, (neg_score, min_ids, group_names))
        elif known_groups.issuperset(groups):
            pairs.append((*(stack.pop() for stack in id_stacks), -neg_score))
            heapq.heappush(heap, (neg_score, ids, group_names))
        else:
            known_groups.difference_update(groups)
    return pd.DataFrame(pairs, columns=["left_id", "right_id", "score"])


def _match_tied_blocks(candidates: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Match complete bipartite blocks, where each group's best candidates are all groups on the other side.

    Ids are paired in sorted order, which gives the same result as matching one pair per iteration.
    """
    by_score = _unpivot_sides(candidates).groupBy("side", "group", "score")
    candidate_sets = by_score.agg(
        set_fingerprint("partner").alias("choice"), F.count("*").alias("ties")
    )
    best_per_group = first_per_key(candidate_sets, ["side", "group"], [F.desc("score")])
    mutual_best = candidates
    for side in _SIDES:
        side_best = best_per_group.where(F.col("side") == side).selectExpr(
            "group", "score", f"struct(choice, ties) AS {side}_best"
        )
        mutual_best = lookup(
            mutual_best,
            side_best,
            {f"{side}_group": "group", "score": "score"},
            "inner",
        )
    block_expr = "struct(left_best, right_best, score) AS block"
    mutual_best = materialize(
        mutual_best.selectExpr("left_group", "right_group", block_expr)
    )

    complete_blocks = (
        mutual_best.groupBy("block")
        .count()
        .where("count = block.left_best.ties * block.right_best.ties")
    )
    block_pairs = lookup(mutual_best, complete_blocks, "block", "left_semi")
    block_groups = (
        _unpivot_sides(block_pairs).select("side", "group", "block").distinct()
    )
    ranked = add_row_numbers(
        lookup(unmatched, block_groups, ["side", "group"], "inner"),
        ["block", "side"],
        ["id"],
        "turn",
    )
    id_aggs = (
        F.expr(f"max(if(side = '{side}', id, NULL)) AS {side}_id") for side in _SIDES
    )
    return (
        ranked.groupBy("block", "turn")
        .agg(*id_aggs)
        .selectExpr("left_id", "right_id", "block.score")
        .dropna()
    )

"""Unsupervised estimation of per-field match weights for record linkage (Fellegi and Sunter 1969)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.joins import anti_join, semi_join, link
from firmweave.operators.merge import select_with_prefix, union_tagged
from firmweave.sources.literals import literal_frame
from firmweave.sources.scratch import materialize

FIELDS = ("name", "street_name", "street_number", "lat_lon", "phone")
ITERATIONS = 25
# Initial values for expectation-maximisation, and clipping bounds that keep estimates away from 0 and 1.
INITIAL_MATCH_SHARE = 0.1
INITIAL_M = 0.9
INITIAL_U = 0.1
LOWEST, HIGHEST = 0.000001, 0.999999
# If either side of a block has at most this many rows, pairwise comparison is cheaper than grouping sets.
FEW_ROWS = 1_000


def _enumerate_patterns(fields: int) -> np.ndarray:
    """Return every agreement pattern as a row of booleans, in binary counting order."""
    return np.array(list(product((False, True), repeat=fields)))


def count_agreement_patterns(
    left: DataFrame, right: DataFrame, block_key: str, fields: Sequence[str]
) -> list[int]:
    """Count the left-right pairs that share a blocking key, by exact agreement pattern.

    For blocks with a small side, pairs are aggregated as the join produces them, so they are never shuffled.
    """
    left, right = (df.select(block_key, *fields) for df in (left, right))
    tagged_df = union_tagged({"left": left, "right": right}, "side")
    min_side_count = F.expr(
        "least(count_if(side = 'left'), count_if(side = 'right')) AS crowd"
    )
    large_blocks = materialize(
        tagged_df.groupBy(block_key)
        .agg(min_side_count)
        .filter(F.col("crowd") > FEW_ROWS)
    )

    prefixed_right = select_with_prefix(right, "other", right.columns)
    pairs = link(
        anti_join(left, large_blocks, block_key),
        prefixed_right,
        {block_key: f"other_{block_key}"},
        "inner",
    )
    pattern = " + ".join(
        f"if({name} = other_{name}, {1 << bit}, 0)"
        for bit, name in enumerate(reversed(fields))
    )
    small_block_counts = dict(pairs.groupBy(F.expr(pattern)).count().collect())
    large_block_counts = _count_without_pairs(
        semi_join(tagged_df, large_blocks, block_key), block_key, fields
    )
    return [
        count + small_block_counts.get(mask, 0)
        for mask, count in enumerate(large_block_counts)
    ]


def _count_without_pairs(
    tagged_df: DataFrame, block_key: str, fields: Sequence[str]
) -> list[int]:
    """Count agreement patterns for blocks of any size without generating the pairs.

    The number of pairs agreeing on *at least* a subset of fields is the left count times the right
    count, summed over that subset's values. Inclusion-exclusion turns those sums into exact counts.
    """
    value_counts = tagged_df.groupBy(block_key, *fields).agg(
        F.expr("count_if(side = 'left') AS lefts"),
        F.expr("count_if(side = 'right') AS rights"),
    )
    grouping_sets = [
        [block_key, *compress(fields, flags)]
        for flags in _enumerate_patterns(len(fields))
    ]
    groups = value_counts.groupingSets(grouping_sets, block_key, *fields).agg(
        F.expr("cast(sum(lefts) AS decimal(18)) * sum(rights) AS pairs"),
        F.grouping_id().alias("left_out"),
    )
    null_count = " + ".join(f"int({name} IS NULL)" for name in fields)
    pair_counts = (
        groups.filter(f"pairs > 0 AND {null_count} = bit_count(left_out)")
        .groupBy("left_out")
        .sum("pairs")
    )
    inclusive_counts = dict(pair_counts.collect())

    full_mask = len(grouping_sets) - 1
    counts = [
        int(inclusive_counts.get(full_mask - mask, 0))
        for mask in range(len(grouping_sets))
    ]
    for bit, mask in product(
        (1 << n for n in range(len(fields))), range(len(grouping_sets))
    ):
        if not mask & bit:
            counts[mask] -= counts[mask | bit]
    return counts


def fit_mixture(
    counts: Sequence[int], fields: int, iterations: int = ITERATIONS
) -> tuple[np.ndarray, np.ndarray, float]:
    """Estimate per-field agreement probabilities for matches (m) and non-matches (u), and the match share, by EM."""
    patterns = _enumerate_patterns(fields)
    pair_counts = np.array(counts, dtype=float)
    match_share = INITIAL_MATCH_SHARE
    m = np.full(fields, INITIAL_M)
    u = np.full(fields, INITIAL_U)
    for _ in range(iterations):
        p_match = match_share * np.where(patterns, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(patterns, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            pair_counts * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        estimates = (
            matches.sum() / pair_counts.sum(),
            matches @ patterns / matches.sum(),
            non_matches @ patterns / non_matches.sum(),
        )
        match_share, m, u = (
            np.clip(estimate, LOWEST, HIGHEST) for estimate in estimates
        )
    return m, u, float(match_share)


def estimate_match_weights(
    delivery: DataFrame,
    places: DataFrame,
    block_key: str = "zipcode",
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Return one row of match weights per field, or no rows if no storefront and listing share a blocking key."""
    counts = count_agreement_patterns(delivery, places, block_key, fields)
    rows = []
    if any(counts):
        m, u, match_share = fit_mixture(counts, len(fields))
        rows = [
            (*field_stats, match_share)
            for field_stats in zip(fields, m.tolist(), u.tolist(), (m / u).tolist())
        ]
    schema = (
        "field_name string, m double, u double, agree_odds double, match_share double"
    )
    return literal_frame(places.sparkSession, rows, schema)

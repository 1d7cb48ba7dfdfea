"""Bloom filter prefiltering to keep non-matching rows out of a join's shuffle.

When a key set is too large to broadcast, Spark shuffles the entire other side of the join. A Bloom
filter is much smaller than the key set and bounded in size. It has no false negatives and a false
positive rate of about 1%. The exact join still runs afterwards, so the filter never affects results.
The filter is broadcast, so it is skipped when the session disables broadcast joins.

Join keys must be strings or integers, specified as in `joins`. The filter's build side is scanned two
extra times, so it should be a materialized table or a projection of one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.joins import (
    Keys,
    anti_join,
    semi_join,
    normalize_join_keys,
    lookup,
)
from firmweave.operators.merge import union_all
from firmweave.sources.scratch import materialize

# Skip the filter at or below this key count, since Spark broadcasts the keys directly.
FEW_KEYS = 1_000
# Each key sets one bit per word of its block. Once this cap (48 MB) is reached, the false positive rate rises.
MOST_BLOCKS = 1_000_000
_KEYS_PER_BLOCK = 40
_BLOOM_WORD_COLUMNS = [f"_sieve_word_{i}" for i in range(6)]
_MIGHT_MATCH_COLUMN = "_passes_sieve"


def bloom_prefilter(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key may be in `other`, including false positives, or all rows if the filter is skipped."""
    flagged_df = _add_bloom_flag(rows, other, on)
    return (
        rows
        if flagged_df is None
        else flagged_df.filter(_MIGHT_MATCH_COLUMN).drop(_MIGHT_MATCH_COLUMN)
    )


def prefilter_right_side(rows: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Prefilter the right side of a join (`table`) using the join keys of the left side (`rows`)."""
    return bloom_prefilter(
        table,
        rows,
        {
            right_key: left_key
            for left_key, right_key in normalize_join_keys(on).items()
        },
    )


def nullify_unmatched_columns(
    rows: DataFrame, other: DataFrame, on: Keys, columns: Iterable[str]
) -> DataFrame:
    """Set `columns` to null where the Bloom filter rules out a match in `other`, keeping all rows.

    Use when only matching rows need these columns. Unmatched rows are not guaranteed to be nulled.
    """
    flagged_df = _add_bloom_flag(rows, other, on)
    if flagged_df is None:
        return rows
    return flagged_df.withColumns(
        {name: F.when(F.col(_MIGHT_MATCH_COLUMN), F.col(name)) for name in columns}
    ).drop(_MIGHT_MATCH_COLUMN)


def join_with_bloom_bypass(
    rows: DataFrame,
    other: DataFrame,
    on: Keys,
    join_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute `join_fn(rows)`, letting most unmatched rows bypass the join.

    `join_fn` must preserve rows whose key isn't in `other`, only padding them with nulls.
    """
    flagged_df = _add_bloom_flag(rows, other, on)
    if flagged_df is None:
        return join_fn(rows)
    joined_df = join_fn(
        flagged_df.filter(_MIGHT_MATCH_COLUMN).drop(_MIGHT_MATCH_COLUMN)
    )
    return union_all(
        [joined_df, flagged_df.filter(f"NOT {_MIGHT_MATCH_COLUMN}")]
    ).select(*joined_df.columns)


def bloom_lookup(rows: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Run a left `lookup`, using a Bloom filter to avoid shuffling most unmatched rows."""
    return join_with_bloom_bypass(
        rows, table, on, lambda candidates_df: lookup(candidates_df, table, on)
    )


def bloom_semi_join(
    rows: DataFrame, other: DataFrame, on: Keys, null_safe: bool = False
) -> DataFrame:
    """Run `semi_join`, using a Bloom filter to avoid shuffling most unmatched rows."""
    return semi_join(bloom_prefilter(rows, other, on), other, on, null_safe)


def bloom_anti_join(
    rows: DataFrame, other: DataFrame, on: Keys, null_safe: bool = False
) -> DataFrame:
    """Run `anti_join`, using a Bloom filter to avoid shuffling most unmatched rows."""
    return join_with_bloom_bypass(
        rows,
        other,
        on,
        lambda candidates_df: anti_join(candidates_df, other, on, null_safe),
    )


def _add_bloom_flag(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame | None:
    """Add a flag that is false only if the row's key isn't in `other`. Return None if the filter is skipped."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return None
    join_keys = normalize_join_keys(on)
    key_count = other.count()
    if key_count <= FEW_KEYS:
        return None

    def key_hash_sql(names: Iterable[str]) -> str:
        return "hash({}) AS _sieve_hash".format(
            ", ".join(f"string(`{name}`)" for name in names)
        )

    block_id = F.expr(
        f"shiftright(_sieve_hash * {min(MOST_BLOCKS, math.ceil(key_count / _KEYS_PER_BLOCK))}L, 32)"
    )
    bit_masks = {
        word: f"(1L << int((xxhash64(_sieve_hash) >> {6 * i}) & 63))"
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    # Repartitioning the hashes by block is cheaper than shuffling a partial filter from every task.
    by_block = (
        other.selectExpr(key_hash_sql(join_keys.values()))
        .repartition(block_id)
        .groupBy(block_id.alias("_sieve_block"))
    )
    bloom_filter_df = materialize(
        by_block.agg(
            *(F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
        )
    )
    all_bits_set = " AND ".join(
        f"(nvl({word}, 0) & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return (
        rows.selectExpr("*", key_hash_sql(join_keys))
        .join(F.broadcast(bloom_filter_df), block_id == F.col("_sieve_block"), "left")
        .withColumn(_MIGHT_MATCH_COLUMN, F.expr(all_bits_set))
        .drop("_sieve_hash", *bloom_filter_df.columns)
    )

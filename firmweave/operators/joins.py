"""Skew-tolerant equi-joins that stay parallel when one join key holds a large share of the rows.

`on` is a column name, a sequence of names, or a mapping from left column names to right column names.
The right side's join keys are dropped from the result, and its other column names must not collide with the left's.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from firmweave.operators.merge import unique_column_name, union_all
from firmweave.sources.scratch import freeing_shuffles, materialize

Keys = str | Sequence[str] | Mapping[str, str]

# Approximate row limit per side for a salted key. Its output is limited to about (this / 8) ** 2 pairs.
ROWS_PER_SALT_BUCKET = 4_000
# Below this threshold, hot keys are inlined in the query plan to avoid materializing them.
_MAX_COLLECTED_HOT_KEYS = 1_000
_ON_BOTH_SIDES = "_left_slices > 0 AND _right_slices > 0"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` with few rows per key. Nulls match only if `null_safe`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the
    join's own shuffle and nothing downstream relies on that partitioning. Grouping by the join key
    just before or after the join would silently disable it. Prefixing the join keys with their hash
    gives the join its own partitioning, as well as a numeric sort prefix.
    """
    key_map = normalize_join_keys(on)
    left_keys = list(key_map)
    right_keys = _temp_key_names(rows, key_map)
    # Both sides must produce the same hash even if one stores an integer key in a narrower type.
    casts = [
        "::bigint" if isinstance(table.schema[name].dataType, IntegralType) else ""
        for name in key_map.values()
    ]
    # Vary the seed so that consecutive lookups on the same key don't share a partitioning either.
    seed = zlib.crc32(repr((how, table.columns)).encode())
    hash_args = (
        ", ".join(f"`{key}`{cast}" for key, cast in zip(keys, casts))
        for keys in (left_keys, right_keys)
    )
    hash_condition = " = ".join(f"xxhash64({seed}, {keys})" for keys in hash_args)
    condition = F.expr(
        f"{hash_condition} AND {_join_condition_sql(left_keys, right_keys, null_safe)}"
    )
    return rows.join(
        _rename_join_keys(table, key_map, right_keys), condition, how
    ).drop(*right_keys)


def semi_join(
    rows: DataFrame, other: DataFrame, on: Keys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in `other`."""
    return lookup(rows, _distinct_keys(other, on), on, "left_semi", null_safe)


def anti_join(
    rows: DataFrame, other: DataFrame, on: Keys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key is not in `other`. Unlike NOT IN, a null in `other` doesn't empty the result."""
    return lookup(rows, _distinct_keys(other, on), on, "left_anti", null_safe)


def flag_matching(rows: DataFrame, other: DataFrame, on: Keys, out: str) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's join key exists in `other`."""
    flagged_keys = _distinct_keys(other, on).withColumn(out, F.lit(True))
    return lookup(rows, flagged_keys, on).withColumn(out, F.isnotnull(out))


def link(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a many-to-many left, inner or full join, salting hot keys on either side.

    AQE detects skew by input size, so it misses small partitions with a large join fan-out. This join
    counts the keys on both sides first. For keys with many input or output rows, each side is split
    into salt buckets, and every pair of left and right buckets is joined under its own salt value.
    Hot keys are kept in a DataFrame and joined like any other table, so their number is not limited.
    """
    return prepare_skew_join(left, right, on, how, rows_per_slice)(left)


def prepare_skew_join(
    left_superset: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins like `link`, for a left side that is expensive to count.

    Keys are counted on `left_superset` instead. The counts affect only partitioning, never the join result.
    """
    key_map = normalize_join_keys(on)
    weighted_keys = left_superset.select(*key_map, F.lit(1), F.lit(0)), right.select(
        *key_map.values(), F.lit(0), F.lit(1)
    )
    salt_buckets = _compute_salt_buckets(
        weighted_keys[0].union(weighted_keys[1]), rows_per_slice
    )
    if how != "full":
        salt_buckets = salt_buckets.filter(_ON_BOTH_SIDES)
    with freeing_shuffles(salt_buckets.sparkSession):
        collected_keys = salt_buckets.limit(_MAX_COLLECTED_HOT_KEYS).toArrow()
    if len(collected_keys) == _MAX_COLLECTED_HOT_KEYS:
        hot_keys = materialize(salt_buckets)
    else:
        hot_keys = (
            right.sparkSession.createDataFrame(collected_keys)
            if collected_keys
            else None
        )
    return lambda left: _salted_join(left, right, key_map, how, hot_keys)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key_map: Mapping[str, str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    left_keys = list(key_map)
    right_keys = _temp_key_names(left, key_map)
    right = _rename_join_keys(right, key_map, right_keys)
    join_condition = _join_condition_sql(left_keys, right_keys)
    # AQE can't split skewed partitions in a full join, so null keys and one-sided hot keys bypass the join.
    unmatched = []
    if how == "full":
        left_not_null = _all_not_null_sql(left_keys)
        right_not_null = _all_not_null_sql(right_keys)
        unmatched = [
            left.filter(f"NOT ({left_not_null})"),
            right.filter(f"NOT ({right_not_null})"),
        ]
        left = left.filter(left_not_null)
        right = right.filter(right_not_null)
    if hot_keys is None:
        return union_all(
            [left.join(right, F.expr(join_condition), how), *unmatched]
        ).drop(*right_keys)

    left_on, right_on = (
        dict(zip(keys, hot_keys.columns)) for keys in (left_keys, right_keys)
    )
    unsalted = lookup(left, hot_keys, left_on, "left_anti").join(
        lookup(right, hot_keys, right_on, "left_anti"), F.expr(join_condition), how
    )
    if how == "full":
        unmatched.append(
            lookup(left, hot_keys.filter("_right_slices = 0"), left_on, "left_semi")
        )
        unmatched.append(
            lookup(right, hot_keys.filter("_left_slices = 0"), right_on, "left_semi")
        )
        hot_keys = hot_keys.filter(_ON_BOTH_SIDES)
    salted = _salt_hot_rows(left, hot_keys, left_on, "left").join(
        _salt_hot_rows(right, hot_keys, right_on, "right").hint("merge"),
        F.expr(f"{join_condition} AND _left_cell = _right_cell"),
    )
    for side in ("left", "right"):
        salted = salted.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), f"_{side}_copies"))
        )
    return union_all([unsalted, salted.select(*unsalted.columns), *unmatched]).drop(
        *right_keys
    )


def _compute_salt_buckets(weighted_keys: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return the keys that need salting, with each side's bucket count and maximum rows per bucket.

    `weighted_keys` has the join key columns, followed by the left and right row counts each row represents.
    """
    keys = [f"_hot_{i}" for i in range(len(weighted_keys.columns) - 2)]
    count_columns = ["on_left", "on_right"]
    key_counts = (
        weighted_keys.toDF(*keys, *count_columns)
        .groupBy(*keys)
        .agg(*(F.sum(side).alias(side) for side in count_columns))
    )
    salt_buckets = key_counts.filter(_all_not_null_sql(keys))
    # Both sides use the same bucket size unless one has too few rows, in which case the other's grows proportionally.
    base_size = max(1, rows_per_slice // 8)
    for side, other in (("left", "right"), ("right", "left")):
        bucket_size = f"least({rows_per_slice}, {base_size**2} DIV least({base_size}, greatest(on_{other}, 1)))"
        salt_buckets = salt_buckets.selectExpr(
            "*",
            f"{bucket_size} AS _{side}_rows",
            f"ceil(on_{side} / {bucket_size}) AS _{side}_slices",
        )
    return salt_buckets.filter("greatest(_left_slices, _right_slices) > 1").drop(
        "on_left", "on_right"
    )


def _salt_hot_rows(
    rows: DataFrame, hot_keys: DataFrame, on: Keys, side: str
) -> DataFrame:
    """Salt the rows of hot keys and replicate them, with their duplicate counts, for each bucket on the other side.

    Buckets are assigned by row hash, so task retries are deterministic. Exact duplicates would all hash
    to one bucket, so they are counted and distributed round-robin in batches.
    """
    hot_rows = lookup(rows, hot_keys, on, "inner")
    other = "right" if side == "left" else "left"
    salt_columns = {
        f"_{side}_slice": F.pmod(
            F.hash(*rows.columns) + F.col("_bundle"), f"_{side}_slices"
        ),
        f"_{side}_copies": F.expr(
            f"least(_count - _bundle * _{side}_rows, _{side}_rows)"
        ),
    }
    return (
        hot_rows.groupBy(*hot_rows.columns)
        .agg(F.count("*").alias("_count"))
        .selectExpr(
            "*", f"explode(sequence(0, (_count - 1) DIV _{side}_rows)) AS _bundle"
        )
        .withColumns(salt_columns)
        .selectExpr("*", f"explode(sequence(0, _{other}_slices - 1)) AS _{other}_slice")
        .select(
            *rows.columns,
            f"_{side}_copies",
            F.expr(f"_left_slice * _right_slices + _right_slice AS _{side}_cell"),
        )
    )


def normalize_join_keys(on: Keys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _temp_key_names(left: DataFrame, key_map: Mapping[str, str]) -> list[str]:
    return [unique_column_name(left, f"_right_{name}") for name in key_map.values()]


def _rename_join_keys(
    right: DataFrame, key_map: Mapping[str, str], new_names: Sequence[str]
) -> DataFrame:
    return right.withColumnsRenamed(dict(zip(key_map.values(), new_names)))


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    return df.select(*normalize_join_keys(on).values()).distinct()


def _all_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"`{key}` IS NOT NULL" for key in keys)


def _join_condition_sql(
    left: Sequence[str], right: Sequence[str], null_safe: bool = False
) -> str:
    return " AND ".join(
        f"`{a}` {'<=>' if null_safe else '='} `{b}`" for a, b in zip(left, right)
    )

"""Skew-tolerant ranking and running aggregates that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmweave.functions import ColumnOrName
from firmweave.operators.joins import lookup
from firmweave.operators.merge import unique_column_name
from firmweave.sources.scratch import materialize


def nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    out: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `out`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark applies the limit
    before the shuffle, so each map task emits at most `n` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(out, row_number)
        .filter(F.col(out) <= n)
        .withColumn(out, F.col(out).cast("bigint"))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    row_number_col = unique_column_name(df, "_position")
    return top_n_per_key(df, keys, order_by, 1, row_number_col).drop(row_number_col)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be computed per partition and then combined."""

    column: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, column: ColumnOrName) -> RunningAggregate:
        """Create a running sum, which is 0 for an empty window."""
        return cls(
            column,
            F.sum,
            lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
        )

    @classmethod
    def max(cls, column: ColumnOrName) -> RunningAggregate:
        """Create a running maximum that ignores nulls. For a struct with the sort key first, this is the latest value."""
        return cls(column, F.max, F.greatest)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per key, excluding the current row. Ties are ordered arbitrarily.

    A plain window would sort a hot key in one task. Instead, rows are evenly range-partitioned by
    `keys` and `order_by`, so a hot key spans many partitions. Each is aggregated independently, then
    combined with the subtotals of the preceding partitions. Only a partition's first and last keys
    can cross a boundary, so the broadcast has at most two rows per shuffle partition.
    """
    # Range bounds are sampled, so materialize to give every downstream read the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_key = F.struct(*keys, "_range")
    boundary_keys_df = (
        partitioned_df.groupBy("_range")
        .agg(F.explode(F.array(F.min(segment_key), F.max(segment_key))).alias("_end"))
        .drop("_range")
    )
    subtotals_df = (
        partitioned_df.join(
            F.broadcast(boundary_keys_df), segment_key == F.col("_end"), "left_semi"
        )
        .groupBy(*keys, "_range")
        .agg(
            *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
        )
    )
    preceding_partitions_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals_df = subtotals_df.select(
        segment_key.alias("_continued"),
        F.count("*").over(preceding_partitions_window).alias("_earlier_ranges"),
        *(
            agg.aggregate(name).over(preceding_partitions_window).alias(name)
            for name, agg in aggregates.items()
        ),
    ).filter("_earlier_ranges > 0")

    preceding_rows_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        name: agg.combine(
            F.col(name), agg.aggregate(agg.column).over(preceding_rows_window)
        )
        for name, agg in aggregates.items()
    }
    return (
        partitioned_df.join(
            F.broadcast(preceding_totals_df), segment_key == F.col("_continued"), "left"
        )
        .withColumns(running_totals)
        .select(*df.columns, *aggregates)
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], out: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return add_running_aggregates(
        df, keys, order_by, {out: RunningAggregate.sum(F.lit(1))}
    ).withColumn(out, F.col(out) + 1)


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the non-null `value_count` and exact `median` per key, averaging the middle two for even counts."""
    value_counts_df = materialize(
        df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    cumulative_df = add_running_aggregates(
        value_counts_df, keys, [value_col], {"below": RunningAggregate.sum("count")}
    )
    group_sizes_df = value_counts_df.groupBy(*keys).agg(
        F.sum("count").alias("value_count")
    )
    spans_midpoint = F.col("value_count").between(
        2 * F.col("below"), 2 * (F.col("below") + F.col("count"))
    )
    return (
        lookup(cumulative_df, group_sizes_df, keys, "inner", null_safe=True)
        .filter(spans_midpoint)
        .groupBy(*keys, "value_count")
        .agg(F.avg(value_col).alias("median"))
    )

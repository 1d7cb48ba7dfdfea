"""Data profiling and quality checks on the raw feeds, before type casting or cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.feeds import FEEDS, REGISTRY, Feed, FeedFrames
from firmweave.functions.casts import to_integer, to_number
from firmweave.functions.identifiers import (
    format_tax_id,
    has_valid_check_digits,
    is_placeholder,
    repair_tax_id,
)
from firmweave.operators.merge import union_tagged
from firmweave.operators.standardize import conversion_failures
from firmweave.plans.bronze import converters
from firmweave.sources.literals import literal_frame

# Strings that loaders with schema inference parse as null.
NULL_LIKE_VALUES = ("NA", "N/A", "NaN", "NULL", "null")

_COLUMN_KEY = ("table_name", "column_name")


def value_counts(raw_feeds: FeedFrames) -> DataFrame:
    """Count the `rows` per `value` of each column. Columns of an empty table get one null value with 0 rows."""
    unpivoted = {
        feed.raw_table: df.unpivot([], list(feed.columns), "column_name", "value")
        for feed, df in raw_feeds.items()
    }
    counts_df = (
        union_tagged(unpivoted, "table_name")
        .groupBy(*_COLUMN_KEY, "value")
        .agg(F.count("*").alias("rows"))
    )
    zero_count_rows = [
        (feed.raw_table, name, None, 0) for feed in FEEDS for name in feed.columns
    ]
    return counts_df.unionByName(
        literal_frame(counts_df.sparkSession, zero_count_rows, counts_df.schema)
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def profile(raw_feeds: FeedFrames) -> DataFrame:
    """Compute each column's null, blank and padded counts, cardinality, maximum length and most frequent value."""
    value, trimmed = F.col("value"), F.trim("value")
    non_null_frequency = F.when(value.isNotNull(), F.col("rows"))
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct(F.negative("rows"), value))
    )
    return (
        value_counts(raw_feeds)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_values"),
            _count_rows_where(trimmed == "").alias("blank_values"),
            _count_rows_where((trimmed != "") & (trimmed != value)).alias(
                "padded_values"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(F.max(non_null_frequency), F.lit(0)).alias("top_count"),
        )
    )


def infer_types(raw_feeds: FeedFrames) -> DataFrame:
    """Infer the narrowest type that fits each column, and count the values that schema inference would corrupt."""
    value = F.col("value")
    value_type = (
        F.when(to_integer("value").isNotNull(), "integer")
        .when(to_number("value").isNotNull(), "decimal")
        .when(value.rlike(r"(?i)\A(?:true|false)\z"), "boolean")
        .when(value != "", "text")
    )
    count_conditions = {
        **{
            f"{name}_values": F.col("kind") == name
            for name in ("integer", "decimal", "boolean", "text")
        },
        "leading_zero_values": value.rlike(r"\A0[0-9]++\z"),
        "null_like_values": value.isin(*NULL_LIKE_VALUES),
    }
    type_sql = """CASE WHEN text_values > 0 THEN 'string'
                       WHEN boolean_values > 0 THEN if(integer_values + decimal_values = 0, 'boolean', 'string')
                       WHEN decimal_values > 0 THEN 'double'
                       WHEN integer_values > 0 THEN 'bigint'
                       ELSE 'string' END AS inferred_type"""
    return (
        value_counts(raw_feeds)
        .withColumn("value", F.trim(value))
        .withColumn("kind", value_type)
        .groupBy(*_COLUMN_KEY)
        .agg(
            *(
                _count_rows_where(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .selectExpr(*_COLUMN_KEY, type_sql, *count_conditions)
    )


def find_cast_failures(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the rows that would fail strict casting, with the failing column names and values in `failures`."""
    failures = [
        F.when(
            failed,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, failed in conversion_failures(converters(feed)).items()
    ]
    return raw_df.filter(F.coalesce(*failures).isNotNull()).withColumn(
        "failures", F.array_compact(F.array(*failures))
    )


def count_cast_failures(failed_rows: FeedFrames) -> DataFrame:
    failures = {
        feed.raw_table: df.select(F.inline("failures"))
        for feed, df in failed_rows.items()
    }
    return (
        union_tagged(failures, "table_name")
        .groupBy(*_COLUMN_KEY, "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_duplicate_keys(raw_feeds: FeedFrames) -> DataFrame:
    """Find null or duplicate natural keys. One version means exact duplicates; several mean conflicting rows."""

    def find_in_feed(feed: Feed, df: DataFrame) -> DataFrame:
        non_key_columns = [name for name in feed.columns if name != feed.key]
        return (
            df.groupBy(feed.natural_key().alias("source_key"), *non_key_columns)
            .count()
            .groupBy("source_key")
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
            .filter("row_count > 1 OR source_key IS NULL")
        )

    return union_tagged(
        {feed.name: find_in_feed(feed, df) for feed, df in raw_feeds.items()}, "feed"
    )


def validate_tax_ids(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Repair and validate each distinct tax id, and flag those that cleaning corrupts by formatting them unchecked."""
    raw_ids_df = union_tagged(
        {
            feed.name: df.selectExpr("cnpj AS raw_cnpj")
            for feed, df in raw_feeds.items()
        },
        "feed",
    )
    digits = F.col("digits")
    validation_status = (
        F.when(digits.isNull(), "malformed")
        .when(is_placeholder(digits), "placeholder")
        .when(has_valid_check_digits(digits), "valid")
        .otherwise("bad_check_digits")
    )
    cleaned_id = format_tax_id(
        F.when(F.col("feed") == REGISTRY.name, F.trim("raw_cnpj")).otherwise(
            F.col("raw_cnpj")
        )
    )
    return (
        raw_ids_df.filter("raw_cnpj IS NOT NULL")
        .groupBy("feed", "raw_cnpj")
        .agg(F.count("*").alias("row_count"))
        .withColumn("digits", repair_tax_id("raw_cnpj"))
        .withColumns({"repaired": format_tax_id(digits), "verdict": validation_status})
        .withColumn("garbled", digits.isNotNull() & (F.col("repaired") != cleaned_id))
        .drop("digits")
    )

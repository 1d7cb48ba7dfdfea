"""Readers for input tables, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.concurrency import map_concurrently
from firmweave.feeds import FEEDS, Feed, FeedFrames


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw snapshot. Extra columns are dropped, and a missing column raises an error."""
    return read_table(spark, data_dir, feed.raw_table).selectExpr(*feed.columns)


def read_raw_feeds(spark: SparkSession, data_dir: str) -> FeedFrames:
    return FeedFrames(
        *map_concurrently(spark, lambda feed: read_raw(spark, data_dir, feed), FEEDS)
    )


def read_changes(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, feed.changes_table)


def read_all_changes(spark: SparkSession, data_dir: str) -> FeedFrames:
    return FeedFrames(
        *map_concurrently(
            spark, lambda feed: read_changes(spark, data_dir, feed), FEEDS
        )
    )

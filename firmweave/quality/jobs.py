"""Entry points for the data quality checks over the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.concurrency import map_concurrently
from firmweave.feeds import DELIVERY, FEEDS, PLACES, REGISTRY, Feed, FeedFrames
from firmweave.plans.consolidation import consolidate
from firmweave.plans.gold import build_master, read_master
from firmweave.plans.silver import read_clean, read_clean_feeds
from firmweave.quality import audit, profiling
from firmweave.quality.reviews import get_labelled_pairs, read_reviews
from firmweave.sources import extracts
from firmweave.sources.tables import read_raw, read_raw_feeds, read_table
from firmweave.sources.warehouse import Warehouse

EXTRACT_LINES = "feed_lines"


def read_csv_feed(spark: SparkSession, data_dir: str, feed: Feed = PLACES) -> DataFrame:
    """Read the valid records from a feed's CSV extracts as strings, resolving columns by header name."""
    lines_df = read_table(spark, data_dir, EXTRACT_LINES).filter(
        extracts.is_in_feed_folder(feed)
    )
    return extracts.accepted_records(extracts.validate_lines(lines_df), feed)


def check_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's schema drift (missing, extra or reordered columns) and whether it can be loaded."""
    return extracts.check_headers(read_table(spark, data_dir, EXTRACT_LINES))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid extract lines to one table per feed; quarantine and return the rest with their rejection reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    dfs_by_table = extracts.route_lines(read_table(spark, data_dir, EXTRACT_LINES))
    map_concurrently(
        spark,
        lambda table: warehouse.publish_table(dfs_by_table[table], *table),
        dfs_by_table,
    )
    return warehouse.read(*extracts.REJECTED_LINES)


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from all its values, and count the values for which the cast would be lossy."""
    return profiling.infer_types(read_raw_feeds(spark, data_dir))


def quarantine_cast_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that would fail a strict cast, and count them by failing value."""
    warehouse = Warehouse(spark, warehouse_dir)

    def quarantine(feed: Feed) -> DataFrame:
        invalid_df = profiling.find_cast_failures(feed, read_raw(spark, data_dir, feed))
        return warehouse.publish_table(invalid_df, "quarantine", feed.raw_table)

    return profiling.count_cast_failures(
        FeedFrames(*map_concurrently(spark, quarantine, FEEDS))
    )


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: missing values, whitespace padding, cardinality, length and most frequent value."""
    return profiling.profile(read_raw_feeds(spark, data_dir))


def find_duplicate_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or duplicate natural keys, with the number of distinct rows for each."""
    return profiling.find_duplicate_keys(read_raw_feeds(spark, data_dir))


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair storefront and registry tax ids where possible, and validate their check digits."""
    return profiling.validate_tax_ids(
        {feed: read_raw(spark, data_dir, feed) for feed in (DELIVERY, REGISTRY)}
    )


def reconcile_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source keys against the master to find missing or duplicated records."""
    feeds = read_clean_feeds(spark, data_dir)
    return audit.reconcile(feeds, build_master(feeds))


def find_duplicate_master_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate master ids and the columns that differ between their rows."""
    return audit.find_duplicate_ids(read_master(spark, data_dir))


def field_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed supplied each name and address field of the master, and how often none did."""
    return audit.compute_field_provenance(read_clean_feeds(spark, data_dir))


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that differ between a storefront and its registration, for data stewards to resolve."""
    return audit.find_source_conflicts(
        read_clean(spark, data_dir, DELIVERY), read_clean(spark, data_dir, REGISTRY)
    )


def evaluate_link_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the master's links against manual review labels."""
    feeds = read_clean_feeds(spark, data_dir)
    return audit.evaluate_links(
        consolidate(feeds, up_to=PLACES),
        get_labelled_pairs(read_reviews(spark, data_dir), feeds),
    )


def sample_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of businesses, stratified by origin and state, with weights to estimate error rates."""
    return audit.stratified_sample(read_master(spark, data_dir))

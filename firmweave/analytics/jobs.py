"""Entry points that run the reports on the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.analytics import estimates, geography, reports
from firmweave.feeds import DELIVERY, PLACES, REGISTRY, FeedFrames
from firmweave.plans.consolidation import (
    nullify_descriptive_columns,
    build_place_entities,
)
from firmweave.plans.gold import SOURCE_KEYS, build_master, build_crosswalk, read_master
from firmweave.plans.silver import read_clean, read_clean_feeds
from firmweave.sources.scratch import materialize


def coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coverage report by state, city and district, with subtotals."""
    return reports.coverage_by_area(read_master(spark, data_dir))


def storefront_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each storefront's tax id as missing, unregistered, inactive or active."""
    return reports.storefront_compliance(
        read_clean(spark, data_dir, DELIVERY), read_clean(spark, data_dir, REGISTRY)
    )


def enrich_through_crosswalks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join through the crosswalks to get attributes the master omits: phones, operating status and opening date."""
    feeds = read_clean_feeds(spark, data_dir)
    links = materialize(
        build_master(feeds.map(nullify_descriptive_columns)).select(
            "id", *SOURCE_KEYS.values()
        )
    )
    return reports.enrich_master(
        links, FeedFrames.of(lambda feed: build_crosswalk(links, feed)), feeds
    )


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up branches to their company, with counts of its map listings and delivery storefronts."""
    return reports.company_groups(read_master(spark, data_dir))


def delivery_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated active businesses with no delivery storefront, per city and place type."""
    return reports.delivery_prospects(
        build_place_entities(read_clean_feeds(spark, data_dir))
    )


def category_activity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map delivery categories and place types to activity codes, based on linked businesses."""
    return reports.category_activity_map(read_master(spark, data_dir))


def opening_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations that are active, have a listing or have a storefront, by state and opening year."""
    feeds = read_clean_feeds(spark, data_dir)
    return reports.opening_cohorts(feeds.registry, build_master(feeds))


def geocode_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each registration using the listings and storefronts at its address or postal code."""
    return geography.geocode_registry(read_clean_feeds(spark, data_dir))


def competitor_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's count of same-type competitors within 500 metres and the distance to the nearest."""
    return geography.compute_competitor_density(read_clean(spark, data_dir, PLACES))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct businesses and source records per state. Duplicate rows don't inflate the estimates."""
    return estimates.estimate_distinct_coverage(read_master(spark, data_dir))


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between two feeds on each match key, before record linkage."""
    return estimates.estimate_key_overlap(read_clean_feeds(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax ids, addresses and postal codes frequent enough to cause join skew during matching."""
    return estimates.find_hot_keys(read_clean_feeds(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ratings and rating counts for each place type."""
    return estimates.estimate_rating_quantiles(read_clean(spark, data_dir, PLACES))

"""Entry points for the record linkage jobs, which read their input tables from `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.feeds import DELIVERY, PLACES, REGISTRY
from firmweave.matching import exact, fuzzy
from firmweave.matching.comparable import comparable_records
from firmweave.plans.consolidation import NATIONWIDE_KEYS, AddressKeys
from firmweave.plans.gold import SOURCE_KEYS, build_master
from firmweave.plans.silver import read_clean, read_clean_feeds
from firmweave.sources.tables import read_raw, read_raw_feeds


def standardize_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the names and addresses of all three feeds, normalizing case, accents and abbreviations."""
    return comparable_records(read_raw_feeds(spark, data_dir))


def link_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join storefronts to registrations on tax id and flag whether each has a match."""
    return exact.join_storefront_registrations(
        read_clean(spark, data_dir, DELIVERY), read_clean(spark, data_dir, REGISTRY)
    )


def link_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match storefronts to listings by coordinates and by registered address, and report which rule matched."""
    return exact.summarize_fallback_matches(read_clean_feeds(spark, data_dir))


def claimed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each listing matches a storefront by coordinates or by address."""
    return exact.flag_claimed_listings(
        read_clean(spark, data_dir, PLACES), read_clean(spark, data_dir, DELIVERY)
    )


def rank_registry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all registrations at each unclaimed listing's address to show how ambiguous its match was."""
    return exact.rank_candidates(read_clean_feeds(spark, data_dir))


def link_fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pairs each match rule would produce and its maximum fan-out for a single join key."""
    return exact.estimate_join_fanout(read_clean_feeds(spark, data_dir))


def link_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per storefront, with at most one registration and one listing."""
    return exact.select_single_links(read_clean_feeds(spark, data_dir))


def consolidate_with_wide_keys(
    spark: SparkSession, data_dir: str, keys: AddressKeys = NATIONWIDE_KEYS
) -> DataFrame:
    """Build the master table's links with city and state added to the address join keys, ignoring accents."""
    master_df = build_master(read_clean_feeds(spark, data_dir), keys)
    return master_df.select("id", "source", *SOURCE_KEYS.values(), "has_rfb")


def link_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each storefront to its nearest listing within 50 metres."""
    return fuzzy.find_nearest_listings(
        read_clean(spark, data_dir, PLACES), read_clean(spark, data_dir, DELIVERY)
    )


def link_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to the registration in its postal code with the most similar name."""
    return fuzzy.find_most_similar_registrations(
        read_clean(spark, data_dir, PLACES), read_clean(spark, data_dir, REGISTRY)
    )


def link_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match storefronts to listings on phone number, excluding placeholder and call centre numbers."""
    return exact.match_by_phone(
        read_raw(spark, data_dir, PLACES), read_raw(spark, data_dir, DELIVERY)
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings within 50 metres of each other with a name similarity of at least 0.5."""
    return fuzzy.find_duplicate_listings(read_clean(spark, data_dir, PLACES))


def one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match storefronts one-to-one with nearby listings, so that shops in the same building don't share a listing."""
    return fuzzy.match_one_to_one(
        read_clean(spark, data_dir, PLACES), read_clean(spark, data_dir, DELIVERY)
    )


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate listing and registry names per city, to catch businesses registered at another address."""
    return fuzzy.find_similar_names_in_city(
        read_clean(spark, data_dir, PLACES), read_clean(spark, data_dir, REGISTRY)
    )

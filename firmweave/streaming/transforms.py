"""Transformations for the streaming jobs. Each supports both batch and streaming DataFrames unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.changes.log import IS_NOT_DELETED
from firmweave.feeds import DELIVERY, PLACES, Feed
from firmweave.functions.utc import (
    MICROS_PER_HOUR,
    micros_between,
    period_number,
    utc_hour,
)
from firmweave.matching.rules import ADDRESS
from firmweave.operators.joins import semi_join, link, lookup
from firmweave.operators.merge import filter_linked
from firmweave.plans.bronze import LOADED_AT, ORIGIN
from firmweave.plans.silver import CLEANED_AT, clean_raw


def clean_upserts(feed: Feed, changes: DataFrame) -> DataFrame:
    """Filter out deletes, clean the remaining changes and deduplicate by `change_id`."""
    cleaned = clean_raw(
        feed, changes.filter(IS_NOT_DELETED), keep=["change_id", "changed_at"]
    )
    return cleaned.drop(LOADED_AT, ORIGIN, CLEANED_AT).dropDuplicates(["change_id"])


def build_coordinate_lookup(places: DataFrame) -> DataFrame:
    return (
        filter_linked(places, "lat_lon")
        .groupBy("lat_lon")
        .agg(F.min("cid").alias("near_cid"))
    )


def build_tax_id_lookup(places: DataFrame, registry: DataFrame) -> DataFrame:
    """Map every registered tax ID to the minimum listing `cid` across its addresses."""
    cid_by_address = places.groupBy(*ADDRESS.columns).agg(F.min("cid").alias("cid"))
    grouped = lookup(
        filter_linked(registry, "cnpj"), cid_by_address, ADDRESS.columns
    ).groupBy("cnpj")
    return grouped.agg(F.min("cid").alias("fallback_cid"), F.lit(True).alias("has_rfb"))


def link_storefronts(
    batch: DataFrame, coordinate_lookup: DataFrame, tax_id_lookup: DataFrame
) -> DataFrame:
    """Link a batch of cleaned storefront changes to the registry and listings.

    The large lookup tables are first filtered to the batch's join keys to avoid shuffling them.
    """
    rule = "nvl2(near_cid, 'coordinates', nvl2(fallback_cid, 'address', 'none')) AS match_rule"
    return (
        batch.transform(lookup, semi_join(tax_id_lookup, batch, "cnpj"), "cnpj")
        .transform(lookup, semi_join(coordinate_lookup, batch, "lat_lon"), "lat_lon")
        .selectExpr(
            "change_id",
            "slug",
            "cnpj",
            "has_rfb IS TRUE AS has_rfb",
            "nvl(near_cid, fallback_cid) cid",
            rule,
        )
    )


def get_located_changes(feed: Feed, changes: DataFrame) -> DataFrame:
    """Return the feed, source key, change ID, coordinates and event time of cleaned upserts with coordinates."""
    located_changes = filter_linked(clean_upserts(feed, changes), "lat_lon")
    source_exprs = f"'{feed.name}' AS feed", f"{feed.key} AS source_key"
    return located_changes.selectExpr(
        *source_exprs, "change_id", "lat_lon", "changed_at"
    )


def match_by_coordinates(
    storefronts: DataFrame, listings: DataFrame, max_gap_hours: int = 168
) -> DataFrame:
    """Match storefront and listing changes at the same coordinates, at most `max_gap_hours` apart. Batch only.

    The join key includes a time bucket as well as the coordinates, so only changes close in time are
    compared. Each storefront change is exploded into the two buckets that can contain a match.
    """
    window_start = F.timestamp_micros(
        F.unix_micros("changed_at") - max_gap_hours * MICROS_PER_HOUR
    )
    first_bucket = period_number(window_start, 2 * max_gap_hours)
    bucketed_storefronts = (
        storefronts.filter(F.col("feed") == DELIVERY.name)
        .selectExpr(
            "change_id AS delivery_change_id",
            "source_key AS slug",
            "lat_lon",
            "changed_at",
        )
        .withColumn("period", F.explode(F.array(first_bucket, first_bucket + 1)))
    )
    bucketed_listings = (
        listings.filter(F.col("feed") == PLACES.name)
        .selectExpr(
            "change_id AS places_change_id",
            "source_key AS cid",
            "lat_lon",
            "changed_at AS listed_at",
        )
        .withColumn("period", period_number("listed_at", 2 * max_gap_hours))
    )
    return (
        link(bucketed_storefronts, bucketed_listings, ["lat_lon", "period"], "inner")
        .filter(
            F.abs(micros_between("changed_at", "listed_at"))
            <= max_gap_hours * MICROS_PER_HOUR
        )
        .withColumn("matched_at", F.greatest("changed_at", "listed_at"))
        .select(
            "delivery_change_id",
            "places_change_id",
            "slug",
            "cid",
            "lat_lon",
            "matched_at",
        )
    )


def hourly_volume(changes: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Count distinct changes per `feed` and UTC event hour, reporting late arrivals separately."""
    is_late = (
        micros_between("changed_at", "received_at") > late_after_hours * MICROS_PER_HOUR
    )
    is_upsert = F.expr(IS_NOT_DELETED)
    return (
        changes.dropDuplicates(["feed", "change_id"])
        .groupBy("feed", utc_hour("changed_at").alias("hour_start"))
        .agg(
            F.count_if(~is_late & is_upsert).alias("upserts"),
            F.count_if(~is_late & ~is_upsert).alias("deletes"),
            F.count_if(is_late).alias("late_changes"),
        )
    )

"""Clerical review labels stating whether a listing and another record refer to the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.feeds import DELIVERY, REGISTRY, FeedFrames
from firmweave.functions.identifiers import format_tax_id
from firmweave.operators.joins import semi_join
from firmweave.operators.merge import union_tagged
from firmweave.operators.ranking import first_per_key
from firmweave.sources.tables import read_table

PAIR_KEY = ("cid", "other_feed", "other_key")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reviews. `other_key` is normalised to match the cleaned feeds; `reviewed_key` is the key as entered."""
    raw_key = F.col("reviewed_key")
    cleaned_key = F.when(
        F.col("other_feed") == REGISTRY.name, format_tax_id(raw_key, trim=True)
    ).otherwise(raw_key)
    reviews_df = read_table(spark, data_dir, "match_reviews")
    return reviews_df.withColumnRenamed("other_key", "reviewed_key").withColumn(
        "other_key", cleaned_key
    )


def get_latest_labels(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null decision as `label` for each listing-storefront or listing-registration pair."""
    decided_df = reviews_df.filter(
        F.isnotnull("is_match") & F.col("other_feed").isin(DELIVERY.name, REGISTRY.name)
    )
    latest_df = first_per_key(
        decided_df,
        ["cid", "other_feed", "reviewed_key"],
        [F.desc("reviewed_at"), F.desc("review_id")],
    )
    return latest_df.selectExpr(*PAIR_KEY, "reviewed_key", "is_match AS label")


def get_labelled_pairs(reviews_df: DataFrame, feeds: FeedFrames) -> DataFrame:
    """Return the latest labels for pairs whose records both exist in the cleaned feeds."""
    keys_by_feed = {
        feed.name: feeds.get(feed).selectExpr(f"{feed.key} AS other_key")
        for feed in (DELIVERY, REGISTRY)
    }
    labels_df = semi_join(get_latest_labels(reviews_df), feeds.places, "cid")
    return semi_join(
        labels_df, union_tagged(keys_by_feed, "other_feed"), ["other_feed", "other_key"]
    )

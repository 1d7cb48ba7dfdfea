"""Gold layer: the master table, its crosswalks and the coverage report, each built in one pass over the entities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.feeds import DELIVERY, FEEDS, PLACES, REGISTRY, Feed, FeedFrames
from firmweave.operators import coverage
from firmweave.operators.merge import filter_linked
from firmweave.operators.standardize import add_surrogate_key, stamp_lineage
from firmweave.plans import models
from firmweave.plans.bronze import ORIGIN
from firmweave.plans.consolidation import (
    ATTRIBUTES,
    STREET_KEYS,
    AddressKeys,
    consolidate,
    build_weighted_entities,
)
from firmweave.plans.silver import read_clean_feeds, surrogate_column

# The entity column holding each feed's natural key, in the order they are hashed into the master id.
SOURCE_KEYS = {
    DELIVERY: "ifood_slug",
    PLACES: "google_cid",
    REGISTRY: "rfb_document_number",
}
MATCH_POLICY = " ".join(SOURCE_KEYS.values())

MASTER_COLUMNS = ("id", *ATTRIBUTES, "source", *map(surrogate_column, FEEDS))
COVERAGE_KEYS = {feed.origin: surrogate_column(feed) for feed in FEEDS}
REPORTED_AT = "data_atualizacao"


def add_entity_id(entities: DataFrame, output_column: str = "id") -> DataFrame:
    """Add the master id. It is derived only from the three source keys, so a new match changes it."""
    return add_surrogate_key(entities, list(SOURCE_KEYS.values()), output_column)


def to_master_table(entities: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return (
        add_entity_id(entities)
        .withColumnRenamed(ORIGIN, "source")
        .selectExpr(*MASTER_COLUMNS, *keep)
    )


def build_crosswalk(
    entities: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Map master ids to a feed's source key, with one row per entity row where that key is not null."""
    key = SOURCE_KEYS[feed]
    linked = add_entity_id(filter_linked(entities, key), "company_id")
    return linked.select(
        "company_id", key, F.lit(MATCH_POLICY).alias("match_policy"), *keep
    )


def total_counts(weight: str = "1") -> list[Column]:
    by_source = coverage.count_by_source(COVERAGE_KEYS, weight)
    output_order = (DELIVERY, REGISTRY, PLACES)
    return [
        coverage.count_rows(weight=weight).alias("total_geral_empresas"),
        *(
            by_source[feed.origin].alias(f"total_{feed.origin}")
            for feed in output_order
        ),
    ]


def pairwise_counts(weight: str = "1") -> list[Column]:
    return [
        count.alias(f"intersecao_{a}_x_{b}")
        for (a, b), count in coverage.count_pairwise_overlaps(
            COVERAGE_KEYS, weight
        ).items()
    ]


def exclusive_counts(weight: str = "1") -> list[Column]:
    return [
        count.alias(f"apenas_{source}")
        for source, count in coverage.count_exclusive(COVERAGE_KEYS, weight).items()
    ]


def all_sources_count(weight: str = "1") -> Column:
    return coverage.count_in_all_sources(COVERAGE_KEYS, weight).alias(
        "contem_nas_tres_fontes"
    )


def coverage_counts(weight: str = "1") -> list[Column]:
    """Return the report's eleven aggregates. They count entity rows weighted by `weight`, not distinct source records."""
    return [
        *total_counts(weight),
        *pairwise_counts(weight),
        *exclusive_counts(weight),
        all_sources_count(weight),
    ]


def build_coverage_report(
    entities: DataFrame, as_of: datetime | None = None, weight: str = "1"
) -> DataFrame:
    return stamp_lineage(entities.agg(*coverage_counts(weight)), REPORTED_AT, as_of)


def build_gold_tables(
    entities: DataFrame, as_of: datetime | None = None
) -> dict[models.Model, DataFrame]:
    return {
        models.MASTER: to_master_table(entities),
        **{
            model: build_crosswalk(entities, feed)
            for feed, model in models.CROSSWALKS.items()
        },
        models.COVERAGE: build_coverage_report(entities, as_of),
    }


def build_master(feeds: FeedFrames, keys: AddressKeys = STREET_KEYS) -> DataFrame:
    return to_master_table(consolidate(feeds, keys))


def read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the raw tables in `data_dir` into entities without publishing them."""
    return consolidate(read_clean_feeds(spark, data_dir))


def read_weighted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted rows that give the same counts as `read_entities`, with at most two per source row."""
    return build_weighted_entities(read_clean_feeds(spark, data_dir))


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_master_table(read_entities(spark, data_dir))

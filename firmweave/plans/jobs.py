"""Entry points that build and publish one model from the raw tables in `data_dir`.

Each job overwrites its model in the warehouse at `warehouse_dir` (by default, a new warehouse in
shared storage) and returns the published data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.feeds import DELIVERY, PLACES, REGISTRY, Feed
from firmweave.plans import consolidation, gold, models
from firmweave.plans.refresh import Refresh
from firmweave.plans.silver import read_clean, read_clean_feeds
from firmweave.sources import catalog
from firmweave.sources.warehouse import Warehouse


def build_layers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build bronze, silver and gold in that order, and list the twelve models with their row counts."""
    refresh = Refresh(Warehouse(spark, warehouse_dir), raw_dir=data_dir)
    refresh.build()
    return refresh.build_report()


def publish_sql_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the layers and list each model's columns through the SQL catalog, using only the warehouse path."""
    warehouse = Warehouse(spark, warehouse_dir)
    Refresh(warehouse, raw_dir=data_dir).build()
    return catalog.describe(Warehouse(spark, warehouse.root), models.BUILT)


def apply_clerk_verdicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the layers, including matches confirmed in clerical review and excluding rejected ones; return the master."""
    refresh = Refresh(
        Warehouse(spark, warehouse_dir), raw_dir=data_dir, reviews_dir=data_dir
    )
    refresh.build()
    return refresh.read(*models.MASTER)


def type_places(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish the bronze listings view with numeric ratings and coordinates, a coordinate key and lineage."""
    return _publish_typed(spark, data_dir, PLACES, strict)


def type_delivery(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the bronze storefronts view with numeric coordinates, a coordinate key and lineage."""
    return _publish_typed(spark, data_dir, DELIVERY, strict)


def type_registry(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the bronze registrations view with a typed opening date and lineage."""
    return _publish_typed(spark, data_dir, REGISTRY, strict)


def clean_places(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish listings with standardized text, streets, house numbers and postal codes, and a surrogate key."""
    return _publish_cleaned(spark, data_dir, PLACES, warehouse_dir)


def clean_delivery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish storefronts with standardized text, streets, tax ids and postal codes, and a surrogate key."""
    return _publish_cleaned(spark, data_dir, DELIVERY, warehouse_dir)


def clean_registry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish registrations with conformed column names, standardized tax ids and postal codes, and a surrogate key."""
    return _publish_cleaned(spark, data_dir, REGISTRY, warehouse_dir)


def delivery_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated entities that originate from a storefront. Not published separately."""
    return consolidation.build_delivery_entities(read_clean_feeds(spark, data_dir))


def place_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated entities that originate from an unclaimed listing. Not published separately."""
    return consolidation.build_place_entities(read_clean_feeds(spark, data_dir))


def registry_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated entities found only in the registry. Not published separately."""
    feeds = read_clean_feeds(spark, data_dir)
    return consolidation.build_registry_entities(
        feeds, consolidation.build_place_entities(feeds)
    )


def consolidate_entities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all entities from the exact-match cascade, each tagged with its origin feed."""
    return Warehouse(spark, warehouse_dir).publish_table(
        gold.read_entities(spark, data_dir), *models.ENTITIES
    )


def master_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the master table, with each entity's id derived from its source keys."""
    return Warehouse(spark, warehouse_dir).publish_table(
        gold.read_master(spark, data_dir), *models.MASTER
    )


def places_crosswalk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the crosswalk from master id to map listing."""
    return _publish_crosswalk(spark, data_dir, PLACES, warehouse_dir)


def delivery_crosswalk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the crosswalk from master id to delivery storefront."""
    return _publish_crosswalk(spark, data_dir, DELIVERY, warehouse_dir)


def registry_crosswalk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the crosswalk from master id to tax id, including storefront tax ids missing from the registry."""
    return _publish_crosswalk(spark, data_dir, REGISTRY, warehouse_dir)


def coverage_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a single-row report of entity counts for each source, each pair of sources and all three."""
    report = gold.build_coverage_report(
        gold.read_weighted_entities(spark, data_dir), weight=consolidation.WEIGHT
    )
    return Warehouse(spark, warehouse_dir).publish_table(report, *models.COVERAGE)


def _publish_typed(
    spark: SparkSession, data_dir: str, feed: Feed, strict: bool
) -> DataFrame:
    refresh = Refresh(Warehouse(spark), raw_dir=data_dir, strict=strict)
    refresh.publish_views([feed])
    return refresh.read(*models.TYPED[feed])


def _publish_cleaned(
    spark: SparkSession, data_dir: str, feed: Feed, warehouse_dir: str | None
) -> DataFrame:
    return Warehouse(spark, warehouse_dir).publish_table(
        read_clean(spark, data_dir, feed), *models.CLEANED[feed]
    )


def _publish_crosswalk(
    spark: SparkSession, data_dir: str, feed: Feed, warehouse_dir: str | None
) -> DataFrame:
    feeds = read_clean_feeds(spark, data_dir).map(
        consolidation.nullify_descriptive_columns
    )
    crosswalk = gold.build_crosswalk(consolidation.consolidate(feeds, up_to=feed), feed)
    return Warehouse(spark, warehouse_dir).publish_table(
        crosswalk, *models.CROSSWALKS[feed]
    )

"""Entry points for streaming jobs that consume the CDC tables in `data_dir`.

Each job stores its tables and checkpoint under `warehouse_dir`, so a rerun with the same directory
resumes from the checkpoint. Each returns its output table after processing all available input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.changes import history
from firmweave.changes.incremental import IncrementalCoverage
from firmweave.changes.log import CurrentFeedTable
from firmweave.concurrency import run_concurrently, map_concurrently
from firmweave.feeds import DELIVERY, PLACES, REGISTRY, FeedFrames
from firmweave.operators.joins import semi_join
from firmweave.operators.merge import union_all
from firmweave.plans import models
from firmweave.plans.silver import read_clean
from firmweave.sources.keyed_table import KEY, KeyedTable
from firmweave.sources.literals import literal_frame
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import read_raw, read_raw_feeds
from firmweave.sources.warehouse import Warehouse
from firmweave.streaming import transforms
from firmweave.streaming.runner import (
    TriggerConfig,
    append_to_files,
    filter_feed_changes,
    for_each_batch,
    read_all_change_streams,
    read_change_stream,
)

STOREFRONT_LINKS = ("streamed", "storefront_links")
LOCATED_CHANGES = ("streamed", "located_changes")
COORDINATE_MATCHES = ("streamed", "coordinate_matches")
HOURLY_VOLUME = ("streamed", "hourly_volume")
STATUS_CHANGES = ("streamed", "status_changes")
CLOSURE_ALERTS = ("streamed", "closure_alerts")
CURRENT_COVERAGE = ("streamed", models.COVERAGE.name)

_LINK_COLUMNS = "change_id bigint, slug string, cnpj string, has_rfb boolean, cid string, match_rule string"
_MATCH_COLUMNS = "delivery_change_id bigint, places_change_id bigint, slug string, cid string, lat_lon string, matched_at timestamp"
_ALERT_COLUMNS = "change_id bigint, cnpj string, changed_at timestamp, deleted boolean, status string, storefronts bigint"


def stream_clean_places(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean and deduplicate incoming listing changes and append them to a file sink."""
    cleaned = transforms.clean_upserts(
        PLACES, read_change_stream(spark, data_dir, PLACES, trigger)
    )
    return append_to_files(
        cleaned, Warehouse(spark, warehouse_dir), "cleaned_places", trigger
    )


def stream_current_storefronts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest version of each storefront, handling late, duplicate and out-of-order changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    storefronts = CurrentFeedTable(warehouse, DELIVERY)
    storefronts.start_from(read_raw(spark, data_dir, DELIVERY))
    changes = read_change_stream(spark, data_dir, DELIVERY, trigger)
    for_each_batch(
        changes,
        warehouse,
        "current_storefronts",
        trigger,
        lambda batch, _: storefronts.merge(batch),
    )
    return storefronts.read()


def stream_link_storefronts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Link each incoming storefront change to the registry and listing snapshots."""
    warehouse = Warehouse(spark, warehouse_dir)
    places = read_clean(spark, data_dir, PLACES)
    lookups = run_concurrently(
        spark,
        lambda: materialize(transforms.build_coordinate_lookup(places)),
        lambda: materialize(
            transforms.build_tax_id_lookup(
                places, read_clean(spark, data_dir, REGISTRY)
            )
        ),
    )

    def append_links(batch: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(
            transforms.link_storefronts(batch, *lookups), *STOREFRONT_LINKS, batch_id
        )

    cleaned = transforms.clean_upserts(
        DELIVERY, read_change_stream(spark, data_dir, DELIVERY, trigger)
    )
    match_keys = cleaned.select("change_id", "slug", "cnpj", "lat_lon")
    warehouse.declare(_LINK_COLUMNS, *STOREFRONT_LINKS)
    for_each_batch(match_keys, warehouse, "storefront_links", trigger, append_links)
    return warehouse.read(*STOREFRONT_LINKS)


def stream_match_by_coordinates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match streaming storefront and listing changes that share coordinates and are at most a week apart.

    Late data must never cause a missed match, so the full deduplicated change history is stored in a table.
    Each micro-batch is joined to that history on coordinates, with skewed keys spread out according to their load.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def append_matches(batch: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            *LOCATED_CHANGES,
            batch_id,
        )
        stored = materialize(
            semi_join(warehouse.read(*LOCATED_CHANGES), batch, "lat_lon")
        )
        new = stored.filter(F.col("batch_id") == batch_id)
        old = stored.filter(F.col("batch_id") < batch_id)
        matches = map_concurrently(
            spark,
            lambda sides: transforms.match_by_coordinates(*sides),
            [(new, stored), (old, new)],
        )
        warehouse.append_batch(union_all(matches), *COORDINATE_MATCHES, batch_id)

    located_changes = union_all(
        transforms.get_located_changes(
            feed, read_change_stream(spark, data_dir, feed, trigger)
        )
        for feed in (DELIVERY, PLACES)
    )
    warehouse.declare(_MATCH_COLUMNS, *COORDINATE_MATCHES)
    for_each_batch(
        located_changes, warehouse, "coordinate_matches", trigger, append_matches
    )
    return warehouse.read(*COORDINATE_MATCHES)


def stream_change_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count changes per feed and hour, reporting those more than two days late separately."""
    warehouse = Warehouse(spark, warehouse_dir)

    def publish_counts(counts: DataFrame, _: int) -> None:
        warehouse.publish_table(counts, *HOURLY_VOLUME)

    # The table has three rows per hour regardless of input volume, so each micro-batch overwrites it in full.
    volume = transforms.hourly_volume(read_all_change_streams(spark, data_dir, trigger))
    warehouse.declare(volume.schema, *HOURLY_VOLUME)
    for_each_batch(
        volume,
        warehouse,
        "hourly_volume",
        trigger,
        publish_counts,
        output_mode="complete",
    )
    return warehouse.read(*HOURLY_VOLUME)


def stream_registry_closures(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit an alert when an active registration becomes inactive, including its storefront count.

    A late change can add or retract an alert, so each micro-batch recomputes the alerts for the
    affected tax IDs from their stored history.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = (read_clean(spark, data_dir, feed) for feed in (REGISTRY, DELIVERY))
    baseline = materialize(history.closure_baseline(*snapshots))
    if not KeyedTable.is_published(warehouse, *CLOSURE_ALERTS):
        empty_alerts = literal_frame(spark, [], f"{_ALERT_COLUMNS}, {KEY} string")
        KeyedTable.stage(warehouse, *CLOSURE_ALERTS, empty_alerts).commit()

    def recompute_alerts(batch: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(batch, *STATUS_CHANGES, batch_id)
        affected_dfs = (
            semi_join(df, batch, "cnpj")
            for df in (warehouse.read(*STATUS_CHANGES), baseline)
        )
        alerts = materialize(
            history.closures(*affected_dfs).withColumn(KEY, F.col("cnpj"))
        )
        KeyedTable.open(warehouse, *CLOSURE_ALERTS).replacing(
            alerts, batch.selectExpr(f"cnpj AS {KEY}")
        ).commit()

    changes = history.status_changes(
        read_change_stream(spark, data_dir, REGISTRY, trigger)
    )
    for_each_batch(changes, warehouse, "closure_alerts", trigger, recompute_alerts)
    return warehouse.read(*CLOSURE_ALERTS)


def stream_coverage_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the coverage report's business counts from each micro-batch of all three feeds."""
    warehouse = Warehouse(spark, warehouse_dir)
    coverage = IncrementalCoverage(warehouse)
    coverage.store_feeds(read_raw_feeds(spark, data_dir))

    def update(batch: DataFrame, _: int) -> None:
        coverage.apply(FeedFrames.of(lambda feed: filter_feed_changes(feed, batch)))

    for_each_batch(
        read_all_change_streams(spark, data_dir, trigger),
        warehouse,
        "current_coverage",
        trigger,
        update,
    )
    coverage.store_master()
    return warehouse.read(*CURRENT_COVERAGE)

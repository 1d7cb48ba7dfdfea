"""Persist entity clusters in a warehouse and update them incrementally with new record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmweave.changes.log import IS_NOT_DELETED
from firmweave.clustering import entities
from firmweave.feeds import FeedFrames
from firmweave.operators.joins import anti_join
from firmweave.operators.sieve import bloom_semi_join
from firmweave.plans.silver import clean_raw
from firmweave.sources.scratch import materialize, scratch_scope
from firmweave.sources.warehouse import Warehouse

CLUSTERS = ("gold", "entity_clusters")
LINK_KEYS = ("silver", "link_keys")


def store_clusters(warehouse: Warehouse, feeds: FeedFrames) -> DataFrame:
    """Cluster cleaned snapshots and publish the result, storing their link keys for incremental matching."""
    warehouse.append_batch(entities.link_keys(feeds), *LINK_KEYS, batch_id=0)
    with scratch_scope():
        clusters = entities.cluster_records(
            entities.record_ids(feeds), warehouse.read(*LINK_KEYS)
        )
        return warehouse.publish_table(
            clusters.select("record_id", "cluster_id"), *CLUSTERS
        )


def extend_stored_clusters(warehouse: Warehouse, changes: FeedFrames) -> DataFrame:
    """Add the record versions in `changes` to the stored clusters. Replaying changes causes no further merges."""
    upserts = changes.map(lambda feed, df: clean_raw(feed, df.filter(IS_NOT_DELETED)))
    with scratch_scope():
        stored_keys = warehouse.read(*LINK_KEYS)
        batch_keys = materialize(entities.link_keys(upserts).distinct())
        new_keys = anti_join(
            batch_keys,
            bloom_semi_join(stored_keys, batch_keys, "record_id"),
            batch_keys.columns,
        )
        warehouse.append_batch(
            new_keys, *LINK_KEYS, batch_id=warehouse.require(*LINK_KEYS).number + 1
        )
        clusters = entities.extend_clusters(
            warehouse.read(*CLUSTERS),
            stored_keys,
            entities.record_ids(upserts),
            batch_keys,
        )
        return warehouse.publish_table(clusters, *CLUSTERS)

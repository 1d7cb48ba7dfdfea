"""Apply a feed's change log. The latest change per key, by `changed_at` then `change_id`, replaces all its rows.

An `op` of 'delete' deletes the key; any other value is a full-record upsert. Changes may arrive late,
out of order or more than once. Changes with a null key are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.feeds import Feed
from firmweave.operators.merge import filter_linked, union_all, union_tagged
from firmweave.operators.ranking import first_per_key
from firmweave.operators.sieve import bloom_anti_join, bloom_semi_join
from firmweave.plans.suppression import suppress_erased_records
from firmweave.sources.keyed_table import KEY, KeyedTable
from firmweave.sources.scratch import materialize
from firmweave.sources.warehouse import Warehouse

# Metadata of the change that produced each stored row. Deletes are kept as tombstones, so that a
# late-arriving older change can't reinsert the key.
CDC_METADATA_COLUMNS = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp",
}
IS_NOT_DELETED = "op IS DISTINCT FROM 'delete'"


def change_schema(feed: Feed) -> str:
    columns = {
        **CDC_METADATA_COLUMNS,
        "received_at": "timestamp",
        **dict.fromkeys(feed.columns, "string"),
    }
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def latest_first_order() -> list[Column]:
    return [F.desc_nulls_last("changed_at"), F.desc_nulls_last("change_id")]


def with_natural_key(feed: Feed, raw: DataFrame) -> DataFrame:
    return raw.withColumn(KEY, feed.natural_key())


def as_snapshot(feed: Feed, raw: DataFrame) -> DataFrame:
    """Add the natural key and null CDC metadata to raw rows, so that any change supersedes them."""
    return with_natural_key(feed, raw).withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in CDC_METADATA_COLUMNS.items()
        }
    )


def get_latest_changes(
    feed: Feed, changes: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    return first_per_key(
        filter_linked(with_natural_key(feed, changes), KEY),
        [KEY, *extra_keys],
        latest_first_order(),
    )


def apply_changes(feed: Feed, raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the raw feed with all `changes` applied."""
    unchanged = bloom_anti_join(
        with_natural_key(feed, raw), with_natural_key(feed, changes), KEY
    )
    return union_all(
        [unchanged, get_latest_changes(feed, changes).filter(IS_NOT_DELETED)]
    ).selectExpr(*feed.columns)


def union_with_stored_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union incoming keyed changes with the stored rows for those keys, tagging each row's origin in `standing`."""
    incoming = filter_linked(incoming, KEY).selectExpr(*stored.columns)
    return union_tagged(
        {"stored": bloom_semi_join(stored, incoming, KEY), "arriving": incoming},
        "standing",
    )


def filter_newer_changes(candidates: DataFrame) -> DataFrame:
    """Return the latest incoming change per key, unless the same or a newer change is already stored."""
    latest = first_per_key(
        candidates, [KEY], [*latest_first_order(), F.expr("standing = 'arriving'")]
    )
    return latest.filter("standing = 'arriving'").drop("standing")


class CurrentFeedTable:
    """Persisted current state of a raw feed. Merging changes is idempotent and order-independent."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.warehouse = warehouse
        self.feed = feed
        self.table = ("current", feed.raw_table)

    def start_from(self, raw: DataFrame) -> None:
        """Initialize the table from a snapshot, unless it already exists."""
        if self.warehouse.latest(*self.table) is None:
            snapshot = as_snapshot(
                self.feed, suppress_erased_records(self.warehouse, self.feed, raw)
            )
            KeyedTable.stage(
                self.warehouse,
                *self.table,
                snapshot,
                hidden=["op", "changed_at"],
                live=IS_NOT_DELETED,
            ).commit()

    def merge(self, changes: DataFrame, fold: bool = False) -> None:
        """Apply upserts and deletes. `fold` compacts the result into a single table, as after a large batch."""
        table = KeyedTable.open(self.warehouse, *self.table)
        incoming = with_natural_key(
            self.feed, suppress_erased_records(self.warehouse, self.feed, changes)
        )
        table.replacing(
            materialize(
                filter_newer_changes(union_with_stored_rows(table.read(), incoming))
            ),
            fold=fold,
        ).commit()

    def read(self) -> DataFrame:
        """Return the non-deleted rows, each with the `change_id` that produced it (null for snapshot rows)."""
        return self.warehouse.read(*self.table)

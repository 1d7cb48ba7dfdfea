"""Suppression of erased records. The warehouse stores only a digest of each erased key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.feeds import DELIVERY, FEEDS, REGISTRY, Feed
from firmweave.functions.identifiers import format_tax_id, repair_tax_id
from firmweave.operators.joins import anti_join, flag_matching
from firmweave.operators.merge import distinct_keys
from firmweave.sources.warehouse import Warehouse

ERASED_KEYS = ("privacy", "erased_keys")


def key_digest(feed: Feed, key: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{feed.name}:"), key), 256)


def get_requested_key_digests(requests_df: DataFrame) -> DataFrame:
    """Return one `digest` per distinct requested (`feed`, `source_key`) pair. Tax ids may be in any format."""
    keys = {
        feed: (
            _normalize_tax_id("source_key") if feed is REGISTRY else F.col("source_key")
        )
        for feed in FEEDS
    }
    digest = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, key_digest(feed, key))
            for feed, key in keys.items()
        )
    )
    return distinct_keys("digest", requests_df.select(digest.alias("digest")))


def raw_digests(feed: Feed) -> tuple[list[Column], list[Column]]:
    """Return the (natural key digests, referenced tax id digests) for a raw row or change record."""
    tax_id_digests = [
        key_digest(REGISTRY, key)
        for key in (
            _normalize_tax_id("cnpj"),
            format_tax_id("cnpj", trim=feed is REGISTRY),
        )
    ]
    if feed is REGISTRY:
        return tax_id_digests, []
    return [key_digest(feed, F.col(feed.key))], (
        tax_id_digests if feed is DELIVERY else []
    )


def flag_erased(
    df: DataFrame, digests: list[Column], erased_df: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean column that is true when any of the digests appears in `erased_df`."""
    df = df.withColumn(output_column, F.lit(False))
    for digest in digests:
        flagged_df = flag_matching(
            df.withColumn("_digest", digest), erased_df, {"_digest": "digest"}, "_named"
        )
        df = flagged_df.withColumn(
            output_column, F.col(output_column) | F.col("_named")
        ).drop("_digest", "_named")
    return df


def is_suppression_active(warehouse: Warehouse) -> bool:
    return warehouse.latest(*ERASED_KEYS) is not None


def suppress_erased_records(
    warehouse: Warehouse, feed: Feed, df: DataFrame
) -> DataFrame:
    """Drop raw rows or changes with erased keys. Storefronts referencing an erased tax id are kept with a null `cnpj`."""
    if not is_suppression_active(warehouse):
        return df
    erased_df, (natural_key_digests, foreign_key_digests) = warehouse.read(
        *ERASED_KEYS
    ), raw_digests(feed)
    for digest in natural_key_digests:
        df = anti_join(
            df.withColumn("_digest", digest), erased_df, {"_digest": "digest"}
        ).drop("_digest")
    if foreign_key_digests:
        flagged_df = flag_erased(df, foreign_key_digests, erased_df, "_cites")
        df = flagged_df.withColumn("cnpj", F.expr("if(_cites, NULL, cnpj)")).drop(
            "_cites"
        )
    return df


def _normalize_tax_id(column: str) -> Column:
    return format_tax_id(repair_tax_id(column))

"""Master table audits: source reconciliation, duplicate ids, field provenance and linkage accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmweave.feeds import DELIVERY, PLACES, REGISTRY, Feed, FeedFrames
from firmweave.functions.text import normalize_text
from firmweave.operators.joins import flag_matching, link, lookup
from firmweave.operators.merge import (
    nullify_columns,
    filter_linked,
    select_with_prefix,
    union_tagged,
)
from firmweave.operators.ranking import top_n_per_key
from firmweave.plans import consolidation
from firmweave.plans.gold import SOURCE_KEYS
from firmweave.sources.literals import literal_frame
from firmweave.sources.scratch import materialize

TRACED_FIELDS = ("name", *consolidation.ADDRESS_FIELDS)
COMPARED_FIELDS = (
    "street_name",
    "street_number",
    "district",
    "city",
    "state",
    "zipcode",
)
_STOREFRONT_KEYS = ("cnpj", "lat_lon", *consolidation.STREET_KEYS.columns)
_PRESENCE_ONLY_COLUMNS = (
    "name",
    "real_name",
    "district",
    "city",
    "state",
    "zipcode",
    "cep",
)


def _explode_source_keys_sql(
    feeds: Sequence[Feed], feed_column: str, key_column: str
) -> str:
    """Build a `stack` expression that unpivots a master row's source keys into one row per feed."""
    pairs = ", ".join(f"'{feed.name}', {SOURCE_KEYS[feed]}" for feed in feeds)
    return f"stack({len(feeds)}, {pairs}) AS ({feed_column}, {key_column})"


def reconcile(feeds: FeedFrames, master_df: DataFrame) -> DataFrame:
    """Classify each source key by how it appears in the master: lost, split across origins, repeated or once."""
    key_columns = ["feed", "source_key"]
    keys_by_feed = {
        feed.name: df.selectExpr(f"{feed.key} AS source_key")
        for feed, df in feeds.items()
    }
    source_keys_df = union_tagged(keys_by_feed, "feed")
    input_counts_df = (
        filter_linked(source_keys_df, "source_key")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("input_rows"))
    )
    origin_bit = F.coalesce(
        *(
            F.when(F.col("source") == feed.origin, 1 << n)
            for n, feed in enumerate(SOURCE_KEYS)
        )
    )
    master_counts_df = (
        filter_linked(
            master_df.selectExpr(
                "id",
                "source",
                _explode_source_keys_sql(list(SOURCE_KEYS), *key_columns),
            ),
            "source_key",
        )
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("master_rows"),
            F.count_distinct("id").alias("master_ids"),
            F.bit_count(F.bit_or(origin_bit)).alias("origins"),
        )
    )
    status_expr = """CASE WHEN master_rows = 0 THEN 'lost' WHEN origins > 1 THEN 'split'
                   WHEN master_rows > 1 THEN 'repeated' ELSE 'once' END AS fate"""
    reconciled_df = input_counts_df.join(master_counts_df, key_columns, "left").fillna(
        0
    )
    return reconciled_df.selectExpr(
        *key_columns, "input_rows", "master_rows", "master_ids", status_expr
    )


def find_duplicate_ids(master_df: DataFrame) -> DataFrame:
    """Return the duplicate ids and the columns that differ between their rows."""
    duplicate_ids_df = materialize(
        master_df.groupBy("id").count().filter("count > 1").select("id")
    )
    # Unlike a semi-join, an inner join isn't pushed down into each branch of the master's union.
    versions_df = (
        lookup(master_df, duplicate_ids_df, "id", "inner")
        .groupBy(*master_df.columns)
        .count()
    )
    differing_columns_sql = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1, '{name}', NULL)"
        for name in sorted(set(master_df.columns) - {"id"})
    )
    return (
        versions_df.groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.expr(
                f"array_compact(array({differing_columns_sql})) AS differing_columns"
            ),
        )
        .filter("row_count > 1")
    )


def _source_feed(origin: Feed, field: str) -> Column:
    """Return the feed of the first non-null candidate column, identified by the column's prefix."""
    candidate_columns = consolidation.PRIORITIES[origin][field]
    return F.coalesce(
        *(
            F.when(F.isnotnull(name), name.partition("_")[0])
            for name in candidate_columns
        ),
        F.lit("none"),
    )


def _presence_marker(name: str) -> Column:
    return F.when(F.isnotnull(name), "").alias(name)


def _mask_descriptive_columns(_: Feed, cleaned_df: DataFrame) -> DataFrame:
    """Mask all but the storefront join keys. Names and localities keep only their nullness, which determines provenance."""
    masked_df = nullify_columns(
        cleaned_df,
        (
            name
            for name in cleaned_df.columns
            if name not in (*_STOREFRONT_KEYS, *_PRESENCE_ONLY_COLUMNS)
        ),
    )
    return masked_df.select(
        *(
            _presence_marker(name) if name in _PRESENCE_ONLY_COLUMNS else name
            for name in cleaned_df.columns
        )
    )


def compute_field_provenance(feeds: FeedFrames) -> DataFrame:
    """Count how often each feed supplied each name and address field, grouped by business origin."""
    # Text values break ties between a listing's rows, so link the listings before masking.
    linked_listings_df = consolidation.link_unclaimed_places(feeds)
    candidate_columns = dict.fromkeys(
        name
        for field in TRACED_FIELDS
        for name in consolidation.PRIORITIES[PLACES][field]
    )
    matched_tax_id = F.col("registry_cnpj").alias(SOURCE_KEYS[REGISTRY])
    listings_df = materialize(
        linked_listings_df.select(
            matched_tax_id, *map(_presence_marker, candidate_columns)
        )
    )
    masked_feeds = feeds.map(_mask_descriptive_columns)
    linked_by_origin = {
        DELIVERY: consolidation.link_storefronts(masked_feeds),
        PLACES: listings_df,
        REGISTRY: consolidation.prepare_unclaimed_registrations(
            masked_feeds, listings_df
        ),
    }
    provenance_by_origin = {
        origin.origin: df.select(
            *(_source_feed(origin, name).alias(name) for name in TRACED_FIELDS)
        )
        for origin, df in linked_by_origin.items()
    }
    return (
        union_tagged(provenance_by_origin, "source")
        .unpivot("source", list(TRACED_FIELDS), "field_name", "supplier")
        .groupBy("source", "field_name", "supplier")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("source", "field_name")),
        )
    )


def find_source_conflicts(delivery_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Find address fields that differ between a storefront and its registration, flagging spelling-only conflicts."""
    storefronts_df = (
        filter_linked(delivery_df, "slug")
        .select("slug", "cnpj", *COMPARED_FIELDS)
        .distinct()
    )
    conformed_df = registry_df.withColumnRenamed("cep", "zipcode")
    registrations_df = select_with_prefix(
        conformed_df, "registry", ["cnpj", *COMPARED_FIELDS]
    ).distinct()
    stack_args = ", ".join(
        f"'{name}', {name}, registry_{name}" for name in COMPARED_FIELDS
    )
    is_normalized_match = F.equal_null(
        normalize_text("delivery_value"), normalize_text("registry_value")
    )
    return (
        link(storefronts_df, registrations_df, {"cnpj": "registry_cnpj"}, "inner")
        .selectExpr("slug", "cnpj", f"stack({len(COMPARED_FIELDS)}, {stack_args})")
        .toDF("slug", "cnpj", "field_name", "delivery_value", "registry_value")
        .filter("delivery_value != registry_value")
        .distinct()
        .withColumn(
            "kind", F.when(is_normalized_match, "spelling").otherwise("different")
        )
    )


def evaluate_links(master_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Compute precision and recall of the master's links from listings to each other feed, using labelled pairs."""
    other_feeds = (DELIVERY, REGISTRY)
    links_df = master_df.selectExpr(
        "google_cid AS cid",
        _explode_source_keys_sql(other_feeds, "other_feed", "other_key"),
    )
    predictions_df = flag_matching(
        labelled_df, links_df, ["cid", "other_feed", "other_key"], "linked"
    )
    feed_placeholders_df = literal_frame(
        master_df.sparkSession,
        [(feed.name,) for feed in other_feeds],
        "other_feed string",
    )
    return (
        predictions_df.unionByName(feed_placeholders_df, allowMissingColumns=True)
        .groupBy("other_feed")
        .agg(
            F.expr("count_if(linked AND label) AS true_positives"),
            F.expr("count_if(linked AND NOT label) AS false_positives"),
            F.expr("count_if(NOT linked AND label) AS false_negatives"),
            F.expr("count_if(NOT linked AND NOT label) AS true_negatives"),
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS link_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS link_recall",
        )
    )


def stratified_sample(master_df: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample the lowest ids per origin and state, with weights. Ids are hashes, so this is a reproducible random sample."""
    population_df = materialize(
        master_df.select(
            F.struct("source", "address_state").alias("stratum"), "id"
        ).distinct()
    )
    stratum_sizes_df = population_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    sample_df = top_n_per_key(population_df, ["stratum"], ["id"], per_stratum, "draw")
    return sample_df.join(stratum_sizes_df, "stratum").selectExpr(
        "stratum.*",
        "id",
        "draw",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )

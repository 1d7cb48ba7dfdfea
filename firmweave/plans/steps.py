"""Individual refresh steps over the raw tables in `data_dir`.

Each step runs the same operators as the models, so an unexpected master row can be traced
to the rule that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.feeds import DELIVERY, PLACES, REGISTRY
from firmweave.operators import merge, standardize
from firmweave.operators.joins import semi_join
from firmweave.operators.ranking import nulls_last, add_row_numbers
from firmweave.plans import bronze, consolidation, gold, models, silver
from firmweave.plans.refresh import Refresh
from firmweave.plans.silver import read_clean, read_clean_feeds
from firmweave.sources import catalog
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import read_raw
from firmweave.sources.warehouse import Warehouse


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed listings as a view, and query it by name in SQL."""
    refresh = Refresh(Warehouse(spark), raw_dir=data_dir)
    refresh.publish_views([PLACES])
    return catalog.query(
        refresh.warehouse,
        "SELECT cid, rating, rating_count, lat_lon FROM bronze.stg_google",
    )


def publish_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse's raw storefront table with the data in `data_dir`."""
    return Warehouse(spark, warehouse_dir).publish_table(
        read_raw(spark, data_dir, DELIVERY), *models.RAW[DELIVERY]
    )


def scan_layer_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned registry, then read its statuses by layer and table name, as a downstream job would."""
    writer = Warehouse(spark, warehouse_dir)
    writer.publish_table(
        read_clean(spark, data_dir, REGISTRY), *models.CLEANED[REGISTRY]
    )
    return (
        Warehouse(spark, writer.root)
        .read(*models.CLEANED[REGISTRY])
        .select("cnpj", "status")
    )


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's key with the load timestamp and source system."""
    keys_df = read_raw(spark, data_dir, PLACES).select("cid")
    return standardize.stamp_lineage(
        keys_df, bronze.LOADED_AT, **{bronze.ORIGIN: PLACES.origin}
    )


def add_coordinate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's coordinates and the string join key derived from them."""
    typed_df = standardize.convert_columns(
        read_raw(spark, data_dir, PLACES), bronze.converters(PLACES)
    )
    return standardize.add_coordinate_key(
        typed_df.select("cid", "latitude", "longitude")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase and trim each storefront's name, category and locality."""
    text_columns = ["name", "category", "district", "city", "state"]
    return standardize.normalize_text(
        read_raw(spark, data_dir, DELIVERY).select("slug", *text_columns), text_columns
    )


def expand_street_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's street name before and after expanding the `R.` abbreviation."""
    streets_df = read_raw(spark, data_dir, PLACES).selectExpr(
        "cid", "street_name AS raw_street_name", "street_name"
    )
    return standardize.expand_street_prefix(streets_df, "street_name")


def split_house_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's house number into digits and complement, keeping the raw value."""
    numbers_df = read_raw(spark, data_dir, PLACES).selectExpr(
        "cid", "street_number AS raw_number", "street_number"
    )
    return standardize.split_house_number(numbers_df, "street_number")


def standardize_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's postal code before and after formatting."""
    postal_codes_df = read_raw(spark, data_dir, PLACES).selectExpr(
        "cid", "zipcode AS raw_zipcode", "zipcode"
    )
    return standardize.standardize_postal_codes(postal_codes_df, "zipcode")


def standardize_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storefront's tax id before and after formatting."""
    tax_ids_df = read_raw(spark, data_dir, DELIVERY).selectExpr(
        "slug", "cnpj AS raw_cnpj", "cnpj"
    )
    return standardize.standardize_tax_ids(tax_ids_df, "cnpj")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw registry columns to match the other feeds."""
    return standardize.conform_columns(
        read_raw(spark, data_dir, REGISTRY), silver.REGISTRY_COLUMN_MAPPING
    )


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's natural and surrogate keys."""
    keys_df = read_raw(spark, data_dir, PLACES).select("cid")
    return standardize.add_surrogate_key(
        keys_df, ["cid"], silver.surrogate_column(PLACES)
    )


def flag_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join storefronts to the registry on tax id and flag the matched rows."""
    linked_df = consolidation.link_by_tax_id(
        read_clean(spark, data_dir, DELIVERY), read_clean(spark, data_dir, REGISTRY)
    )
    return merge.flag_matched(linked_df, "registry_cnpj", "has_rfb").select(
        "delivery_slug", "delivery_cnpj", "has_rfb"
    )


def link_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each storefront to all listings at its coordinates."""
    storefronts_df = merge.select_with_prefix(
        read_clean(spark, data_dir, DELIVERY), "delivery", ["slug", "lat_lon"]
    )
    linked_df = consolidation.link_by_coordinates(
        storefronts_df, read_clean(spark, data_dir, PLACES)
    )
    return linked_df.select(
        "delivery_slug", "delivery_lat_lon", "near_cid", "near_name"
    )


def link_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each storefront to all listings at its registered address."""
    feeds = read_clean_feeds(spark, data_dir)
    delivery_registry_df = materialize(
        consolidation.link_by_tax_id(feeds.delivery, feeds.registry)
    )
    linked_df = consolidation.link_by_address(delivery_registry_df, feeds.places)
    return linked_df.select(
        "delivery_slug",
        "registry_street_name",
        "registry_street_number",
        "fallback_cid",
    )


def apply_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked storefront's candidate names from the three feeds, and the surviving name."""
    candidate_columns = consolidation.PRIORITIES[DELIVERY]["name"]
    linked_df = consolidation.link_storefronts(
        read_clean_feeds(spark, data_dir)
    ).select("delivery_slug", *candidate_columns)
    return merge.apply_survivorship(linked_df, {"name": candidate_columns})


def get_places_matched_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys of listings that match a storefront on coordinates."""
    return merge.distinct_keys(
        "cid",
        consolidation.claimed_by_coordinates(
            *_read_places_and_delivery(spark, data_dir)
        ),
    )


def get_places_matched_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys of listings that match a storefront's own street name and number."""
    return merge.distinct_keys(
        "cid",
        consolidation.claimed_by_address(*_read_places_and_delivery(spark, data_dir)),
    )


def union_matched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of listings that match a storefront on either coordinates or address."""
    return consolidation.claimed_cids(*_read_places_and_delivery(spark, data_dir))


def get_unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of listings that match no storefront on coordinates or address."""
    unmatched_df = consolidation.get_unclaimed_places(
        *_read_places_and_delivery(spark, data_dir)
    )
    return unmatched_df.select(
        "cid", "name", "street_name", "street_number", "district"
    )


def link_by_address_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join unmatched listing rows to the registry on street name, number and district."""
    feeds = read_clean_feeds(spark, data_dir)
    unmatched_df = materialize(
        consolidation.get_unclaimed_places(feeds.places, feeds.delivery)
    )
    return consolidation.link_by_address_district(unmatched_df, feeds.registry).select(
        "places_cid", "registry_cnpj"
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each unmatched listing's registry candidates by tax id, nulls last."""
    candidates_df = link_by_address_district(spark, data_dir)
    return add_row_numbers(
        candidates_df, ["places_cid"], nulls_last("registry_cnpj"), "position"
    )


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked registry candidate for each unmatched listing."""
    return consolidation.link_unclaimed_places(
        read_clean_feeds(spark, data_dir)
    ).select("places_cid", "registry_cnpj")


def get_distinct_matched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct registry tax ids selected for listings with no storefront match."""
    return merge.distinct_keys("registry_cnpj", select_best_candidate(spark, data_dir))


def get_registry_matched_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct registry tax ids referenced by a storefront."""
    matched_df = semi_join(
        read_clean(spark, data_dir, REGISTRY),
        read_clean(spark, data_dir, DELIVERY),
        "cnpj",
    )
    return merge.distinct_keys("cnpj", matched_df)


def get_unmatched_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows that are not linked to a storefront or a listing."""
    feeds = read_clean_feeds(spark, data_dir)
    unmatched_df = consolidation.get_unclaimed_registrations(
        feeds.registry, feeds.delivery, consolidation.build_place_entities(feeds)
    )
    return unmatched_df.select("cnpj", "real_name", "status")


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the keys and names of all cleaned feeds, tagged by source. Other sources' key columns are null."""
    dfs_by_source = {
        feed.origin: df.select("name", feed.key)
        for feed, df in read_clean_feeds(spark, data_dir).items()
    }
    return merge.union_tagged(dfs_by_source, bronze.ORIGIN)


def add_entity_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's three source keys and the entity id derived from them."""
    return gold.add_entity_id(
        gold.read_entities(spark, data_dir).select(*gold.SOURCE_KEYS.values())
    )


def filter_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source keys of the businesses that have a listing."""
    return merge.filter_linked(
        gold.read_entities(spark, data_dir), "google_cid"
    ).select(*gold.SOURCE_KEYS.values())


def coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses overall and per source."""
    return gold.read_weighted_entities(spark, data_dir).agg(
        *gold.total_counts(consolidation.WEIGHT)
    )


def coverage_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses shared by each pair of sources."""
    return gold.read_weighted_entities(spark, data_dir).agg(
        *gold.pairwise_counts(consolidation.WEIGHT)
    )


def coverage_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses exclusive to each source."""
    return gold.read_weighted_entities(spark, data_dir).agg(
        *gold.exclusive_counts(consolidation.WEIGHT)
    )


def coverage_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses present in all three sources."""
    return gold.read_weighted_entities(spark, data_dir).agg(
        gold.all_sources_count(consolidation.WEIGHT)
    )


def _read_places_and_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_clean(spark, data_dir, PLACES), read_clean(spark, data_dir, DELIVERY)

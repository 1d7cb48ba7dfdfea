"""Silver layer: standardize each feed for exact matching and add a surrogate key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmweave.concurrency import map_concurrently
from firmweave.feeds import DELIVERY, FEEDS, PLACES, REGISTRY, Feed, FeedFrames
from firmweave.operators import standardize
from firmweave.plans.bronze import LOADED_AT, ORIGIN, cast_columns
from firmweave.sources.tables import read_raw

CLEANED_AT = "data_processamento_silver"
# The normalized status value of an active registration.
ACTIVE = "ATIVA"

# Maps registry column names to the naming used by the other two feeds.
REGISTRY_COLUMN_MAPPING = {
    "razao_social": "real_name",
    "nome_fantasia": "name",
    "logradouro": "street_name",
    "numero": "street_number",
    "complemento": "complement",
    "bairro": "district",
    "municipio": "city",
    "uf": "state",
    "descricao_cnae": "cnae_description",
    "situacao_cadastral": "status",
}

# The columns of each cleaned table, in output order.
CLEAN_COLUMNS = {
    PLACES: (
        "sk_google",
        "cid",
        "name",
        "place_type",
        "street_name",
        "street_number",
        "complement",
        "district",
        "city",
        "state",
        "zipcode",
        "phone",
        "rating",
        "rating_count",
        "is_operational",
        "latitude",
        "longitude",
        LOADED_AT,
        "lat_lon",
        ORIGIN,
        CLEANED_AT,
    ),
    DELIVERY: (
        "sk_ifood",
        "slug",
        "name",
        "category",
        "cnpj",
        "street_number",
        "street_name",
        "complement",
        "district",
        "city",
        "state",
        "zipcode",
        "phone",
        "latitude",
        "longitude",
        "lat_lon",
        LOADED_AT,
        ORIGIN,
        CLEANED_AT,
    ),
    REGISTRY: (
        "sk_rfb",
        "cnpj",
        "real_name",
        "name",
        "street_name",
        "street_number",
        "complement",
        "district",
        "city",
        "state",
        "cep",
        "cnae_principal",
        "cnae_description",
        "status",
        "data_abertura",
        LOADED_AT,
        ORIGIN,
        CLEANED_AT,
    ),
}


def _standardize_places(typed: DataFrame) -> DataFrame:
    return (
        typed.transform(
            standardize.normalize_text,
            ["name", "place_type", "district", "city", "state"],
        )
        .transform(standardize.expand_street_prefix, "street_name")
        .transform(standardize.split_house_number, "street_number")
        .transform(standardize.standardize_postal_codes, "zipcode")
    )


def _standardize_delivery(typed: DataFrame) -> DataFrame:
    text_columns = [
        "name",
        "category",
        "street_number",
        "complement",
        "district",
        "city",
        "state",
    ]
    return (
        typed.transform(standardize.normalize_text, text_columns)
        .transform(standardize.expand_street_prefix, "street_name")
        .transform(standardize.standardize_tax_ids, "cnpj")
        .transform(standardize.standardize_postal_codes, "zipcode")
    )


def _standardize_registry(typed: DataFrame) -> DataFrame:
    text_columns = [
        name for name in REGISTRY_COLUMN_MAPPING.values() if name != "street_number"
    ]
    return (
        typed.transform(standardize.conform_columns, REGISTRY_COLUMN_MAPPING)
        .transform(standardize.normalize_text, text_columns)
        .transform(standardize.standardize_tax_ids, "cnpj", trim=True)
        .transform(standardize.standardize_postal_codes, "cep", trim=True)
    )


_STANDARDIZERS = {
    PLACES: _standardize_places,
    DELIVERY: _standardize_delivery,
    REGISTRY: _standardize_registry,
}


def surrogate_column(feed: Feed) -> str:
    return f"sk_{feed.origin}"


def clean_typed(
    feed: Feed,
    typed: DataFrame,
    as_of: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Transform a feed's bronze rows to silver, one to one. Columns in `keep` are passed through as leading columns."""
    return (
        _STANDARDIZERS[feed](typed)
        .transform(standardize.add_surrogate_key, [feed.key], surrogate_column(feed))
        .transform(standardize.stamp_lineage, CLEANED_AT, as_of)
        .selectExpr(*keep, *CLEAN_COLUMNS[feed])
    )


def clean_raw(feed: Feed, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and clean raw rows, or change records containing raw rows, in a single projection."""
    return clean_typed(feed, cast_columns(feed, raw), keep=keep)


def read_clean(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return clean_raw(feed, read_raw(spark, data_dir, feed))


def read_clean_feeds(spark: SparkSession, data_dir: str) -> FeedFrames:
    return FeedFrames(
        *map_concurrently(spark, lambda feed: read_clean(spark, data_dir, feed), FEEDS)
    )

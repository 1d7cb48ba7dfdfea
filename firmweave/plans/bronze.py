"""Bronze layer: cast raw columns and add a coordinate key and lineage metadata. No rows are added or dropped."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from firmweave.feeds import DELIVERY, PLACES, REGISTRY, Feed
from firmweave.functions.casts import local_timestamp_sql, number_sql
from firmweave.functions.geo import coordinate_key_sql
from firmweave.operators import standardize

LOADED_AT = "data_carga_bronze"
ORIGIN = "sistema_origem"

# Columns appended after each feed's source columns, in published schema order.
_ADDED_COLUMNS = {
    PLACES: ("lat_lon", LOADED_AT, ORIGIN),
    DELIVERY: (LOADED_AT, "lat_lon", ORIGIN),
    REGISTRY: (LOADED_AT, ORIGIN),
}


def converters(feed: Feed) -> standardize.Converters:
    return {
        **dict.fromkeys(feed.numbers, number_sql),
        **dict.fromkeys(feed.timestamps, local_timestamp_sql),
    }


def cast_columns(
    feed: Feed, raw_df: DataFrame, as_of: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Cast a feed's columns and add the bronze columns, preserving extras such as CDC metadata."""
    typed_df = standardize.convert_columns(raw_df, converters(feed), strict)
    if "lat_lon" in _ADDED_COLUMNS[feed]:
        typed_df = standardize.add_coordinate_key(typed_df)
    return standardize.stamp_lineage(
        typed_df, LOADED_AT, as_of, **{ORIGIN: feed.origin}
    )


def view_sql(feed: Feed, as_of: datetime, strict: bool = False) -> str:
    """Return a SQL view definition equivalent to `build_bronze`, with `<raw>` as the source placeholder."""
    cast_exprs = standardize.conversions_sql(converters(feed), strict)
    typed_columns_sql = ", ".join(
        f"{cast_exprs.get(name, name)} AS {name}" for name in feed.columns
    )
    added_exprs = {
        "lat_lon": coordinate_key_sql("latitude", "longitude"),
        LOADED_AT: f"TIMESTAMP_LTZ '{as_of.astimezone(UTC).isoformat()}'",
        ORIGIN: f"'{feed.origin}'",
    }
    added_columns_sql = ", ".join(
        f"{added_exprs[name]} AS {name}" for name in _ADDED_COLUMNS[feed]
    )
    return f"SELECT *, {added_columns_sql} FROM (SELECT {typed_columns_sql} FROM <raw>)"


def build_bronze(
    feed: Feed, raw_df: DataFrame, as_of: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Build a feed's bronze model. Extra input columns are dropped and missing columns raise an error.

    Values that can't be cast become null, or fail the job if `strict`.
    """
    return cast_columns(feed, raw_df, as_of, strict).selectExpr(
        *feed.columns, *_ADDED_COLUMNS[feed]
    )

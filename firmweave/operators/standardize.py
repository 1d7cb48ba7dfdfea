"""DataFrame-level type casting and formatting. Each transform is a projection: shuffle-free and streaming-safe."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.functions.geo import coordinate_key
from firmweave.functions.identifiers import (
    format_postal_code,
    format_tax_id,
    surrogate_key,
)
from firmweave.functions.text import extract_digits, remove_digits, upper_trim

# Maps each column to a function that takes the column name and returns its SQL conversion expression.
Converters = Mapping[str, Callable[[str], str]]


def conversion_failures(converters: Converters) -> dict[str, Column]:
    """Return a predicate per column that is true when a non-null value fails to convert."""
    return {
        name: F.expr(f"`{name}` IS NOT NULL AND {convert(name)} IS NULL")
        for name, convert in converters.items()
    }


def conversions_sql(converters: Converters, strict: bool = False) -> dict[str, str]:
    """Return each column's SQL conversion expression. Invalid values become null, or fail the job if `strict`."""
    strict_template = "coalesce({1}, if(`{0}` IS NULL, NULL, raise_error('cannot convert {0}: ' || `{0}`)))"
    return {
        name: (strict_template if strict else "{1}").format(name, convert(name))
        for name, convert in converters.items()
    }


def convert_columns(
    df: DataFrame, converters: Converters, strict: bool = False
) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(sql_expr)
            for name, sql_expr in conversions_sql(converters, strict).items()
        }
    )


def stamp_lineage(
    df: DataFrame, time_column: str, as_of: datetime | None = None, **tags: str
) -> DataFrame:
    """Add the run timestamp, identical across all rows, and a literal column for each tag."""
    run_timestamp = F.current_timestamp() if as_of is None else F.lit(as_of)
    return df.withColumns(
        {time_column: run_timestamp, **{name: F.lit(tag) for name, tag in tags.items()}}
    )


def add_coordinate_key(
    df: DataFrame,
    latitude: str = "latitude",
    longitude: str = "longitude",
    out: str = "lat_lon",
    separator: str = "",
) -> DataFrame:
    return df.withColumn(out, coordinate_key(latitude, longitude, separator))


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: upper_trim(name) for name in columns})


def expand_street_prefix(
    df: DataFrame, column: str, short: str = "R.", long: str = "RUA"
) -> DataFrame:
    """Uppercase street names and expand a leading abbreviation, trimming names that have none.

    The prefix is matched against the trimmed string but removed from the untrimmed one, so ` R. X`
    becomes `RUA. X`. Published match results depend on this behaviour.
    """
    normalized = upper_trim(column)
    expanded = F.concat(F.lit(long), F.substr(F.upper(column), F.lit(len(short) + 1)))
    return df.withColumn(
        column, F.when(normalized.startswith(short), expanded).otherwise(normalized)
    )


def split_house_number(
    df: DataFrame, column: str, rest: str = "complement"
) -> DataFrame:
    """Keep a house number's digits in `column` and move all other characters to `rest`."""
    return df.withColumns({column: extract_digits(column), rest: remove_digits(column)})


def standardize_postal_codes(
    df: DataFrame, column: str, trim: bool = False
) -> DataFrame:
    return df.withColumn(column, format_postal_code(column, trim))


def standardize_tax_ids(df: DataFrame, column: str, trim: bool = False) -> DataFrame:
    return df.withColumn(column, format_tax_id(column, trim))


def conform_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns to their canonical names. Unlike a plain rename, a missing column raises `ValueError`."""
    missing_columns = sorted(set(names) - set(df.columns))
    if missing_columns:
        raise ValueError(f"no such columns: {', '.join(missing_columns)}")
    return df.withColumnsRenamed(dict(names))


def add_surrogate_key(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    return df.withColumn(out, surrogate_key(columns))

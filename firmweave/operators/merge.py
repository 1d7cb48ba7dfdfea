"""Helpers for merging linked records: survivorship rules, match flags and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_with_prefix(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Select `columns` aliased as `<prefix>_<column>`, so the same table can be joined twice."""
    return df.selectExpr(*(f"`{name}` AS `{prefix}_{name}`" for name in columns))


def nullify_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set `columns` to null, preserving the schema without reading or shuffling their values."""
    return df.withColumns(
        {name: F.lit(None).cast(df.schema[name].dataType) for name in columns}
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct once."""
    temp_col = unique_column_name(df, "_record")
    staged_df = df.withColumn(temp_col, struct_col)
    return staged_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in staged_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def coalesce_sql(columns: Sequence[str]) -> str:
    return "coalesce({})".format(", ".join(f"`{name}`" for name in columns))


def apply_survivorship(
    df: DataFrame, priorities: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Coalesce each field's candidate columns in priority order. Empty strings are not treated as null."""
    return df.withColumns(
        {
            field: F.expr(coalesce_sql(candidates))
            for field, candidates in priorities.items()
        }
    )


def flag_matched(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add a non-nullable flag indicating whether an outer join populated `key`."""
    return df.withColumn(out, F.isnotnull(key))


def filter_linked(df: DataFrame, key: str) -> DataFrame:
    """Return the rows linked to a source, i.e. those where its `key` is not null."""
    return df.filter(F.isnotnull(key))


def distinct_keys(key: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null values of `key` across one or more DataFrames."""
    return filter_linked(union_all(df.select(key) for df in dfs), key).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs_by_tag: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending a `tag_column` that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(tag_column), "*") for tag, df in dfs_by_tag.items()
    )

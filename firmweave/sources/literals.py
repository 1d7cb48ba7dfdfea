"""Small literal DataFrames and arrays for settings and model weights."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from `rows` through Arrow, so it has a known size and starts no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def array_constant(values: Iterable[float], element_type: str) -> str:
    """Build SQL for a numeric array. Spark analyses one string literal far faster than a literal per value."""
    return f"cast(split('{' '.join(map(str, values))}', ' ') AS array<{element_type}>)"

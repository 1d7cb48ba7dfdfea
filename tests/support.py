"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from firmweave.quality.sql import LABELLED_PAIRS

# These columns hold the run timestamp, which the reference SQL cannot reproduce.
AUDIT_COLUMNS = ("data_carga_bronze", "data_processamento_silver", "data_atualizacao")


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class Tables:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, data_dir: str | Path):
        self.path = str(data_dir)
        self._database = duckdb.connect()
        self._database.execute("SET GLOBAL TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            self._database.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )

    def arrow(self, sql: str) -> pa.Table:
        return self._database.cursor().sql(sql).to_arrow_table()

    def dicts(self, sql: str) -> list[dict[str, Any]]:
        return self.arrow(sql).to_pylist()

    def tuples(self, sql: str) -> list[tuple]:
        return self._database.cursor().execute(sql).fetchall()


def dicts(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) and value.tzinfo else value


def to_multiset(rows: Iterable[Mapping[str, Any] | tuple]) -> Counter:
    """Return a multiset of normalized rows. Mappings are compared by column name."""
    return Counter(
        _normalize_value(sorted(row.items()) if isinstance(row, Mapping) else row)
        for row in rows
    )


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected, like {extra[:2]}; {len(missing)} missing, like {missing[:2]}"
        )


def assert_matches_sql(df: DataFrame, tables: Tables, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count.

    Audit timestamp columns only need to be non-null and constant.
    """
    actual, expected = df.toArrow(), tables.arrow(sql)
    audit_columns = [name for name in AUDIT_COLUMNS if name in actual.column_names]
    for name in audit_columns:
        assert actual[name].null_count == 0 and len(actual[name].unique()) <= 1
    actual = actual.drop_columns(audit_columns)
    assert _types(actual) == _types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


class Accuracy(NamedTuple):
    precision: float
    recall: float


def pairwise_accuracy(
    cluster_by_record: Mapping[str, str], tables: Tables, condition: str = "true"
) -> Accuracy:
    """Compute pairwise precision and recall against the clerical review labels that satisfy `condition`."""
    labelled_pairs = tables.tuples(
        f"SELECT cid, other_feed, cleaned_key, label FROM ({LABELLED_PAIRS}) WHERE {condition}"
    )
    counts = Counter(
        (
            cluster_by_record[f"places:{cid}"] == cluster_by_record[f"{feed}:{key}"],
            label,
        )
        for cid, feed, key, label in labelled_pairs
    )
    true_positives = counts[True, True]
    return Accuracy(
        true_positives / (true_positives + counts[True, False]),
        true_positives / (true_positives + counts[False, True]),
    )


def _types(table: pa.Table) -> dict[str, str]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "timestamp" if data_type.tz else "local timestamp"
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return {field.name: get_type_name(field.type) for field in table.schema}

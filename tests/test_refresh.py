"""Test the pipeline from CSV files to gold tables: round trips, failures and restarts."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from firmweave.feeds import DELIVERY, FEEDS, PLACES, REGISTRY
from firmweave.plans import bronze, gold, jobs, models, sql
from firmweave.sources.tables import read_raw
from tests.odd_tables import (
    make_edge_case_rows,
    make_colocated_businesses,
    write_tables,
)
from tests.support import Tables, assert_matches_sql, dicts

GOLD_SQL = {
    models.MASTER: sql.MASTER,
    models.CROSSWALKS[PLACES]: sql.PLACES_CROSSWALK,
    models.CROSSWALKS[DELIVERY]: sql.DELIVERY_CROSSWALK,
    models.CROSSWALKS[REGISTRY]: sql.REGISTRY_CROSSWALK,
    models.COVERAGE: sql.COVERAGE,
}
# Synthetic values that CSV readers tend to corrupt.
EDGE_CASE_VALUES = [
    "007",
    "NA",
    " padded ",
    "a,b",
    '"',
    'say ""hi""',
    ' "x"',
    "back\\",
    '\\"',
    "two\nlines",
    "a\r\nb",
    "c\rd",
    "#1",
    "\t",
    "ação \N{POT OF FOOD}",
    "x" * 70_000,
]


def write_feed(path: Path, columns, rows) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


@pytest.fixture(scope="module")
def feed_paths(tmp_path_factory):
    """Write one CSV per feed, with columns in reverse schema order plus one undeclared column."""
    feed_dir = tmp_path_factory.mktemp("feeds")
    rows = make_edge_case_rows()
    return {
        feed.name: write_feed(
            feed_dir / f"{feed.name}.csv",
            ["note", *reversed(feed.columns)],
            rows[feed.raw_table],
        )
        for feed in FEEDS
    }


@pytest.fixture(scope="module")
def loaded(tmp_path_factory):
    """Return the tables expected from loading the CSV feeds: empty strings become null, all else is unchanged."""
    rows = make_edge_case_rows()
    expected_rows = {
        feed.raw_table: [
            {name: value or None for name, value in row.items()}
            for row in rows[feed.raw_table]
        ]
        for feed in FEEDS
    }
    return Tables(write_tables(tmp_path_factory.mktemp("loaded"), expected_rows))


def assert_gold_matches_sql(warehouse, raw_tables):
    for model, query in GOLD_SQL.items():
        assert_matches_sql(warehouse.read(*model), raw_tables, query)


def get_table_paths(warehouse, tables):
    return [warehouse.require(*model).path for model in tables]


def test_coverage_counts_eight_billion_row_fanout_without_materializing_it(
    spark, tmp_path
):
    report_df = jobs.coverage_report(
        spark, str(write_tables(tmp_path, make_colocated_businesses(2_000)))
    )
    assert report_df.first()[:-1] == (*[2_000**3] * 7, 0, 0, 0, 2_000**3)


def test_strict_casting_fails_on_invalid_value(spark, tables):
    with pytest.raises(Exception, match="cannot convert data_abertura"):
        jobs.type_registry(spark, tables.path, strict=True).collect()
    valid_df = read_raw(spark, tables.path, REGISTRY).filter(
        "data_abertura IS NULL OR data_abertura = '2020-02-29'"
    )
    assert (
        len(bronze.build_bronze(REGISTRY, valid_df, strict=True).collect())
        == valid_df.count()
    )


def test_bronze_ignores_extra_columns_and_fails_on_missing_column(spark, tables):
    raw_df = read_raw(spark, tables.path, PLACES)
    assert (
        "note"
        not in bronze.build_bronze(PLACES, raw_df.selectExpr("*", "1 AS note")).columns
    )
    with pytest.raises(AnalysisException):
        bronze.build_bronze(PLACES, raw_df.drop("phone"))

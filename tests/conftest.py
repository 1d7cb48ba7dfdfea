from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from firmweave.session import build_session
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import Tables, get_test_data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a deliberately non-UTC time zone, since results must not depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={os.devnull}",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Return the smallest test dataset with edge-case rows added."""
    rows_by_table = {
        name: pq.read_table(
            f"{get_test_data_dir('sf0.001')}/{name}.parquet"
        ).to_pylist()
        + edge_case_rows
        for name, edge_case_rows in make_edge_case_rows().items()
    }
    return Tables(write_tables(tmp_path_factory.mktemp("tables"), rows_by_table))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return Tables(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session")
def realistic_tables() -> Tables:
    """Return a dataset large enough to measure the accuracy of estimates and ML jobs."""
    return Tables(get_test_data_dir("sf0.01"))

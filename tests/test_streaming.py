"""Test that streaming jobs produce the same final tables regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
import shutil
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmweave.feeds import FEEDS, PLACES
from firmweave.quality.sql import HEADER_DRIFT, PARSED_LISTINGS, REJECTED_LINES
from firmweave.sources import catalog, extracts
from firmweave.sources.warehouse import Warehouse
from firmweave.streaming import jobs, sql
from firmweave.streaming.landing import count_lines_per_file, load_landed_files
from firmweave.streaming.runner import TriggerConfig
from tests.odd_tables import SCHEMAS
from tests.support import assert_matches_sql, assert_same_rows

EXPECTED_SQL = {
    jobs.stream_clean_places: sql.CLEANED_LISTING_CHANGES,
    jobs.stream_current_storefronts: sql.CURRENT_STOREFRONTS,
    jobs.stream_link_storefronts: sql.STOREFRONT_LINKS,
    jobs.stream_match_by_coordinates: sql.COORDINATE_MATCHES,
    jobs.stream_change_volume: sql.HOURLY_VOLUME,
    jobs.stream_registry_closures: sql.CLOSURE_ALERTS,
    jobs.stream_coverage_report: sql.CURRENT_COVERAGE,
}
OUTPUT_TABLES = {
    jobs.stream_clean_places: "streamed.cleaned_places",
    jobs.stream_current_storefronts: "current.raw_delivery",
    jobs.stream_link_storefronts: "streamed.storefront_links",
    jobs.stream_match_by_coordinates: "streamed.coordinate_matches",
    jobs.stream_change_volume: "streamed.hourly_volume",
    jobs.stream_registry_closures: "streamed.closure_alerts",
    jobs.stream_coverage_report: "streamed.cobertura",
}


def delete_last_commit(warehouse_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    (commits_dir,) = warehouse_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_stream_handles_out_of_order_changes_and_restart(spark, tables, tmp_path, job):
    data_dir = tmp_path / "data"
    warehouse_dir = tmp_path / "warehouse"
    changes = {
        feed.changes_table: tables.dicts(f"FROM {feed.changes_table}") for feed in FEEDS
    }
    for feed in FEEDS:
        random.Random(3).shuffle(changes[feed.changes_table])
        (data_dir / f"{feed.changes_table}.parquet").mkdir(parents=True)
        shutil.copy(Path(tables.path, f"{feed.raw_table}.parquet"), data_dir)

    def write_batch_and_run(batch_index: int):
        for name, rows in changes.items():
            batch = pa.Table.from_pylist(rows[batch_index::2], SCHEMAS[name])
            pq.write_table(
                batch, data_dir / f"{name}.parquet" / f"{batch_index}.parquet"
            )
        return job(
            spark, str(data_dir), str(warehouse_dir), TriggerConfig(files_per_batch=1)
        )

    write_batch_and_run(0)
    delete_last_commit(warehouse_dir)
    assert_matches_sql(write_batch_and_run(1), tables, EXPECTED_SQL[job])
    warehouse = Warehouse(spark.newSession(), str(warehouse_dir))
    assert_matches_sql(
        warehouse.read(*OUTPUT_TABLES[job].split(".")), tables, EXPECTED_SQL[job]
    )
    assert_matches_sql(
        catalog.query(warehouse, f"SELECT * FROM {OUTPUT_TABLES[job]}"),
        tables,
        EXPECTED_SQL[job],
    )


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_stream_starts_with_empty_source_directory(spark, empty_tables, tmp_path, job):
    for feed in FEEDS:
        (tmp_path / f"{feed.changes_table}.parquet").mkdir()
        shutil.copy(Path(empty_tables.path, f"{feed.raw_table}.parquet"), tmp_path)
    assert_matches_sql(job(spark, str(tmp_path)), empty_tables, EXPECTED_SQL[job])


def test_landed_files_load_exactly_once_when_split_across_partitions(
    spark, tables, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = defaultdict(dict)
    for name, line_number, text in tables.tuples("FROM feed_lines"):
        files[name][line_number] = text
    landing_dir = tmp_path / "landing zone"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for run_index, line_end in enumerate(["\n", "\r\n"]):
        for name in sorted(files)[run_index::2]:
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            lines = (
                files[name].get(line_number, "")
                for line_number in range(1, max(files[name]) + 1)
            )
            (landing_dir / name).write_bytes(
                "".join(line + line_end for line in lines).encode()
            )
        load_landed_files(
            warehouse, str(landing_dir), TriggerConfig(files_per_batch=20)
        )
        delete_last_commit(Path(warehouse.root))

    assert_matches_sql(
        warehouse.read(*extracts.records_table(PLACES)), tables, PARSED_LISTINGS
    )
    assert_matches_sql(warehouse.read(*extracts.REJECTED_LINES), tables, REJECTED_LINES)
    rejected_counts = Counter(row[0] for row in tables.tuples(REJECTED_LINES))
    line_counts = tables.tuples(
        f"SELECT file_name, feed, data_lines FROM ({HEADER_DRIFT}) WHERE data_lines > 0"
    )
    expected = [
        (name, feed, total - rejected_counts[name], rejected_counts[name])
        for name, feed, total in line_counts
    ]
    assert_same_rows(count_lines_per_file(warehouse).collect(), expected)

"""Test warehouse publishing: the SQL catalog, audited loads, stable ids and erasures."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from firmweave.changes import sql as changes_sql
from firmweave.feeds import FEEDS, REGISTRY
from firmweave.plans import jobs, models, sql
from firmweave.plans.gate import AUDIT_LOG, audit_and_publish
from firmweave.plans.gold import SOURCE_KEYS
from firmweave.sources import catalog
from firmweave.sources.tables import read_raw_feeds
from firmweave.sources.warehouse import Warehouse
from tests.odd_tables import SCHEMAS, write_tables
from tests.support import Tables, assert_matches_sql, assert_same_rows, dicts


def write_registry(base_dir, num_rows: int) -> str:
    return str(
        write_tables(
            base_dir / f"{num_rows}",
            {"raw_registry": [{"cnpj": str(n)} for n in range(num_rows)]},
        )
    )


def test_sql_catalog_exposes_all_models_to_new_session(spark, tables, tmp_path):
    catalog_rows = dicts(jobs.publish_sql_catalog(spark, tables.path, str(tmp_path)))
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    expected = []
    for model in models.BUILT:
        df = warehouse.read(*model)
        table = df.toArrow()
        expected += [
            (
                *model,
                model.kind,
                name,
                position,
                data_type,
                table.num_rows,
                table.num_rows - table[name].null_count,
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
    assert_same_rows((tuple(row.values()) for row in catalog_rows), expected)
    assert_matches_sql(
        catalog.query(warehouse, "SELECT * FROM gold.cobertura"), tables, sql.COVERAGE
    )
    assert_matches_sql(
        catalog.query(warehouse, "SELECT stg_rfb.* FROM Bronze.STG_RFB"),
        tables,
        sql.TYPED_REGISTRY,
    )


def test_catalog_isolates_warehouses_and_reflects_republished_tables(spark, tmp_path):
    first, second, empty = (
        Warehouse(spark, str(tmp_path / name))
        for name in ("first", "second one", "empty")
    )
    first.publish_table(spark.range(1), "gold", "numbers")
    second.publish_table(spark.range(2), "gold", "numbers")
    count_dfs = [
        catalog.query(warehouse, "SELECT count(*) FROM gold.numbers")
        for warehouse in (first, second)
    ]
    assert [df.first()[0] for df in count_dfs] == [1, 2]
    with pytest.raises(AnalysisException):
        catalog.query(empty, "SELECT * FROM gold.numbers")

    first.publish_table(spark.range(5), "gold", "numbers")
    catalog.attach(second, prefix="other_")
    assert (
        catalog.query(
            first, "TABLE gold.numbers EXCEPT TABLE other_gold.numbers"
        ).count()
        == 3
    )


def test_load_is_published_only_if_coverage_audit_passes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    jobs.build_layers(spark, write_registry(tmp_path, 20), warehouse.root)
    for num_rows, published_count in ((18, 18), (16, 18)):
        audit_and_publish(
            warehouse,
            f"of {num_rows}",
            read_raw_feeds(spark, write_registry(tmp_path, num_rows)),
        )
        assert (
            warehouse.read(*models.MASTER).count()
            == warehouse.read(*models.CROSSWALKS[REGISTRY]).count()
            == published_count
        )
    audits = (
        warehouse.read(*AUDIT_LOG)
        .filter("measure IN ('total_rfb', 'total_google')")
        .collect()
    )
    expected = [
        ("of 18", "total_rfb", 20, 18, True, True, 18),
        ("of 16", "total_rfb", 18, 16, False, False, 18),
    ]
    expected += [
        ("of 18", "total_google", 0, 0, True, True, 0),
        ("of 16", "total_google", 0, 0, True, False, 0),
    ]
    assert_same_rows(audits, expected)


def reference_stable_ids(tables: Tables) -> list[tuple]:
    def query_master(change_filter: str) -> dict[str, tuple]:
        query = f"SELECT id, {', '.join(SOURCE_KEYS.values())} FROM ({changes_sql.master_after_changes(change_filter)})"
        return {row[0]: row[1:] for row in tables.tuples(query)}

    months_sql = " UNION ".join(
        f"SELECT date_trunc('month', received_at)::DATE FROM {f.changes_table}"
        for f in FEEDS
    )
    old = query_master("false")
    stable_ids = [[master_id, None, "active", master_id] for master_id in old]
    for (month,) in sorted(tables.tuples(months_sql)):
        new, predecessors = query_master(
            f"received_at < DATE '{month}' + INTERVAL 1 MONTH"
        ), defaultdict(list)
        for entry in (
            entry for entry in stable_ids if entry[3] and entry[3] not in new
        ):
            key_diffs = (
                ([a is None or a != b for a, b in zip(old[entry[3]], keys)], master_id)
                for master_id, keys in new.items()
            )
            _, successor_id = min(
                (diff for diff in key_diffs if not all(diff[0])), default=(None, None)
            )
            if entry[2] == "active":
                predecessors[successor_id].append(entry)
            entry[2:] = "merged" if successor_id else "closed", successor_id
        for master_id in new.keys() - old.keys():
            if predecessors[master_id]:
                min(
                    predecessors[master_id],
                    key=lambda entry: (str(entry[1] or ""), entry[0]),
                )[2] = "active"
            else:
                stable_ids.append(
                    [f"{master_id}-{month:%Y-%m}", month, "active", master_id]
                )
        old = new
    return list(map(tuple, stable_ids))


def drop_erased_records(tables: Tables) -> dict[str, list[dict]]:
    def normalize_cnpj(cnpj: str) -> str | None:
        stripped = re.sub(r"[./-]", "", cnpj.strip(" ").removesuffix(".0"))
        return stripped.zfill(14) if re.fullmatch("[0-9]{1,14}", stripped) else None

    requests = tables.tuples(
        "SELECT feed, source_key FROM erasure_requests WHERE source_key IS NOT NULL"
    )
    erased_cnpjs = {
        normalize_cnpj(key) for feed, key in requests if feed == "registry"
    } - {None}
    retained_rows = {name: [] for name in SCHEMAS}
    for feed, table in (
        (feed, table)
        for feed in FEEDS
        for table in (feed.raw_table, feed.changes_table)
    ):
        for row in tables.dicts(f"FROM {table}"):
            cnpj = row.get("cnpj")
            padded = (
                cnpj is not None
                and (cnpj.strip(" ") if feed is REGISTRY else cnpj).rjust(14, "0")[:14]
            )
            has_erased_cnpj = cnpj is not None and bool(
                {normalize_cnpj(cnpj), padded} & erased_cnpjs
            )
            if not (
                has_erased_cnpj
                if feed is REGISTRY
                else (feed.name, row[feed.key]) in requests
            ):
                retained_rows[table].append(
                    row | {"cnpj": None} if has_erased_cnpj else row
                )
    return retained_rows

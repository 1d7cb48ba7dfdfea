"""Tests for shuffle volume and disk usage. Synthetic records carry long random strings that dominate shuffle size."""

from __future__ import annotations

import random
import time
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firmweave.analytics.jobs import enrich_through_crosswalks
from firmweave.changes.log import apply_changes
from firmweave.clustering import hotspots
from firmweave.concurrency import run_concurrently
from firmweave.learning import agreement
from firmweave.matching import fuzzy
from firmweave.operators import graph, joins, sieve
from firmweave.plans import gate, gold, jobs, models, sql
from firmweave.plans.silver import read_clean_feeds
from firmweave.quality.audit import compute_field_provenance, find_duplicate_ids
from firmweave.sources import scratch
from firmweave.sources.literals import literal_frame
from firmweave.sources.tables import read_all_changes, read_raw_feeds
from firmweave.sources.warehouse import Warehouse
from firmweave.streaming.jobs import stream_coverage_report
from tests.odd_tables import write_tables
from tests.support import Tables, assert_matches_sql, assert_same_rows

TEXTS = [random.Random(seed).randbytes(1_000).hex().upper() for seed in range(400)]
TEXT_BYTES = sum(map(len, TEXTS))


def list_shuffle_files(spark) -> dict[Path, int]:
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    file_sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            file_sizes[file] = file.stat().st_size
    return file_sizes


@pytest.fixture
def shuffle_bytes(spark, configure):
    """Return a callable giving the total size of this test's shuffle files that remain on disk."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_files = list_shuffle_files(spark)
    return lambda: sum(
        size
        for file, size in list_shuffle_files(spark).items()
        if file not in existing_files
    )


@pytest.fixture
def times_shuffled(spark, shuffle_bytes, monkeypatch):
    """Return a callable giving this test's shuffle volume as a multiple of `TEXT_BYTES`.

    Shuffle cleanup is disabled so that the files can be measured.
    """
    monkeypatch.setattr(scratch, "_SHUFFLE_CLEANUP", "firmweave.tests.without_effect")
    return lambda: shuffle_bytes() / TEXT_BYTES


def wait_until(condition) -> bool:
    """Poll `condition` for up to five seconds, since executors delete files asynchronously."""
    deadline = time.monotonic() + 5
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()


def test_concurrent_writes_clean_up_shuffle_files_and_preserve_session_config(
    spark, tmp_path, shuffle_bytes
):
    original_conf = spark.conf.getAll
    repartitioned_df = spark.range(1_000).repartition(3)
    written_dfs = run_concurrently(
        spark,
        lambda: scratch.materialize(repartitioned_df),
        lambda: Warehouse(spark, str(tmp_path)).publish_table(
            repartitioned_df.distinct(), "gold", "numbers"
        ),
    )
    assert (
        wait_until(lambda: shuffle_bytes() == 0) and spark.conf.getAll == original_conf
    )
    assert all(
        file.endswith(".zstd.parquet") for df in written_dfs for file in df.inputFiles()
    )
    assert [df.count() for df in written_dfs] == [1_000, 1_000]


@pytest.fixture(scope="module")
def wordy_registry(tmp_path_factory) -> str:
    """Write registrations with long legal names.

    The first matches a storefront, the second matches a listing, and the third is deleted by a change event.
    """
    address = {"logradouro": "RUA ALFA", "bairro": "CENTRO", "municipio": "BETA"}
    event_time = datetime(2026, 1, 5, tzinfo=UTC)
    business = {
        "name": "Bar Sol",
        "street_name": "Rua Alfa",
        "district": "Centro",
        "city": "Beta",
        "longitude": "-50",
    }
    rows = {
        "raw_registry": [
            {"cnpj": str(i), "numero": str(i), "razao_social": text, **address}
            for i, text in enumerate(TEXTS, start=1)
        ],
        "raw_delivery": [
            {
                "slug": "bar",
                "cnpj": "1",
                "street_number": "1",
                "latitude": "-20",
                **business,
            }
        ],
        "raw_places": [
            {"cid": "2", "street_number": "2", "latitude": "-20.0001", **business}
        ],
        "registry_changes": [
            {
                "change_id": 1,
                "op": "delete",
                "changed_at": event_time,
                "received_at": event_time,
                "cnpj": "3",
            }
        ],
    }
    return str(write_tables(tmp_path_factory.mktemp("wordy"), rows))


def test_cascade_shuffles_registry_at_most_twice(spark, wordy_registry, times_shuffled):
    assert scratch.materialize(gold.read_master(spark, wordy_registry)).count() == len(
        TEXTS
    )
    assert times_shuffled() < 2.5


def test_full_outer_join_keeps_unmatched_hot_keys_without_shuffling_them(
    spark, times_shuffled
):
    left = [(key, text) for key in ("left only", None) for text in TEXTS] + [
        ("one", "a"),
        ("lone", "a"),
    ]
    right = [(key, text) for key in ("right only", None) for text in TEXTS] + [
        ("one", "b"),
        ("single", "b"),
    ]
    hot_key_rows = [("hot", str(i)) for i in range(9)]
    dfs = (
        literal_frame(spark, rows + hot_key_rows, f"k string, {name} string")
        for name, rows in zip("xy", (left, right))
    )
    expected = [(key, x, "b" if key == "one" else None) for key, x in left]
    expected += [(None, None, y) for key, y in right if key != "one"] + [
        (*row, y) for row in hot_key_rows for _, y in hot_key_rows
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert_same_rows(
        joins.link(*dfs, "k", "full", rows_per_slice=16).collect(), expected
    )
    assert times_shuffled() < 0.2


@pytest.fixture
def stored_steps(tmp_path, monkeypatch):
    """Return a callable listing this test's materialized intermediate results that remain on disk."""
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    return lambda: set(tmp_path.glob("firmweave-step-*"))


def test_compares_columns_only_for_duplicate_ids(spark, times_shuffled):
    master_df = literal_frame(
        spark, [*enumerate(TEXTS), (0, None)], "id int, name string"
    )
    assert find_duplicate_ids(master_df).collect() == [(0, 2, 2, ["name"])]
    assert times_shuffled() < 1.5


@pytest.mark.parametrize("few_rows", [10, 1_000])
def test_counts_agreement_patterns_in_join_for_small_blocks(
    spark, monkeypatch, times_shuffled, few_rows
):
    monkeypatch.setattr(agreement, "FEW_ROWS", few_rows)
    rows = [
        (i % 50 or None, text, str(i % 3), str(i % 7)) for i, text in enumerate(TEXTS)
    ]
    rows += [(-1, *values) for values in product(["x", "y", None], repeat=3)]
    expected = [0] * 8
    for left, right in product(rows, rows):
        if left[0] is not None and left[0] == right[0]:
            field_matches = (
                a is not None and a == b for a, b in zip(left[1:], right[1:])
            )
            expected[
                sum(bit * is_match for bit, is_match in zip((4, 2, 1), field_matches))
            ] += 1
    df = literal_frame(spark, rows, "block int, a string, b string, c string")
    assert (
        agreement.count_agreement_patterns(df, df, "block", ["a", "b", "c"]) == expected
    )
    assert times_shuffled() < 5.5


def test_match_one_to_one_computes_similarity_once(spark, wordy_registry, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)
    original_similar_signs = fuzzy.similar_signs
    counting_udf = F.udf(
        lambda: evaluation_count.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        fuzzy,
        "similar_signs",
        lambda *args: original_similar_signs(*args).filter(counting_udf()),
    )
    feeds = read_clean_feeds(spark, wordy_registry)
    assert fuzzy.match_one_to_one(feeds.places, feeds.delivery).collect() == [
        ("bar", "2", 1.0)
    ]
    assert evaluation_count.value == 1


def test_enrichment_does_not_shuffle_names(spark, wordy_registry, times_shuffled):
    assert len(enrich_through_crosswalks(spark, wordy_registry).collect()) == len(TEXTS)
    assert times_shuffled() < 0.5


def test_hotspot_points_are_not_replicated_to_empty_grid_cells(spark, monkeypatch):
    replicated_row_counts = []

    def lookup_spy(df, *args):
        if {"outermost", "other_patch"} <= set(df.columns):
            replicated_row_counts.append(df.count())
        return joins.lookup(df, *args)

    monkeypatch.setattr(hotspots, "lookup", lookup_spy)
    rows = [
        (f"{cluster_id}{i}", float(cluster_id), 0.0)
        for cluster_id in (1, 2)
        for i in range(8)
    ]
    hotspots_df = hotspots.find_hotspots(
        literal_frame(spark, rows, "cid string, latitude double, longitude double")
    )
    assert_same_rows(
        hotspots_df.collect(), [(cid, "core", f"{cid[0]}0") for cid, *_ in rows]
    )
    assert replicated_row_counts == [0]


@pytest.fixture
def sieving(shuffle_bytes, configure, monkeypatch):
    """Force Bloom filtering by treating every key set as too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(sieve, "FEW_KEYS", -1)


@pytest.mark.parametrize("most_blocks", [1, 1_000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, sieving, monkeypatch, most_blocks
):
    monkeypatch.setattr(sieve, "MOST_BLOCKS", most_blocks)
    left_df = spark.range(4_000).selectExpr("nullif(id DIV 2, 0) AS key")
    right_df = spark.range(0, 2_000, 10).selectExpr(
        "int(nullif(id, 0)) AS key", "id AS value"
    )
    expected = [
        (key or None, key if key and key % 10 == 0 else None) for key in range(2_000)
    ] * 2
    assert_same_rows(sieve.bloom_lookup(left_df, right_df, "key").collect(), expected)
    assert (
        sieve.bloom_semi_join(left_df, right_df, "key", null_safe=True).count() == 400
    )
    assert sieve.bloom_anti_join(left_df, right_df, "key").count() == 3_602
    assert (sieve.bloom_prefilter(left_df, right_df, "key").count() < 500) == (
        most_blocks > 1
    )


def test_consolidation_shuffles_only_candidate_registrations(
    spark, wordy_registry, sieving, times_shuffled
):
    assert jobs.consolidate_entities(spark, wordy_registry).count() == len(TEXTS)
    assert times_shuffled() < 0.2


def test_cascade_with_bloom_filter_matches_reference_sql(spark, tables, sieving):
    assert_matches_sql(
        jobs.consolidate_entities(spark, tables.path), tables, sql.ENTITIES
    )


def test_review_overrides_with_bloom_filter_match_reference_sql(spark, tables, sieving):
    assert_matches_sql(
        jobs.apply_clerk_verdicts(spark, tables.path), tables, sql.MASTER_WITH_OVERRIDES
    )


def test_audit_and_publish_does_not_shuffle_unaffected_rows(
    spark, wordy_registry, tmp_path, sieving, times_shuffled
):
    warehouse = Warehouse(spark, str(tmp_path))
    changes = read_all_changes(spark, wordy_registry)
    empty_df = literal_frame(
        spark, [], "sk_ifood string, sk_google string, sk_rfb string"
    )
    warehouse.publish_table(gold.build_coverage_report(empty_df), *models.COVERAGE)
    updated_feeds = read_raw_feeds(spark, wordy_registry).map(
        lambda feed, raw_df: apply_changes(feed, raw_df, changes.get(feed))
    )
    assert gate.audit_and_publish(warehouse, "changed", updated_feeds).first().published
    assert [warehouse.read(*model).count() for model in models.GOLD] == [
        len(TEXTS) - 1,
        1,
        1,
        len(TEXTS) - 1,
        1,
    ]
    assert times_shuffled() < 0.2


def test_streaming_coverage_does_not_shuffle_unaffected_rows(
    spark, wordy_registry, sieving, times_shuffled
):
    assert (
        stream_coverage_report(spark, wordy_registry).first().total_rfb
        == len(TEXTS) - 1
    )
    assert times_shuffled() < 0.2


def test_build_layers_shuffles_only_candidate_registrations(
    spark, wordy_registry, sieving, times_shuffled
):
    counts = {
        row.model: row.row_count
        for row in jobs.build_layers(spark, wordy_registry).collect()
    }
    assert counts["companies"] == len(TEXTS) and times_shuffled() < 0.2


def test_publish_catalog_does_not_shuffle_unmatched_registrations(
    spark, wordy_registry, sieving, times_shuffled
):
    populated_counts = {
        row[1:4:2]: row.filled
        for row in jobs.publish_sql_catalog(spark, wordy_registry).collect()
    }
    assert (
        populated_counts["companies", "rfb_social_name"] == len(TEXTS)
        and times_shuffled() < 0.2
    )


@pytest.fixture(scope="module")
def wordy_streets(tmp_path_factory) -> str:
    """Write registrations with long street names.

    A snapshot listing matches the first address, and a listing inserted by a change event matches the second.
    """
    event_time = datetime(2026, 1, 5, tzinfo=UTC)
    address = {"street_number": "1", "district": "Centro"}
    change = {
        "change_id": 1,
        "op": "insert",
        "changed_at": event_time,
        "received_at": event_time,
    }
    rows = {
        "raw_registry": [
            {"cnpj": str(i), "logradouro": text, "numero": "1", "bairro": "CENTRO"}
            for i, text in enumerate(TEXTS)
        ],
        "raw_places": [{"cid": "a", "street_name": TEXTS[0], **address}],
        "places_changes": [{"cid": "b", "street_name": TEXTS[1], **address, **change}],
    }
    return str(write_tables(tmp_path_factory.mktemp("streets"), rows))


def test_connected_components_excludes_leaf_nodes_from_iterations(
    spark, sieving, monkeypatch
):
    monkeypatch.setattr(
        graph,
        "_merge_neighbours",
        lambda *_, **__: pytest.fail("the inner edges fit one task"),
    )
    edges = [(node - node % 10, node) for node in range(100)] + [
        (9, 10),
        (25, 35),
        (1, 2),
    ]
    dfs = spark.range(101).toDF("node"), literal_frame(
        spark, edges, "a bigint, b bigint"
    )
    labels = dict(graph.connected_components(*dfs, "node", rows_per_task=10).collect())
    components = {
        label: {node for node in labels if labels[node] == label}
        for label in labels.values()
    }
    expected = [
        range(20),
        range(20, 40),
        *(range(start, start + 10) for start in range(40, 100, 10)),
        [100],
    ]
    assert sorted(components.values(), key=min) == list(map(set, expected))
    assert all(label in nodes for label, nodes in components.items())


def test_provenance_does_not_shuffle_storefront_names(spark, tmp_path, times_shuffled):
    coordinates = {"latitude": "-20", "longitude": "-50"}
    rows = [
        {"cnpj": str(i), "name": name, **coordinates}
        for i, name in enumerate([*TEXTS, "", None])
    ]
    provenance_df = compute_field_provenance(
        read_clean_feeds(spark, str(write_tables(tmp_path, {"raw_delivery": rows})))
    )
    name_sources_df = provenance_df.filter("field_name = 'name'").select(
        "supplier", "row_count"
    )
    assert_same_rows(
        name_sources_df.collect(), [("delivery", len(TEXTS) + 1), ("none", 1)]
    )
    assert times_shuffled() < 0.2


@pytest.fixture
def times_ever_shuffled(spark, monkeypatch):
    """Like `times_shuffled`, but for long-running jobs.

    Shuffle file sizes are recorded after each write, before garbage collection removes the files.
    """
    existing_files = list_shuffle_files(spark)
    file_sizes = {}

    @contextmanager
    def record_shuffle_files(_):
        yield
        file_sizes.update(list_shuffle_files(spark))

    monkeypatch.setattr(scratch, "freeing_shuffles", record_shuffle_files)
    monkeypatch.setattr(scratch, "_SHUFFLE_CLEANUP", "firmweave.tests.without_effect")
    return (
        lambda: sum(
            size for file, size in file_sizes.items() if file not in existing_files
        )
        / TEXT_BYTES
    )


def test_build_layers_does_not_shuffle_unmatched_addresses(
    spark, tmp_path, sieving, times_ever_shuffled
):
    address = {"street_number": "1", "district": "Centro"}
    point = {"latitude": "-20", "longitude": "-50"}
    address_only_listings = [
        {"cid": str(i), "street_name": text, **address} for i, text in enumerate(TEXTS)
    ]
    rows = {
        "raw_places": [
            *address_only_listings,
            {"cid": "1", **point},
            {"cid": None, **point},
        ],
        "raw_delivery": [{"slug": "bar", **point}] * 2,
        "raw_registry": [
            {"cnpj": "1", "logradouro": TEXTS[0], "numero": "1", "bairro": "CENTRO"}
        ],
    }
    tables = Tables(write_tables(tmp_path, rows))
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    jobs.build_layers(spark, tables.path, warehouse.root)
    assert (
        assert_matches_sql(warehouse.read(*models.MASTER), tables, sql.MASTER)
        == len(TEXTS) + 3
    )
    assert times_ever_shuffled() < 0.2


def test_publish_catalog_shuffles_listing_addresses_only_to_fill_nulls(
    spark, tmp_path, sieving, times_ever_shuffled
):
    storefront_address = {
        "street_name": "Rua Alfa",
        "district": "Centro",
        "city": "Beta",
        "state": "BZ",
        "zipcode": "1",
    }
    listing_address = {
        "street_name": "Rua Gama",
        "district": "Sul",
        "state": "NA",
        "zipcode": "2",
    }
    points = [{"latitude": f"-20.{i}1", "longitude": "-50"} for i in range(len(TEXTS))]
    rows_with_nulls = [
        {**storefront_address, **point, name: None}
        for name, point in zip(storefront_address, points)
    ]
    rows = {
        "raw_places": [
            {"cid": str(i), "city": text, **listing_address, **points[i]}
            for i, text in enumerate(TEXTS)
        ],
        "raw_delivery": [
            *({**storefront_address, **point} for point in points),
            *rows_with_nulls,
        ],
    }
    tables = Tables(write_tables(tmp_path, rows))
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    jobs.publish_sql_catalog(spark, tables.path, warehouse.root)
    assert assert_matches_sql(
        warehouse.read(*models.MASTER), tables, sql.MASTER
    ) == len(TEXTS) + len(storefront_address)
    assert times_ever_shuffled() < 0.3

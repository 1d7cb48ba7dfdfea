"""Test small synthetic cases against expected results calculated by hand, independently of the reference SQL."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from firmweave.analytics import jobs as analytics
from firmweave.streaming import jobs as streaming
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, dicts

START = datetime(2026, 1, 31, 23, tzinfo=UTC)
HOUR = timedelta(hours=1)
INSTANT = timedelta(microseconds=1)


def make_change(
    number: int,
    offset: timedelta,
    delay: timedelta = timedelta(),
    op: str = "upsert",
    **fields,
) -> dict:
    return {
        "change_id": number,
        "op": op,
        "changed_at": START + offset,
        "received_at": START + offset + delay,
        **fields,
    }


def run(job, spark, data_dir, columns: str, **tables) -> list[tuple]:
    rows = dicts(
        job(spark, str(write_tables(data_dir, tables))).select(*columns.split())
    )
    return [tuple(row.values()) for row in rows]


def test_change_is_late_only_after_48_hours(spark, tmp_path):
    changes = [
        make_change(1, timedelta(), 48 * HOUR),
        make_change(2, HOUR - INSTANT, 48 * HOUR + INSTANT),
        *[make_change(3, HOUR, op="delete")] * 2,
    ]
    columns = "hour_start upserts deletes late_changes"
    actual = run(
        streaming.stream_change_volume, spark, tmp_path, columns, places_changes=changes
    )
    assert_same_rows(actual, [(START, 1, 0, 1), (START + HOUR, 0, 1, 0)])


def test_changes_match_within_168_hours_in_either_direction(spark, tmp_path):
    coordinates = {"latitude": "-20.50", "longitude": "-50"}
    offsets = [-168 * HOUR - INSTANT, -168 * HOUR, 168 * HOUR, 168 * HOUR + INSTANT]
    listings = [
        make_change(change_id, offset, **coordinates)
        for change_id, offset in enumerate(offsets)
    ]
    storefronts = [
        make_change(9, timedelta(), 900 * HOUR, latitude="-20.5", longitude="-50.0")
    ] * 2
    job = streaming.stream_match_by_coordinates
    columns = "places_change_id matched_at"
    actual = run(
        job,
        spark,
        tmp_path,
        columns,
        places_changes=listings,
        delivery_changes=storefronts,
    )
    assert_same_rows(actual, [(1, START), (2, START + 168 * HOUR)])


STATUS_CHANGES = {
    "raw_registry": [{"cnpj": "191", "situacao_cadastral": "ATIVA"}],
    "raw_delivery": [{"slug": slug, "cnpj": "00000000000191"} for slug in "ab"],
    "registry_changes": [
        make_change(4, 3 * HOUR, cnpj="191", situacao_cadastral="ATIVA"),
        make_change(1, HOUR, cnpj=" 191", situacao_cadastral="ativa"),
        make_change(3, 2 * HOUR, 99 * HOUR, cnpj="191", situacao_cadastral="BAIXADA"),
        make_change(2, 2 * HOUR, cnpj="191", situacao_cadastral="INAPTA"),
        make_change(5, 4 * HOUR, op="delete", cnpj="191"),
    ],
}


def test_emits_one_closure_alert_per_ended_active_period(spark, tmp_path):
    actual = run(
        streaming.stream_registry_closures,
        spark,
        tmp_path,
        "change_id deleted storefronts",
        **STATUS_CHANGES,
    )
    assert_same_rows(actual, [(2, False, 2), (5, True, 2)])


def test_counts_competitors_within_500_metres_after_rounding(spark, tmp_path):
    """One degree of latitude is 111,194.93 m, so the other bars are 500.4 m north and 500.6 m south of the first."""
    latitudes = {"first": "0", "north": "0.0045002", "south": "-0.004502"}
    places = [
        {"cid": cid, "place_type": "bar", "latitude": lat, "longitude": "9"}
        for cid, lat in latitudes.items()
    ]
    places.append({**places[0], "cid": "cafe", "place_type": "cafe"})
    actual = run(
        analytics.competitor_density,
        spark,
        tmp_path,
        "cid competitors nearest_m",
        raw_places=places,
    )
    assert_same_rows(
        actual,
        [("first", 1, 500), ("north", 1, 500), ("south", 0, None), ("cafe", 0, None)],
    )

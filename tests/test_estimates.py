"""Check that sketch-based jobs match the exact results within their error bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from firmweave.analytics import jobs, sql
from firmweave.analytics.estimates import QUANTILES
from firmweave.matching.jobs import approx_similar_names
from firmweave.matching.sql import ALL_SIMILAR_NAMES
from firmweave.plans.sql import CLEAN_PLACES
from tests.support import Tables, to_multiset, dicts, get_test_data_dir


@pytest.fixture(scope="module", params=["odd", "empty", "large"])
def inputs(request, tables, empty_tables):
    """Provide each input dataset. Only the large one has enough keys to exceed sketch capacity."""
    return {
        "odd": tables,
        "empty": empty_tables,
        "large": Tables(get_test_data_dir("sf0.1")),
    }[request.param]


def index_by_key(rows, *key_columns):
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_distinct_coverage_within_error_bounds(spark, inputs):
    key_columns = ("area_level", "address_state")
    estimated = index_by_key(
        dicts(jobs.approx_distinct_coverage(spark, inputs.path)), *key_columns
    )
    exact = index_by_key(inputs.dicts(sql.EXACT_DISTINCT_COVERAGE), *key_columns)
    assert estimated.keys() == exact.keys()
    for area, exact_row in exact.items():
        assert estimated[area]["row_count"] == exact_row["row_count"]
        for name in ("companies", "storefronts", "listings", "tax_ids"):
            assert estimated[area][name] == (
                pytest.approx(exact_row[name], rel=0.05, abs=2)
                if exact_row[name]
                else 0
            )


def test_key_overlap_within_error_bounds(spark, inputs):
    estimated = index_by_key(
        dicts(jobs.approx_key_overlap(spark, inputs.path)), "match_rule"
    )
    exact = index_by_key(inputs.dicts(sql.EXACT_KEY_OVERLAP), "match_rule")
    assert estimated.keys() == exact.keys()
    for rule, exact_row in exact.items():
        row = estimated[rule]
        union_size = (
            exact_row["left_keys"] + exact_row["right_keys"] - exact_row["shared_keys"]
        )
        assert row["left_keys"] == pytest.approx(
            exact_row["left_keys"], rel=0.05, abs=2
        )
        assert row["right_keys"] == pytest.approx(
            exact_row["right_keys"], rel=0.05, abs=2
        )
        assert row["shared_keys"] == pytest.approx(
            exact_row["shared_keys"], abs=max(2, 0.05 * union_size)
        )
        assert 0 <= row["shared_keys"] <= min(row["left_keys"], row["right_keys"])


def test_hot_keys_within_error_bounds(spark, inputs):
    key_columns = ("feed", "key_kind", "key_value")
    estimated = index_by_key(
        dicts(jobs.approx_hot_keys(spark, inputs.path)), *key_columns
    )
    exact = index_by_key(inputs.dicts(sql.EXACT_KEY_COUNTS), *key_columns)
    assert {
        key for key, row in exact.items() if row["true_rows"] >= 0.01 * row["feed_rows"]
    } <= estimated.keys()
    for key, row in estimated.items():
        error_bound = 0.005 * exact[key]["feed_rows"]
        assert (
            exact[key]["true_rows"]
            >= error_bound
            >= abs(row["estimated_rows"] - exact[key]["true_rows"])
        )


def test_rating_quantiles_within_error_bounds(spark, inputs):
    groups = defaultdict(list)
    for row in inputs.dicts(CLEAN_PLACES):
        for measure in ("rating", "rating_count"):
            if row[measure] is not None:
                groups[row["place_type"], measure].append(row[measure])
    estimated = index_by_key(
        dicts(jobs.approx_rating_quantiles(spark, inputs.path)), "place_type", "measure"
    )
    assert estimated.keys() == groups.keys()
    for group, values in groups.items():
        size = len(values)
        assert estimated[group]["value_count"] == size
        for name, quantile in QUANTILES.items():
            ranked = enumerate(sorted(values), 1)
            allowed = [
                value
                for rank, value in ranked
                if abs(rank - quantile * size) <= 0.01 * size + 1
            ]
            assert estimated[group][name] in allowed


@pytest.mark.parametrize("fixture", ["tables", "realistic_tables"])
def test_similar_names_have_high_recall_and_no_false_positives(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    approx_pairs = to_multiset(dicts(approx_similar_names(spark, tables.path)))
    exact_pairs = to_multiset(tables.dicts(ALL_SIMILAR_NAMES))
    assert approx_pairs <= exact_pairs
    assert approx_pairs.total() >= int(0.9 * exact_pairs.total()) > 0

"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from firmweave.analytics import jobs as analytics
from firmweave.feeds import FEEDS
from firmweave.matching import jobs as matching
from firmweave.plans import jobs as plans
from firmweave.plans.silver import read_clean
from firmweave.quality import jobs as quality


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleaning_does_not_shuffle(spark, tables, plan_of, feed):
    assert "Exchange" not in plan_of(read_clean(spark, tables.path, feed))


@pytest.mark.parametrize(
    "job",
    [
        plans.delivery_entities,
        plans.registry_entities,
        quality.read_csv_feed,
        quality.source_conflicts,
        matching.link_by_name,
        matching.link_by_phone,
        matching.duplicate_listings,
        analytics.storefront_compliance,
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcast(spark, tables, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|SinglePartition",
        plan_of(job(spark, tables.path)),
    )


@pytest.mark.parametrize(
    "job",
    [
        matching.link_fanout_forecast,
        analytics.approx_key_overlap,
        analytics.approx_hot_keys,
    ],
)
def test_key_statistics_scan_each_feed_once_with_column_pruning(
    spark, tables, plan_of, job
):
    plan = plan_of(job(spark, tables.path))
    scans = re.findall("ReadSchema: (.*)", plan)
    assert len(scans) == 3 and "Join" not in plan
    assert not re.search("phone|rating|razao_social", " ".join(scans))


def test_null_filter_on_formatted_key_is_pushed_down(spark, tables, plan_of):
    assert "PushedFilters: [IsNotNull(cnpj)]" in plan_of(
        matching.link_by_tax_id(spark, tables.path)
    )

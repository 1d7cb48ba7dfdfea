"""Tests for persisted tables under duplicate changes, out-of-order changes and mid-run failures."""

from __future__ import annotations

import math

import pytest

from firmweave.changes import sql
from firmweave.changes.log import CurrentFeedTable
from firmweave.feeds import REGISTRY
from firmweave.plans.gold import SOURCE_KEYS, build_master
from firmweave.plans.sql import crosswalk
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import read_changes, read_raw
from firmweave.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, dicts


def test_merge_handles_out_of_order_and_duplicate_changes(spark, tables, tmp_path):
    registry = CurrentFeedTable(Warehouse(spark, str(tmp_path)), REGISTRY)
    changes_df = read_changes(spark, tables.path, REGISTRY)
    registry.start_from(read_raw(spark, tables.path, REGISTRY))
    registry.merge(changes_df.filter("changed_at >= '2026-02-01'"), fold=True)
    for batch_df in (changes_df.filter("changed_at < '2026-02-01'"), changes_df):
        registry.merge(batch_df)
        assert_matches_sql(registry.read(), tables, sql.CURRENT_REGISTRY)

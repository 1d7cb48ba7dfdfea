from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from firmweave.sources.scratch import materialize, scratch_scope, shared_root
from firmweave.sources.warehouse import (
    VERSIONS_KEPT_PER_RUN,
    TableNotFoundError,
    Warehouse,
)
from tests.support import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_table_is_visible_only_after_commit(spark, warehouse):
    staged = warehouse.stage(spark.range(2), "gold", "numbers")
    with pytest.raises(TableNotFoundError):
        warehouse.read("gold", "numbers")
    warehouse.commit(staged)
    with pytest.raises(Exception, match="broken"):
        failing_df = spark.range(9).selectExpr(
            "if(id = 8, raise_error('broken'), id) AS id"
        )
        warehouse.publish_table(failing_df, "gold", "numbers")
    assert warehouse.read("gold", "numbers").count() == 2


def test_run_removes_only_its_own_old_versions(spark, warehouse):
    Warehouse(spark, warehouse.root).publish_table(spark.range(1), "gold", "numbers")
    previous_run_path = Path(warehouse.require("gold", "numbers").path)
    for _ in range(5):
        warehouse.publish_table(
            warehouse.read("gold", "numbers").selectExpr("id + 1 AS id"),
            "gold",
            "numbers",
        )
    assert warehouse.read("gold", "numbers").collect() == [(5,)]
    assert (
        previous_run_path.exists()
        and len(list(previous_run_path.parent.iterdir())) == 1 + VERSIONS_KEPT_PER_RUN
    )


def test_append_batch_is_idempotent(spark, warehouse):
    for batch_id in (0, 1, 1, 10, 0):
        warehouse.append_batch(
            spark.range(batch_id, batch_id + 1), "streamed", "numbers", batch_id
        )
    assert_same_rows(
        warehouse.read("streamed", "numbers").collect(), [(0,), (1,), (10,)]
    )


def test_append_batch_is_idempotent_after_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("firmweave.sources.warehouse.BATCHES_PER_MERGE", 3)
    for batch_id in [*range(13), 2, 8, 12]:
        warehouse.append_batch(
            spark.range(batch_id, batch_id + 1), "streamed", "numbers", batch_id
        )
    numbers_df = Warehouse(spark, warehouse.root).read("streamed", "numbers")
    assert_same_rows(numbers_df.collect(), zip(range(13)))
    assert len({Path(file).parent for file in numbers_df.inputFiles()}) == 3
    assert len(list(Path(warehouse.location("streamed", "numbers")).iterdir())) == 6


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(shared_root(spark)).path
        )
    assert not scoped_file.exists() and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)

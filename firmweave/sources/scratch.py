"""Materialise intermediate results on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from firmweave.concurrency import map_concurrently
from firmweave.sources.files import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_folder_by_frame: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
# Per session: the number of threads using shuffle cleanup, and the setting to restore when the last one exits.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str | None]] = {}
_shuffle_cleanup_lock = Lock()


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmweave-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    return OwnedFolder(spark, shared_root(spark), f"firmweave-{purpose}")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when each action built and run in the block ends, without waiting for garbage collection."""
    with _shuffle_cleanup_lock:
        ref_count, original_setting = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP, None),
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original_setting
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_setting = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_setting
            elif original_setting is None:
                spark.conf.unset(_SHUFFLE_CLEANUP)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_setting)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder and clean up shuffle files. Uses Zstandard unless the session sets a codec."""
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(
            path, compression=df.sparkSession.conf.get(_PARQUET_CODEC, "zstd")
        )


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it as Parquet and reading it back.

    Unlike an RDD checkpoint, the result has accurate size statistics, so later joins broadcast it
    only if it really is small, and reads benefit from column pruning. The files are deleted when the
    enclosing `scratch_scope` exits, or at application exit if there is none. They are read back in
    `read_session`, which defaults to the DataFrame's own session.
    """
    folder = create_scratch_folder(df.sparkSession, "step")
    write_parquet(df, folder.path)
    scope_folders = _scoped_folders.get()
    if scope_folders is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)
    materialized_df = (
        (read_session or df.sparkSession).read.schema(df.schema).parquet(folder.path)
    )
    _folder_by_frame[materialized_df] = folder
    return materialized_df


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the DataFrame that `build` returns, then delete the intermediate results `build` materialised."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build())


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _folder_by_frame.pop(df).remove()


def supersede(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialise the next iteration's DataFrame, then release the previous one."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialised in the block on exit, so that long runs don't accumulate scratch files."""
    scope_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()

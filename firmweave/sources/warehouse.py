"""Published tables and views, addressed by layer and name.

Overwriting a Parquet directory deletes its contents first, so a failed write would lose the table
and a job could not read the table it replaces. Each write therefore goes to a new directory,
`<root>/<layer>/<name>/<number>-<id>`, and becomes visible only once its commit marker is written.
A view has no data files; its definition is stored in the commit marker.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmweave.sources.files import Folder, OwnedFolder
from firmweave.sources.scratch import create_scratch_folder, write_parquet

FINISHED_MARKER = "_finished.json"
VERSIONS_KEPT_PER_RUN = 3
# Appended batches are compacted hierarchically in groups of this size to limit the number of directories.
BATCHES_PER_MERGE = 16
_BEFORE_FIRST = -1

# A view's source: a Parquet directory path, or the (layer, name) of a warehouse table or view.
Source = str | tuple[str, str]


class TableNotFoundError(LookupError):
    """Raised when no committed table exists with the given layer and name."""


@dataclass(frozen=True)
class Version:
    """A single version of a table. `notes` holds arbitrary metadata supplied by the writer."""

    layer: str
    name: str
    number: int
    path: str
    schema: StructType
    notes: dict[str, Any]


class _BatchRange(NamedTuple):
    """A directory containing the appended batches `first` to `last`, inclusive."""

    first: int
    last: int
    path: str


class Warehouse:
    """Versioned tables organized by layer under `root`, which defaults to a new directory in shared storage.

    Assumes a single writer per table at a time. Versions written by earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_scratch_folder(spark, "warehouse").path).rstrip("/")
        self._staged: dict[str, OwnedFolder] = {}
        self._committed: dict[tuple[str, str], deque[OwnedFolder]] = defaultdict(deque)
        self._appended: dict[tuple[str, str], list[OwnedFolder]] = defaultdict(list)

    def publish_view(
        self, sql: str, layer: str, name: str, sources: dict[str, Source], **notes: Any
    ) -> None:
        """Publish a view definition. `sql` references each source with a `<source_name>` placeholder."""
        self._publish_marker(
            StructType(), layer, name, {"view": sql, "sources": sources, **notes}
        )

    def publish_files(
        self, path: str, schema: StructType, layer: str, name: str
    ) -> None:
        """Register an externally written directory, such as a streaming file sink, as a table."""
        self._publish_marker(schema, layer, name, {"files": path})

    def publish_table(
        self, df: DataFrame, layer: str, name: str, **notes: Any
    ) -> DataFrame:
        """Replace a table with `df` and return the stored result."""
        version = self.stage(df, layer, name, **notes)
        self.commit(version)
        return self.read_version(version)

    def stage(self, df: DataFrame, layer: str, name: str, **notes: Any) -> Version:
        """Write a table's next version. Readers see the previous one until `commit`."""
        version, folder = self._write(
            df, layer, name, self._next_number(layer, name), notes
        )
        self._staged[version.path] = folder
        return version

    def commit(self, version: Version) -> None:
        self._mark_finished(version)
        owned_versions = self._committed[version.layer, version.name]
        owned_versions.append(self._staged.pop(version.path))
        while len(owned_versions) > VERSIONS_KEPT_PER_RUN:
            owned_versions.popleft().remove()

    def discard(self, version: Version) -> None:
        """Delete a staged version without publishing it."""
        self._staged.pop(version.path).remove()

    def remove_superseded(self, layer: str, name: str) -> list[str]:
        """Delete this run's superseded versions of a table and return the paths of those left by other runs."""
        owned_versions = self._committed[layer, name]
        while len(owned_versions) > 1:
            owned_versions.popleft().remove()
        return self._finished(layer, name)[:-1]

    def declare(self, schema: StructType | str, layer: str, name: str) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if self.latest(layer, name) is None:
            folder = OwnedFolder(
                self.spark, self.location(layer, name), _zero_pad(_BEFORE_FIRST)
            )
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._mark_finished(
                Version(layer, name, _BEFORE_FIRST, folder.path, parsed_schema, {})
            )

    def append_batch(self, df: DataFrame, layer: str, name: str, batch_id: int) -> None:
        """Idempotently append a micro-batch to an append-only table, skipping batch IDs already committed."""
        committed_ranges = self._batches(layer, name)
        if any(
            batch_range.first <= batch_id <= batch_range.last
            for batch_range in committed_ranges
        ):
            return
        self._append(df, layer, name, batch_id, batch_id)
        if (batch_id + 1) % BATCHES_PER_MERGE:
            return

        # Delete directories superseded by the previous compaction; readers have had a full cycle to finish.
        owned_folders = self._appended[layer, name]
        active_paths = {r.path for r in self._batches(layer, name)}
        for folder in [
            folder for folder in owned_folders if folder.path not in active_paths
        ]:
            folder.remove()
            owned_folders.remove(folder)
        span = BATCHES_PER_MERGE
        while (batch_id + 1) % (span * BATCHES_PER_MERGE) == 0:
            span *= BATCHES_PER_MERGE
        paths = [
            r.path for r in self._batches(layer, name) if 0 <= batch_id - r.first < span
        ]
        self._append(
            self.spark.read.schema(df.schema).parquet(*paths),
            layer,
            name,
            batch_id + 1 - span,
            batch_id,
        )

    def latest(self, layer: str, name: str) -> Version | None:
        paths = self._finished(layer, name)
        if not paths:
            return None
        marker = json.loads(Folder(self.spark, paths[-1]).read_text(FINISHED_MARKER))
        return Version(
            layer,
            name,
            marker["number"],
            paths[-1],
            StructType.fromJson(marker["schema"]),
            marker["notes"],
        )

    def require(self, layer: str, name: str) -> Version:
        version = self.latest(layer, name)
        if version is None:
            raise TableNotFoundError(f"no table {layer}.{name} in {self.root}")
        return version

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a view, the latest version of a table, or all batches of an append-only table."""
        version = self.require(layer, name)
        if "view" in version.notes:
            return self.spark.sql(self.definition(layer, name))
        return self.spark.read.schema(version.schema).parquet(*self._paths(version))

    def read_version(self, version: Version) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(version.path)

    def definition(self, layer: str, name: str) -> str:
        """Return a session-independent SQL query equivalent to the current result of `read`."""
        version = self.require(layer, name)
        if "view" in version.notes:
            return self.resolve(version.notes["view"], version.notes["sources"])
        if not self.read(layer, name).inputFiles():
            nulls = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in version.schema
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        return " UNION ALL ".join(
            self.resolve("SELECT * FROM <rows>", {"rows": path})
            for path in self._paths(version)
        )

    def resolve(self, sql: str, sources: dict[str, Source]) -> str:
        """Replace each `<source_name>` placeholder with SQL that reads the source's current files."""
        for name, source in sources.items():
            if isinstance(source, str):
                sql = sql.replace(f"<{name}>", f"parquet.`{source.replace('`', '``')}`")
            else:
                sql = sql.replace(f"<{name}>", f"({self.definition(*source)})")
        return sql

    def names(self, layer: str) -> list[str]:
        """List the tables and views published in a layer."""
        folders = Folder(self.spark, f"{self.root}/{layer}").subfolders()
        return [name for name in folders if self._finished(layer, name)]

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _next_number(self, layer: str, name: str) -> int:
        current = self.latest(layer, name)
        return current.number + 1 if current else 0

    def _publish_marker(
        self, schema: StructType, layer: str, name: str, notes: dict[str, Any]
    ) -> None:
        version_number = self._next_number(layer, name)
        folder = OwnedFolder(
            self.spark, self.location(layer, name), _zero_pad(version_number)
        )
        self._staged[folder.path] = folder
        self.commit(Version(layer, name, version_number, folder.path, schema, notes))

    def _append(
        self, df: DataFrame, layer: str, name: str, first_id: int, last_id: int
    ) -> None:
        folder = OwnedFolder(
            self.spark,
            self.location(layer, name),
            f"{_zero_pad(last_id)}-{_zero_pad(first_id)}",
        )
        write_parquet(df, folder.path)
        self._mark_finished(
            Version(layer, name, last_id, folder.path, df.schema, {"appended": True})
        )
        self._appended[layer, name].append(folder)

    def _batches(self, layer: str, name: str) -> list[_BatchRange]:
        """Return the batch ranges of an append-only table that have not been superseded by compaction."""
        all_ranges = []
        for path in self._finished(layer, name, prefix="[0-9]"):
            batch_ids = path.rpartition("/")[2].split("-")[:-1]
            all_ranges.append(_BatchRange(int(batch_ids[-1]), int(batch_ids[0]), path))
        active_ranges: list[_BatchRange] = []
        for batch_range in sorted(all_ranges, key=lambda r: (r.first, -r.last)):
            if not active_ranges or batch_range.last > active_ranges[-1].last:
                active_ranges.append(batch_range)
        return active_ranges

    def _paths(self, version: Version) -> list[str]:
        if version.notes.get("appended"):
            return [
                batch_range.path
                for batch_range in self._batches(version.layer, version.name)
            ]
        return [version.notes.get("files", version.path)]

    def _write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        version_number: int,
        notes: dict[str, Any],
    ) -> tuple[Version, OwnedFolder]:
        folder = OwnedFolder(
            self.spark, self.location(layer, name), _zero_pad(version_number)
        )
        write_parquet(df, folder.path)
        return (
            Version(layer, name, version_number, folder.path, df.schema, notes),
            folder,
        )

    def _mark_finished(self, version: Version) -> None:
        marker = {
            "number": version.number,
            "schema": version.schema.jsonValue(),
            "notes": version.notes,
        }
        Folder(self.spark, version.path).write_text(FINISHED_MARKER, json.dumps(marker))

    def _finished(self, layer: str, name: str, prefix: str = "") -> list[str]:
        path = self.location(layer, name)
        return [
            f"{path}/{folder}"
            for folder in Folder(self.spark, path).subfolders_holding(
                FINISHED_MARKER, prefix
            )
        ]


def _zero_pad(number: int) -> str:
    return f"{number:012d}"

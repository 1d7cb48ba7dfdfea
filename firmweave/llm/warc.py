"""Indexed WARC 1.1 archives: filter records in the index, then fetch only their byte ranges.

An archive is a folder with `records/*.warc.gz`, one gzip member per record, and a Parquet `index`.
Executors access the files through `pyarrow.fs`, so the folder can be on any filesystem it supports.
"""

from __future__ import annotations

import gzip
import hashlib
import string
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from typing import Any, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmweave.llm.batches import bounded_slices
from firmweave.operators.joins import lookup
from firmweave.sources.files import Folder
from firmweave.sources.scratch import materialize, scratch_scope

# Reading through a gap of up to MAX_GAP_BYTES is cheaper than a new request. MAX_READ_BYTES is a soft cap per request.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 8 << 20
# Approximate number of bytes each read task fetches and decompresses.
BYTES_PER_TASK = 64 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADERS_END = b"\r\n\r\n"

_RECORD = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_LOCATION = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX = pa.schema(_RECORD | {"payload_bytes": pa.int64()} | _LOCATION)
_PAGES = pa.schema(_RECORD | {"payload": pa.binary()})


class ByteRange(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


class Archive:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._index_path = f"{folder.rstrip('/')}/index"
        self._records_uri = f"{Folder(spark, folder).uri().rstrip('/')}/records"

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        target_file_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per row of `pages_df` (`page_id`, `url`, `html`). The archive must not already exist.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a
        response record and the others become revisit records. Each task attempt writes its own files and
        only successful attempts are indexed, so partial output from a lost executor is never read.

        Null html is written as an empty payload, and a null URL stays null in the index. A page with a
        null id can't be referenced or ordered, so it is always a response, as is any duplicate of a
        response's row. Other columns are ignored, and empty input produces an empty index.
        """
        payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
        payloads_df = pages_df.select(
            F.col("page_id").cast("bigint"),
            F.col("url").cast("string"),
            payload.alias("payload"),
            F.unhex(F.sha1(payload)).alias("digest"),
        )
        originals_df = (
            payloads_df.where(
                F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
            )
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
            .where("original < last")
            .drop("last")
        )
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        with scratch_scope():
            records_df = lookup(
                payloads_df, materialize(originals_df), "digest"
            ).selectExpr(
                "page_id",
                "url",
                "digest",
                "length(payload) AS payload_bytes",
                "if(original < page_id, original, NULL) AS refers_to",
                "if(original < page_id, X'', payload) AS payload",
            )
            write_partition = partial(
                _write_partition, self._records_uri, warc_date, target_file_bytes
            )
            records_df.mapInArrow(
                write_partition, from_arrow_schema(_INDEX)
            ).write.parquet(self._index_path)

    def index(self) -> DataFrame:
        """Read the index: each record's page id, URL, type, payload digest and size, `file`, `offset` and `length`."""
        return self._spark.read.schema(from_arrow_schema(_INDEX)).parquet(
            self._index_path
        )

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Read the records whose index rows match `condition`, resolving revisits to their full `payload`.

        Ids and types are taken from the WARC headers. The read fails if a payload doesn't match its digest.
        """
        index_df = self.index()
        location = F.struct(*_LOCATION)
        filtered_df = index_df.where(condition)
        grouped_responses = index_df.where("record_type = 'response'").groupBy(
            "page_id", "payload_digest"
        )
        originals_df = grouped_responses.agg(F.min(location).alias("original"))
        resolved_df = lookup(
            filtered_df,
            originals_df,
            {"refers_to": "page_id", "payload_digest": "payload_digest"},
        )
        # By default Spark would size partitions by the index rows, which are far smaller than their records.
        num_partitions = (
            1
            + (filtered_df.selectExpr("sum(length + payload_bytes)").first()[0] or 0)
            // BYTES_PER_TASK
        )
        # Co-locate adjacent records in one partition while splitting large files across many.
        partitioned_df = resolved_df.repartition(
            num_partitions, "file", F.expr(f"offset DIV {MAX_READ_BYTES // 8}")
        )
        return (
            partitioned_df.sortWithinPartitions("file", "offset")
            .select(
                "url",
                "payload_bytes",
                location.alias("own"),
                F.coalesce("original", location).alias("original"),
            )
            .mapInArrow(
                partial(_read_partition, self._records_uri), from_arrow_schema(_PAGES)
            )
        )


def coalesce_ranges(ranges: Iterable[ByteRange]) -> list[list[ByteRange]]:
    """Deduplicate and sort byte ranges, then group nearby ones so each group can be fetched in one request."""
    groups: list[list[ByteRange]] = []
    for current in sorted(set(ranges)):
        is_near = (
            groups
            and groups[-1][-1].file == current.file
            and current.offset - groups[-1][-1].end <= MAX_GAP_BYTES
        )
        if is_near and current.end - groups[-1][0].offset <= MAX_READ_BYTES:
            groups[-1].append(current)
        else:
            groups.append([current])
    return groups


def _write_partition(
    uri: str, warc_date: str, target_file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_pages() -> Iterator[dict[str, Any]]:
        for batch in batches:
            for row_slice in bounded_slices(
                pc.binary_length(batch["payload"]).to_numpy(), MAX_READ_BYTES
            ):
                yield from batch[row_slice].to_pylist()

    for entries in batched(
        _write_files(uri, warc_date, target_file_bytes, iter_pages()), 10_000
    ):
        yield pa.RecordBatch.from_pylist(list(entries), _INDEX)


def _write_files(
    uri: str, warc_date: str, target_file_bytes: int, pages: Iterator[dict[str, Any]]
) -> Iterator[dict[str, Any]]:
    """Write pages to WARC files, rolling over at `target_file_bytes`, and yield their index entries."""
    filesystem, folder = FileSystem.from_uri(uri)
    for first_page in pages:
        filesystem.create_dir(folder)
        file_name = f"{uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(_build_warcinfo_record(file_name, warc_date))
            for page in chain([first_page], pages):
                page["payload_digest"] = b32encode(page.pop("digest")).decode()
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                length = file.write(
                    _build_page_record(page, page.pop("payload"), warc_date)
                )
                yield page | {"file": file_name, "offset": offset, "length": length}
                offset += length
                if offset >= target_file_bytes:
                    break


def _build_warcinfo_record(file_name: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": warc_date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: firmweave\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict[str, Any], payload: bytes, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["payload_digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            page["refers_to"], page["payload_digest"]
        )
        headers["Refers-To-Page-ID"] = page["refers_to"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    return _build_gzip_member(headers, http_headers.encode() + _HEADERS_END + payload)


def _record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _build_gzip_member(headers: dict[str, Any], block: bytes) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return gzip.compress(
        header_text.encode() + _HEADERS_END + block + _HEADERS_END,
        compresslevel=3,
        mtime=0,
    )


def _read_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for row_slice in bounded_slices(
            batch["payload_bytes"].to_numpy(), MAX_READ_BYTES
        ):
            record_ranges = [
                ByteRange(**location)
                for location in batch["own"][row_slice].to_pylist()
            ]
            original_ranges = [
                ByteRange(**location)
                for location in batch["original"][row_slice].to_pylist()
            ]
            records = {
                byte_range: _parse_record(member)
                for byte_range, member in _fetch_ranges(
                    filesystem, folder, record_ranges + original_ranges
                )
            }
            pages = [
                _build_page_row(
                    url, records[record_range][0], records[original_range][1]
                )
                for url, record_range, original_range in zip(
                    batch["url"][row_slice].to_pylist(), record_ranges, original_ranges
                )
            ]
            yield pa.RecordBatch.from_pylist(pages, _PAGES)


def _fetch_ranges(
    filesystem: FileSystem, folder: str, ranges: list[ByteRange]
) -> Iterator[tuple[ByteRange, bytes]]:
    for file_name, groups in groupby(
        coalesce_ranges(ranges), key=lambda group: group[0].file
    ):
        with filesystem.open_input_file(f"{folder}/{file_name}") as file:
            for group in groups:
                start = group[0].offset
                data = file.read_at(group[-1].end - start, start)
                yield from (
                    (
                        byte_range,
                        data[byte_range.offset - start : byte_range.end - start],
                    )
                    for byte_range in group
                )


def _parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC headers and HTTP body."""
    header_bytes, _, rest = gzip.decompress(member).partition(_HEADERS_END)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(_HEADERS_END)[2]


def _build_page_row(
    url: str | None, headers: dict[str, str], payload: bytes
) -> dict[str, Any]:
    digest = b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()
    if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return dict(
        zip(
            _PAGES.names,
            (page_id, url, headers["WARC-Type"], refers_to, digest, payload),
        )
    )

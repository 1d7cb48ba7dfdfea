"""Exact substring deduplication using a sparse suffix array that is range-partitioned across the cluster.

Emitting a suffix for every byte would shuffle a hundred times the corpus size. Instead, each window
of `length` bytes selects a content-defined anchor (its minimizer), and only suffixes at anchors are
sorted, each with the preceding bytes that its windows cover. Two windows are equal if and only if
their anchors have the same offset and the text matches on both sides, so no duplicate is missed.

1. Sample the suffixes to get range bounds that split the sort order into balanced buckets. Ties are
   broken by a hash of the suffix location, so heavily duplicated passages do not cause skew.
2. Sort each bucket with multikey quicksort, and mark windows that equal an earlier one as duplicates.
3. Windows whose suffix shares a prefix with one of the bucket's bounds may have duplicates in other
   buckets. Compare the first occurrence of each such window across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from firmweave.llm.batches import bounded_slices, counts_to_offsets
from firmweave.llm.suffix_sort import (
    HASH_MULTIPLIER,
    SuffixArray,
    common_prefix_lengths,
    find_minimizer_positions,
)
from firmweave.operators.joins import lookup
from firmweave.operators.merge import unique_column_name, expand_struct
from firmweave.operators.ranking import add_row_numbers
from firmweave.sources.scratch import materialize

# Every task that partitions suffixes receives all range bounds: about 100 MB at this limit.
MAX_BUCKETS = 1_000_000
# Above this many buckets, blocks would be too small to compress, so suffixes are shuffled in two stages.
MAX_FAN_OUT = 1_000
_SAMPLES_PER_BUCKET = 128
_TEXT_BYTES_PER_CHUNK = 8 << 20
_WINDOWS_PER_STRIDE = 1 << 16

# A suffix starts at byte `anchor` of a document and represents the windows that start `low` to `high` bytes earlier.
_LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("anchor", "<i4"),
        ("low", "<i2"),
        ("high", "<i2"),
    ]
)
_SUFFIX_BLOCKS_SCHEMA = "bucket int, places binary, contexts binary"
_MATCHES_SCHEMA = (
    "doc_id bigint, version int, start bigint, end bigint, undecided binary"
)
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct({"removed_spans": _SPANS, "kept_bytes": pa.binary()})


@dataclass(frozen=True)
class _ContextLayout:
    """Layout of a suffix's context row: `before` bytes preceding the anchor, then `length` bytes starting at it."""

    length: int

    @property
    def gram(self) -> int:
        return min(12, (self.length + 1) // 2)

    @property
    def before(self) -> int:
        return self.length - self.gram

    def needed(self, locations: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each context that are covered by one of its windows."""
        offsets = np.arange(-self.before, self.length, dtype=np.int16)
        return (offsets >= -locations["high"][:, None]) & (
            offsets < self.length - locations["low"][:, None]
        )


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    suffixes_per_bucket: int = 200_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove from each UTF-8 text every byte covered by a `length`-byte window that also occurs earlier.

    Earlier means in a document with a lower integer key, or at a lower offset in the same one. Adds
    `removed_spans` (maximal runs, as byte offsets with exclusive ends), `kept_bytes` and `kept_text`,
    in which partially removed characters are replaced with U+FFFD.

    Null text is treated as empty. Rows with the same key and text are one document and get the same
    result; different texts with the same key are ordered by hash. Rows with a null key cannot be
    ordered, so they are neither modified nor compared with other rows.
    """
    if not 1 <= length < 2**14:
        raise ValueError("length must be from 1 to 16383")
    doc_key_col = unique_column_name(docs, "_identity")
    spans_col = unique_column_name(docs, "_spans")
    text_bytes = F.coalesce(F.col(text), F.lit("")).cast("binary")
    doc_key = F.struct(
        F.col(key).cast("bigint").alias("doc_id"), F.hash(text_bytes).alias("version")
    )
    keyed_docs = docs.withColumn(doc_key_col, doc_key)
    corpus = keyed_docs.where(F.isnotnull(key)).select(
        f"{doc_key_col}.*", text_bytes.alias("data")
    )
    # A document's distinct spans are proportional to its length, so they fit in memory if the document does.
    spans_by_doc = (
        _find_duplicate_spans(corpus, _ContextLayout(length), suffixes_per_bucket)
        .groupBy(F.struct("doc_id", "version").alias(doc_key_col))
        .agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
    )
    deduplicated = expand_struct(
        lookup(keyed_docs, spans_by_doc, doc_key_col),
        _remove_spans(text_bytes, F.col(spans_col)),
    ).drop(doc_key_col, spans_col)
    return deduplicated.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(
    corpus: DataFrame, layout: _ContextLayout, suffixes_per_bucket: int
) -> DataFrame:
    range_bounds = _sample_range_bounds(corpus, layout, suffixes_per_bucket)
    buckets = _partition_suffixes(corpus, layout, range_bounds)
    matches = materialize(
        buckets.mapInArrow(
            partial(_search_bucket, layout, range_bounds), _MATCHES_SCHEMA
        )
    )

    # Each bucket emits a given window only once, so no group here is larger than the number of buckets.
    location = F.struct("doc_id", "version", "start")
    is_later = location > F.min(location).over(Window.partitionBy("undecided"))
    cross_bucket_duplicates = (
        matches.where("undecided IS NOT NULL")
        .withColumn("is_later", is_later)
        .where("is_later")
    )
    return (
        matches.where("undecided IS NULL")
        .unionByName(cross_bucket_duplicates.drop("is_later"))
        .drop("undecided")
    )


def _partition_suffixes(
    corpus: DataFrame, layout: _ContextLayout, range_bounds: np.ndarray
) -> DataFrame:
    """Return serialized suffix blocks, range-partitioned with one partition per bucket."""
    num_buckets = len(range_bounds) + 1
    buckets_per_group = math.isqrt(num_buckets) if num_buckets > MAX_FAN_OUT else 1
    blocks = corpus.mapInArrow(
        lambda batches: _bucket_suffixes(
            layout, range_bounds, buckets_per_group, _iter_suffixes(layout, batches)
        ),
        _SUFFIX_BLOCKS_SCHEMA,
    )
    if buckets_per_group > 1:
        coarse_blocks = blocks.repartitionById(
            num_buckets, F.col("bucket") + F.spark_partition_id() % buckets_per_group
        )
        blocks = coarse_blocks.mapInArrow(
            lambda batches: _bucket_suffixes(
                layout, range_bounds, 1, _iter_deserialized_blocks(layout, batches)
            ),
            _SUFFIX_BLOCKS_SCHEMA,
        )
    return blocks.repartitionById(num_buckets, "bucket")


def _sample_range_bounds(
    corpus: DataFrame, layout: _ContextLayout, suffixes_per_bucket: int
) -> np.ndarray:
    sample_interval = max(1, suffixes_per_bucket // _SAMPLES_PER_BUCKET)

    def sample_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations, contexts in _iter_suffixes(layout, batches):
            is_sampled = _hash_locations(locations) % sample_interval == 0
            keys = _sort_keys(layout, locations[is_sampled], contexts[is_sampled])
            yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

    ranked_keys = add_row_numbers(
        materialize(corpus.mapInArrow(sample_sort_keys, "key binary")),
        [],
        ["key"],
        "rank",
    )
    boundary_keys = materialize(
        ranked_keys.where(
            F.col("rank") % (suffixes_per_bucket // sample_interval) == 0
        ).select("key")
    )
    if boundary_keys.count() >= MAX_BUCKETS:
        raise ValueError(
            f"the corpus needs over {MAX_BUCKETS} buckets; raise suffixes_per_bucket"
        )
    return np.unique(
        np.array(boundary_keys.toArrow()["key"].to_pylist(), f"S{layout.length + 4}")
    )


def _iter_suffixes(
    layout: _ContextLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the locations and contexts of the documents' suffixes, one bounded chunk of text at a time."""
    for batch in _deduplicate_rows(batches):
        for rows in bounded_slices(
            pc.binary_length(batch["data"]).to_numpy(), _TEXT_BYTES_PER_CHUNK
        ):
            docs = batch[rows]
            doc_offsets = counts_to_offsets(pc.binary_length(docs["data"]).to_numpy())
            padding = bytes(layout.before)
            padded = np.frombuffer(
                b"".join([padding, *docs["data"].to_pylist(), padding]), np.uint8
            )
            num_windows = doc_offsets[-1] - layout.length + 1
            for stride_start in range(0, num_windows, _WINDOWS_PER_STRIDE):
                window_starts = np.arange(
                    stride_start, min(num_windows, stride_start + _WINDOWS_PER_STRIDE)
                )
                yield _extract_stride_suffixes(
                    layout, docs, doc_offsets, padded, window_starts
                )


def _deduplicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop duplicate documents within a task, since no range bound could separate their identical suffixes."""
    seen = set()
    for batch in batches:
        row_by_doc_key = dict(
            zip(
                zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist()),
                range(len(batch)),
            )
        )
        new_rows = np.array(
            [row for doc_key, row in row_by_doc_key.items() if doc_key not in seen],
            np.int64,
        )
        yield batch if len(new_rows) == len(batch) else batch.take(new_rows)
        seen.update(row_by_doc_key)


def _extract_stride_suffixes(
    layout: _ContextLayout,
    docs: pa.RecordBatch,
    doc_offsets: np.ndarray,
    padded: np.ndarray,
    window_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    stride_bytes = padded[
        layout.before
        + window_starts[0] : layout.before
        + window_starts[-1]
        + layout.length
    ]
    minimizer_positions = window_starts[0] + find_minimizer_positions(
        stride_bytes, layout.length, layout.gram
    )
    run_offsets = np.flatnonzero(np.diff(minimizer_positions, prepend=-1, append=-1))
    anchors = minimizer_positions[run_offsets[:-1]]
    # Of the windows that share an anchor, keep only those fully contained in the anchor's document.
    doc_indices = np.searchsorted(doc_offsets, anchors, side="right") - 1
    high = anchors - np.maximum(
        window_starts[run_offsets[:-1]], doc_offsets[doc_indices]
    )
    low = anchors - np.minimum(
        window_starts[run_offsets[1:] - 1], doc_offsets[doc_indices + 1] - layout.length
    )
    fields = [
        docs["doc_id"].to_numpy()[doc_indices],
        docs["version"].to_numpy()[doc_indices],
        anchors - doc_offsets[doc_indices],
        low,
        high,
    ]
    locations = np.asarray(np.rec.fromarrays(fields, _LOCATION_DTYPE))[low <= high]
    contexts = sliding_window_view(padded, layout.before + layout.length)[
        anchors[low <= high]
    ]
    return locations, contexts * layout.needed(locations)


def _hash_locations(locations: np.ndarray) -> np.ndarray:
    mixed = (
        locations["doc_id"].astype(np.uint64) * HASH_MULTIPLIER
        + locations["anchor"].astype(np.uint64)
    ) * HASH_MULTIPLIER
    return ((mixed ^ mixed >> 32) * HASH_MULTIPLIER >> 32).astype(np.uint32)


def _sort_keys(
    layout: _ContextLayout, locations: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    keys = np.hstack(
        [
            contexts[:, layout.before :],
            _hash_locations(locations).view(np.uint8).reshape(-1, 4),
        ]
    )
    return keys.view(f"S{layout.length + 4}").ravel()


def _bucket_suffixes(
    layout: _ContextLayout,
    range_bounds: np.ndarray,
    buckets_per_group: int,
    suffixes: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pack suffixes into compressed blocks by bucket group, which shuffles far less data than one row per suffix."""
    buffer, buffered_bytes = [], 0
    for locations, contexts in suffixes:
        bucket_ids = np.searchsorted(
            range_bounds, _sort_keys(layout, locations, contexts), side="right"
        )
        buffer.append(
            (bucket_ids - bucket_ids % buckets_per_group, locations, contexts)
        )
        buffered_bytes += contexts.nbytes
        if buffered_bytes > 4 * _TEXT_BYTES_PER_CHUNK:
            yield _serialize_suffixes(layout, *map(np.concatenate, zip(*buffer)))
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _serialize_suffixes(layout, *map(np.concatenate, zip(*buffer)))


def _serialize_suffixes(
    layout: _ContextLayout,
    bucket_ids: np.ndarray,
    locations: np.ndarray,
    contexts: np.ndarray,
) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor(level=3).compress
    order = np.argsort(bucket_ids, kind="stable")
    distinct_bucket_ids, bucket_starts = np.unique(bucket_ids[order], return_index=True)
    rows_by_bucket = np.split(order, bucket_starts[1:])
    return pa.record_batch(
        {
            "bucket": distinct_bucket_ids.astype(np.int32),
            # Store as byte planes for better compression: the high bytes of all locations are nearly identical.
            "places": [
                compress(
                    locations[rows].view(np.uint8).reshape(len(rows), -1).tobytes("F")
                )
                for rows in rows_by_bucket
            ],
            "contexts": [
                compress(contexts[rows][layout.needed(locations[rows])])
                for rows in rows_by_bucket
            ],
        }
    )


def _iter_deserialized_blocks(
    layout: _ContextLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _deserialize_suffixes(layout, batch[row : row + 1])
        for batch in batches
        for row in range(len(batch))
    )


def _deserialize_suffixes(
    layout: _ContextLayout, blocks: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    def decompress_column(column: str) -> list[np.ndarray]:
        return [
            np.frombuffer(zstandard.decompress(block.as_py()), np.uint8)
            for block in blocks[column]
        ]

    byte_planes = np.hstack(
        [
            block.reshape(_LOCATION_DTYPE.itemsize, -1)
            for block in decompress_column("places")
        ]
    )
    locations = np.frombuffer(byte_planes.tobytes("F"), _LOCATION_DTYPE)
    contexts = np.zeros((len(locations), layout.before + layout.length), np.uint8)
    contexts[layout.needed(locations)] = np.concatenate(decompress_column("contexts"))
    return locations, contexts


def _search_bucket(
    layout: _ContextLayout, range_bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket's duplicate spans, plus windows that need a cross-bucket check, with their bytes in `undecided`."""
    if not (block_batches := list(batches)):
        return
    bucket_id = block_batches[0]["bucket"][0].as_py()
    locations, contexts = _deserialize_suffixes(
        layout, pa.Table.from_batches(block_batches)
    )
    suffixes = contexts[:, layout.before :]
    forward = SuffixArray.of(suffixes)
    backward = SuffixArray.of(contexts[:, layout.length - 1 :: -1])
    boundary_lcp = np.zeros(len(locations), np.int64)
    for bound in (
        range_bounds[max(0, bucket_id - 1) : bucket_id + 1]
        .view(np.uint8)
        .reshape(-1, layout.length + 4)
    ):
        boundary_lcp = np.maximum(
            boundary_lcp, common_prefix_lengths(suffixes, bound[: layout.length])
        )

    # A window starting `offset` bytes before its anchor must match that many bytes before the anchor and the rest after.
    low = locations["low"].copy()
    high = locations["high"].copy()
    min_candidate_offset = np.maximum(low, layout.length - forward.longest_match())
    max_candidate_offset = np.minimum(high, backward.longest_match() - layout.gram)
    min_undecided_offset = np.maximum(low, layout.length - boundary_lcp)
    corpus_rank = _corpus_order(locations)
    min_duplicate_offset = np.full(len(locations), layout.length)
    max_duplicate_offset = np.full(len(locations), -1)
    for offset in range(layout.before + 1):
        candidates = np.flatnonzero(
            (min_candidate_offset <= offset) & (offset <= max_candidate_offset)
        )
        forward_classes = forward.classes(candidates, layout.length - offset)
        backward_classes = backward.classes(candidates, layout.gram + offset)
        duplicates = candidates[
            _is_later_occurrence(
                forward_classes * (len(locations) + 2) + backward_classes,
                corpus_rank[candidates],
            )
        ]
        min_duplicate_offset[duplicates] = np.minimum(
            min_duplicate_offset[duplicates], offset
        )
        max_duplicate_offset[duplicates] = offset

        undecided = np.flatnonzero(
            (min_undecided_offset <= offset)
            & (offset <= high)
            & (max_duplicate_offset != offset)
        )
        if len(undecided):
            windows = contexts[undecided, layout.before - offset :][:, : layout.length]
            yield _build_matches_batch(
                locations[undecided],
                -offset,
                layout.length - offset,
                pa.array(map(bytes, windows), pa.binary()),
            )

    # All windows of a suffix overlap at its anchor, so its duplicate windows merge into one span.
    duplicate_rows = np.flatnonzero(max_duplicate_offset >= 0)
    null_windows = pa.nulls(len(duplicate_rows), pa.binary())
    yield _build_matches_batch(
        locations[duplicate_rows],
        -max_duplicate_offset[duplicate_rows],
        layout.length - min_duplicate_offset[duplicate_rows],
        null_windows,
    )


def _corpus_order(locations: np.ndarray) -> np.ndarray:
    """Return each suffix's dense rank in corpus order. Suffixes at the same location share a rank."""
    columns = np.stack([locations["anchor"], locations["version"], locations["doc_id"]])
    order = np.lexsort(columns)
    corpus_rank = np.zeros(len(locations), np.int64)
    corpus_rank[order[1:]] = np.cumsum(
        (columns[:, order[1:]] != columns[:, order[:-1]]).any(axis=0)
    )
    return corpus_rank


def _is_later_occurrence(classes: np.ndarray, corpus_rank: np.ndarray) -> np.ndarray:
    distinct_classes, class_indices = np.unique(classes, return_inverse=True)
    min_rank = np.full(len(distinct_classes), np.iinfo(np.int64).max)
    np.minimum.at(min_rank, class_indices, corpus_rank)
    return corpus_rank > min_rank[class_indices]


def _build_matches_batch(
    locations: np.ndarray,
    start_offset: np.ndarray | int,
    end_offset: np.ndarray | int,
    windows: pa.Array,
) -> pa.RecordBatch:
    anchors = locations["anchor"].astype(np.int64)
    columns = [
        locations["doc_id"].copy(),
        locations["version"].copy(),
        anchors + start_offset,
        anchors + end_offset,
        windows,
    ]
    return pa.record_batch(
        columns, names=["doc_id", "version", "start", "end", "undecided"]
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans_from_text, texts, duplicate_spans),
            _REMOVAL_RESULT_TYPE,
            size=len(texts),
        )

    return remove_spans_udf(text_bytes, spans)


def _remove_spans_from_text(
    text: pa.BinaryScalar, spans: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes]:
    text_bytes = text.as_py()
    if not spans.is_valid:
        return [], text_bytes
    starts, ends = (np.sort(column.to_numpy()) for column in spans.values.flatten())
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    return list(zip(starts, ends)), b"".join(
        text_bytes[a:b] for a, b in zip([0, *ends], [*starts, len(text_bytes)])
    )

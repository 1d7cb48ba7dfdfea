"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.llm.batches import (
    bounded_slices,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from firmweave.llm.tokenizing import TextEncoder

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
_TEXT_BYTES_PER_CHUNK = 8 << 20
_SEQUENCES_PER_PARTITION = 1 << 36


class OpenBins:
    """Best-fit bin packer that keeps at most `limit` partially filled bins open.

    A bitmask tracks free space: bit `n` is set if some bin has exactly `n` free slots. The best fit
    is the lowest set bit at or above the item's size. When the limit is exceeded, the fullest bin
    (the lowest set bit overall) is closed.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_sizes = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self._open = self._started = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin ID and offset. Bins are numbered from 0 in the order they are opened."""
        if fit_mask := self._free_sizes >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > size:
            self._bins_with[free_space - size].append(bin_id)
            self._free_sizes |= 1 << (free_space - size)
            self._open += 1
            if self._open > self._limit:
                self._take(_lowest_set_bit(self._free_sizes))
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_with[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_tokens: int = 4096,
    max_open_bins: int = 1024,
    encoder: type[TextEncoder] = TextEncoder,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its token IDs and position in a sequence.

    Each document is encoded as its token IDs followed by `eos_token_id`. Only documents longer than
    `max_tokens` are split, into full-length pieces and a remainder. `start` is the piece's token offset
    in the document, `offset` is its token offset in the sequence, and `ids` holds its token IDs as
    little-endian uint32 values.

    Each partition is packed independently in a streaming pass, which avoids a shuffle and wastes about
    one sequence per partition. Within each chunk of a few megabytes of text, pieces are placed longest
    first. Rows are sorted within partitions so that task retries are deterministic.

    Null or empty text is encoded as just `eos_token_id`. Every row is packed, including those with null
    or duplicate keys. Other columns are ignored, and empty input produces empty output.
    """
    if max_tokens < 1 or max_open_bins < 1:
        raise ValueError("max_tokens and open_bins must be positive")
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so this preserves each worker's encoder and its word cache.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoder_cache.value:
            encoder_cache.value.append(encoder(tokenizer_definition))
        tokenizer = encoder_cache.value[0]
        bins = OpenBins(max_tokens, max_open_bins)
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for batch in batches:
            for row_slice in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_CHUNK
            ):
                encoded = tokenizer.encode(batch["text"][row_slice])
                token_counts = encoded.value_lengths().to_numpy()
                token_ids = np.insert(
                    encoded.flatten().to_numpy(),
                    counts_to_offsets(token_counts)[1:],
                    eos_token_id,
                )
                doc_indices, piece_indices, piece_lengths = _split_into_pieces(
                    token_counts + 1, max_tokens
                )
                placements = np.empty((len(piece_lengths), 2), np.int64)
                packing_order = np.argsort(-piece_lengths, kind="stable")
                placements[packing_order] = [
                    bins.place(size) for size in piece_lengths[packing_order].tolist()
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * max_tokens,
                        "length": piece_lengths,
                        "sequence_id": base_sequence_id + placements[:, 0],
                        "offset": placements[:, 1],
                        "ids": _as_binary(token_ids, piece_lengths),
                    }
                )

    texts = docs.select(
        F.col(key_col).cast("bigint").alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_into_pieces(
    doc_lengths: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's document index, index within that document, and length."""
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    return (
        doc_indices,
        piece_indices,
        np.minimum(max_tokens, doc_lengths[doc_indices] - piece_indices * max_tokens),
    )


def _as_binary(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(lengths)),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )

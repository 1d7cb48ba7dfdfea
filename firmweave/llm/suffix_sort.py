"""Minimizer selection and suffix sorting within a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from firmweave.llm.batches import sliding_uint64, counts_to_offsets, parent_indices

# An odd number near 2**64 divided by the golden ratio; multiplying by it mixes all bits into the high ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = 24


def find_minimizer_positions(
    data: np.ndarray, window_size: int, ngram_size: int
) -> np.ndarray:
    """Return the position of the byte n-gram with the lowest hash in each sliding window of `data` (under 16 MB).

    Equal windows select the same minimizer, and adjacent windows usually select the same position.
    """
    num_ngrams = len(data) - ngram_size + 1
    packed_bytes = sliding_uint64(data)
    hashes = np.full(num_ngrams, HASH_MULTIPLIER)
    for start in range(0, ngram_size, 8):
        hashes ^= packed_bytes[start : start + num_ngrams] << np.uint64(
            8 * max(0, start + 8 - ngram_size)
        )
        hashes *= HASH_MULTIPLIER
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        num_ngrams, dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return (minimizers & ((1 << _POSITION_BITS) - 1)).view(np.int64)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot symbol, and only rows equal to the pivot advance to the
    next symbol. All unsorted partitions are split at once, so each recursion level takes a few array operations.
    """
    num_rows, num_symbols = keys.shape
    rng = np.random.default_rng(0)
    order = np.arange(num_rows)
    active_positions = np.arange(num_rows)
    sizes = np.array([num_rows])
    depths = np.array([0])
    while len(active_positions):
        partition_ids = parent_indices(sizes)
        active_rows = order[active_positions]
        symbols = keys[active_rows, depths[partition_ids]]
        pivots = symbols[counts_to_offsets(sizes)[:-1] + rng.integers(sizes)][
            partition_ids
        ]
        subpartition_ids = 3 * partition_ids + (symbols >= pivots) + (symbols > pivots)
        order[active_positions] = active_rows[
            np.argsort(subpartition_ids, kind="stable")
        ]

        sizes = np.bincount(subpartition_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_unsorted = (sizes > 1) & (depths < num_symbols)
        active_positions = active_positions[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order


def common_prefix_lengths(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length in bytes with the same row of `others`, or with a single string."""
    mismatches = strings != others
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])


class SuffixArray(NamedTuple):
    """Each string's sort rank, and for each rank the longest common prefix (LCP) length with the previous string."""

    rank: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> SuffixArray:
        """Build a suffix array by sorting the rows of a byte matrix, using eight bytes per symbol."""
        symbols = (
            np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
            .view(">u8")
            .astype(np.uint64)
        )
        order = multikey_quicksort(symbols)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        sorted_strings = strings[order]
        return cls(
            rank,
            np.concatenate(
                [
                    [0],
                    common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1]),
                    [0],
                ]
            ),
        )

    def longest_match(self) -> np.ndarray:
        """Return the length of the longest prefix that each string shares with any other."""
        return np.maximum(self.shared[self.rank], self.shared[self.rank + 1])

    def classes(self, indices: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return equivalence class ids for the strings at `indices`, grouped by their first `prefix_length` bytes."""
        return np.cumsum(self.shared < prefix_length)[self.rank[indices]]

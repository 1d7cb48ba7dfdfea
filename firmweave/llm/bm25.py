"""A BM25 inverted index with batched query evaluation using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from firmweave.llm.batches import counts_to_offsets, parent_indices, concat_ranges

K1, B = 1.2, 0.75
# A block holds a term's postings for a range of this many consecutive entry ids.
ENTRIES_PER_BLOCK = 16
_QUERIES_PER_CHUNK = 2_048
# Upper bound on the floating-point error from summing the same impacts in a different order.
_ROUNDING_TOLERANCE = 1e-9
_SKIP_BITS = 20
# A cursor packs its current entry id into the high bits and its posting's position into this many low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class _SortedMap:
    """A map with sorted integer keys. Skip pointers resolve most lookups in one step; the rest use binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self._values = keys, values
        self._shift = max(0, int(keys[-1]).bit_length() - _SKIP_BITS)

    @cached_property
    def _skips(self) -> np.ndarray:
        return counts_to_offsets(np.bincount(self.keys >> self._shift))

    def seek(self, target_keys: np.ndarray) -> np.ndarray:
        """Return the position of the first key greater than or equal to each target key."""
        positions = self._skips[target_keys >> self._shift]
        unresolved = np.flatnonzero(self.keys[positions] < target_keys)
        positions[unresolved] = np.searchsorted(self.keys, target_keys[unresolved])
        return positions

    def get(self, target_keys: np.ndarray) -> np.ndarray:
        """Return the value for each target key, or 0 if the key is missing."""
        positions = self.seek(target_keys)
        return self._values[positions] * (self.keys[positions] == target_keys)


class Bm25Index:
    """An inverted index over short entries, each a sequence of term ids.

    Scores are normalized by the entry's score against itself, so a single threshold between 0 and 1
    applies to all entries: the fraction of an entry's weight that the query must contain.
    """

    def __init__(self, terms: np.ndarray, lengths: np.ndarray):
        """Build the index from the entries' concatenated term ids, which must cover 0 to their maximum without gaps."""
        self._entries = len(lengths)
        vocab_size = int(terms.max()) + 1
        self._stride = (self._entries // ENTRIES_PER_BLOCK + 1) * ENTRIES_PER_BLOCK
        keys, term_freq = np.unique(
            terms.astype(np.int64) * self._stride + parent_indices(lengths),
            return_counts=True,
        )
        term_ids, entry_ids = np.divmod(keys, self._stride)
        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log1p((self._entries - doc_freq + 0.5) / (doc_freq + 0.5))
        impact = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * lengths[entry_ids] / lengths.mean()))
        )
        impact /= np.bincount(entry_ids, impact)[entry_ids]

        # End each posting list with a zero-impact sentinel past the last entry, where exhausted cursors stop.
        sentinel_keys = np.arange(vocab_size) * self._stride + self._entries
        sentinel_positions = np.searchsorted(keys, sentinel_keys)
        keys = np.insert(keys, sentinel_positions, sentinel_keys)
        impact = np.insert(impact, sentinel_positions, 0)
        term_ids, entry_ids = np.divmod(keys, self._stride)
        self._postings = _SortedMap(keys, impact)
        self._cursor_at = entry_ids << _POSITION_BITS | np.arange(len(keys))
        list_starts = np.searchsorted(term_ids, np.arange(vocab_size))
        self._first = self._cursor_at[list_starts]
        self._list_max = np.maximum.reduceat(impact, list_starts)[term_ids] * (
            entry_ids < self._entries
        )
        blocks, block_starts = np.unique(keys // ENTRIES_PER_BLOCK, return_index=True)
        self._block_max = _SortedMap(blocks, np.maximum.reduceat(impact, block_starts))

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return (query id, entry id, score) for every match scoring at least `threshold`, which must be positive.

        The inputs are parallel arrays: query `query_ids[i]` contains term `terms[i]`.
        """
        pairs = np.sort(query_ids * len(self._first) + terms)
        query_ids, terms = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(self._first)
        )
        query_lengths = np.bincount(query_ids)
        offsets = counts_to_offsets(query_lengths)
        # Batch queries of similar length to reduce padding in the cursor matrix.
        ids_by_length = np.argsort(query_lengths, kind="stable")[
            np.count_nonzero(query_lengths == 0) :
        ]
        hits = []
        for start in range(0, len(ids_by_length), _QUERIES_PER_CHUNK):
            chunk = ids_by_length[start : start + _QUERIES_PER_CHUNK]
            term_mask = np.arange(query_lengths[chunk[-1]]) < query_lengths[chunk, None]
            cursors = np.full(term_mask.shape, self._cursor_at[-1])
            cursors[term_mask] = self._first[
                terms[concat_ranges(offsets[chunk], query_lengths[chunk])]
            ]
            hits += self._wand(chunk, cursors, threshold - _ROUNDING_TOLERANCE)
        return hits

    def _wand(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Run block-max WAND on all queries in lockstep. Each row of `cursors` points into one query's posting lists."""
        hits = []
        while True:
            # The pivot is the first entry where the cumulative score upper bound reaches the threshold.
            cursors.sort(axis=1)
            reaches_threshold = (
                np.cumsum(self._list_max[cursors & _POSITION_MASK], axis=1) >= threshold
            )
            is_active = reaches_threshold[:, -1]
            if not is_active.any():
                return hits
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
            entry_ids = cursors >> _POSITION_BITS
            pivot = entry_ids[
                np.arange(len(entry_ids)), reaches_threshold[is_active].argmax(axis=1)
            ]
            prefix_mask = entry_ids <= pivot[:, None]
            row_indices = parent_indices(prefix_mask.sum(axis=1))
            prefix_cursors = cursors[prefix_mask]
            base_keys = self._postings.keys[prefix_cursors & _POSITION_MASK] - (
                prefix_cursors >> _POSITION_BITS
            )
            pivot_keys = base_keys + pivot[row_indices]

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            block_bounds = self._block_max.get(pivot_keys // ENTRIES_PER_BLOCK)
            is_candidate = np.bincount(row_indices, block_bounds) >= threshold
            score_mask = is_candidate[row_indices]
            scores = np.bincount(
                row_indices[score_mask],
                self._postings.get(pivot_keys[score_mask]),
                len(entry_ids),
            )
            is_hit = is_candidate & (scores >= threshold)
            hits += zip(
                query_ids[is_hit].tolist(),
                pivot[is_hit].tolist(),
                scores[is_hit].tolist(),
            )

            # If the pivot was pruned, no entry can match before the block ends or the next list's cursor is reached.
            block_end = (pivot // ENTRIES_PER_BLOCK + 1) * ENTRIES_PER_BLOCK
            next_list_entry = entry_ids.min(
                axis=1, where=~prefix_mask, initial=self._entries
            )
            next_entry = np.where(
                is_candidate, pivot + 1, np.minimum(block_end, next_list_entry)
            )
            cursors[prefix_mask] = self._cursor_at[
                self._postings.seek(base_keys + next_entry[row_indices])
            ]

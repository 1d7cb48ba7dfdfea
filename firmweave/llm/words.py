"""Word tokenization for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmweave.llm.batches import counts_to_offsets, concat_ranges, row_sums


class EncodedWords(NamedTuple):
    """Words from a batch of texts, dictionary-encoded to avoid repeating string operations for each occurrence."""

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    return _flatten_non_empty(pc.ascii_split_whitespace(texts))


def extract_raw_words(texts: pa.Array) -> EncodedWords:
    """Extract whitespace-delimited words, preserving case and punctuation."""
    words, counts = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def extract_normalized_words(texts: pa.Array) -> EncodedWords:
    """Extract lowercased alphanumeric words. The same word may have several dictionary codes."""
    raw_words = extract_raw_words(texts)
    dictionary, parts_per_entry = _flatten_non_empty(
        pc.split_pattern_regex(pc.utf8_lower(raw_words.spellings), r"[^\pL\pM\pN]+")
    )
    parts_per_word = parts_per_entry[raw_words.codes]
    return EncodedWords(
        dictionary,
        concat_ranges(
            counts_to_offsets(parts_per_entry)[raw_words.codes], parts_per_word
        ),
        row_sums(parts_per_word, raw_words.counts),
    )


def _flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    parts = lists.flatten()
    is_non_empty = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_non_empty), row_sums(
        is_non_empty, lists.value_lengths().to_numpy()
    )

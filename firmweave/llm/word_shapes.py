"""Tokenization and word-shape features for PII tagging.

A token is an alphanumeric run, a newline or any other single symbol. Its shape encodes its
orthography (e.g. short and capitalised, or four digits after a hyphen) rather than the word itself.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from firmweave.llm.batches import code_points, sliding_uint64, counts_to_offsets

# Groups of cue words (up to eight ASCII letters each) that signal nearby PII. The model learns what each group means.
CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau madame monsieur mme sr sra",
    "name named signed regards author attn nom nombre",
    "street st road rd avenue ave lane drive blvd strasse weg platz",
    "rue calle avenida rua",
    "phone tel telefon call fax mobile cell",
    "account card iban ssn passport cpf konto compte cuenta",
    "token key apikey secret password passwd pwd bearer",
    "born birth birthday dob geboren nacido",
)
# Context windows for the shape and cue features, as offsets from the current token.
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
CUE_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SIGN = 8
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
# A token's length bucket is the number of boundaries less than or equal to its length.
_LENGTH_BOUNDARIES = (2, 3, 4, 5, 6, 9, 12, 20)
_LENGTH_BUCKETS = np.searchsorted(
    _LENGTH_BOUNDARIES, np.arange(_LENGTH_BOUNDARIES[-1] + 1), side="right"
)
_SHAPE_FEATURE_COUNT = 2 * (128 + 3 * 8 * (len(_LENGTH_BOUNDARIES) + 1))
_CUE_FEATURE_COUNT = 2 * (len(CUE_WORDS) + 1)
FEATURE_COUNT = (
    len(SHAPE_OFFSETS) * _SHAPE_FEATURE_COUNT + len(CUE_OFFSETS) * _CUE_FEATURE_COUNT
)
# Pad between texts so that no context window extends from one text into the next.
_PADDING = "\n" * 3


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _SPACE if character.isspace() and character != "\n" else _SIGN


_CHAR_CLASS_LOOKUP = np.array(
    [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
)
_CUE_KEYS, _CUE_GROUPS = np.array(
    sorted(
        (int.from_bytes(word.encode(), "little"), group)
        for group, words in enumerate(CUE_WORDS, start=1)
        for word in words.split()
    ),
    np.uint64,
).T


class Tokens(NamedTuple):
    """Tokens for a batch of texts, with code point offsets into their concatenation. `origins` holds each text's start."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    line_lengths: np.ndarray
    origins: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    characters = code_points(_PADDING.join(texts) + _PADDING)
    char_classes = _CHAR_CLASS_LOOKUP.take(characters, mode="clip")
    in_word = char_classes & _ALPHANUMERIC > 0
    continues_word = in_word & np.roll(in_word, 1)
    starts = np.flatnonzero((char_classes != _SPACE) & ~continues_word)
    ends = np.flatnonzero((char_classes != _SPACE) & ~np.roll(continues_word, -1)) + 1
    lengths = ends - starts
    ascii_codes = np.minimum(characters, 127).astype(np.uint8)

    first_class = char_classes[starts].astype(np.int32)
    tail_classes = np.bitwise_or.reduceat(char_classes * continues_word, starts)
    word_shape = (
        128
        + ((first_class >> 1) * 8 + tail_classes) * (len(_LENGTH_BOUNDARIES) + 1)
        + _LENGTH_BUCKETS.take(lengths, mode="clip")
    )
    is_newline = ascii_codes[starts] == ord("\n")
    adjoins_previous = (
        (starts == np.roll(ends, 1)) & ~is_newline & ~np.roll(is_newline, 1)
    )
    shape = (
        2 * np.where(first_class == _SIGN, ascii_codes[starts], word_shape)
        + adjoins_previous
    ).astype(np.int32)

    unused_bits = (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)
    keys = sliding_uint64(ascii_codes | 0x20)[starts] << unused_bits >> unused_bits
    cue_index = np.minimum(np.searchsorted(_CUE_KEYS, keys), len(_CUE_KEYS) - 1)
    # Consecutive repeats of a word don't count as cues.
    is_cue = (
        (_CUE_KEYS[cue_index] == keys)
        & (lengths <= 8)
        & (keys != np.roll(keys, 1))
        & (keys != np.roll(keys, -1))
    )
    cue = is_cue * (
        2 * _CUE_GROUPS[cue_index].astype(np.int32) + (first_class == _UPPER)
    )

    features = [
        np.roll(shape, -offset) + n * _SHAPE_FEATURE_COUNT
        for n, offset in enumerate(SHAPE_OFFSETS)
    ]
    features += [
        np.roll(cue, -offset) + (FEATURE_COUNT - n * _CUE_FEATURE_COUNT)
        for n, offset in enumerate(CUE_OFFSETS, start=1)
    ]
    text_offsets = counts_to_offsets(
        np.array([len(text) + len(_PADDING) for text in texts], np.int64)
    )[:-1]
    return Tokens(
        starts,
        ends,
        np.stack(features),
        np.diff(np.flatnonzero(is_newline), prepend=-1),
        text_offsets,
    )

"""Text cleaning, normalization and similarity functions for names and addresses."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmweave.functions import ColumnOrName

_END_OF_LATIN_LETTERS = 0x2200


def _build_accent_map() -> dict[str, str]:
    """Map accented uppercase characters to their A-Z base letter using Unicode NFD decomposition."""
    characters = map(chr, range(0x80, _END_OF_LATIN_LETTERS))
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    return {
        character: base
        for character, base in bases.items()
        if base in string.ascii_uppercase
    }


_ACCENT_MAP = _build_accent_map()


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def upper_trim(text: ColumnOrName) -> Column:
    """Uppercase text and trim surrounding spaces, preserving accents, tabs and internal spaces."""
    return F.trim(F.upper(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text to unaccented, single-spaced words of A-Z and 0-9; null if the result is empty."""
    without_combining_marks = F.regexp_replace(F.upper(text), r"\p{M}+", "")
    unaccented = F.translate(
        without_combining_marks, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return empty_as_null(F.trim(F.regexp_replace(unaccented, "[^A-Z0-9]+", " ")))


def extract_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def remove_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "[0-9]+", "")


def trigrams(normalized_text: ColumnOrName) -> Column:
    """Return the distinct character trigram hashes of the whole text; empty if it has under three characters.

    The 37^3 possible trigrams of normalized text have no hash collisions, so comparing hashes is exact.
    """
    substrings = F.regexp_extract_all(normalized_text, F.lit("(?=(...))"), 1)
    return F.array_distinct(
        F.transform(substrings, lambda substring: F.hash(substring))
    )


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard index of two arrays of distinct items; null if either is null or both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )

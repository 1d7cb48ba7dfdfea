"""Tax ids (CNPJ), postal codes (CEP), phone numbers and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmweave.functions import ColumnOrName
from firmweave.functions.text import extract_digits

# Format masks for published identifiers; each # stands for one character.
TAX_ID_MASK = "##.###.###/####-##"
POSTAL_CODE_MASK = "#####-###"

# Separator and null placeholder used when hashing published surrogate keys.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _apply_format_mask(
    text: ColumnOrName, mask: str, trim: bool, dropped: str = ""
) -> Column:
    """Zero-pad or truncate text to fit the mask and insert its punctuation. The input is not validated."""
    value = F.trim(text) if trim else text
    padded = F.lpad(
        F.replace(value, F.lit(dropped)) if dropped else value, mask.count("#"), "0"
    )
    segments, position = [], 1
    for character, run in groupby(mask):
        width = len(list(run))
        if character == "#":
            segments.append(F.substring(padded, position, width))
            position += width
        else:
            segments.append(F.lit(character * width))
    # With `when`, a join's pushed-down null check simplifies to a null check on the raw column.
    return F.when(F.isnotnull(text), F.concat_ws("", *segments))


def format_tax_id(text: ColumnOrName, trim: bool = False) -> Column:
    return _apply_format_mask(text, TAX_ID_MASK, trim)


def format_postal_code(text: ColumnOrName, trim: bool = False) -> Column:
    return _apply_format_mask(text, POSTAL_CODE_MASK, trim, dropped="-")


def repair_tax_id(text: ColumnOrName) -> Column:
    """Normalize a tax id that was punctuated, padded or stored as a number to 14 digits; null if malformed."""
    stripped = F.regexp_replace(F.trim(text), r"\.0\z|[./-]", "")
    return F.when(stripped.rlike(r"\A[0-9]{1,14}\z"), F.lpad(stripped, 14, "0"))


def is_placeholder(digits: Column) -> Column:
    """Check whether a digit string consists of a single repeated digit."""
    return digits.rlike(r"\A(.)\1*+\z")


def has_valid_check_digits(tax_id: Column) -> Column:
    """Validate the two trailing modulo-11 check digits of a 14-digit tax id."""
    digits = [
        F.ascii(F.substring(tax_id, position, 1)) - ord("0")
        for position in range(1, 15)
    ]

    def is_valid_check_digit(index: int) -> Column:
        remainder = (
            sum(digit * (2 + i % 8) for i, digit in enumerate(reversed(digits[:index])))
            % 11
        )
        return digits[index] == F.when(remainder < 2, 0).otherwise(11 - remainder)

    return is_valid_check_digit(12) & is_valid_check_digit(13)


def phone_key(phone: ColumnOrName) -> Column:
    """Return the 10- or 11-digit national number without country code 55; null if malformed or a placeholder."""
    national_number = F.regexp_replace(
        extract_digits(phone), r"\A55(?=[0-9]{10,11}\z)", ""
    )
    return F.when(
        F.length(national_number).between(10, 11) & ~is_placeholder(national_number),
        national_number,
    )


def surrogate_key(
    parts: Sequence[ColumnOrName],
    separator: str = KEY_SEPARATOR,
    null_placeholder: str = NULL_KEY_PART,
) -> Column:
    """Hash string columns into a non-null hex MD5 key. Nulls become a placeholder to preserve their position."""
    return F.md5(
        F.concat_ws(
            separator, *(F.coalesce(part, F.lit(null_placeholder)) for part in parts)
        )
    )

"""Strict CSV line parsing. Spark's CSV reader silently repairs malformed quoting instead of reporting it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmweave.functions import ColumnOrName

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def _append_delimiter(line: ColumnOrName) -> Column:
    return F.concat(line, F.lit(","))


def _has_quotes(line: ColumnOrName) -> Column:
    return F.contains(line, F.lit('"'))


def strip_bom(line: ColumnOrName) -> Column:
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def has_valid_quoting(line: ColumnOrName) -> Column:
    """Check that every field starting with a quote ends with a matching closing quote."""
    return ~_has_quotes(line) | _append_delimiter(line).rlike(
        rf"\A(?:(?:{_FIELD}),)*+\z"
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a line with valid quoting into raw fields, preserving the quotes."""
    regex_fields = F.regexp_extract_all(
        _append_delimiter(line), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(_has_quotes(line), regex_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )

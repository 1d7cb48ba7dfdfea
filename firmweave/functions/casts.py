"""Strict string casts that accept a fixed format regardless of session configuration.

Each cast is built as a Spark SQL expression from a column name, so persistent views can reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]++"
_NUMERAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_AND_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def _cast_if_matches(name: str, pattern: str, data_type: str) -> str:
    return rf"if(`{name}` RLIKE r'\A *+{pattern} *+\z', try_cast(trim(`{name}`) AS {data_type}), NULL)"


def number_sql(name: str) -> str:
    """Build SQL that parses a finite decimal number as a double; `4,5`, `NaN`, `1d` and `1e999` become null."""
    is_finite = f"abs(try_cast(trim(`{name}`) AS double)) < double('Infinity')"
    return f"if({is_finite}, {_cast_if_matches(name, _NUMERAL, 'double')}, NULL)"


def local_timestamp_sql(name: str) -> str:
    """Build SQL that parses `yyyy-MM-dd[ HH:mm:ss]` as `timestamp_ntz`; invalid values become null."""
    return _cast_if_matches(name, _DATE_AND_TIME, "timestamp_ntz")


def to_integer(name: str) -> Column:
    """Parse an optionally signed digit string as a bigint; invalid values become null."""
    return F.expr(_cast_if_matches(name, _INTEGER, "bigint"))


def to_number(name: str) -> Column:
    return F.expr(number_sql(name))


def to_local_timestamp(name: str) -> Column:
    return F.expr(local_timestamp_sql(name))

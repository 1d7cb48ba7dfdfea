"""SQL fragments for the `sql` modules, which define each job's expected output in DuckDB SQL.

These reference queries favour clarity over scalability. Tests compare the Spark jobs against them.
"""

from __future__ import annotations

from collections.abc import Iterable


def query(body: str, **ctes: str) -> str:
    """Prefix `body` with materialized CTEs. Later CTEs may reference earlier ones."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items())
        + f"\n{body}"
    )


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def trim(text: str) -> str:
    return f"trim({text}, ' ')"


def upper_trim(text: str) -> str:
    return trim(f"upper({text})")


def normalize_text(text: str) -> str:
    return f"nullif(trim(regexp_replace(upper(strip_accents({text})), '[^A-Z0-9]+', ' ', 'g')), '')"


def normalize_street(text: str) -> str:
    return f"if({upper_trim(text)} LIKE 'R.%', 'RUA' || upper({text})[3:], {upper_trim(text)})"


def format_tax_id(text: str) -> str:
    return rf"regexp_replace(lpad({text}, 14, '0'), '(?s)(..)(...)(...)(....)(..)', '\1.\2.\3/\4-\5')"


def format_postal_code(text: str) -> str:
    return rf"regexp_replace(lpad(replace({text}, '-', ''), 8, '0'), '(?s)(.....)(...)', '\1-\2')"


def surrogate_key(*parts: str) -> str:
    return "md5({})".format(
        " || '-' || ".join(
            f"ifnull({part}, '_dbt_utils_surrogate_key_null_')" for part in parts
        )
    )


def number(text: str) -> str:
    parsed = f"try_cast({trim(text)} AS DOUBLE)"
    matches_format = (
        rf"regexp_full_match({trim(text)}, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')"
    )
    return f"if({matches_format} AND isfinite({parsed}), {parsed}, NULL)"


def local_timestamp(text: str) -> str:
    parsed = f"try_strptime({trim(text)}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])"
    matches_format = (
        rf"regexp_full_match({trim(text)}, '\d\d\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?')"
    )
    return f"if({matches_format} AND year({parsed}) > 0, {parsed}, NULL)"


def coordinate_key(latitude: str, longitude: str) -> str:
    template = r"regexp_replace(regexp_replace(printf('%.10f', {}), '\.?0+$', ''), '^-0$', '0')"
    return f"{template.format(latitude)} || {template.format(longitude)}"


def trigrams(normalized_text: str) -> str:
    return f"list_distinct([substr({normalized_text}, i, 3) FOR i IN range(1, length({normalized_text}) - 1)])"


def jaccard(left: str, right: str) -> str:
    intersection_size = f"len(list_intersect({left}, {right}))"
    return f"{intersection_size}::DOUBLE / nullif(len({left}) + len({right}) - {intersection_size}, 0)"


IS_VALID_COORDINATE = "abs(latitude) <= 90 AND abs(longitude) <= 180"


def distance(a: str, b: str) -> str:
    """Build SQL for the haversine distance between rows of two table aliases, rounded to the nearest metre."""
    haversine = (
        f"sin(radians({b}.latitude - {a}.latitude) / 2) ** 2 + cos(radians({a}.latitude))"
        f" * cos(radians({b}.latitude)) * sin(radians({b}.longitude - {a}.longitude) / 2) ** 2"
    )
    return f"round(2 * 6371000 * asin(least(1, sqrt({haversine}))))::BIGINT"


def within_distance(a: str, b: str, radius_m: int) -> str:
    """Build a distance join condition. The latitude bounds are only a prefilter to reduce comparisons."""
    radius_deg = (radius_m + 1) / 111_000
    latitude_filter = f"{b}.latitude BETWEEN {a}.latitude - {radius_deg} AND {a}.latitude + {radius_deg}"
    return f"{latitude_filter} AND {distance(a, b)} <= {radius_m}"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"

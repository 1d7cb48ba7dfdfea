"""Overlap counts for any number of sources. All are aggregate expressions, so they can be computed in one pass.

`sources` maps each source name to a column that is non-null in the rows the source covers. `weight` is
a SQL expression for the number of records each row represents.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

Sources = Mapping[str, str]


def count_rows(
    non_null_columns: Collection[str] = (),
    null_columns: Collection[str] = (),
    weight: str = "1",
) -> Column:
    predicates = [
        "true",
        *(f"`{key}` IS NOT NULL" for key in non_null_columns),
        *(f"`{key}` IS NULL" for key in null_columns),
    ]
    return F.expr(
        f"coalesce(sum({weight}) FILTER (WHERE {' AND '.join(predicates)}), 0)"
    )


def count_by_source(sources: Sources, weight: str = "1") -> dict[str, Column]:
    """Count the rows in each source."""
    return {name: count_rows([key], weight=weight) for name, key in sources.items()}


def count_pairwise_overlaps(
    sources: Sources, weight: str = "1"
) -> dict[tuple[str, str], Column]:
    """Count the rows shared by each pair of sources, regardless of the other sources."""
    return {
        (a, b): count_rows([sources[a], sources[b]], weight=weight)
        for a, b in combinations(sources, 2)
    }


def count_exclusive(sources: Sources, weight: str = "1") -> dict[str, Column]:
    """Count the rows exclusive to each source."""
    return {
        name: count_rows([key], set(sources.values()) - {key}, weight)
        for name, key in sources.items()
    }


def count_in_all_sources(sources: Sources, weight: str = "1") -> Column:
    """Count the rows present in every source."""
    return count_rows(sources.values(), weight=weight)

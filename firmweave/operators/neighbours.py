"""Radius search: neighbour counts and the nearest neighbour of each record.

Rows have an `id`, `latitude` and `longitude`. An id with multiple rows counts once, at its minimum distance.

Distances are computed between distinct coordinates, called sites. Single-site ids are aggregated
into a weight per site, so a coordinate shared by millions of rows costs the same as one row, and a
bounding-box tree counts them without generating pairs. Only ids with multiple nearby sites, which
one search radius could double-count, need a pairwise join with the surrounding sites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.concurrency import run_concurrently
from firmweave.functions.geo import is_valid_coordinate
from firmweave.operators.circles import count_within_radius
from firmweave.operators.joins import anti_join, lookup
from firmweave.operators.merge import union_all
from firmweave.operators.partners import count_distinct_partners
from firmweave.operators.spatial import AXES, POSITION, pairs_within
from firmweave.sources.scratch import materialize, materialize_all


def find_nearest_neighbours(
    left: DataFrame, right: DataFrame, radius_m: int
) -> DataFrame:
    """Return the count of right ids within the radius (`partners`), `nearest_id` and `distance_m` per left `id`.

    Left ids with no neighbours are omitted. Ties are broken by lowest id.
    """
    origins_df, targets_df = materialize_all(
        _get_id_sites(left, (), radius_m),
        _build_weighted_targets(_get_id_sites(right, (), radius_m), POSITION),
    )
    neighbours_df = _search(origins_df, targets_df, (), radius_m, mutual=False)
    return neighbours_df.selectExpr(
        "id", "partners", "nearest.id AS nearest_id", "nearest.distance_m"
    )


def count_mutual_neighbours(
    points_df: DataFrame, radius_m: int, same: Sequence[str] = ()
) -> DataFrame:
    """Return the count of other ids within the radius (`partners`) and the minimum `distance_m` per `id`.

    Neighbours must match on the columns in `same`. Ids with no neighbours are omitted.
    """
    origins_df = materialize(_get_id_sites(points_df, same, radius_m))
    neighbours_df = _search(
        origins_df,
        materialize(_build_weighted_targets(origins_df, [*same, *POSITION])),
        same,
        radius_m,
        mutual=True,
    )
    return neighbours_df.filter("partners > 1").selectExpr(
        "id", "partners - 1 AS partners", "nearest.distance_m"
    )


def _get_id_sites(
    points_df: DataFrame, same: Sequence[str], radius_m: int
) -> DataFrame:
    """Return distinct (id, site) rows, flagging multi-site ids (`scattered`) and double-count risk (`meet_twice`)."""
    id_sites_df = (
        points_df.filter(is_valid_coordinate())
        .select("id", *same, *POSITION)
        .dropna(subset=["id", *same])
        .distinct()
    )
    # With exactly two sites, the bounding-box diagonal is the distance between them.
    diagonal_squared = " + ".join(
        f"pow(max({axis_sql}) - min({axis_sql}), 2)" for axis_sql in AXES.values()
    )
    may_double_count = F.expr(
        f"count(*) > 2 OR {diagonal_squared} <= {(2 * radius_m + 2) ** 2} AS meet_twice"
    )
    multi_site_df = (
        id_sites_df.groupBy("id")
        .agg(F.expr("count(*) > 1 AS scattered"), may_double_count)
        .filter("scattered")
    )
    return lookup(id_sites_df, multi_site_df, "id").fillna(
        False, ["scattered", "meet_twice"]
    )


def _build_weighted_targets(
    id_sites_df: DataFrame, site_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each site's single-site ids to their minimum `id` and count (`weight`). Multi-site ids stay separate."""
    by_site = id_sites_df.groupBy(
        *site_cols, "meet_twice", F.expr("if(scattered, id, NULL) AS alone")
    )
    return by_site.agg(F.min("id").alias("id"), F.count("*").alias("weight")).drop(
        "alone"
    )


def _search(
    origins_df: DataFrame,
    targets_df: DataFrame,
    same: Sequence[str],
    radius_m: int,
    mutual: bool,
) -> DataFrame:
    """Return each origin's distinct neighbour count (`partners`) and a `nearest` struct of `distance_m` and `id`.

    If `mutual`, each origin is also a target. The self-match is included in `partners` but excluded from `nearest`.
    """
    site_cols = [*same, *POSITION]
    centres_df = origins_df.select(*site_cols).distinct()

    def search_aggregated() -> DataFrame:
        return count_within_radius(
            centres_df,
            targets_df.filter("NOT meet_twice"),
            radius_m,
            same,
            skip_centre=mutual,
        )

    def search_pairwise() -> DataFrame:
        is_colocated = F.expr(
            "bool_or(latitude = other_latitude AND longitude = other_longitude) AS on_site"
        )
        grouped_pairs = pairs_within(
            centres_df, targets_df.filter("meet_twice"), radius_m, same
        ).groupBy(*site_cols, "other_id")
        return grouped_pairs.agg(
            is_colocated, F.min("distance_m").alias("distance_m")
        ).selectExpr(
            *site_cols,
            "1L AS weight",
            "bigint(on_site) AS at_centre",
            f"if({mutual} AND on_site, NULL, struct(distance_m, other_id AS id)) AS nearest",
        )

    nearest = f"if({mutual} AND sum(at_centre) > 1, struct(0L AS distance_m, '' AS id), min(nearest)) AS nearest"
    by_site = union_all(
        run_concurrently(origins_df.sparkSession, search_aggregated, search_pairwise)
    ).groupBy(*site_cols)
    site_stats_df = by_site.agg(F.sum("weight").alias("partners"), F.expr(nearest))
    origin_stats_df = materialize(lookup(origins_df, site_stats_df, site_cols, "inner"))

    def find_additional_partners(other_sites_df: DataFrame) -> DataFrame:
        pairs_df = pairs_within(
            other_sites_df.select("id", "fullest", "site.*"), targets_df, radius_m, same
        )
        candidates_df = pairs_df.selectExpr(
            "id", "fullest.*", "other_id AS partner", "other_weight AS weight"
        ).distinct()
        already_counted_df = pairs_within(
            candidates_df,
            targets_df.withColumnRenamed("id", "partner"),
            radius_m,
            [*same, "partner"],
        )
        return anti_join(candidates_df, already_counted_df, ["id", "partner"])

    multi_site_df = origin_stats_df.filter("scattered").withColumn(
        "site", F.struct(*site_cols)
    )
    nearest = multi_site_df.groupBy("id").agg(F.min("nearest").alias("nearest"))
    multi_site_stats_df = count_distinct_partners(
        multi_site_df, find_additional_partners
    ).join(nearest, "id")
    return (
        origin_stats_df.filter("NOT scattered")
        .select(*multi_site_stats_df.columns)
        .union(multi_site_stats_df)
    )

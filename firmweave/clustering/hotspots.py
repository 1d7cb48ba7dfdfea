"""Detect dense commercial areas with exact grid-based DBSCAN (Gan and Tao 2015).

The globe is partitioned into grid cells (patches) small enough that all points in a patch are neighbours.
A patch with enough points is therefore core without any distance comparisons. Clusters are built from
patches instead of points, so the densest areas are the cheapest to process.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.functions.geo import Grid, distance_m, is_valid_coordinate
from firmweave.operators.graph import connected_components
from firmweave.operators.joins import link, lookup
from firmweave.operators.merge import filter_linked, select_with_prefix
from firmweave.operators.ranking import first_per_key
from firmweave.operators.spatial import (
    AXES,
    POSITION,
    distance_to_other,
    pairs_within,
    with_cells_within,
    with_own_cell,
)
from firmweave.sources.scratch import materialize


def find_hotspots(
    places: DataFrame, radius_m: int = 150, min_points: int = 8
) -> DataFrame:
    """Assign each geocoded listing a `role` (core, border or noise) and `hotspot_id` (the cluster's lowest core cid)."""
    geocoded = (
        filter_linked(places, "cid")
        .filter(is_valid_coordinate())
        .select("cid", *POSITION)
    )
    points = materialize(first_per_key(geocoded, ["cid"], POSITION))
    sites = materialize(_sites_with_core_flag(points, radius_m, min_points))
    cores = sites.filter("is_core")

    patches = materialize(_summarize_patches(cores))
    edges = _find_adjacent_patches(patches, cores, radius_m)
    components = materialize(
        connected_components(patches.select("patch", "cid"), edges, "patch")
    )
    hotspot_ids = components.groupBy("component").agg(F.min("cid").alias("hotspot_id"))
    hotspots = lookup(components, hotspot_ids, "component", "inner").select(
        "patch", "hotspot_id"
    )
    core_sites = materialize(
        lookup(cores, hotspots, "patch", "inner").select(*POSITION, "hotspot_id")
    )

    border_pairs = pairs_within(sites.filter("NOT is_core"), core_sites, radius_m)
    border_sites = border_pairs.groupBy(*POSITION).agg(
        F.min("other_hotspot_id").alias("hotspot_id")
    )
    roles = core_sites.withColumn("role", F.lit("core")).unionByName(
        border_sites.withColumn("role", F.lit("border"))
    )
    return lookup(points, roles, POSITION).selectExpr(
        "cid", "nvl(role, 'noise') AS role", "hotspot_id"
    )


def _sites_with_core_flag(
    points: DataFrame, radius_m: int, min_points: int
) -> DataFrame:
    """Return distinct positions (sites) with an `is_core` flag.

    Neighbours are counted only for sites in sparse patches, and few such sites are near any given point.
    """
    weighted = points.groupBy(*POSITION).agg(
        F.count("*").alias("weight"), F.min("cid").alias("cid")
    )
    sites = with_own_cell(weighted, Grid(radius_m / math.sqrt(2)), "patch")
    patch_core_flags = sites.groupBy("patch").agg(
        (F.sum("weight") >= min_points).alias("is_core")
    )
    sites = materialize(lookup(sites, patch_core_flags, "patch", "inner"))
    pairs = pairs_within(
        sites.filter("NOT is_core"), sites.select(*POSITION, "weight"), radius_m
    )
    sparse_sites = pairs.groupBy(*POSITION, "patch", "cid").agg(
        (F.sum("other_weight") >= min_points).alias("is_core")
    )
    return sites.filter("is_core").drop("weight").unionByName(sparse_sites)


def _summarize_patches(cores: DataFrame) -> DataFrame:
    """Return the lowest cid, bounding box and extreme points of each patch's core sites."""
    bbox_exprs = ", ".join(
        f"min({expr}) AS min_{axis}, max({expr}) AS max_{axis}"
        for axis, expr in AXES.items()
    )
    site_expr = "struct(latitude, longitude)"
    extreme_exprs = ", ".join(
        f"min_by({site_expr}, {expr}), max_by({site_expr}, {expr})"
        for expr in AXES.values()
    )
    return cores.groupBy("patch").agg(
        F.min("cid").alias("cid"),
        F.expr(f"struct({bbox_exprs}) AS box"),
        F.expr(f"array_distinct(array({extreme_exprs})) AS outermost"),
    )


def _find_adjacent_patches(
    patches: DataFrame, cores: DataFrame, radius_m: int
) -> DataFrame:
    """Return the pairs of patches that have core sites within `radius_m` of each other.

    Comparing extreme points resolves nearly every pair. For the rest, only the sites within the radius
    of the other patch's bounding box are compared.
    """

    def is_within_radius(a: Column, b: Column) -> Column:
        return (
            distance_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
            <= radius_m
        )

    def is_near_bbox(bbox: str, low: dict[str, str], high: dict[str, str]) -> str:
        squared_gaps = (
            f"pow(greatest(0, {bbox}.min_{a} - {high[a]}, {low[a]} - {bbox}.max_{a}), 2)"
            for a in AXES
        )
        return f"{' + '.join(squared_gaps)} <= {(radius_m + 1) ** 2}"

    patch_points = patches.selectExpr(
        "*", *(f"outermost[0].{name} AS {name}" for name in POSITION)
    )
    nearby_cells = with_cells_within(
        patch_points, Grid(radius_m / math.sqrt(2)), 2 * radius_m, "other_patch"
    )
    corners = (
        {axis: f"box.{bound}_{axis}" for axis in AXES} for bound in ("min", "max")
    )
    is_resolved = F.exists(
        "outermost",
        lambda a: F.exists("other_outermost", lambda b: is_within_radius(a, b)),
    )
    # Most nearby cells have no core site, so semi-join first to avoid copying bounding boxes and sites for them.
    cell_pairs = nearby_cells.filter("patch < other_patch").select(
        "patch", "other_patch"
    )
    candidate_pairs = materialize(
        lookup(
            cell_pairs, patches.select("patch"), {"other_patch": "patch"}, "left_semi"
        )
        .transform(lookup, patches, "patch", "inner")
        .transform(
            lookup,
            select_with_prefix(patches, "other", patches.columns),
            "other_patch",
            "inner",
        )
        .filter(is_near_bbox("other_box", *corners))
        .select(
            "patch", "other_patch", "box", "other_box", is_resolved.alias("settled")
        )
    )

    sites = cores.select("patch", *POSITION)
    pair_cols = ["patch", "other_patch"]
    unresolved = candidate_pairs.filter("NOT settled")
    left_sites = lookup(sites, unresolved, "patch", "inner").filter(
        is_near_bbox("other_box", AXES, AXES)
    )
    right_candidates = lookup(
        sites.withColumnRenamed("patch", "other_patch"),
        unresolved,
        "other_patch",
        "inner",
    )
    other_position = [f"{name} AS other_{name}" for name in POSITION]
    right_sites = right_candidates.filter(is_near_bbox("box", AXES, AXES)).selectExpr(
        *pair_cols, *other_position
    )
    verified_pairs = link(left_sites, right_sites, pair_cols, "inner").filter(
        distance_to_other() <= radius_m
    )
    return (
        candidate_pairs.filter("settled")
        .select(*pair_cols)
        .union(verified_pairs.select(*pair_cols))
    )

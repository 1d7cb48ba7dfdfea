"""Deduplicate the listings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.matching.fuzzy import (
    DUPLICATE_SIMILARITY,
    OTHER_NAME_LOCATION_COLUMNS,
    MATCH_RADIUS_M,
    NAME_LOCATION_COLUMNS,
    find_similar_name_locations,
    extract_name_locations,
)
from firmweave.operators.graph import connected_components
from firmweave.operators.joins import lookup
from firmweave.operators.merge import filter_linked
from firmweave.sources.scratch import materialize


def merge_duplicates(
    places: DataFrame,
    radius_m: int = MATCH_RADIUS_M,
    threshold: float = DUPLICATE_SIMILARITY,
) -> DataFrame:
    """Map each listing to the surviving record of its duplicate cluster: the one with the most ratings.

    Listings with the same name and location are linked to their lowest id, which represents them in
    fuzzy matches, so the edge count is linear in the number of exact duplicates.
    """
    name_locations = materialize(extract_name_locations(places, "cid"))
    representatives = name_locations.groupBy(*NAME_LOCATION_COLUMNS).agg(
        F.min("id").alias("hub")
    )
    exact_matches = lookup(
        name_locations, representatives, NAME_LOCATION_COLUMNS, "inner"
    )
    fuzzy_matches = (
        find_similar_name_locations(name_locations, radius_m, threshold)
        .transform(
            lookup,
            representatives.withColumnRenamed("hub", "id"),
            NAME_LOCATION_COLUMNS,
            "inner",
        )
        .transform(lookup, representatives, OTHER_NAME_LOCATION_COLUMNS, "inner")
    )
    rating_counts = (
        filter_linked(places, "cid")
        .groupBy("cid")
        .agg(F.max("rating_count").alias("weight"))
    )
    edges = exact_matches.select("id", "hub").union(fuzzy_matches.select("id", "hub"))
    components = materialize(connected_components(rating_counts, edges, "cid"))
    clusters = components.groupBy("component").agg(
        F.expr("min_by(cid, struct(weight IS NULL, -weight, cid)) AS survivor_cid"),
        F.count("*").alias("group_size"),
    )
    return lookup(components, clusters, "component", "inner").select(
        "cid", "survivor_cid", "group_size"
    )

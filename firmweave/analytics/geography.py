"""Geospatial analytics: registry geocoding and competitor density."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.feeds import FeedFrames
from firmweave.functions.geo import is_valid_coordinate
from firmweave.operators.joins import lookup
from firmweave.operators.merge import distinct_keys, filter_linked, union_all
from firmweave.operators.neighbours import count_mutual_neighbours
from firmweave.operators.ranking import exact_median
from firmweave.operators.spatial import POSITION
from firmweave.sources.scratch import materialize


def geocode_registry(feeds: FeedFrames) -> DataFrame:
    """Geocode each registration to the median of the known points at its address, falling back to its postal code."""
    address_cols = ["zipcode", "street_name", "street_number"]
    points = (
        union_all(
            df.select(*address_cols, *POSITION) for df in (feeds.places, feeds.delivery)
        )
        .filter(
            is_valid_coordinate()
            & F.expr("zipcode IS NOT NULL AND (latitude != 0 OR longitude != 0)")
        )
        .distinct()
    )
    area_expr = (
        f"explode(array(array(zipcode), array({', '.join(address_cols)}))) AS area"
    )
    area_points = points.selectExpr(area_expr, *POSITION).filter(
        "size(array_compact(area)) = size(area)"
    )
    medians = exact_median(
        area_points.unpivot("area", list(POSITION), "axis", "degrees"),
        ["area", "axis"],
        "degrees",
    )
    axis_exprs = ", ".join(
        f"max(if(axis = '{axis}', median, NULL)) AS {axis}" for axis in POSITION
    )
    level_expr = "if(size(area) = 1, 'postal_code', 'address') AS match_level"
    centre_expr = F.expr(
        f"struct({level_expr}, max(value_count) AS points, {axis_exprs}) AS centre"
    )
    centres = materialize(medians.groupBy("area").agg(centre_expr))

    registry_cols = ["cnpj", "cep", "street_name", "street_number"]
    return (
        filter_linked(feeds.registry, "cnpj")
        .select(*registry_cols)
        .distinct()
        .withColumns(
            {"address": F.array(*registry_cols[1:]), "postal_code": F.array("cep")}
        )
        .transform(
            lookup,
            centres.withColumnRenamed("centre", "at_address"),
            {"address": "area"},
        )
        .transform(lookup, centres, {"postal_code": "area"})
        .withColumn("centre", F.coalesce("at_address", "centre"))
        .selectExpr(
            *registry_cols,
            "nvl(centre.match_level, 'none') AS match_level",
            "nvl(centre.points, 0) AS points",
            *(f"centre.{axis}" for axis in POSITION),
        )
    )


def compute_competitor_density(places: DataFrame, radius_m: int = 500) -> DataFrame:
    """For each listing, return the count of same-type listings within the radius and the distance to the nearest."""
    neighbour_counts = count_mutual_neighbours(
        places.withColumnRenamed("cid", "id"), radius_m, same=["place_type"]
    )
    return lookup(
        distinct_keys("cid", places), neighbour_counts, {"cid": "id"}
    ).selectExpr("cid", "nvl(partners, 0) AS competitors", "distance_m AS nearest_m")

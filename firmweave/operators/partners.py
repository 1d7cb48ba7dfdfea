"""Count distinct partners across shared keys without generating every pair for a hot key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.joins import lookup
from firmweave.operators.ranking import first_per_key


def count_distinct_partners(
    id_sites_df: DataFrame, find_additional_partners: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the distinct `partners` of each `id` across all of its sites.

    `id_sites_df` has one row per `id` and `site`, with that site's partner count in `partners`. For
    each id, the site with the most partners (`fullest`) contributes its count directly. Only the
    remaining sites are passed to `find_additional_partners`, as rows of `id`, `site` and `fullest`.
    The callback returns an `id` and a `weight` for each distinct partner, or group of `weight`
    partners, matched by those sites but not by `fullest`.
    """
    top_site_df = first_per_key(
        id_sites_df.select("id", "site", "partners"),
        ["id"],
        [F.desc("partners"), "site"],
    )
    sites_df = lookup(
        id_sites_df.select("id", "site"),
        top_site_df.selectExpr("id", "site AS fullest"),
        "id",
        "inner",
    )
    additional_df = find_additional_partners(
        sites_df.filter("site != fullest")
    ).selectExpr("id", "weight AS partners")
    return (
        top_site_df.drop("site")
        .unionByName(additional_df)
        .groupBy("id")
        .agg(F.sum("partners").alias("partners"))
    )

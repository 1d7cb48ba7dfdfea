"""Fuzzy matching by distance, name similarity or both, for links that exact join keys miss.

Records are first deduplicated on the compared values (name and postal code, or name and
location), and the comparison results are joined back, so duplicates add no comparison cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.geo import is_valid_coordinate
from firmweave.functions.text import normalize_text
from firmweave.operators import spatial
from firmweave.operators.assignment import greedy_matching, set_fingerprint
from firmweave.operators.joins import anti_join, link, lookup
from firmweave.operators.merge import (
    distinct_keys,
    filter_linked,
    union_all,
    union_tagged,
)
from firmweave.operators.neighbours import find_nearest_neighbours
from firmweave.operators.ranking import first_per_key
from firmweave.operators.similarity import MinHash, similar_names
from firmweave.sources.scratch import materialize, materialize_all

MATCH_RADIUS_M = 50
DUPLICATE_SIMILARITY = 0.5
THRESHOLD_STEPS = (0.55, 0.42, 0.33)

# A name-location (also called a "sign") is a normalized name plus its coordinates.
NAME_LOCATION_COLUMNS = ("name", *spatial.POSITION)
OTHER_NAME_LOCATION_COLUMNS = {f"other_{name}": name for name in NAME_LOCATION_COLUMNS}


def find_nearest_listings(
    places: DataFrame, delivery: DataFrame, radius_m: int = MATCH_RADIUS_M
) -> DataFrame:
    """Find each storefront's nearest listing within `radius_m`, with the number of candidates in that radius."""
    storefronts_df = delivery.withColumnRenamed("slug", "id")
    listings_df = places.withColumnRenamed("cid", "id")
    nearest_df = find_nearest_neighbours(storefronts_df, listings_df, radius_m)
    return lookup(
        distinct_keys("slug", delivery), nearest_df, {"slug": "id"}
    ).selectExpr(
        "slug", "nearest_id AS cid", "distance_m", "nvl(partners, 0) AS candidates"
    )


def find_most_similar_registrations(
    places: DataFrame, registry: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """For each listing, find the registration in its postal code with the most similar trading or legal name."""
    key_columns = ["zipcode", "name"]
    registry_names_df = filter_linked(registry, "cnpj").selectExpr(
        "cnpj", "cep AS zipcode", "explode(array(name, real_name)) AS name"
    )
    listings_df, registrations_df = materialize_all(
        filter_linked(places, "cid").select(
            "cid", "zipcode", normalize_text("name").alias("name")
        ),
        registry_names_df.withColumn("name", normalize_text("name"))
        .groupBy(*key_columns)
        .agg(F.min("cnpj").alias("cnpj")),
    )
    similar_df = similar_names(
        listings_df.select(*key_columns).distinct(),
        registrations_df,
        ["zipcode"],
        threshold,
    )
    order_by = [F.desc_nulls_last("similarity"), "other_cnpj"]
    candidates_df = lookup(
        listings_df, first_per_key(similar_df, key_columns, order_by), key_columns
    )
    return first_per_key(candidates_df, ["cid"], order_by).selectExpr(
        "cid", "other_cnpj AS cnpj", "similarity"
    )


def find_similar_names_in_city(
    places: DataFrame,
    registry: DataFrame,
    threshold: float = 0.7,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Find near-duplicate listing and trading names within each city using MinHash. Misses about one pair in 200."""
    columns = [normalize_text(name).alias(name) for name in ("state", "city", "name")]
    listing_names_df, registry_names_df = materialize_all(
        *(df.select(*columns).distinct() for df in (places, registry))
    )
    return (
        similar_names(
            listing_names_df, registry_names_df, ["state", "city"], threshold, minhash
        )
        .filter("name != other_name")
        .selectExpr(
            "state",
            "city",
            "name AS place_name",
            "other_name AS registry_name",
            "similarity",
        )
    )


def extract_name_locations(rows: DataFrame, key: str) -> DataFrame:
    """Return each record's distinct name-locations, with `key` renamed to `id`. Drops names too short to compare."""
    located_df = (
        filter_linked(rows, key)
        .filter(is_valid_coordinate())
        .select(F.col(key).alias("id"), *NAME_LOCATION_COLUMNS)
    )
    # Use explode so each name is normalized only once; a pushed-down filter would re-evaluate the expression.
    valid_names = F.filter(
        F.array(normalize_text("name")), lambda name: F.length(name) >= 3
    )
    return located_df.withColumn("name", F.explode(valid_names)).distinct()


def similar_signs(
    left: DataFrame, right: DataFrame, radius_m: int, threshold: float
) -> DataFrame:
    """Find distinct pairs of nearby name-locations with similar names, with their `similarity` and `distance_m`."""
    grid = spatial.search_grid(radius_m)
    left_cells_df = spatial.with_cells_within(
        left.select(*NAME_LOCATION_COLUMNS).distinct(), grid, radius_m
    )
    right_cells_df = spatial.with_own_cell(
        right.select(*NAME_LOCATION_COLUMNS).distinct(), grid
    )
    similar_df = similar_names(left_cells_df, right_cells_df, ["cell"], threshold).drop(
        "cell"
    )
    return similar_df.withColumn("distance_m", spatial.distance_to_other()).filter(
        F.col("distance_m") <= radius_m
    )


def find_similar_name_locations(
    name_locations_df: DataFrame, radius_m: int, threshold: float
) -> DataFrame:
    """Self-join one feed's name-locations to find similar pairs, excluding self-matches and mirrored pairs."""
    pairs_df = similar_signs(name_locations_df, name_locations_df, radius_m, threshold)
    return pairs_df.filter(
        f"({', '.join(NAME_LOCATION_COLUMNS)}) < ({', '.join(OTHER_NAME_LOCATION_COLUMNS)})"
    )


def find_duplicate_listings(
    places: DataFrame,
    radius_m: int = MATCH_RADIUS_M,
    threshold: float = DUPLICATE_SIMILARITY,
) -> DataFrame:
    """Find pairs of listings that probably represent the same business."""
    name_locations_df = materialize(extract_name_locations(places, "cid"))
    shared_df = (
        name_locations_df.groupBy(*NAME_LOCATION_COLUMNS)
        .count()
        .filter("count > 1")
        .withColumns(
            {
                alias: F.col(column)
                for alias, column in OTHER_NAME_LOCATION_COLUMNS.items()
            }
        )
    )
    exact_matches_df = shared_df.selectExpr("*", "1D AS similarity", "0L AS distance_m")
    return (
        union_all(
            [
                find_similar_name_locations(name_locations_df, radius_m, threshold),
                exact_matches_df,
            ]
        )
        .transform(link, name_locations_df, NAME_LOCATION_COLUMNS, "inner")
        .transform(
            link,
            name_locations_df.withColumnRenamed("id", "other_id"),
            OTHER_NAME_LOCATION_COLUMNS,
            "inner",
        )
        .filter("id != other_id")
        .groupBy(
            F.least("id", "other_id").alias("cid_a"),
            F.greatest("id", "other_id").alias("cid_b"),
        )
        .agg(
            F.max("similarity").alias("similarity"),
            F.min("distance_m").alias("distance_m"),
        )
    )


def match_one_to_one(
    places: DataFrame,
    delivery: DataFrame,
    radius_m: int = MATCH_RADIUS_M,
    threshold: float = 0.25,
    crowded_signs: int = 500,
) -> DataFrame:
    """Greedily match storefronts one-to-one with nearby listings, in descending order of name similarity.

    When a grid cell has more than `crowded_signs` storefront name-locations, most candidates score too low
    to be selected. The threshold is then lowered in steps, and each pass processes only unmatched records.
    """

    def add_group_key(name_locations_df: DataFrame) -> DataFrame:
        return lookup(
            name_locations_df,
            name_locations_df.groupBy("id").agg(
                set_fingerprint(*NAME_LOCATION_COLUMNS).alias("group")
            ),
            "id",
            "inner",
        )

    left, right = materialize_all(
        add_group_key(extract_name_locations(delivery, "slug")),
        add_group_key(extract_name_locations(places, "cid")),
    )
    cell_counts_df = (
        spatial.with_own_cell(
            left.select(*NAME_LOCATION_COLUMNS).distinct(),
            spatial.search_grid(radius_m),
        )
        .groupBy("cell")
        .count()
    )
    has_dense_cell = not cell_counts_df.filter(F.col("count") > crowded_signs).isEmpty()

    matches = []
    for step in (
        step for step in THRESHOLD_STEPS if has_dense_cell and step > threshold
    ):
        matches.append(_match_groups(left, right, radius_m, step))
        left, right = materialize_all(
            anti_join(left, matches[-1], {"id": "left_id"}),
            anti_join(right, matches[-1], {"id": "right_id"}),
        )
    return union_all([*matches, _match_groups(left, right, radius_m, threshold)]).toDF(
        "slug", "cid", "similarity"
    )


def _match_groups(
    left: DataFrame, right: DataFrame, radius_m: int, threshold: float
) -> DataFrame:
    """Run greedy matching by `group`: records with the same name-locations share a group and its candidates."""
    # Materialize both because they are read repeatedly, for key counts and in every matching pass.
    similar_df, members_df = materialize_all(
        similar_signs(left, right, radius_m, threshold).drop("distance_m"),
        union_tagged({"left": left, "right": right}, "side")
        .select("side", "id", "group")
        .distinct(),
    )
    candidates_df = (
        materialize(
            link(
                similar_df,
                left.selectExpr(
                    *NAME_LOCATION_COLUMNS, "group AS left_group"
                ).distinct(),
                NAME_LOCATION_COLUMNS,
                "inner",
            ).drop(*NAME_LOCATION_COLUMNS)
        )
        .transform(
            link,
            right.selectExpr(*NAME_LOCATION_COLUMNS, "group AS right_group").distinct(),
            OTHER_NAME_LOCATION_COLUMNS,
            "inner",
        )
        .groupBy("left_group", "right_group")
        .agg(F.max("similarity").alias("score"))
    )
    return greedy_matching(members_df, candidates_df)

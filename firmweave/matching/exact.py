"""The cascade's exact-match rules applied individually, with diagnostics for match ambiguity and join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.feeds import FeedFrames
from firmweave.functions.identifiers import phone_key
from firmweave.matching.rules import (
    ADDRESS,
    ADDRESS_DISTRICT,
    MATCH_RULES,
    build_match_keys,
)
from firmweave.operators.joins import anti_join, flag_matching, link, lookup
from firmweave.operators.merge import filter_linked, union_all
from firmweave.operators.partners import count_distinct_partners
from firmweave.operators.ranking import nulls_last, add_row_numbers
from firmweave.plans import consolidation
from firmweave.sources.literals import literal_frame
from firmweave.sources.scratch import materialize, materialize_all


def join_storefront_registrations(
    delivery: DataFrame, registry: DataFrame
) -> DataFrame:
    """Left join storefronts to registrations on tax id."""
    return consolidation.link_by_tax_id(delivery, registry).selectExpr(
        "delivery_slug AS slug",
        "delivery_name AS ifood_name",
        "delivery_cnpj AS cnpj",
        "registry_cnpj IS NOT NULL AS has_rfb",
        "registry_real_name AS rfb_social_name",
        "registry_name AS rfb_trading_name",
        "registry_street_name AS rfb_street_name",
        "registry_street_number AS rfb_street_number",
        "registry_cnae_principal AS rfb_cnae",
        "registry_status AS rfb_situation",
    )


def summarize_fallback_matches(feeds: FeedFrames) -> DataFrame:
    """Summarize each storefront's listing matches by coordinates and address, with the master row count per outcome.

    Duplicate rows are pre-aggregated and their counts multiplied after the joins to avoid fan-out.
    """

    def count_by(df: DataFrame, count_column: str, *columns: str) -> DataFrame:
        selected_df = df.selectExpr(*columns)
        return selected_df.groupBy(*selected_df.columns).agg(
            F.count("*").alias(count_column)
        )

    registration_counts_df, coordinate_counts_df, address_counts_df = materialize_all(
        count_by(feeds.registry, "registrations", "cnpj", *ADDRESS.columns),
        count_by(feeds.places, "near", "cid AS coordinate_cid", "lat_lon"),
        count_by(feeds.places, "fallback", "cid AS address_cid", *ADDRESS.columns),
    )
    rule_sql = """CASE WHEN coordinate_cid = address_cid THEN 'both' WHEN coordinate_cid != address_cid THEN 'conflict'
                   WHEN coordinate_cid IS NOT NULL THEN 'coordinates' WHEN address_cid IS NOT NULL THEN 'address'
                   ELSE 'none' END AS match_rule"""
    group_columns = ["slug", "coordinate_cid", "address_cid"]
    return (
        count_by(feeds.delivery, "storefronts", "slug", "cnpj", "lat_lon")
        .transform(link, registration_counts_df, "cnpj")
        .transform(link, coordinate_counts_df, "lat_lon")
        .transform(link, address_counts_df, ADDRESS.columns)
        .groupBy(*group_columns)
        .agg(
            F.expr(
                "sum(storefronts * nvl(registrations, 1) * nvl(near, 1) * nvl(fallback, 1)) AS row_count"
            )
        )
        .selectExpr(
            *group_columns,
            "nvl(coordinate_cid, address_cid) AS google_cid",
            rule_sql,
            "row_count",
        )
    )


def flag_claimed_listings(places: DataFrame, delivery: DataFrame) -> DataFrame:
    """Flag whether each listing matches a storefront by coordinates, by address, or by either (`claimed`)."""
    return (
        filter_linked(places, "cid")
        .transform(flag_matching, delivery, "lat_lon", "by_coordinates")
        .transform(flag_matching, delivery, ADDRESS.columns, "by_address")
        .groupBy("cid")
        .agg(
            F.bool_or("by_coordinates").alias("by_coordinates"),
            F.bool_or("by_address").alias("by_address"),
        )
        .selectExpr("*", "by_coordinates OR by_address AS claimed")
    )


def rank_candidates(feeds: FeedFrames) -> DataFrame:
    """Rank the tax ids registered at each unclaimed listing's addresses in ascending order."""
    address_columns = ADDRESS_DISTRICT.columns
    listings_df = (
        consolidation.get_unclaimed_places(feeds.places, feeds.delivery)
        .select("cid", *address_columns)
        .distinct()
    )
    registrations_df = (
        filter_linked(feeds.registry, "cnpj")
        .select("cnpj", *address_columns)
        .distinct()
    )
    pairs_df = materialize(
        link(listings_df, registrations_df, address_columns)
        .select("cid", "cnpj")
        .distinct()
    )
    counts_df = pairs_df.groupBy("cid").agg(F.count("cnpj").alias("candidates"))
    return (
        lookup(
            add_row_numbers(pairs_df, ["cid"], nulls_last("cnpj"), "candidate_rank"),
            counts_df,
            "cid",
            "inner",
        )
        .filter("cnpj IS NOT NULL OR candidates = 0")
        .select("cid", "candidate_rank", "cnpj", "candidates")
    )


def estimate_join_fanout(feeds: FeedFrames) -> DataFrame:
    """Compute how many pairs each rule would produce from its join key counts, without running the join."""
    key_counts_df = (
        build_match_keys(feeds)
        .groupBy("match_rule", "match_key")
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .filter("lefts > 0 AND rights > 0")
        .drop("match_key")
    )
    zero_counts_df = literal_frame(
        key_counts_df.sparkSession,
        [(rule.name, 0, 0) for rule in MATCH_RULES],
        key_counts_df.schema,
    )
    return (
        key_counts_df.unionByName(zero_counts_df)
        .groupBy("match_rule")
        .agg(
            F.expr("count_if(lefts > 0) AS shared_keys"),
            F.expr("count_if(lefts > 1 AND rights > 1) AS many_to_many_keys"),
            F.expr("sum(lefts) AS left_matched"),
            F.expr("sum(rights) AS right_matched"),
            F.expr("sum(lefts * rights) AS pairs"),
            F.expr("max(lefts * rights) AS max_key_pairs"),
        )
    )


def select_single_links(feeds: FeedFrames) -> DataFrame:
    """Select at most one registration and one listing per storefront, with the number of candidate listings."""
    coordinate_key_sql = "array(lat_lon) AS site"
    address_key_sql = f"array({', '.join(ADDRESS.columns)}) AS site"
    storefronts_df = filter_linked(feeds.delivery, "slug").withColumnRenamed(
        "slug", "id"
    )
    listings_df = filter_linked(feeds.places, "cid").withColumnRenamed("cid", "partner")
    tax_ids_df, listing_keys_df = materialize_all(
        flag_matching(storefronts_df, feeds.registry, "cnpj", "known")
        .groupBy("id")
        .agg(F.expr("min(cnpj) FILTER (WHERE known) AS cnpj")),
        union_all(
            listings_df.selectExpr("partner", key_sql)
            for key_sql in (coordinate_key_sql, address_key_sql)
        ).distinct(),
    )
    listings_by_site = listing_keys_df.filter(
        "size(array_compact(site)) = size(site)"
    ).groupBy("site")
    site_stats_df = listings_by_site.agg(
        F.count("*").alias("partners"), F.min("partner").alias("cid")
    )

    def match_by_site(df: DataFrame, key_sql: str, rule_name: str) -> DataFrame:
        return lookup(
            df.selectExpr("id", key_sql, f"'{rule_name}' AS match_rule").distinct(),
            site_stats_df,
            "site",
            "inner",
        )

    coordinate_matches_df = materialize(
        match_by_site(storefronts_df, coordinate_key_sql, "coordinates")
    )
    addresses_df = feeds.registry.select("cnpj", *ADDRESS.columns).distinct()
    unmatched_df = link(
        anti_join(tax_ids_df, coordinate_matches_df, "id"),
        addresses_df,
        "cnpj",
        "inner",
    )
    matches_df = coordinate_matches_df.unionByName(
        materialize(match_by_site(unmatched_df, address_key_sql, "address"))
    )

    def find_candidates_outside_largest_site(other_sites_df: DataFrame) -> DataFrame:
        candidates_df = (
            link(other_sites_df, listing_keys_df, "site", "inner")
            .selectExpr("id", "fullest", "partner", "1 AS weight")
            .distinct()
        )
        return anti_join(
            candidates_df, listing_keys_df, {"fullest": "site", "partner": "partner"}
        )

    selected_df = matches_df.groupBy("id", "match_rule").agg(F.min("cid").alias("cid"))
    counts_df = count_distinct_partners(
        matches_df, find_candidates_outside_largest_site
    )
    return tax_ids_df.join(selected_df.join(counts_df, "id"), "id", "left").selectExpr(
        "id AS slug",
        "cnpj",
        "cid",
        "nvl(match_rule, 'none') AS match_rule",
        "nvl(partners, 0) AS candidates",
    )


def match_by_phone(
    places: DataFrame, delivery: DataFrame, max_ids_per_phone: int = 5
) -> DataFrame:
    """Match storefronts to listings on phone number.

    Numbers shared by more than `max_ids_per_phone` ids in a feed are treated as call centres and excluded.
    """

    def extract_phone_keys(df: DataFrame, key: str) -> DataFrame:
        phones_df = (
            df.select(key, phone_key("phone").alias("phone_key")).dropna().distinct()
        )
        counts_df = phones_df.groupBy("phone_key").agg(F.count("*").alias(f"{key}s"))
        return lookup(
            phones_df,
            counts_df.filter(F.col(f"{key}s") <= max_ids_per_phone),
            "phone_key",
            "inner",
        )

    pairs_df = extract_phone_keys(delivery, "slug").join(
        extract_phone_keys(places, "cid"), "phone_key"
    )
    return pairs_df.selectExpr(
        "slug", "cid", "phone_key", "slugs = 1 AND cids = 1 AS one_to_one"
    )

"""Reports built from the master table and the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.feeds import DELIVERY, PLACES, REGISTRY, Feed, FeedFrames
from firmweave.functions.text import normalize_text
from firmweave.operators.joins import lookup
from firmweave.operators.merge import filter_linked, union_all
from firmweave.operators.ranking import first_per_key, top_n_per_key
from firmweave.plans.gold import SOURCE_KEYS, coverage_counts
from firmweave.plans.silver import ACTIVE
from firmweave.sources.literals import literal_frame
from firmweave.sources.scratch import materialize

AREA = ("state", "city", "district")
# Length of the company prefix in a formatted tax id; the remainder identifies the branch.
COMPANY_ROOT_LENGTH = len("##.###.###")


def coverage_by_area(master: DataFrame) -> DataFrame:
    """Roll up coverage counts by district, city and state, with a grand total."""
    raw_area_counts = master.groupBy(*(f"address_{name}" for name in AREA)).agg(
        *coverage_counts()
    )
    count_cols = raw_area_counts.columns[len(AREA) :]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in count_cols]
    level_expr = F.expr(
        "elt(bit_count(grouping_id()) + 1, 'district', 'city', 'state', 'all') AS area_level"
    )
    rollup = (
        raw_area_counts.withColumns(
            {name: normalize_text(f"address_{name}") for name in AREA}
        )
        .rollup(*AREA)
        .agg(level_expr, *sum_exprs)
        .selectExpr("area_level", *AREA, *count_cols)
    )
    # A rollup on empty input produces no grand total row.
    zero_total = literal_frame(
        master.sparkSession,
        [("all", None, None, None, *[0] * len(count_cols))],
        rollup.schema,
    )
    return rollup.unionByName(zero_total).groupBy("area_level", *AREA).agg(*sum_exprs)


def storefront_compliance(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Check whether each storefront has an active registration, and count the storefronts sharing its tax id."""
    storefronts = filter_linked(delivery, "slug").select("slug", "cnpj").distinct()
    storefront_counts = storefronts.groupBy("cnpj").agg(
        F.count("*").alias("storefronts_on_id")
    )
    registry_statuses = registry.groupBy("cnpj").agg(
        F.sort_array(F.collect_set("status")).alias("statuses")
    )
    verdict = f"""CASE WHEN cnpj IS NULL THEN 'no_tax_id' WHEN statuses IS NULL THEN 'unregistered'
                       WHEN array_contains(statuses, '{ACTIVE}') THEN 'active' ELSE 'inactive' END AS verdict"""
    return lookup(
        storefronts, storefront_counts.join(registry_statuses, "cnpj", "left"), "cnpj"
    ).selectExpr(
        "slug",
        "cnpj",
        "nvl(statuses, array()) AS statuses",
        verdict,
        "storefronts_on_id",
    )


def enrich_master(
    master: DataFrame, crosswalks: FeedFrames, feeds: FeedFrames
) -> DataFrame:
    """Aggregate phones, operating status and opening date from the source records of each master id."""
    phones = "collect_set(phone) AS phones"
    is_open = "max(CASE lower(trim(is_operational)) WHEN 'true' THEN true WHEN 'false' THEN false END) AS says_open"
    agg_exprs = {
        PLACES: [phones, is_open],
        DELIVERY: [phones],
        REGISTRY: ["to_date(min(data_abertura)) AS opened_on"],
    }

    def join_feed_attributes(feed: Feed) -> DataFrame:
        attributes = (
            filter_linked(feeds.get(feed), feed.key)
            .groupBy(feed.key)
            .agg(*map(F.expr, agg_exprs[feed]))
        )
        return lookup(
            crosswalks.get(feed).distinct(),
            attributes,
            {SOURCE_KEYS[feed]: feed.key},
            "inner",
        )

    return (
        union_all(
            [
                master.selectExpr("id AS company_id"),
                *map(join_feed_attributes, agg_exprs),
            ]
        )
        .groupBy("company_id")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(phones)))) AS phones"
            ),
            F.max("says_open").alias("is_operational"),
            F.min("opened_on").alias("opened_on"),
        )
    )


def company_groups(master: DataFrame) -> DataFrame:
    """Count each company's branches, storefronts and listings, and pick its branches' most common legal name."""
    root_expr = f"left(rfb_document_number, {COMPANY_ROOT_LENGTH}) AS company_root"
    detail_cols = ["rfb_social_name", "rfb_situation", *SOURCE_KEYS.values()]
    branches = materialize(master.filter("has_rfb").selectExpr(root_expr, *detail_cols))
    members = branches.selectExpr(
        "company_root",
        f"""stack(4, 'registrations', rfb_document_number,
                     'active_registrations', if(rfb_situation = '{ACTIVE}', rfb_document_number, NULL),
                     'storefronts', ifood_slug, 'listings', google_cid) AS (kind, member)""",
    )
    kinds = ("registrations", "active_registrations", "storefronts", "listings")
    members_by_company = (
        filter_linked(members, "member").distinct().groupBy("company_root")
    )
    counts = members_by_company.agg(
        *(F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in kinds)
    )
    branches_by_name = filter_linked(branches, "rfb_social_name").groupBy(
        "company_root", "rfb_social_name"
    )
    name_counts = branches_by_name.agg(
        F.count_distinct("rfb_document_number").alias("votes")
    )
    most_common_names = first_per_key(
        name_counts, ["company_root"], [F.desc("votes"), "rfb_social_name"]
    )
    companies = counts.join(most_common_names, "company_root", "left")
    return companies.selectExpr("company_root", "rfb_social_name AS legal_name", *kinds)


def delivery_prospects(
    place_entities: DataFrame, top_n: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return the top-rated active businesses per city and place type, among listings not matched to a storefront."""
    detail_cols = [
        "name",
        "rfb_document_number",
        "google_rating",
        "google_rating_count",
    ]
    group_keys = {
        "state": normalize_text("address_state"),
        "city": normalize_text("address_city"),
        "place_type": F.col("google_place_type"),
    }
    eligible = place_entities.filter(
        f"rfb_situation = '{ACTIVE}' AND google_rating IS NOT NULL AND google_rating_count >= {min_ratings}"
    )
    order_by = [F.desc("google_rating"), F.desc("google_rating_count"), "google_cid"]
    ranked = top_n_per_key(
        eligible.withColumns(group_keys),
        list(group_keys),
        order_by,
        top_n,
        "prospect_rank",
    )
    return ranked.select("google_cid", *group_keys, "prospect_rank", *detail_cols)


def category_activity_map(master: DataFrame) -> DataFrame:
    """Compute the distribution of registrations across activity codes for each delivery category and place type."""
    category_cols = ["feed", "category"]
    stack_expr = f"stack(2, '{DELIVERY.name}', ifood_category, '{PLACES.name}', google_place_type) AS (feed, category)"
    linked = master.selectExpr(stack_expr, "rfb_cnae", "rfb_document_number").dropna()
    registration_count = F.count_distinct("rfb_document_number").alias("registrations")
    counts = materialize(
        linked.groupBy(*category_cols, "rfb_cnae").agg(registration_count)
    )
    totals = counts.groupBy(*category_cols).agg(
        F.sum("registrations").alias("total"),
        F.expr("min_by(rfb_cnae, struct(-registrations, rfb_cnae)) AS top_code"),
    )
    return lookup(counts, totals, category_cols, "inner").selectExpr(
        *counts.columns,
        "registrations / total AS share",
        "rfb_cnae = top_code AS is_top",
    )


def opening_cohorts(registry: DataFrame, master: DataFrame) -> DataFrame:
    """Count registrations that are active, have a storefront or have a listing, by state and opening year."""
    cohort_cols = ["state", "opening_year"]
    registrations = (
        filter_linked(registry, "cnpj")
        .withColumn("opening_year", F.year("data_abertura").cast("bigint"))
        .groupBy(*cohort_cols, "cnpj")
        .agg(F.expr(f"bool_or(status = '{ACTIVE}') AS active"))
    )
    coverage_flags = master.groupBy("rfb_document_number").agg(
        F.expr("count(ifood_slug) > 0 AS on_delivery"),
        F.expr("count(google_cid) > 0 AS on_map"),
    )
    flag_counts = [
        F.count_if(name).alias(name) for name in ("active", "on_delivery", "on_map")
    ]
    joined = lookup(registrations, coverage_flags, {"cnpj": "rfb_document_number"})
    return joined.groupBy(*cohort_cols).agg(
        F.count("*").alias("registrations"), *flag_counts
    )

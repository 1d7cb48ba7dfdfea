"""Single-pass approximate aggregations using mergeable sketches. Only fixed-size summaries are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.feeds import DELIVERY, PLACES, REGISTRY, FeedFrames
from firmweave.matching.rules import MATCH_RULES, build_match_keys
from firmweave.operators.merge import union_tagged
from firmweave.sources.literals import literal_frame

# Distinct-count sketches keep 2 ** 14 entries, for a standard error under 1%.
SKETCH_BITS = 14
# Maximum quantile rank error, as a fraction of the group's value count.
RANK_ERROR = 0.001
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The frequent-items sketch's count error is at most 3.5 / MAX_ITEMS_TRACKED of the row count.
MAX_ITEMS_TRACKED = 4_000

_DISTINCT_KEYS = {
    "companies": "id",
    "storefronts": "ifood_slug",
    "listings": "google_cid",
    "tax_ids": "rfb_document_number",
}
_ADDRESS = "concat(street_name, '|', street_number)"
_KEY_EXPRS_BY_FEED = {
    PLACES: {"postal_code": "zipcode", "address": _ADDRESS},
    DELIVERY: {"tax_id": "cnpj", "postal_code": "zipcode", "address": _ADDRESS},
    REGISTRY: {"tax_id": "cnpj", "postal_code": "cep", "address": _ADDRESS},
}


def estimate_distinct_coverage(master: DataFrame) -> DataFrame:
    """Estimate distinct businesses and source records per state, and overall by merging the state HLL sketches."""
    # Hash the keys because sketches ignore empty strings.
    sketches = [
        F.expr(
            f"hll_sketch_agg(nvl2({key}, xxhash64({key}), NULL), {SKETCH_BITS}) AS {name}"
        )
        for name, key in _DISTINCT_KEYS.items()
    ]
    state_sketches = master.groupBy("address_state").agg(
        F.count("*").alias("row_count"), *sketches
    )
    levels_expr = (
        "stack(2, 'state', address_state, 'all', NULL) AS (area_level, address_state)"
    )
    zero_total = literal_frame(
        master.sparkSession, [("all", 0)], "area_level string, row_count bigint"
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_KEYS
    ]
    return (
        state_sketches.selectExpr(levels_expr, "row_count", *_DISTINCT_KEYS)
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("area_level", "address_state")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def estimate_key_overlap(feeds: FeedFrames) -> DataFrame:
    """Estimate the distinct left, right and shared key counts for each match rule using theta sketches."""
    all_rules = literal_frame(
        feeds.places.sparkSession,
        [(rule.name,) for rule in MATCH_RULES],
        "match_rule string",
    )
    sketches = (
        build_match_keys(feeds)
        .unionByName(all_rules, allowMissingColumns=True)
        .groupBy("match_rule")
        .agg(
            F.expr(
                f"theta_sketch_agg(xxhash64(match_key), {SKETCH_BITS}) FILTER (WHERE is_left) AS lefts"
            ),
            F.expr(
                f"theta_sketch_agg(xxhash64(match_key), {SKETCH_BITS}) FILTER (WHERE NOT is_left) AS rights"
            ),
        )
    )
    left = F.theta_sketch_estimate("lefts")
    right = F.theta_sketch_estimate("rights")
    shared = F.least(
        left, right, F.theta_sketch_estimate(F.theta_intersection("lefts", "rights"))
    )
    return sketches.withColumns(
        {"left_keys": left, "right_keys": right, "shared_keys": shared}
    ).drop("lefts", "rights")


def find_hot_keys(feeds: FeedFrames, min_share: float = 0.01) -> DataFrame:
    """Find tax ids, postal codes and addresses that appear in at least `min_share` of a feed's rows.

    Counts are approximate, so less frequent keys may be included, but none below `min_share / 2`.
    """
    share_cutoff = 0.75 * min_share
    top_k = int(1 / share_cutoff) + 1

    def unpivot_keys(df: DataFrame, key_exprs: dict[str, str]) -> DataFrame:
        stack_args = ", ".join(f"'{kind}', {expr}" for kind, expr in key_exprs.items())
        return df.selectExpr(
            f"stack({len(key_exprs)}, {stack_args}) AS (key_kind, key_value)"
        )

    return (
        union_tagged(
            {
                feed.name: unpivot_keys(df, _KEY_EXPRS_BY_FEED[feed])
                for feed, df in feeds.items()
            },
            "feed",
        )
        .groupBy("feed", "key_kind")
        .agg(
            F.count("*").alias("feed_rows"),
            F.expr(
                f"approx_top_k(key_value, {top_k}, {max(MAX_ITEMS_TRACKED, 30 * top_k)}) AS commonest"
            ),
        )
        .selectExpr("*", "inline(commonest) AS (key_value, estimated_rows)")
        .filter(
            f"key_value IS NOT NULL AND estimated_rows >= feed_rows * {share_cutoff}"
        )
        .select("feed", "key_kind", "key_value", "estimated_rows")
    )


def estimate_rating_quantiles(places: DataFrame) -> DataFrame:
    """Estimate quantiles of ratings and rating counts for each place type."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    return (
        places.unpivot("place_type", ["rating", "rating_count"], "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("place_type", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )

"""Predict a storefront's activity code from its name tokens and category.

The model is a table of labelled storefront counts per token and code. Each of a storefront's
tokens votes for the codes it co-occurs with, weighted by frequency and purity (how concentrated
the token is in a few codes). Subtracting a storefront's own counts gives exactly the model trained
without its label, so every labelled storefront gets a leave-one-out prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.text import normalize_text
from firmweave.operators.joins import lookup
from firmweave.operators.merge import filter_linked

# Smoothing for rare tokens: a token with this count gets half of its asymptotic weight.
PRIOR_PSEUDOCOUNT = 3
# Added to every storefront, so prediction falls back to the most frequent code when no other token is known.
_BIAS_TOKEN = "*"
# Votes are scaled to integers so that their sum is independent of aggregation order.
_VOTE_SCALE = 1_000_000_000


def get_known_activity_codes(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each slug's `known_cnae`: the lowest activity code registered under any of its tax ids, or null."""
    codes = registry.groupBy("cnpj").agg(F.min("cnae_principal").alias("code"))
    storefronts = lookup(
        filter_linked(delivery, "slug").select("slug", "cnpj"), codes, "cnpj"
    )
    return storefronts.groupBy("slug").agg(F.min("code").alias("known_cnae"))


def tokenize_storefronts(delivery: DataFrame) -> DataFrame:
    """Return the distinct name, category and bias tokens across all rows of each slug."""
    name_tokens = F.coalesce(F.split(normalize_text("name"), " "), F.array())
    extra_tokens = F.array(
        F.lit(_BIAS_TOKEN), F.concat(F.lit("category:"), normalize_text("category"))
    )
    return (
        delivery.select(
            "slug", F.explode(F.concat(name_tokens, extra_tokens)).alias("token")
        )
        .dropna()
        .distinct()
    )


def train(tokens: DataFrame) -> DataFrame:
    """Build the model from tokens labelled with `known_cnae`, with at most one row per token and code."""
    labelled = filter_linked(tokens, "known_cnae").withColumnRenamed(
        "known_cnae", "code"
    )
    counts = labelled.groupBy("token", "code").agg(F.count("*").alias("seen"))
    token_stats = counts.groupBy("token").agg(
        F.sum("seen").alias("token_seen"),
        F.expr("sum(cast(seen AS decimal(18)) * seen) AS token_squares"),
    )
    return counts.join(token_stats, "token")


def predict(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Return each slug's `predicted_cnae` and `confidence` (that code's share of the votes).

    Tokens with a `known_cnae` must come from the training set, since their counts are subtracted
    from the model for leave-one-out prediction.
    """
    if "known_cnae" not in tokens.columns:
        tokens = tokens.withColumn("known_cnae", F.lit(None).cast("string"))
    label_counts = model.selectExpr(
        "token", "code AS known_cnae", "seen AS seen_with_own_code"
    )
    leave_one_out_counts = (
        lookup(
            lookup(tokens, label_counts, ["token", "known_cnae"]),
            model,
            "token",
            "inner",
        )
        .selectExpr(
            "slug",
            "code",
            "seen - int(code <=> known_cnae) AS seen",
            "token_seen - int(known_cnae IS NOT NULL) AS token_seen",
            "double(token_squares - nvl(2 * seen_with_own_code - 1, 0)) AS token_squares",
        )
        .filter("seen > 0")
    )
    purity = "token_squares / token_seen / token_seen"
    vote = f"ceil({_VOTE_SCALE} * pow({purity}, 2) * seen / (token_seen + {PRIOR_PSEUDOCOUNT}))"
    return (
        leave_one_out_counts.groupBy("slug", "code")
        .agg(F.expr(f"sum({vote}) AS votes"))
        .groupBy("slug")
        .agg(
            F.expr("min_by(code, struct(-votes, code)) AS predicted_cnae"),
            F.expr("max(votes) / sum(votes) AS confidence"),
        )
    )

"""Street abbreviations, learned from storefronts and registrations that share a tax id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.text import normalize_text
from firmweave.operators.joins import link, lookup
from firmweave.sources.scratch import materialize


def mine_abbreviations(
    delivery: DataFrame, registry: DataFrame, min_support: int = 2
) -> DataFrame:
    """Mine abbreviations from storefront street names that match the registry except for a shorter first word."""

    def split_street_names(df: DataFrame, first_word_col: str) -> DataFrame:
        words = df.select(
            "cnpj", F.split(normalize_text("street_name"), " ", 2).alias("words")
        ).filter("size(words) = 2")
        return words.selectExpr(
            "cnpj", f"words[0] AS {first_word_col}", "get(words, 1) AS rest"
        ).distinct()

    abbreviations = materialize(
        link(
            split_street_names(registry, "long_form"),
            split_street_names(delivery, "short_form"),
            ["cnpj", "rest"],
            "inner",
        )
        .filter("length(short_form) < length(long_form)")
        .groupBy("short_form", "long_form")
        .agg(F.count_distinct("cnpj").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    totals = abbreviations.groupBy("short_form").agg(F.sum("support").alias("total"))
    with_totals = lookup(abbreviations, totals, "short_form", "inner")
    return with_totals.selectExpr(
        *abbreviations.columns, "support / total AS confidence"
    )

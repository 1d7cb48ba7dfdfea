"""Declarative definitions of the exact-match rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.feeds import DELIVERY, PLACES, REGISTRY, Feed, FeedFrames
from firmweave.operators.merge import union_all


@dataclass(frozen=True)
class MatchRule:
    """An equi-join rule: rows from two feeds match when all cleaned `columns` are equal and non-null."""

    name: str
    left: Feed
    right: Feed
    columns: tuple[str, ...]


TAX_ID = MatchRule("tax_id", DELIVERY, REGISTRY, ("cnpj",))
COORDINATES = MatchRule("coordinates", DELIVERY, PLACES, ("lat_lon",))
ADDRESS = MatchRule("address", DELIVERY, PLACES, ("street_name", "street_number"))
ADDRESS_DISTRICT = MatchRule(
    "address_district", PLACES, REGISTRY, ("street_name", "street_number", "district")
)
MATCH_RULES = (TAX_ID, COORDINATES, ADDRESS, ADDRESS_DISTRICT)


def record_id(feed: Feed) -> Column:
    """Prefix a cleaned row's key with its feed name to make it unique across feeds. Null if the key is null."""
    return F.concat(F.lit(f"{feed.name}:"), feed.key)


def is_from_feed_sql(feed: Feed, column: str = "record_id") -> str:
    """Return a SQL predicate that checks whether a record id belongs to `feed`."""
    return f"{column} LIKE '{feed.name}:%'"


def natural_key_sql(column: str = "record_id") -> str:
    """Return a SQL expression that extracts the natural key from a record id."""
    return f"substr({column}, instr({column}, ':') + 1)"


def build_match_keys(
    feeds: FeedFrames, rules: Sequence[MatchRule] = MATCH_RULES
) -> DataFrame:
    """Build one row per cleaned row and applicable rule with no null key columns, scanning each feed once.

    The output columns are `record_id`, `match_rule`, `is_left` and `match_key`. Two match keys are
    equal if and only if all of the rule's columns are equal.
    """

    def build_key_struct_sql(rule: MatchRule, feed: Feed) -> str:
        parts = ", ".join(
            f"string(length({name})), ':', {name}" for name in rule.columns
        )
        return f"struct('{rule.name}' AS match_rule, {feed is rule.left} AS is_left, concat({parts}) AS match_key)"

    def build_feed_keys(feed: Feed, df: DataFrame) -> DataFrame:
        key_structs = ", ".join(
            build_key_struct_sql(rule, feed)
            for rule in rules
            if feed in (rule.left, rule.right)
        )
        return df.select(
            record_id(feed).alias("record_id"), F.expr(f"inline(array({key_structs}))")
        )

    required_feeds = {feed for rule in rules for feed in (rule.left, rule.right)}
    match_keys_df = union_all(
        build_feed_keys(feed, df)
        for feed, df in feeds.items()
        if feed in required_feeds
    )
    return match_keys_df.filter("match_key IS NOT NULL")

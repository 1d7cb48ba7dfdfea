"""Consolidate three cleaned feeds into one table of business entities using a cascade of exact matches.

1. Every storefront becomes an entity. It is joined to registrations by tax id, to listings by
   coordinates and, as a fallback, to listings at the *registered* address.
2. A listing is claimed if it matches a storefront's coordinates or the storefront's *own* address.
   Every unclaimed listing becomes an entity, joined to the lowest tax id registered at its address.
3. Every registration not matched in either step becomes an entity.

Linking and claiming use different addresses, so a listing can appear twice or not at all.
Names are never used as join keys, nothing is deduplicated, and null keys never match.

During the joins, each source's columns are prefixed with its role: `delivery_`, `registry_`,
`near_` (listing matched by coordinates), `fallback_` (listing matched by address) and `places_`.
`<role>_found` flags that a record is present for that role. Surrogate keys are computed after the
joins, because hashes don't compress and would make up a fifth of every shuffle. Most rows have no
match in any given join, so a Bloom filter excludes them from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.concurrency import run_concurrently
from firmweave.feeds import DELIVERY, FEEDS, PLACES, REGISTRY, Feed, FeedFrames
from firmweave.functions.identifiers import surrogate_key
from firmweave.functions.text import normalize_text
from firmweave.operators.joins import link, lookup
from firmweave.operators.merge import (
    apply_survivorship,
    nullify_columns,
    distinct_keys,
    filter_linked,
    coalesce_sql,
    flag_matched,
    select_with_prefix,
    union_all,
    union_tagged,
)
from firmweave.operators.ranking import first_per_key, nulls_last
from firmweave.operators.sieve import (
    join_with_bloom_bypass,
    prefilter_right_side,
    bloom_prefilter,
    bloom_anti_join,
    bloom_semi_join,
    bloom_lookup,
    nullify_unmatched_columns,
)
from firmweave.plans.bronze import ORIGIN
from firmweave.plans.silver import CLEAN_COLUMNS, surrogate_column
from firmweave.sources.scratch import materialize, materialize_with_cleanup, supersede

Priorities = Mapping[str, Sequence[str]]

# Entity attributes, in output column order.
ADDRESS_FIELDS = (
    "address_street_name",
    "address_street_number",
    "address_district",
    "address_city",
    "address_state",
    "address_zipcode",
)
ATTRIBUTES = (
    "name",
    *ADDRESS_FIELDS,
    "latitude",
    "longitude",
    "has_rfb",
    "rfb_document_number",
    "rfb_situation",
    "rfb_cnae",
    "rfb_social_name",
    "rfb_trading_name",
    "google_cid",
    "google_place_type",
    "google_rating",
    "google_rating_count",
    "ifood_slug",
    "ifood_category",
)
ENTITY_COLUMNS = ("sk_ifood", "sk_google", "sk_rfb", *ATTRIBUTES)
_NUMERIC_ATTRIBUTES = ("latitude", "longitude", "google_rating", "google_rating_count")

# A weighted row represents `WEIGHT` entities. It keeps only the columns identifying their sources and origin record.
WEIGHT = "businesses"
WEIGHTED_ENTITY_COLUMNS = (
    "sk_ifood",
    "sk_google",
    "sk_rfb",
    "ifood_slug",
    "google_cid",
    "rfb_document_number",
    "latitude",
    "longitude",
    WEIGHT,
)

# Cleaned columns that each feed contributes to an entity. Fixed-width columns come first for better compression.
_SHARED_COLUMNS = ("state", "city", "district", "street_name", "street_number", "name")
_SOURCE_COLUMNS = {
    PLACES: (
        "rating",
        "rating_count",
        "latitude",
        "longitude",
        "lat_lon",
        "cid",
        "zipcode",
        *_SHARED_COLUMNS,
        "place_type",
    ),
    DELIVERY: (
        "latitude",
        "longitude",
        "lat_lon",
        "cnpj",
        "zipcode",
        *_SHARED_COLUMNS,
        "category",
        "slug",
    ),
    REGISTRY: (
        "cnpj",
        "status",
        "cnae_principal",
        "cep",
        *_SHARED_COLUMNS,
        "real_name",
    ),
}
# Columns that determine matches. City and state break ties between rows of the same listing.
_LINK_COLUMNS = {
    PLACES: (
        "cid",
        "lat_lon",
        "street_name",
        "street_number",
        "district",
        "city",
        "state",
    ),
    DELIVERY: ("slug", "cnpj", "lat_lon", "street_name", "street_number"),
    REGISTRY: ("cnpj", "street_name", "street_number", "district"),
}
_FEED_BY_ROLE = {
    **{feed.name: feed for feed in FEEDS},
    "near": PLACES,
    "fallback": PLACES,
}

# Maps each `near_` column to the `fallback_` column used when it is null. `rating_count` and `zipcode` map
# to different fields, as they always have in the published master; pass another mapping to correct them.
FALLBACK_FIELDS = {
    "sk_google": "sk_google",
    "cid": "cid",
    "name": "name",
    "place_type": "place_type",
    "rating": "rating",
    "rating_count": "rating",
    "street_name": "street_name",
    "district": "district",
    "city": "city",
    "state": "state",
    "zipcode": "state",
}

_REGISTRY_PRIORITIES: Priorities = {
    "sk_rfb": ["registry_sk_rfb"],
    "rfb_document_number": ["registry_cnpj"],
    "rfb_situation": ["registry_status"],
    "rfb_cnae": ["registry_cnae_principal"],
    "rfb_social_name": ["registry_real_name"],
    "rfb_trading_name": ["registry_name"],
}
_PLACES_PRIORITIES: Priorities = {
    "sk_google": ["places_sk_google"],
    **{
        f"google_{name}": [f"places_{name}"]
        for name in ("cid", "place_type", "rating", "rating_count")
    },
}
_LOCALITY = ("street_name", "district", "city", "state")

# Survivorship rules by origin feed: each field takes its first non-null candidate.
PRIORITIES: Mapping[Feed, Priorities] = {
    DELIVERY: {
        **_REGISTRY_PRIORITIES,
        **_PLACES_PRIORITIES,
        "name": ["places_name", "delivery_name", "registry_name"],
        **{
            f"address_{name}": [
                f"delivery_{name}",
                f"registry_{name}",
                f"places_{name}",
            ]
            for name in _LOCALITY
        },
        "address_street_number": ["delivery_street_number", "registry_street_number"],
        "address_zipcode": ["delivery_zipcode", "registry_cep", "places_zipcode"],
        "latitude": ["delivery_latitude"],
        "longitude": ["delivery_longitude"],
        "rfb_document_number": ["delivery_cnpj"],
        "sk_ifood": ["delivery_sk_ifood"],
        "ifood_slug": ["delivery_slug"],
        "ifood_category": ["delivery_category"],
    },
    PLACES: {
        **_REGISTRY_PRIORITIES,
        **_PLACES_PRIORITIES,
        "name": ["places_name"],
        **{f"address_{name}": [f"places_{name}"] for name in (*_LOCALITY, "zipcode")},
        "address_street_number": ["registry_street_number"],
        "latitude": ["places_latitude"],
        "longitude": ["places_longitude"],
    },
    REGISTRY: {
        **_REGISTRY_PRIORITIES,
        "name": ["registry_name", "registry_real_name"],
        **{
            f"address_{name}": [f"registry_{name}"]
            for name in (*_LOCALITY, "street_number")
        },
        "address_zipcode": ["registry_cep"],
    },
}


@dataclass(frozen=True)
class AddressKeys:
    """The cleaned columns that form the address join key. Those in `folded` are normalized first.

    Joins between listings and registrations also include the district.
    """

    columns: tuple[str, ...] = ("street_name", "street_number")
    folded: tuple[str, ...] = ()

    def with_district(self) -> AddressKeys:
        return AddressKeys(
            tuple(dict.fromkeys((*self.columns, "district"))), self.folded
        )

    def names(self, role: str) -> list[str]:
        return [f"{role}_key_{name}" for name in self.columns]

    def between(self, left_role: str, right_role: str) -> dict[str, str]:
        return dict(zip(self.names(left_role), self.names(right_role)))

    def add_to(self, df: DataFrame, role: str) -> DataFrame:
        values = [
            (normalize_text if name in self.folded else F.col)(f"{role}_{name}")
            for name in self.columns
        ]
        return df.withColumns(dict(zip(self.names(role), values)))


STREET_KEYS = AddressKeys()
# Nationwide, the same street and number occur in many cities, and feeds use accents inconsistently.
NATIONWIDE_KEYS = AddressKeys(
    columns=("street_name", "street_number", "city", "state"),
    folded=("street_name", "district", "city", "state"),
)


def prefix_with_role(
    cleaned: DataFrame, feed: Feed, role: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    return select_with_prefix(
        cleaned.withColumn("found", F.lit(True)),
        role or feed.name,
        ["found", *keep, *_SOURCE_COLUMNS[feed]],
    )


def nullify_descriptive_columns(feed: Feed, cleaned: DataFrame) -> DataFrame:
    """Nullify columns not used for matching. With the default address keys, entity keys and sources are unaffected."""
    return nullify_columns(
        cleaned,
        (name for name in CLEAN_COLUMNS[feed] if name not in _LINK_COLUMNS[feed]),
    )


def _with_surrogate_keys(linked: DataFrame) -> DataFrame:
    surrogate_keys = {
        f"{role}_{surrogate_column(feed)}": F.when(
            F.col(f"{role}_found"), surrogate_key([f"{role}_{feed.key}"])
        )
        for role, feed in _FEED_BY_ROLE.items()
        if f"{role}_found" in linked.columns
    }
    return linked.withColumns(surrogate_keys)


def link_by_tax_id(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join storefronts to all registrations with the same tax id."""
    return add_registrations(prefix_with_role(delivery, DELIVERY), registry)


def link_by_coordinates(storefronts: DataFrame, places: DataFrame) -> DataFrame:
    """Left join storefronts to listings on coordinates, prefixing listing columns with `near_`."""
    on = {"delivery_lat_lon": "near_lat_lon"}
    listings = prefilter_right_side(
        storefronts, prefix_with_role(places, PLACES, "near"), on
    )
    return join_with_bloom_bypass(
        storefronts, listings, on, lambda df: link(df, listings, on)
    )


def link_by_address(
    storefronts: DataFrame, places: DataFrame, keys: AddressKeys = STREET_KEYS
) -> DataFrame:
    """Left join storefronts to listings on the registered address, prefixing listing columns with `fallback_`."""
    listings = keys.add_to(prefix_with_role(places, PLACES, "fallback"), "fallback")
    keyed_storefronts = keys.add_to(storefronts, "registry")
    on = keys.between("registry", "fallback")
    return join_with_bloom_bypass(
        keyed_storefronts,
        listings,
        on,
        lambda df: link(df, prefilter_right_side(keyed_storefronts, listings, on), on),
    )


def link_storefronts(
    feeds: FeedFrames,
    keys: AddressKeys = STREET_KEYS,
    fallback_fields: Mapping[str, str] = FALLBACK_FIELDS,
) -> DataFrame:
    """Return one row per combination of a storefront's matches, coalescing the two listings field by field.

    A matched record's address field may be null where the storefront has its own value. The first two
    joins are materialized so that counting and slicing the next join's keys doesn't recompute them.
    """
    coordinate_links = _build_coordinate_links(feeds, keys, fallback_fields)
    registry_links = supersede(
        coordinate_links,
        nullify_superseded_fields(
            add_registrations(coordinate_links, feeds.registry), keys
        ),
    )
    return _add_fallback(registry_links, feeds.places, keys, fallback_fields)


def _build_coordinate_links(
    feeds: FeedFrames, keys: AddressKeys, fallback_fields: Mapping[str, str]
) -> DataFrame:
    # A listing's address is only used to fill nulls in the storefront's address.
    address_columns = (*_LOCALITY, "zipcode")
    incomplete_storefronts = feeds.delivery.filter(
        " OR ".join(f"{name} IS NULL" for name in address_columns)
    )
    places = nullify_unmatched_columns(
        feeds.places, incomplete_storefronts, "lat_lon", address_columns
    )
    return materialize_coordinate_links(
        link_by_coordinates(prefix_with_role(feeds.delivery, DELIVERY), places),
        keys,
        fallback_fields,
    )


def materialize_coordinate_links(
    linked: DataFrame,
    keys: AddressKeys,
    fallback_fields: Mapping[str, str] = FALLBACK_FIELDS,
) -> DataFrame:
    """Materialize storefronts and their `near_` listings, keeping only the data that later steps need."""
    unused_columns = (
        f"near_{name}"
        for name in _SOURCE_COLUMNS[PLACES]
        if name not in (PLACES.key, *fallback_fields)
    )
    return materialize(
        nullify_superseded_fields(
            linked.drop("delivery_lat_lon", *unused_columns), keys
        )
    )


def add_registrations(storefronts: DataFrame, registry: DataFrame) -> DataFrame:
    registrations = _key_by_tax_id(
        bloom_prefilter(registry, storefronts, {"cnpj": "delivery_cnpj"})
    )
    return link(storefronts, registrations, {"delivery_cnpj": "tax_id"})


def _key_by_tax_id(registry: DataFrame) -> DataFrame:
    return prefix_with_role(filter_linked(registry, "cnpj"), REGISTRY).withColumn(
        "tax_id", F.col("registry_cnpj")
    )


def _add_fallback(
    storefronts: DataFrame,
    places: DataFrame,
    keys: AddressKeys,
    fallback_fields: Mapping[str, str],
) -> DataFrame:
    address_links = link_by_address(storefronts.filter("registry_found"), places, keys)
    return merge_listings(
        union_all([address_links, storefronts.filter("registry_found IS NULL")]),
        fallback_fields,
    )


def nullify_superseded_fields(linked: DataFrame, keys: AddressKeys) -> DataFrame:
    """Nullify matched address fields where the storefront has its own value, unless a later join needs them."""
    non_key_columns = set(linked.columns) - {
        f"registry_{name}" for name in keys.columns
    }
    address_priorities = (PRIORITIES[DELIVERY][field] for field in ADDRESS_FIELDS)
    column_pairs = (
        (fallback.replace("places_", "near_"), preferred)
        for preferred, *fallbacks in address_priorities
        for fallback in fallbacks
    )
    return linked.withColumns(
        {
            name: F.when(F.isnull(preferred), F.col(name))
            for name, preferred in column_pairs
            if name in non_key_columns
        }
    )


def merge_listings(
    linked: DataFrame, fallback_fields: Mapping[str, str] = FALLBACK_FIELDS
) -> DataFrame:
    priorities = {
        f"places_{name}": [f"near_{name}", f"fallback_{fallback}"]
        for name, fallback in fallback_fields.items()
    }
    return apply_survivorship(_with_surrogate_keys(linked), priorities)


def claimed_by_coordinates(places: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the cid of each listing row that matches a storefront's coordinates."""
    return bloom_semi_join(places, delivery, "lat_lon").select("cid")


def claimed_by_address(
    places: DataFrame, delivery: DataFrame, keys: AddressKeys = STREET_KEYS
) -> DataFrame:
    """Return the cid of each listing row that matches a storefront's own address."""
    listings = keys.add_to(prefix_with_role(places, PLACES), "places")
    storefronts = keys.add_to(prefix_with_role(delivery, DELIVERY), "delivery")
    return bloom_semi_join(
        listings, storefronts, keys.between("places", "delivery")
    ).selectExpr("places_cid AS cid")


def claimed_cids(
    places: DataFrame, delivery: DataFrame, keys: AddressKeys = STREET_KEYS
) -> DataFrame:
    return distinct_keys(
        "cid",
        claimed_by_coordinates(places, delivery),
        claimed_by_address(places, delivery, keys),
    )


def get_unclaimed_places(
    places: DataFrame, delivery: DataFrame, keys: AddressKeys = STREET_KEYS
) -> DataFrame:
    """Return all rows of listings not claimed by any storefront, excluding rows with a null cid."""
    return _exclude_claimed_rows(places, claimed_cids(places, delivery, keys)).drop(
        "is_repeated"
    )


def _exclude_claimed_rows(places: DataFrame, claimed: DataFrame) -> DataFrame:
    """Drop claimed listings and flag duplicate cids as `is_repeated` in a single join."""
    listings = filter_linked(places, "cid")
    grouped_by_cid = union_all(
        [listings.select("cid"), claimed.withColumn("claim", F.lit(True))]
    ).groupBy("cid")
    cid_flags = materialize(
        grouped_by_cid.agg(
            F.expr("count(*) > 1 AS is_repeated"), F.max("claim").alias("is_claimed")
        )
    )
    repeated_cids = cid_flags.filter("is_repeated")
    unclaimed_cids = cid_flags.filter("is_claimed IS NULL")

    def filter_unclaimed(df: DataFrame) -> DataFrame:
        return (
            lookup(bloom_prefilter(df, unclaimed_cids, "cid"), repeated_cids, "cid")
            .filter("is_claimed IS NULL")
            .drop("is_claimed")
        )

    return join_with_bloom_bypass(listings, repeated_cids, "cid", filter_unclaimed)


def link_by_address_district(
    places: DataFrame,
    registry: DataFrame,
    keys: AddressKeys = STREET_KEYS,
    lowest_only: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left join listings to registrations on address and district.

    With `lowest_only`, registrations are first deduplicated to the lowest tax id per address, so a
    virtual office with millions of registrations joins as a single row, with only the columns that
    place entities need. Listing columns in `keep` are passed through with the `places_` prefix.
    """
    keys = keys.with_district()
    listings = keys.add_to(prefix_with_role(places, PLACES, keep=keep), "places")
    on = keys.between("places", "registry")
    keyed_registry = keys.add_to(prefix_with_role(registry, REGISTRY), "registry")
    registrations = prefilter_right_side(listings, keyed_registry, on)
    if not lowest_only:
        return link(listings, registrations, on)
    lowest_per_address = first_per_key(
        registrations, keys.names("registry"), tax_id_sort_order(_REGISTRY_PRIORITIES)
    )
    if registrations is keyed_registry:
        # No Bloom filter was applied. This join drops addresses with no listing and doesn't reshuffle the registrations.
        listing_addresses = (
            listings.select(*keys.names("places"))
            .distinct()
            .toDF(*keys.names("registry"))
        )
        lowest_per_address = lowest_per_address.join(
            listing_addresses, listing_addresses.columns
        )
    required_columns = {
        "registry_found",
        *keys.names("registry"),
        *(name for name, *_ in PRIORITIES[PLACES].values()),
    }
    registry_lookup = lowest_per_address.select(
        *(name for name in lowest_per_address.columns if name in required_columns)
    )
    return bloom_lookup(listings, materialize(registry_lookup), on)


def tax_id_sort_order(priorities: Priorities) -> list[Column]:
    """Return a deterministic ascending sort order: tax id, then the output attributes in alphabetical order."""
    tiebreakers = (
        priorities[name][0] for name in sorted(priorities) if name in ATTRIBUTES
    )
    return nulls_last(*dict.fromkeys(["registry_cnpj", *tiebreakers, "registry_found"]))


def link_unclaimed_places(
    feeds: FeedFrames, keys: AddressKeys = STREET_KEYS
) -> DataFrame:
    """Return one row per unclaimed listing, with the lowest tax id at any of its addresses."""
    unclaimed = materialize_unclaimed(
        feeds.places, claimed_cids(feeds.places, feeds.delivery, keys)
    )
    return link_lowest_tax_id(unclaimed, feeds.registry, keys)


def materialize_unclaimed(places: DataFrame, claimed: DataFrame) -> DataFrame:
    """Materialize listing rows whose cid is not in `claimed`, flagging duplicate cids as `is_repeated`."""
    return materialize(
        nullify_columns(
            _exclude_claimed_rows(places.select(*_SOURCE_COLUMNS[PLACES]), claimed),
            ["lat_lon"],
        )
    )


def link_lowest_tax_id(
    unclaimed: DataFrame, registry: DataFrame, keys: AddressKeys
) -> DataFrame:
    """Return one row per listing from `materialize_unclaimed`, with the lowest tax id at any of its addresses."""
    candidates = link_by_address_district(
        unclaimed, registry, keys, lowest_only=True, keep=["is_repeated"]
    )
    deduplicated = first_per_key(
        candidates.filter("places_is_repeated"),
        ["places_cid"],
        tax_id_sort_order(PRIORITIES[PLACES]),
    )
    return (
        candidates.filter("places_is_repeated IS NULL")
        .unionByName(deduplicated)
        .drop("places_is_repeated")
    )


def get_unclaimed_registrations(
    registry: DataFrame, delivery: DataFrame, place_entities: DataFrame
) -> DataFrame:
    """Return registry rows whose tax id appears in neither `delivery` nor `place_entities`."""
    return bloom_anti_join(
        filter_linked(registry, "cnpj"),
        materialize(_claimed_tax_ids(delivery, place_entities)),
        "cnpj",
    )


def _claimed_tax_ids(delivery: DataFrame, place_entities: DataFrame) -> DataFrame:
    return filter_linked(
        delivery.select("cnpj").union(place_entities.select("rfb_document_number")),
        "cnpj",
    )


def prepare_unclaimed_registrations(
    feeds: FeedFrames, place_entities: DataFrame
) -> DataFrame:
    return prefix_with_role(
        get_unclaimed_registrations(feeds.registry, feeds.delivery, place_entities),
        REGISTRY,
    )


def to_entities(linked: DataFrame, origin: Feed) -> DataFrame:
    """Project linked rows to the entity schema using the origin feed's survivorship rules."""
    null_defaults = {
        name: "double(NULL)" if name in _NUMERIC_ATTRIBUTES else "string(NULL)"
        for name in ENTITY_COLUMNS
    }
    coalesce_exprs = {
        name: coalesce_sql(candidates)
        for name, candidates in PRIORITIES[origin].items()
    }
    column_exprs = {**null_defaults, **coalesce_exprs, "has_rfb": "has_rfb"}
    flagged = flag_matched(_with_surrogate_keys(linked), "registry_cnpj", "has_rfb")
    return flagged.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def build_delivery_entities(
    feeds: FeedFrames, keys: AddressKeys = STREET_KEYS
) -> DataFrame:
    return to_entities(link_storefronts(feeds, keys), DELIVERY)


def build_place_entities(
    feeds: FeedFrames, keys: AddressKeys = STREET_KEYS
) -> DataFrame:
    return to_entities(link_unclaimed_places(feeds, keys), PLACES)


def _materialize_place_entities(
    feeds: FeedFrames, claimed: DataFrame, keys: AddressKeys
) -> DataFrame:
    """Like `build_place_entities`, but materialized for reuse before hashing keys. `claimed` may have duplicate cids."""
    required_columns = {
        "places_found",
        "registry_found",
        *(name for names in PRIORITIES[PLACES].values() for name in names),
    }

    def build_links() -> DataFrame:
        linked = link_lowest_tax_id(
            materialize_unclaimed(feeds.places, claimed), feeds.registry, keys
        )
        return linked.select(
            *(name for name in linked.columns if name in required_columns)
        )

    return to_entities(materialize_with_cleanup(build_links), PLACES)


def build_registry_entities(feeds: FeedFrames, place_entities: DataFrame) -> DataFrame:
    return to_entities(prepare_unclaimed_registrations(feeds, place_entities), REGISTRY)


def union_entities(
    entities_by_feed: Mapping[Feed, DataFrame], columns: Sequence[str] = ENTITY_COLUMNS
) -> DataFrame:
    """Union the entities from each feed, tagging every row with its origin feed."""
    unioned = union_tagged(
        {feed.origin: df for feed, df in entities_by_feed.items()}, ORIGIN
    )
    return unioned.selectExpr(
        *(f"nvl({name}, 1) AS {name}" if name == WEIGHT else name for name in columns),
        ORIGIN,
    )


def build_weighted_storefronts(feeds: FeedFrames) -> DataFrame:
    """Use match counts to compute how many entities each storefront row produces, with and without a listing.

    The surrogate keys are placeholders: they indicate that a source record exists but don't identify it.
    """
    address_columns = STREET_KEYS.columns
    counts_by_coordinates = feeds.places.groupBy("lat_lon").agg(
        F.count("*").alias("near")
    )
    counts_by_address = feeds.places.groupBy(*address_columns).agg(
        F.count("*").alias("fallback")
    )
    grouped_registrations = lookup(
        bloom_prefilter(feeds.registry, feeds.delivery, "cnpj"),
        counts_by_address,
        address_columns,
    ).groupBy("cnpj")
    counts_by_tax_id = grouped_registrations.agg(
        F.sum("fallback").alias("listed"),
        F.count_if(F.isnull("fallback")).alias("unlisted"),
    )
    stack_args = "'some', nvl(near, 1) * listed, nvl2(near, 'some', NULL), nvl(near, 1) * nvl(unlisted, 1)"
    return (
        feeds.delivery.transform(lookup, counts_by_tax_id, "cnpj")
        .transform(lookup, counts_by_coordinates, "lat_lon")
        .selectExpr(
            "'some' AS sk_ifood",
            "slug AS ifood_slug",
            "cnpj AS rfb_document_number",
            "latitude",
            "longitude",
            "nvl2(unlisted, 'some', NULL) AS sk_rfb",
            f"stack(2, {stack_args}) AS (sk_google, {WEIGHT})",
        )
        .filter(F.col(WEIGHT) > 0)
    )


def build_weighted_entities(feeds: FeedFrames) -> DataFrame:
    """Build entities for counting, representing a storefront's match combinations as weights instead of rows."""
    unweighted_columns = [name for name in WEIGHTED_ENTITY_COLUMNS if name != WEIGHT]
    place_entities = materialize_with_cleanup(
        lambda: build_place_entities(feeds.map(nullify_descriptive_columns)).select(
            *unweighted_columns
        )
    )
    entities_by_feed = {
        DELIVERY: build_weighted_storefronts(feeds),
        PLACES: place_entities,
        REGISTRY: build_registry_entities(feeds, place_entities),
    }
    return union_entities(entities_by_feed, WEIGHTED_ENTITY_COLUMNS)


def consolidate(
    feeds: FeedFrames, keys: AddressKeys = STREET_KEYS, up_to: Feed = REGISTRY
) -> DataFrame:
    """Run the match cascade on cleaned feeds. Stopping at `up_to` still returns every row that has that feed's key."""
    spark = feeds.places.sparkSession
    if up_to is DELIVERY:
        return union_entities({DELIVERY: build_delivery_entities(feeds, keys)})
    if up_to is PLACES:
        delivery_df, places_df = run_concurrently(
            spark,
            lambda: build_delivery_entities(feeds, keys),
            lambda: build_place_entities(feeds, keys),
        )
        return union_entities({DELIVERY: delivery_df, PLACES: places_df})

    coordinate_links, address_matched_cids = run_concurrently(
        spark,
        lambda: _build_coordinate_links(feeds, keys, FALLBACK_FIELDS),
        lambda: claimed_by_address(feeds.places, feeds.delivery, keys),
    )
    # Step 1 has already found the listings that are claimed by coordinates.
    claimed = filter_linked(
        union_all(
            [address_matched_cids, coordinate_links.selectExpr("near_cid AS cid")]
        ),
        "cid",
    )
    # Materialize step 2 because it is both part of the result and an input to step 3.
    place_entities = _materialize_place_entities(feeds, claimed, keys)
    # Steps 1 and 3 share one registry shuffle: rows unmatched in a full join to all claimed tax ids go to step 3.
    place_tax_ids = distinct_keys(
        "delivery_cnpj",
        place_entities.selectExpr("rfb_document_number AS delivery_cnpj"),
    )
    is_registry_only = "registry_found AND delivery_cnpj IS NULL"
    # Nullify the storefront name early where the listing name takes precedence.
    pruned_links = coordinate_links.withColumn(
        "delivery_name", F.when(F.isnull("near_name"), F.col("delivery_name"))
    )

    def join_registrations(registrations: DataFrame) -> DataFrame:
        linked = link(
            union_all([pruned_links, place_tax_ids]),
            registrations,
            {"delivery_cnpj": "tax_id"},
            "full",
        )
        return supersede(
            coordinate_links,
            nullify_superseded_fields(
                linked.filter(f"delivery_found OR ({is_registry_only})"), keys
            ),
        )

    claimed_tax_ids = _claimed_tax_ids(feeds.delivery, place_entities)
    registry_links = join_with_bloom_bypass(
        _key_by_tax_id(feeds.registry),
        claimed_tax_ids,
        {"tax_id": "cnpj"},
        join_registrations,
    )
    storefronts = _add_fallback(
        registry_links.filter("delivery_found"), feeds.places, keys, FALLBACK_FIELDS
    )
    registry_entities = to_entities(registry_links.filter(is_registry_only), REGISTRY)
    return union_entities(
        {
            DELIVERY: to_entities(storefronts, DELIVERY),
            PLACES: place_entities,
            REGISTRY: registry_entities,
        }
    )

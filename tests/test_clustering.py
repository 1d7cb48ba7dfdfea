from __future__ import annotations

import random

import pytest
from firmweave.clustering.hotspots import find_hotspots
from firmweave.feeds import FEEDS
from firmweave.matching import fuzzy
from firmweave.matching import jobs as matching
from firmweave.matching.sql import DUPLICATE_LISTINGS, ONE_TO_ONE_CANDIDATES
from firmweave.plans.silver import read_clean_feeds
from firmweave.plans.sql import CLEAN
from firmweave.sources.literals import literal_frame
from tests import brute_force
from tests.support import assert_same_rows

RULES = [
    ("delivery", "registry", ["cnpj"]),
    ("delivery", "places", ["lat_lon"]),
    ("places", "registry", ["street_name", "street_number", "district"]),
]


class Graph:
    """Reference match graph with cleaned records as nodes and rule matches as edges."""

    def __init__(self, get_feed_rows):
        self.rows = [
            {**row, "feed": feed.name, "record": f"{feed.name}:{row[feed.key]}"}
            for feed in FEEDS
            for row in get_feed_rows(feed)
            if row[feed.key] is not None
        ]
        rows_by_feed = {
            feed.name: [row for row in self.rows if row["feed"] == feed.name]
            for feed in FEEDS
        }
        self.links = [
            (a["record"], b["record"])
            for left_feed, right_feed, join_keys in RULES
            for a in rows_by_feed[left_feed]
            for b in rows_by_feed[right_feed]
            if all(a[name] is not None and a[name] == b[name] for name in join_keys)
        ]
        self.clusters = brute_force.components(
            {row["record"] for row in self.rows}, self.links
        )


@pytest.fixture(scope="module")
def graph(tables):
    return Graph(lambda feed: tables.dicts(CLEAN[feed.name]))


def test_one_to_one_links_match_greedy_reference(spark, tables):
    expected = brute_force.greedy_match(tables.tuples(ONE_TO_ONE_CANDIDATES))
    assert_same_rows(matching.one_to_one_links(spark, tables.path).collect(), expected)


def test_stepwise_threshold_relaxation_matches_greedy_reference(spark, tables):
    feeds = read_clean_feeds(spark, tables.path)
    stepwise_df = fuzzy.match_one_to_one(feeds.places, feeds.delivery, crowded_signs=0)
    assert_same_rows(
        stepwise_df.collect(),
        brute_force.greedy_match(tables.tuples(ONE_TO_ONE_CANDIDATES)),
    )


def test_hotspots_match_dbscan_near_distance_threshold(spark):
    rng = random.Random(2)
    points = {}
    for pair_index in range(40):
        latitude = pair_index * 2 - 40
        longitude = rng.choice([-50, 179.9995])
        for centre_offset in (0, rng.uniform(0.0012, 0.0016)):
            for _ in range(14):
                lat_offset, lon_offset = (
                    centre_offset + rng.uniform(-0.0003, 0.0003) for _ in range(2)
                )
                points[f"{rng.random():.9f}"] = (
                    latitude + lat_offset,
                    (longitude + lon_offset + 180) % 360 - 180,
                )
    rows = [(cid, *point) for cid, point in points.items()]
    places_df = literal_frame(
        spark, rows, "cid string, latitude double, longitude double"
    )
    expected = brute_force.dbscan(points)
    assert 45 < len({hotspot for *_, hotspot in expected}) < 75
    assert_same_rows(find_hotspots(places_df).collect(), expected)

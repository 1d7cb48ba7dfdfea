"""Test the generic operators against plain Python on skewed data, where one key holds at least a third of the rows."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from firmweave.operators import circles, coverage, joins, neighbours, ranking
from firmweave.operators.assignment import greedy_matching
from firmweave.operators.graph import connected_components, find_nearest_sources
from firmweave.plans.jobs import delivery_entities
from firmweave.sources.literals import literal_frame
from firmweave.sources.scratch import materialize, supersede
from tests import brute_force
from tests.odd_tables import make_colocated_businesses, write_tables
from tests.support import assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def passes(monkeypatch):
    """Record one file path from each iteration result that is superseded by the next."""
    files = []

    def supersede_spy(old_df, new_df):
        files.append(old_df.inputFiles()[0])
        return supersede(old_df, new_df)

    for module in ("graph", "assignment"):
        monkeypatch.setattr(f"firmweave.operators.{module}.supersede", supersede_spy)
    return files


@pytest.mark.parametrize("how", ["left", "inner"])
def test_link_preserves_all_matches_with_salted_keys_and_duplicate_rows(
    spark, rng, how
):
    keys = ["hot"] * 5 + ["copied", "a", "b", "", None]
    left = [(rng.choice([*keys, "alone"]), rng.randrange(3)) for _ in range(40)]
    right = [(rng.choice(keys), rng.choice([None, *range(30)])) for _ in range(60)] + [
        ("copied", 1)
    ] * 23
    expected = [
        (key, x, y)
        for key, x in left
        for y in [y for other, y in right if key is not None and other == key]
        or ([None] if how == "left" else [])
    ]
    dfs = literal_frame(spark, left, "k string, x int"), literal_frame(
        spark, right, "other string, y int"
    )
    assert_same_rows(
        joins.link(*dfs, {"k": "other"}, how, rows_per_slice=7).collect(), expected
    )


def get_partition_sizes(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("payload", ["id", "0L"])
@pytest.mark.parametrize("hot_on_the_left", [False, True])
def test_link_distributes_one_sided_skew_across_partitions(
    spark, configure, payload, hot_on_the_left
):
    configure(NO_COALESCE_CONF | NO_BROADCAST_CONF)
    small = spark.range(3).selectExpr("'hot' AS k")
    large = spark.range(120_000).selectExpr("'hot' AS k", f"{payload} AS y")
    sizes = get_partition_sizes(
        joins.link(large, small, "k")
        if hot_on_the_left
        else joins.link(small, large, "k")
    )
    assert sum(sizes) == 360_000 and max(sizes) < 360_000 / 3


def test_link_distributes_many_hot_keys_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF | NO_BROADCAST_CONF)
    left, right = (
        spark.range(1_500 * 12).selectExpr("id % 1500 AS k", f"id AS {name}")
        for name in "xy"
    )
    joined_df = joins.link(left, right, "k", rows_per_slice=8).withColumn(
        "task", F.spark_partition_id()
    )
    key_stats_df = joined_df.groupBy("k").agg(
        F.count_distinct("x", "y"), F.count("*"), F.count_distinct("task") > 3
    )
    assert_same_rows(
        key_stats_df.collect(), [(key, 144, 144, True) for key in range(1_500)]
    )


def test_colocated_business_fanout_is_evenly_partitioned(spark, configure, tmp_path):
    configure(
        NO_COALESCE_CONF | NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "8"}
    )
    sizes = get_partition_sizes(
        delivery_entities(
            spark, str(write_tables(tmp_path, make_colocated_businesses(300)))
        )
    )
    assert sum(sizes) == 300**3 and max(sizes) <= 2 * 300**3 / 8


def test_lookup_allows_aqe_skew_join_optimization(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 100 = 0, id, 1) AS k", "id AS x"
    )
    joined_df = (
        joins.lookup(df, df.groupBy("k").count(), "k")
        .groupBy("k")
        .agg(F.max("x"), F.max("count"))
    )
    assert len(joined_df.collect()) == 1_001
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_null_keys_match_only_in_null_safe_joins(spark):
    left = literal_frame(spark, [(1,), (2,), (None,)], "k int")
    right = literal_frame(spark, [(1,), (1,), (None,)], "k bigint")
    assert_same_rows(joins.semi_join(left, right, "k").collect(), [(1,)])
    assert_same_rows(
        joins.semi_join(left, right, "k", null_safe=True).collect(), [(1,), (None,)]
    )
    assert_same_rows(joins.anti_join(left, right, "k").collect(), [(2,), (None,)])
    assert_same_rows(
        joins.flag_matching(left, right, "k", "found").collect(),
        [(1, True), (2, False), (None, False)],
    )


def test_running_aggregates_span_range_partitions(spark, configure, rng):
    configure(NO_COALESCE_CONF)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            n,
            rng.choice([None, rng.randrange(n + 1)]),
        )
        for n in range(600)
    ]
    expected, seen = [], defaultdict(list)
    for key, position, value in rows:
        expected.append(
            (key, position, value, sum(seen[key]), max(seen[key], default=None))
        )
        seen[key] += [] if value is None else [value]
    aggregates = {
        "total": ranking.RunningAggregate.sum("v"),
        "peak": ranking.RunningAggregate.max("v"),
    }
    df = literal_frame(spark, rng.sample(rows, len(rows)), "k string, n int, v int")
    assert_same_rows(
        ranking.add_running_aggregates(df, ["k"], ["n"], aggregates).collect(), expected
    )


def test_exact_median(spark, configure, rng):
    configure(NO_COALESCE_CONF)
    sizes = {"hot": 500, None: 301, "one": 1, "two": 2}
    groups = {
        key: [float(rng.randrange(200)) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = ranking.exact_median(
        literal_frame(spark, rows, "k string, v double"), ["k"], "v"
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(medians_df.collect(), expected)


def test_first_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    ranking.first_per_key(
        spark.range(100).selectExpr("id % 3 AS k", "id"), ["k"], ["id"]
    ).explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_coverage_supports_any_number_of_sources(spark):
    sources = {name: name for name in "abcd"}
    flags = [
        f"nullif(getbit(id, {bit}), 0) AS {name}" for bit, name in enumerate(sources)
    ]
    subsets_df = spark.range(16).selectExpr(*flags)
    groups = (
        coverage.count_by_source(sources),
        coverage.count_pairwise_overlaps(sources),
        coverage.count_exclusive(sources),
    )
    counts_df = subsets_df.agg(
        *(count for group in groups for count in group.values()),
        coverage.count_in_all_sources(sources),
    )
    assert list(counts_df.first()) == [8] * 4 + [4] * 6 + [1] * 4 + [1]


def random_points(rng, prefix, count):
    """Generate points near a city, both poles and the antimeridian; a third are co-located and some ids repeat."""

    def sample_point():
        latitude, longitude = rng.choice(
            [
                (-20, -50),
                (-20, -50),
                (60, 180),
                (0, 0),
                (89.9995, None),
                (-89.9995, None),
            ]
        )
        longitude = (
            rng.uniform(-180, 180)
            if longitude is None
            else longitude + rng.uniform(-0.001, 0.001)
        )
        return latitude + rng.uniform(-0.0005, 0.0005), (longitude + 180) % 360 - 180

    return [
        (
            f"{prefix}{rng.randrange(2 * count)}",
            *((-20.0, -50.0) if n % 3 == 0 else sample_point()),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("small_tiles", [False, True])
@pytest.mark.parametrize("among_themselves", [False, True])
def test_neighbours_within_radius_match_brute_force(
    spark, rng, monkeypatch, among_themselves, small_tiles
):
    if small_tiles:
        monkeypatch.setattr(circles, "CENTRES_PER_TILE", 9)
        monkeypatch.setattr(circles, "TARGETS_PER_TILE", 5)
    left = [*random_points(rng, "l", 300), ("lonely", 40.0, 40.0)]
    right = left if among_themselves else random_points(rng, "r", 300)
    within_radius = defaultdict(list)
    for a, *origin_coords in left:
        for b, *target_coords in right:
            if (
                a != b
                and (
                    distance := brute_force.haversine_metres(
                        origin_coords, target_coords
                    )
                )
                <= 50
            ):
                within_radius[a].append((distance, b))
    expected = [
        (a, len({b for _, b in matches}), *reversed(min(matches)))
        for a, matches in within_radius.items()
    ]

    invalid_rows = [("off", 91.0, 0.0), ("blank", None, 0.0), (None, -20.0, -50.0)]
    schema = "id string, latitude double, longitude double"
    origins_df, targets_df = (
        literal_frame(spark, rows + invalid_rows, schema) for rows in (left, right)
    )
    if among_themselves:
        assert_same_rows(
            neighbours.count_mutual_neighbours(origins_df, 50).collect(),
            [(a, n, d) for a, n, _, d in expected],
        )
    else:
        assert_same_rows(
            neighbours.find_nearest_neighbours(origins_df, targets_df, 50).collect(),
            expected,
        )


def make_blocked_names(spark, rng):
    words = [
        "BAR",
        "CAFE",
        "SOL",
        "LUA NOVA",
        "PADARIA",
        "DO",
        "ZE",
        "NORTE",
        "MERCADO",
        "24H",
    ]
    blocks = ["hot"] * 6 + ["a", "b", None]

    def sample_row():
        return rng.choice(blocks), " ".join(rng.sample(words, rng.randint(1, 5)))

    sides = [
        sorted({sample_row() for _ in range(400)} | {("hot", None)}, key=str)
        for _ in range(2)
    ]
    pairs = [
        (x, a, b, brute_force.jaccard_similarity(a, b))
        for x, a in sides[0]
        for y, b in sides[1]
        if x and x == y
    ]
    return [
        materialize(literal_frame(spark, side, "block string, name string"))
        for side in sides
    ], pairs


@pytest.mark.parametrize("rows_per_task", [0, 200, 100_000])
def test_connected_components_of_long_chains_stars_and_isolated_nodes(
    spark, rng, rows_per_task
):
    chain = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1_500)]
    star = [(f"leaf{n}", "star") for n in range(1_000)]
    sparse = [(f"n{rng.randrange(600)}", f"n{rng.randrange(600)}") for _ in range(330)]
    edges = [*chain, *star, *sparse, *sparse[:20], ("loop", "loop")]
    nodes = {node for edge in edges for node in edge} | {"alone"}
    dfs = literal_frame(spark, zip(nodes), "node string"), literal_frame(
        spark, edges, "x string, y string"
    )
    groups = defaultdict(set)
    for node, component in connected_components(
        *dfs, "node", rows_per_task=rows_per_task
    ).collect():
        groups[component].add(node)
    assert set(map(frozenset, groups.values())) == set(
        brute_force.components(nodes, edges).values()
    )
    assert all(component in members for component, members in groups.items())


@pytest.mark.parametrize(
    ("chain_length", "rows_per_task"), [(400, 100_000), (22, 5), (2_000, 1_500)]
)
def test_nearest_sources_along_long_chains(
    spark, rng, passes, chain_length, rows_per_task
):
    links = [([f"c{n}"], [f"c{n + 1}"]) for n in range(chain_length)] + [
        (["far"], ["off"])
    ]
    links += [
        tuple([f"n{rng.randrange(60)}" for _ in range(rng.randint(1, 3))] for _ in "lr")
        for _ in range(25)
    ]
    links.append((["c9"], [f"fan{n}" for n in range(9)]))
    sources = {"c0": "z", f"c{chain_length}": "y", "n1": "b", "n2": "a"}
    endpoints = [
        (node, str(link_id), side == 0, sources.get(node))
        for link_id, sides in enumerate(links)
        for side, nodes in enumerate(sides)
        for node in nodes
    ]
    adjacency = brute_force.build_adjacency(
        (a, b) for lefts, rights in links for a in lefts for b in rights
    )
    nearest = {}
    for source, name in sources.items():
        for hops, level in enumerate(brute_force.bfs_levels(source, adjacency)):
            nearest |= {
                node: min(nearest.get(node, (hops, name)), (hops, name))
                for node in level
            }
    df = literal_frame(
        spark, endpoints, "node string, link string, is_left boolean, source string"
    )
    expected = [(node, name, hops) for node, (hops, name) in nearest.items() if hops]
    assert_same_rows(find_nearest_sources(df, rows_per_task).collect(), expected)
    assert len(passes) < 60


def test_greedy_matching_converges_in_few_iterations_on_descending_score_chain(
    spark, passes
):
    members = [
        (side, f"{n:03}", f"{n:03}") for side in ("left", "right") for n in range(400)
    ]
    candidates = [
        (f"{(step + 1) // 2:03}", f"{step // 2:03}", 1 - step / 1_000)
        for step in range(799)
    ]
    matched_df = greedy_matching(
        literal_frame(spark, members, "side string, id string, group string"),
        literal_frame(
            spark, candidates, "left_group string, right_group string, score double"
        ),
        rows_per_task=1_500,
    )
    assert_same_rows(matched_df.collect(), brute_force.greedy_match(candidates))
    assert len(passes) < 60 and not any(
        Path(urlparse(file).path).exists() for file in passes
    )


@pytest.mark.parametrize("rows_per_task", [10, 100_000])
def test_greedy_matching_equals_sequential_algorithm(spark, rng, rows_per_task):
    sizes = {
        "hot": 400,
        "tied": 150,
        **{f"g{n}": rng.choice([1, 1, 1, 2]) for n in range(25)},
    }
    ids = {
        side: {
            group: [f"{rng.random():.9f}" for _ in range(size)]
            for group, size in sizes.items()
        }
        for side in ("left", "right")
    }
    scores = {
        (rng.choice(list(sizes)), rng.choice(list(sizes))): rng.choice(
            [0.3, 0.4, 0.6, 1.0]
        )
        for _ in range(60)
    }
    scores |= {("hot", "hot"): 0.9, ("tied", "hot"): 0.9, ("hot", "tied"): 0.5}
    candidates = [
        (a, b, score)
        for (x, y), score in scores.items()
        for a in ids["left"][x]
        for b in ids["right"][y]
    ]
    members = [
        (side, member, group)
        for side in ids
        for group in sizes
        for member in ids[side][group]
    ]
    scored_pairs = [(*groups, score) for groups, score in scores.items()]
    matched_df = greedy_matching(
        literal_frame(spark, members, "side string, id string, group string"),
        literal_frame(
            spark, scored_pairs, "left_group string, right_group string, score double"
        ),
        rows_per_task,
    )
    assert_same_rows(matched_df.collect(), brute_force.greedy_match(candidates))

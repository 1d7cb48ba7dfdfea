from __future__ import annotations

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from firmweave.llm import jobs
from firmweave.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from firmweave.sources.literals import literal_frame
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_test_rows,
    colliding_columns_preserved,
)
from tests.support import assert_same_rows, dicts, get_test_data_dir


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_groups(fingerprints: set[int], radius: int = 3) -> dict[int, frozenset]:
    return connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= radius
        ],
    )


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({fp for _, fp in fingerprints})
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in groups[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def make_near_duplicates() -> list[tuple]:
    return [
        *make_edge_case_documents(),
        *(
            (200 + n, f"{random_text(50 + n % 4, 900)} {random_text(n, n % 9)}")
            for n in range(60)
        ),
    ]


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(),
        SimHashConfig(tile_rows=7, shard_rows=20),
        SimHashConfig(radius=0, shard_rows=9),
    ],
)
def test_edges_yield_same_components_as_all_pairs_comparison(spark, simhash):
    rng = Random(0)
    fingerprints = {0, 7, 2**64 - 1, 2**63 - 1, 2**63}
    for _ in range(100):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fp ^= sum(
                1 << bit
                for bit in rng.sample(range(rng.choice([24, 64])), rng.randint(1, 4))
            )
            fingerprints.add(fp)
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges = find_near_duplicate_edges(
        literal_frame(spark, zip(signed_fingerprints), "fingerprint bigint"), simhash
    ).collect()
    assert connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == reference_groups(fingerprints, simhash.radius)


@pytest.mark.parametrize("rows", [make_near_duplicates(), []])
def test_groups_match_brute_force(spark, rows):
    actual = group_near_duplicates(make_documents_df(spark, rows)).collect()
    assert_same_rows(
        ((doc_id, fp % 2**64, min_doc_id) for doc_id, fp, min_doc_id in actual),
        reference_components(rows),
    )


@pytest.mark.parametrize("rows", [make_near_duplicates(), []])
def test_keeps_one_row_per_near_duplicate_group(spark, rows):
    docs_df = make_documents_df(spark, rows)
    components = reference_components(rows)
    groups = reference_groups({fp for _, fp, _ in components})
    deduplicated_df = drop_near_duplicates(docs_df)
    retained_rows = dicts(deduplicated_df)
    expected = {(groups[fp], min_doc_id) for _, fp, min_doc_id in components}
    assert_same_rows(
        (
            (groups[reference_fingerprint(row["text"])], row["doc_id"])
            for row in retained_rows
        ),
        expected,
    )
    assert (
        colliding_columns_preserved(retained_rows)
        and deduplicated_df.columns == docs_df.columns
    )


def test_job_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_test_rows("sf0.01", "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", min_doc_id)
        for doc_id, fp, min_doc_id in reference_components(rows)
    ]
    assert_same_rows(
        map(
            tuple,
            jobs.near_duplicate_groups(spark, get_test_data_dir("sf0.01")).collect(),
        ),
        expected,
    )

from __future__ import annotations

import numpy as np
import pytest

from firmweave.llm import bm25, jobs
from firmweave.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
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

SCHEMA = "item_id bigint, question string, answer string"
# Synthetic benchmark items.
ITEMS = [
    *((n, random_text(500 + n, 30), random_text(600 + n, 10)) for n in range(20)),
    (20, random_text(520, 300), None),
    (20, random_text(520, 300), None),
    (21, None, "?!"),
    (None, random_text(522, 20), "42"),
]


@pytest.mark.parametrize("skip_bits", [6, 20])
@pytest.mark.parametrize(
    ("entries", "threshold"), [(1, 0.1), (64, 0.3), (300, 0.15), (300, 1.0)]
)
def test_block_max_wand_matches_exhaustive_scoring(
    monkeypatch, entries, threshold, skip_bits
):
    monkeypatch.setattr(bm25, "_SKIP_BITS", skip_bits)
    rng = np.random.default_rng(entries)
    lengths = rng.integers(1, 25, entries)
    _, terms = np.unique(rng.zipf(1.3, lengths.sum()) % 400, return_inverse=True)
    term_freqs = np.zeros((entries, terms.max() + 1))
    np.add.at(term_freqs, (np.repeat(np.arange(entries), lengths), terms), 1)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    length_norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())[:, None]
    weights = (
        np.log(1 + (entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        * 2.2
        * term_freqs
        / (term_freqs + length_norm)
    )

    query_ids = rng.integers(0, 2_500, 60_000)
    query_terms = rng.choice(terms, 60_000)
    has_term = np.zeros((2_500, terms.max() + 1))
    has_term[query_ids, query_terms] = 1
    scores = has_term @ weights.T / weights.sum(axis=1)
    hits = bm25.Bm25Index(terms, lengths).search(query_ids, query_terms, threshold)
    assert (
        sorted([query, entry] for query, entry, _ in hits)
        == np.argwhere(scores >= threshold - 1e-9).tolist()
    )
    assert hits and np.allclose(
        [score for *_, score in hits],
        [scores[query, entry] for query, entry, _ in hits],
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=4_000)]
)
def test_finds_injected_items_at_any_position(spark, search):
    item_texts = [f"{question} {answer or ''}" for _, question, answer in ITEMS]
    cases = [
        (
            f"{random_text(n, n)} {item_texts[n % 20]} {random_text(-n, n % 3 * 50)}",
            [n % 20],
        )
        for n in range(140)
    ]
    cases += [
        (f"{random_text(9, 30_000)} {item_texts[3]}", [3]),
        (
            item_texts[4].upper().replace(" ", ",\n")
            + f" {item_texts[2]} {item_texts[2]}",
            [2, 4],
        ),
        (f"{random_text(7, 37)} {item_texts[20]}", [20]),
        (item_texts[-1], [None]),
        (" ".join(reversed(item_texts[5].split())), []),
        (" ".join(item_texts[6].split()[:12]), []),
    ]
    docs_df = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    actual = dicts(find_leaks(docs_df, literal_frame(spark, ITEMS, SCHEMA), search))
    assert {
        row["doc_id"]: [leak["item_id"] for leak in row["leaks"]] for row in actual
    } == {n: item_ids for n, (_, item_ids) in enumerate(cases)}


def test_measures_question_and_answer_overlap_separately(spark):
    docs_df = make_documents_df(
        spark,
        [
            (0, ITEMS[0][1]),
            (1, f"{ITEMS[1][2]} answers {ITEMS[1][1]}"),
            (2, ITEMS[20][1]),
        ],
    )
    leaks = dicts(
        find_leaks(docs_df, literal_frame(spark, ITEMS, SCHEMA)).selectExpr(
            "doc_id", "inline(leaks)"
        )
    )
    overlaps = [
        (row["doc_id"], row["question_overlap"], row["answer_overlap"], row["overlap"])
        for row in leaks
    ]
    assert_same_rows(
        overlaps, [(0, 1.0, 0.0, 27 / 34), (1, 1.0, 1.0, 1.0), (2, 1.0, None, 1.0)]
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (make_edge_case_documents(), ITEMS),
        (make_edge_case_documents(), []),
        ([], ITEMS),
    ],
)
def test_keeps_uncontaminated_edge_case_rows(spark, rows, items):
    retained_rows = dicts(
        drop_contaminated(
            make_documents_df(spark, rows), literal_frame(spark, items, SCHEMA)
        )
    )
    assert_same_rows(((row["doc_id"], row["text"]) for row in retained_rows), rows)
    assert colliding_columns_preserved(retained_rows)


def test_items_without_words_match_nothing(spark):
    wordless_items_df = literal_frame(spark, [(1, None, None), (2, "", "?")], SCHEMA)
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "?"), (2, None)]), wordless_items_df
        ).count()
        == 2
    )


def test_job_matches_exact_substring_search(spark):
    items = sorted(
        read_test_rows("sf0.01", "benchmark"), key=lambda item: item["item_id"]
    )
    expected = {
        row["doc_id"]: ",".join(
            str(item["item_id"]) for item in items if item["text"] in row["text"]
        )
        for row in read_test_rows("sf0.01", "documents")
    }
    actual = dicts(jobs.benchmark_leaks(spark, get_test_data_dir("sf0.01")))
    assert {row["doc_id"]: row["items"] for row in actual} == expected
    assert (
        sum(row["contaminated"] for row in actual)
        == sum(map(bool, expected.values()))
        > 0
    )

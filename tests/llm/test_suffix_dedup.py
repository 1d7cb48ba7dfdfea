from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from firmweave.llm import jobs
from firmweave.llm.suffix_dedup import remove_duplicate_substrings
from firmweave.llm.suffix_sort import multikey_quicksort
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_test_rows,
    colliding_columns_preserved,
)
from tests.support import assert_same_rows, dicts, get_test_data_dir


def reference_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's document ID, removed spans and retained bytes, using a set to detect repeated byte windows."""
    seen_windows, masks_by_doc = set(), {}
    for doc_id, data in sorted(
        {(doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None}
    ):
        duplicate_mask = masks_by_doc[doc_id, data] = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen_windows:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen_windows.add(data[start : start + min_length])
    results = []
    for doc_id, data in ((doc_id, (text or "").encode()) for doc_id, text in rows):
        duplicate_mask = masks_by_doc.get((doc_id, data), bytes(len(data)))
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


def assert_matches_reference(
    spark, rows: list[tuple], min_length: int, suffixes_per_bucket: int
) -> None:
    result_rows = dicts(
        remove_duplicate_substrings(
            make_documents_df(spark, rows), min_length, suffixes_per_bucket
        )
    )
    spans_per_row = (
        [tuple(span.values()) for span in row["removed_spans"]] for row in result_rows
    )
    actual = [
        (row["doc_id"], removed_spans, row["kept_bytes"])
        for row, removed_spans in zip(result_rows, spans_per_row)
    ]
    assert_same_rows(actual, reference_dedup(rows, min_length))
    assert colliding_columns_preserved(result_rows)


@pytest.mark.parametrize("rows", [1, 2, 5_000])
def test_multikey_quicksort_matches_builtin_sort(rows):
    keys = np.random.default_rng(rows).integers(3, size=(rows, 6)).astype(
        np.uint64
    ) << np.uint64(62)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abcdefgh"), (9, "a\x00é"), (17, "ab")]
)
def test_removes_frequent_random_duplicates_across_buckets(spark, length, alphabet):
    rng = Random(length)
    rows = [
        (-n, "".join(rng.choices(alphabet, k=rng.randint(0, 200)))) for n in range(60)
    ]
    assert_matches_reference(spark, rows, length, suffixes_per_bucket=1_000 // length)


@pytest.mark.parametrize("fan_out", [2, 1_000])
def test_deduplicates_common_passage_spanning_many_buckets(spark, monkeypatch, fan_out):
    monkeypatch.setattr("firmweave.llm.suffix_dedup.MAX_FAN_OUT", fan_out)
    passage = random_text(0, 25)
    rows = [
        (n, f"{random_text(n % 50, 12)} {passage} {random_text(n % 70, 9)}")
        for n in range(1, 400)
    ]
    assert_matches_reference(
        spark,
        rows + [(1_000 + n, passage) for n in range(200)],
        100,
        suffixes_per_bucket=200,
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    text = random_text(5, 200).replace("é", "e")
    rows = [
        (1, text[:300]),
        (2, text[300:600]),
        (3, f"#{text[7:106]}#"),
        (4, f"#{text[150:250]}#"),
        (5, text[240:360]),
    ]
    assert [spans for _, spans, _ in reference_dedup(rows, 100)] == [
        [],
        [],
        [],
        [(1, 101)],
        [],
    ]
    assert_matches_reference(spark, rows, 100, suffixes_per_bucket=10)


def test_handles_edge_case_documents(spark):
    assert_matches_reference(
        spark, make_edge_case_documents(), 100, suffixes_per_bucket=2_000
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert_matches_reference(spark, rows, 100, suffixes_per_bucket=10)


def test_job_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_test_rows("sf0.001", "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, reference_dedup(rows, 100)
        )
    ]
    assert_same_rows(
        map(
            tuple, jobs.repeated_passages(spark, get_test_data_dir("sf0.001")).collect()
        ),
        expected,
    )

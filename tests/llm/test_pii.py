"""Tests for PII detection and masking. All names, addresses, numbers and credentials here are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmweave.llm import jobs, pii
from firmweave.llm.crf import Crf
from firmweave.llm.pii_examples import generate_examples, build_synthetic_dataset
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_test_rows,
    colliding_columns_preserved,
)
from tests.support import assert_same_rows, dicts, get_test_data_dir


@pytest.fixture(scope="module")
def tagger(spark) -> pii.Tagger:
    return jobs.train_pii_tagger(spark)


def reference_spans(text: str) -> list[tuple]:
    def is_luhn_valid(digits: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + n % 2)) for n, digit in enumerate(reversed(digits))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = Random(0), set()
    fragments = [
        "1",
        "25",
        "0007",
        "256",
        "4111",
        ".",
        ".",
        ".1",
        " ",
        "-",
        "+1",
        "(",
        "@",
        "a",
        "b.c",
        "😀",
        "\n",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        expected = reference_spans(text)
        assert [span[:3] for span in pii.find_pattern_spans(text)] == expected
        seen_kinds |= {kind for kind, *_ in expected}
    assert seen_kinds == set(pii.PATTERNS)


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} {'7' * 500_000} {'1 ' * 200_000}x {'0' * 5_000}1.2.3.4 a@b.org"
    assert [span.kind for span in pii.find_pattern_spans(text)] == ["ip", "email"]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(20, 3)), rng.normal(size=(3, 3)))
    lengths = rng.integers(1, 7, 40)
    features = rng.integers(0, 20, (2, lengths.sum()))
    expected = []
    for scores in np.split(
        crf.emissions[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        path_scores = {
            path: scores[range(len(path)), path].sum()
            + sum(crf.transitions[transition] for transition in pairwise((0, *path)))
            for path in product(range(3), repeat=len(scores))
        }
        expected += max(path_scores, key=path_scores.get)
    assert crf.decode(features, lengths).tolist() == expected


def test_held_out_precision_and_recall(tagger):
    examples = [
        example
        for example in generate_examples(2_000, seed=1)
        if not pii.find_pattern_spans(example[0])
    ]
    tagged = tagger.spans(pa.array(text for text, _ in examples))
    predicted = {
        (n, *span[:3]) for n, (_, spans) in enumerate(tagged) for span in spans
    }
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_masks_pii_and_preserves_other_text(spark, tagger):
    cases = {
        "😀 Write to Dr. Jane Roe, at jane@example.org today": "😀 Write to Dr. [NAME], at [EMAIL] today",
        "She lives at 12 Example Street and answers (202) 555-0143.": "She lives at [ADDRESS] and answers [TELEPHONE].",
        'use token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" there': 'use token = "[SECRET]" there',
        "from 192.0.2.1 with 4111 1111 1111 1111, ring +1 (202) 555-0143": "from [IP] with [CARD], ring [PHONE]",
        "both at once +411111111117 here": "both at once [PHONE] here",
        f"{random_text(0, 20_000)} SSN 000-12-3456": f"{random_text(0, 20_000)} SSN [ACCOUNT]",
        "keys ZZZZ0TEST1KEY2ONLY34 and password=0a1b2c3d4e5f6a7b": "keys [SECRET] and password=[SECRET]",
        'token = "ab4111111111111111cd0123456789abcdef"': 'token = "[SECRET]"',
        "St St St St St St St": "St St St St St St St",
        "The Old Town Hall opened in 1987, version 2.0.": "The Old Town Hall opened in 1987, version 2.0.",
    }
    docs_df = make_documents_df(
        spark, [*make_edge_case_documents(), *((7, text) for text in cases)]
    )
    masked = dicts(pii.mask_personal_data(docs_df, tagger))
    expected = [*make_edge_case_documents(), *((7, text) for text in cases.values())]
    assert_same_rows(((row["doc_id"], row["text"]) for row in masked), expected)
    assert colliding_columns_preserved(masked)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
def test_edge_case_rows_have_no_spans(spark, tagger, rows):
    actual = dicts(pii.find_pii(make_documents_df(spark, rows), tagger))
    assert [row["pii_spans"] for row in actual] == [[]] * len(rows)


@pytest.mark.parametrize("missing", ["text", "spans"])
def test_untrained_tagger_still_applies_patterns(spark, missing):
    untrained_tagger = pii.train_tagger(
        build_synthetic_dataset(spark, 20).withColumn(
            missing, F.when(F.lit(False), F.col(missing))
        )
    )
    assert [
        spans for _, spans in untrained_tagger.spans(pa.array(["Mr. Roe a@b.org"]))
    ] == [[("email", 8, 15, False)]]


def test_job_reports_all_pattern_spans_and_ignores_plain_prose(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_test_rows("sf0.01", "documents")
    }
    actual = dicts(jobs.personal_data(spark, get_test_data_dir("sf0.01")))
    assert len(actual) == len(texts)
    for row in actual:
        text, pattern_spans = texts[row["doc_id"]], reference_spans(
            texts[row["doc_id"]]
        )
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in pattern_spans
        ]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in pattern_spans)
            for kind in pii.PATTERNS
        )
        assert [
            span for span in row["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
        assert row["spans"].count("secret") == text.lower().count('token = "')
        assert re.search("[0-9]", text) or not row["spans"]

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmweave.llm import jobs, sql
from firmweave.llm.quality_rules import (
    RiskLimit,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    add_text_metrics,
)
from firmweave.sources.literals import literal_frame
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_test_rows,
    colliding_columns_preserved,
)
from tests.support import (
    Tables,
    assert_matches_sql,
    assert_same_rows,
    dicts,
    get_test_data_dir,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HOLDOUT = "site string, x double, quality int, base_failed boolean"
ONE_RULE = RiskLimit(0.1, 0.95, {"rule": "x"})


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_brute_force(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        half_repeated,
        half_repeated.replace(random_text(2, 50), random_text(2, 49)),
        random_text(3, 49),
        random_text(3, 50),
    ]
    texts += [
        "a b c a b c",
        "a b c a b cd a b c\x01 1",
        "a a a",
        "<#> a|b",
        f"{random_text(4, 20_000)} " * 2,
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts)]
    actual = dicts(
        add_text_metrics(
            make_documents_df(spark, rows).withColumn("n_words", F.lit("replaced"))
        )
    )
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(
        ((row["doc_id"], *(row[name] for name in COUNTS)) for row in actual), expected
    )
    assert colliding_columns_preserved(actual) and [
        reference_counts(text)[-1] for text in texts[:4]
    ] == [False, True, True, False]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 30), (3, 30), (30, 30), (700, 8_000), (810, 8_000)]
    actual_df = literal_frame(spark, cases, "k bigint, n bigint").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.1)
    )
    expected = [
        Fraction(sum(math.comb(n, i) * 9 ** (n - i) for i in range(k + 1)), 10**n)
        for k, n in cases
    ]
    assert [row[0] for row in actual_df.collect()] == pytest.approx(
        list(map(float, expected)), rel=1e-8
    )


def test_risk_limit_holds_in_every_stratum_when_classes_overlap(spark):
    rng = np.random.default_rng(0)
    rows = [
        (f"site {n % 40}", x, 1, False) for n, x in enumerate(rng.uniform(0, 1, 20_000))
    ]
    rows += [
        (f"site {n % 40}", x, 0, False)
        for n, x in enumerate(rng.uniform(0.7, 1, 20_000))
    ]
    cutoffs = dicts(
        calibrate_cutoffs(literal_frame(spark, rows, HOLDOUT), "site", limit=ONE_RULE)
    )
    assert len(cutoffs) == 40 and all(
        0.02 < 1 - row["cutoff"] <= 0.1 for row in cutoffs
    )


@pytest.mark.parametrize(("others", "certified"), [(0, [(None, 0.5)]), (1, [])])
def test_more_strata_require_more_samples(spark, others, certified):
    """A single hypothesis test needs at least 29 good documents to certify a risk of 0.1 at 95% confidence."""
    rows = [(None, 0.25, 1, False)] * 29 + [
        (None, 0.75, 0, False),
        (None, 0.9, None, False),
        (None, 0.9, 1, True),
    ]
    holdout_df = literal_frame(
        spark, rows + [("other", None, 1, False)] * others, HOLDOUT
    )
    cutoffs_df = calibrate_cutoffs(holdout_df, "site", limit=ONE_RULE)
    assert [(row.stratum, row.cutoff) for row in cutoffs_df.collect()] == certified
    assert apply_cutoffs(holdout_df, cutoffs_df, "site", ONE_RULE).filter(
        "NOT kept"
    ).count() == (3 if certified else 1)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
def test_only_base_rules_apply_without_labels(spark, rows):
    metrics_df = add_text_metrics(make_documents_df(spark, rows)).withColumn(
        "quality", F.lit(None).cast("int")
    )
    actual = dicts(
        apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, "doc_id"), "doc_id")
    )
    assert (
        len(actual) == len(rows)
        and all(row["kept"] != row["base_failed"] for row in actual)
        and colliding_columns_preserved(actual)
    )


def test_job_counts_match_reference_sql(spark):
    tables = Tables(get_test_data_dir("sf0.001"))
    assert_matches_sql(
        jobs.quality_verdicts(spark, tables.path).select("doc_id", *COUNTS),
        tables,
        sql.TEXT_COUNTS,
    )


def test_job_rejects_low_quality_and_keeps_high_quality_documents(spark):
    results_by_id = {
        row["doc_id"]: row
        for row in dicts(jobs.quality_verdicts(spark, get_test_data_dir("sf0.1")))
    }
    labels = [
        row
        for row in read_test_rows("sf0.1", "labels")
        if not results_by_id[row["doc_id"]]["base_failed"]
    ]
    quality, is_retained = np.array(
        [(row["quality"], results_by_id[row["doc_id"]]["kept"]) for row in labels]
    ).T
    assert (
        is_retained[quality == 1].mean() > 0.99
        and is_retained[quality == 0].mean() < 0.05
    )

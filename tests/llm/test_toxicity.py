from __future__ import annotations

import pickle
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmweave.llm import jobs, toxicity
from firmweave.sources.literals import literal_frame
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_test_rows,
    colliding_columns_preserved,
)
from tests.support import assert_same_rows, dicts, get_test_data_dir

LABELS = "doc_id bigint, toxic int"
# Synthetic words used as placeholders for insults.
INSULTS = ("zwyxqvark", "kwozzywump", "vexjunkwy")


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = [
        (n, random_text(n, 60) + f" {INSULTS[n % 3]}" * (n % 5 == 0))
        for n in range(1_000, 1_400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [
        (1_000, 1),
        (1_001, None),
        (1_002, 1),
        (1_003, 7),
        (None, 1),
        (9_999, 0),
        (-3, 0),
        (-2, 0),
    ]
    return toxicity.train_classifier(
        make_documents_df(spark, rows + make_edge_case_documents()),
        literal_frame(spark, labels, LABELS),
    )


@pytest.fixture(scope="module")
def scores(spark) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in dicts(jobs.toxicity_scores(spark, get_test_data_dir("sf0.1")))
    }


def test_detects_unseen_misspellings(model):
    misspelled_texts = [
        f"{random_text(1, 20)} {word}"
        for word in ("zwyxqvarrk", "KWOZZYWUMPS!", "you,vexjunky")
    ]
    assert min(model.probabilities(pa.array(misspelled_texts)).to_pylist()) > 0.7
    assert (
        max(
            model.probabilities(
                pa.array([random_text(n, 60) for n in range(100)])
            ).to_pylist()
        )
        < 0.3
    )


def test_detects_toxicity_at_end_of_long_text(model):
    text = random_text(1, 50_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([text, text + f" {INSULTS[0]}" * 1_000])
    ).to_pylist()
    assert clean_score < 0.3 and toxic_score > 0.7


def test_batch_scores_match_individual_scores(spark, model):
    rows = [(n, random_text(n, 4_000) + f" {INSULTS[0]}" * n) for n in range(40)]
    batch_scores = dict(
        make_documents_df(spark, rows)
        .coalesce(1)
        .select("doc_id", model.score())
        .collect()
    )
    assert batch_scores == {
        doc_id: model.probabilities(pa.array([text]))[0].as_py()
        for doc_id, text in rows
    }


def test_serialized_model_stays_small_after_inference(model):
    texts = pa.array([random_text(1, 20), INSULTS[0]])
    expected = model.probabilities(texts)
    serialized = pickle.dumps(model)
    assert (
        len(serialized) < 1 << 20
        and pickle.loads(serialized).probabilities(texts) == expected
    )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            (None, INSULTS[0]),
            (5_000, INSULTS[1]),
            (5_000, INSULTS[1]),
        ],
    )
    retained_rows = dicts(toxicity.drop_toxic(docs_df, model, 0.7))
    assert_same_rows(
        ((row["doc_id"], row["text"]) for row in retained_rows),
        make_edge_case_documents(),
    )
    assert colliding_columns_preserved(retained_rows)
    assert toxicity.drop_toxic(make_documents_df(spark, []), model, 0.7).isEmpty()


@pytest.mark.parametrize("labels", [[], [(101, 1)]])
def test_scores_are_neutral_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    untrained_model = toxicity.train_classifier(
        docs_df, literal_frame(spark, labels, LABELS)
    )
    assert {row[0] for row in docs_df.select(untrained_model.score()).collect()} == {
        0.5
    }


def test_held_out_precision_and_recall(scores):
    """Noise has replaced every toxic word in 6% of toxic texts, so full recall is possible only on high-quality texts."""
    labels = [
        row
        for row in read_test_rows("sf0.1", "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    y_true, quality, y_pred = np.array(
        [(r["toxic"], r["quality"], scores[r["doc_id"]]["predicted"]) for r in labels]
    ).T
    assert y_true[y_pred == 1].mean() > 0.97 and y_pred[y_true == 1].mean() > 0.93
    assert y_pred[(y_true == 1) & (quality == 1)].mean() > 0.99
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path, scores):
    labels = read_test_rows("sf0.1", "labels")
    for row in labels:
        row["toxic"] ^= scores[row["doc_id"]]["held_out"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_test_data_dir('sf0.1')}/documents.parquet"
    )
    assert_same_rows(dicts(jobs.toxicity_scores(spark, str(tmp_path))), scores.values())

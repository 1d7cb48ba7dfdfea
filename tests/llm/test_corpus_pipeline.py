from __future__ import annotations

import pytest

import corpus_pipeline
from firmweave.llm.pii import find_pattern_spans
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import read_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    read_test_rows,
    colliding_columns_preserved,
)
from tests.support import assert_same_rows, dicts, get_test_data_dir


def run_stages(spark, docs_df, data_dir: str) -> list[list[dict]]:
    results, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(dicts(docs_df))
    return results


def test_pipeline_applies_every_stage(spark):
    data_dir = get_test_data_dir("sf0.01")
    *stage_outputs, pieces = run_stages(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    non_toxic, deduplicated, decontaminated, masked = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs
    )

    labels = read_test_rows("sf0.01", "labels")
    toxic_retained, clean_retained = (
        [row["doc_id"] in non_toxic for row in labels if row["toxic"] == label]
        for label in (1, 0)
    )
    assert sum(toxic_retained) < 0.2 * len(toxic_retained) and sum(
        clean_retained
    ) > 0.98 * len(clean_retained)

    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        > 0.9 * len(set(non_toxic.values()))
    )
    benchmark_texts = [item["text"] for item in read_test_rows("sf0.01", "benchmark")]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in text for item in benchmark_texts)
    }
    assert len(decontaminated) < len(deduplicated)

    assert masked.keys() == decontaminated.keys() and any(
        map(find_pattern_spans, decontaminated.values())
    )
    assert not any(map(find_pattern_spans, masked.values()))
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[-1])
    assert sum(
        masked[doc_id] == decontaminated[doc_id] for doc_id in masked
    ) > 0.9 * len(masked)

    assert {piece["doc_id"] for piece in pieces} == masked.keys()
    end_to_end_rows = (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "piece", "ids_crc32")
        .collect()
    )
    assert_same_rows(
        map(tuple, end_to_end_rows),
        ((row["doc_id"], row["piece"], row["ids_crc32"]) for row in pieces),
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
def test_every_stage_handles_edge_cases_and_empty_input(spark, rows):
    non_toxic, *downstream_outputs, pieces = run_stages(
        spark, make_documents_df(spark, rows), get_test_data_dir("sf0.001")
    )
    assert all(map(colliding_columns_preserved, [non_toxic, *downstream_outputs]))
    assert (
        len(downstream_outputs[0])
        == len(downstream_outputs[-1])
        == sum(piece["piece"] == 0 for piece in pieces)
    )
    assert bool(pieces) == bool(rows)

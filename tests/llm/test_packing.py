from __future__ import annotations

import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firmweave.llm import jobs, packing, tokenizing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_test_rows,
)
from tests.support import assert_same_rows, dicts, get_test_data_dir


def vocabulary(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_pieces(
    rows: list[tuple], tokenizer_path: str, eos_id: int, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        chunks = (
            token_ids[start : start + max_length]
            for start in range(0, len(token_ids), max_length)
        )
        pieces += [
            (doc_id, n, n * max_length, len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        ]
    return pieces


def count_gapless_sequences(pieces: list[dict], max_length: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= max_length
    return len(sequence_lengths)


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_uses_best_fit_and_closes_fullest_bin(limit):
    rng, bins, free_capacities, used_by_bin = (
        Random(limit),
        packing.OpenBins(100, limit),
        [],
        defaultdict(int),
    )
    for _ in range(3_000):
        size = rng.randint(1, 100)
        capacity = min(
            (capacity for capacity in free_capacities if capacity >= size), default=100
        )
        bin_id, offset = bins.place(size)
        assert offset == 100 - capacity == used_by_bin[bin_id]
        used_by_bin[bin_id] += size
        if capacity < 100:
            free_capacities.remove(capacity)
        free_capacities = sorted(filter(None, [*free_capacities, capacity - size]))[
            -limit:
        ]


@pytest.mark.parametrize(
    ("name", "encoder"),
    [
        (jobs.TOKENIZER_FILE, tokenizing.WordEncoder),
        (jobs.TOKENIZER_FILE, tokenizing.UncasedWordEncoder),
        ("byte_bpe_50k.json", tokenizing.TextEncoder),
    ],
)
def test_preserves_token_ids_for_edge_case_documents(spark, name, encoder):
    packed_df = packing.pack_documents(
        make_documents_df(spark, make_edge_case_documents()),
        vocabulary(name),
        7,
        256,
        4,
        encoder,
    )
    pieces = dicts(packed_df)
    actual = [
        (row["doc_id"], row["piece"], row["start"], row["length"], row["ids"])
        for row in pieces
    ]
    assert_same_rows(
        actual, reference_pieces(make_edge_case_documents(), vocabulary(name), 7, 256)
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in dicts(packing.assemble_sequences(packed_df))
    }
    assert len(sequences) == count_gapless_sequences(pieces, 256)
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in pieces
    )


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    tokenizer_json = Tokenizer.from_file(vocabulary()).to_str()
    word_encoder = tokenizing.WordEncoder(tokenizer_json)
    text_encoder = tokenizing.TextEncoder(tokenizer_json)
    for texts in (
        [""],
        [random_text(1, 15)],
        [random_text(1, 600), *EDGE_CASE_TEXTS[1:]],
        [random_text(1, 30)],
    ):
        assert (
            word_encoder.encode(pa.array(texts)).to_pylist()
            == text_encoder.encode(pa.array(texts)).to_pylist()
        )


def test_uncased_word_encoder_matches_text_encoder():
    tokenizer_json = Tokenizer.from_file(vocabulary()).to_str()
    rng = Random(0)
    word_encoder = tokenizing.UncasedWordEncoder(tokenizer_json)
    text_encoder = tokenizing.TextEncoder(tokenizer_json)
    fragments = [
        *"aBstÉßÿİΣ'.,;:!?^7    \n\xa0\u0301",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
    ]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5_000)
    ]
    codepoint_texts = [
        f"{chr(codepoint)} A{chr(codepoint)}b, {chr(codepoint)}."
        for codepoint in range(0x250)
    ]
    for texts in ([""], mixed_texts, codepoint_texts, EDGE_CASE_TEXTS[1:]):
        assert (
            word_encoder.encode(pa.array(texts)).to_pylist()
            == text_encoder.encode(pa.array(texts)).to_pylist()
        )


def test_uncased_word_encoder_rejects_cased_tokenizer():
    cased_tokenizer = Tokenizer.from_file(vocabulary())
    cased_tokenizer.normalizer = None
    with pytest.raises(ValueError, match="lower-case"):
        tokenizing.UncasedWordEncoder(cased_tokenizer.to_str())


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        tokenizing.WordEncoder(
            Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).to_str()
        )


def test_job_packs_within_one_percent_of_optimal(spark):
    pieces = dicts(jobs.packed_pieces(spark, get_test_data_dir("sf0.01")))
    rows = [
        (row["doc_id"], row["text"]) for row in read_test_rows("sf0.01", "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, vocabulary(), 1, 4096)
    ]
    assert_same_rows((tuple(piece.values())[:5] for piece in pieces), expected)
    assert (
        count_gapless_sequences(pieces, 4096)
        <= 1.01 * sum(piece["length"] for piece in pieces) / 4096
    )


def test_empty_input_returns_no_pieces(spark):
    assert jobs.pack_with_checksums(make_documents_df(spark, [])).isEmpty()

"""Detect test set contamination in training documents using BM25 retrieval and n-gram overlap verification."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from firmweave.llm.batches import (
    counts_to_offsets,
    map_text_chunks,
    parent_indices,
    concat_ranges,
)
from firmweave.llm.bm25 import Bm25Index
from firmweave.llm.words import extract_normalized_words
from firmweave.operators.merge import unique_column_name
from firmweave.operators.ranking import RunningAggregate, add_running_aggregates
from firmweave.sources.scratch import materialize

_LEAKS = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "overlap": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and index settings for matching test items to documents.

    A passage must reach `min_score`, a fraction of the item's BM25 score against itself. The document must
    then contain `min_overlap` of the word n-grams (of size `ngram`) in the item's question and answer. Items
    are indexed in entries of at most `entry_words`; passages are twice as long and overlap by half, so a
    quoted entry always fits within one. Each index is limited to roughly `index_bytes` of item text.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    ngram: int = 4
    entry_words: int = 64
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.min_score, self.ngram, self.entry_words, self.index_bytes) <= 0:
            raise ValueError(
                "min_score, ngram, entry_words and index_bytes must be positive"
            )


def as_completion_items(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Convert plain passages to test items: the last quarter of the words is the answer, the rest the question."""
    words = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(r"\S+"), 0)
    question_length = F.size(words) - F.floor(F.size(words) / 4).cast("int")
    return benchmark.select(
        F.col(id_col).alias("item_id"),
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
    output_col: str = "leaks",
) -> DataFrame:
    """Add a column listing the test items found in each row's text, sorted by `item_id`.

    `items` has an integer `item_id`, a `question` and an `answer`. Each match has its retrieval `score`
    and the `overlap` of question and answer, combined and separately. Case and punctuation are
    ignored. Every passage of every text is a query, and all entries above the threshold are verified.
    The index is shipped to the executors, so documents are never shuffled; a test set too large for
    one index is searched in several passes.

    A null or empty text has no matches. A null question or answer is treated as empty and has a null
    overlap. Items without words never match, and duplicate items are reported once. Rows are processed
    independently, so duplicate rows and null keys need no special handling.
    """
    matches_col = unique_column_name(docs, f"_{output_col}")
    docs = docs.withColumn(matches_col, F.array().cast(from_arrow_type(_LEAKS)))
    for shard_index, shard in enumerate(_iter_item_shards(items, config.index_bytes)):
        docs = materialize(docs) if shard_index else docs
        docs = docs.withColumn(
            matches_col,
            F.concat(
                matches_col,
                map_text_chunks(_ItemIndex(shard, config).leaks, _LEAKS, text_col),
            ),
        )
    return docs.withColumn(output_col, F.sort_array(matches_col)).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which `find_leaks` finds a test item, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        find_leaks(docs, items, config, text_col, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _iter_item_shards(items: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    text_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("question", "answer")
    )
    with_sizes = items.select(F.col("item_id").cast("bigint"), *text_cols).withColumn(
        "bytes", F.octet_length("question") + F.octet_length("answer") + 8
    )
    total_bytes = with_sizes.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes > index_bytes:
        with_offsets = materialize(
            add_running_aggregates(
                with_sizes.distinct(),
                [],
                with_sizes.columns,
                {"before": RunningAggregate.sum("bytes")},
            )
        )
    else:
        with_offsets = with_sizes.withColumn("before", F.lit(0))
    for start in range(0, total_bytes, index_bytes):
        shard = with_offsets.where(
            F.col("before").between(start, start + index_bytes - 1)
        ).toArrow()
        yield shard.group_by(
            ["item_id", "question", "answer"], use_threads=False
        ).aggregate([])


class _ItemIndex:
    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._item_ids = items["item_id"].to_pylist()
        parts = [
            part
            for pair in zip(items["question"].to_pylist(), items["answer"].to_pylist())
            for part in pair
        ]
        words = extract_normalized_words(pa.array(parts, pa.string()))
        encoded = words.spellings.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._terms = encoded.indices.to_numpy()[words.codes]
        self._part_bounds = counts_to_offsets(words.counts)

        # Split long items into entries of nearly equal length, so none is too short to be discriminative.
        item_lengths = words.counts[::2] + words.counts[1::2]
        entry_counts = -(-item_lengths // config.entry_words)
        self._item_of = parent_indices(entry_counts)
        entry_lengths = (
            item_lengths[self._item_of]
            + concat_ranges(np.zeros_like(entry_counts), entry_counts)
        ) // entry_counts[self._item_of]
        self._index = (
            Bm25Index(self._terms, entry_lengths) if len(entry_lengths) else None
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = extract_normalized_words(texts)
        terms = (
            pc.index_in(words.spellings, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        offsets = counts_to_offsets(words.counts)
        leaks = [[] for _ in range(len(texts))]
        for doc, scores in self._retrieve(terms, words.counts).items():
            leaks[doc] = list(
                self._verify(terms[offsets[doc] : offsets[doc + 1]].tolist(), scores)
            )
        return pa.array(leaks, _LEAKS)

    def _retrieve(
        self, terms: np.ndarray, word_counts: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return each document's candidate items, with each item's best score across the document's passages."""
        best_scores: dict[int, dict[int, float]] = defaultdict(dict)
        if self._index is None:
            return best_scores
        stride = self._search.entry_words
        passage_counts = np.maximum(1, -(-word_counts // stride) - 1)
        in_vocab_positions = np.flatnonzero(terms >= 0)
        doc_indices = parent_indices(word_counts)[in_vocab_positions]
        chunk_indices = (
            in_vocab_positions - counts_to_offsets(word_counts)[doc_indices]
        ) // stride
        # Each word belongs to the passage that starts with its stride-sized chunk and the one that ends with it.
        passage_offsets = counts_to_offsets(passage_counts)[doc_indices]
        last_passage = passage_counts[doc_indices] - 1
        query_ids = np.concatenate(
            [
                passage_offsets + np.minimum(chunk_indices, last_passage),
                passage_offsets + np.maximum(chunk_indices - 1, 0),
            ]
        )
        passage_to_doc = parent_indices(passage_counts)
        for passage, entry, score in self._index.search(
            query_ids, np.tile(terms[in_vocab_positions], 2), self._search.min_score
        ):
            scores = best_scores[passage_to_doc[passage]]
            item = self._item_of[entry]
            scores[item] = max(round(score, 9), scores.get(item, 0))
        return best_scores

    def _verify(self, terms: list[int], scores: dict[int, float]) -> Iterator[tuple]:
        doc_ngrams_by_length: dict[int, set[tuple[int, ...]]] = {}
        for item, score in scores.items():
            match_counts, ngram_counts = [], []
            for part in (2 * item, 2 * item + 1):
                part_terms = self._terms[
                    self._part_bounds[part] : self._part_bounds[part + 1]
                ].tolist()
                length = min(self._search.ngram, len(part_terms))
                if length not in doc_ngrams_by_length:
                    doc_ngrams_by_length[length] = _ngrams(terms, length)
                part_ngrams = _ngrams(part_terms, length)
                match_counts.append(len(part_ngrams & doc_ngrams_by_length[length]))
                ngram_counts.append(len(part_ngrams))
            if (
                overlap := sum(match_counts) / sum(ngram_counts)
            ) >= self._search.min_overlap:
                part_overlaps = (
                    matched / total if total else None
                    for matched, total in zip(match_counts, ngram_counts)
                )
                yield self._item_ids[item], score, overlap, *part_overlaps


def _ngrams(terms: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[start:] for start in range(length))))

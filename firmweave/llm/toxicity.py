"""A fastText-style toxicity classifier: a linear softmax over the mean embedding of a text's subwords.

A word's subwords are the word itself and its character n-grams of length 3 to 6, with word boundary
markers (Joulin et al., 2017; Bojanowski et al., 2017). A misspelling not seen in training still
shares most of its subwords with the intended word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.llm.batches import (
    to_list_array,
    code_points,
    counts_to_offsets,
    map_text_chunks,
    parent_indices,
    concat_ranges,
    row_sums,
    iter_text_chunks,
)
from firmweave.llm.words import EncodedWords, extract_normalized_words
from firmweave.operators.merge import unique_column_name, union_all
from firmweave.operators.ranking import first_per_key
from firmweave.sources.scratch import materialize, scratch_scope

NGRAM_LENGTHS = range(3, 7)
# Zero vectors added to every mean (about thirty words' worth), so a single n-gram can't flag a short text as toxic.
SMOOTHING_SUBWORDS = 500
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel subword hash that holds the total word count for each label.
_ALL_WORDS = 1 << _HASH_BITS
# A chunk's subwords use about sixty times as much memory as its text.
_TEXT_BYTES_PER_CHUNK = 256 << 10
_COUNTS_PER_BATCH = 1 << 18
_BAG = pa.list_(pa.struct({"slot": pa.int32(), "share": pa.float32()}))


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` labelled documents are sampled by key hash, half per label.

    Only the top `vocabulary` subwords whose rates differ most significantly between labels get an
    embedding, and only if the ratio exceeds `min_rate_ratio`. All others are treated as zero vectors.
    A few insults contribute little to a long text's mean and would otherwise be masked by noise.
    """

    max_examples: int = 20_000
    vocabulary: int = 4_096
    min_rate_ratio: float = 3.0
    dimensions: int = 16
    epochs: int = 200
    learning_rate: float = 0.2
    weight_decay: float = 1e-7


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the subwords that have an embedding. A subword's slot is its index in `hashes`."""

    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def __getstate__(self) -> dict:
        """Serialize only the hashes. The slot lookup table is much larger, so each task rebuilds it."""
        return {"hashes": self.hashes}

    @cached_property
    def slots(self) -> np.ndarray:
        """Lookup table from every possible hash to its slot, or -1 if out of vocabulary."""
        slots = np.full(1 << _HASH_BITS, -1, np.min_scalar_type(-1 - len(self)))
        slots[self.hashes] = np.arange(len(self))
        return slots


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Row `i` of `embeddings` corresponds to slot `i` of `subwords`."""

    subwords: Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        text_indices, slots, frequencies = _build_subword_bags(
            extract_normalized_words(texts), self.subwords
        )
        mean_embeddings = row_sums(
            self.embeddings[slots] * frequencies[:, None],
            np.bincount(text_indices, minlength=len(texts)),
        )
        return pa.array(
            _softmax(
                (mean_embeddings[:, :, None] * self.output).sum(axis=1) + self.bias
            )[:, 1]
        )

    def score(self, text: str = "text") -> Column:
        """Return the probability that the whole text is toxic. Texts that are null or have no words use only the bias."""
        return map_text_chunks(
            self.probabilities, pa.float64(), text, _TEXT_BYTES_PER_CHUNK
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Each row is scored on its text alone."""
    score_col = unique_column_name(docs, "_score")
    return (
        docs.withColumn(score_col, model.score(text))
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in `labels`.

    Spark counts the sample's subwords and converts each text to a bag of subwords; the embeddings and
    softmax are then fitted jointly. Other label values, null keys and keys with conflicting labels are
    excluded. Each key yields one example, and examples are deduplicated by text and label. If either
    class has no examples, every text scores 0.5.
    """
    with scratch_scope():
        examples = materialize(
            _sample_balanced_examples(
                docs, labels, config.max_examples, key, text, label
            )
        )
        vocabulary, evidence = _select_discriminative_subwords(examples, config)

        def build_bags(texts: pa.Array) -> pa.Array:
            text_indices, slots, frequencies = _build_subword_bags(
                extract_normalized_words(texts), vocabulary
            )
            entries = pa.StructArray.from_arrays(
                [slots.astype(np.int32), frequencies.astype(np.float32)],
                ["slot", "share"],
            )
            return to_list_array(
                entries, np.bincount(text_indices, minlength=len(texts))
            )

        bag = map_text_chunks(build_bags, _BAG, "text", _TEXT_BYTES_PER_CHUNK)
        table = examples.select("digest", "label", bag.alias("bag")).toArrow()
    sorted_table = table.sort_by([("digest", "ascending"), ("label", "ascending")])
    return _fit(
        sorted_table["bag"].combine_chunks(),
        sorted_table["label"].to_numpy(),
        vocabulary,
        evidence,
        config,
    )


def _sample_balanced_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    key: str,
    text: str,
    label: str,
) -> DataFrame:
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    mean_labels = valid_labels.groupBy("key").agg(F.avg("label").alias("label"))
    sampled_labels = union_all(
        mean_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_examples // 2)
        for value in (0, 1)
    )
    texts = docs.select(
        F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")
    )
    examples = first_per_key(
        texts.join(F.broadcast(sampled_labels), "key"), ["key"], ["text"]
    )
    return (
        examples.select(F.col("label").cast("int"), "text")
        .distinct()
        .withColumn("digest", F.xxhash64("text"))
    )


def _select_discriminative_subwords(
    examples: DataFrame, config: TrainingConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Return the subwords to embed and, for each, a lower confidence bound on its absolute log rate ratio."""
    counts = materialize(
        examples.mapInArrow(_count_subwords, "subword int, clean bigint, toxic bigint")
        .groupBy("subword")
        .agg(
            (F.sum("clean") + 0.5).alias("clean"), (F.sum("toxic") + 0.5).alias("toxic")
        )
    )
    totals = counts.filter(F.col("subword") == _ALL_WORDS).first()
    log_ratio = F.log(
        F.col("toxic")
        / F.col("clean")
        * (totals.clean / totals.toxic if totals else 1.0)
    )
    top_subwords = (
        counts.select(
            "subword",
            (F.abs(log_ratio) - F.expr("2 * sqrt(1 / toxic + 1 / clean)")).alias(
                "evidence"
            ),
        )
        .filter(
            (F.col("subword") != _ALL_WORDS)
            & (F.exp("evidence") > config.min_rate_ratio)
        )
        .orderBy(F.desc("evidence"), "subword")
        .limit(config.vocabulary)
        .toArrow()
    )
    return (
        Vocabulary(top_subwords["subword"].to_numpy()),
        top_subwords["evidence"].to_numpy(),
    )


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count subwords by label using each word's document frequency, so one repetitive text can't skew the counts.

    Each task pre-aggregates its counts in a fixed-size table and emits one row per subword.
    """
    totals = np.zeros((2, _ALL_WORDS + 1), np.int64)
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["label"], label)),
                _TEXT_BYTES_PER_CHUNK,
            ):
                words = extract_normalized_words(texts)
                distinct_words = words.spellings.dictionary_encode()
                num_distinct = len(distinct_words.dictionary)
                text_word_pairs = np.sort(
                    parent_indices(words.counts) * num_distinct
                    + distinct_words.indices.to_numpy()[words.codes]
                )
                doc_frequencies = np.bincount(
                    text_word_pairs[np.diff(text_word_pairs, prepend=-1) > 0]
                    % num_distinct,
                    minlength=num_distinct,
                )
                word_indices, subword_hashes = _hash_subwords(distinct_words.dictionary)
                np.add.at(totals[label], subword_hashes, doc_frequencies[word_indices])
                totals[label, _ALL_WORDS] += doc_frequencies.sum()
    seen_hashes = np.flatnonzero(totals.any(axis=0))
    counts = pa.table(
        [seen_hashes.astype(np.int32), *(row[seen_hashes] for row in totals)],
        names=["subword", "clean", "toxic"],
    )
    yield from counts.to_batches(_COUNTS_PER_BATCH)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and the hash of every subword in `words`."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    characters = code_points(f"<{'><'.join(words.to_numpy(zero_copy_only=False))}>")[
        : lengths.sum()
    ]
    char_to_word = parent_indices(lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    remaining = lengths[char_to_word] - positions
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
    word_indices = [np.arange(len(lengths))]
    hashes = [
        np.add.reduceat(characters * powers[positions], counts_to_offsets(lengths)[:-1])
    ]
    rolling_hashes = np.zeros(len(characters), np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        rolling_hashes = (
            rolling_hashes + np.roll(characters, 1 - length)
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            word_indices.append(char_to_word[remaining >= length])
            hashes.append(rolling_hashes[remaining >= length])
    return np.concatenate(word_indices), (
        np.concatenate(hashes) >> (64 - _HASH_BITS)
    ).view(np.int64)


def _build_subword_bags(
    words: EncodedWords, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, slot and the subword's smoothed relative frequency, ordered by text."""
    word_indices, subword_hashes = _hash_subwords(words.spellings)
    smoothed_totals = (
        row_sums(np.bincount(word_indices)[words.codes], words.counts)
        + SMOOTHING_SUBWORDS
    )

    slots = vocabulary.slots[subword_hashes]
    word_indices = word_indices[slots >= 0]
    slots = slots[slots >= 0]
    in_vocab_counts = np.bincount(word_indices, minlength=len(words.spellings))
    occurrence_slots = slots[np.argsort(word_indices, kind="stable")][
        concat_ranges(
            counts_to_offsets(in_vocab_counts)[words.codes],
            in_vocab_counts[words.codes],
        )
    ]
    text_indices = np.repeat(parent_indices(words.counts), in_vocab_counts[words.codes])
    text_slot_pairs, counts = np.unique(
        text_indices * len(vocabulary) + occurrence_slots, return_counts=True
    )
    text_indices, slots = np.divmod(text_slot_pairs, len(vocabulary))
    return text_indices, slots, counts / smoothed_totals[text_indices]


def _fit(
    bags: pa.ListArray,
    labels: np.ndarray,
    vocabulary: Vocabulary,
    evidence: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimize class-balanced cross-entropy with Adam. Subwords with stronger evidence get higher learning rates."""
    text_indices = parent_indices(bags.value_lengths().to_numpy())
    slots, frequencies = (column.to_numpy() for column in bags.flatten().flatten())
    targets = np.eye(2)[labels]
    sample_weights = 0.5 / np.bincount(labels)[labels, None]
    embeddings = np.zeros((len(vocabulary), config.dimensions))
    output_weights = np.random.default_rng(0).normal(size=(config.dimensions, 2))
    bias = np.zeros(2)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(vocabulary, embeddings, output_weights, bias)

    parameters = (embeddings, output_weights, bias)
    lr_scales = ((evidence / evidence.max(initial=1))[:, None] ** 2, 1.0, 1.0)
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for epoch in range(1, config.epochs + 1):
        # Averaging commutes with the output layer, so project first and sum two columns instead of every dimension.
        projected = (embeddings @ output_weights).T
        logits = np.stack(
            [
                np.bincount(text_indices, column[slots] * frequencies, len(labels))
                for column in projected
            ],
            axis=1,
        )
        errors = (_softmax(logits + bias) - targets) * sample_weights
        subword_errors = np.stack(
            [
                np.bincount(slots, column[text_indices] * frequencies, len(vocabulary))
                for column in errors.T
            ],
            axis=1,
        )
        gradients = (
            subword_errors @ output_weights.T + config.weight_decay * embeddings,
            embeddings.T @ subword_errors + config.weight_decay * output_weights,
            errors.sum(axis=0),
        )
        for parameter, gradient, lr_scale, first_moment, second_moment in zip(
            parameters, gradients, lr_scales, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**epoch)
                / (np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-12)
            )
            parameter -= config.learning_rate * lr_scale * direction
    return ToxicityModel(vocabulary, embeddings, output_weights, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

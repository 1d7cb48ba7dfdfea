"""Jobs that apply the text operators, with production settings, to full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.llm import (
    chat,
    decontamination,
    packing,
    pii,
    quality_rules,
    simhash,
    toxicity,
)
from firmweave.llm.html_extraction import extract_main_text
from firmweave.llm.pii_examples import build_synthetic_dataset
from firmweave.llm.suffix_dedup import remove_duplicate_substrings
from firmweave.llm.tokenizing import UncasedWordEncoder
from firmweave.llm.warc import Archive
from firmweave.operators.joins import lookup
from firmweave.sources.scratch import materialize, create_scratch_folder
from firmweave.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.7


def compute_conversation_digests(
    turns: DataFrame, budget: chat.WindowBudget = chat.WindowBudget()
) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and training targets.

    SHA-256 can't be partially aggregated, so unlike formatting, this check collects each conversation into one row.
    """
    windows = chat.parse_windows(chat.format_windows(turns, budget)).selectExpr(
        "conv_id",
        "first_turn",
        "size(new_turns) AS n_turns",
        r"array_join(transform(new_turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS turns",
        "array_join(targets, '') AS targets",
        "length(text) AS chars",
    )
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("first_turn", "turns", "targets"))
    )
    return windows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sha2(F.array_join(sorted_windows["turns"], ""), 256).alias("turns_sha256"),
        F.sum(F.length("targets")).alias("loss_chars"),
        F.sha2(F.array_join(sorted_windows["targets"], ""), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with its token IDs and their checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.pack_documents(
        docs, tokenizer_file, EOS_TOKEN_ID, encoder=UncasedWordEncoder
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset assigned to each document piece."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch folder and read back each record's metadata."""
    folder = create_scratch_folder(spark, "warc")
    archive = Archive(spark, folder.path)
    archive.write(read_table(spark, data_dir, "pages"))
    folder.remove_on_exit()
    return archive.read().selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more and return each document's removal counts and remaining-text hash."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.as_completion_items(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items, and maximum score and overlaps."""
    with_leaks = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )
    metrics = ("score", "overlap", "question_overlap", "answer_overlap")
    return with_leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(transform(leaks, leak -> string(leak.item_id)), ',') AS items",
        *(f"coalesce(array_max(leaks.{metric}), 0) AS {metric}" for metric in metrics),
    )


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out from training for evaluation."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_classifier(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality filter result, using per-language cutoffs calibrated on labeled data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    doc_metrics = materialize(quality_rules.add_text_metrics(docs).drop("text"))
    # Conflicting labels average to a fraction, which excludes the document from calibration.
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        lookup(doc_metrics, labels, "doc_id", "inner"), "lang"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.apply_cutoffs(doc_metrics, cutoffs, "lang").select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def train_pii_tagger(spark: SparkSession) -> pii.Tagger:
    return pii.train_tagger(build_synthetic_dataset(spark))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the pattern-matched spans."""
    with_pii = pii.find_pii(
        read_table(spark, data_dir, "documents"), train_pii_tagger(spark)
    )
    pattern_spans_sql = "filter(pii_spans, span -> NOT span.learned)"

    def serialize_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat(span.kind, ':', span.start, ':', span.end)), ',')"

    return with_pii.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({pattern_spans_sql}, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.PATTERNS
        ),
        f"sha2({serialize_spans(pattern_spans_sql)}, 256) AS base_sha256",
        f"{serialize_spans('pii_spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")

"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the directory containing the `labels`
and `benchmark` tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.llm import decontamination, jobs, pii, simhash, toxicity
from firmweave.sources.scratch import materialize, supersede
from firmweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on their labels. Null text is scored as an empty string."""
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(docs, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the lowest id. All texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.load_benchmark_items(spark, sf_dir)
    )


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. No rows are dropped, and null text stays null."""
    masked = pii.mask_personal_data(docs, jobs.train_pii_tagger(spark))
    return (
        masked.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position. Null text yields only the EOS token."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_pii),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is materialized to shared storage, replacing the previous one."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        docs = supersede(docs, stage(spark, docs, sf_dir))
    return docs

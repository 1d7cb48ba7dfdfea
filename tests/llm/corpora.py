"""Small test corpora for the text operators. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.sources.literals import literal_frame
from tests.support import get_test_data_dir

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "_record _row _position _score _leaks __leaks _identity _spans _stratum _cutoffs _right__identity _right__stratum "
    "_label _range component count key label data digest version start end stratum rule level tokens segment reason"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ é ́x",
    "no break wide\x1cseparator\x85next line",
    "emoji 😀 and 漢字 and a \x00 null",
    "back\\slash <|endoftext|> ^ caret^ it's ^^ 12345",
    "same line\nsame line\n\n \nsame line\r\nother",
    "a a a a a a a a",
    "x" * 5_000,
]


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Build documents covering edge-case and very long texts, duplicate rows, conflicting keys and null keys."""
    duplicate_text = random_text(1, 80)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        (100, random_text(0, 40_000)),
        (101, duplicate_text),
        (101, duplicate_text),
        (102, random_text(2, 70)),
        (102, random_text(3, 70)),
        (2**62, duplicate_text),
        (None, duplicate_text),
        (None, random_text(4, 60)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    return with_colliding_columns(
        literal_frame(spark, rows, "doc_id bigint, text string").repartition(
            num_partitions
        )
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def colliding_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def read_test_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(scale)}/{table}.parquet").to_pylist()

"""Near-duplicate detection using 64-bit SimHash fingerprints and exact, tiled Hamming distance comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.llm.batches import (
    to_list_array,
    counts_to_offsets,
    map_text_chunks,
    parent_indices,
    concat_ranges,
)
from firmweave.llm.words import split_on_whitespace
from firmweave.operators.graph import connected_components, compute_component_labels
from firmweave.operators.joins import lookup
from firmweave.operators.merge import unique_column_name
from firmweave.operators.ranking import first_per_key, nulls_last
from firmweave.sources.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
# Number of rows compared against another tile at a time, sized so that the result fits in the CPU cache.
_ROWS_PER_CHUNK = 32


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Texts are near duplicates if their fingerprints, computed over shingles of `shingle_words` words,
    are within Hamming distance `radius`. `tile_rows` and `shard_rows` affect only performance.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_rows: int = 2_048
    shard_rows: int = 32_768

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError("shingle_words must be positive, and radius from 0 to 63")


def fingerprint(text_col: str, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint as a bigint: the bitwise strict majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Text shorter than `shingle_words`
    words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return map_text_chunks(
        lambda texts: _compute_fingerprints(texts, shingle_words), pa.int64(), text_col
    )


def group_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum key in its connected component).

    Texts without words are grouped like any others. Every row is returned, including those with duplicate
    or null keys; `component_id` is null only if all keys in the component are null. Other columns are ignored.
    """
    rows = docs.select(
        F.col(key_col).alias("doc_id"),
        fingerprint(text_col, config.shingle_words).alias("fingerprint"),
    )
    components = materialize(_with_component(rows, config))
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(components, component_ids, "component").drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the lowest key (nulls last)."""
    hash_col = unique_column_name(docs, "_row")
    digest = F.unhex(
        F.md5(
            F.concat_ws(
                ":", F.coalesce(F.col(key_col).cast("string"), F.lit("")), text_col
            )
        )
    )
    rows = docs.select(
        F.col(key_col).alias("doc_id"),
        digest.alias(hash_col),
        fingerprint(text_col, config.shingle_words).alias("fingerprint"),
    )
    representatives = first_per_key(
        _with_component(rows, config), ["component"], nulls_last("doc_id", hash_col)
    )
    # Duplicate rows are reduced map-side before the shuffle, and the join reuses that shuffle.
    distinct_docs = first_per_key(
        docs.withColumn(hash_col, digest), [hash_col], [key_col]
    )
    return distinct_docs.join(
        representatives.select(hash_col), hash_col, "left_semi"
    ).drop(hash_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return edges over distinct fingerprints with the same connected components as the full near-duplicate graph.

    Each tile holds fingerprints with the same popcount. Flipping a bit changes the popcount by one, so
    only tiles whose popcounts differ by at most the radius are paired. Each tile pair emits a spanning
    forest of its matches, which avoids emitting every pair in a dense cluster.
    """
    sharded = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(_assign_shards(fingerprints.count(), config)).alias("shard"),
    )
    bucket_keys = ["shard", "ones"]
    tile_counts = materialize(
        sharded.groupBy(*bucket_keys).agg(
            F.ceil(F.count("*") / config.tile_rows).alias("tiles")
        )
    )
    tiles = materialize(
        lookup(sharded, tile_counts, bucket_keys, "inner")
        .groupBy(*bucket_keys, F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    bucket_probes = tiles.selectExpr(
        "*", f"explode(sequence(0, {config.radius})) AS gap"
    ).selectExpr(
        "shard",
        "ones + gap AS ones",
        "if(gap = 0, tile, 0) AS first_tile",
        "members AS visitors",
    )
    tile_probes = lookup(bucket_probes, tile_counts, bucket_keys, "inner").selectExpr(
        *bucket_keys, "explode(sequence(first_tile, tiles - 1)) AS tile", "visitors"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _spanning_edges(
                    left_tile.values.to_numpy(),
                    right_tile.values.to_numpy(),
                    config.radius,
                )
                for left_tile, right_tile in zip(*batch.columns)
            ]
            yield pa.record_batch(list(np.hstack(forests)), names=["a", "b"])

    tile_pairs = tile_probes.join(tiles.hint("merge"), [*bucket_keys, "tile"])
    return tile_pairs.select("visitors", "members").mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def _with_component(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Add each row's connected component. Fingerprints are deduplicated first so that copies are compared only once."""
    df = materialize(df)
    distinct_fingerprints = materialize(df.select("fingerprint").distinct())
    return connected_components(
        df, find_near_duplicate_edges(distinct_fingerprints, config), "fingerprint"
    )


def _assign_shards(num_fingerprints: int, config: SimHashConfig) -> Column:
    """Return each fingerprint's shard IDs, using LSH banding to avoid a quadratic number of tile pairs.

    Two fingerprints within the radius match on at least one of `radius + 1` disjoint bit bands, so they
    share a shard. The band width is chosen to reduce each shard to about `shard_rows` rows.
    """
    num_bands = config.radius + 1
    width = min(
        math.ceil(math.log2(max(1, num_fingerprints / config.shard_rows))),
        64 // num_bands,
    )
    if 2**width <= num_bands:
        return F.array(F.lit(0).cast("bigint"))
    bands = (
        F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(2**width - 1)
        for i in range(num_bands)
    )
    return F.array(*(band * num_bands + i for i, band in enumerate(bands)))


def _spanning_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    match_indices = []
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        diff_bits = (left[start : start + _ROWS_PER_CHUNK, None] ^ right).view(
            np.uint64
        )
        match_indices.append(
            start * len(right) + np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        )
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    nodes, endpoints = np.unique(
        np.concatenate([left[rows], right[columns]]), return_inverse=True
    )
    roots = nodes[
        compute_component_labels(
            len(nodes), endpoints[: len(rows)], endpoints[len(rows) :]
        )
    ]
    return np.stack([nodes, roots])[:, nodes != roots]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_on_whitespace(pc.ascii_lower(texts))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    doc_indices = parent_indices(shingle_counts)
    word_indices = concat_ranges(
        concat_ranges(counts_to_offsets(word_counts)[:-1], shingle_counts),
        widths[doc_indices],
    )
    shingles = pc.binary_join(
        to_list_array(words.cast(pa.binary()).take(word_indices), widths[doc_indices]),
        b" ",
    )
    digests = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(shingles))

    # Building a histogram per byte is much cheaper than unpacking all 64 bits.
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )

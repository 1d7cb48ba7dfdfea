"""Detect and mask PII using regexes for structured formats and a trained tagger for everything else."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.llm.batches import map_text_chunks
from firmweave.llm.crf import Crf, fit_crf
from firmweave.llm.word_shapes import FEATURE_COUNT, tokenize

_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)
_TEXT_BYTES_PER_CHUNK = 1 << 20


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    learned: bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Regex and validator for each PII kind. If a match fails after (*SKIP), it would also fail from any
# later start in the same run of characters, so skipping those positions keeps the search linear.
PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start offset and then `PATTERNS` order."""
    spans = (
        Span(kind, *match.span(), learned=False)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span.start)


@dataclass(frozen=True)
class Tagger:
    """PII tagger with BIO tags: 0 is outside any span, `2n + 1` begins a span of kind `n`, `2n + 2` continues it."""

    kinds: tuple[str, ...]
    crf: Crf

    def spans(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        """Yield each text with its spans sorted by start offset, dropping CRF spans contained in a regex span."""
        strings = texts.to_pylist()
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        for text, crf_spans, may_match in zip(
            strings, self._learned_spans(strings), candidate_mask
        ):
            matches = find_pattern_spans(text) if may_match else []
            starts, max_ends = [span.start for span in matches], [
                0,
                *accumulate((span.end for span in matches), max),
            ]
            extra_spans = [
                span
                for span in crf_spans
                if max_ends[bisect_right(starts, span.start)] < span.end
            ]
            yield text, sorted(matches + extra_spans, key=lambda span: span.start)

    def _learned_spans(self, texts: list[str]) -> list[list[Span]]:
        tokens = tokenize(texts)
        tags = self.crf.decode(tokens.features, tokens.line_lengths)
        tags[np.cumsum(tokens.line_lengths) - 1] = 0
        is_continuation = (tags > 0) & (tags % 2 == 0)
        first_idx = np.flatnonzero(tags % 2)
        last_idx = np.flatnonzero((tags > 0) & ~np.roll(is_continuation, -1))
        rows = (
            np.searchsorted(tokens.origins, tokens.starts[first_idx], side="right") - 1
        )
        starts = tokens.starts[first_idx] - tokens.origins[rows]
        ends = tokens.ends[last_idx] - tokens.origins[rows]
        spans: list[list[Span]] = [[] for _ in texts]
        for row, kind_idx, start, end in zip(
            rows, tags[first_idx] // 2, starts.tolist(), ends.tolist()
        ):
            spans[row].append(Span(self.kinds[kind_idx], start, end, learned=True))
        return spans


def train_tagger(labelled_df: DataFrame, max_examples: int = 10_000) -> Tagger:
    """Fit a conditional random field (CRF) on a hash-based sample of at most `max_examples` rows.

    Each row has a short `text` and its `spans`, each with a `kind`, `start` and exclusive `end` in
    code points. Null texts and null or incomplete spans are ignored. If there are no labelled spans,
    the tagger returns only regex matches.
    """
    valid_df = labelled_df.filter("text IS NOT NULL").selectExpr(
        "text",
        "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end) AS spans",
    )
    examples = (
        valid_df.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pylist()
    )
    kinds = tuple(
        sorted(
            {span["kind"] for example in examples for span in example["spans"] or ()}
        )
    )
    tokens = tokenize([example["text"] for example in examples])
    tags = np.zeros(len(tokens.starts), np.int64)
    for text_offset, example in zip(tokens.origins, examples):
        for span in example["spans"] or ():
            bounds = np.clip([span["start"], span["end"]], 0, len(example["text"]))
            span_tags = tags[
                slice(*np.searchsorted(tokens.starts, text_offset + bounds))
            ]
            if not span_tags.any():
                span_tags[:] = 2 * kinds.index(span["kind"]) + 2
                span_tags[:1] -= 1

    tag_ids = np.arange(2 * len(kinds) + 1)
    allowed_transitions = (
        (tag_ids == 0)
        | (tag_ids % 2 == 1)
        | ((tag_ids[:, None] + 1) // 2 == tag_ids // 2)
    )
    return Tagger(
        kinds,
        fit_crf(
            tokens.features,
            tokens.line_lengths,
            tags,
            FEATURE_COUNT,
            allowed_transitions,
        ),
    )


def find_pii(
    docs: DataFrame, tagger: Tagger, text: str = "text", output_col: str = "pii_spans"
) -> DataFrame:
    """Add a column of the PII spans found in each document's full text.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `learned` flag.
    Null or empty text has no spans. Rows are tagged independently without a shuffle, so keys and
    duplicate rows don't affect the result.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in tagger.spans(texts)], _SPANS)

    return docs.withColumn(
        output_col, map_text_chunks(detect_spans, _SPANS, text, _TEXT_BYTES_PER_CHUNK)
    )


def mask_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Replace each PII span with its kind, such as `[EMAIL]`. Overlapping spans are merged and nulls are preserved."""

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(doc, spans) if spans else None
                for doc, spans in tagger.spans(texts)
            ],
            pa.string(),
        )

    return docs.withColumn(
        text,
        F.coalesce(
            map_text_chunks(mask, pa.string(), text, _TEXT_BYTES_PER_CHUNK), text
        ),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Mask spans until no regex matches remain, since masking part of an overlong number can expose a valid match."""
    while spans:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
        spans = find_pattern_spans(text)
    return text

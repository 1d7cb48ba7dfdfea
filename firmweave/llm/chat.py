"""Format conversations as training windows under a token budget, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.operators.joins import anti_join, lookup
from firmweave.operators.ranking import add_row_numbers
from firmweave.sources.scratch import materialize

# Reason codes for including a turn in a segment. They also define the sort order within the segment.
_CARRIED_SYSTEM, _CARRIED_HISTORY, _OWN = 0, 1, 2


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as `start`, role, `separator`, text, `end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of
    any delimiter or `reserved` string. This prevents text from injecting a turn and is reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Special tokens used by other common templates and tokenizers.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)\\|(?={'|'.join(map(re.escape, self._controls))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def heading(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), self.escape(role), F.lit(self.separator))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            body = F.substring_index(raw_turn, self.end, 1)
            role, text = (
                self.unescape(F.substring_index(body, self.separator, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.filter(F.split(formatted, re.escape(self.start)), lambda _, i: i > 0),
            parse_turn,
        )


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: `max_tokens` in total, with repeated history capped by `history_turns` and `history_tokens`.

    Conversations are collected into rows in segments of at most `segment_turns` turns, so a window
    also ends at every segment boundary.
    """

    max_tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 512

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "max_tokens must be positive, and history_turns from 0 to under segment_turns"
            )


def estimate_tokens(text: Column) -> Column:
    """Estimate a turn's subword tokens: one per four letters, one per other non-space character, four for markup."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\S")) + 4


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Return one row per training window of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    Prefix sums of token counts select the longest run of whole turns within the budget. Each later window
    starts by repeating the initial system turn, if any, and as much recent history as fits.
    `first_turn` is the zero-based index of the first new turn, and `n_repeated` counts the turns before
    it in `text`. `loss_spans` marks the text of each new assistant turn as end-exclusive code point
    offsets, so each is a target exactly once. Turns are never truncated: an oversized turn gets a window
    flagged `over_budget`. `count_tokens` receives a turn's text and may return any column of `turns`.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and
    text; duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation.
    Other columns are ignored, and empty input produces no windows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    normalized = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        text.alias("text"),
        F.coalesce(count_tokens(text), F.lit(0)).cast("bigint").alias("tokens"),
    )
    segments = (
        _segment_conversations(normalized, budget)
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("reason", *normalized.columns[1:]))
            ).alias("turns")
        )
    )
    return _render_windows(_select_window_spans(segments, budget), budget, template)


def _segment_conversations(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add `segment` and `reason`, copying system and history turns into the later segments of long conversations."""
    segment_size = budget.segment_turns
    long_convs = materialize(
        turns.groupBy("conv_id").count().filter(F.col("count") > segment_size)
    )
    unsplit = turns.withColumns(
        {"segment": F.lit(0).cast("bigint"), "reason": F.lit(_OWN)}
    )
    if long_convs.isEmpty():
        # Partition by conv_id alone so the windows can later be grouped by it without another shuffle.
        return unsplit.repartition("conv_id")
    long_conv_turns = lookup(turns, long_convs, "conv_id", "inner", null_safe=True)
    numbered = add_row_numbers(
        long_conv_turns, ["conv_id"], ["unnumbered", "turn", "role", "text"], "number"
    )
    last_needed_sql = f"if(number = 1 AND role = 'system', count, least(count, number + {budget.history_turns}))"
    segmented = numbered.selectExpr(
        "*",
        f"posexplode(sequence((number - 1) DIV {segment_size}, ({last_needed_sql} - 1) DIV {segment_size})) AS (copy, segment)",
    ).withColumn(
        "reason",
        F.expr(
            f"if(copy = 0, {_OWN}, if(number = 1, {_CARRIED_SYSTEM}, {_CARRIED_HISTORY}))"
        ),
    )
    return anti_join(unsplit, long_convs, "conv_id", null_safe=True).unionByName(
        segmented.select(*unsplit.columns)
    )


def _select_window_spans(segments: DataFrame, budget: WindowBudget) -> DataFrame:
    """Split segments into windows: the `pinned` system turn, history from `since`, and new turns from `first`."""
    with_prefix_sums = segments.selectExpr(
        "*",
        "aggregate(turns.tokens, array(0L), (sums, tokens) -> sums || array(element_at(sums, -1) + tokens)) AS before",
        f"size(filter(turns.reason, reason -> reason != {_OWN})) AS carried",
        f"int(turns[0].role = 'system' AND turns[0].reason != {_CARRIED_HISTORY}) AS pinned",
    )

    def fits_budget(since: str) -> str:
        return (
            f"before[pinned] + before[n + 1] - before[{since}] <= {budget.max_tokens}"
        )

    history_starts_sql = f"""filter(sequence(greatest(0, n - {budget.history_turns}), n), since -> since = n
        OR since >= pinned AND before[n] - before[since] <= {budget.history_tokens} AND {fits_budget("since")})"""
    window_starts_sql = f"""aggregate(
        sequence(carried, size(turns) - 1),
        cast(array() AS array<struct<since: int, first: int>>),
        (opened, n) -> if(
            n > carried AND (n = pinned OR {fits_budget("element_at(opened, -1).since")}),
            opened,
            opened || array(named_struct('since', greatest(pinned, {history_starts_sql}[0]), 'first', n))))"""
    spans_sql = """transform(openings, (opening, n) -> named_struct(
        'since', opening.since, 'first', opening.first, 'stop', coalesce(get(openings, n + 1).first, size(turns))))"""
    return (
        with_prefix_sums.selectExpr("*", f"{window_starts_sql} AS openings")
        .selectExpr("*", f"inline({spans_sql})")
        .selectExpr(
            "conv_id",
            f"segment * {budget.segment_turns} + first - carried AS first_turn",
            "pinned + first - since AS n_repeated",
            "before[pinned] + before[stop] - before[since] AS n_tokens",
            "slice(turns, 1, pinned) || slice(turns, since + 1, stop - since) AS turns",
        )
    )


def _render_windows(
    windows: DataFrame, budget: WindowBudget, template: ChatTemplate
) -> DataFrame:
    def render_turn(turn: Column, index: Column) -> Column:
        return F.struct(
            template.heading(turn["role"]).alias("heading"),
            template.escape(turn["text"]).alias("body"),
            ((turn["role"] == "assistant") & (index >= F.col("n_repeated"))).alias(
                "is_target"
            ),
        )

    loss_spans_sql = f"""aggregate(
        turns,
        named_struct('at', 0L, 'spans', cast(array() AS array<struct<start: bigint, end: bigint>>)),
        (so_far, turn) -> named_struct(
            'at', so_far.at + length(turn.heading) + length(turn.body) + {len(template.end)},
            'spans', if(NOT turn.is_target, so_far.spans, so_far.spans || array(named_struct(
                'start', so_far.at + length(turn.heading),
                'end', so_far.at + length(turn.heading) + length(turn.body))))),
        so_far -> so_far.spans)"""
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["heading"], turn["body"], F.lit(template.end)),
    )
    return windows.withColumn("turns", F.transform("turns", render_turn)).select(
        "conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        (F.col("n_tokens") > budget.max_tokens).alias("over_budget"),
        F.array_join(turn_texts, "").alias("text"),
        F.expr(loss_spans_sql).alias("loss_spans"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and unescape each window's text, adding its `new_turns` and the `targets` covered by its loss mask."""
    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )
    escaped_targets = F.expr(
        "transform(loss_spans, span -> substr(text, int(span.start) + 1, int(span.end - span.start)))"
    )
    return windows.withColumns(
        {
            "new_turns": new_turns,
            "targets": F.transform(escaped_targets, template.unescape),
        }
    )

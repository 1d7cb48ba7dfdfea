"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule rejects documents whose signal, a ratio between 0 and 1, exceeds a cutoff. Cutoffs are chosen
per stratum by hypothesis testing on labelled documents (Angelopoulos et al., "Learn then Test", 2021).
This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmweave.operators.joins import lookup
from firmweave.operators.merge import unique_column_name, expand_struct
from firmweave.operators.ranking import first_per_key
from firmweave.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# SQL expression for each rule's signal, using the columns from `add_text_metrics`. Higher is worse.
SIGNALS = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
# Number of steps in the cutoff grid. This bounds each rule's histogram size regardless of stratum size.
QUANTIZATION_LEVELS = 1_000


@dataclass(frozen=True)
class RiskLimit:
    """Upper bound on the false rejection rate among good documents that pass the base rules.

    With probability `confidence`, the rate is at most `false_rejection` in all strata simultaneously.
    This assumes that each stratum's labelled documents are a random sample of that stratum.
    """

    false_rejection: float = 0.1
    confidence: float = 0.95
    signals: Mapping[str, str] = field(default_factory=SIGNALS.copy)

    def __post_init__(self) -> None:
        if not (
            0 < self.false_rejection < 1 and 0.5 < self.confidence < 1 and self.signals
        ):
            raise ValueError(
                "false_rejection must lie between 0 and 1, confidence between 0.5 and 1, with some signal"
            )


def add_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add full-text metrics and `base_failed`, which flags texts with under 50 words or over 50% repeated words.

    `word_chars` counts code points in words, `n_lines` counts non-blank lines, `n_dup_lines` counts
    those that duplicate an earlier line, and `n_repeat_words` counts words in repeated trigrams.
    Null text is treated as empty and therefore fails. Metrics are computed per row, without a shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics_struct = _let(
        all_words,
        lambda words: _let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return expand_struct(docs, metrics_struct).withColumn(
        "base_failed", F.expr(failure_condition)
    )


def calibrate_cutoffs(
    holdout: DataFrame,
    stratum: str,
    label: str = "quality",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Calibrate a `cutoff` per `stratum` and `rule` from rows with text metrics, labelled 1 (good) or 0 (bad).

    The risk budget is split evenly across rules, and the significance level across all rules and strata
    (Bonferroni correction). A cutoff is valid if an exact binomial test on the good documents above it
    rejects the null hypothesis that its risk exceeds the budget. Risk is non-increasing in the cutoff,
    so any valid cutoff may be chosen. This selects the one that maximises bad minus good documents
    rejected, placed at the midpoint between adjacent observed signal levels.

    Strata with too few labels for a valid cutoff get none. Null is treated as a regular stratum.
    Rows with other labels and rows that fail the base rules are excluded.
    """
    levels = F.create_map(
        *(
            part
            for rule, signal in limit.signals.items()
            for part in (F.lit(rule), _quantize_signal(signal))
        )
    )
    histogram = materialize(
        holdout.filter(F.col(label).isin(0, 1) & ~F.col("base_failed"))
        .select(
            F.col(stratum).alias("stratum"),
            F.col(label).alias("label"),
            F.explode(levels).alias("rule", "level"),
        )
        .groupBy("stratum", "rule", "level")
        .agg(
            F.expr("count_if(label = 1) AS good"), F.expr("count_if(label = 0) AS bad")
        )
    )
    num_tests = max(1, histogram.select("stratum", "rule").distinct().count())
    rule_window = Window.partitionBy("stratum", "rule")
    higher_levels = rule_window.orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates = histogram.select(
        "stratum",
        "rule",
        (
            F.floor((F.col("level") + F.min("level").over(higher_levels)) / 2)
            / QUANTIZATION_LEVELS
        ).alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(higher_levels).alias("good_rejected"),
        F.sum("bad").over(higher_levels).alias("bad_rejected"),
    ).filter("bad_rejected > good_rejected")
    risk = limit.false_rejection / len(limit.signals)
    rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    # At or above the mean the CDF is at least 0.5 and can't be significant, so skip those expensive sums.
    tested = candidates.withColumn(
        "p_value",
        F.when(rejected < n_good * risk, binomial_cdf(rejected, n_good, risk)),
    )
    valid_cutoffs = tested.filter(
        F.col("p_value") <= (1 - limit.confidence) / num_tests
    )
    return first_per_key(
        valid_cutoffs,
        ["stratum", "rule"],
        [F.expr("good_rejected - bad_rejected"), F.desc("cutoff")],
    )


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum: str,
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Add `failed_rules` (rules whose cutoff is exceeded) and `kept` (the row passes all cutoffs and base rules)."""
    join_key = unique_column_name(metrics_df, "_stratum")
    cutoffs_col = unique_column_name(metrics_df, "_cutoffs")
    cutoffs_by_stratum = cutoffs.groupBy(F.col("stratum").alias(join_key)).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
            cutoffs_col
        )
    )
    failed_rules = (
        F.when(
            _quantize_signal(signal) / QUANTIZATION_LEVELS
            > F.try_element_at(cutoffs_col, F.lit(rule)),
            rule,
        )
        for rule, signal in limit.signals.items()
    )
    return (
        lookup(
            metrics_df,
            materialize(cutoffs_by_stratum),
            {stratum: join_key},
            null_safe=True,
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop(cutoffs_col)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability P(X <= `successes`), summed in log space to avoid underflow."""
    log_p0 = trials * F.log1p(F.lit(-probability))

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_cdf = F.greatest(log_pmf, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_pmf - acc["total"]))
        )
        return F.struct(log_pmf.alias("term"), log_cdf.alias("total"))

    summed = F.aggregate(
        F.sequence(F.lit(1), successes),
        F.struct(log_p0.alias("term"), log_p0.alias("total")),
        add_term,
    )
    return F.exp(F.when(successes > 0, summed["total"]).otherwise(log_p0))


def _quantize_signal(signal: str) -> Column:
    return F.ceil(
        F.least(F.greatest(F.expr(signal), F.lit(0.0)), F.lit(1.0))
        * QUANTIZATION_LEVELS
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in higher-order functions."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting the position-suffixed trigrams makes duplicates adjacent."""

    def count_covered_words(entries: Column) -> Column:
        def find_duplicates(keys: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: (keys[i] == F.get(keys, i - 1))
                | (keys[i] == F.get(keys, i + 1)),
            )

        duplicates = _let(
            F.transform(entries, lambda entry: F.substring_index(entry, " ", 3)),
            find_duplicates,
        )
        starts = F.transform(
            duplicates, lambda entry: F.substring_index(entry, " ", -1).cast("int")
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda start: F.sequence(start, start + 2))
                )
            )
        )

    def build_trigram_entry(last_word: Column, i: Column) -> Column:
        return F.concat_ws(" ", words[i], words[i + 1], last_word, i.cast("string"))

    return _let(
        F.sort_array(
            F.transform(F.slice(words, 3, F.size(words)), build_trigram_entry)
        ),
        count_covered_words,
    )

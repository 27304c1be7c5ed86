"""Document quality rules with statistically calibrated thresholds, using only built-in Spark functions.

Fixed thresholds that suit one language can reject most documents in another. Each stratum therefore gets a *slack*
factor that scales the limits of all rules. A slack factor is only eligible if a test on labelled documents shows that
its false rejection rate is low.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column
from statloom.llm.words import WORD_PATTERN, split_words
from statloom.operators.columns import unused_column_prefix
from statloom.operators.joins import join_group_summary
from statloom.plans.lineage import truncate_lineage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
SLACK_FACTORS = tuple(2 ** (step / 4) for step in range(21))


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents whose ``signal / unit`` ratio exceeds ``limit`` times the slack factor."""

    name: str
    signal: str
    unit: str
    limit: float

    def severity(self) -> Column:
        """Return the ratio as a multiple of the limit, or 0 if the denominator is zero or null."""
        return F.coalesce(F.try_divide(self.signal, self.unit) / self.limit, F.lit(0.0))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("capitals", "n_capitals", "word_chars", 0.2),
    Rule("non_letters", "n_non_letters", "word_chars", 0.25),
    Rule("long_words", "word_chars", "n_words", 10),
    Rule("short_words", "n_words", "word_chars", 1 / 3),
)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Elements must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_same_key(item: Column, index: Column) -> Column:
            return key(item) == key(F.get(sorted_items, index))

        return F.filter(
            sorted_items,
            lambda item, index: has_same_key(item, index - 1)
            | has_same_key(item, index + 1),
        )

    return _let(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as integers that pack a hash and a position. Only those with equal hashes are then
    compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed_trigrams = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_duplicates_by_key(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    covered_positions = F.flatten(
        F.transform(
            duplicates,
            lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
        )
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _signals(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
    }


def with_quality_signals(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the count columns used by the quality rules, without a shuffle. All counts are 0 for null or empty text.

    The columns are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``, ``n_capitals`` and
    ``n_non_letters``; ``n_lines`` (lines containing a word); ``n_dup_lines`` (those that duplicate an earlier line);
    and ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` flags texts with fewer than 50 words or with
    more than half of their words in repeated trigrams.
    """
    non_null_text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    temp_col = unused_column_prefix(documents) + "signals"
    words_and_lines = F.struct(
        split_words(non_null_text).alias("words"),
        F.filter(
            F.split(non_null_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )

    def compute_signals(parts: Column) -> Column:
        signals = _signals(non_null_text, parts["words"], parts["lines"])
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in signals.items())
        )

    nested_df = documents.withColumn(temp_col, _let(words_and_lines, compute_signals))
    signals_df = nested_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in nested_df.schema[temp_col].dataType.names
        }
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return signals_df.drop(temp_col).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF, ``P(X <= successes)``, summed term by term in log space."""

    def add_term(acc: Column, count: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - count + 1) / count)
            + math.log(probability / (1 - probability))
        )
        log_total = F.greatest(acc["total"], log_term) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * math.log1p(-probability)
    log_sums = F.aggregate(
        F.sequence(F.lit(1), successes),
        F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
        add_term,
    )
    return F.exp(F.when(successes > 0, log_sums["total"]).otherwise(log_p_zero))


def _get_worst_violation(rules: Sequence[Rule]) -> Column:
    severities = (
        F.struct(rule.severity().alias("severity"), F.lit(rule.name).alias("rule"))
        for rule in rules
    )
    return F.array_max(F.array(*severities))


def calibrate(
    holdout: DataFrame,
    is_good: ColumnLike,
    stratum: ColumnLike,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Select a ``slack`` factor for each ``stratum`` from labelled documents with quality signals.

    With probability at least ``1 - alpha``, no stratum's false rejection rate exceeds ``max_false_rejection`` among
    good documents that pass the base rules. Each slack factor is checked with an exact binomial test, with a Bonferroni
    correction across strata. The slack factors need no correction because they are nested and so form a fixed testing
    sequence from lenient to strict. Among those that pass, the one with the fewest misclassified documents is selected,
    with ties going to the strictest.

    Strata with too few good labels to reach significance are omitted. Null labels are ignored, a null stratum is
    treated as a regular group, and rows are not deduplicated. The result includes the test statistics ``n_good``,
    ``n_good_rejected``, ``n_bad_kept`` and ``p_value``, and each rule's calibrated threshold in ``cutoffs``.
    """
    labelled_df = holdout.filter(~F.col("base_failed") & as_column(is_good).isNotNull())
    severity_df = labelled_df.select(
        stratum, is_good, _get_worst_violation(rules)["severity"]
    ).toDF("stratum", "is_good", "severity")
    counts_df = truncate_lineage(
        severity_df.withColumn("slack", F.explode(F.lit(list(SLACK_FACTORS))))
        .groupBy("stratum", "slack")
        .agg(
            F.count_if("is_good").alias("n_good"),
            F.count_if(F.expr("is_good AND severity > slack")).alias("n_good_rejected"),
            F.count_if(F.expr("NOT is_good AND severity <= slack")).alias("n_bad_kept"),
        )
    )
    n_good = F.col("n_good")
    n_rejected = F.col("n_good_rejected")
    corrected_alpha = alpha / max(counts_df.count() // len(SLACK_FACTORS), 1)
    candidates_df = counts_df.filter(n_rejected < max_false_rejection * n_good)
    significant_df = candidates_df.withColumn(
        "p_value", binomial_tail(n_rejected, n_good, max_false_rejection)
    ).filter(F.col("p_value") <= corrected_alpha)
    best = F.min_by(
        F.struct(*significant_df.columns),
        F.struct(n_rejected + F.col("n_bad_kept"), "slack"),
    ).alias("best")
    cutoffs = F.create_map(
        *(
            entry
            for rule in rules
            for entry in (F.lit(rule.name), F.col("slack") * rule.limit)
        )
    )
    return (
        significant_df.groupBy("stratum")
        .agg(best)
        .select("best.*")
        .withColumn("cutoffs", cutoffs)
    )


def with_quality_decision(
    signals: DataFrame,
    calibration: DataFrame,
    stratum: ColumnLike,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rule`` (the most severely violated rule, or null if there is none) and the ``kept`` flag.

    Only the base rules apply to strata that have no calibration.
    """
    stratum_col, slack_col = (
        unused_column_prefix(signals) + name for name in ("stratum", "slack")
    )
    slack_df = calibration.select("stratum", "slack").toDF(stratum_col, slack_col)
    worst_violation = _get_worst_violation(rules)
    return (
        join_group_summary(
            signals.withColumn(stratum_col, as_column(stratum)), slack_df, [stratum_col]
        )
        .withColumn(
            "failed_rule",
            F.when(
                worst_violation["severity"] > F.col(slack_col), worst_violation["rule"]
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
        .drop(stratum_col, slack_col)
    )

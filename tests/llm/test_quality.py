"""Test quality signals against a pure-Python reference and verify the calibration guarantee."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm import jobs
from statloom.llm.quality import (
    Rule,
    binomial_tail,
    calibrate,
    with_quality_signals,
    with_quality_decision,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_corpus_df,
    preserves_conflicting_columns,
    generate_text,
    split,
    table,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, read_table

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NOISE_RULES = [Rule("noise", "noise", "one", 1.0)]


def reference_signals(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + shift
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for shift in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def create_holdout_df(spark, input_rows: list[tuple]):
    labelled_df = table(
        spark, input_rows, "stratum string, is_good boolean, noise double"
    )
    return labelled_df.withColumns({"one": F.lit(1), "base_failed": F.lit(False)})


def test_signals_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx \n\nx",
        "#* <a> 5%",
        *(generate_text(n, 80, 5) for n in range(20)),
    ]
    actual = collect_sorted(
        with_quality_signals(
            add_conflicting_columns(create_corpus_df(spark, texts), "n_words")
        )
    )
    assert [tuple(row[name] for name in SIGNAL_COLUMNS) for row in actual] == [
        reference_signals(text) for text in texts
    ]
    assert preserves_conflicting_columns(actual)


def test_document_quality_keeps_good_and_drops_low_quality_documents(
    spark, data_dir, sample
):
    result_df = jobs.document_quality(spark, data_dir)
    actual = collect_sorted(result_df)
    labels = read_table(data_dir, "labels").set_index("doc_id").quality
    assert [row[1:7] for row in actual] == [
        reference_signals(text) for text in sample.text
    ]
    assert not any(row.kept and row.base_failed for row in actual)
    decisions = [
        (labels.get(row.doc_id), lang, row.kept)
        for row, lang in zip(actual, sample.lang)
        if not row.base_failed
    ]
    assert np.mean([is_kept for label, _, is_kept in decisions if label == 1]) >= 0.99
    assert (
        np.mean(
            [
                is_kept
                for label, lang, is_kept in decisions
                if label == 0 and lang == "en"
            ]
        )
        <= 0.2
    )


def test_signals_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_executed_plan(
        with_quality_signals(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_binomial_tails_are_exact(spark):
    cases = [(0, 1), (0, 59), (3, 100), (10, 10), (40, 1_000)]
    actual = (
        table(spark, cases, "k bigint, n bigint")
        .select(binomial_tail(F.col("k"), F.col("n"), 0.05))
        .collect()
    )
    expected = [
        sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    assert [row[0] for row in actual] == pytest.approx(expected)


def test_calibrates_cutoffs_only_for_strata_with_enough_labels(spark):
    input_rows = (
        [("tidy", True, 0.5)] * 100
        + [(None, True, 3.9)] * 100
        + [("few", True, 0.5)] * 70
        + [("tidy", None, 9.0)] * 50
    )
    calibration_df = calibrate(
        create_holdout_df(spark, input_rows), "is_good", "stratum", NOISE_RULES
    )
    # 70 good labels are enough for a single stratum, but not after the multiple-testing correction for three strata.
    assert {row.stratum: row.cutoffs["noise"] for row in calibration_df.collect()} == {
        "tidy": 1,
        None: 4,
    }
    unlabelled_df = create_holdout_df(
        spark,
        [
            ("tidy", None, 1.0),
            ("tidy", None, 2.0),
            (None, None, 3.0),
            ("few", None, 99.0),
        ],
    )
    actual = collect_sorted(
        with_quality_decision(
            add_conflicting_columns(unlabelled_df, "slack", "kept"),
            calibration_df,
            "stratum",
            NOISE_RULES,
        ),
        "noise",
    )
    assert [(row.kept, row.failed_rule) for row in actual] == [
        (True, None),
        (False, "noise"),
        (True, None),
        (True, None),
    ]
    assert preserves_conflicting_columns(actual)


def test_false_rejection_bound_holds_when_bad_documents_lower_cutoffs(spark):
    rng = np.random.default_rng(0)
    good_rows = [
        (f"s{n}", True, noise)
        for n in range(20)
        for noise in rng.exponential(size=400).tolist()
    ]
    bad_rows = [
        (f"s{n}", False, noise)
        for n in range(20)
        for noise in rng.uniform(1, 8, 2_000).tolist()
    ]
    actual = calibrate(
        create_holdout_df(spark, good_rows + bad_rows),
        "is_good",
        "stratum",
        NOISE_RULES,
    ).collect()
    assert len(actual) == 20 and all(
        0.002 < math.exp(-row.slack) <= 0.05 for row in actual
    )


def test_handles_empty_corpus(spark):
    signals_df = with_quality_signals(create_corpus_df(spark, []))
    assert (
        with_quality_decision(
            signals_df, calibrate(signals_df, F.lit(True), F.lit("all")), F.lit("all")
        ).count()
        == 0
    )

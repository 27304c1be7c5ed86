"""Test apportionment against a seat-by-seat reference, and source mixes against their targets."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import jobs
from statloom.llm.mixing import (
    compute_capped_targets,
    materialize_mix,
    plan_mix,
    sainte_lague,
    get_source_names,
)
from tests.llm.support import (
    collect_sorted,
    preserves_conflicting_columns,
    generate_text,
    split,
    table,
    add_conflicting_columns,
)
from tests.support import to_sorted_pandas, rows

SCHEMA = "doc_id bigint, source string, text string"


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), max_size=6),
    st.integers(0, 60),
)
def test_sainte_lague_assigns_seats_to_highest_quotients(parties, n_seats):
    seats = [0] * len(parties)
    for _ in range(n_seats):
        if eligible := [
            n for n, (weight, cap) in enumerate(parties) if weight and seats[n] < cap
        ]:
            seats[
                max(eligible, key=lambda n: Fraction(parties[n][0], 2 * seats[n] + 1))
            ] += 1
    assert (
        sainte_lague(
            [weight for weight, _ in parties], n_seats, [cap for _, cap in parties]
        ).tolist()
        == seats
    )


def test_sainte_lague_scales_to_large_seat_counts():
    assert sainte_lague([5, 2, 1], 8 * 10**12 + 1, [10**13] * 3).tolist() == [
        5 * 10**12 + 1,
        2 * 10**12,
        10**12,
    ]


def test_excess_over_caps_is_redistributed():
    assert compute_capped_targets(
        [5, 2, 1, 0], [10, 50, 999, 999], 100
    ) == pytest.approx([10, 50, 40, 0])
    assert compute_capped_targets([1, 1], [10, 20], 100) == pytest.approx([10, 20])


def test_sample_mix_meets_source_targets(spark, data_dir, sample):
    actual = to_sorted_pandas(jobs.source_mix(spark, data_dir), "doc_id")
    assert actual["size"].tolist() == [len(split(text)) for text in sample.text]
    assert actual.taken.between(0, 3 * actual["size"]).all()
    by_source = actual.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    weights = ([5, 2, 1] * 7)[:20]
    assert by_source.target.tolist() == pytest.approx(
        [weight * actual["size"].sum() / sum(weights) for weight in weights]
    )
    assert by_source.taken.tolist() == pytest.approx(
        by_source.target.tolist(), rel=0.002
    )
    assert by_source["size"].equals(by_source.source_size)


def test_hot_source_is_sharded_and_plan_is_deterministic_per_seed(spark):
    input_df = table(
        spark,
        [
            (n, "hot" if n % 5 else "rare", generate_text(n, 5 + n % 60))
            for n in range(500)
        ],
        SCHEMA,
    )
    baseline, repartitioned, reseeded = (
        collect_sorted(plan_mix(df, {"hot": 1, "rare": 9}, shard_rows=50, seed=seed))
        for df, seed in [(input_df, 0), (input_df.repartition(3), 0), (input_df, 1)]
    )
    assert baseline == repartitioned != reseeded
    for source in ("hot", "rare"):
        source_rows = [row for row in baseline if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.005
        )
    assert source_rows[0].target == 3 * source_rows[0].source_size
    assert sum(row.taken % row.size > 0 for row in baseline) <= 2 * 10
    assert all(
        0 <= span.start < span.end <= row.size
        for row in baseline
        for span in row.taken_spans
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    input_rows = [
        (1, "b", "w " * 30),
        (2, None, "x y z"),
        (2, None, "x y z"),
        (None, "É", "u v"),
        (4, "Z", None),
        (5, "b", ""),
    ]
    docs_df = add_conflicting_columns(
        table(spark, input_rows, SCHEMA), "size", "target", "taken"
    )
    assert get_source_names(docs_df) == ["Z", "b", "É", None]
    plan_df = plan_mix(docs_df, {"Z": 5, "b": 1, None: 5})
    expected = [
        (1, 20, 20),
        (2, 18, 9),
        (2, 18, 9),
        (4, 0, 0),
        (5, 20, 0),
        (None, 0, 0),
    ]
    assert [
        (row.doc_id, row.target, row.taken) for row in collect_sorted(plan_df)
    ] == expected and preserves_conflicting_columns(plan_df.collect())
    assert Counter(row.doc_id for row in materialize_mix(plan_df).collect()) == {
        1: 1,
        2: 6,
    }
    assert rows(plan_mix(table(spark, [], SCHEMA), {})) == []

"""Test the column, cleaning, join, reshape and summary operators."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from statloom.operators import cleaning, columns, joins, reshape, summaries
from tests.support import to_sorted_pandas, get_executed_plan, rows, settings

NAN = float("nan")


def test_column_selectors(spark):
    df = spark.createDataFrame(
        [], "name string, kwh_1 double, kwh_2 int, total_kwh double, ok boolean"
    )
    assert (
        columns.columns_starting_with(df, "kwh")
        == columns.columns_matching(df, r"\d$")
        == ["kwh_1", "kwh_2"]
    )
    assert columns.columns_ending_with(df, "kwh") == ["total_kwh"]
    assert (
        columns.columns_containing(df, "kwh")
        == columns.columns_of_type(df, NumericType)
        == columns.between(df, 2, "total_kwh")
    )
    assert columns.between(df, 2, 1) == ["kwh_1", "name"]
    with pytest.raises(ValueError, match="No such column: kwh_3"):
        columns.named(df, ["kwh_1", "kwh_3"])
    with pytest.raises(ValueError, match="position 6"):
        columns.between(df, 1, 6)


def test_normalised_names_are_unique_snake_case():
    raw = [
        "Inspection ID",
        "Facility.Type",
        "HighBP",
        "BMIClass",
        "License #",
        "Côte %",
        "2020",
        "",
        "a_2",
        "A",
        "a",
    ]
    normalised = [
        "inspection_id",
        "facility_type",
        "high_bp",
        "bmi_class",
        "license_number",
        "cote_percent",
        "x2020",
        "x",
    ]
    assert columns.normalise_names(raw) == [*normalised, "a_2", "a", "a_3"]


def test_align_to_schema_and_union_by_name(spark):
    df = spark.createDataFrame(
        [("1", "x"), ("junk", "y")], "`a.b` string, extra string"
    )
    assert rows(columns.align_to_schema(df, "c double, `a.b` int", fill=0)) == [
        (0.0, 1),
        (0.0, None),
    ]
    assert rows(cleaning.union_by_name([df.select("extra"), spark.range(1)])) == [
        ("x", None),
        ("y", None),
        (None, 0),
    ]


def test_null_nan_and_unparseable_numbers_are_treated_as_missing(spark):
    df = spark.createDataFrame(
        [(" 1", 2.0), ("NaN", 2.0), ("1", NAN), (None, 2.0), ("8d", 2.0)],
        "a string, b double",
    )
    assert rows(cleaning.filter_numeric_rows(df, ["a", "b"])) == [(1.0, 2.0)]
    assert rows(cleaning.coerce_numbers(df, ["a", "b"])) == [
        (1.0, 2.0),
        (1.0, None),
        *[(None, 2.0)] * 3,
    ]


@pytest.fixture(scope="module")
def sides(spark):
    left = [
        (1, "a", "l1"),
        (1, "a", "l2"),
        (2, "b", "l3"),
        (5, "e", "l4"),
        (None, "a", "l5"),
    ]
    right = [
        (1, "a", "r1"),
        (1, "a", "r2"),
        (2, "b", "r3"),
        (3, "c", "r4"),
        (None, "a", "r5"),
    ]
    return spark.createDataFrame(
        left, "k int, j string, v string"
    ), spark.createDataFrame(right, "key int, j string, v string")


def test_join_coalesces_keys_and_suffixes_conflicting_columns(sides):
    join_keys = {"k": "key", "j": "j"}
    full_join_df = joins.join(*sides, join_keys, "full")
    assert full_join_df.columns == ["k", "j", "v_x", "v_y"]
    assert {
        (3, "c", None, "r4"),
        (5, "e", "l4", None),
        (None, "a", "l5", None),
        (None, "a", None, "r5"),
    } < set(rows(full_join_df))
    assert (None, "a", "l5", "r5") in rows(
        joins.join(*sides, join_keys, match_nulls=True)
    )
    assert [row[2] for row in rows(joins.join(*sides, join_keys, "semi"))] == [
        "l1",
        "l2",
        "l3",
    ]
    assert [row[2] for row in rows(joins.join(*sides, join_keys, "anti"))] == [
        "l4",
        "l5",
    ]
    assert joins.resolve_join_keys(*sides, None) == {"j": "j", "v": "v"}
    with pytest.raises(ValueError, match="at least one key"):
        joins.join(sides[0].select("k"), sides[1].select("key"))


@pytest.mark.parametrize("by", [{"k": "key", "j": "j"}, "j", None])
def test_join_audit_matches_actual_row_counts(sides, by):
    audit = {
        row.join_type: row.n_rows for row in joins.join_audit(*sides, by).collect()
    }
    assert audit == {
        how: joins.join(*sides, by, how).count() for how in joins.KEEPS_UNMATCHED
    }


def test_join_group_summary_uses_skew_join_for_large_summary(spark):
    facts = spark.range(60_000, numPartitions=8).withColumn(
        "k", F.expr("if(id % 3 = 0, -1, id)")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        joined = joins.join_group_summary(
            facts, facts.groupBy("k").count(), ["k"], row_weight=100
        )
        assert to_sorted_pandas(joined).groupby("count").size().to_dict() == {
            1: 40_000,
            20_000: 20_000,
        }
        assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_salts_hot_keys_without_adaptive_execution(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 250)
    facts = spark.range(6_000, numPartitions=8).withColumn(
        "k", F.expr("if(id % 3 = 0, 0, nullif(id, 7))")
    )
    lookup_df = spark.range(0, 6_000, 2).selectExpr("id AS code", "-id AS _salt")
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16}
    ):
        joined = joins.lookup(facts, lookup_df, {"k": "code"}, how, row_weight=1_000)
        assert rows(joined) == rows(joins.join(facts, lookup_df, {"k": "code"}, how))
        assert (
            max(n for _, n in joined.groupBy(F.spark_partition_id()).count().collect())
            < 1_200
        )


def test_compare_tables(spark):
    before = spark.createDataFrame(
        [(1, 5, 1), (2, 5, None), (3, 9, 9)], "k int, a int, b int"
    )
    after = spark.createDataFrame([(1, 7, 1), (2, 4, 3)], "k int, a int, b int")
    result = joins.compare_tables(before, after, ["k"], ["a", "b"])
    assert rows(result) == [("a", 2, 2, 1), ("b", 1, 0, 0), ("overall", 3, 2, 1)]


def test_pivots_round_trip_and_reject_duplicate_keys(spark):
    wide_df = spark.createDataFrame(
        [("north", 1, None), ("south", 3, 4)], "place string, `2018` int, `2019.h1` int"
    )
    long_df = reshape.pivot_longer(wide_df, wide_df.columns[1:], "year")
    assert long_df.count() == 4
    round_trip_df = reshape.pivot_wider(long_df, "year", "value")
    assert (round_trip_df.columns, rows(round_trip_df)) == (
        wide_df.columns,
        rows(wide_df),
    )
    with pytest.raises(PySparkException, match="several values"):
        reshape.pivot_wider(long_df.union(long_df), "year", "value").collect()
    with pytest.raises(ValueError, match="different values"):
        reshape.collect_sorted_levels(spark.range(10), "id", max_levels=9)


def test_nest_round_trips_with_and_without_pagination(spark, any_slicing):
    df = spark.range(200).selectExpr(
        "nullif(id % 3, 0) AS g", "id % 50 AS a", "nullif(id % 2, 0) AS b"
    )
    assert rows(reshape.unnest(reshape.nest(df, ["g"], ["a", "b"]), "data")) == rows(df)
    pages = reshape.nest(df, ["g"], ["a", "b"], page_rows=30)
    assert [len(row[2]) for row in rows(pages.filter("g IS NULL"))] == [30, 30, 7]
    assert rows(reshape.unnest(pages.drop("page"), "data")) == rows(df)


def test_frequencies_break_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(10, "b", None), (9, "B", None), (None, "", None), (None, None, None)],
        "k int, t string, e int",
    )
    assert rows(summaries.most_common_values(df, df.columns)) == [
        ("e", None, 0, 4, 1),
        ("k", "9", 1, 2, 3),
        ("t", "", 1, 1, 4),
    ]
    assert rows(summaries.most_common_values(df.limit(0), ["k"])) == [
        ("k", None, 0, 0, 0)
    ]
    assert rows(summaries.most_frequent(df, "k")) == [(9, 1, 0.5)]
    assert rows(summaries.with_share(summaries.count_by(df, "k"), "n")) == [
        (9, 1, 0.25),
        (10, 1, 0.25),
        (None, 2, 0.5),
    ]


def test_stacked_bar_segments_sum_weights(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2), ("a", "y", 1), ("b", "y", 5)],
        "bar string, fill string, w int",
    )
    result = summaries.stacked_bar_segments(df, ["bar"], "fill", weight="w")
    assert rows(result) == [
        ("a", "x", 1, 0.25, 0, 1),
        ("a", "y", 3, 0.75, 1, 4),
        ("b", "y", 5, 1.0, 0, 5),
    ]


def test_profile_preserves_precision_of_large_nearby_values(spark):
    records = [
        (10**15 + i, 2**60 + i, NAN if i else 1.0, "" if i else None) for i in range(5)
    ]
    df = spark.createDataFrame(
        records, "block long, wide long, `one.value` double, note string"
    )
    profile = to_sorted_pandas(summaries.profile_columns(df), "position").set_index(
        "column_name"
    )
    assert profile.sd_value["block"] == pytest.approx(2.5**0.5)
    assert profile.n_distinct.tolist() == [5, 5, 1, 1]
    assert profile.n_missing.tolist() == [0, 0, 4, 1]
    assert profile.sd_value.isna().tolist() == [False, False, True, True]
    assert rows(summaries.profile_columns(df.limit(0), ["note"]))[0][:6] == (
        "note",
        4,
        "text",
        0,
        0,
        0,
    )

"""Tests for string and date functions. Results must not be affected by DST in the session time zone."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from statloom.functions import dates, strings
from tests.support import evaluate_expression


def test_whitespace_functions_handle_unicode_whitespace(spark):
    texts = ["  a \t\n b c\u3000", " \r\n", "", None, "a b"]
    assert evaluate_expression(
        spark, strings.normalize_whitespace("x"), texts, "string"
    ) == ["a b c", "", "", None, "a b"]
    assert evaluate_expression(spark, strings.trim_space("x"), texts, "string") == [
        "a \t\n b c",
        "",
        "",
        None,
        "a b",
    ]


def test_long_strings_are_not_truncated(spark):
    text = " good" + " " * 300_000 + "good\n"
    assert evaluate_expression(spark, strings.trim_space("x"), [text], "string") == [
        text.strip()
    ]
    assert evaluate_expression(
        spark, strings.replace_first("x", "good", "ok"), [text], "string"
    ) == [text.replace("good", "ok", 1)]


def test_regex_functions(spark):
    texts = ["a1 b22\nc3", "none", None]
    assert evaluate_expression(
        spark, strings.replace_first("x", r"([a-z])\d+|zz", "<$1>"), texts, "string"
    ) == ["<a> b22\nc3", "none", None]
    assert evaluate_expression(
        spark, strings.extract_first("x", r"\d+"), texts, "string"
    ) == ["1", None, None]
    assert evaluate_expression(
        spark, strings.extract_all("x", r"(\d)+"), texts, "string"
    ) == [["1", "22", "3"], [], None]
    assert evaluate_expression(
        spark, strings.count_matches("x", r"\d"), texts, "string"
    ) == [4, 0, None]


def test_title_case_concat_and_substring(spark):
    assert evaluate_expression(
        spark, strings.title_case("x"), ["tal-miruq o'NEIL 3m élan"], "string"
    ) == ["Tal-Miruq O'Neil 3M Élan"]
    assert evaluate_expression(
        spark,
        strings.concat_with_null_placeholder("x", F.lit(1), separator="-"),
        ["a", None],
        "string",
    ) == ["a-1", "NA-1"]
    assert evaluate_expression(
        spark,
        strings.substring_between("x", 3, 5),
        ["abcdefg", "abc", "", None],
        "string",
    ) == ["cde", "c", "", None]
    assert evaluate_expression(
        spark, strings.substring_between("x", -3, -2), ["abcdefg", "ab"], "string"
    ) == ["ef", "a"]


def test_parse_date_requires_valid_date_in_expected_format(spark):
    valid = {
        "3/1/2020": date(2020, 3, 1),
        "03/01/2020": date(2020, 3, 1),
        "2/29/2020": date(2020, 2, 29),
    }
    invalid = [
        None,
        "",
        "2/29/2021",
        "13/1/2020",
        "0/1/2020",
        "3/1/20",
        "2020-03-01",
        " 3/1/2020",
        "3/1/2020\n",
        "1/1/0000",
    ]
    assert evaluate_expression(
        spark, dates.parse_date("x"), [*valid, *invalid], "string"
    ) == [*valid.values(), *[None] * len(invalid)]
    assert evaluate_expression(
        spark,
        dates.parse_date("x", "%-d. %B %Y"),
        ["5. March 2021", "5. Marz 2021"],
        "string",
    ) == [date(2021, 3, 5), None]
    with pytest.raises(ValueError, match="Unknown codes"):
        dates.parse_date("x", "%Q")


def test_timestamps_in_dst_gap_preserve_wall_clock_time(spark):
    parsed = dates.parse_timestamp("x", "%Y-%m-%d %H:%M", "%b %-d, %Y %H:%M:%S")
    texts = [
        "2021-03-14 02:30",
        "Sep 5, 1960 14:30:45",
        "2021-03-14 24:00",
        "2021-3-14 10:00",
    ]
    assert evaluate_expression(spark, parsed, texts, "string") == [
        datetime(2021, 3, 14, 2, 30),
        datetime(1960, 9, 5, 14, 30, 45),
        None,
        None,
    ]
    assert evaluate_expression(
        spark, dates.format_datetime(parsed, "%a %d %b at %H:%M"), texts[:1], "string"
    ) == ["Sun 14 Mar at 02:30"]
    assert evaluate_expression(
        spark,
        dates.time_between(F.lit(date(2021, 3, 15)), parsed, "hours"),
        texts[:1],
        "string",
    ) == [-21.5]


def test_date_truncation_formatting_and_construction(spark):
    days = [date(2023, 5, 1), date(2023, 5, 14), date(2023, 5, 20)]
    assert evaluate_expression(spark, dates.floor_date("x", "week"), days, "date") == [
        date(2023, 4, 30),
        days[1],
        days[1],
    ]
    assert (
        evaluate_expression(spark, dates.floor_date("x", "month"), days, "date")
        == [days[0]] * 3
    )
    assert evaluate_expression(
        spark, dates.format_datetime("x", "%A, %B %d, %Y"), days[:1], "date"
    ) == ["Monday, May 01, 2023"]
    february_date = dates.date_from_parts(F.lit(2023), F.lit(2), "x")
    assert evaluate_expression(spark, february_date, [28, 29, 0, None], "int") == [
        date(2023, 2, 28),
        None,
        None,
        None,
    ]


def test_hhmm_conversion_and_clock_diff(spark):
    assert evaluate_expression(
        spark, dates.hhmm_to_minutes("x"), [0, 5, 845, 2400, 860, 2401, -5], "int"
    ) == [
        0,
        5,
        525,
        1440,
        None,
        None,
        None,
    ]
    diff_across_midnight = dates.nearest_clock_diff(
        F.lit(23 * 60), F.lit(60), F.col("x")
    )
    assert evaluate_expression(
        spark, diff_across_midnight, [0, 840, 841, -600], "int"
    ) == [120, 120, 1560, -1320]

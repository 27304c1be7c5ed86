"""Daily case counts that districts report and later revise. Jobs include all revisions unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import floor_date, parse_date
from statloom.functions.numeric import safe_ratio
from statloom.operators import columns
from statloom.operators.bootstrap import bootstrap_mean
from statloom.operators.joins import paired_differences
from statloom.operators.ordering import with_lag
from statloom.operators.reshape import pivot_longer
from statloom.sources.catalog import SCHEMAS, load_table
from statloom.streaming.maintained import StreamingJob

AGE_PREFIX = "age_"
DISTRICT_DAY_KEYS = ("district_id", "case_day")


def with_case_day(reports: DataFrame) -> DataFrame:
    """Add ``case_day`` by parsing ``case_date``. Invalid dates become null."""
    return reports.withColumn("case_day", parse_date("case_date"))


def _load_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_case_day(load_table(spark, data_dir, "daily_cases"))


def cases_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and mean daily cases per year. Reports with no valid date are grouped under a null year."""
    return (
        _load_case_reports(spark, data_dir)
        .groupBy(F.year("case_day").alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("case_day").alias("first_date"),
            F.max("case_day").alias("last_date"),
            F.avg("total").alias("mean_total"),
        )
    )


def cases_sex_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals across districts, and female minus male cases for reports where both are non-null."""
    gap = F.col("female").cast("bigint") - F.col("male")
    sum_exprs = [F.sum(name).alias(name) for name in ("total", "female", "male", "gap")]
    # Pre-aggregate by the raw date string so that each distinct string is parsed once, rather than once per report.
    partial_sums = (
        load_table(spark, data_dir, "daily_cases")
        .withColumn("gap", gap)
        .groupBy("case_date")
        .agg(*sum_exprs)
    )
    return (
        with_case_day(partial_sums)
        .dropna(subset="case_day")
        .groupBy("case_day")
        .agg(*sum_exprs)
    )


def cases_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly case totals and the relative change from the previous reported week.

    Weeks start on Sunday. Only the latest report for each district and day is included.
    """
    latest = latest_reports(load_table(spark, data_dir, "daily_cases"))
    weekly_totals = latest.groupBy(
        floor_date("case_day", "week").alias("week_start")
    ).agg(F.sum("total").alias("total"))
    change = safe_ratio(F.col("total") - F.col("previous_total"), "previous_total")
    return with_lag(weekly_totals, ["total"], ["week_start"]).withColumn(
        "relative_change", change
    )


def cases_by_age_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the age columns to one row per report and age group, with labels such as ``18-29``."""
    reports = _load_case_reports(spark, data_dir)
    return pivot_longer(
        reports,
        columns.columns_starting_with(reports, AGE_PREFIX),
        names_to="age_group",
        values_to="cases",
        keep=DISTRICT_DAY_KEYS,
        rename=lambda name: name.removeprefix(AGE_PREFIX).replace("_", "-"),
    )


def cases_yearly_bootstrap(
    spark: SparkSession, data_dir: str, replicates: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return each year's mean daily case count with its bootstrap standard error and 95% confidence interval."""
    totals = (
        _load_case_reports(spark, data_dir)
        .select(F.year("case_day").alias("year"), "total")
        .dropna()
    )
    return bootstrap_mean(
        totals, "total", ["year"], replicates, seed
    ).withColumnRenamed("estimate", "mean_total")


def cases_revision_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each count column between the first and last report for each district and day."""
    reports = _load_case_reports(spark, data_dir).dropna(subset="case_day")
    count_columns = columns.between(reports, "total", "age_unknown")
    report = F.struct("reported_at", *count_columns)
    versions = reports.groupBy(*DISTRICT_DAY_KEYS).agg(
        F.min(report).alias("first"), F.max(report).alias("last")
    )
    return paired_differences(versions, "first", "last", count_columns)


def latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame to the latest report for each district and day.

    Ties on ``reported_at`` are broken in favour of the larger counts.
    """
    latest = F.max(F.struct("reported_at", "total", "female", "male"))
    valid_reports = with_case_day(reports).dropna(subset="case_day")
    return (
        valid_reports.groupBy(*DISTRICT_DAY_KEYS)
        .agg(latest.alias("latest"))
        .select(*DISTRICT_DAY_KEYS, "latest.*")
    )


def latest_report_feed() -> StreamingJob:
    """Build a streaming job that updates :func:`latest_reports`, handling out-of-order reports and revisions."""
    return StreamingJob(SCHEMAS["daily_cases"], latest_reports, DISTRICT_DAY_KEYS)

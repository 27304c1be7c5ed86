"""Input data, train/test splits and random sampling for the salary models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.conditional import recode
from statloom.operators.cleaning import filter_numeric_rows, union_by_name
from statloom.operators.joins import join_group_summary
from statloom.operators.sampling import sample_rows, sampling_distribution
from statloom.operators.splits import SplitPlan, plan_split
from statloom.sources.catalog import load_table

KEY = "report_id"
PAY = "total_comp"
DEGREE_COLUMNS = (
    "deg_masters",
    "deg_bachelors",
    "deg_doctorate",
    "deg_highschool",
    "deg_somecollege",
)
RACE_COLUMNS = ("race_asian", "race_white", "race_multi", "race_black", "race_hispanic")
# Salary, stock and bonus sum to total pay, so they are excluded to avoid target leakage.
PREDICTORS = (
    "years_experience",
    "time_with_company",
    *DEGREE_COLUMNS,
    *RACE_COLUMNS,
    "age",
    "height",
    "zodiac",
    "sat",
    "gpa",
)
TEST_FRACTION = 0.2
FOLDS = 5


def load_complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the salary reports that have numeric values for pay and all predictors."""
    reports = filter_numeric_rows(
        load_table(spark, data_dir, "salaries"), [PAY, *PREDICTORS]
    )
    return reports.select(KEY, "gender", PAY, *PREDICTORS)


def is_female() -> Column:
    """Encode gender by exact match: 1 for ``Female``, 0 for ``Male`` and null otherwise."""
    return recode("gender", {"Male": 0, "Female": 1})


def make_pay_split(reports: DataFrame, seed: int) -> SplitPlan:
    """Build the train/test split and cross-validation folds for the pay models."""
    return plan_split(reports, KEY, TEST_FRACTION, seed, folds=FOLDS)


def make_gender_split(reports: DataFrame, seed: int) -> SplitPlan:
    """Build the train/test split for the gender models, stratified by gender."""
    return plan_split(
        reports, KEY, TEST_FRACTION, seed, stratify=is_female(), purpose="gender"
    )


def salary_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each complete report's test flag and fold for the pay models, and its test flag for the gender models."""
    reports = load_complete_reports(spark, data_dir)
    pay_split = make_pay_split(reports, seed)
    gender_split = make_gender_split(reports, seed)
    return reports.select(
        KEY,
        pay_split.is_test.alias("is_test"),
        pay_split.fold.alias("fold"),
        gender_split.is_test.alias("is_gender_test"),
    )


def _load_reported_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_numeric_rows(load_table(spark, data_dir, "salaries"), [PAY]).select(
        KEY, PAY
    )


def salary_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw two independent random samples of reports with numeric pay, one without and one with replacement."""
    pay = _load_reported_pay(spark, data_dir)
    return union_by_name(
        sample_rows(pay, KEY, size, 2 * seed + replace, replace).select(
            F.lit(replace).alias("with_replacement"),
            F.col("draw").cast("int"),
            KEY,
            PAY,
        )
        for replace in (False, True)
    )


def salary_sampling_distribution(
    spark: SparkSession,
    data_dir: str,
    size: int = 100,
    replicates: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Simulate the sampling distribution of mean pay to show how sample means vary around the population mean."""
    pay = _load_reported_pay(spark, data_dir)
    means = sampling_distribution(pay, KEY, F.avg(PAY), size, replicates, seed)
    return join_group_summary(
        means, pay.agg(F.avg(PAY).alias("population_mean"))
    ).selectExpr(
        "replicate",
        "n",
        "statistic AS sample_mean",
        "population_mean",
        "mean AS mean_of_means",
        "sd AS sd_of_means",
    )

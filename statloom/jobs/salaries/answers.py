"""Descriptive statistics for the salary survey: distributions, most frequent answers and group comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.conditional import if_else
from statloom.functions.strings import title_case
from statloom.functions.values import nan_to_null, to_number
from statloom.jobs.salaries.population import PAY
from statloom.operators.cleaning import coerce_numbers
from statloom.operators.columns import clean_column_names
from statloom.operators.distributions import density, histogram
from statloom.operators.normality import qq_points, shapiro_wilk
from statloom.operators.ordering import report_rank
from statloom.operators.quantiles import describe
from statloom.operators.reshape import pivot_longer, pivot_wider
from statloom.operators.summaries import most_common_values, most_frequent
from statloom.plans.placement import create_small_df
from statloom.sources.catalog import load_table

MEASURE_COLUMNS = ("height", PAY, "age")
QUESTION_COLUMNS = (
    "company",
    "title",
    "location",
    "gender",
    "race",
    "education",
    "zodiac",
)
EMPLOYERS = ("vorqel", "zunthara", "tal-miruq", "brelmix labs")
ROLES = ("software engineer", "data scientist", "product manager")


def _unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = coerce_numbers(load_table(spark, data_dir, "salaries"), MEASURE_COLUMNS)
    return pivot_longer(reports, MEASURE_COLUMNS, "variable", keep=[])


def salary_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms of height, pay and age, using equal-width bins over each variable's range."""
    return histogram(_unpivot_measures(spark, data_dir), "value", bins, ["variable"])


def salary_densities(
    spark: SparkSession, data_dir: str, bandwidth: str | float = "scott"
) -> DataFrame:
    """Compute kernel density estimates of height, pay and age."""
    return density(
        _unpivot_measures(spark, data_dir), "value", ["variable"], bandwidth=bandwidth
    )


def salary_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for every height, pay and age value."""
    return qq_points(_unpivot_measures(spark, data_dir), "value", ["variable"])


def salary_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on height, pay and age, without sampling."""
    test_results = shapiro_wilk(
        _unpivot_measures(spark, data_dir), "value", ["variable"]
    )
    all_measures = create_small_df(spark, zip(MEASURE_COLUMNS), "variable string").join(
        test_results, "variable", "left"
    )
    return all_measures.fillna({"n": 0, "p_reliable": False})


def _load_pay_for_comparison(
    spark: SparkSession, data_dir: str, companies: Sequence[str], titles: Sequence[str]
) -> DataFrame:
    reports = load_table(spark, data_dir, "salaries").withColumns(
        {name: F.lower(name) for name in ("company", "title")}
    )
    filtered = reports.filter(
        F.col("company").isin(*companies) & F.col("title").isin(*titles)
    )
    return coerce_numbers(filtered.select("company", "title", PAY), [PAY])


def _title_case_labels(df: DataFrame) -> DataFrame:
    return df.withColumns({name: title_case(name) for name in ("company", "title")})


def salary_by_company_title(
    spark: SparkSession,
    data_dir: str,
    companies: Sequence[str] = EMPLOYERS,
    titles: Sequence[str] = ROLES,
) -> DataFrame:
    """Compute summary and box plot statistics of pay by company and title, ranked by mean pay.

    ``companies`` and ``titles`` must be lowercase.
    """
    return (
        _title_case_labels(
            describe(
                _load_pay_for_comparison(spark, data_dir, companies, titles),
                PAY,
                ["company", "title"],
            )
        )
        .drop("n_distinct", "min", "max")
        .withColumnsRenamed(
            {"mean": "mean_comp", "sd": "sd_comp", "median": "median_comp"}
        )
        .withColumn("mean_rank", report_rank(F.desc("mean_comp"), "company", "title"))
    )


def salary_title_company_table(
    spark: SparkSession,
    data_dir: str,
    companies: Sequence[str] = EMPLOYERS,
    titles: Sequence[str] = ROLES,
) -> DataFrame:
    """Pivot mean pay into one row per title and one column per company."""
    means = (
        _load_pay_for_comparison(spark, data_dir, companies, titles)
        .groupBy("title", "company")
        .agg(F.avg(PAY).alias("mean"))
    )
    return clean_column_names(
        pivot_wider(means, "company", "mean", companies)
    ).withColumn("title", title_case("title"))


def survey_most_common_answers(
    spark: SparkSession, data_dir: str, questions: Sequence[str] = QUESTION_COLUMNS
) -> DataFrame:
    """Return the most frequent answer to each categorical question, with counts of missing and distinct answers."""
    answers = most_common_values(load_table(spark, data_dir, "salaries"), questions)
    return answers.withColumnsRenamed(
        {"column_name": "question", "top_value": "top_answer"}
    )


def survey_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data scientists with all other non-null titles on tenure, education, gender and height."""
    cohort = if_else(F.col("title") == "Data Scientist", "data_science", "other")
    reports = (
        load_table(spark, data_dir, "salaries")
        .dropna(subset="title")
        .withColumn("cohort", cohort)
    )
    stats = (
        reports.withColumn("inches", to_number("height"))
        .groupBy("cohort")
        .agg(
            F.count("*").alias("n"),
            F.avg(nan_to_null("time_with_company")).alias("mean_tenure"),
            F.count_if(F.col("gender") == "Female").alias("n_female"),
            F.count_if(F.col("gender") == "Male").alias("n_male"),
            F.avg("inches").alias("mean_height"),
            F.stddev_samp("inches").alias("sd_height"),
            (F.count("height") - F.count("inches")).alias("n_bad_height"),
        )
    )
    education = most_frequent(reports, "education", ["cohort"]).selectExpr(
        "cohort", "education AS top_education"
    )
    return stats.join(education, "cohort", "left").select(
        *stats.columns[:3], "top_education", *stats.columns[3:]
    )

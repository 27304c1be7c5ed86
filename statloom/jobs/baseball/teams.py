"""Team and league statistics. Missing values are treated as 0.

Stints are first aggregated to one row per team and year, so a team or league window partition holds only yearly rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.aggregates import (
    best,
    count_distinct_with_null,
    first_by,
    last_by,
    rate,
    sum_or_zero,
)
from statloom.functions.binning import cut
from statloom.functions.conditional import level_code
from statloom.functions.numeric import per_unit
from statloom.operators.ordering import top_k_per_group
from statloom.operators.summaries import stacked_bar_segments
from statloom.sources.catalog import load_table

# Era bin edges and labels. The first edge is the lower bound; each later edge is the last year of an era.
ERA_EDGES = (0, 1899, 1949, 1999, 2023)
ERA_NAMES = ("Before 1900", "1900-1949", "1950-1999", "2000 or later")


def _aggregate_team_seasons(
    spark: SparkSession, data_dir: str, *extra_keys: str
) -> DataFrame:
    sum_exprs = [
        sum_or_zero(column).alias(column)
        for column in ("w", "l", "r", "ra", "hr", "so", "bb")
    ]
    return (
        load_table(spark, data_dir, "player_seasons")
        .groupBy("team_id", "year_id", *extra_keys)
        .agg(*sum_exprs)
    )


def league_home_run_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total home runs and the leading team per league and year, with the mean of the league's leading totals."""
    return (
        _aggregate_team_seasons(spark, data_dir, "lg_id")
        .groupBy("year_id", "lg_id")
        .agg(
            F.count("*").alias("n_teams"),
            F.sum("hr").alias("total_hr"),
            best("hr", "team_id").alias("leader"),
        )
        .selectExpr(
            "year_id",
            "lg_id",
            "n_teams",
            "total_hr",
            "leader.label AS leader_team",
            "leader.score AS leader_hr",
        )
        .withColumn(
            "mean_leader_hr", F.avg("leader_hr").over(Window.partitionBy("lg_id"))
        )
    )


def team_best_seasons(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return each team's ``top_n`` seasons by wins and their mean wins, breaking ties by earliest year."""
    return (
        top_k_per_group(
            _aggregate_team_seasons(spark, data_dir),
            top_n,
            [F.desc("w"), "year_id"],
            ["team_id"],
        )
        .selectExpr("team_id", "place", "year_id", "w AS wins", "l AS losses")
        .withColumn("mean_top_wins", F.avg("wins").over(Window.partitionBy("team_id")))
    )


def team_history(
    spark: SparkSession,
    data_dir: str,
    ratio_years: tuple[int, int] = (1982, 2000),
    power_home_runs: int = 200,
) -> DataFrame:
    """Summarize each team's year range, record, highest and lowest scoring years, best run ratio and power seasons."""

    def collect_matching_years(runs_column: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("r") == F.col(runs_column), F.col("year_id")))
        )

    team_window = Window.partitionBy("team_id")
    is_power_season = F.col("hr") >= power_home_runs
    return (
        _aggregate_team_seasons(spark, data_dir)
        .withColumns(
            {
                "most_runs": F.max("r").over(team_window),
                "fewest_runs": F.min("r").over(team_window),
            }
        )
        .groupBy("team_id")
        .agg(
            F.min("year_id").alias("first_year"),
            F.max("year_id").alias("last_year"),
            F.count("*").alias("n_seasons"),
            F.sum("w").alias("wins"),
            F.sum("l").alias("losses"),
            collect_matching_years("most_runs").alias("most_runs_years"),
            collect_matching_years("fewest_runs").alias("fewest_runs_years"),
            F.max(
                F.when(F.col("year_id").between(*ratio_years), per_unit("r", "ra"))
            ).alias("best_run_ratio"),
            F.count_if(is_power_season).alias("n_power_seasons"),
            F.median(F.when(is_power_season, F.col("w"))).alias("median_power_wins"),
        )
    )


def team_seasons_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked bar segments of winning and non-winning team seasons per era, with mean strikeouts and walks."""
    seasons = (
        _aggregate_team_seasons(spark, data_dir)
        .withColumns(
            {
                "era": cut("year_id", ERA_EDGES, ERA_NAMES),
                "winning_record": F.col("w") > F.col("l"),
            }
        )
        .withColumn("era_order", level_code("era", ERA_NAMES))
    )
    mean_exprs = [F.avg("so").alias("mean_strikeouts"), F.avg("bb").alias("mean_walks")]
    return stacked_bar_segments(
        seasons, ["era", "era_order"], "winning_record", extra=mean_exprs
    ).select(
        "era",
        "era_order",
        "winning_record",
        "n",
        "share",
        "stack_low",
        "stack_high",
        "mean_strikeouts",
        "mean_walks",
    )


def team_league_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's first and last league, distinct league count and share of winning seasons."""
    leagues = (
        load_table(spark, data_dir, "player_seasons")
        .select("team_id", "year_id", "lg_id")
        .distinct()
        .groupBy("team_id")
        .agg(
            first_by("lg_id", "year_id", "lg_id").alias("first_league"),
            last_by("lg_id", "year_id", "lg_id").alias("last_league"),
            count_distinct_with_null("lg_id").alias("n_leagues"),
        )
    )
    winning_shares = (
        _aggregate_team_seasons(spark, data_dir)
        .groupBy("team_id")
        .agg(rate(F.expr("w > l")).alias("winning_share"))
    )
    return leagues.join(winning_shares, "team_id")

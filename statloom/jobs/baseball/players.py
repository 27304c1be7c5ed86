"""Career and season statistics for baseball players. A season aggregates a player's stints within one year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.aggregates import best, strict_sum, sum_or_zero
from statloom.functions.numeric import safe_ratio
from statloom.operators.ordering import top_k_per_group, with_row_number
from statloom.operators.reshape import nest, unnest
from statloom.plans.placement import broadcast_if_small
from statloom.sources.catalog import load_table

NAME_COLUMNS = ("name_first", "name_last")
STINTS_PER_PAGE = 10_000


def career_milestones(
    spark: SparkSession,
    data_dir: str,
    home_runs: int = 300,
    stolen_bases: int = 300,
    wins: int = 300,
    strikeouts: int = 3_000,
) -> DataFrame:
    """Return players whose career totals meet both batting thresholds or both pitching thresholds.

    A total with any missing input is null and does not meet its threshold.
    """
    pitching_stint_count = F.count(F.coalesce("w", "pitch_so"))
    career_totals = (
        load_table(spark, data_dir, "player_seasons")
        .groupBy("player_id")
        .agg(
            strict_sum("hr").alias("home_runs"),
            strict_sum("sb").alias("stolen_bases"),
            F.when(F.count("w") == pitching_stint_count, F.sum("w")).alias("wins"),
            F.when(
                F.count("pitch_so") == pitching_stint_count, F.sum("pitch_so")
            ).alias("strikeouts"),
        )
    )
    total_columns = ("home_runs", "stolen_bases", "wins", "strikeouts")
    milestones = career_totals.selectExpr(
        "player_id",
        f"""stack(2, 'batting', home_runs, stolen_bases, NULL, NULL, 'pitching', NULL, NULL, wins, strikeouts)
            AS (milestone, {", ".join(total_columns)})""",
    ).filter(
        ((F.col("home_runs") >= home_runs) & (F.col("stolen_bases") >= stolen_bases))
        | ((F.col("wins") >= wins) & (F.col("strikeouts") >= strikeouts))
    )
    with_player_names = milestones.join(
        load_table(spark, data_dir, "players"), "player_id", "left"
    )
    return with_player_names.select(
        "milestone", "player_id", *NAME_COLUMNS, *total_columns
    )


def fifty_homer_seasons(
    spark: SparkSession, data_dir: str, home_runs: int = 50
) -> DataFrame:
    """Return seasons with at least ``home_runs`` home runs, ranked by ascending batting average."""
    seasons = (
        load_table(spark, data_dir, "player_seasons")
        .groupBy("player_id", "year_id")
        .agg(
            strict_sum("hr").alias("home_runs"),
            strict_sum("h").alias("hits"),
            strict_sum("ab").alias("at_bats"),
        )
        .filter(F.col("home_runs") >= home_runs)
        .join(load_table(spark, data_dir, "players"), "player_id", "left")
        .select("player_id", "year_id", *NAME_COLUMNS, "home_runs", "hits", "at_bats")
        .withColumn("batting_average", safe_ratio("hits", "at_bats"))
    )
    return with_row_number(
        seasons, ["batting_average", "player_id", "year_id"], name="average_rank"
    )


def _get_cohort_hits_by_year(stints: DataFrame, year: int, size: int) -> DataFrame:
    """Return yearly hit totals over the full careers of the top ``size`` hitters of ``year``."""
    total_hits = sum_or_zero("h")
    year_totals = (
        stints.filter(F.col("year_id") == year)
        .groupBy("player_id")
        .agg(total_hits.alias("cohort_hits"))
    )
    cohort = top_k_per_group(
        year_totals, size, [F.desc("cohort_hits"), "player_id"], name="cohort_rank"
    )
    cohort_stints = stints.join(broadcast_if_small(cohort), "player_id")
    return cohort_stints.groupBy(
        "player_id", "cohort_rank", "cohort_hits", "year_id"
    ).agg(total_hits.alias("hits"))


def cohort_peak_year(
    spark: SparkSession, data_dir: str, year: int = 1900, size: int = 100
) -> DataFrame:
    """Return the season with the most hits for each top hitter of ``year``, breaking ties by earliest year."""
    return (
        _get_cohort_hits_by_year(
            load_table(spark, data_dir, "player_seasons"), year, size
        )
        .groupBy("player_id", "cohort_rank", "cohort_hits")
        .agg(best("hits", "year_id").alias("peak"))
        .selectExpr(
            "player_id",
            "cohort_rank",
            "cohort_hits",
            "peak.label AS peak_year",
            "peak.score AS peak_hits",
        )
    )


def cohort_largest_drop(
    spark: SparkSession,
    data_dir: str,
    year: int = 1950,
    size: int = 100,
    since: int = 1900,
) -> DataFrame:
    """Return the minimum relative change in hits between successive played seasons for each top hitter of ``year``."""
    seasons = _get_cohort_hits_by_year(
        load_table(spark, data_dir, "player_seasons"), year, size
    )
    window = Window.partitionBy("player_id").orderBy("year_id")
    change = F.when(
        F.col("from_year") >= since,
        safe_ratio(F.col("hits") - F.col("earlier"), "earlier"),
    )
    change_struct = F.struct(
        change.alias("worst_change"), "from_year", F.col("year_id").alias("to_year")
    )
    return (
        seasons.withColumns(
            {
                "earlier": F.lag("hits").over(window),
                "from_year": F.lag("year_id").over(window),
            }
        )
        .groupBy("player_id")
        .agg(F.min(F.when(change.isNotNull(), change_struct)).alias("worst"))
        .select("player_id", "worst.*")
    )


def seasons_above_record(
    spark: SparkSession, data_dir: str, year: int = 1950
) -> DataFrame:
    """Return seasons after ``year`` that exceed the single-season hits record as of that year, added as ``record``."""
    stints = load_table(spark, data_dir, "player_seasons")
    seasons = stints.groupBy("player_id", "year_id").agg(sum_or_zero("h").alias("hits"))
    record_hits = seasons.filter(F.col("year_id") <= year).agg(F.max("hits")).scalar()
    return (
        seasons.filter(F.col("year_id") > year)
        .withColumn("record", record_hits)
        .filter("hits > record")
    )


def player_stats_nested(
    spark: SparkSession,
    data_dir: str,
    measure: str = "hr",
    page_rows: int = STINTS_PER_PAGE,
) -> DataFrame:
    """Nest stints chronologically by player and league, with the count, mean and standard deviation of ``measure``.

    Groups with more than ``page_rows`` stints are split across rows, each holding the statistics of the whole group.
    """
    keys = ["player_id", "lg_id"]
    fields = list(dict.fromkeys(["year_id", "stint", "team_id", measure]))
    window = Window.partitionBy(*keys)

    def group_sum(sql_expr: str) -> Column:
        return F.sum(
            F.expr(f"aggregate(present, 0D, (so_far, value) -> so_far + {sql_expr})")
        ).over(window)

    return (
        nest(
            load_table(spark, data_dir, "player_seasons"),
            keys,
            fields,
            "stints",
            page_rows,
        )
        .withColumn("present", F.array_compact(F.col("stints")[measure]))
        .withColumns(
            {
                "n": group_sum("1").cast("bigint"),
                "mean_value": F.try_divide(group_sum("value"), group_sum("1")),
            }
        )
        .withColumn(
            "sd_value",
            F.when(
                F.col("n") > 1,
                F.sqrt(group_sum("pow(value - mean_value, 2)") / (F.col("n") - 1)),
            ),
        )
        .drop("present")
    )


def player_stats_unnested(
    spark: SparkSession,
    data_dir: str,
    measure: str = "hr",
    page_rows: int = STINTS_PER_PAGE,
) -> DataFrame:
    """Return one row per stint, with its position within its player and league group and that group's statistics."""
    page_offset = (F.col("page") - 1) * page_rows
    numbered = F.transform(
        "stints",
        lambda stint, i: stint.withField("position", (page_offset + i + 1).cast("int")),
    )
    stints = unnest(
        player_stats_nested(spark, data_dir, measure, page_rows).withColumn(
            "stints", numbered
        ),
        "stints",
    )
    stat_columns = ["n", "mean_value", "sd_value"]
    return stints.select(*stints.drop("page", *stat_columns).columns, *stat_columns)

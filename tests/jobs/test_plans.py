"""Check job query plans for column pruning, predicate pushdown and partial aggregation before shuffles."""

import re

import pytest

from statloom.jobs import get_all_jobs
from statloom.operators.ordering import with_running_totals
from tests.support import get_executed_plan, recorded_plans, settings


def test_filters_are_pushed_down_on_both_join_sides(spark, tiny_dir):
    plan = get_executed_plan(
        get_all_jobs()["flights_on_recent_planes"](spark, tiny_dir)
    )
    assert "In(month, [3,5,9])" in plan and "GreaterThanOrEqual(year,2000)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "flight_join_audit",
        "carrier_month_pivot",
        "team_history",
        "cases_revision_difference",
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, tiny_dir, name):
    pre_shuffle_plan = get_executed_plan(
        get_all_jobs()[name](spark, tiny_dir)
    ).rpartition("Exchange")[2]
    assert "partial_" in pre_shuffle_plan


@pytest.mark.parametrize(
    "name, n_sorts", [("flight_delay_ranking", 1), ("housing_loess_curve", 0)]
)
def test_rows_are_sorted_at_most_once(spark, tiny_dir, name, n_sorts):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ), recorded_plans(spark) as plans:
        plans.append(get_executed_plan(get_all_jobs()[name](spark, tiny_dir)))
    assert "".join(plans).count("Exchange rangepartitioning") == n_sorts


def test_running_totals_do_not_reshuffle_sorted_rows(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals_df = with_running_totals(
            spark.range(100).selectExpr("id", "id % 3 AS g"), ["id"], ["id"], ["g"]
        )
    assert "Exchange hashpartitioning" not in get_executed_plan(totals_df)

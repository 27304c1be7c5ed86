"""Test the remaining jobs that have no SQL equivalent against pandas and NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest

from statloom.jobs import flights, housing, inspections, sales, vectors
from statloom.jobs.housing.values import PREDICTORS, TARGET
from statloom.jobs.inspections.places import HISTORY_FIELDS, explode_histories
from statloom.sources.catalog import load_table
from tests.operators.test_distributions import reference_loess_weights
from tests.support import (
    reference_r2,
    to_sorted_pandas,
    get_executed_plan,
    read_table,
    rows,
    add_intercept,
)


def test_house_value_models(spark, data_dir):
    blocks = to_sorted_pandas(housing.housing_clean(spark, data_dir))
    inhabited = blocks[blocks.households > 0]
    design = add_intercept(inhabited[list(PREDICTORS)])
    coefficients = np.linalg.lstsq(design, inhabited[TARGET])[0]
    squared_errors = np.square(inhabited[TARGET] - design @ coefficients)
    actual = to_sorted_pandas(housing.housing_value_regression(spark, data_dir))
    np.testing.assert_allclose(actual.coefficient, coefficients, rtol=1e-8)
    assert (actual.r2[0], actual.rmse[0] ** 2) == pytest.approx(
        (reference_r2(inhabited[TARGET], design @ coefficients), squared_errors.mean())
    )
    by_coast = to_sorted_pandas(
        housing.housing_residuals_by_coast(spark, data_dir), "ocean_prox"
    )
    np.testing.assert_allclose(
        by_coast.mse, squared_errors.groupby(inhabited.ocean_prox).mean()
    )

    for code, line in to_sorted_pandas(
        housing.housing_trend_lines(spark, data_dir)
    ).groupby("ocean_prox"):
        group = blocks[blocks.ocean_prox == code]
        np.testing.assert_allclose(
            line.fit,
            np.polyval(np.polyfit(group.median_income, group[TARGET], 1), line.income),
        )
    curve = to_sorted_pandas(housing.housing_loess_curve(spark, data_dir))
    np.testing.assert_allclose(
        curve.fit,
        [
            reference_loess_weights(blocks.median_income.to_numpy(), x) @ blocks[TARGET]
            for x in curve.income
        ],
    )


def test_approximate_delay_quantiles_stay_within_their_rank_error(spark, data_dir):
    delays = (
        read_table(data_dir, "flights")
        .dropna(subset="arr_delay")
        .groupby("dest")
        .arr_delay.agg(sorted)
    )
    actual = flights.flight_delay_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(delays)
    for dest, percent, n, delay in actual:
        low, high = np.clip(
            [
                math.floor((percent / 100 - 0.001) * n),
                math.ceil((percent / 100 + 0.001) * n) + 1,
            ],
            1,
            n,
        )
        assert (
            n == len(delays[dest])
            and delays[dest][low - 1] <= delay <= delays[dest][high - 1]
        )


def test_airport_mds_map_preserves_route_distances(spark, data_dir):
    valid_flights = read_table(data_dir, "flights").query(
        "distance > 0 and origin != dest"
    )
    routes = valid_flights.distance.groupby(
        list(np.sort(valid_flights[["origin", "dest"]]).T)
    ).mean()
    actual = to_sorted_pandas(flights.airport_mds_map(spark, data_dir)).set_index(
        "airport"
    )
    coords = actual.x + 1j * actual.y
    stress = sum(
        (miles - abs(coords[a] - coords[b])) ** 2 for (a, b), miles in routes.items()
    )
    assert actual.n_partners.sum() == 2 * len(routes)
    assert (
        actual.stress.iloc[0] == pytest.approx(stress)
        and stress < 1e-3 * np.square(routes).sum()
    )


def test_fail_rate_map_sums_yearly_counts_and_includes_geometry(spark, tiny_dir):
    expected = (
        to_sorted_pandas(inspections.inspection_fail_rate_by_area(spark, tiny_dir))
        .groupby("comarea")[["n", "n_fail"]]
        .sum()
    )
    actual = to_sorted_pandas(
        inspections.inspection_fail_rate_map(spark, tiny_dir), "comarea"
    )
    np.testing.assert_array_equal(actual[["n", "n_fail"]], expected)
    assert actual.geometry.notna().all()
    with pytest.raises(ValueError, match="differ"):
        inspections.inspection_area_join(spark, tiny_dir, crs="NAD83")


def test_exploding_histories_restores_source_rows(spark, tiny_dir):
    expected_df = (
        load_table(spark, tiny_dir, "inspections")
        .dropna(subset="license_id")
        .select("license_id", *HISTORY_FIELDS)
    )
    assert rows(
        explode_histories(inspections.premises_history_nested(spark, tiny_dir))
    ) == rows(expected_df)


def test_findings_accept_custom_split_function(spark, tiny_dir):
    findings_df = inspections.inspection_findings(
        spark, tiny_dir, split=lambda text: [(1, len(text), text)]
    )
    assert sorted(to_sorted_pandas(findings_df).finding) == sorted(
        read_table(tiny_dir, "inspections").violations.dropna()
    )


def test_mean_silhouettes(spark, tiny_dir):
    scores = to_sorted_pandas(vectors.embedding_silhouette(spark, tiny_dir))
    expected = [*scores.groupby("label").silhouette.mean(), scores.silhouette.mean()]
    np.testing.assert_allclose(
        to_sorted_pandas(
            vectors.embedding_silhouette_means(spark, tiny_dir), "label"
        ).mean_silhouette,
        expected,
    )


def test_sql_report_is_sorted_and_pushes_down_filters(spark, data_dir):
    report_df = sales.sql_three_table_report(spark, data_dir)
    assert (
        to_sorted_pandas(report_df).order_year.fillna(math.inf).is_monotonic_increasing
    )
    assert all(
        predicate in get_executed_plan(report_df)
        for predicate in ("EqualTo(l_returnflag,R)", "StringContains(p_name,widget)")
    )

"""Test the salary survey models and samples against NumPy references computed on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest

from statloom.jobs import salaries
from statloom.jobs.salaries.pay_models import LASSO_PENALTIES, RIDGE_PENALTIES
from statloom.jobs.salaries.population import PAY, PREDICTORS
from tests.functions.test_probability import integrated_t_tails
from tests.operators.test_distributions import reference_kde
from tests.support import (
    reference_auc,
    reference_r2,
    fit_reference_logistic_regression,
    to_sorted_pandas,
    numbers,
    read_table,
    add_intercept,
    write_shuffled_table,
)

PREDICTOR_NAMES = list(PREDICTORS)


@pytest.fixture(scope="module")
def survey(data_dir) -> pd.DataFrame:
    raw = read_table(data_dir, "salaries")
    return raw.assign(**{name: numbers(raw[name]) for name in (PAY, *PREDICTOR_NAMES)})


@pytest.fixture(scope="module")
def reports(spark, data_dir, survey) -> pd.DataFrame:
    return survey.dropna(subset=[PAY, *PREDICTOR_NAMES]).merge(
        to_sorted_pandas(salaries.salary_split(spark, data_dir)), how="outer"
    )


@pytest.fixture(scope="module")
def scaled(reports) -> pd.DataFrame:
    train = reports[~reports.is_test][PREDICTOR_NAMES]
    return reports.assign(
        **((reports[PREDICTOR_NAMES] - train.mean()) / train.std(ddof=0))
    )


def descend(features: np.ndarray, target: np.ndarray, alpha: float) -> np.ndarray:
    """Fit a lasso model by proximal gradient descent and return its coefficients, intercept first."""
    centred = features - features.mean(axis=0)
    gram = centred.T @ centred / len(features)
    cov_xy = centred.T @ target / len(features)
    w = np.zeros(features.shape[1])
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    for _ in range(3_000):
        w = w + step_size * (cov_xy - gram @ w)
        w -= np.clip(w, -step_size * alpha, step_size * alpha)
    return np.append(target.mean() - features.mean(axis=0) @ w, w)


def test_train_test_split(spark, data_dir, reports, tmp_path):
    assert reports[PAY].notna().all() and reports.is_test.sum() == math.ceil(
        len(reports) / 5
    )
    assert reports.fold.isna().equals(reports.is_test)
    has_gender_label = reports.gender.isin(["Male", "Female"])
    assert reports.is_gender_test.notna().equals(
        has_gender_label
    ) and reports.is_gender_test.sum() == math.ceil(has_gender_label.sum() / 5)
    shuffled_split = to_sorted_pandas(
        salaries.salary_split(
            spark, write_shuffled_table(data_dir, "salaries", tmp_path)
        ),
        "report_id",
    )
    pd.testing.assert_frame_equal(shuffled_split, reports[shuffled_split.columns])


def test_ols_report(spark, data_dir, reports):
    actual = to_sorted_pandas(salaries.salary_ols_report(spark, data_dir))
    design = add_intercept(reports[PREDICTOR_NAMES])
    pay = reports[PAY]
    n = len(reports)
    coefficients, (rss,), *_ = np.linalg.lstsq(design, pay)
    std_errors = np.sqrt(rss / (n - 18) * np.diag(np.linalg.inv(design.T @ design)))
    r2 = reference_r2(pay, design @ coefficients)
    assert actual.term.tolist() == ["intercept", *PREDICTOR_NAMES]
    np.testing.assert_allclose(
        actual[["coefficient", "std_error"]].T, [coefficients, std_errors], rtol=1e-8
    )
    np.testing.assert_allclose(
        actual.p_value,
        [integrated_t_tails(abs(t), n - 18) for t in coefficients / std_errors],
        atol=1e-8,
    )
    assert integrated_t_tails(
        (actual.ci_high[1] - coefficients[1]) / std_errors[1], n - 18
    ) == pytest.approx(0.05)
    deviance = n * (math.log(2 * math.pi * rss / n) + 1)
    expected = [
        n,
        r2,
        1 - (1 - r2) * (n - 1) / (n - 18),
        r2 / 17 / (1 - r2) * (n - 18),
        deviance + 36,
        deviance + 18 * math.log(n),
    ]
    assert actual.loc[0, "n":].tolist() == pytest.approx(expected)


def test_best_predictor(spark, data_dir, reports):
    actual = to_sorted_pandas(
        salaries.salary_best_predictor(spark, data_dir), "r2_rank"
    )
    expected = (reports[PREDICTOR_NAMES].corrwith(reports[PAY]) ** 2).sort_values(
        ascending=False
    )
    assert actual.predictor.tolist() == expected.index.tolist()
    np.testing.assert_allclose(
        actual[["r2_single", "r2_gain"]].T, [expected, actual.r2_full[0] - expected]
    )
    best_report = to_sorted_pandas(
        salaries.salary_best_predictor_report(spark, data_dir)
    )
    assert (best_report.term.tolist(), best_report.r2[0]) == (
        ["intercept", expected.index[0]],
        pytest.approx(expected.iloc[0]),
    )


def test_ridge(spark, data_dir, scaled):
    actual = to_sorted_pandas(
        salaries.salary_ridge(spark, data_dir), "size_rank"
    ).set_index("predictor")
    train = scaled[~scaled.is_test]
    test = scaled[scaled.is_test]
    top_row = actual.iloc[0]

    def fit_ridge(predictors: list[str], alpha: float) -> tuple[np.ndarray, float]:
        design = add_intercept(train[predictors])
        ridge_operator = np.linalg.solve(
            design.T @ design + np.diag([0] + [alpha] * len(predictors)), design.T
        )
        coefficients = ridge_operator @ train[PAY]
        return (
            coefficients,
            np.square(
                (train[PAY] - design @ coefficients)
                / (1 - (design * ridge_operator.T).sum(axis=1))
            ).sum(),
        )

    assert top_row.alpha == min(
        RIDGE_PENALTIES, key=lambda alpha: fit_ridge(PREDICTOR_NAMES, alpha)[1]
    )
    np.testing.assert_allclose(
        actual.coefficient[PREDICTOR_NAMES],
        fit_ridge(PREDICTOR_NAMES, top_row.alpha)[0][1:],
        rtol=1e-8,
    )
    assert actual.coefficient.abs().is_monotonic_decreasing
    for predictors, r2 in (
        (PREDICTOR_NAMES, top_row.r2_test),
        ([top_row.name], top_row.r2_single),
    ):
        assert r2 == pytest.approx(
            reference_r2(
                test[PAY],
                add_intercept(test[predictors])
                @ fit_ridge(predictors, top_row.alpha)[0],
            )
        )


def test_lasso_and_regularization_path(spark, data_dir, scaled):
    actual = to_sorted_pandas(salaries.salary_lasso(spark, data_dir)).set_index(
        "predictor"
    )
    train = scaled[~scaled.is_test]
    test = scaled[scaled.is_test]
    selected = actual.iloc[0]

    def fit_lasso(pdf: pd.DataFrame, alpha: float) -> np.ndarray:
        return descend(pdf[PREDICTOR_NAMES].to_numpy(), pdf[PAY].to_numpy(), alpha)

    def compute_mse(pdf: pd.DataFrame, coefficients: np.ndarray) -> float:
        return np.square(
            pdf[PAY] - add_intercept(pdf[PREDICTOR_NAMES]) @ coefficients
        ).mean()

    def cross_validate(alpha: float) -> float:
        return np.mean(
            [
                compute_mse(pdf, fit_lasso(train[train.fold != fold], alpha))
                for fold, pdf in train.groupby("fold")
            ]
        )

    assert cross_validate(selected.alpha) <= min(
        map(cross_validate, LASSO_PENALTIES[::-20])
    ) * (1 + 1e-9)
    assert selected.rmse_test == pytest.approx(
        math.sqrt(compute_mse(test, fit_lasso(train, selected.alpha)))
    )
    path = to_sorted_pandas(salaries.salary_lasso_path(spark, data_dir)).pivot(
        index="alpha", columns="predictor", values="coefficient"
    )
    assert (
        path.shape == (200, 17)
        and path.loc[selected.alpha].to_dict() == actual.coefficient.to_dict()
    )
    for alpha in LASSO_PENALTIES[::-40]:
        np.testing.assert_allclose(
            path.loc[alpha, PREDICTOR_NAMES], fit_lasso(train, alpha)[1:], rtol=1e-6
        )
    univariate = salaries.salary_lasso_single_line(spark, data_dir).first()
    line = np.polyfit(train[univariate.predictor], train[PAY], 1)
    assert univariate.predictor == actual.coefficient.abs().idxmax()
    assert univariate.r2_test_single == pytest.approx(
        reference_r2(test[PAY], np.polyval(line, test[univariate.predictor]))
    )


def test_gender_models_and_response_curves(spark, data_dir, reports):
    tables = {
        name: to_sorted_pandas(df)
        for name, df in salaries.salary_gender_report(spark, data_dir).items()
    }
    curves = to_sorted_pandas(
        salaries.salary_gender_response_curve(spark, data_dir), "step"
    )
    labelled = reports.dropna(subset="is_gender_test").eval(
        "female = 1 * (gender == 'Female')"
    )
    train, test = (pdf for _, pdf in labelled.groupby("is_gender_test"))
    for model, predictors, quantile_range in (
        ("A", [PAY], [0, 1]),
        ("B", [PAY, *PREDICTOR_NAMES], [0.01, 0.99]),
    ):
        actual = (
            tables["estimates"]
            .query("model == @model")
            .set_index("term")
            .loc[["intercept", *predictors]]
        )
        design = add_intercept(train[predictors])
        coefficients = fit_reference_logistic_regression(
            design, train.female.to_numpy()
        )
        p = 1 / (1 + np.exp(-design @ coefficients))
        margins = add_intercept(test[predictors]) @ coefficients
        std_errors = np.sqrt(np.diag(np.linalg.inv(design.T * (p * (1 - p)) @ design)))
        np.testing.assert_allclose(
            actual[["coefficient", "std_error"]].T,
            [coefficients, std_errors],
            rtol=1e-6,
        )
        np.testing.assert_allclose(
            actual.aic,
            2 * len(coefficients) - 2 * np.log(np.where(train.female, p, 1 - p)).sum(),
        )
        np.testing.assert_allclose(actual.test_auc, reference_auc(test.female, margins))
        n_correct = (
            tables["confusion"].query("model == @model and actual == predicted").n.sum()
        )
        assert (
            n_correct
            == ((margins >= 0) == test.female).sum()
            == round(actual.test_accuracy.iloc[0] * len(test))
        )

        grid = np.tile(train[predictors].median(), (300, 1))
        grid[:, 0] = np.linspace(*labelled[PAY].quantile(quantile_range), 300)
        np.testing.assert_allclose(
            curves.query("model == @model").probability,
            1 / (1 + np.exp(-add_intercept(grid) @ coefficients)),
        )
    class_metrics = to_sorted_pandas(salaries.salary_gender_classes(spark, data_dir))
    assert (
        class_metrics.query("label == '1'").support.tolist() == [test.female.sum()] * 2
    )


def test_height_pay_and_age_distributions(spark, data_dir, survey):
    densities = to_sorted_pandas(salaries.salary_densities(spark, data_dir), "step")
    qq_points = to_sorted_pandas(salaries.salary_qq_points(spark, data_dir), "position")
    normality = to_sorted_pandas(
        salaries.salary_normality_test(spark, data_dir)
    ).set_index("variable")
    for name in ("height", PAY, "age"):
        values = np.sort(survey[name].dropna())
        variable_points = qq_points[qq_points.variable == name]
        expected = reference_kde(
            values,
            np.linspace(values[0], values[-1], 200),
            values.std(ddof=1) * len(values) ** -0.2,
        )
        np.testing.assert_allclose(
            densities[densities.variable == name].density,
            expected,
            atol=1e-4 * expected.max(),
        )
        np.testing.assert_array_equal(variable_points.value, values)
        # The W statistic is close to the squared correlation of the Q-Q plot points.
        assert (normality.n[name], normality.w[name]) == (
            len(values),
            pytest.approx(
                variable_points.value.corr(variable_points.theoretical) ** 2, abs=3e-3
            ),
        )


def test_samples_and_sampling_distribution(spark, data_dir, survey):
    pay = survey.set_index("report_id")[PAY].dropna()
    samples = to_sorted_pandas(
        salaries.salary_sample(spark, data_dir), "with_replacement", "draw"
    )
    assert (
        samples.draw.tolist() == [*range(1, 101)] * 2
        and samples.report_id[:100].is_unique
    )
    assert (
        samples[PAY].tolist() == pay[samples.report_id].tolist()
        and samples.report_id.nunique() > 180
    )

    means = to_sorted_pandas(
        salaries.salary_sampling_distribution(spark, data_dir), "replicate"
    )
    std_error = pay.std() * math.sqrt((1 - 100 / len(pay)) / 100)
    assert means.replicate.tolist() == list(range(1, 10_001)) and set(means.n) == {100}
    assert means.population_mean[0] == pytest.approx(pay.mean())
    assert (means.mean_of_means[0], means.sd_of_means[0]) == pytest.approx(
        (pay.mean(), std_error), abs=0.05 * std_error
    )

"""Validate the diabetes models against pandas/NumPy reference implementations and on held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statloom.jobs import health
from statloom.jobs.health.study import CLASSIC_FEATURES, NET_FEATURES
from tests.support import (
    reference_auc,
    fit_reference_logistic_regression,
    to_sorted_pandas,
    read_table,
    add_intercept,
    write_shuffled_table,
)

ID_COLUMN = "respondent_id"


def encode(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, feature_spec=CLASSIC_FEATURES
) -> pd.DataFrame:
    columns = {}
    for name in feature_spec.parents:
        fill_value = (
            train_pdf[name].median()
            if name in feature_spec.numeric
            else train_pdf[name].mode()[0]
        )
        train_values, values = train_pdf[name].fillna(fill_value), pdf[name].fillna(
            fill_value
        )
        if name in feature_spec.categorical:
            columns |= {
                f"{name}_{level:.0f}": values == level
                for level in sorted(train_values.unique())[1:]
            }
        else:
            columns[name] = (
                values
                if name in feature_spec.flags
                else (values - train_values.mean()) / train_values.std(ddof=0)
            )
    return pd.DataFrame(columns).astype(float)


def fit_reference_svm(design_matrix: np.ndarray, labels: pd.Series) -> np.ndarray:
    signed_design = design_matrix * (2 * labels.to_numpy()[:, None] - 1)
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        margin_violators = signed_design[signed_design @ coefficients < 1]
        coefficients = np.linalg.solve(
            2 * margin_violators.T @ margin_violators + np.eye(len(coefficients)),
            2 * margin_violators.sum(axis=0),
        )
    return coefficients


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def assert_auc_matches_reference(
    scores: pd.DataFrame, score_column: str, min_auc: float
) -> None:
    test_scores = scores[scores.is_test]
    np.testing.assert_allclose(
        scores.test_auc, reference_auc(test_scores.diabetes, test_scores[score_column])
    )
    assert scores.test_auc[0] > min_auc


@pytest.fixture(scope="module")
def survey(data_dir) -> pd.DataFrame:
    return read_table(data_dir, "health_survey").sort_values(
        ID_COLUMN, ignore_index=True
    )


@pytest.fixture(scope="module")
def people(spark, data_dir, survey) -> pd.DataFrame:
    return survey.merge(to_sorted_pandas(health.health_split(spark, data_dir)))


@pytest.fixture(scope="module")
def train(people) -> pd.DataFrame:
    return people[~people.is_test]


@pytest.fixture(scope="module")
def held_out(people) -> pd.DataFrame:
    return people[people.is_test]


@pytest.fixture(scope="module")
def calibrated(train):
    fold_models = []
    for fold, calibration_pdf in train.groupby("fold"):
        fold_train_pdf = train[train.fold != fold]
        svm_weights = fit_reference_svm(
            add_intercept(encode(fold_train_pdf, train)), fold_train_pdf.diabetes
        )
        n_negative, n_positive = np.bincount(calibration_pdf.diabetes.astype(int))
        platt_targets = np.where(
            calibration_pdf.diabetes,
            (n_positive + 1) / (n_positive + 2),
            1 / (n_negative + 2),
        )
        fold_models.append(
            (
                svm_weights,
                fit_reference_logistic_regression(
                    add_intercept(
                        add_intercept(encode(calibration_pdf, train)) @ svm_weights
                    ),
                    platt_targets,
                ),
            )
        )

    def predict_proba(pdf: pd.DataFrame) -> np.ndarray:
        design_matrix = add_intercept(encode(pdf, train))
        return np.mean(
            [
                sigmoid(intercept + slope * design_matrix @ svm_weights)
                for svm_weights, (intercept, slope) in fold_models
            ],
            axis=0,
        )

    return predict_proba


def get_leaf_paths(
    nodes: pd.DataFrame, pdf: pd.DataFrame, train_pdf: pd.DataFrame
) -> pd.Series:
    numeric_columns = list(CLASSIC_FEATURES.numeric)
    features = encode(pdf, train_pdf).assign(
        **pdf[numeric_columns].fillna(train_pdf[numeric_columns].median())
    )
    paths = pd.Series("T", pdf.index)
    for node in nodes.dropna().sort_values("path").itertuples():
        paths = paths.mask(
            paths == node.path,
            np.where(
                features[node.feature] <= node.threshold,
                node.path + "L",
                node.path + "R",
            ),
        )
    return paths


def test_train_test_splits(people, survey):
    n_labelled = survey.diabetes.notna().sum()
    assert (len(people), people.is_test.sum(), people.is_net_test.sum()) == (
        n_labelled,
        math.ceil(n_labelled / 5),
        math.ceil(n_labelled / 4),
    )
    assert people.fold.isna().equals(
        people.is_test
    ) and people.class_weight.isna().equals(people.is_net_test)
    assert abs(people.is_test.corr(people.is_net_test)) < 0.05
    np.testing.assert_allclose(
        people.groupby("diabetes").class_weight.sum(), (~people.is_net_test).sum() / 2
    )


def test_feature_encoding(spark, data_dir, survey, people):
    actual = to_sorted_pandas(health.health_features(spark, data_dir), ID_COLUMN)
    expected = encode(survey, people)
    np.testing.assert_allclose(
        np.hstack(
            [actual.iloc[:, 1:4], np.stack(actual.dummies), np.stack(actual["flags"])]
        ),
        expected,
    )
    assert to_sorted_pandas(
        health.health_feature_names(spark, data_dir), "position"
    ).feature.tolist() == list(expected)


def test_baseline_logit(spark, data_dir, people):
    actual = to_sorted_pandas(
        health.diabetes_baseline_logit(spark, data_dir), "model", "term"
    )
    complete_cases = people.dropna(subset="bmi")
    intercept, slope = fit_reference_logistic_regression(
        add_intercept(complete_cases.bmi), complete_cases.diabetes.to_numpy()
    )
    n_negative, n_positive = np.bincount(complete_cases.diabetes.astype(int))
    np.testing.assert_allclose(
        actual.coefficient, [math.log(n_positive / n_negative), slope, intercept]
    )
    assert actual.loc[0, ["tp", "fp", "tn", "fn"]].tolist() == [
        0,
        0,
        n_negative,
        n_positive,
    ]
    assert actual.accuracy[1] == pytest.approx(
        (
            (intercept + slope * complete_cases.bmi >= 0) == complete_cases.diabetes
        ).mean()
    )


def test_logistic_regression_and_feature_importance(
    spark, data_dir, people, train, held_out
):
    tables = {
        name: to_sorted_pandas(df)
        for name, df in health.diabetes_logistic_report(spark, data_dir).items()
    }
    features = encode(people, train)
    scores = tables["scores"].sort_values(ID_COLUMN, ignore_index=True)
    coefficients = fit_reference_logistic_regression(
        add_intercept(features.loc[train.index]), train.diabetes.to_numpy(), penalty=1
    )
    np.testing.assert_allclose(
        scores.probability, sigmoid(add_intercept(features) @ coefficients), atol=1e-9
    )
    assert_auc_matches_reference(scores, "probability", 0.75)
    assert (
        tables["confusion"].n.sum()
        == tables["curves"].eval("tp + fp").max()
        == len(held_out)
    )
    assert tables["classes"].accuracy[0] == pytest.approx(scores.test_accuracy[0])
    assert (
        tables["coefficients"].query("rank == 1").feature.item()
        == features.columns[np.abs(coefficients[1:]).argmax()]
    )

    importance = to_sorted_pandas(
        health.diabetes_logistic_importance(spark, data_dir), "drop_rank"
    ).set_index("feature")
    np.testing.assert_allclose(
        importance.coefficient[features.columns], coefficients[1:], atol=1e-9
    )
    assert (
        "bmi" in importance.index[:6] and importance.mean_drop.is_monotonic_decreasing
    )


@pytest.mark.parametrize("job", [health.diabetes_logistic_coefficients])
def test_held_out_data_does_not_leak_into_training(
    spark, data_dir, survey, held_out, tmp_path, job
):
    table = pq.read_table(f"{data_dir}/health_survey.parquet").sort_by(ID_COLUMN)
    is_test = survey[ID_COLUMN].isin(held_out[ID_COLUMN])
    perturbed_survey = survey.assign(
        bmi=survey.bmi.mask(is_test, 99),
        age_bracket=survey.age_bracket.mask(is_test, 77),
    )
    pq.write_table(
        pa.Table.from_pandas(perturbed_survey, table.schema),
        tmp_path / "health_survey.parquet",
    )
    original_result, perturbed_result = (
        to_sorted_pandas(job(spark, input_dir).drop("test_auc"))
        for input_dir in (data_dir, str(tmp_path))
    )
    pd.testing.assert_frame_equal(original_result, perturbed_result)


def test_calibrated_svm(spark, data_dir, people, calibrated):
    scores = to_sorted_pandas(
        health.diabetes_svm_report(spark, data_dir)["scores"], ID_COLUMN
    )
    np.testing.assert_allclose(scores.probability, calibrated(people), atol=1e-8)
    assert_auc_matches_reference(scores, "probability", 0.75)


def test_svm_weights_and_partial_dependence(
    spark, data_dir, train, held_out, calibrated
):
    features = encode(train, train)
    weights = pd.Series(
        fit_reference_svm(add_intercept(features), train.diabetes)[1:],
        features.columns.str.replace(r"_\d+$", "", regex=True),
    )
    expected = weights.groupby(level=0).sum().sort_values(key=abs, ascending=False)
    actual = to_sorted_pandas(health.diabetes_svm_weights(spark, data_dir), "size_rank")
    assert (
        actual.parent.tolist() == expected.index.tolist()
        and actual.coef_count.sum() == len(weights)
    )
    np.testing.assert_allclose(actual.coef_sum, expected, atol=1e-8)

    curves = to_sorted_pandas(
        health.diabetes_partial_dependence(spark, data_dir), "feature", "step"
    )
    assert set(curves.feature) == {"bmi", *expected.index[:2]}
    np.testing.assert_allclose(
        curves[curves.feature == "bmi"].value,
        np.linspace(*held_out.bmi.quantile([0.01, 0.99]), 50),
    )
    for point in curves[::7].itertuples():
        assert point.mean_probability == pytest.approx(
            calibrated(held_out.assign(**{point.feature: point.value})).mean()
        )


def test_perceptron(spark, data_dir, people):
    tables = health.diabetes_perceptron_report(spark, data_dir)
    scores = to_sorted_pandas(tables["scores"], ID_COLUMN)
    coefficients = (
        to_sorted_pandas(tables["coefficients"], "rank")
        .set_index("feature")
        .coefficient
    )
    assert_auc_matches_reference(scores, "margin", 0.7)
    assert (
        scores.is_test.equals(people.is_net_test)
        and coefficients.is_monotonic_decreasing
    )
    assert (
        np.ptp(
            scores.margin
            - encode(people, people[~people.is_net_test], NET_FEATURES) @ coefficients
        )
        < 1e-9
    )


def test_net_hyperparameter_sweep(spark, data_dir):
    tables = {
        name: to_sorted_pandas(df)
        for name, df in health.diabetes_net_sweep_report(spark, data_dir).items()
    }
    ranking = tables["ranking"].set_index(["hidden_layers", "activation"])
    assert (
        len(ranking) == 6
        and ranking.test_auc.between(0.74, 0.85).all()
        and tables["auc_table"].shape == (2, 5)
    )
    for hyperparams, curve in tables["curves"].groupby(["hidden_layers", "activation"]):
        assert ranking.best_epoch[hyperparams] == curve.epoch[curve.val_loss.idxmin()]
        assert (
            ranking.epochs_run[hyperparams]
            == len(curve)
            == min(100, ranking.best_epoch[hyperparams] + 8)
        )


def test_deep_net_is_reproducible_on_shuffled_input(spark, data_dir, people, tmp_path):
    tables = health.diabetes_deep_net_report(spark, data_dir)
    scores = to_sorted_pandas(tables["scores"], ID_COLUMN)
    assert_auc_matches_reference(scores, "probability", 0.72)
    features = encode(people, people[~people.is_net_test], NET_FEATURES)[scores.is_test]
    non_constant_features = features.loc[:, features.nunique() > 1]
    correlations = to_sorted_pandas(tables["correlations"]).set_index("feature").r
    np.testing.assert_allclose(
        correlations[non_constant_features.columns],
        non_constant_features.corrwith(scores.probability),
        atol=1e-9,
    )
    rerun_scores = to_sorted_pandas(
        health.diabetes_deep_net(
            spark, write_shuffled_table(data_dir, "health_survey", tmp_path)
        ),
        ID_COLUMN,
    )
    np.testing.assert_allclose(rerun_scores.probability, scores.probability, atol=1e-9)


def test_bmi_regression(spark, data_dir, survey):
    actual = to_sorted_pandas(
        health.bmi_net_regression(spark, data_dir), "activation", "epoch"
    )
    assert set(actual.n_test) == {math.ceil(survey.bmi.count() / 4)}
    assert actual.is_best.equals(actual.test_rmse == actual.test_rmse.min())
    assert 0.8 < actual.test_rmse.min() / survey.bmi.std() < 1
    for _, curve in actual.groupby("activation"):
        assert curve.index[curve.is_kept].tolist() == [curve.val_loss.idxmin()]
        assert len(curve) == min(100, curve.epoch[curve.is_kept].item() + 10)

"""Test feature encoding, linear classifiers, evaluation metrics and permutation importance."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.models import classifiers, features, metrics
from statloom.models.features import FeatureSpec, with_min_max_scale
from statloom.models.linear import LinearModel
from statloom.models.permutation import permutation_importance
from tests.models.conftest import create_examples
from tests.support import reference_auc, to_sorted_pandas, rows

TRUE_MODEL = LinearModel(
    ("x0", "x1", "x2", "x3", "x4"), np.array([1.5, -0.8, 1, 0, 5]), -1.0
)


@pytest.mark.parametrize(
    "collectable", [12, 1_000], ids=["on the cluster", "from collected counts"]
)
def test_fitted_encoder_handles_missing_values_and_unseen_categories(
    spark, monkeypatch, collectable
):
    monkeypatch.setattr(features, "MAX_COLLECTED_VALUES", collectable)
    schema = "size double, same double, void double, colour string, code int, flag int"
    train_rows = [
        (1.0, 0.1, None, "it's", 10, 1),
        (2.0, 0.1, None, "blue", 9, 0),
        (9.0, None, None, None, 10, None),
    ]
    train_rows.append((math.nan, 0.1, None, "red", None, None))
    encoder = FeatureSpec(["size", "same", "void"], ["colour", "code"], ["flag"]).fit(
        spark.createDataFrame(train_rows, schema)
    )
    assert encoder.names == [
        "size",
        "same",
        "void",
        "colour_it's",
        "colour_red",
        "code_10",
        "flag",
    ]
    assert encoder.fills == {
        "size": 2,
        "same": 0.1,
        "void": 0,
        "colour": "blue",
        "code": 10,
        "flag": 0,
    }
    test_df = spark.createDataFrame(
        [(math.nan, 1.1, None, "it's", None, None), (3.5, None, 4.0, "green", 11, 1)],
        schema,
    )
    expected = [[-1.5 / np.std([1, 2, 9, 2]), 1, 0, 1, 0, 1, 0], [0, 0, 4, 0, 0, 0, 1]]
    np.testing.assert_allclose(
        [row.features for row in encoder.transform(test_df).collect()],
        expected,
        atol=1e-12,
    )
    assert encoder.setting("colour", "red") == {3: 0, 4: 1}
    with pytest.raises(ValueError, match="coefficients do not match"):
        encoder.describe(spark, [1.0])
    with pytest.raises(ValueError, match="width 7"):
        replace(encoder, features=encoder.features[1:])
    with pytest.raises(ValueError, match="Too many levels"):
        FeatureSpec(categorical=["id"]).fit(spark.range(5_000))


def test_min_max_scale(spark):
    assert [
        row[1] for row in rows(with_min_max_scale(spark.range(2, 7, 2), "id", "s"))
    ] == pytest.approx([0, 0.5, 1])


def test_penalised_fits_converge_to_zero_gradient(examples, planted):
    inputs, labels = planted
    design_matrix = np.column_stack([np.ones(len(inputs)), inputs])
    signed_labels = 2 * labels - 1
    logistic = classifiers.fit_logistic(examples)
    svm = classifiers.fit_svm(examples)
    residuals = 1 / (1 + np.exp(-logistic.predict(inputs))) - labels
    np.testing.assert_allclose(
        residuals @ design_matrix + np.append(0, logistic.coefficients), 0, atol=1e-6
    )
    hinge_losses = np.maximum(1 - signed_labels * svm.predict(inputs), 0)
    np.testing.assert_allclose(
        -2 * signed_labels * hinge_losses @ design_matrix
        + np.append(svm.intercept, svm.coefficients),
        0,
        atol=1e-6,
    )


def test_logit_matches_closed_form_and_handles_collinearity_and_separation(spark):
    cell_counts = {(0, 0): 30, (0, 1): 10, (1, 0): 15, (1, 1): 45}
    observations = [cell for cell, n in cell_counts.items() for _ in range(n)]
    df = spark.createDataFrame(
        [(key, x, x, y, y) for key, (x, y) in enumerate(observations)],
        "id int, x int, twin int, leak int, y int",
    )
    logits = classifiers.fit_logits(
        df, "id", "y", {"plain": ["x"], "twins": ["x", "twin"], "separated": ["leak"]}
    )
    slope = to_sorted_pandas(logits["plain"].report(spark)).iloc[1]
    assert (slope.odds_ratio, slope.std_error) == pytest.approx(
        (9, math.sqrt(sum(1 / n for n in cell_counts.values())))
    )
    assert logits["twins"].log_likelihood == pytest.approx(
        logits["plain"].log_likelihood
    )
    assert to_sorted_pandas(logits["separated"].report(spark)).pseudo_r2[
        0
    ] == pytest.approx(1)


def test_perceptron_fits_linearly_separable_data(spark, planted):
    inputs = planted[0][np.abs(TRUE_MODEL.predict(planted[0])) > 0.5]
    labels = TRUE_MODEL.predict(inputs) > 0
    model = classifiers.fit_perceptron(
        create_examples(spark, inputs, labels), F.lit(1.0)
    )
    assert ((model.predict(inputs) > 0) == labels).all()


def test_auc_and_roc_curve_handle_ties_and_missing_classes(spark, planted, any_slicing):
    scores, labels = planted[0][:, 0], planted[1]
    input_rows = [
        ("both", int(label), float(score)) for label, score in zip(labels, scores)
    ]
    df = spark.createDataFrame(
        [*input_rows, ("both", None, 1.0), ("both", 1, math.nan), (None, 1, 0.5)],
        "g string, y int, s double",
    )
    assert rows(metrics.roc_auc(df, "y", "s", ["g"])) == [
        ("both", pytest.approx(reference_auc(labels, scores))),
        (None, None),
    ]
    *curve, single_class_point = rows(metrics.roc_curve(df, "y", "s", ["g"]))
    assert single_class_point == (None, 1, 0.5, 1, 0, 1.0, None, 1.0)
    expected = [
        (s, labels[scores >= s].sum(), (1 - labels)[scores >= s].sum())
        for s in np.unique(scores)[::-1]
    ]
    assert [row[2:5] for row in curve] == expected


def test_mark_thresholds_breaks_ties_by_higher_score(spark):
    curve_df = metrics.roc_curve(
        spark.createDataFrame([(1, 0.75), (0, 0.25)], "y int, s double"), "y", "s"
    )
    assert rows(
        metrics.mark_thresholds(curve_df, "score", [0.5]).select("score", "is_marked")
    ) == [(0.25, False), (0.75, True)]


def test_reports_include_classes_that_are_never_predicted(spark):
    df = spark.createDataFrame(
        [(0, 0), (0, 0), (0, 0), (1, 0), (None, 1)], "y int, guess int"
    )
    assert rows(metrics.confusion_matrix(df, "y", "guess")) == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]
    report = {
        row[0]: row[1:] for row in rows(metrics.classification_report(df, "y", "guess"))
    }
    assert report["1"] == (1, 0, 0, 0, 0, 0, 0.75)
    assert report["macro"] == pytest.approx((4, 4, 3, 3 / 8, 1 / 2, 3 / 7, 0.75))
    assert report["weighted"] == pytest.approx((4, 4, 3, 9 / 16, 3 / 4, 9 / 14, 0.75))


def test_permutation_importance_matches_reference_regardless_of_range_count(
    examples, planted
):
    inputs, labels = planted
    groups = {
        "strong": [0],
        "pair": [1, 2],
        "unused": [3],
        "constant": [4],
        "empty": [],
    }
    single_range, multi_range = (
        to_sorted_pandas(
            permutation_importance(
                examples, {"m": TRUE_MODEL.predict}, groups, 8, scores_per_range=size
            ),
            "feature",
        )
        for size in (10**6, 600)
    )
    assert single_range.equals(multi_range)
    actual = single_range.set_index("feature")
    rng = np.random.default_rng(1)
    baseline = reference_auc(labels, TRUE_MODEL.predict(inputs).round(9))
    np.testing.assert_allclose(actual.baseline_auc, baseline)
    assert not actual.loc[
        ["unused", "constant", "empty"], ["mean_drop", "sd_drop"]
    ].any(axis=None)
    for name in ("strong", "pair"):
        permuted_inputs = (
            np.where(np.isin(range(5), groups[name]), rng.permutation(inputs), inputs)
            for _ in range(8)
        )
        expected = baseline - np.mean(
            [
                reference_auc(labels, TRUE_MODEL.predict(matrix).round(9))
                for matrix in permuted_inputs
            ]
        )
        assert (
            actual.mean_drop[name] == pytest.approx(expected, abs=0.012)
            and 0 < actual.sd_drop[name] < 0.02
        )

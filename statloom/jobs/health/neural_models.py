"""Perceptron and neural network jobs for the health survey."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.jobs.health.study import (
    UNHEALTHY_DAYS_COLUMNS,
    BRACKET_COLUMNS,
    FLAG_COLUMNS,
    KEY,
    LABEL,
    Study,
    build_evaluation_tables,
    load_respondents,
    build_score_table,
)
from statloom.models.classifiers import fit_perceptron
from statloom.models.explain import prediction_correlations, rank_coefficients
from statloom.models.features import FeatureSpec, prediction
from statloom.models.layers import ACTIVATIONS, Architecture
from statloom.models.linear import LinearModel
from statloom.models.metrics import regression_metrics, roc_auc
from statloom.models.neural import Network, TrainingConfig, fit_networks
from statloom.operators.ordering import report_rank
from statloom.operators.reshape import pivot_wider
from statloom.operators.splits import plan_split
from statloom.plans.placement import create_small_df

DEEP_NET = Architecture((64, 32), "relu", batch_norm=True)
BMI_FEATURES = FeatureSpec(
    ("general_health", *UNHEALTHY_DAYS_COLUMNS),
    ("sex", *BRACKET_COLUMNS),
    (LABEL, *FLAG_COLUMNS),
)


def _fit_and_score_perceptron(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[Study, LinearModel, DataFrame]:
    study = Study.for_nets(spark, data_dir, seed)
    model = fit_perceptron(study.train, study.split.class_weight, seed=seed)
    scored_df = study.encoded().withColumn("margin", prediction(model.predict))
    return study, model, build_score_table(scored_df, "margin", F.col("margin") > 0)


def diabetes_perceptron(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each labelled respondent's margin from a class-weighted perceptron, with the test AUC."""
    _, _, scores = _fit_and_score_perceptron(spark, data_dir, seed)
    return scores


def diabetes_perceptron_report(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> dict[str, DataFrame]:
    """Return the perceptron's scores, test evaluation tables and coefficients ranked by signed value."""
    study, model, scores = _fit_and_score_perceptron(spark, data_dir, seed)
    coefficients = rank_coefficients(spark, study.encoder, model, signed=True)
    return build_evaluation_tables(scores, "margin") | {"coefficients": coefficients}


def _predict_test_outputs(study: Study, networks: Sequence[Network]) -> DataFrame:
    """Return the label, network index (``net``) and prediction (``output``) for each test row and network."""
    outputs = F.array(*(prediction(network.predict) for network in networks))
    return study.test.rows.select(
        study.label, F.posexplode(outputs).alias("net", "output")
    )


def _build_sweep_architecture(layout: Sequence[int], activation: str) -> Architecture:
    """Build a sweep architecture. Without hidden layers the activation is unused, so those configs share a network."""
    return (
        Architecture(tuple(layout), activation, batch_norm=True, dropout=0.2)
        if layout
        else Architecture()
    )


def diabetes_net_sweep_report(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[Sequence[int]] = ((), (64,)),
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Grid search class-weighted networks over hidden layer sizes and activations; return ranks, AUCs and losses."""
    study = Study.for_nets(spark, data_dir, seed)
    param_grid = list(product(layouts, ACTIVATIONS))
    architectures = list(
        dict.fromkeys(_build_sweep_architecture(*params) for params in param_grid)
    )
    training_config = TrainingConfig(validation_share=0.1, patience=8, seed=seed)
    networks = fit_networks(
        study.train, architectures, training_config, study.split.class_weight
    )
    test_aucs = dict(
        roc_auc(
            _predict_test_outputs(study, networks), LABEL, "output", ["net"]
        ).collect()
    )

    results, curves = [], []
    for layout, activation in param_grid:
        index = architectures.index(_build_sweep_architecture(layout, activation))
        network, params = networks[index], (len(layout), list(layout), activation)
        results.append(
            (
                *params,
                network.best_epoch,
                len(network.history),
                study.split.n_test,
                test_aucs.get(index),
            )
        )
        curves += [
            (*params, epoch.number, epoch.train_loss, epoch.val_loss)
            for epoch in network.history
        ]
    key_schema = "hidden_layers int, units array<int>, activation string"
    ranking = create_small_df(
        spark,
        results,
        f"{key_schema}, best_epoch int, epochs_run int, n_test bigint, test_auc double",
    )
    by_activation = ranking.select("hidden_layers", "units", "activation", "test_auc")
    return {
        "ranking": ranking.withColumn(
            "auc_rank", report_rank(F.desc("test_auc"), "hidden_layers", "activation")
        ),
        "auc_table": pivot_wider(
            by_activation, "activation", "test_auc", list(ACTIVATIONS)
        ),
        "curves": create_small_df(
            spark,
            curves,
            f"{key_schema}, epoch int, train_loss double, val_loss double",
        ),
    }


def diabetes_net_sweep(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[Sequence[int]] = ((), (64,)),
    seed: int = 0,
) -> DataFrame:
    """Rank diabetes networks of each depth and activation by test AUC."""
    return diabetes_net_sweep_report(spark, data_dir, layouts, seed)["ranking"].drop(
        "units"
    )


def _fit_and_score_deep_net(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[Study, DataFrame]:
    study = Study.for_nets(spark, data_dir, seed)
    (network,) = fit_networks(
        study.train, [DEEP_NET], TrainingConfig(monitor="auc", seed=seed)
    )
    return study, study.encoded().withColumn("probability", prediction(network.predict))


def diabetes_deep_net(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Score labelled respondents with a two-hidden-layer network trained with early stopping on validation AUC."""
    _, scored_df = _fit_and_score_deep_net(spark, data_dir, seed)
    return build_score_table(scored_df, "probability", F.col("probability") >= 0.5)


def diabetes_deep_net_report(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> dict[str, DataFrame]:
    """Return the deep network's scores, test evaluation tables and feature-prediction correlations."""
    study, scored_df = _fit_and_score_deep_net(spark, data_dir, seed)
    tables = build_evaluation_tables(
        build_score_table(scored_df, "probability", F.col("probability") >= 0.5),
        "probability",
    )
    correlations = prediction_correlations(
        scored_df.filter("is_test"), study.encoder.names, "probability"
    )
    return tables | {"correlations": correlations}


def diabetes_deep_net_correlations(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the correlation of each encoded feature with the deep network's test predictions."""
    study, scored_df = _fit_and_score_deep_net(spark, data_dir, seed)
    return prediction_correlations(
        scored_df.filter("is_test"), study.encoder.names, "probability"
    )


def bmi_net_regression(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train a BMI regression network per activation; return learning curves and test RMSE, flagging the best model."""
    respondents = load_respondents(spark, data_dir).dropna(subset="bmi")
    study = Study(
        respondents,
        plan_split(respondents, KEY, 1 / 4, seed, purpose="bmi"),
        BMI_FEATURES,
        label="bmi",
    )
    architectures = [
        Architecture((64, 32), activation) for activation in sorted(ACTIVATIONS)
    ]
    networks = fit_networks(
        study.train, architectures, TrainingConfig("regression", seed=seed)
    )
    metrics = regression_metrics(
        _predict_test_outputs(study, networks),
        "bmi",
        "output",
        len(study.encoder.names),
        ["net"],
    )
    test_rmses = [row.rmse for row in sorted(metrics.select("net", "rmse").collect())]
    curves = [
        (
            network.architecture.activation,
            epoch.number,
            epoch.train_loss,
            epoch.val_loss,
            epoch.number == network.best_epoch,
        )
        + (
            study.split.n_test,
            test_rmses[index],
            index == test_rmses.index(min(test_rmses)),
        )
        for index, network in enumerate(networks)
        for epoch in network.history
    ]
    schema = """activation string, epoch int, train_loss double, val_loss double, is_kept boolean, n_test bigint,
        test_rmse double, is_best boolean"""
    return create_small_df(spark, curves, schema)

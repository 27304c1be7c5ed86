"""Fixtures for a small synthetic classification dataset with known coefficients and a heavily duplicated feature row."""

import numpy as np
import pytest

from statloom.models.features import Examples


def create_examples(spark, inputs: np.ndarray, labels: np.ndarray) -> Examples:
    input_rows = [
        (key, float(label), row.tolist())
        for key, (label, row) in enumerate(zip(labels, inputs))
    ]
    df = spark.createDataFrame(
        input_rows, "id long, label double, features array<double>"
    )
    return Examples(
        df,
        "id",
        "label",
        [f"x{index}" for index in range(inputs.shape[1])],
        len(input_rows),
    )


@pytest.fixture(scope="session")
def planted() -> tuple[np.ndarray, np.ndarray]:
    """Return synthetic features and labels.

    The features are two informative numeric columns, an informative flag, an uninformative flag and a constant.
    """
    rng = np.random.default_rng(0)
    inputs = np.column_stack(
        [
            rng.normal(size=(4_500, 2)).round(1),
            rng.integers(2, size=(4_500, 2)),
            np.zeros(4_500),
        ]
    )
    inputs[::3] = inputs[0]
    return inputs, (
        rng.logistic(size=4_500) < inputs @ [1.5, -0.8, 1, 0, 0] - 1
    ).astype(int)


@pytest.fixture(scope="session")
def examples(spark, planted) -> Examples:
    return create_examples(spark, *planted)

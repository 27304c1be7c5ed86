"""Test the batched prediction used in ablation, which combines Arrow batches before scoring."""

import numpy as np
import pytest
from statloom.models.features import prediction
from tests.support import to_sorted_pandas, settings


def test_combined_batches_keep_scores_aligned_with_rows(spark):
    features_df = spark.range(25, numPartitions=1).selectExpr(
        "id", "array(double(id)) AS features"
    )
    score = prediction(lambda batch: 100 * len(batch) + batch[:, 0], together=10)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = to_sorted_pandas(features_df.withColumn("score", score), "id")
    assert actual.score.tolist() == [*range(1_200, 1_224), 124]

"""Test exact AUC computation from packed score counts, and the row packing used to shuffle features."""

import numpy as np
import pyarrow as pa
import pytest

from statloom.models.ranking import count_scores_by_range, compute_variant_aucs
from statloom.plans.binary import pack_rows, unpack_rows
from tests.support import reference_auc


@pytest.mark.parametrize("borders", [[], [-9.0, 0.0, 0.0, 0.5]])
def test_score_counts_are_smaller_than_raw_scores_and_give_exact_auc(spark, borders):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=3_000)
    scores[::4] = scores[::4].round(1)
    labels = rng.normal(size=3_000) < scores
    score_counts = pa.Table.from_batches(
        count_scores_by_range(0, scores[n::3], labels[n::3], np.array(borders))
        for n in range(3)
    )
    assert score_counts.nbytes < scores.nbytes
    auc = compute_variant_aucs(spark.createDataFrame(score_counts)).first()[1]
    assert auc == pytest.approx(reference_auc(labels.astype(int), scores), rel=1e-12)


def test_row_packing_is_compact_and_lossless():
    matrix = np.random.default_rng(0).integers(2, size=(500, 45)).astype(float)
    matrix[:, 0], matrix[9, 1:5] = np.arange(500) / 7, (np.nan, -0.0, -1, np.inf)
    packed_rows = pack_rows(matrix)
    assert packed_rows.nbytes < matrix.nbytes / 10
    assert (
        unpack_rows(
            pa.chunked_array([packed_rows[5:40], packed_rows[40:]]), 45
        ).tobytes()
        == matrix[5:].tobytes()
    )

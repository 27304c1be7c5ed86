"""Test that blocks of indicator columns are cached compactly and losslessly."""

import numpy as np
import pyarrow as pa

from statloom.plans import passes


def test_indicator_blocks_serialise_losslessly_to_under_quarter_size():
    matrix = np.random.default_rng(0).integers(2, size=(1_000, 60)).astype(float)
    matrix[7, :6] = np.nan, -0.0, 256, 0.5, -1, np.inf
    (serialised,) = passes._serialise_batches(
        [pa.record_batch({"numbers": passes.as_list_array(matrix)})]
    )
    assert serialised.nbytes < matrix.nbytes / 4
    assert [block.tobytes() for block in passes._unpack_blocks(serialised)] == [
        matrix.tobytes()
    ]

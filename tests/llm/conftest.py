"""Shared fixture that loads the sample corpus into memory."""

import pytest

from tests.support import read_table


@pytest.fixture(scope="session")
def sample(data_dir):
    return read_table(data_dir, "documents").sort_values("doc_id", ignore_index=True)

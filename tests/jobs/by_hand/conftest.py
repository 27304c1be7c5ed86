"""Fixtures for running jobs against small temporary Parquet tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from statloom.plans.placement import as_schema
from statloom.sources.catalog import SCHEMAS
from tests.support import rows


class JobHarness:
    def __init__(self, spark, path) -> None:
        self._spark, self._path = spark, path

    def table(self, name: str, columns: str, *values: tuple, **constants) -> None:
        """Write a Parquet table from row values and constant columns. Unspecified columns are null."""
        records = [
            constants | dict(zip(columns.split(), row, strict=True)) for row in values
        ]
        arrow_schema = to_arrow_schema(as_schema(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), self._path / f"{name}.parquet"
        )

    def run(
        self, job, columns: str = "*", where: str = "true", **options
    ) -> list[tuple]:
        """Run a job and return its sorted rows, with floats rounded to four decimal places."""
        result_rows = rows(
            job(self._spark, str(self._path), **options)
            .filter(where)
            .selectExpr(*columns.split())
        )
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        ]


@pytest.fixture
def folder(spark, tmp_path) -> JobHarness:
    return JobHarness(spark, tmp_path)

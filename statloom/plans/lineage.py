"""Lineage truncation using reliable checkpoints that survive executor loss."""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors: the checkpoint directory if set, else one under the warehouse."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        configured_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return a DataFrame that reads from the checkpoint."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    current_dir = sc.getCheckpointDir()
    if (
        current_dir is None
        or f"{posixpath.normpath(urlparse(shared_dir).path)}/" not in f"{current_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`truncate_lineage`, but write Parquet so that downstream reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

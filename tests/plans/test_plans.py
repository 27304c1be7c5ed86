"""Test lineage truncation, size-checked broadcasts and passes over numeric blocks."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, call
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.plans import passes
from statloom.plans.lineage import truncate_lineage, get_shared_dir
from statloom.plans.passes import CachedBlocks, RowBlocks, summarise_rows
from statloom.plans.placement import (
    broadcast_if_small,
    create_small_df,
    ensure_parallelism,
)
from tests.support import get_executed_plan, rows


def create_mock_session(
    configured_dir: str | None, active_dir: str | None = None
) -> SimpleNamespace:
    conf = {
        "spark.checkpoint.dir": configured_dir,
        "spark.sql.warehouse.dir": "hdfs:///warehouse/",
    }
    return SimpleNamespace(
        sparkContext=Mock(getCheckpointDir=lambda: active_dir), conf=conf
    )


@pytest.mark.parametrize(
    "in_use, moves",
    [(None, True), ("file:/local/1", True), ("hdfs://main/scratch/1", False)],
)
def test_checkpoints_use_configured_directory(in_use, moves):
    session = create_mock_session("hdfs:///scratch/", in_use)
    truncate_lineage(Mock(sparkSession=session))
    assert (
        session.sparkContext.setCheckpointDir.call_args_list
        == [call("hdfs:///scratch/")] * moves
    )


def test_shared_dir_is_resolved_from_session():
    assert (
        get_shared_dir(create_mock_session("hdfs:///scratch", "hdfs:///older"))
        == "hdfs:///scratch"
    )
    assert get_shared_dir(create_mock_session(None, "hdfs:///older")) == "hdfs:///older"
    assert get_shared_dir(create_mock_session(None)) == "hdfs:///warehouse/checkpoints"


def test_truncate_lineage_writes_checkpoint_files(spark):
    checkpointed_df = truncate_lineage(spark.range(10).withColumn("noise", F.rand()))
    assert rows(checkpointed_df) == rows(checkpointed_df)
    assert "Range" not in get_executed_plan(checkpointed_df)
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )


def test_broadcast_depends_on_row_count(spark):
    facts = spark.range(10**9)
    lookup_df = spark.range(50)
    assert "BroadcastHashJoin" in get_executed_plan(
        facts.join(broadcast_if_small(lookup_df, 50), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        facts.join(broadcast_if_small(lookup_df, 49), "id")
    )


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_executed_plan(
        ensure_parallelism(spark.range(100, numPartitions=parallelism))
    )


def test_create_small_df_accepts_numpy_values_and_empty_input(spark):
    schema = "a int, b double, c array<double>"
    assert rows(
        create_small_df(spark, [(np.int64(1), np.nan, np.ones(2))], schema)
    ) == [(1, None, [1.0, 1.0])]
    assert create_small_df(spark, [], schema).count() == 0


def test_summarise_rows_combines_scalar_and_array_columns(spark):
    df = spark.range(1_000, numPartitions=7).select(
        "id", F.array(F.lit(1.5), F.col("id") * 2.0)
    )
    n, totals = summarise_rows(df, lambda block: (len(block), block.sum(axis=0)))
    assert (n, totals.tolist()) == (1_000, [499_500, 1_500, 999_000])
    assert summarise_rows(df.limit(0), len) is None


def test_row_blocks_sum_identically_for_any_partitioning_and_unpersist(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "MERGE_FAN_IN", 2)
    df = spark.range(5_000).withColumn("x", F.exp(F.sin("id") * 20))
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    totals = []
    for input_df in (df.coalesce(1), df.orderBy(F.desc("x")).repartition(5)):
        with RowBlocks(input_df, "id", ["x"]) as blocks:
            assert blocks.n_blocks == 8
            totals.append(blocks.summarise(np.sum))
    assert (
        totals[0]
        == totals[1]
        == pytest.approx(np.exp(np.sin(np.arange(5_000)) * 20).sum())
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == n_cached_before


def test_evicted_blocks_are_recomputed(spark):
    with RowBlocks(spark.range(5_000), "id", [F.sqrt("id")]) as blocks:
        expected = blocks.summarise(np.sum)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert blocks.summarise(np.sum) == expected


def test_partition_local_blocks_sum_without_shuffle(spark):
    with CachedBlocks.where_they_lie(
        spark.range(50_000, numPartitions=3)
    ) as blocks, blocks.converted(len) as sizes:
        assert (blocks.summarise(np.sum), sizes.summarise(int)) == (
            sum(range(50_000)),
            50_000,
        )
        assert "Exchange" not in get_executed_plan(sizes.transform(iter, "n long"))

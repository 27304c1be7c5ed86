"""Test that a pass limits how much of a partition is loaded into Python memory at once."""

from statloom.plans import passes


def test_pass_reads_large_partition_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(passes, "_unpack_blocks", lambda batch: [batch.nbytes])
    session = spark.newSession()
    with passes.CachedBlocks.where_they_lie(
        session.range(2_000_000, numPartitions=1)
    ) as blocks:
        assert blocks.summarise(int, max) < 5e6
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None

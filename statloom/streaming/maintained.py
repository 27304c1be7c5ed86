"""A streaming aggregate materialised as a merge-on-read Parquet table.

Spark's state store holds the aggregate, and each micro-batch writes only its changed rows to a separate directory.
Readers take the latest version of each key from the last snapshot and the changes since. The cost of a batch therefore
scales with the number of changed rows rather than the table size, and nothing is ever overwritten.

There is no watermark, because late rows must not be dropped. State grows with the number of keys, so it is stored
off-heap in RocksDB with changelog checkpointing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from statloom.operators.columns import columns_except
from statloom.plans.placement import create_small_df
from statloom.sources.files import list_directory, exists

VERSION_COLUMN = "batch_number"
_INITIAL_VERSION = -1
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and state partitioning settings for a streaming query.

    The query polls for new files every ``interval``; if unset, it processes the available files and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after a table's first run.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and new Parquet files in a directory as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class UpsertTable:
    """A table with one current row per key, stored under ``folder`` on shared storage.

    Changes and snapshots older than the latest snapshot are no longer read and may be expired.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    batches_per_snapshot: int = 50

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch by key. Idempotent: a batch that is already committed is not written again."""
        if self._is_complete("changes", batch_id):
            # The batch must still be executed to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._write("changes", batch_id, batch_df)
        is_snapshot_due = batch_id > 0 and batch_id % self.batches_per_snapshot == 0
        if is_snapshot_due and not self._is_complete("snapshots", batch_id):
            self._write("snapshots", batch_id, self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_id = next(
            (
                n
                for n in self._newest_first("snapshots")
                if self._is_complete("snapshots", n)
            ),
            None,
        )
        # Batch IDs are consecutive, so there is no need to list the directories that precede the snapshot.
        batch_ids = count(0 if snapshot_id is None else snapshot_id + 1)
        paths = [
            self._path("changes", n)
            for n in takewhile(partial(self._is_complete, "changes"), batch_ids)
        ]
        if snapshot_id is None and not paths:
            paths = [self._path("changes", _INITIAL_VERSION)]
        versions = self.spark.read.parquet(
            *paths,
            *([] if snapshot_id is None else [self._path("snapshots", snapshot_id)]),
        )
        latest = F.max_by(
            F.struct(*columns_except(versions, [*self.keys, VERSION_COLUMN])),
            VERSION_COLUMN,
        )
        return (
            versions.groupBy(*self.keys)
            .agg(latest.alias("newest"))
            .select(*self.keys, "newest.*")
        )

    def follow(self, aggregate_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a query that upserts a streaming aggregate into the table, resuming from any existing checkpoint."""
        checkpoint_path = f"{self.folder}/progress"
        if not exists(self.spark, checkpoint_path):
            self.upsert(
                create_small_df(self.spark, [], aggregate_df.schema), _INITIAL_VERSION
            )
        writer = aggregate_df.writeStream.outputMode("update").foreachBatch(self.upsert)
        writer = (
            writer.trigger(processingTime=config.interval)
            if config.interval
            else writer.trigger(availableNow=True)
        )
        # These settings have no per-query options. A query copies the session config on start, so set them temporarily.
        conf = self.spark.conf
        overrides = {
            **_STATE_STORE_SETTINGS,
            _SHUFFLE_PARTITIONS_KEY: config.state_partitions
            or conf.get(_SHUFFLE_PARTITIONS_KEY),
        }
        original_settings = {name: conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                conf.set(name, value)
            return writer.option("checkpointLocation", checkpoint_path).start()
        finally:
            for name, value in original_settings.items():
                conf.unset(name)
                if value is not None:
                    conf.set(name, value)

    def _path(self, subdir: str, batch_id: int) -> str:
        return f"{self.folder}/{subdir}/{batch_id}"

    def _is_complete(self, subdir: str, batch_id: int) -> bool:
        return exists(self.spark, f"{self._path(subdir, batch_id)}/_SUCCESS")

    def _newest_first(self, subdir: str) -> list[int]:
        parent = f"{self.folder}/{subdir}"
        return (
            sorted(map(int, list_directory(self.spark, parent)), reverse=True)
            if exists(self.spark, parent)
            else []
        )

    def _write(self, subdir: str, batch_id: int, df: DataFrame) -> None:
        """Append a batch. A retry after a crash may write identical duplicate rows, which are deduplicated on read."""
        writer = df.withColumn(
            VERSION_COLUMN, F.lit(batch_id).cast("bigint")
        ).write.mode("append")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path(subdir, batch_id)
        )


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job defined by its input ``schema``, its ``aggregate`` function and its output ``keys``."""

    schema: str
    aggregate: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]

    def table(self, spark: SparkSession, table_path: str) -> UpsertTable:
        """Return this job's output table at ``table_path``."""
        return UpsertTable(spark, table_path, self.keys)

    def start(
        self,
        spark: SparkSession,
        source_path: str,
        table_path: str,
        config: StreamConfig = StreamConfig(),
    ) -> StreamingQuery:
        """Start a query that updates the table at ``table_path`` from the files in ``source_path``."""
        stream = read_parquet_stream(
            spark, source_path, self.schema, config.files_per_batch
        )
        return self.table(spark, table_path).follow(self.aggregate(stream), config)

    def catch_up(
        self,
        spark: SparkSession,
        source_path: str,
        table_path: str,
        config: StreamConfig = StreamConfig(),
    ) -> DataFrame:
        """Process all files added since the last run and return the current table."""
        self.start(spark, source_path, table_path, config).awaitTermination()
        return self.table(spark, table_path).read()

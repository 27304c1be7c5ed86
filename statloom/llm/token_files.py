"""Parquet storage for a tokenized corpus, laid out so a trainer can read only the documents and columns it needs.

``<path>/tokens`` has one row per document, sorted by key within and across files, with the token ids in a list column.
Row group and page sizes are bounded and every column has a page index, so a filter on the key reads only a few pages
and a query on lengths or metadata reads no token ids. ``<path>/manifest`` records the global token offset of each file.
It is written last, so a corpus without a manifest is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.functions.values import quoted
from statloom.llm.tokens import BroadcastTokenizer
from statloom.llm.words import MEGABYTE
from statloom.operators.joins import lookup

_STORAGE_SCHEMA = "shard int, shard_offset bigint, n_tokens bigint, tokens array<int>"
_RESERVED_COLUMNS = {"shard", "shard_offset", "n_tokens", "tokens", "start"}


@dataclass(frozen=True)
class TokenLayout:
    """Parquet storage settings for token ids.

    ``dictionary`` encoding is smaller for typical vocabularies, while ``delta`` encoding needs no dictionary.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * MEGABYTE
    page_bytes: int = MEGABYTE
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding!r}.")
        return {
            "compression": "zstd",
            # Writer version 2 stores integers as bit-packed deltas when dictionary encoding is not used.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary#tokens.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 32,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: BroadcastTokenizer,
    metadata: Sequence[str] = (),
    layout: TokenLayout = TokenLayout(),
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize every document and write the corpus to a new directory, one file per shuffle partition.

    A null or empty text is encoded as just the end-of-text token. Rows with duplicate keys are all written, ordered by
    text hash, and a hot key may span several files. Null keys sort last. ``metadata`` columns are also stored, except
    those with a reserved column name.
    """
    passthrough_cols = [
        key,
        *(
            name
            for name in metadata
            if name != key and name.lower() not in _RESERVED_COLUMNS
        ),
    ]
    sort_cols = F.asc_nulls_last("key"), "mark"
    sorted_df = (
        documents.select(*map(quoted, passthrough_cols), F.col(text).cast("string"))
        .toDF("key", *map(str, range(1, len(passthrough_cols))), "text")
        .withColumns({"mark": F.xxhash64("text"), "origin": F.spark_partition_id()})
        # The source partition id breaks remaining ties, so even heavily duplicated rows are split across ranges.
        .repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .withColumn("shard", F.spark_partition_id())
    )
    schema = StructType(
        [
            *sorted_df.schema.fields[: len(passthrough_cols)],
            *StructType.fromDDL(_STORAGE_SCHEMA),
        ]
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_tokens_written = 0
        for rows, tokens in tokenizer.encode(batches, "text"):
            offsets = tokens.offsets.to_numpy().astype(np.int64) + n_tokens_written
            n_tokens_written = offsets[-1]
            yield pa.record_batch(
                [
                    *rows.columns[: len(passthrough_cols)],
                    rows["shard"],
                    offsets[:-1],
                    np.diff(offsets),
                    tokens,
                ],
                schema.names,
            )

    tokenized_df = sorted_df.mapInArrow(tokenize_partition, schema).toDF(
        *passthrough_cols, *schema.names[len(passthrough_cols) :]
    )
    tokenized_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
    stored_df = documents.sparkSession.read.parquet(f"{path}/tokens")
    shard_sizes_df = stored_df.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes_df.withColumn("start", shard_start).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents with ``n_tokens``, ``tokens`` and ``start``, their global token offset in the corpus."""
    shard_starts_df = spark.read.parquet(f"{path}/manifest").select("shard", "start")
    joined_df = lookup(spark.read.parquet(f"{path}/tokens"), shard_starts_df, "shard")
    return joined_df.withColumn("start", F.col("start") + F.col("shard_offset")).drop(
        "shard", "shard_offset"
    )

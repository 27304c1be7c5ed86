"""Small synthetic test corpora and plain Python reference implementations of shared steps."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï çödé no-break 日本語 😀 \x00 \x1c",
    "x" * 70_000,
    "la " * 5_000,
]

# Names that collide with the operators' temporary columns or need quoting.
CONFLICTING_COLUMNS = [
    "_block",
    "__block",
    "_key_0",
    "_salt",
    "_source",
    "_item",
    "_signals",
    "node",
    "block",
    "a.b",
    "c `d`",
]


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lower(text: str | None) -> list[str]:
    return split((text or "").encode().lower().decode())


def crc(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and rows in reverse order."""
    return documents(spark, list(enumerate(texts))[::-1])


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None])
        .min(axis=1)
        .clip(max=labels),
        labels,
    ):
        labels = new_labels
    return labels.tolist()

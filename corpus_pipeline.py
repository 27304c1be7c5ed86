"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last return the
``documents`` schema. :func:`run` materializes every result as Parquet in the shared directory, so losing an executor
never forces recomputation beyond the current stage.

The first stage drops null and empty texts, and drops all rows if the corpus has no ``lang`` labels to train on. A null
``lang`` only excludes a row from training, a null ``source`` counts as a separate source, and extra columns are dropped.
Rows with duplicate or null ids are compared by text, so the second stage keeps one row per group of duplicates.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.jobs import pack_documents, assign_cyclic_weights
from statloom.llm.language import UNDETERMINED, fit_language_classifier
from statloom.llm.mixing import materialize_mix, plan_mix
from statloom.llm.packing import assemble_sequences
from statloom.llm.simhash import drop_near_duplicates
from statloom.llm.substrings import remove_duplicate_substrings
from statloom.llm.words import set_default_arrow_batch_size
from statloom.plans.lineage import materialise_as_parquet
from statloom.plans.placement import ensure_parallelism
from statloom.session import build_session
from statloom.sources.catalog import load_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def _select_output_columns(docs: DataFrame) -> DataFrame:
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below ``MIN_LANGUAGE_SCORE``."""
    predictions = fit_language_classifier(docs).predict(
        ensure_parallelism(_select_output_columns(docs))
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 4."""
    return drop_near_duplicates(
        _select_output_columns(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of 20 or more words, and drop documents that lose all their words."""
    cleaned = remove_duplicate_substrings(
        _select_output_columns(docs), window=20
    ).filter("n_removed = 0 OR n_removed < n_words")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(
        COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Upsampled documents are repeated with the same id."""
    return materialize_mix(
        plan_mix(_select_output_columns(docs), assign_cyclic_weights(docs))
    ).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk, with its tokens, a position in a sequence of at most 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table of a data directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the training sequences of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the documents table"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Silhouette scores for embedding vectors, using their labels as cluster assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.arrays import is_finite_vector
from statloom.sources.catalog import load_table
from statloom.unsupervised.distances import estimated_silhouettes, silhouettes


def _load_valid_embeddings(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return (
        load_table(spark, data_dir, "embeddings")
        .dropna(subset="label")
        .filter(is_finite_vector("embedding", width))
    )


def embedding_silhouette(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Compute the exact Euclidean silhouette of each labelled vector with ``width`` finite values, in quadratic time."""
    return silhouettes(
        _load_valid_embeddings(spark, data_dir, width), "vec_id", "embedding", "label"
    )


def embedding_silhouette_estimates(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Estimate the silhouette of each valid labelled vector to within 0.01, in linear time."""
    return estimated_silhouettes(
        _load_valid_embeddings(spark, data_dir, width), "vec_id", "embedding", "label"
    )


def embedding_silhouette_means(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Estimate the mean silhouette per label to within 0.01. The row with a null label holds the overall mean."""
    by_label = embedding_silhouette_estimates(spark, data_dir, width).rollup("label")
    return by_label.agg(
        F.count("*").alias("n"), F.avg("silhouette").alias("mean_silhouette")
    )

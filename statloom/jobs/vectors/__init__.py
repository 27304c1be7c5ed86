"""Jobs for labelled embedding vectors."""

from statloom.jobs.vectors.clusters import (
    embedding_silhouette,
    embedding_silhouette_estimates,
    embedding_silhouette_means,
)

__all__ = [
    "embedding_silhouette",
    "embedding_silhouette_estimates",
    "embedding_silhouette_means",
]

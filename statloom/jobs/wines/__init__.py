"""Wine chemistry jobs: principal components, low-dimensional embeddings and clustering."""

__all__ = []

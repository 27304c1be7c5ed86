"""Dimensionality reduction and clustering: PCA, metric MDS, t-SNE, k-means and silhouette scores."""

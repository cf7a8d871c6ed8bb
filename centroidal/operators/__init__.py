"""Clustering operators: assignment, distances, centroids, fits and measures."""

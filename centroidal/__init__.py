"""Clustering and cluster validation on Spark DataFrames.

Turns raw event exports into feature vectors, fits k-means, Gaussian
mixtures, fuzzy c-means and DBSCAN, stores every model as a table of
centres, labels rows by nearest centre, and scores or compares models
over repeated seeded samples. Every operator is a function from
DataFrame to DataFrame; only centres and scalars reach the Spark driver.
"""

__version__ = "0.1.0"

"""ratewise: rating analytics and collaborative filtering on Spark DataFrames.

The package turns raw review feeds into user-item rating tables, prunes sparse
users and items, makes reproducible splits, fits mean and bias baselines,
tunes ALS matrix factorization, scores predictors by RMSE and top-k RMSE and
computes factor similarities. Every step is a Spark job over DataFrames.
"""

__version__ = "0.1.0"

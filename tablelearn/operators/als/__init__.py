"""Matrix factorization of explicit ratings using alternating least squares (ALS).

The objective matches ``pyspark.ml.recommendation.ALS``. The jobs here need four features that
estimator lacks: 64-bit IDs, skew handling for movies too popular for one task, custom factor
initialization, and a grid search over ranks, folds and iteration counts that shares the same passes
over the ratings.
"""

"""Binary logistic regression: fitting, cross-validation and scoring.

The objective matches ``pyspark.ml.classification.LogisticRegression``. Under a ``CrossValidator``
that estimator rescans the data for every iteration of every fit; here all hyperparameter settings
and folds are trained together in a few shared passes.
"""

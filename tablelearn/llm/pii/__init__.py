"""Detection and redaction of personally identifiable information (PII).

``patterns`` matches unambiguous spans and proposes candidates, ``features`` extracts candidate
features, ``boosting`` trains a classifier to separate PII from the hard negatives in ``examples``,
and ``detection`` runs the pipeline on DataFrames.
"""

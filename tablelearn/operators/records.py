"""Balanced cross-validation folds and train/test leakage checks for labelled records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.splitting import hash_folds
from tablelearn.sources.scratch import materialize

N_FOLDS = 10
SEED = 42


class SharedRecordsError(ValueError):
    """Raised when test records overlap the training set, which would inflate test metrics."""


def assign_record_folds(
    records: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each record a ``fold`` by hashing its ``line_id``."""
    return hash_folds(records, ["line_id"], n_folds, seed)


def assign_folds_with_sizes(
    records: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return each record's ``fold`` with that fold's record count and positive label count.

    The counts, one row per fold, are broadcast. A window would shuffle a whole fold to one task.
    """
    folds_df = materialize(
        assign_record_folds(records.select("line_id", "label"), n_folds, seed)
    )
    sizes_df = folds_df.groupBy("fold").agg(
        expr("count(*) AS fold_records"), expr("count_if(label = 1) AS fold_positives")
    )
    return folds_df.join(broadcast(sizes_df), "fold").select(
        *folds_df.columns, *sizes_df.columns[1:]
    )


def find_overlapping_records(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the test records whose features also appear in the training set, with match counts.

    Both sets are first aggregated by feature vector, so duplicates cause no join fan-out and only
    the few overlapping vectors are joined back to the test records.
    """
    test_df = materialize(test_df.select("line_id", "label", "features"))
    combined_df = train_df.select("features", "label").unionByName(
        test_df.select("features"), allowMissingColumns=True
    )
    overlap_df = materialize(
        combined_df.groupBy("features")
        .agg(
            expr("count_if(label = 0) AS zeros"),
            expr("count_if(label = 1) AS ones"),
            expr("count_if(label IS NULL) AS in_test"),
        )
        .filter("in_test > 0 AND zeros + ones > 0")
    )
    return join_lookup(test_df, overlap_df, "features").selectExpr(
        "line_id",
        "label",
        "zeros + ones AS n_train_matches",
        "if(label = 1, zeros, ones) AS n_other_label",
    )


def refuse_shared(train_df: DataFrame, test_df: DataFrame) -> None:
    """Raise ``SharedRecordsError`` if any test record also appears in the training set."""
    if n_overlapping := find_overlapping_records(train_df, test_df).count():
        raise SharedRecordsError(
            f"{n_overlapping} test records also occur among the training records"
        )

"""Load, validate and profile the labelled ICU files before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablelearn.operators import profiling, records
from tablelearn.operators.parsing import ValidatedRows, parse_records
from tablelearn.plans.outputs import Outputs
from tablelearn.sources.inputs import read_input

__all__ = [
    "icu_records_load",
    "icu_rejected_lines",
    "icu_train_test_overlap",
    "icu_feature_profile",
    "icu_folds",
]

TRAIN, TEST = SOURCES = ("icu_train_lines", "icu_test_lines")


def icu_records_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid training and test lines as labels and feature vectors; quarantine the rest."""
    lines = [read_input(spark, data_dir, name) for name in SOURCES]
    return load_records(*lines, Outputs(spark, output_dir))[0]


def icu_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines from the training and test files with their rejection reasons."""
    return Outputs(spark, output_dir).quarantine(
        "lines", read_train_and_test(spark, data_dir).rejected
    )


def icu_train_test_overlap(
    spark: SparkSession, data_dir: str, refuse: bool = False
) -> DataFrame:
    """Return test records whose features also occur in the training set.

    If ``refuse`` is set, any overlap raises an error.
    """
    train, test = (read_records(spark, data_dir, name) for name in SOURCES)
    if refuse:
        records.refuse_shared(train, test)
    return records.find_overlapping_records(train, test)


def icu_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min and max of each feature by source and label."""
    group_cols = ["source_name", "label"]
    feature_values = profiling.explode_features(
        read_train_and_test(spark, data_dir).accepted, group_cols
    )
    return profiling.summarise(feature_values, [*group_cols, "feature_no"], "n_records")


def icu_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training records to cross-validation folds, with record and death counts per fold."""
    return records.assign_folds_with_sizes(read_records(spark, data_dir, TRAIN))


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the valid records from one labelled file in ``data_dir``."""
    return parse_records(read_input(spark, data_dir, name)).accepted


def read_train_and_test(spark: SparkSession, data_dir: str) -> ValidatedRows:
    """Read and validate the training and test files, tagging each line with its ``source_name``."""
    return _parse_train_and_test(
        *(read_input(spark, data_dir, name) for name in SOURCES)
    )


def load_records(
    train_lines: DataFrame, test_lines: DataFrame, outputs: Outputs
) -> tuple[DataFrame, dict[str, int]]:
    """Load both files into one table and report the record count per ``source_name``."""
    records_df = outputs.load("records", _parse_train_and_test(train_lines, test_lines))
    counts = dict.fromkeys(SOURCES, 0) | dict(
        records_df.groupBy("source_name").count().collect()
    )
    outputs.report_rows(
        "record_counts",
        [{"source_name": name, "n_records": count} for name, count in counts.items()],
        "source_name STRING, n_records BIGINT",
    )
    return records_df, counts


def _parse_train_and_test(
    train_lines: DataFrame, test_lines: DataFrame
) -> ValidatedRows:
    train, test = (
        lines.select(lit(name).alias("source_name"), "line_id", "line_text")
        for name, lines in zip(SOURCES, [train_lines, test_lines])
    )
    return parse_records(train.unionByName(test))

"""Readers for the input tables and for plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, from_csv, lit

from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ordering import number_rows, with_running_totals
from tablelearn.sources import schemas
from tablelearn.sources.files import join_path
from tablelearn.sources.scratch import materialize


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
        input_path(data_dir, name)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text input as ``line_id`` and ``line_text`` columns.

    A path ending in ``.parquet`` is read as a table with that schema. Any other path is read as
    text files, with lines numbered from 1 in file name order.
    """
    if _is_parquet(path):
        return spark.read.schema(schemas.LINES_SCHEMA).parquet(str(path))
    return _number_lines(
        spark.read.schema("value STRING").text(str(path), lineSep="\n")
    )


def read_flowers(spark: SparkSession, path: str) -> DataFrame:
    """Read flower samples from Parquet, or from CSV with four measurements and a species.

    For CSV, the line number is the ``sample_id`` and a header is treated as an invalid record.
    """
    if _is_parquet(path):
        return spark.read.schema(schemas.FLOWERS_SCHEMA).parquet(str(path))
    line = btrim("line_text", lit("\r"))
    flower = from_csv(line, schemas.FLOWER_FIELDS).alias("flower")
    parsed_df = read_lines(spark, path).select(
        col("line_id").alias("sample_id"), flower
    )
    return parsed_df.select("sample_id", "flower.*")


def _is_parquet(path: str) -> bool:
    return join_path(path).endswith(".parquet")


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number lines without shuffling them: only the line counts of the file splits are sorted."""
    split_keys = ["file", "split_start"]
    lines_df = materialize(
        text_df.selectExpr(
            "value AS line_text",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
        )
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("n"), F.min("position").alias("first")
    )
    ordered_splits_df = number_rows(splits_df, split_keys, "split_no").rows
    offsets_df = with_running_totals(
        ordered_splits_df, [], ["split_no"], ["n"]
    ).selectExpr(*split_keys, "running_n - n + 1 - first AS shift")
    return join_lookup(lines_df, offsets_df, split_keys).selectExpr(
        "position + shift AS line_id", "line_text"
    )

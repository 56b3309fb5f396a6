"""Durable streaming sinks with exactly-once semantics across restarts and failures.

Each sink runs a stream into a dedicated directory and returns the resulting output.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablelearn.sources.files import join_path
from tablelearn.sources.tables import BatchTable, Schema, Table
from tablelearn.streaming.runs import QueryCallback, Schedule, run_stream

# Number of totals table versions written by a run that are retained for in-flight readers.
_KEPT_FOR_READERS = 32

# Running totals are a few thousand rows at most, and each state partition writes files every batch.
_STATE_PARTITIONS = 2


def append_rows(
    stream_df: DataFrame,
    output_dir: str,
    schedule: Schedule | None = None,
    partition_by: Sequence[str] = (),
    meanwhile: QueryCallback | None = None,
) -> DataFrame:
    """Append to ``<output_dir>/rows`` with the file sink, whose metadata log commits each batch once."""
    path = appended_rows_path(output_dir)
    writer = (
        stream_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
    )
    run_stream(writer.partitionBy(*partition_by), output_dir, schedule, meanwhile)
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def appended_rows_path(output_dir: str) -> str:
    """Return the ``append_rows`` output path. Read this exact path so Spark uses the metadata log."""
    return join_path(output_dir, "rows")


def append_transformed_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: Schema,
    output_dir: str,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch and append the result to ``<output_dir>/batches``."""
    table = BatchTable(stream_df.sparkSession, join_path(output_dir, "batches"))

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not table.batch(batch_no).exists():
            table.append(batch_no, transform(batch_df))

    run_stream(stream_df.writeStream.foreachBatch(write_batch), output_dir, schedule)
    return table.read(schema)


def create_aggregation_session(spark: SparkSession) -> SparkSession:
    """Create a session for reading ``write_streaming_totals`` input, copying the config of ``spark``.

    A query takes its state partition count from its session when it first starts.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) == value:
            continue
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            # A builder can add configs to a running session that only take effect at startup.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    return session


def write_streaming_totals(
    totals_df: DataFrame, output_dir: str, schedule: Schedule | None = None
) -> DataFrame:
    """Write a low-cardinality streaming aggregation to ``<output_dir>/totals`` in complete mode.

    Spark's state store holds the totals, and each micro-batch overwrites the entire table.
    """
    spark = totals_df.sparkSession
    table = Table(spark, join_path(output_dir, "totals"))

    def write_batch(batch_df: DataFrame, _batch_no: int) -> None:
        table.write(batch_df)
        table.prune(_KEPT_FOR_READERS)

    run_stream(
        totals_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        output_dir,
        schedule,
    )
    return (
        table.read(totals_df.schema)
        if table.exists()
        else spark.createDataFrame([], totals_df.schema)
    )

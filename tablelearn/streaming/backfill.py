"""Read stored tables as streams to backfill a streaming job with historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tablelearn.sources import schemas
from tablelearn.sources.files import join_path

# Maximum input per core in a micro-batch, which bounds reprocessing after a failure.
_BYTES_PER_CORE = 256 << 20


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that limits micro-batches by file count if given, otherwise by bytes."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes)


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table directly from ``data_dir``, without copying it."""
    return file_stream_reader(spark, schemas.INPUT_SCHEMAS[name]).parquet(
        _table_glob(data_dir, name)
    )


def _table_glob(data_dir: str, name: str) -> str:
    # The file source needs a directory or a glob. Braces make a glob that also matches a single file.
    return join_path(data_dir, f"{{{name}.parquet}}")

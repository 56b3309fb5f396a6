"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tablelearn.sources.files import TemporaryFolder, join_path

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

_temporary_path: ContextVar[str | None] = ContextVar("temporary_path", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only local mode can do without the setting. It gets a temporary folder, until the process ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablelearn-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write the DataFrame to Parquet under the checkpoint directory.

    Prefer this for large, narrow DataFrames that are read repeatedly, which benefit from column
    pruning and vectorized reads.
    """
    spark = df.sparkSession
    path = join_path(
        _temporary_path.get() or get_checkpoint_dir(spark), f"stored-{uuid.uuid4().hex}"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread wrote with ``materialize_to_parquet`` in the context.

    Write the result to a separate table first: DataFrames backed by the deleted files will fail.
    """
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _temporary_path.set(temp_dir.path)
    try:
        yield
    finally:
        _temporary_path.reset(token)
        temp_dir.remove()

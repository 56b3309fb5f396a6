"""Versioned Parquet tables whose overwrites and appends never delete existing data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelearn.sources.files import SUCCESS_MARKER, Folder, VersionedFolder, join_path

Schema = StructType | str

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Table:
    """A versioned table with atomic overwrites. A failed write leaves the table unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.current() is not None

    def location(self) -> str:
        """Return the current version's plain Parquet directory, which external tools can read."""
        version = self._versions.current()
        if version is None:
            raise FileNotFoundError(f"{self._versions.path} holds no complete table")
        return join_path(self._versions.path, version)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the new version."""
        version = self._versions.reserve()
        path = join_path(self._versions.path, version)
        writer = df.write.options(**_SUCCESS_MARKER_OPTIONS)
        writer.parquet(path, partitionBy=list(partition_by) or None)
        self._versions.written(version)
        return _read_parquet(self._spark, [path], df.schema)

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the latest committed version."""
        return _read_parquet(self._spark, [self.location()], schema)

    def prune(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions written by this instance."""
        self._versions.prune(keep)


class BatchTable:
    """An append-only table of numbered batches. Appends are idempotent per batch number."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(self, batch_no: int, df: DataFrame) -> Table:
        """Write a batch unless it is already committed, and return its ``Table``."""
        batch = self.batch(batch_no)
        if not batch.exists():
            batch.write(df)
        return batch

    def batch(self, batch_no: int) -> Table:
        """Return the ``Table`` for a single batch."""
        return Table(self._spark, join_path(self._folder.path, f"batch-{batch_no:09d}"))

    def last_batch_no(self) -> int:
        """Return the highest committed batch number, or -1 if there is none."""
        return max(self._stored(), default=-1)

    def locations(self) -> list[str]:
        """Return the plain Parquet directories of all committed batches."""
        return list(self._stored().values())

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read all committed batches."""
        return _read_parquet(self._spark, self.locations(), schema)

    def _stored(self) -> dict[int, str]:
        markers = (
            path.split("/") for path in self._folder.find(f"batch-*/*/{SUCCESS_MARKER}")
        )
        return {
            int(batch.removeprefix("batch-")): join_path(
                self._folder.path, batch, version
            )
            for batch, version, _ in markers
        }


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by this library."""
    return Table(spark, path).read()


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small report DataFrame. Missing fields become null and extra fields are ignored."""
    rows, struct_type = list(rows), StructType.fromDDL(schema)
    arrow_table = pa.table(
        {name: [row.get(name) for row in rows] for name in struct_type.names}
    )
    return spark.createDataFrame(arrow_table, struct_type)


def _read_parquet(
    spark: SparkSession, paths: Iterable[str], schema: Schema | None
) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)

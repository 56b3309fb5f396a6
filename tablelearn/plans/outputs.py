"""Write a job's tables, quarantined rows and reports to its output directory."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.options import session_option
from tablelearn.operators.parsing import ValidatedRows
from tablelearn.sources.files import join_path
from tablelearn.sources.scratch import new_folder
from tablelearn.sources.tables import Table, create_report_df

_log = logging.getLogger("tablelearn")

# Number of status partitions plus one: a task falls back to sorting at this many open writers.
_OPEN_FILES = 3

# A Parquet row group is the smallest unit that a downstream task can read.
_ROW_GROUP_BYTES = 4 << 20


class Outputs:
    """A job's output directory. Writing to an existing name replaces the previous output."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._spark = spark
        self.folder = new_folder(spark, "output") if output_dir is None else output_dir

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join_path(self.folder, name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return the stored rows."""
        stored_df = Table(self._spark, self.path(name)).write(df, partition_by)
        _log.info("wrote %s", self.path(name))
        return stored_df

    def load(self, name: str, validated: ValidatedRows) -> DataFrame:
        """Write a parsed input partitioned by status and return its accepted rows.

        Valid rows go to ``status=accepted`` and invalid rows, with their rejection reason, to
        ``status=quarantined``. This parses the input once and replaces both partitions atomically.
        Tasks use concurrent writers, since sorting by status would spill on large inputs.
        """
        with (
            session_option(
                self._spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
            ),
            session_option(self._spark, "parquet.block.size", _ROW_GROUP_BYTES),
        ):
            stored_df = self.write(
                name, validated.with_status(), partition_by=["status"]
            )
        return stored_df.filter("status = 'accepted'").select(
            *validated.accepted_columns
        )

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Write rejected rows to a separate table under ``quarantine/``."""
        return self.write(join_path("quarantine", name), rejected_df)

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Write a metrics table under ``reports/``."""
        return self.write(join_path("reports", name), metrics_df)

    def report_rows(self, name: str, rows: Sequence[Mapping], schema: str) -> DataFrame:
        """Log driver-side metrics and write them under ``reports/``."""
        for row in rows:
            _log.info("%s: %s", name, row)
        return self.report(name, create_report_df(self._spark, rows, schema))

"""Test the cost of writing parsed input. All lines, including malformed ones, are synthetic."""

from pyspark.sql.functions import spark_partition_id

from tablelearn.operators.ratings import small_pair_tasks
from tablelearn.plans.outputs import Outputs
from tablelearn.plans.rating_files import PARSERS
from tablelearn.sources.tables import Table


def test_valid_and_quarantined_lines_are_written_without_sort(
    spark, monkeypatch, tmp_path
):
    original_write, plans = Table.write, []

    def explain_and_write(table, df, partition_by):
        writer = df.limit(0).write.option("path", str(tmp_path / "alike"))
        writer.saveAsTable("alike", format="parquet", partitionBy=partition_by)
        try:
            plans.extend(
                spark.sql("EXPLAIN INSERT INTO alike TABLE {rows}", rows=df).first()
            )
        finally:
            spark.sql("DROP TABLE alike")
        return original_write(table, df, partition_by)

    monkeypatch.setattr(Table, "write", explain_and_write)
    lines = spark.range(1_000).selectExpr(
        "id AS line_id",
        "if(id % 10 = 0, 'malformed', concat(id, '::1::4')) AS line_text",
    )
    outputs = Outputs(spark, str(tmp_path / "outputs"))
    assert outputs.load("lines", PARSERS["rating_lines"](lines)).count() == 900
    assert (
        Table(spark, outputs.path("lines"))
        .read()
        .filter("status = 'quarantined'")
        .count()
        == 100
    )
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_single_task_output_is_read_in_multiple_partitions(spark, tmp_path):
    lines = spark.range(1_100_000, numPartitions=1).selectExpr(
        "id AS line_id", "concat(abs(hash(id)), '::', id, '::4') AS line_text"
    )
    ratings = Outputs(spark, str(tmp_path)).load(
        "lines", PARSERS["rating_lines"](lines)
    )
    with small_pair_tasks(ratings):
        rows_per_partition = [
            n for _, n in ratings.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_partition) == 1_100_000
    assert max(rows_per_partition) <= 1_000_000

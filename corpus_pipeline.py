"""Pipeline that transforms raw documents into packed training sequences.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --data TABLES --output OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablelearn.llm import stages
from tablelearn.llm.packing import assemble_sequences
from tablelearn.llm.queries import read_documents
from tablelearn.sources.scratch import new_folder, temporary_tables
from tablelearn.sources.tables import Table

STAGES = [
    ("quality", stages.filter_quality),
    ("near_dedup", stages.deduplicate),
    ("pii", stages.redact),
    ("mixing", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage writes Parquet to shared storage, which the next stage reads. After each write,
    the stage's temporary tables and the previous stage's output are deleted.
    """
    docs_df = read_documents(spark, sf_dir)
    stage_table = Table(spark, new_folder(spark, "corpus"))
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs_df = stage_table.write(stage(spark, docs_df, sf_dir))
        stage_table.prune(keep=1)
    return docs_df


def main() -> None:
    """Run the pipeline on a data directory and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the table of sequences"
    )
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    Table(spark, options.output).write(assemble_sequences(run(spark, options.data)))


if __name__ == "__main__":
    main()

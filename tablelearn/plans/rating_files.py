"""Ingest the recommender's three ``::``-delimited files: ratings, personal lists and titles."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablelearn.operators import parsing
from tablelearn.operators.ratings import PAIR_KEY, max_rating_per_pair
from tablelearn.operators.titles import get_latest_titles
from tablelearn.plans.outputs import Outputs
from tablelearn.sources.files import Folder, join_path
from tablelearn.sources.inputs import read_input
from tablelearn.sources.tables import BatchTable
from tablelearn.streaming.backfill import read_input_stream
from tablelearn.streaming.runs import Schedule, run_stream
from tablelearn.streaming.upserts import UpsertTable

__all__ = [
    "rating_lines_load",
    "personal_lines_load",
    "movie_lines_load",
    "recommender_rejected_lines",
    "rating_lines_stream_merge",
]

PARSERS = {
    "rating_lines": parsing.parse_rating_lines,
    "personal_lines": parsing.parse_personal_lines,
    "movie_lines": parsing.parse_movie_lines,
}

_PAIR_TOTALS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, n_lines BIGINT"


def rating_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid rating lines as typed rows and quarantine malformed lines."""
    return _load_input(spark, data_dir, "rating_lines", Outputs(spark, output_dir))


def personal_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load personal lists, deduplicate by user and movie, and flag unrated movies as candidates."""
    outputs = Outputs(spark, output_dir)
    personal_df = max_rating_per_pair(
        _load_input(spark, data_dir, "personal_lines", outputs)
    )
    return outputs.write(
        "personal_lists",
        personal_df.selectExpr(
            *PAIR_KEY, "rating", "n_rows AS n_lines", "rating = 0 AS is_candidate"
        ),
    )


def movie_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one title and genre per movie, taken from its last line in the titles file."""
    outputs = Outputs(spark, output_dir)
    movies = _load_input(spark, data_dir, "movie_lines", outputs)
    return outputs.write("titles", get_latest_titles(movies))


def recommender_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from all three files and report line counts per file."""
    outputs = Outputs(spark, output_dir)
    lines = {name: read_input(spark, data_dir, name) for name in PARSERS}
    malformed_dfs = (
        PARSERS[name](df).rejected.selectExpr(f"'{name}' AS source_name", "*")
        for name, df in lines.items()
    )
    rejected_df = outputs.quarantine(
        "lines", reduce(DataFrame.unionByName, malformed_dfs)
    )
    # Derive accepted counts as total minus rejected to avoid parsing the inputs again.
    partial_counts = [
        *(df.selectExpr(f"'{name}'", "count(*)", "0L") for name, df in lines.items()),
        rejected_df.selectExpr("source_name", "-1L", "1L"),
    ]
    counts_df = (
        reduce(DataFrame.union, partial_counts)
        .toDF("source_name", "accepted", "rejected")
        .groupBy("source_name")
        .agg(expr("sum(accepted) AS n_accepted"), expr("sum(rejected) AS n_rejected"))
    )
    outputs.report("line_counts", counts_df)
    return rejected_df


def rating_lines_stream_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Build the clean ratings by upserting streamed rating lines in micro-batches."""
    lines = read_input_stream(spark, data_dir, "rating_lines")
    return run_rating_merge(
        lines, Outputs(spark, output_dir).path("merge"), n_slices=n_batches
    )


def run_rating_merge(
    lines: DataFrame,
    output_dir: str,
    schedule: Schedule | None = None,
    n_slices: int = 1,
) -> DataFrame:
    """Upsert a stream of rating lines by user and movie and return the current clean ratings.

    Spark streams whole files, so each micro-batch can be split into ``n_slices`` batches by hashing
    ``line_id``. Batch IDs depend on ``n_slices``, so the first run's value is persisted and reused.
    Pairs rated 0 stay in the stored table, since they affect later upserts of the same key.
    """
    spark = lines.sparkSession
    pairs_table = UpsertTable(
        spark, join_path(output_dir, "pairs"), _PAIR_TOTALS_SCHEMA, _merge_pairs
    )
    quarantine_table = BatchTable(spark, join_path(output_dir, "quarantine"))
    n_slices = int(Folder(spark, output_dir).remember("slices", n_slices))

    def upsert_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        with parsing.parse_rating_lines(micro_batch_df).cached() as validated:
            for slice_index in range(n_slices):
                batch_id = micro_batch_id * n_slices + slice_index
                slice_filter = f"pmod(hash(line_id), {n_slices}) = {slice_index}"
                quarantine_table.append(
                    batch_id, validated.rejected.filter(slice_filter)
                )
                valid_df = validated.accepted.filter(slice_filter)
                pairs_table.upsert(
                    batch_id, valid_df.selectExpr(*PAIR_KEY, "rating", "1L AS n_lines")
                )

    run_stream(lines.writeStream.foreachBatch(upsert_batch), output_dir, schedule)
    return pairs_table.read().filter("rating <> 0")


def _load_input(
    spark: SparkSession, data_dir: str, name: str, outputs: Outputs
) -> DataFrame:
    return outputs.load(name, PARSERS[name](read_input(spark, data_dir, name)))


def _merge_pairs(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR_KEY).agg(
        expr("max(rating) rating"), expr("sum(n_lines) n_lines")
    )

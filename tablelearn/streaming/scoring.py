"""Score a stream of biosignal messages with a saved logistic regression model."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablelearn.functions import literals
from tablelearn.operators.logistic.model import LogisticModel
from tablelearn.operators.metrics import TIE_DECIMALS
from tablelearn.operators.parsing import parse_messages
from tablelearn.sources.files import Folder, join_path
from tablelearn.streaming.runs import QueryCallback, Schedule, start_stream
from tablelearn.streaming.sinks import append_rows, appended_rows_path

_MAX_DISPLAY_ROWS = 20
_DISPLAY_SCHEDULE = Schedule(interval_seconds=0.25)


def score_messages(messages: DataFrame, model: LogisticModel) -> DataFrame:
    """Parse and score a batch or streaming DataFrame of messages, adding an ``outcome`` column.

    A ``scored`` message has ``features``, ``probability`` and ``prediction``. A ``rejected`` one
    retains its raw ``payload`` and has a ``reason``.
    """
    parsed_df = parse_messages(messages, len(model.coefficients)).with_status()
    return model.score(parsed_df).selectExpr(
        "* EXCEPT (status, risk, margin)",
        "if(reason IS NULL, 'scored', 'rejected') AS outcome",
    )


def run_scorer(
    messages: DataFrame,
    model_dir: str,
    folder: str,
    schedule: Schedule | None = None,
    show: bool = False,
    meanwhile: QueryCallback | None = None,
) -> DataFrame:
    """Score a stream with the model in ``model_dir`` and return all outcomes written so far.

    Scores go to ``<folder>/rows/outcome=scored`` and quarantined messages to
    ``<folder>/rows/outcome=rejected``. Each micro-batch is read and parsed once and committed to
    both partitions atomically, so every message is in exactly one whenever the scorer stops.
    ``show`` prints the first scores of each committed batch.
    """
    spark = messages.sparkSession
    outcomes_df = score_messages(messages, LogisticModel.load(spark, model_dir))
    with _display_scores(spark, folder) if show else nullcontext():
        return append_rows(outcomes_df, folder, schedule, ["outcome"], meanwhile)


def explain_alarms(
    valid_df: DataFrame, model: LogisticModel, train_means: Sequence[float], k: int = 3
) -> DataFrame:
    """Return each flagged row's top ``k`` features by margin contribution, with the rank in ``place``.

    ``contribution`` is ``coefficient * (feature_value - train_mean)``. Ties are broken by the lower
    ``feature_no``. Features are ranked within each row, so this also works on streaming DataFrames.
    """
    terms = [
        {"feature_no": feature_no, "weight": weight, "train_mean": mean}
        for feature_no, (weight, mean) in enumerate(
            zip(model.coefficients, train_means)
        )
    ]
    term_type = "STRUCT<feature_no INT, weight DOUBLE, train_mean DOUBLE>"
    terms_literal = literals.nested(terms, f"ARRAY<{term_type}>")
    contribution_expr = "term.weight * (features[term.feature_no] - term.train_mean)"
    ranked_expr = f"""sort_array(transform({terms_literal}, term -> struct(
        -round({contribution_expr}, {TIE_DECIMALS}) AS _order, term.feature_no,
        features[term.feature_no] AS feature_value, term.train_mean,
        {contribution_expr} AS contribution)))"""
    return (
        model.score(valid_df)
        .filter("prediction = 1")
        .selectExpr(
            "*", f"posexplode(slice({ranked_expr}, 1, {k})) AS (_position, _reason)"
        )
        .selectExpr("*", "_position + 1 AS place", "_reason.*")
        .drop("_position", "_reason", "_order")
    )


def hourly_risk(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate received, scored and flagged counts and mean probability by event-time hour.

    No watermark is set because it would drop late data, so state grows by one row per hour.
    """
    hour_expr = "make_timestamp_ntz(year(sent_at), month(sent_at), day(sent_at), hour(sent_at), 0, 0)"
    return outcomes_df.groupBy(expr(f"{hour_expr} AS hour_start")).agg(
        expr("count(*) AS n_messages"),
        expr("count(prediction) AS n_scored"),
        expr("count_if(prediction = 1) AS n_flagged"),
        expr("avg(probability) AS mean_probability"),
    )


@contextmanager
def _display_scores(spark: SparkSession, folder: str) -> Iterator[None]:
    """Tail the scorer's output. Avoids the console sink, which collects entire batches."""
    path = appended_rows_path(folder)
    Folder(spark, path).make()
    committed_df = spark.readStream.schema(
        "features ARRAY<DOUBLE>, probability DOUBLE, prediction INT, outcome STRING"
    ).parquet(path)

    def print_batch(batch_df: DataFrame, batch_no: int) -> None:
        print(f"Batch {batch_no}")
        batch_df.filter("outcome = 'scored'").drop("outcome").show(_MAX_DISPLAY_ROWS)

    writer = committed_df.writeStream.foreachBatch(print_batch)
    query = start_stream(writer, join_path(folder, "display"), _DISPLAY_SCHEDULE)
    try:
        yield
        query.processAllAvailable()
    finally:
        query.stop()

"""Run a whole job or a named query. Cluster settings come from ``spark-submit``."""

import argparse
import inspect
import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.als import tuning
from tablelearn.operators.records import SharedRecordsError
from tablelearn.operators.titles import DEFAULT_TOP_K
from tablelearn.plans import (
    baseline,
    biosignals,
    factors,
    flower_net,
    flowers,
    icu,
    mortality,
    mortality_release,
    rating_files,
    ratings,
    recommender,
)
from tablelearn.plans.outputs import Outputs
from tablelearn.streaming.replay import Pace
from tablelearn.streaming.runs import Schedule
from tablelearn.streaming.topics import FolderTopic, KafkaTopic, Topic

_QUERY_MODULES = (
    rating_files,
    ratings,
    baseline,
    factors,
    recommender,
    icu,
    mortality,
    mortality_release,
    biosignals,
    flowers,
    flower_net,
)
QUERIES = {
    name: getattr(module, name) for module in _QUERY_MODULES for name in module.__all__
}

_SEARCH_STRATEGIES = {
    "validation": tuning.search_on_validation,
    "folds": tuning.search_by_folds,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name, and print the first rows of its result."""
    options = _parser().parse_args(arguments)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{_get_doc_summary(function)}"
                for name, function in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablelearn").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tablelearn {options.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        result = options.run(spark, options)
    except (FileNotFoundError, FileExistsError, SharedRecordsError) as refusal:
        raise SystemExit(f"tablelearn: error: {refusal}") from None
    if result is not None:
        result.show(options.rows, truncate=60)


def recommend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune a factor model on rating files and list the best unrated films of each user."""
    search = partial(
        _SEARCH_STRATEGIES[options.search],
        ranks=options.ranks,
        iterations=options.iterations,
    )
    inputs = options.ratings, options.personal, options.movies
    result = recommender.run_recommender(
        spark, *inputs, options.output, search, options.top
    )
    return result.lists.orderBy("user_id", "place")


def suggest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the best unrated films of new personal lists with a saved factor model."""
    paths = options.model, options.personal, options.movies, options.output
    return recommender.run_saved_recommender(spark, *paths, options.top).orderBy(
        "user_id", "place"
    )


def train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune a logistic mortality model by cross-validation, save it and test it."""
    paths = options.train, options.test, options.output, options.model
    return mortality.run_training(
        spark, *paths, refuse_shared=options.refuse_shared, export_dir=options.export
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send the lines of a labelled file to a topic without their labels."""
    topic = _topic(options)
    biosignals.run_publisher(
        spark, options.lines, topic, options.separator, options.sender
    )


def replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Like publish, but in file order and at a steady pace."""
    pace = Pace(options.seconds_per_message, options.speedup, options.batch_size)
    topic, folder = _topic(options), options.output
    biosignals.run_replay(
        spark, options.lines, topic, folder, pace, options.separator, options.seconds
    )


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the messages of a topic with a saved mortality model."""
    schedule = None if options.catch_up else Schedule(options.interval, options.seconds)
    biosignals.run_topic_scorer(
        spark,
        _topic(options),
        options.model,
        options.output,
        schedule,
        show=not options.quiet,
    )


def classify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train the neural flower classifier, test it and save it."""
    return flower_net.run_flower_classifier(
        spark, options.flowers, options.output, options.model
    )


def identify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Name the species of new flowers with a saved net."""
    return flower_net.run_saved_classifier(
        spark, options.flowers, options.model, options.output
    )


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    function = QUERIES[options.name]
    if options.output is None:
        return function(spark, options.data)
    if "output_dir" in inspect.signature(function).parameters:
        function = partial(function, output_dir=options.output)
    return Outputs(spark, options.output).write("result", function(spark, options.data))


def _topic(options: argparse.Namespace) -> Topic:
    if options.brokers is None:
        return FolderTopic(options.topic)
    return KafkaTopic(options.brokers, options.topic)


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablelearn", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run: Command, **required: str) -> Callable:
        """Declare a command with its required options; returns the way to add further ones."""
        own = commands.add_parser(
            run.__name__, help=_get_doc_summary(run), description=_get_doc_summary(run)
        )
        own.set_defaults(run=run)
        for name, meaning in required.items():
            own.add_argument(f"--{name}", required=True, help=meaning)
        if "topic" in required:
            own.add_argument(
                "--brokers", help="Kafka brokers; without them the topic is a folder"
            )
        if "lines" in required:
            own.add_argument(
                "--separator", help="what parts the values, if not white space"
            )
        return own.add_argument

    output = "the folder for results and progress"
    topic = "a Kafka topic or a folder"
    labelled = "lines of a label and 21 biosignals"
    model = "the folder of a saved model"
    films = {
        "personal": "lines of user::movie::rating, where 0 marks a film to consider",
        "movies": "lines of movie::title::genre",
    }

    add = command(
        recommend, ratings="lines of user::movie::rating", **films, output=output
    )
    add(
        "--search",
        choices=_SEARCH_STRATEGIES,
        default="validation",
        help="how settings are compared",
    )
    add("--ranks", type=_count, nargs="+", default=tuning.RANKS)
    add("--iterations", type=_count, nargs="+", default=tuning.ITERATIONS)
    add("--top", type=_count, default=DEFAULT_TOP_K, help="films per user")

    add = command(suggest, model=model, **films, output=output)
    add("--top", type=_count, default=DEFAULT_TOP_K, help="films per user")

    add = command(train, train=labelled, test=labelled, output=output)
    add("--model", help="the model's folder, if not below the output")
    add(
        "--refuse-shared",
        action="store_true",
        help="fail if test records occur in training",
    )
    add("--export", help="a folder for the winner in Spark ML's form")

    add = command(publish, lines=labelled, topic=topic)
    add("--sender", help="a name under which a folder topic gets each line only once")

    add = command(replay, lines=labelled, topic=topic, output=output)
    add("--seconds-per-message", type=int, default=Pace.seconds_per_message)
    add("--speedup", type=float, default=Pace.speedup)
    add("--batch-size", type=_count, default=Pace.messages_per_batch)
    add("--seconds", type=float, default=math.inf, help="stop after this time")

    add = command(score, topic=topic, model=model, output=output)
    add(
        "--interval",
        type=float,
        default=Schedule.interval_seconds,
        help="seconds per batch",
    )
    add(
        "--seconds",
        type=float,
        default=Schedule.run_seconds,
        help="stop after this time",
    )
    add("--catch-up", action="store_true", help="score what has arrived, then stop")
    add("--quiet", action="store_true", help="do not print each batch")

    add = command(
        classify, flowers="lines of four measurements and a species", output=output
    )
    add("--model", help="the net's folder, if not below the output")

    command(identify, flowers="lines of four measurements", model=model, output=output)

    add = command(query, data="the folder of the input tables")
    add(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one of those that the list command prints",
    )
    add("--output", help="the folder for the result and all that the query stores")
    return parser

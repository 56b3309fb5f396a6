"""Validate, profile, split and encode the flower measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablelearn.operators import classes, metrics, profiling
from tablelearn.operators.nearest_mean import NearestMeanClassifier
from tablelearn.operators.parsing import validate_flowers
from tablelearn.operators.splitting import exact_split, hash_split, split_names_table
from tablelearn.plans.outputs import Outputs
from tablelearn.sources.inputs import read_input
from tablelearn.sources.schemas import MEASURES

__all__ = [
    "flowers_load",
    "flower_species_index",
    "flower_split_exact_sizes",
    "flower_one_hot",
    "flower_species_profile",
    "flower_quartiles_approx",
    "flower_pair_bins",
    "flower_correlations",
    "flower_density_curves",
    "flower_baseline_metrics",
]

SEED = 0
SPLIT_FRACTIONS = {"train": 0.7, "test": 0.3}
BIN_WIDTH_CM = 0.5

_BY_MEASURE = ["species", "measure_name"]
_BY_MEASURE_PAIR = ["species", "x_name", "y_name"]


def flowers_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid flowers as feature vectors, quarantine invalid ones and return all rows."""
    validated = validate_flowers(read_input(spark, data_dir, "flowers")).with_status()
    written = Outputs(spark, output_dir).write(
        "flowers", validated, partition_by=["status"]
    )
    return written.selectExpr(
        "sample_id", "features", "species", "reason IS NULL AS is_valid", "reason"
    )


def flower_species_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species with its class index, assigned in byte order, and its row count."""
    label_index = classes.index_labels(
        read_valid_flowers(spark, data_dir), "species"
    ).rows
    return label_index.toDF("species", "species_index", "n_flowers")


def flower_split_exact_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 70/30 train/test split of the flowers in a reproducible random order."""
    flowers = read_valid_flowers(spark, data_dir).select("sample_id", "species")
    return exact_split(flowers, ["sample_id"], SPLIT_FRACTIONS["train"], SEED)


def flower_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode species using the training split's label index, and report unseen species."""
    split_df = split_flowers(read_valid_flowers(spark, data_dir))
    label_index = classes.index_labels(
        split_df.filter("split_name = 'train'"), "species"
    )
    encoded = classes.one_hot_encode(split_df, "species", label_index)
    unseen = encoded.filter(col("class_index") == label_index.n_rows).groupBy("species")
    Outputs(spark, output_dir).report(
        "unseen_species", unseen.agg(expr("count(*) n_flowers"))
    )
    return encoded.selectExpr(
        "sample_id", "split_name", "species", "class_index AS species_index", "one_hot"
    )


def flower_species_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min and max of each measurement by species."""
    return profiling.summarise(
        _read_measurements(spark, data_dir), _BY_MEASURE, "n_flowers"
    )


def flower_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of each measurement by species."""
    return profiling.estimate_quartiles(
        _read_measurements(spark, data_dir), _BY_MEASURE, "n_flowers"
    )


def flower_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2D histograms by species, with 0.5 cm bins, for the scatter panels of a pair plot."""
    pairs = profiling.explode_feature_pairs(
        read_valid_flowers(spark, data_dir), MEASURES, ["species"]
    )
    return profiling.histogram_2d(pairs, _BY_MEASURE_PAIR, BIN_WIDTH_CM, "n_flowers")


def flower_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise measurement correlations by species and overall (``species = ''``)."""
    flowers = read_valid_flowers(spark, data_dir)
    with_overall = flowers.selectExpr(
        "features", "explode(array(species, '')) AS species"
    )
    return profiling.correlate(with_overall, MEASURES, ["species"], "n_flowers")


def flower_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density estimate of each measurement by species, for the diagonal of a pair plot."""
    return profiling.estimate_density_curves(
        _read_measurements(spark, data_dir), _BY_MEASURE
    )


def flower_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-mean classifier's accuracy and cross-entropy on both splits."""
    split_df = split_flowers(read_valid_flowers(spark, data_dir))
    model = NearestMeanClassifier.fit(
        split_df.filter("split_name = 'train'"), "species", len(MEASURES)
    )
    split_metrics = metrics_by_split(model.judge(split_df, "species"))
    return split_metrics.withColumnRenamed("n_rows", "n_flowers")


def read_valid_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid flowers in ``data_dir`` as ``sample_id``, ``features`` and ``species``."""
    return validate_flowers(read_input(spark, data_dir, "flowers")).accepted


def split_flowers(flowers: DataFrame) -> DataFrame:
    """Add a ``split_name`` column (train or test) based on a hash of ``sample_id``."""
    return hash_split(flowers, ["sample_id"], SPLIT_FRACTIONS, SEED)


def metrics_by_split(scored: DataFrame) -> DataFrame:
    """Compute classification metrics for both splits, even if one is empty."""
    all_splits = metrics.with_empty_groups(
        scored, split_names_table(scored.sparkSession, SPLIT_FRACTIONS)
    )
    return metrics.compute_classification_metrics(all_splits, ["split_name"])


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.by_name(read_valid_flowers(spark, data_dir), MEASURES, ["species"])

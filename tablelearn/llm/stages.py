"""Pipeline stages that turn raw documents into training sequences, with production settings.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve their input columns, regardless of name. Every stage processes texts of any length
without truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablelearn.llm import mixing, packing
from tablelearn.llm.pii import detection
from tablelearn.llm.quality import drop_low_quality
from tablelearn.llm.queries import MIXTURE, build_checksummed_pieces
from tablelearn.llm.text_dedup import drop_near_duplicates
from tablelearn.llm.tokens import token_count


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Strip boilerplate lines, and drop null, empty, short, repetitive and boilerplate-heavy texts.

    A null source is treated as a separate host. Duplicate rows count as one document and are kept
    or dropped together.
    """
    return _refresh_char_count(drop_low_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id.

    Duplicate rows collapse to one, and null ids sort last. Null and blank texts are always kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders.

    No rows are dropped. Duplicates are redacted identically; null and empty texts are unchanged.
    """
    classifier = detection.fit_span_classifier(
        detection.generate_synthetic_examples(docs)
    )
    return _refresh_char_count(
        docs.withColumn("text", detection.redact_pii(classifier))
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target weights. Upsampled rows keep their ids.

    A null language or source forms its own stratum, and a null or empty text counts as one token.
    Rows with the same id within a stratum are kept or dropped together.
    """
    plan = mixing.plan_mixture(docs, MIXTURE, token_count())
    return mixing.apply_mixture(docs, MIXTURE, plan, epoch_column=None)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each row and pack its pieces, with their token ids, into training sequences.

    A null or empty text counts as one token, and each duplicate row produces its own pieces.
    """
    packed = packing.pack_pieces(build_checksummed_pieces(docs))
    return packed.select(
        *(name for name in packed.columns if name != "token_ids"), "token_ids"
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if that column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )

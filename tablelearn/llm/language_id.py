"""Language identification by sparse logistic regression on TF-IDF character n-grams."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from tablelearn.llm.language_model import (
    N_FEATURES,
    Ftrl,
    WeightLayout,
    count_ngrams,
    softmax,
    tf_idf,
)
from tablelearn.llm.rows import text_of, unwrap_rows, wrap_rows
from tablelearn.llm.sampling import sample_stratified

UNDETERMINED = "und"

_ROWS_PER_SHARD = 512

# Hold out every Nth sampled text of each language for calibration.
_CALIBRATION_STEP = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and fitted classifier parameters. The size never exceeds 35 MB."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        layout = WeightLayout(len(self.languages))
        weight_matrix = layout.by_feature(self.weights)
        chunks = layout.parts(tf_idf(text, self.idf))
        return sum(values @ weight_matrix[idx] for idx, values in chunks).astype(
            np.float64
        )


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 4096,
    epochs: int = 2,
    optimiser: Ftrl = Ftrl(),
    seed: int = 42,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on labelled texts that contain at least one letter.

    Only the text and label columns are read. Document frequencies are computed over all valid rows.
    The classifier is fitted on at most ``sample_rows`` distinct, untruncated texts, stratified by
    language so that rare languages are represented. FTRL runs on shards of the sample in parallel,
    and the shard states are averaged. A fifth of the sample is held out to select the softmax
    temperature that minimises log loss. If there are no valid rows, the model has no languages.
    """
    examples = labelled_df.select(
        text_of(text_column).alias("text"),
        col(label_column).cast("string").alias("label"),
    ).filter(r"label IS NOT NULL AND text RLIKE r'\p{L}'")
    idf = _compute_idf(examples)
    sample = sample_stratified(examples, "label", sample_rows, seed)
    label_counts = dict(sample.groupBy("label").count().collect())
    model = LanguageModel(tuple(sorted(label_counts)), idf, np.zeros(0, np.float32))
    if not label_counts:
        return model
    is_holdout = col("place") % _CALIBRATION_STEP == 0
    n_shards = math.ceil(sum(label_counts.values()) / _ROWS_PER_SHARD)
    weights = _train(sample.filter(~is_holdout), n_shards, model, optimiser, epochs)
    model = replace(model, weights=weights)
    return replace(
        model, temperature=_fit_temperature(sample.filter(is_holdout), model)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text, ``lang_pred``, and its probability ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties resolve to the first language in sorted order. Long texts are processed
    in chunks, duplicate rows get identical results, and empty input yields empty output. Existing
    columns with the output names are overwritten. No shuffle is required.
    """

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [_predict_language(model, text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    scored_df = wrap_rows(docs, guess=predict(text_of(text_column))).select(
        "row", "guess.*"
    )
    return unwrap_rows(scored_df, "lang_pred", "score")


def _predict_language(model: LanguageModel, text: str) -> tuple[str, float]:
    if not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    probabilities = softmax(model.logits(text) / model.temperature)
    return model.languages[probabilities.argmax()], probabilities.max()


def _compute_idf(examples: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-task counts. An extra slot holds the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[N_FEATURES] += len(batch)
            for text in batch["text"]:
                np.add.at(counts, count_ngrams(text.as_py())[0], 1)
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "slot BIGINT, n BIGINT"
    )
    (counts,) = _sum_by_slot(partial_counts, N_FEATURES + 1)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _train(
    train_df: DataFrame,
    n_shards: int,
    model: LanguageModel,
    optimiser: Ftrl,
    epochs: int,
) -> np.ndarray:
    layout = WeightLayout(len(model.languages))
    label_to_index = {language: index for index, language in enumerate(model.languages)}

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("place", "descending"), ("draw", "ascending")])
        examples = (
            (tf_idf(text.as_py(), model.idf), label_to_index[label.as_py()])
            for _ in range(epochs)
            for text, label in zip(shard["text"], shard["label"])
        )
        z, n = optimiser.learn(examples, layout)
        return pa.table({"slot": np.flatnonzero(n), "z": z[n > 0], "n": n[n > 0]})

    sharded_df = train_df.withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
    shards = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    states = shards.applyInArrow(train_shard, "slot BIGINT, z FLOAT, n FLOAT")
    return optimiser.weights(*_sum_by_slot(states, layout.size) / n_shards).astype(
        np.float32
    )


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the softmax temperature that minimises log loss on the holdout set.

    Labels are smoothed as in Platt scaling to avoid overconfidence when the sample has no errors.
    """
    n_rows = holdout_df.count()
    if not n_rows:
        return 1.0
    smoothing = 1 / (n_rows + 2)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(_TEMPERATURES))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                logits = model.logits(text.as_py())
                target = (1 - smoothing) * logits[
                    model.languages.index(label)
                ] + smoothing * logits.mean()
                losses += np.logaddexp.reduce(
                    (logits - target) / _TEMPERATURES[:, None], axis=1
                )
        yield pa.record_batch({"slot": np.arange(len(losses)), "loss": losses})

    partial_losses = holdout_df.mapInArrow(sum_losses, "slot BIGINT, loss DOUBLE")
    return float(
        _TEMPERATURES[_sum_by_slot(partial_losses, len(_TEMPERATURES)).argmin()]
    )


def _sum_by_slot(partials_df: DataFrame, n_slots: int) -> np.ndarray:
    """Sum each value column by ``slot`` and return a dense array with one row per column."""
    names = partials_df.columns[1:]
    sums = (
        partials_df.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    dense = np.zeros((len(names), n_slots))
    dense[:, sums["slot"].to_numpy()] = [sums[name].to_numpy() for name in names]
    return dense

"""Span classifier training, and PII detection and redaction on DataFrames."""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, pmod, xxhash64

from tablelearn.llm.pii import examples, patterns
from tablelearn.llm.pii.boosting import BoostedTrees, platt_scaling, sigmoid
from tablelearn.llm.pii.features import describe
from tablelearn.llm.pii.patterns import KINDS, Span
from tablelearn.llm.rows import text_of, iter_text_slices, unwrap_rows, wrap_rows
from tablelearn.llm.sampling import sample_by_hash
from tablelearn.operators.blocks import to_matrix
from tablelearn.sources.scratch import materialize_to_parquet
from tablelearn.sources.tables import create_report_df

_SPAN_ARROW_TYPES = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_SPAN_SCHEMA = "kind STRING, start BIGINT, end BIGINT"

_CANDIDATES_PER_BATCH = 4096

# Hold out about one in N labelled texts for calibration.
_CALIBRATION_STEP = 4


class _Detection(NamedTuple):
    span: Span
    probability: float
    is_base: bool


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted trees and the Platt scaling parameters that calibrate their margins."""

    trees: BoostedTrees
    slope: float
    intercept: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each candidate's feature vector."""
        return sigmoid(self.slope * self.trees.margins(features) + self.intercept)


def generate_synthetic_examples(
    docs: DataFrame,
    n_texts: int = 256,
    examples_per_text: int = 32,
    seed: int = 42,
    text_column: str = "text",
) -> DataFrame:
    """Generate about ``n_texts * examples_per_text`` training examples from an unlabelled corpus.

    Each example has ``text`` and ``spans``. Synthetic PII and hard negatives are inserted among
    words from at most ``n_texts`` documents. With fewer documents, each is reused more often, and
    an empty corpus falls back to a default vocabulary.
    """
    sample = sample_by_hash(
        docs.select(text_of(text_column).alias("text")), n_texts, seed
    )
    source_df = sample.unionByName(
        create_report_df(
            docs.sparkSession, [{"text": "", "draw": seed}], "text STRING, draw BIGINT"
        )
    )
    n_per_source = n_texts * examples_per_text // source_df.count()

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row_seed in zip(batch["text"], batch["draw"].to_pylist()):
                source_text, rng = text.as_py(), random.Random(row_seed)
                texts, spans = zip(
                    *(
                        examples.generate_example(source_text, rng)
                        for _ in range(n_per_source)
                    )
                )
                span_dicts = [
                    list(map(_span_to_dict, text_spans)) for text_spans in spans
                ]
                yield pa.record_batch(
                    {
                        "text": texts,
                        "spans": pa.array(
                            span_dicts, pa.list_(pa.struct(_SPAN_ARROW_TYPES))
                        ),
                    }
                )

    # Materialise, since a second Python UDF in the same task would double an executor's workers.
    return materialize_to_parquet(
        source_df.mapInArrow(
            generate, f"text STRING, spans ARRAY<STRUCT<{_SPAN_SCHEMA}>>"
        )
    )


def fit_span_classifier(
    labelled_df: DataFrame,
    sample_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 6,
    learning_rate: float = 0.5,
    seed: int = 42,
) -> SpanClassifier:
    """Train a span classifier on texts labelled with all their ground-truth ``spans``.

    Labels can come from annotation or from ``generate_synthetic_examples``. A candidate is positive
    if its kind, start and end match a ground-truth span. Executors generate candidates and extract
    features; the trees and their calibration are fitted on at most ``sample_rows`` candidates.
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = (
            (
                describe(row["text"], span),
                _span_to_dict(span) in row["spans"],
                row["calibrates"],
            )
            for batch in batches
            for row in batch.to_pylist()
            for span in patterns.find_candidate_spans(row["text"])
        )
        for chunk in batched(candidates, _CANDIDATES_PER_BATCH):
            features, labels, holdout_flags = zip(*chunk)
            matrix = pa.array(list(np.array(features, np.float32)))
            yield pa.record_batch(
                {"features": matrix, "label": labels, "calibrates": holdout_flags}
            )

    spans_expr = "transform(nvl(spans, array()), span -> struct(span.kind, span.start, span.end))"
    texts = labelled_df.select(
        text_of("text").alias("text"),
        expr(spans_expr).cast(f"ARRAY<STRUCT<{_SPAN_SCHEMA}>>").alias("spans"),
        (pmod(xxhash64(lit(seed), "text"), _CALIBRATION_STEP) == 0).alias("calibrates"),
    )
    candidates_df = texts.mapInArrow(
        extract_candidates, "features ARRAY<FLOAT>, label BOOLEAN, calibrates BOOLEAN"
    )
    sample = sample_by_hash(candidates_df, sample_rows, seed).toArrow().sort_by("draw")
    labels, is_holdout = (sample[name].to_numpy() for name in ("label", "calibrates"))
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            f"{len(sample)} candidates are too few to train and calibrate on"
        )
    features = to_matrix(sample["features"], len(sample["features"][0]))
    trees = BoostedTrees.fit(
        features[~is_holdout], labels[~is_holdout], n_trees, depth, learning_rate
    )
    return SpanClassifier(
        trees, *platt_scaling(trees.margins(features[is_holdout]), labels[is_holdout])
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    miss_cost: float = 2.0,
    text_column: str = "text",
) -> DataFrame:
    """Add PII ``spans``, each with ``kind``, ``start``, ``end``, ``probability`` and ``is_base``.

    Offsets are in code points, and ends are exclusive. Base spans are unambiguous pattern matches
    and are always kept. A candidate is kept if its calibrated probability is at least
    ``1 / (1 + miss_cost)`` and it is not fully covered by higher-probability spans. That threshold
    is optimal when a false negative costs ``miss_cost`` times as much as a false positive. Spans
    may overlap, and are sorted by start, then by kind.

    A null or empty text has no spans. Runtime is linear in text length, duplicate rows get
    identical spans, and no shuffle is required.
    """
    span_type = pa.struct(
        _SPAN_ARROW_TYPES | {"probability": pa.float64(), "is_base": pa.bool_()}
    )

    @arrow_udf(f"ARRAY<STRUCT<{_SPAN_SCHEMA}, probability DOUBLE, is_base BOOLEAN>>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_string_batches(batches):
            span_dicts = [
                [
                    _span_to_dict(span) | {"probability": p, "is_base": is_base}
                    for span, p, is_base in detections
                ]
                for detections in _detect_spans(texts, classifier, miss_cost)
            ]
            yield pa.array(span_dicts, pa.list_(span_type))

    return unwrap_rows(wrap_rows(docs, spans=detect(text_of(text_column))), "spans")


def redact_pii(
    classifier: SpanClassifier, miss_cost: float = 2.0, text_column: str = "text"
) -> Column:
    """Replace each span that ``detect_pii`` would report with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. A null text stays null.
    """

    @arrow_udf("STRING")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_string_batches(batches):
            detections = _detect_spans(texts, classifier, miss_cost)
            redacted = [
                _mask_spans(text, matches) if matches else None
                for text, matches in zip(texts, detections)
            ]
            yield pa.array(redacted, pa.string())

    return coalesce(redact(text_of(text_column)), col(text_column))


def _detect_spans(
    texts: Sequence[str], classifier: SpanClassifier, miss_cost: float
) -> list[list[_Detection]]:
    """Return the sorted detections for each text, scoring candidates in batches across texts."""
    accepted = {i: [] for i, text in enumerate(texts) if patterns.TRIGGER.search(text)}
    candidates = (
        (i, span) for i in accepted for span in patterns.find_candidate_spans(texts[i])
    )
    for chunk in batched(candidates, _CANDIDATES_PER_BATCH):
        features = np.array([describe(texts[i], span) for i, span in chunk], np.float32)
        probs = classifier.probabilities(features)
        for (i, span), prob in compress(
            zip(chunk, probs), probs >= 1 / (1 + miss_cost)
        ):
            accepted[i].append(_Detection(span, prob, is_base=False))
    return [
        _merge_with_base_spans(text, accepted[i]) if i in accepted else []
        for i, text in enumerate(texts)
    ]


def _merge_with_base_spans(text: str, accepted: list[_Detection]) -> list[_Detection]:
    base_detections = [
        _Detection(span, 1.0, is_base=True) for span in patterns.find_base_spans(text)
    ]
    covered, selected = np.zeros(len(text), bool), []
    for detection in [
        *base_detections,
        *sorted(accepted, key=lambda d: -d.probability),
    ]:
        start, _, end = detection.span
        if detection.is_base or not covered[start:end].all():
            covered[start:end] = True
            selected.append(detection)
    return sorted(selected)


def _mask_spans(text: str, detections: Sequence[_Detection]) -> str:
    parts, cursor = [], 0
    for span, *_ in detections:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _span_to_dict(span: Span) -> dict:
    return {"kind": KINDS[span.kind], "start": span.start, "end": span.end}


def _iter_string_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence[str]]:
    for batch in batches:
        for texts in iter_text_slices(batch):
            yield texts.to_numpy(zero_copy_only=False)

"""Tests for language identification: held-out accuracy, calibration and sparsity."""

import random
import zlib

import numpy as np
import pytest

from tablelearn.llm import language_model, queries
from tablelearn.llm.language_id import fit_language_model, identify_languages
from tablelearn.llm.language_model import (
    N_FEATURES,
    Ftrl,
    WeightLayout,
    count_ngrams,
    tf_idf,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_sorted_rows, to_pandas


def generate_synthetic_text(rng, alphabet, weights=None, length=30):
    """Generate text in a synthetic language defined by its character frequencies."""
    return "".join(rng.choices(alphabet, weights, k=length))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = queries.read_corpus_table(spark, medium_dir, "documents")
    result_df = queries.document_languages(spark, medium_dir)
    predictions = to_pandas(result_df.join(docs_df, "doc_id"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.97 and predictions.score.between(0, 1).all()

    masked_lang_expr = (
        "if(crc32(binary(string(doc_id))) % 3 = 1, 'wrong', lang) AS lang"
    )
    docs_df.selectExpr("doc_id", "text", masked_lang_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    masked_result_df = queries.document_languages(spark, str(tmp_path))
    assert collect_sorted_rows(masked_result_df) == [
        pytest.approx(row) for row in collect_sorted_rows(result_df)
    ]


def test_scores_are_calibrated_for_overlapping_languages(spark):
    rng = random.Random(0)
    weights = {"aa": [4, 3, 2, 2], "bb": [2, 3, 4, 2]}
    labels = rng.choices(list(weights), k=6_000)
    rows = [
        (i, generate_synthetic_text(rng, "abcd", weights[lang], 20), lang, None)
        for i, lang in enumerate(labels)
    ]
    model = fit_language_model(create_documents_df(spark, rows[:3_000]))
    predictions = to_pandas(
        identify_languages(create_documents_df(spark, rows[3_000:]), model)
    )
    accuracy = (predictions.lang == predictions.lang_pred).mean()
    assert 0.7 < accuracy < 0.95
    assert predictions.score.mean() == pytest.approx(accuracy, abs=0.04)


def test_learns_rare_languages_beyond_dedicated_weight_limit(spark):
    rng = random.Random(1)
    lang_ids = [*range(40)] * 4 + [0] * 2_000
    alphabets = [
        [chr(0x4E00 + 5 * lang_id + offset) for offset in range(5)]
        for lang_id in range(40)
    ]
    rows = [
        (i, generate_synthetic_text(rng, alphabets[n]), f"l{n}", None)
        for i, n in enumerate(lang_ids)
    ]
    model = fit_language_model(create_documents_df(spark, rows[40:]), sample_rows=125)
    result_df = identify_languages(create_documents_df(spark, rows[:40]), model)
    assert result_df.where("lang != lang_pred").isEmpty()
    assert model.weights.nbytes < 34e6


def test_l1_penalty_increases_sparsity():
    rng = random.Random(2)
    idf = np.ones(N_FEATURES, np.float32)
    texts = [
        (generate_synthetic_text(rng, ["abcdefgh", "efghijkl"][i % 2]), i % 2)
        for i in range(200)
    ]
    examples = [(tf_idf(text, idf), label) for text, label in texts]
    dense_nnz, sparse_nnz = (
        np.count_nonzero(optimiser.weights(*optimiser.learn(examples, WeightLayout(2))))
        for optimiser in (Ftrl(l1=0), Ftrl(l1=0.05))
    )
    assert 0 < sparse_nnz < dense_nnz / 3


def test_chunked_ngram_counts_match_unchunked(monkeypatch):
    text = corpus.generate_text(100, 0)
    expected = count_ngrams(text)
    monkeypatch.setattr(language_model, "_CHARACTERS_AT_ONCE", 7)
    assert (
        np.array_equal(count_ngrams(text), expected)
        and expected[1].sum() == 3 * len(text) + 3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (3, "12 + 3 = 15 ½", "digits", None)]
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, rows), "Score", "label", "guess"
    )
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    predictions = collect_sorted_rows(result_df.select("text", "lang_pred", "score"))
    for text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in ("de", "en") and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)
    assert len(predictions) == len(rows) and corpus.preserves_conflicting_columns(
        result_df
    )


def test_handles_empty_training_and_inference_input(spark):
    model = fit_language_model(create_documents_df(spark, []))
    result_df = identify_languages(corpus.documents_from_texts(spark, ["words"]), model)
    assert collect_sorted_rows(result_df.select("lang_pred", "score")) == [("und", 0)]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()

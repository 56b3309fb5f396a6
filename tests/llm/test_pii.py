"""Tests for PII detection: base spans against reference regexes, and predicted spans on held-out text.

All addresses, numbers and keys in this module are synthetic test data.
"""

import hashlib
import re
import string
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm import queries
from tablelearn.llm.pii import boosting, detection, features, patterns
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, documents_from_texts
from tests.support import get_physical_plan, collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (é1\U0001f600",
    *"b.c|@d.e|255.|256.|0.0|0000|4242 4242|+49".split("|"),
]

REDACTIONS = {
    "Write to ann.lee@example.org today.": "Write to [EMAIL] today.",
    "écrire à rené.12@mail.example.fr demain": "écrire à [EMAIL] demain",
    "ask bob [at] example [dot] com about it": "ask [EMAIL] about it",
    "Please call (212) 555-0187 after six": "Please call [PHONE] after six",
    "seen from 192.0.2.17 and 2001:db8:85a3::370 twice": "seen from [IP] and [IP] twice",
    "paid by 4111.1111.1111.1111 then": "paid by [CARD] then",
    "both 4111111111111111 5555555555554444 work": "both [CARD] [CARD] work",
    "her ssn is 123-45-6789.": "her ssn is [NATIONAL_ID].",
    'set token = "3f9a1c7be2d84056a1b9c0d7e6f5a4b3c2d1e0f9" here': 'set token = "[SECRET]" here',
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "fixed in commit 3f9a1c7be2d84056a1b9c0d7e6f5a4b3c2d1e0f9 last week",
    "from 2019-03-14 until 21.06.2021 it grew to 1 250 000 units",
    "the code 4111111111111112 is on the box",
    "install react@18 and use std::vector",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return sorted(
        (match.start(), kind_id, match.end())
        for kind_id, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )


@pytest.fixture(scope="module")
def classifier(spark, small_dir):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    return detection.fit_span_classifier(detection.generate_synthetic_examples(docs_df))


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert patterns.find_base_spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1 ", "0", "a.", "f:", "a-"]
)
def test_scans_take_linear_time(unit):
    text = unit * 100_000 + "1.2.3.4@"
    start_time = time.process_time()
    patterns.find_base_spans(text)
    patterns.find_candidate_spans(text)
    assert time.process_time() - start_time < 3


def test_query_includes_all_base_spans_without_flagging_clean_documents(
    spark, medium_dir
):
    docs_df = queries.read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "text"
    )
    result_df = queries.personal_data(spark, medium_dir)
    for (doc_id, text), (*row, spans) in zip(
        collect_sorted_rows(docs_df), collect_sorted_rows(result_df), strict=True
    ):
        base_spans = reference_spans(text)
        formatted_spans = [
            f"{patterns.KINDS[kind]}:{start}:{end}" for start, kind, end in base_spans
        ]
        counts = [
            sum(kind == kind_id for _, kind, _ in base_spans) for kind_id in range(4)
        ]
        assert row == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        ]
        assert set(formatted_spans) <= set(spans.split(","))
        assert spans.count("secret") >= text.count('token = "')
        assert not spans or base_spans or re.search("[0-9A-Fa-f]{16}", text)
    assert "Exchange" not in get_physical_plan(result_df)


def test_redacts_format_variants_and_preserves_non_pii(spark, classifier):
    docs_df = documents_from_texts(spark, [*REDACTIONS, *NON_PII_TEXTS, None, ""])
    actual = [
        text
        for _, text in collect_sorted_rows(
            docs_df.select("doc_id", detection.redact_pii(classifier))
        )
    ]
    assert actual == [*REDACTIONS.values(), *NON_PII_TEXTS, None, ""]


def test_redacts_secrets_after_keyword_regardless_of_length_or_digits(
    spark, classifier
):
    # The keys are random strings generated for this test.
    alphabets = (
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_letters + string.digits,
    )
    keys = [
        "".join(Random(n).choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (24, 129, 5_000)
    ]
    templates = [
        'set token = "{}" here',
        "Password: {}.",
        "API_KEY={}",
        '{{"secret": "{}"}}',
    ]
    clean_texts = ["the key is under the mat", "a token of thanks", "the secret garden"]
    docs_df = documents_from_texts(
        spark,
        [
            *(template.format(key) for template in templates for key in keys),
            *clean_texts,
        ],
    )
    actual = [
        text
        for _, text in collect_sorted_rows(
            docs_df.select("doc_id", detection.redact_pii(classifier))
        )
    ]
    assert actual == [
        *(template.format("[SECRET]") for template in templates for _ in keys),
        *clean_texts,
    ]


@pytest.mark.parametrize(
    "frame, value",
    # Synthetic test values.
    [
        ("passwd = '{}' next", r"two words, \'quoted\'"),
        ("secret key={}, next", "abc.def+ghi=="),
        ("Bearer {}", "7" * 5_000),
    ],
    ids=["quoted", "two cues", "digits"],
)
def test_full_value_after_keyword_is_candidate_with_finite_features(frame, value):
    text = frame.format(value)
    start = frame.index("{")
    span = patterns.Span(start, patterns.SECRET, start + len(value))
    assert span in patterns.find_candidate_spans(text)
    assert np.isfinite(features.describe(text, span)).all()


@pytest.mark.parametrize("unit", ["key=", "key ", 'key="', "key='\\", "key:.", " "])
def test_repeated_keywords_scan_in_linear_time(unit):
    text = "key" + unit * 100_000
    start_time = time.process_time()
    assert sum(
        span.end - span.start for span in patterns.find_candidate_spans(text)
    ) <= 2 * len(text)
    assert time.process_time() - start_time < 3


def test_recall_and_precision_on_held_out_synthetic_examples(spark, classifier):
    docs_df = documents_from_texts(
        spark, [corpus.generate_text(200, seed) for seed in range(20)]
    )
    examples_df = detection.generate_synthetic_examples(docs_df, 20, 100, seed=7).toDF(
        "text", "planted"
    )
    n_recalled = n_expected = n_predicted = n_correct = 0
    for row in detection.detect_pii(examples_df, classifier).collect():
        covered = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        expected = [set(range(span.start, span.end)) for span in row.planted]
        predicted = [
            set(range(span.start, span.end)) for span in row.spans if not span.is_base
        ]
        n_recalled = n_recalled + sum(offsets <= covered for offsets in expected)
        n_expected = n_expected + len(expected)
        n_correct += sum(
            any(offsets & expected_offsets for expected_offsets in expected)
            for offsets in predicted
        )
        n_predicted += len(predicted)
    assert n_recalled > 0.95 * n_expected > 0 and n_correct > 0.95 * n_predicted > 0


def test_boosted_trees_learn_interaction_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(4_000, 3))
    labels = (samples[:, 0] > 0.5) != (samples[:, 1] > -0.5)
    trees = boosting.BoostedTrees.fit(
        samples[:3_000], labels[:3_000], n_trees=20, depth=3, rate=0.5
    )
    assert np.mean((trees.margins(samples[3_000:]) > 0) == labels[3_000:]) > 0.96
    outcomes = rng.random(4_000) < boosting.sigmoid(2 * samples[:, 2] - 1)
    assert boosting.platt_scaling(samples[:, 2], outcomes) == pytest.approx(
        [2, -1], abs=0.15
    )


def test_handles_edge_case_rows_conflicting_columns_and_pii_at_end_of_long_text(
    spark, classifier
):
    long_text = "\U0001f600" + corpus.generate_text(100_000, 0) + " a@b.org"
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, (1, long_text, None, None)])
    result_df = detection.detect_pii(
        corpus.with_conflicting_columns(docs_df, "SPANS"), classifier
    )
    spans = collect_sorted_rows(result_df.selectExpr("doc_id", "inline(spans)"))
    assert spans == [(1, "email", len(long_text) - 7, len(long_text), 1.0, True)]
    assert result_df.count() == len(
        EDGE_CASE_ROWS
    ) + 1 and corpus.preserves_conflicting_columns(result_df)


def test_handles_empty_input(spark, classifier):
    assert detection.detect_pii(create_documents_df(spark, []), classifier).isEmpty()

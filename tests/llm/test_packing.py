"""Tests for token IDs against the underlying tokenizer, and packing against naive best-fit decreasing."""

import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablelearn.llm import packing, queries, tokens
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, documents_from_texts
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"a Z é ß я 字 7 's ' . , - <|endoftext|> \U0001f600 \x00".split(" "),
    *" \n\t\r\x1c\x85\xa0 ᠎   　",
    *[" ", " the", "ing"] * 3,
]


@cache
def both_ways(name=tokens.DEFAULT_TOKENIZER):
    tokenizer_json = tokens.read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))
    return Tokenizer.from_str(tokenizer_json), tokens.WordCachingEncoder(tokenizer_json)


def reference_chunks(doc_id, text, capacity):
    ids = np.array(
        [*both_ways()[0].encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    ends = range(len(ids), 0, -capacity)[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def reference_best_fit(lengths, capacity):
    bin_loads, offsets = [], []
    for length in lengths:
        offsets.append(
            max((load for load in bin_loads if load + length <= capacity), default=0)
        )
        if offsets[-1]:
            bin_loads.remove(offsets[-1])
        bin_loads.append(offsets[-1] + length)
    return offsets


def count_valid_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_caching_encoder_matches_tokenizer(name, texts):
    tokenizer, encoder = both_ways(name)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    tokenizer, encoder = both_ways()
    for text in ["one two, three", "three two. four"]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@settings(deadline=None)
@given(st.data(), st.integers(1, 70))
def test_segment_tree_best_fit_matches_reference(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    bins, offsets = packing.best_fit(lengths, capacity)
    assert offsets.tolist() == reference_best_fit(lengths, capacity)
    count_valid_sequences(zip(bins, offsets, lengths), capacity)


def test_query_preserves_tokens_and_matches_best_fit_sequence_count(spark, small_dir):
    texts = collect_sorted_rows(
        queries.read_documents(spark, small_dir).select("doc_id", "text")
    )
    chunks = [chunk for row in texts for chunk in reference_chunks(*row, 2048)]
    actual = collect_sorted_rows(queries.packed_sequences(spark, small_dir))
    assert [row[:5] for row in actual] == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    ]
    lengths = sorted((chunk[3] for chunk in chunks), reverse=True)
    n_sequences = count_valid_sequences([(*row[5:], row[3]) for row in actual], 2048)
    assert n_sequences == reference_best_fit(lengths, 2048).count(0)
    assert n_sequences <= 1.02 * math.ceil(sum(lengths) / 2048)


def test_edge_case_rows_round_trip_through_multi_pool_packing(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, " a" * n, "en", "src0") for n in (62, 63, 64, 127, 128)),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, rows), "piece", "length"
    )
    chunks_df = corpus.with_conflicting_columns(
        packing.tokenise_and_split(docs_df, capacity=64), "Offset", "pool"
    )
    packed_df = packing.pack_pieces(chunks_df, capacity=64, pool_size=400)
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df).drop("piece_lengths"))
    )
    actual = collect_sorted_rows(
        packed_df.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    assert Counter(
        (*chunk, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *chunk, length, sequence_id, offset in actual
    ) == Counter(chunk for row in rows for chunk in reference_chunks(*row[:2], 64))
    assert count_valid_sequences([(*row[4:], row[3]) for row in actual], 64) == len(
        sequences
    )
    assert corpus.preserves_conflicting_columns(packed_df)


@settings(deadline=None, max_examples=500)
@given(st.data(), st.integers(1, 70))
def test_length_histogram_packing_matches_best_fit(data, capacity):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 40)))
    lengths = sorted(Counter(counts).elements(), reverse=True)
    actual = packing.locate_in_runs(
        packing.best_fit_runs(counts, capacity), np.arange(len(lengths))
    )
    assert np.array_equal(actual, packing.best_fit(lengths, capacity))


def test_parallel_packing_matches_single_pool(spark):
    rows = [(n % 50 or None, " a" * (n * 7 % 90), "en", "src0") for n in range(300)]
    chunks_df = packing.tokenise_and_split(
        create_documents_df(spark, rows), capacity=64
    ).drop("token_ids")
    single_pool, parallel = (
        packing.pack_pieces(chunks_df, 64, pool_size).collect()
        for pool_size in (1_000, 20)
    )
    assert Counter(parallel) == Counter(single_pool)
    placements = [(row.sequence_id, row.offset, row.length) for row in parallel]
    lengths = sorted((row.length for row in parallel), reverse=True)
    assert count_valid_sequences(placements, 64) == reference_best_fit(
        lengths, 64
    ).count(0)


def test_token_count_includes_end_of_text_token(spark):
    counts_df = documents_from_texts(spark, [None, "", "the cat"]).select(
        "doc_id", tokens.token_count()
    )
    assert collect_sorted_rows(counts_df) == [(0, 1), (1, 1), (2, 3)]


def test_handles_empty_input(spark):
    assert packing.pack_pieces(
        packing.tokenise_and_split(create_documents_df(spark, []))
    ).isEmpty()

"""Tests for each pipeline stage on typical, edge-case and empty input."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tablelearn.llm.tokens import read_tokenizer
from tablelearn.sources.scratch import get_checkpoint_dir, materialize_to_parquet
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def list_materialized_tables(spark):
    return {file.parent for file in Path(get_checkpoint_dir(spark)).rglob("*.parquet")}


def test_packed_tokens_decode_to_cleaned_documents(spark, tmp_path):
    # The email address is synthetic.
    texts = {
        **{i: f"{generate_text(80, i)}\nall rights reserved" for i in range(8)},
        8: replace_words(generate_text(80, 0), 1, seed=0),
        9: "too short",
        10: "echo " * 50,
        11: f"{generate_text(900, 11)} ann@example.org",
        12: None,
    }
    docs_df = create_documents_df(
        spark, [(doc_id, text, "en", "src0") for doc_id, text in texts.items()]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    existing_tables = list_materialized_tables(spark)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(list_materialized_tables(spark) - existing_tables) == 1
    tokens_by_doc = {}
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df.select("doc_id", "piece", "token_ids")
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    expected = {i: generate_text(80, i) for i in range(8)} | {
        11: f"{generate_text(900, 11)} [EMAIL]"
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, name):
    base_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df = corpus.with_conflicting_columns(
        base_df, "kept", "epoch", "spans", "offset"
    )
    result_df = materialize_to_parquet(STAGES[name](spark, docs_df, "unused"))
    output_ids = Counter(collect_sorted_rows(result_df.select("doc_id")))
    input_ids = Counter(row[:1] for row in EDGE_CASE_ROWS)
    if name == "packing":
        assert output_ids >= input_ids
        return
    assert result_df.dtypes == docs_df.dtypes and corpus.preserves_conflicting_columns(
        result_df
    )
    assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()
    if name == "mixing":
        assert (
            output_ids
            and output_ids != input_ids
            and output_ids <= input_ids + input_ids
        )
    else:
        assert output_ids.total() == {"quality": 7, "near_dedup": 17, "pii": 19}[name]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert materialize_to_parquet(
        STAGES[name](
            spark, materialize_to_parquet(create_documents_df(spark, [])), "unused"
        )
    ).isEmpty()

"""Test numeric parsing exhaustively on short strings, and test the text and CSV readers."""

import math
import re
from itertools import product

from tablelearn.operators import parsing
from tablelearn.sources.inputs import read_flowers, read_lines
from tablelearn.sources.schemas import LINES_SCHEMA
from tests.support import create_df, collect_sorted_rows

INTEGER = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SHORT_TEXTS = [
    "".join(chars)
    for length in range(1, 6)
    for chars in product("09.eE+-", repeat=length)
]


def create_lines_df(spark, template):
    return create_df(spark, enumerate(map(template.format, SHORT_TEXTS)), LINES_SCHEMA)


def numbers_by_position():
    parsed = (
        (i, float(text)) for i, text in enumerate(SHORT_TEXTS) if NUMBER.fullmatch(text)
    )
    return [(position, value) for position, value in parsed if math.isfinite(value)]


def test_integer_fields(spark):
    accepted = parsing.parse_rating_lines(create_lines_df(spark, "{}::1::1")).accepted
    expected = [
        (i, int(text)) for i, text in enumerate(SHORT_TEXTS) if INTEGER.fullmatch(text)
    ]
    assert collect_sorted_rows(accepted.select("line_id", "user_id")) == expected


def test_number_fields(spark):
    accepted = parsing.parse_rating_lines(create_lines_df(spark, "1::1::{}")).accepted
    assert (
        collect_sorted_rows(accepted.select("line_id", "rating"))
        == numbers_by_position()
    )


def test_accepts_only_ascii_whitespace_as_field_padding(spark):
    pad_chars = [chr(code) for code in [*range(0x21), 0x7F, 0x85, 0xA0, 0x2028]]
    templates = ["{0}1::2::3", "1::2{0}::3", "1::2::{0}3{0}"]
    texts = [template.format(char) for char, template in product(pad_chars, templates)]
    accepted = parsing.parse_rating_lines(
        create_df(spark, enumerate(texts), LINES_SCHEMA)
    ).accepted
    expected = [
        (i, 1, 2, 3) for i in range(len(texts)) if pad_chars[i // 3] in " \t\r\n\v\f"
    ]
    assert collect_sorted_rows(accepted) == expected


def test_rejects_embedded_whitespace_and_blank_fields(spark):
    texts = ["1 1::2::3", "1::- 2::3", "1::2::3 .5", "1::2::1e 1", " ::2::3", "1::2:: "]
    assert parsing.parse_rating_lines(
        create_df(spark, enumerate(texts), LINES_SCHEMA)
    ).accepted.isEmpty()


def test_training_and_scoring_parse_numbers_identically(spark):
    lines = create_lines_df(spark, "1\t{}")
    records = parsing.parse_records(lines, n_features=1)
    messages = parsing.parse_messages(
        parsing.to_unlabelled_messages(lines), n_features=1
    )
    for result in (records, messages):
        actual = collect_sorted_rows(
            result.accepted.selectExpr("line_id", "features[0]")
        )
        assert actual == numbers_by_position()


def test_delimiters_and_separators_are_matched_literally(spark):
    lines = create_df(spark, [(1, "1|2 | 3.5")], LINES_SCHEMA)
    assert collect_sorted_rows(
        parsing.parse_rating_lines(lines, delimiter="|").accepted
    ) == [(1, 1, 2, 3.5)]
    assert collect_sorted_rows(
        parsing.to_unlabelled_messages(lines, separator="|")
    ) == [(1, b"2 3.5")]


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 400)
    texts = [f"line {line_id}\r" if line_id % 7 else "" for line_id in range(1, 201)]
    (tmp_path / "a.txt").write_text("\n".join(texts[:30]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(texts[30:]))
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == list(
        enumerate(texts, start=1)
    )


def test_flowers_are_read_from_csv(spark, tmp_path):
    path = tmp_path / "flowers.csv"
    path.write_text("a,b,c,d,species\r\n5.1,3.5,1.4,0.2,alba\r\n5.1,,1.4,0.2,alba\n\n")
    result = parsing.validate_flowers(read_flowers(spark, str(path)))
    assert collect_sorted_rows(result.accepted) == [(2, [5.1, 3.5, 1.4, 0.2], "alba")]
    assert collect_sorted_rows(result.rejected.select("sample_id")) == [
        (1,),
        (3,),
        (4,),
    ]

"""Test that derived WARC records preserve links, headers and digests. All records are synthetic."""

import gzip
import json
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm import warc, warc_format
from tablelearn.llm.html_text import parse_page
from tablelearn.llm.warc_format import compute_digest, format_record, parse_record
from tests.llm import corpus
from tests.support import create_df, get_physical_plan, collect_sorted_rows

RECORD_SCHEMA = "page_id BIGINT, record BINARY"

SAMPLE_HTML = """<!DOCTYPE html><HTML lang=fr><head><meta charset="iso-8859-1"><title>A &amp; B</title>
<style>p{margin:0}</style><script>var t="</p>";</script></head><body><!-- <p>hidden</p> -->
<h1>Café</h1><p title="a > b">One <b>bo</b>ld
  line<br>1 < 2 &copy; <a href='/next?a=1&amp;b=2'>next</a><p>unclosed"""


def response(body, *headers, **fields):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "http://example.org/é",
        "WARC-Block-Digest": compute_digest(block),
        "WARC-Payload-Digest": compute_digest(body),
    }
    return format_record(
        default_fields | {name.replace("_", "-"): v for name, v in fields.items()},
        block,
    )


def collect_derived_records(spark, *records):
    return warc.derive_records(
        create_df(spark, enumerate(records), RECORD_SCHEMA).coalesce(1)
    ).collect()


def test_response_yields_linked_metadata_and_conversion_records(spark):
    body = SAMPLE_HTML.encode("latin-1")
    source = response(
        body, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b\r\n c"
    )
    rows = collect_derived_records(spark, source)
    metadata, conversion = records = [parse_record(row.record) for row in rows]
    assert conversion.body.decode() == "Café\nOne bold line\n1 < 2 © next\nunclosed"
    assert (
        metadata.field("WARC-Concurrent-To") == rows[1].record_id != rows[0].record_id
    )
    for row, record, record_type in zip(
        rows, records, ["metadata", "conversion"], strict=True
    ):
        assert row.record_type == record.field("WARC-Type") == record_type
        assert row.refers_to == record.field("WARC-Refers-To") == "<urn:test:1>"
        assert (
            row.target_uri == record.field("WARC-Target-URI") == "http://example.org/é"
        )
        assert (
            row.block_digest
            == record.field("WARC-Block-Digest")
            == compute_digest(record.body)
        )
        assert record.field("WARC-Date") == "2024-05-06T07:08:09Z"
        assert (row.source_payload_digest, row.source_digests_ok) == (
            compute_digest(body),
            True,
        )
    parsed_metadata = json.loads(metadata.body)
    assert parsed_metadata["warc_headers"] == list(
        map(list, parse_record(source).fields)
    )
    assert parsed_metadata["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b c"],
    ]
    assert parsed_metadata["page"] == {
        "title": "A & B",
        "language": "fr",
        "metas": [{"charset": "iso-8859-1"}],
        "links": [{"tag": "a", "url": "/next?a=1&b=2"}],
    }


def test_empty_input_digest_matches_known_value():
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_decodes_bodies_without_truncation(spark):
    compressed = gzip.compress("<p>größer".encode())
    long_text = corpus.generate_text(200_000, 0)
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    rows = collect_derived_records(
        spark,
        response(chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
        response(b"<as is>", "Content-Type: text/plain; charset=unheard-of"),
        response(b""),
        response(long_text.encode()),
    )
    texts = [parse_record(row.record).body.decode() for row in rows[1::2]]
    assert texts == ["größer", "<as is>", "", long_text]


def test_payload_digest_is_computed_after_dechunking(spark):
    chunked = b"3\r\none\r\n4\r\n two\r\n0\r\n\r\n"
    header = "Transfer-Encoding: chunked"
    declared = [
        compute_digest(b"one two"),
        compute_digest(chunked),
        compute_digest(b"other"),
        None,
    ]
    rows = collect_derived_records(
        spark,
        *(response(chunked, header, WARC_Payload_Digest=digest) for digest in declared),
    )
    assert [row.source_digests_ok for row in rows[::2]] == [True, True, False, True]
    assert [row.source_payload_digest for row in rows[::2]] == [
        *declared[:3],
        declared[0],
    ]


def test_truncated_header_propagates_to_conversion_record(spark):
    rows = collect_derived_records(
        spark, response(b"<p>the first ha", WARC_Truncated="length")
    )
    assert [parse_record(row.record).field("WARC-Truncated") for row in rows] == [
        None,
        "length",
    ]


@pytest.mark.parametrize(
    ("text", "codec", "declared"),
    [
        ("“5 €”", "cp1252", "; charset=ISO-8859-1"),
        ("größer", "utf-8-sig", "; charset=ISO-8859-1"),
        ("größer", "utf-16", ""),
        ("größer", "utf-16-le", "; charset=utf-16le"),
        ("<meta charset=utf-16>größer", "utf-8", ""),
        ("電腦", "gbk", "; charset=gb2312"),
        ("größer \\n", "utf-8", "; charset=unicode_escape"),
        ("größer", "utf-8", "; charset=base64"),
    ],
)
def test_charset_decoding_matches_browsers(text, codec, declared):
    record = parse_record(
        response(text.encode(codec), f"Content-Type: text/html{declared}")
    )
    assert warc_format.decode_body(warc_format.parse_response(record.body)) == text


def test_reports_corrupt_records_and_skips_non_responses(spark):
    # Intentionally corrupted input.
    rows = collect_derived_records(
        spark,
        None,
        b"",
        response(b"<p>cut off")[:-9],
        response(b"", WARC_Record_ID=None),
        response(b"", WARC_Type="request"),
        response(
            b"\x89PNG", "Content-Type: image/png", WARC_Payload_Digest="sha1:WRONG"
        ),
        response(b"not gzip", "Content-Encoding: gzip"),
    )
    assert [
        (r.page_id, r.record_type, r.source_digests_ok, r.problem) for r in rows
    ] == [
        (0, None, None, "no WARC header"),
        (1, None, None, "no WARC header"),
        (2, None, None, "truncated block"),
        (3, None, None, "no record id"),
        (5, "metadata", False, None),
        (6, "metadata", True, "corrupt compressed body"),
    ]


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_BODY_BYTES", 1_000)
    record = parse_record(
        response(gzip.compress(bytes(10**6)), "Content-Encoding: gzip")
    )
    with pytest.raises(ValueError, match="too large"):
        warc_format.decode_body(warc_format.parse_response(record.body))


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    duplicates_df = create_df(spark, [(None, response(b"<p>a"))] * 2, RECORD_SCHEMA)
    result_df = warc.derive_records(
        corpus.with_conflicting_columns(duplicates_df, "problem")
    )
    assert list(Counter(collect_sorted_rows(result_df)).values()) == [
        2,
        2,
    ] and "Exchange" not in get_physical_plan(result_df)
    assert warc.derive_records(create_df(spark, [], RECORD_SCHEMA)).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    bodies = [b"", bytes(range(256)), b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"]
    records_df = create_df(
        spark, enumerate(map(response, bodies)), RECORD_SCHEMA
    ).coalesce(1)
    warc.write_warc(records_df, f"{tmp_path}/crawl", compression)
    result_df = warc.read_warc(spark, f"{tmp_path}/crawl")
    assert collect_sorted_rows(result_df.select("record")) == collect_sorted_rows(
        records_df.select("record")
    )


def test_reader_recovers_from_corrupt_records(spark, tmp_path):
    # Intentionally corrupted input.
    members = [response(b"a"), b"junk\r\n", response(b"b"), response(b"c" * 99)]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, members))[:-30]
    )
    result_df = warc.derive_records(warc.read_warc(spark, str(tmp_path)), "place")
    counts = collect_sorted_rows(result_df.groupBy("record_type").count())
    assert counts == [(None, 2), ("conversion", 2), ("metadata", 2)]


@settings(deadline=None)
@given(st.text("<>/!-=\"' abp&#;1"))
def test_extracted_lines_are_non_empty_with_normalised_whitespace(html):
    text = parse_page(html).text
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", "<script>", '<a b="', "<", "9", "<title></title "]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_page("&#" + unit * 100_000)
    assert time.process_time() - start_time < 2

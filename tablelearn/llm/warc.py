"""Read and write WARC files, and derive metadata and plain-text records from their responses."""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tablelearn.llm import warc_format
from tablelearn.llm.html_text import Page, parse_page
from tablelearn.llm.warc_format import RECORD_END, Message

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_BATCH_BYTES = 8 << 20

_DERIVED_ARROW_TYPES = {
    "record_type": pa.string(),
    "record_id": pa.string(),
    "refers_to": pa.string(),
    "target_uri": pa.string(),
    "source_payload_digest": pa.string(),
    "source_digests_ok": pa.bool_(),
    "block_digest": pa.string(),
    "block_length": pa.int64(),
    "problem": pa.string(),
    "record": pa.binary(),
}


def derive_records(
    records: DataFrame, id_column: str = "page_id", record_column: str = "record"
) -> DataFrame:
    """Return one row per derived WARC ``record``, with its source row id and main fields.

    Each response produces a ``metadata`` record: JSON containing all its WARC and HTTP headers in
    order, its digests, and the page's title, meta tags and links. An HTML or plain-text response
    also produces a ``conversion`` record with its full text. Both reference the response in
    ``WARC-Refers-To`` and keep its target URI and date, and the metadata references the conversion
    in ``WARC-Concurrent-To``. Record ids are derived from the response id, so reruns, task retries
    and duplicate rows produce identical bytes. Declared digests are copied unchanged, and
    ``source_digests_ok`` reports whether they are valid, or is null if there were none. The
    conversion record of a response truncated by the crawler keeps its ``WARC-Truncated`` header.

    Other record types are skipped, and an empty page produces empty text. An unreadable body
    produces only metadata, with the error in ``problem``. A null, empty or malformed record
    produces one row with only the source id and ``problem``. Other columns are ignored, empty input
    produces empty output, and no shuffle is needed.
    """
    sources = records.select(
        col(id_column).alias("id"), col(record_column).cast("binary").alias("record")
    )

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                {"id": source_id, **derived}
                for source_id, record in zip(batch["id"].to_pylist(), batch["record"])
                for derived in _build_derived_rows(record.as_py() or b"")
            )
            yield from _iter_record_batches(
                rows, pa.schema({"id": batch["id"].type, **_DERIVED_ARROW_TYPES})
            )

    schema = f"id {dict(sources.dtypes)['id']}, {from_arrow_schema(pa.schema(_DERIVED_ARROW_TYPES)).toDDL()}"
    return sources.mapInArrow(derive, schema).withColumnRenamed("id", id_column)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``place`` (``<file>#<number>``) and ``record``.

    Each task holds one file in memory, as stored. Corrupt data yields a row with an invalid record.
    """
    schema = pa.schema({"place": pa.string(), "record": pa.binary()})

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                indexed_records = enumerate(_iter_file_records(content.as_buffer()))
                rows = (
                    {"place": f"{file_path}#{index}", "record": record}
                    for index, record in indexed_records
                )
                yield from _iter_record_batches(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, from_arrow_schema(schema))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, as one WARC file per partition."""
    terminator = RECORD_END.decode()
    strip_terminator_expr = (
        f"string(substring(record, 1, length(record) - {len(terminator)}))"
    )
    content = records.where("record IS NOT NULL").selectExpr(strip_terminator_expr)
    content.write.text(path, compression=compression, lineSep=terminator)


def _build_derived_rows(record: bytes) -> list[dict]:
    try:
        source = warc_format.parse_record(record)
    except ValueError as error:
        return [{"problem": str(error)}]
    if (source.field("WARC-Type") or "").lower() != "response":
        return []
    if not source.field("WARC-Record-ID"):
        return [{"problem": "no record id"}]
    response = page = parse_error = None
    try:
        response = warc_format.parse_response(source.body)
        page = _extract_page(response)
    except ValueError as error:
        parse_error = str(error)

    digests = _digests(source, response)
    metadata = {
        "warc_headers": source.fields,
        "digests": digests,
        "problem": parse_error,
    }
    if response:
        metadata["http"] = {
            "status_line": response.first_line,
            "headers": response.fields,
        }
    derived = []
    if page:
        metadata["page"] = {
            name: value for name, value in vars(page).items() if name != "text"
        }
        text = page.text.encode("utf-8", "replace")
        derived.append(
            _build_linked_record(
                source, "conversion", "text/plain; charset=utf-8", text
            )
        )
    conversion_id = derived[0]["record_id"] if derived else None
    content = json.dumps(metadata).encode()
    derived.insert(
        0,
        _build_linked_record(
            source, "metadata", "application/json", content, conversion_id
        ),
    )
    common_fields = {
        "refers_to": source.field("WARC-Record-ID"),
        "target_uri": source.field("WARC-Target-URI"),
        "source_payload_digest": digests["payload"],
        "source_digests_ok": digests["verified"],
        "problem": parse_error,
    }
    return [common_fields | row for row in derived]


def _extract_page(response: Message) -> Page | None:
    media_type = (
        (response.field("Content-Type") or "text/html")
        .partition(";")[0]
        .strip()
        .lower()
    )
    if media_type in _HTML_TYPES:
        return parse_page(warc_format.decode_body(response))
    return (
        Page(warc_format.decode_body(response)) if media_type == "text/plain" else None
    )


def _digests(source: Message, response: Message | None) -> dict:
    """Return a response's digests, computing any missing ones, and whether the declared ones match.

    Some crawlers hash the raw chunked body instead of the payload, so either digest is accepted.
    """
    block_digest = source.field("WARC-Block-Digest")
    payload_digest = source.field("WARC-Payload-Digest")
    payload = warc_format.extract_payload(response) if response else source.body
    checks = {
        warc_format.digest_matches(block_digest, source.body),
        warc_format.digest_matches(payload_digest, payload)
        or warc_format.digest_matches(payload_digest, (response or source).body),
    }
    return {
        "block": block_digest or warc_format.compute_digest(source.body),
        "payload": payload_digest or warc_format.compute_digest(payload),
        "verified": min(checks - {None}, default=None),
    }


def _build_linked_record(
    source: Message,
    record_type: str,
    content_type: str,
    block: bytes,
    concurrent_to: str | None = None,
) -> dict:
    source_id = source.field("WARC-Record-ID")
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"
    digest = warc_format.compute_digest(block)
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.field("WARC-Date"),
        "WARC-Target-URI": source.field("WARC-Target-URI"),
        "WARC-Refers-To": source_id,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Truncated": (
            source.field("WARC-Truncated") if record_type == "conversion" else None
        ),
        "WARC-Block-Digest": digest,
        "Content-Type": content_type,
    }
    return {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": digest,
        "block_length": len(block),
        "record": warc_format.format_record(fields, block),
    }


def _iter_file_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    is_gzip = content[:2].to_pybytes() == b"\x1f\x8b"
    try:
        yield from warc_format.split_records(
            gzip.GzipFile(fileobj=stream) if is_gzip else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row.get("record", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)

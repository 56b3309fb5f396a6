"""Byte-level parsing and serialization of WARC records (ISO 28500) and their HTTP responses."""

import base64
import codecs
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

# Decompression raises an error if the body would exceed this size.
MAX_BODY_BYTES = 128 << 20

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_LENGTH = re.compile(r"[0-9]{1,15}")

# Number of leading bytes that browsers scan for an in-page charset declaration.
_CHARSET_WINDOW = 1024

# Byte order marks (BOMs) and the codecs that strip them. A BOM overrides any declared charset.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Encodings that browsers decode with a superset, keyed by Python codec name.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "big5": "big5hkscs",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
    "tis-620": "cp874",
}

# Python codecs that browsers do not accept as a page encoding.
_UNSUPPORTED_CHARSETS = (
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
    "utf-7",
)


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: start line, ordered header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    by_name: dict[str, str]
    body: bytes

    def field(self, name: str) -> str | None:
        """Return the value of the first header with this name (case-insensitive)."""
        return self.by_name.get(name.lower())


def parse_record(record: bytes) -> Message:
    """Parse a WARC record, with its block as the body. Raise ValueError if invalid or truncated."""
    message = _parse_message(record, "WARC/")
    length = _content_length(message)
    if len(message.body) < length:
        raise ValueError("truncated block")
    return message._replace(body=message.body[:length])


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response without decoding its body. Raise ValueError if invalid."""
    return _parse_message(block, "HTTP/")


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    header = "\r\n".join(
        ["WARC/1.1", *escaped, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header.encode(), block, RECORD_END])


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record in a WARC stream. Malformed data between records is yielded as is."""
    header_lines = []
    for line in stream:
        if line.startswith(b"WARC/") and header_lines:
            yield b"".join(header_lines)
            header_lines = []
        if line.strip() or header_lines:
            header_lines.append(line)
        if header_lines and not line.strip():
            header, header_lines = b"".join(header_lines), []
            try:
                length = _content_length(_parse_message(header, "WARC/"))
            except ValueError:
                yield header
                continue
            block = _read_up_to(stream, length)
            yield header + block + (RECORD_END if len(block) == length else b"")
    if header_lines:
        yield b"".join(header_lines)


def compute_digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(digest: str | None, content: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    value = value.upper().rstrip("=")
    return value == actual.hex().upper() or value == base64.b32encode(
        actual
    ).decode().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the body without chunked transfer encoding, which is what a payload digest covers."""
    is_chunked = "chunked" in (response.field("Transfer-Encoding") or "").lower()
    return _dechunk_body(response.body) if is_chunked else response.body


def decode_body(response: Message) -> str:
    """Decompress the payload and decode it by BOM, then declared charset, falling back to UTF-8."""
    body = extract_payload(response)
    content_encoding = (response.field("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _inflate(body)
    elif content_encoding != "identity":
        raise ValueError("unknown content encoding")
    try:
        return body.decode(
            _detect_encoding(body, response.field("Content-Type") or ""), "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _detect_encoding(body: bytes, content_type: str) -> str:
    if bom_encoding := _BOM_ENCODINGS.get(body[:3]) or _BOM_ENCODINGS.get(body[:2]):
        return bom_encoding
    header_match = _CHARSET.search(content_type.encode())
    charset_match = header_match or _CHARSET.search(body, 0, _CHARSET_WINDOW)
    name = codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
    # If the in-page declaration is readable as ASCII, the page cannot be UTF-16 or UTF-32.
    is_misdeclared = not header_match and name.startswith(("utf-16", "utf-32"))
    return (
        "utf-8"
        if is_misdeclared or name in _UNSUPPORTED_CHARSETS
        else _ENCODING_SUPERSETS.get(name, name)
    )


def _parse_message(content: bytes, protocol: str) -> Message:
    header_end = (
        _HEADER_END.search(content) if content.startswith(protocol.encode()) else None
    )
    if header_end is None:
        raise ValueError(f"no {protocol.rstrip('/')} header")
    header = content[: header_end.start()].decode("utf-8", "replace")
    first_line, *lines = _HEADER_FOLD.sub(" ", header).split("\n")
    split_lines = (line.partition(":") for line in lines)
    fields = [(name.strip(), value.strip()) for name, _, value in split_lines]
    by_name = {name.lower(): value for name, value in reversed(fields)}
    return Message(first_line.strip(), fields, by_name, content[header_end.end() :])


def _content_length(record: Message) -> int:
    length = record.field("Content-Length") or ""
    if not _LENGTH.fullmatch(length):
        raise ValueError("no content length")
    return int(length)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _dechunk_body(body: bytes) -> bytes:
    """Remove chunked encoding if present. Some crawlers dechunk the body but keep the header."""
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8})(;.*)?\r?\n", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else body


def _inflate(body: bytes) -> bytes:
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_BODY_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise ValueError("compressed body too large")
        return content
    raise ValueError("corrupt compressed body")

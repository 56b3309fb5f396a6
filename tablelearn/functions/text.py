"""Parse tokens, fields, integers and floating-point numbers from text input.

Whitespace is ASCII only (space, tab, CR, LF, VT, FF) and quotes have no special meaning. Spark's
casts alone are too permissive for measurements, since they accept ``NaN``, ``4.1f`` and ``0x1p3``.
"""

import re

from tablelearn.functions import literals

WHITESPACE = " \t\r\n\v\f"

_INTEGER_CHARACTERS = "0123456789+-"
_NUMBER_CHARACTERS = "0123456789+-.eE"


def tokens(text: str) -> str:
    """Split text on whitespace into non-empty tokens. Null input yields an empty array."""
    return rf"regexp_extract_all(coalesce({text}, ''), r'\S+', 0)"


def fields(text: str, delimiter: str) -> str:
    """Split text on a literal delimiter, preserving empty fields."""
    return f"split({text}, {literals.string(re.escape(delimiter))}, -1)"


def trim_whitespace(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {literals.string(WHITESPACE)})"


def field(field_array: str, index: int) -> str:
    """Return the trimmed field at a zero-based index, or null if it is empty or missing."""
    return f"nullif({trim_whitespace(f'get({field_array}, {index})')}, '')"


def parse_integer(text: str) -> str:
    """Parse an optionally signed integer as BIGINT, returning null for invalid input.

    As in ``number``, leading and trailing whitespace is ignored.
    """
    return f"if({_contains_only(text, _INTEGER_CHARACTERS)}, try_cast({text} AS BIGINT), NULL)"


def number(text: str) -> str:
    """Parse a decimal number as DOUBLE. Invalid input yields null and overflow yields infinity."""
    return f"if({_contains_only(text, _NUMBER_CHARACTERS)}, try_cast({text} AS DOUBLE), NULL)"


def parse_numbers(text: str, text_tokens: str) -> str:
    """Parse all tokens as in ``number``. An invalid token nulls its element or the whole array."""
    values = f"try_cast({text_tokens} AS ARRAY<DOUBLE>)"
    return f"if({_contains_only(text, _NUMBER_CHARACTERS)}, {values}, NULL)"


def _contains_only(text: str, allowed_chars: str) -> str:
    """Check that the text contains only the allowed characters and whitespace.

    The JVM compiles an enumerated character class to a single bit set. Ranges or negation make the
    same check 15x slower, which costs more than the rest of line parsing combined.
    """
    pattern = rf"\A[{re.escape(allowed_chars + WHITESPACE)}]*+\z"
    return f"{text} RLIKE {literals.string(pattern)}"

"""Regex matching of PII identifiable by format alone, and of candidate spans to classify.

Every scan runs in time linear in the text length: quantifiers are possessive or bounded, and a
pattern starts matching only at the beginning of a run of its characters.
"""

import re
import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "secret")
EMAIL, IP, CARD, PHONE, NATIONAL_ID, SECRET = range(len(KINDS))

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")

SECRET_KEYWORDS = "token key secret password passwd bearer apikey passwort clave"

# A secret keyword, followed by an assignment operator or whitespace and an optional opening quote.
_SECRET_KEYWORD_PATTERN = (
    rf"(?<![^\W\d_])(?i:{'|'.join(SECRET_KEYWORDS.split())})(?![^\W\d_])"
)
_SECRET_PREFIX = re.compile(
    rf"""{_SECRET_KEYWORD_PATTERN}(?:["']?\s*+(?:=>|[:=]++)|\s++(?:is[\s:])?)\s*+["']?"""
)
_QUOTED_VALUE = re.compile(r"""(["'])((?:(?!\1)[^\\\n]|\\.)++)\1""")
_UNQUOTED_VALUE = re.compile(r"""[^\s"']*[^\s"'.,:;!?)]""")

# Except for values after a secret keyword, every span contains one of these markers and extends
# less than ``_SCAN_RADIUS`` characters from it.
_CANDIDATE_MARKER = re.compile(r"[0-9@\[(](?:(?<![\[(])|(?i:at)[\])])")
_SCAN_RADIUS = 256

# Prefilter: a text with no match for this pattern has no spans.
TRIGGER = re.compile(f"{_CANDIDATE_MARKER.pattern}|{_SECRET_KEYWORD_PATTERN}")

_AT = r"(?:@| @ | ?[\[(](?i:at)[\])] ?)"
_DOT = r"(?:\.| ?[\[(](?:\.|(?i:dot))[\])] ?)"
_LABEL = r"[\w-]{1,63}+"
_COUNTRY_AND_AREA = r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]?"
_HAS_DIGIT = "(?=[A-Za-z_+/-]{0,127}+[0-9])"
_HEX_GROUP = "[0-9A-Fa-f]{0,4}"
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        (
            EMAIL,
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,5}}",
        ),
        (IP, r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
        (IP, rf"(?<![\w:]){_HEX_GROUP}(?::{_HEX_GROUP}){{2,7}}(?![\w:])"),
        (CARD, r"[0-9](?<![0-9]{2})[0-9]{12,18}(?![0-9])"),
        (CARD, r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ ./_-][0-9]{4,6}){2,3}(?![0-9])"),
        (PHONE, r"[+(0-9](?<![\w+(].)[0-9 ()./-]{6,20}[0-9](?![0-9])"),
        (PHONE, rf"(?<![\w+(]){_COUNTRY_AND_AREA}[0-9]{{3}}[ .-][0-9]{{4}}(?![0-9])"),
        (NATIONAL_ID, r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
        (SECRET, rf"(?<![\w+/-]){_HAS_DIGIT}[A-Za-z0-9_+/-]{{16,128}}+(?![\w+/-])=?=?"),
    ]
]


class Span(NamedTuple):
    """A code point range ``[start, end)`` with an index into ``KINDS``. Sorts by start."""

    start: int
    kind: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return sorted spans of emails, IPv4 addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
    entirely: IPv4 octets must be at most 255, card numbers must have 12 to 19 digits and pass the
    Luhn check, and phone numbers must have 9 to 15 digits.
    """
    checks = (
        (IP, _IP, _is_ipv4_address),
        (CARD, _CARD, _is_card),
        (PHONE, _PHONE, _is_phone),
    )
    numeric_spans = (
        Span(match.start(), kind, match.end())
        for kind, pattern, is_valid in checks
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sorted([*_find_emails(text), *numeric_spans])


def find_candidate_spans(text: str) -> list[Span]:
    """Return sorted matches of the permissive patterns. They may overlap, and many are not PII."""
    candidates = {
        Span(match.start(), kind, match.end())
        for start, end in _iter_scan_windows(text)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text, start, end)
    }
    return sorted(candidates.union(_find_secret_values(text)))


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a string."""
    return _NON_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and extending left, up to the previous address."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span(start, EMAIL, min_start)


def _find_secret_values(text: str) -> Iterator[Span]:
    """Yield the span of the value after each secret keyword, up to its closing quote or whitespace.

    An unquoted value inside an earlier value ends at the next keyword, which keeps the scan linear.
    """
    max_end = 0
    for prefix, next_prefix in pairwise([*_SECRET_PREFIX.finditer(text), None]):
        limit = (
            next_prefix.start() if next_prefix and prefix.end() < max_end else len(text)
        )
        if quoted := _QUOTED_VALUE.match(text, prefix.end() - 1):
            start, end = quoted.span(2)
        elif unquoted := _UNQUOTED_VALUE.match(text, prefix.end(), limit):
            start, end = unquoted.span()
        else:
            continue
        max_end = max(max_end, end)
        yield Span(start, SECRET, end)


def _iter_scan_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint ranges covering all text within ``_SCAN_RADIUS`` of a candidate marker."""
    marker = _CANDIDATE_MARKER.search(text)
    while marker:
        start = max(0, marker.start() - _SCAN_RADIUS)
        end = marker.end() + 2 * _SCAN_RADIUS
        while (
            marker := _CANDIDATE_MARKER.search(text, end - _SCAN_RADIUS)
        ) and marker.start() - _SCAN_RADIUS < end:
            end = marker.end() + 2 * _SCAN_RADIUS
        yield start, end


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15

"""Format and context features of candidate spans for the tree-based PII classifier."""

import re

from tablelearn.llm.pii.patterns import KINDS, SECRET_KEYWORDS, Span, passes_luhn

# Keywords that typically precede each kind of value in English, French, German and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact courriel correo kontakt",
    "ip": "ip host server client login adresse servidor",
    "card": "card visa mastercard amex carte karte tarjeta",
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "national_id": "ssn security taxpayer",
    "secret": SECRET_KEYWORDS,
    "harmless": """version release build order invoice ref isbn sku serial commit sha checksum
        date total price part commande rechnung pedido""",
}
_KEYWORD_SETS = [frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()]

_CONTEXT_WINDOW = 32
_WORDS = re.compile(r"[^\W\d_]+")
_NUMBERS = re.compile(r"[0-9]+")
_SHAPE_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"[0-9A-Fa-f]+\Z",
        r"(?:19|20)[0-9]{2}[ ./-]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}",
        r"[1-9][0-9]{0,2}(?:[ .][0-9]{3})+\Z",
        r".*[^\W\d_]{2}\Z",
        r".*\.(?:png|jpe?g|gif|svg|webp|js|css)\Z",
        r"AKIA|AIza|gh[opsu]_|[sp]k[_-]|xox[abp]-",
    )
]
_NUMBER_BEFORE = re.compile(r"[0-9][.:/-]\Z")
_NUMBER_AFTER = re.compile(r"[.:/-][0-9]")


def describe(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    before = text[max(0, span.start - _CONTEXT_WINDOW) : span.start]
    after = text[span.end : span.end + _CONTEXT_WINDOW]
    kind_one_hot = [span.kind == kind for kind in range(len(KINDS))]
    return [
        *kind_one_hot,
        *_extract_format_features(text[span.start : span.end]),
        *_extract_context_features(before, after),
    ]


def _extract_format_features(value: str) -> list[float]:
    digit_groups = _NUMBERS.findall(value) or [""]
    digits = "".join(digit_groups)
    # Parse as float because int rejects strings with thousands of digits.
    max_group_value = max(float(group or 0) for group in digit_groups)
    return [
        len(value),
        len(set(value)),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        max(map(len, digit_groups)),
        min(max_group_value, 10**6),
        max_group_value <= 255,
        int(digits[:1] or -1),
        len(digits) >= 12 and passes_luhn(digits),
        *map(value.count, " .-/:_+(["),
        "::" in value,
        *(pattern.match(value) is not None for pattern in _SHAPE_PATTERNS),
    ]


def _extract_context_features(before: str, after: str) -> list[float]:
    preceding_words = _WORDS.findall(before.lower())[-3:]
    return [
        before[-1:].isalnum(),
        after[:1].isalnum(),
        _NUMBER_BEFORE.search(before) is not None,
        _NUMBER_AFTER.match(after) is not None,
        before.endswith(('"', "'")),
        before.rstrip(" \"'").endswith(("=", ":")),
        *(not keywords.isdisjoint(preceding_words) for keywords in _KEYWORD_SETS),
    ]

"""The grammar of the text inputs in DuckDB's SQL, spelled out independently of the parsers."""

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WHITESPACE = r" \t\r\n\v\f"


def fields(text: str) -> str:
    """The pieces between ``::``, without white space at their ends."""
    ends = f"^[{_WHITESPACE}]+|[{_WHITESPACE}]+$"
    return f"[regexp_replace(piece, '{ends}', '', 'g') FOR piece IN string_split({text}, '::')]"


def tokens(text: str) -> str:
    """The non-empty runs between white space."""
    return f"regexp_extract_all({text}, '[^{_WHITESPACE}]+')"


def parse_integer_sql(text: str) -> str:
    """The BIGINT that the text spells, else null."""
    return f"CASE WHEN regexp_full_match({text}, '{_INTEGER_PATTERN}') THEN try_cast({text} AS BIGINT) END"


def number(text: str) -> str:
    """The finite DOUBLE that the text spells, else null."""
    value = f"try_cast({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"

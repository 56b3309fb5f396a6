"""Convert Python values to Spark SQL literals."""

import json


def string(value: str) -> str:
    """Return a string literal with single quotes, backslashes and dollar signs escaped."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def double(value: float | None) -> str:
    """Return a DOUBLE literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def nested(value: list | dict, data_type: str) -> str:
    """Return an array or struct of the given type, which Spark constant-folds at any size."""
    return f"from_json({string(json.dumps(value))}, {string(data_type)})"

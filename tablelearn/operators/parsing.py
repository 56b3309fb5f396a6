"""Parse raw lines and messages into typed rows.

Invalid input gets a rejection reason and never raises. Batch and streaming jobs share these
functions, so training and scoring parse numbers identically.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from tablelearn.functions import literals, text
from tablelearn.functions.numeric import all_finite, is_finite
from tablelearn.sources.schemas import MEASURES, N_BIOSIGNALS

FIELD_DELIMITER = "::"


@dataclass(frozen=True)
class ValidatedRows:
    """Input rows with their parsed columns and a rejection ``reason``, which is null if valid."""

    rows: DataFrame
    accepted_columns: list[str]
    rejected_columns: list[str]

    @property
    def accepted(self) -> DataFrame:
        """The valid rows, with typed columns."""
        return self.rows.filter("reason IS NULL").select(*self.accepted_columns)

    @property
    def rejected(self) -> DataFrame:
        """The invalid rows, with their raw columns and rejection reason."""
        return self.rows.filter("reason IS NOT NULL").select(
            *self.rejected_columns, "reason"
        )

    def with_status(self) -> DataFrame:
        """Return all rows with a ``status``, nulling the columns that only apply to the other status."""
        typed_cols = self.accepted_columns
        raw_cols = self.rejected_columns
        return self.rows.selectExpr(
            *(name for name in typed_cols if name in raw_cols),
            *(
                f"if(reason IS NULL, {name}, NULL) AS {name}"
                for name in typed_cols
                if name not in raw_cols
            ),
            *(
                f"if(reason IS NULL, NULL, {name}) AS {name}"
                for name in raw_cols
                if name not in typed_cols
            ),
            "reason",
            "if(reason IS NULL, 'accepted', 'quarantined') AS status",
        )

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Persist the rows for the duration of the context so they are parsed only once."""
        cached_df = self.with_status().persist()
        try:
            yield replace(self, rows=cached_df)
        finally:
            cached_df.unpersist()


def rejection_reason_sql(rules: dict[str, str]) -> str:
    """Build SQL that returns the reason for the first failed validation rule, or null if all pass."""
    cases = (
        f"WHEN ({condition}) IS NOT TRUE THEN {literals.string(reason)}"
        for reason, condition in rules.items()
    )
    return f"CASE {' '.join(cases)} END"


def parse_rating_lines(
    lines: DataFrame, further_fields: bool = True, delimiter: str = FIELD_DELIMITER
) -> ValidatedRows:
    """Read ``user::movie::rating`` lines. Zeros and ratings off the scale are well formed."""
    parsed_df = _with_pushdown_barrier(
        lines.selectExpr("*", f"{text.fields('line_text', delimiter)} AS pieces"),
        n_fields="size(pieces)",
        user_id=text.parse_integer("get(pieces, 0)"),
        movie_id=text.parse_integer("get(pieces, 1)"),
        rating=text.number("get(pieces, 2)"),
    )
    reason_sql = rejection_reason_sql(
        {
            "wrong number of fields": (
                "n_fields >= 3" if further_fields else "n_fields = 3"
            ),
            "bad value: user id is not an integer": "user_id IS NOT NULL",
            "bad value: movie id is not an integer": "movie_id IS NOT NULL",
            "bad value: rating is not a number": is_finite("rating"),
        }
    )
    validated_df = parsed_df.selectExpr("*", f"{reason_sql} AS reason")
    return ValidatedRows(
        validated_df, ["line_id", "user_id", "movie_id", "rating"], lines.columns
    )


def parse_personal_lines(
    lines: DataFrame, delimiter: str = FIELD_DELIMITER
) -> ValidatedRows:
    """Parse personal rating lists, whose lines must have exactly three fields."""
    return parse_rating_lines(lines, further_fields=False, delimiter=delimiter)


def parse_movie_lines(
    lines: DataFrame, delimiter: str = FIELD_DELIMITER
) -> ValidatedRows:
    """Parse ``movie::title::genre`` lines. Empty titles and empty or missing genres become null."""
    parsed_df = _with_pushdown_barrier(
        lines.selectExpr("*", f"{text.fields('line_text', delimiter)} AS pieces"),
        n_fields="size(pieces)",
        movie_id=text.parse_integer("get(pieces, 0)"),
        title=text.field("pieces", 1),
        genre=text.field("pieces", 2),
    )
    reason_sql = rejection_reason_sql(
        {
            "wrong number of fields": "n_fields >= 2",
            "bad value: movie id is not an integer": "movie_id IS NOT NULL",
        }
    )
    validated_df = parsed_df.selectExpr("*", f"{reason_sql} AS reason")
    return ValidatedRows(
        validated_df, ["line_id", "movie_id", "title", "genre"], lines.columns
    )


def parse_records(lines: DataFrame, n_features: int = N_BIOSIGNALS) -> ValidatedRows:
    """Parse lines containing a 0/1 label followed by the features. Other columns pass through."""
    validated_df = _parse_numbers(lines, "line_text").selectExpr(
        "*",
        "int(get(numbers, 0) = 1) AS label",
        f"slice(numbers, 2, {n_features}) AS features",
        rejection_reason_sql(
            _numeric_validation_rules(n_features + 1)
            | {"bad label": "get(numbers, 0) IN (0, 1)"}
        )
        + " AS reason",
    )
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    return ValidatedRows(
        validated_df,
        [*passthrough_cols, "label", "features"],
        [*lines.columns, "n_tokens"],
    )


def parse_messages(
    messages: DataFrame, n_features: int = N_BIOSIGNALS
) -> ValidatedRows:
    """Parse the features in each message's ``payload``. Other columns pass through."""
    validated_df = _parse_numbers(messages, "string(payload)").selectExpr(
        "*",
        "numbers AS features",
        f"{rejection_reason_sql(_numeric_validation_rules(n_features))} AS reason",
    )
    passthrough_cols = [name for name in messages.columns if name != "payload"]
    return ValidatedRows(
        validated_df, [*passthrough_cols, "features"], [*messages.columns, "n_tokens"]
    )


def to_unlabelled_messages(lines: DataFrame, separator: str | None = None) -> DataFrame:
    """Convert each line to a space-delimited UTF-8 message, dropping the first token (the label).

    Lines are split on ``separator``, or on any run of whitespace if it is unset or blank. Empty
    tokens are dropped, and the rest are not validated.
    """
    if separator := (separator or "").strip(text.WHITESPACE):
        trimmed_fields = f"transform({text.fields('line_text', separator)}, t -> {text.trim_whitespace('t')})"
        tokens = f"array_remove({trimmed_fields}, '')"
    else:
        tokens = text.tokens("line_text")
    return lines.selectExpr("line_id", f"{tokens} AS tokens").selectExpr(
        "line_id", "binary(array_join(slice(tokens, 2, size(tokens)), ' ')) AS payload"
    )


def validate_flowers(flowers: DataFrame, need_species: bool = True) -> ValidatedRows:
    """Validate that each flower has four finite measurements, and assemble them into ``features``.

    A species is also required for training (``need_species``), but not for inference.
    """
    rules = {f"{name} is missing or not finite": is_finite(name) for name in MEASURES}
    if need_species:
        rules["species is missing"] = "species <> ''"
    validated_df = flowers.selectExpr(
        "*",
        f"array({', '.join(MEASURES)}) AS features",
        f"{rejection_reason_sql(rules)} AS reason",
    )
    return ValidatedRows(
        validated_df, ["sample_id", "features", "species"], flowers.columns
    )


def _parse_numbers(df: DataFrame, source_expr: str) -> DataFrame:
    return _with_pushdown_barrier(
        df.selectExpr("*", f"{text.tokens(source_expr)} AS tokens"),
        n_tokens="size(tokens)",
        numbers=text.parse_numbers(source_expr, "tokens"),
    )


def _numeric_validation_rules(n_tokens: int) -> dict[str, str]:
    return {
        "wrong number of tokens": f"n_tokens = {n_tokens}",
        "bad number": all_finite("numbers"),
    }


def _with_pushdown_barrier(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse every line several times. Filters on a generator's output are never pushed below it.
    """
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    packed_df = df.selectExpr("*", f"array(struct({struct_fields})) AS _computed")
    return packed_df.selectExpr("* EXCEPT (_computed)", "inline_outer(_computed)")

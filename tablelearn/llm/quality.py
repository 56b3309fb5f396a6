"""Quality filters for in-document repetition and per-host boilerplate lines. Spark SQL only."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, count, sort_array, xxhash64

from tablelearn.functions.numeric import floor_index
from tablelearn.functions.text import tokens
from tablelearn.llm.rows import group_key, text_of, unwrap_rows, wrap_rows
from tablelearn.operators.lookup import join_lookup
from tablelearn.sources.scratch import materialize_to_parquet

_REPEAT_NGRAM_SIZE = 5

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_COLUMNS = (
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_words_left",
    "clean_text",
)

# One key per line of ``text``: the hash of the lowercased line without digits or whitespace, or
# null if that is empty. Spaces are removed first because a literal replace is much faster.
_LINE_KEYS = r"""transform(
    split(regexp_replace(lower(replace(text, ' ', '')), r'[0123456789\t\r\f\x0B]+', ''), '\n'),
    line -> if(line = '', NULL, xxhash64(line)))"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``.

    A document fails the base checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated 5-grams. A line is boilerplate for a host if it
    occurs in more than ``max_line_documents`` of the host's documents and also in more than
    ``max_line_share`` of them. The share threshold only exempts short common phrases: a long line,
    with at least ``long_line_words`` non-numeric words in any of its variants, is boilerplate if it
    occurs in more than ``max_long_line_documents`` documents, regardless of host size. A document
    is also rejected if removing boilerplate leaves fewer than ``min_words`` words, or less than
    ``min_left_percent`` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_left_percent: int = 30
    long_line_words: int = 3
    max_long_line_documents: int = 5

    def __post_init__(self):
        if not 0 <= self.max_line_share <= 1:
            raise ValueError(
                f"max_line_share must be in [0, 1], got {self.max_line_share}"
            )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's quality metrics, pass/fail flags and text without boilerplate lines.

    Words are delimited by ASCII whitespace. Metrics are computed on the full original text:
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a 5-gram that occurs more than once). They determine ``base_failed``. ``clean_text`` has
    ``n_removed_lines`` lines removed and ``n_words_left`` words remaining. A document is ``kept``
    unless it fails the base checks or too few words remain after cleaning.

    Identical texts, including duplicate rows, count as one document: duplication does not imply low
    quality, and deduplication keeps one copy. A count equal to a threshold passes. A null text is
    treated as empty and fails, and null hosts form one group. The cost is O(n log n) in the text
    length. Empty input gives empty output, and added columns replace inputs of the same name.
    """
    return unwrap_rows(
        _apply_quality_rules(docs, rules, host_column, text_column),
        *_METRIC_COLUMNS,
        *_RESULT_COLUMNS,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with boilerplate lines removed."""
    passed_df = _apply_quality_rules(docs, rules, host_column, text_column).filter(
        "kept"
    )
    cleaned_row = col("row").withField(text_column, col("clean_text"))
    return unwrap_rows(passed_df.select(cleaned_row.alias("row")))


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_column: str, text_column: str
) -> DataFrame:
    wrapped_df = wrap_rows(
        docs, host=group_key(col(host_column)), text=text_of(text_column)
    )
    wrapped_df = wrapped_df.withColumn("content", xxhash64("text"))
    # A generator is evaluated once per row; an alias would be re-evaluated by each filter using it.
    metrics_df = join_lookup(
        wrapped_df, _find_boilerplate(wrapped_df, rules), ["host", "content"], "left"
    ).selectExpr(
        "row",
        f"inline(array(struct({_build_metrics_expr()} AS measures, {_build_cleaning_expr()} AS cleaning)))",
    )
    return metrics_df.select("row", "measures.*", "cleaning.*").selectExpr(
        "*",
        "n_words - n_removed_words AS n_words_left",
        f"n_words < {rules.min_words}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        f"NOT base_failed AND n_words_left >= {rules.min_words}"
        f" AND 100 * n_words_left >= {rules.min_left_percent} * n_words AS kept",
    )


def _find_boilerplate(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the sorted ``boilerplate`` line hashes of each text, by ``host`` and ``content``.

    Lines are looked up with a join, so a host may have any number of them, and each array is
    bounded by its text's line count. Only hashes are shuffled. A null sentinel key is appended to
    every document so that the same aggregation also counts the documents per host.
    """
    line_keys_expr = f"array_append({_LINE_KEYS}, bigint(NULL))"
    long_line_pattern = rf"\A(?:[\s0-9]*+\S++){{{rules.long_line_words}}}"
    is_long_expr = (
        rf"transform(split(text, '\n'), line -> line RLIKE r'{long_line_pattern}')"
    )
    explode_lines_expr = (
        f"inline_outer(arrays_zip({line_keys_expr}, {is_long_expr})) AS (line, is_long)"
    )
    lines_df = materialize_to_parquet(
        df.selectExpr("host", "content", explode_lines_expr)
    )
    line_counts_df = materialize_to_parquet(
        lines_df.groupBy("host", "line", "content")
        .agg(bool_or("is_long").alias("is_long"))
        .groupBy("host", "line")
        .agg(count("*").alias("n"), bool_or("is_long").alias("is_long"))
        .filter(f"n > {min(rules.max_line_documents, rules.max_long_line_documents)}")
    )
    host_counts_df = line_counts_df.filter("line IS NULL").selectExpr(
        "host", "n AS n_documents"
    )
    boilerplate_df = materialize_to_parquet(
        join_lookup(line_counts_df.filter("line IS NOT NULL"), host_counts_df, "host")
        .filter(
            f"(is_long AND n > {rules.max_long_line_documents})"
            f" OR (n > {rules.max_line_documents} AND n > {rules.max_line_share} * n_documents)"
        )
        .select("host", "line")
    )
    return materialize_to_parquet(
        join_lookup(
            lines_df.filter("line IS NOT NULL"), boilerplate_df, ["host", "line"]
        )
        .groupBy("host", "content")
        .agg(sort_array(collect_set("line")).alias("boilerplate"))
    )


def _build_metrics_expr() -> str:
    non_blank_lines_expr = r"filter(split(text, '\n'), line -> line RLIKE r'\S')"
    n_dup_lines_expr = _let(
        "lines", non_blank_lines_expr, "size(lines) - size(array_distinct(lines))"
    )
    metrics_expr = f"""struct(
        bigint(size(words)) AS n_words,
        bigint(length(concat_ws('', words))) AS word_chars,
        bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols,
        bigint({n_dup_lines_expr}) AS n_dup_lines,
        if(size(words) > {_REPEAT_NGRAM_SIZE}, {_build_repeated_words_expr()}, 0L) AS n_repeat_words)"""
    return _let("words", tokens("text"), metrics_expr)


def _build_repeated_words_expr() -> str:
    """Build SQL counting the ``words`` in repeated n-grams. Sorting makes duplicates adjacent."""
    ngram_args = ", ".join(
        f"words[at + {offset}]" for offset in range(_REPEAT_NGRAM_SIZE)
    )
    ngram_hashes_expr = f"transform(sequence(0, size(words) - {_REPEAT_NGRAM_SIZE}), at -> xxhash64({ngram_args}))"
    repeat_starts_expr = _let(
        "sorted",
        "sort_array(transform(windows, (key, at) -> named_struct('key', key, 'at', at)))",
        """sort_array(filter(sorted, (entry, place) ->
            entry.key = get(sorted, place - 1).key OR entry.key = get(sorted, place + 1).key
        ).at)""",
    )
    n_covered_expr = f"""aggregate(
        transform(starts, (at, place) -> least({_REPEAT_NGRAM_SIZE}, at - get(starts, place - 1))),
        0L, (total, fresh) -> total + fresh)"""
    all_distinct_expr = "size(array_distinct(windows)) = size(windows)"
    return _let(
        "windows",
        ngram_hashes_expr,
        f"if({all_distinct_expr}, 0L, {_let('starts', repeat_starts_expr, n_covered_expr)})",
    )


def _build_cleaning_expr() -> str:
    is_boilerplate_expr = (
        f"get(boilerplate, {floor_index('boilerplate', 'key')}) = key IS TRUE"
    )
    removal_expr = _let(
        "removed",
        "filter(lines, (line, at) -> unwanted[at])",
        rf"""struct(
            bigint(size(removed)) AS n_removed_lines,
            size({tokens("concat_ws(' ', removed)")}) AS n_removed_words,
            concat_ws('\n', filter(lines, (line, at) -> NOT unwanted[at])) AS clean_text)""",
    )
    cleaned_expr = _let(
        "unwanted",
        f"transform({_LINE_KEYS}, key -> {is_boilerplate_expr})",
        _let("lines", r"split(text, '\n')", removal_expr),
    )
    unchanged_expr = (
        "struct(0L AS n_removed_lines, 0 AS n_removed_words, text AS clean_text)"
    )
    return f"if(boilerplate IS NULL, {unchanged_expr}, {cleaned_expr})"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    Spark would inline an alias into the higher-order functions that use it.
    """
    return f"transform(array({value}), {name} -> {body})[0]"

"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    *"row row_id id node count size draw leaf first weight key measures stratum _salt".split(),
    "odd.name",
    "with `tick`",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate a text of random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(n_words)
    )


def replace_words(text: str, n_words: int, seed: int) -> str:
    """Return the text with `n_words` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_words):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE\t",
    "a b c d",
    "a b c d e",
    "no\xa0break wide\x1cspace\x85 É é \U0001f600 #*$%&|<> \x00",
    "echo " * 40,
    "line\nline\r\nline\n\n \n \nline",
    "x" * 50_000,
    generate_text(30_000, 1),
]

# Covers null and duplicate IDs, duplicate rows, and nulls in each of the other columns.
EDGE_CASE_ROWS = [
    *((10 + i, text, "en", f"src{i % 2}") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (-(2**63), generate_text(40, 2), None, "src0"),
    (2**63 - 1, generate_text(40, 3), "de", None),
    (None, generate_text(40, 4), "en", "src0"),
    (None, None, None, None),
    (5, generate_text(40, 5), "en", "src1"),
    (5, generate_text(40, 5), "en", "src1"),
    (5, generate_text(40, 6), "en", "src1"),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from row tuples."""
    return create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents with a single source and language, and IDs starting at 0."""
    return create_documents_df(
        spark, [(doc_id, text, "en", "src0") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether every column in `CONFLICTING_COLUMNS` is unchanged."""
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def min_id_per_component(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each node's connected component. Nodes index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]


def query_duckdb(statement: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB statement with each DataFrame registered under its keyword name."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()

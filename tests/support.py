"""Test helpers for building data directories, querying them with DuckDB and comparing results."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelearn.sources.schemas import INPUT_SCHEMAS
from tablelearn.sources.tables import create_report_df


def parametrize_data_dirs(*datasets: str):
    """Run a test once per named dataset, passing its directory as ``data_dir``."""
    return pytest.mark.parametrize(
        "data_dir", [f"{name}_dir" for name in datasets], indirect=True
    )


def write_data_folder(
    data_dir: Path, tables: dict[str, list[tuple]], n_files: int = 3
) -> str:
    """Write each input table as a directory of Parquet files. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        for part in range(n_files):
            add_input_file(data_dir, name, tables.get(name, [])[part::n_files])
    return str(data_dir)


def add_input_file(data_dir: Path | str, name: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to an input table."""
    table_dir = Path(data_dir, f"{name}.parquet")
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), table_dir / "_arriving"
    )
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*')))}.parquet"
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(statement, data_dir).to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx, expected_row)
        )


def assert_same_rows(df: DataFrame, expected: pd.DataFrame) -> None:
    """Like ``assert_same_table``, but project and cast a pandas DataFrame to ``df.schema`` first."""
    schema = to_arrow_schema(df.schema)
    columns = [
        pa.array(list(expected[f.name]), f.type, from_pandas=True) for f in schema
    ]
    assert_same_table(df, pa.table(columns, schema.names))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    names = StructType.fromDDL(schema).names
    return create_report_df(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _approx(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9)
        if isinstance(value, float | list)
        else value
    )

"""Compare Spark results with SQL run by DuckDB over the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rxbeat.definitions import build_definition_sql, has_definition
from rxbeat.sources.schema import REP_COST, SCENARIO, TABLES


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run a query over views of the raw tables in a folder."""
    with duckdb.connect() as conn:
        for table in (*TABLES, SCENARIO, REP_COST):
            path = Path(folder, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def run_reference_query(folder: Path, name: str) -> pa.Table:
    """Run the named SQL definition against the tables in a folder."""
    return run_sql(folder, build_definition_sql(name))


def load_pandas_table(folder: Path, name: str) -> pd.DataFrame:
    """Load a raw table or SQL definition into pandas for brute-force checks, casting decimals to floats."""
    table = run_sql(
        folder,
        build_definition_sql(name) if has_definition(name) else f"SELECT * FROM {name}",
    )
    return table.to_pandas().astype(
        {field.name: float for field in table.schema if pa.types.is_decimal(field.type)}
    )


def _normalise_rows(table: pa.Table) -> list[tuple]:
    """Return rows in a sort order robust to floating-point noise, with timestamps cast to integers."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    float_mask = [pa.types.is_floating(column.type) for column in columns]

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(float_mask, row, strict=True), key=lambda cell: cell[0])
        return [
            (value is None, round(value or 0, 6) if is_float else value)
            for is_float, value in cells
        ]

    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=sort_key
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    dtypes = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, dtypes, strict=True))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats use a tolerance."""
    got = actual.toArrow()
    want = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _schema_signature(got) == _schema_signature(
        want
    ), f"{_schema_signature(got)} != {_schema_signature(want)}"
    assert (
        got.num_rows == want.num_rows
    ), f"{got.num_rows} rows, expected {want.num_rows}"
    for left, right in zip(_normalise_rows(got), _normalise_rows(want), strict=True):
        assert all(
            map(_values_equal, left, right)
        ), f"{got.column_names}: {left} != {right}"


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a small DataFrame as ``{key: value}``, or ``{key: (values)}`` for multiple columns."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )

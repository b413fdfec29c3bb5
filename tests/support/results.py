"""Helpers for collecting results and comparing them with a job's reference SQL query."""

import inspect
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from ledgerclose.sources.schemas import SCHEMAS


def rows(df, *columns):
    """Collect rows as sorted tuples, converting decimals to floats and dates to strings."""
    return sorted(rows_in_order(df, *columns), key=_nulls_first)


def rows_in_order(df, *columns):
    collected = (df.select(*columns) if columns else df).collect()
    return [tuple(_normalize_value(value) for value in row) for row in collected]


def executed_plan(df) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_scanned(df) -> int:
    """Return the number of rows read from files. The plan must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.longMetric("numOutputRows").value()


def sql_file_path(job) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: pa.Table, job, data_dir: str) -> None:
    """Assert that column names, types and values match the job's reference SQL output.

    Row order is ignored, and only doubles are compared with a tolerance.
    """
    expected = run_sql(sql_file_path(job).read_text(encoding="utf-8"), data_dir)
    assert _column_types(result) == _column_types(expected)
    double_cols = [
        name for name, data_type in _column_types(result) if data_type == pa.float64()
    ]
    exact_cols = [name for name in result.column_names if name not in double_cols]
    sort_keys = [(name, "ascending") for name in exact_cols]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert result.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        result.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row
    for name in double_cols:
        expected_approx = pytest.approx(
            expected[name].to_numpy(), rel=1e-9, abs=1e-6, nan_ok=True
        )
        assert result[name].is_null() == expected[name].is_null()
        assert result[name].to_numpy() == expected_approx


def _column_types(table):
    return [(field.name, field.type) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


def _nulls_first(row):
    return [(value is not None, value) for value in row]

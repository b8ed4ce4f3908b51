"""Helpers for comparing a DataFrame with the result of its reference SQL query in DuckDB."""

import datetime
import math

import duckdb
import pyarrow as pa

from roadbeat.plans import sql
from roadbeat.sources.dataset import TABLE_SCHEMAS


def run_sql(data_dir, statement):
    """Run a SQL statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, data_dir, query_name):
    assert_tables_equal(df.toArrow(), run_sql(data_dir, sql.load_statement(query_name)))


def assert_frames_equal(actual, expected):
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _column_types(table):
    return [(field.name, _normalise_type(field.type)) for field in table.schema]


def _normalise_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return [_normalise_type(arrow_type.value_type)]
    if pa.types.is_struct(arrow_type):
        return [(field.name, _normalise_type(field.type)) for field in arrow_type]
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: tuple(map(_sort_key, row)))


def _sort_key(value):
    if isinstance(value, datetime.datetime):
        return "", value.timestamp()
    is_number = isinstance(value, int | float) and not math.isnan(value)
    return ("", value) if is_number else (repr(value), 0)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

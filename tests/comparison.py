"""Compare Spark results with DuckDB results or plain Python rows."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert multiset equality, comparing floats with a relative and absolute ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert expected_rows, "the comparison would prove nothing on an empty result"
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(collect_rows(df), expected_rows)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row):
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [f"{value:.6f}" for value in row if isinstance(value, float)]

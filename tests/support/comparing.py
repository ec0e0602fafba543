"""Helpers for comparing query results regardless of row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb


def arrow_to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows(df, *columns):
    """Collect a DataFrame as sorted row tuples, with timestamps in UTC."""
    return sorted(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_sort_key,
    )


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11)
    return left == right and isinstance(left, float) == isinstance(right, float)


def assert_same_rows(actual, expected):
    """Assert multiset equality of rows. Doubles use a tolerance because summation order is nondeterministic."""
    actual, expected = (
        sorted(map(tuple, result), key=_sort_key) for result in (actual, expected)
    )
    pairs = zip(actual, expected, strict=False)
    if len(actual) != len(expected) or not all(
        len(a) == len(b) and all(map(_values_equal, a, b)) for a, b in pairs
    ):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}\nunexpected: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"
        )


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same column names and rows as the DuckDB query result."""
    expected = run_duckdb_query(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(rows(df), arrow_to_tuples(expected))

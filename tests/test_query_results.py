"""Compare deterministic queries against their SQL or plain-Python reference implementations."""

import inspect

import pytest

from quayside.queries import duckdb_sql
from quayside.queries.__main__ import discover_queries, main
from tests.support.comparing import assert_matches_sql, rows

INPUTS = ["handmade", "odd"]


def get_public_functions(module):
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and name[0] != "_"
    }


QUERIES = discover_queries()


def test_query_runs_from_command_line(spark, sample_root, tmp_path):
    input_dir = str(sample_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    main(["key_checks", input_dir, output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir),
        duckdb_sql.get_query_sql("key_checks"),
        input_dir,
    )

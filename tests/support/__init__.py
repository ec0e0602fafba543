"""Shared test utilities: input data, comparison helpers and pure-Python reference implementations of the queries."""

"""Apply pagination stop conditions to recorded API responses, for all runs at once.

Responses have one row per attempt: ``response_id``, ``run_id``, ``page``, ``http_status`` and ``body``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup, first_by_key, union_all
from quayside.runtime import materialize


class PaginationResult(NamedTuple):
    """All runs, with ``n_pages`` and ``failure``, and the pages that were read, joined with their run's columns."""

    runs: DataFrame
    pages: DataFrame

    @property
    def complete_pages(self) -> DataFrame:
        """The pages of successful runs."""
        return self.pages.filter("failure IS NULL")


def filter_successful(responses: DataFrame) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return responses.filter("http_status = 200")


def get_first_successful_responses(
    responses: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the first successful response for each request."""
    return first_by_key(filter_successful(responses), request_keys, ["response_id"])


def paginate_runs(
    runs: DataFrame, summaries: DataFrame, is_last: Column, run_error: Column
) -> PaginationResult:
    """Read each run from page 1 through the first page matching ``is_last``, stopping before any unreadable page.

    ``summaries`` has ``response_id``, ``run_id``, ``page`` and ``n_records`` (null if unreadable) for every
    successful attempt. ``run_error`` is the error message for a run with invalid parameters, and null otherwise.

    Page 1 is always expected and each readable page implies the next, so a run stops at the lowest expected page
    that is missing, unreadable or last. This takes two aggregations, so no task has to iterate over a run's pages.
    """
    first_attempts = first_by_key(summaries, ["run_id", "page"], ["response_id"])
    valid_pages = materialize(
        join_lookup(
            first_attempts.filter("n_records IS NOT NULL AND page >= 1"),
            runs,
            ["run_id"],
        ).select(*summaries.columns, is_last.alias("is_last"))
    )
    expected_pages = [
        runs.selectExpr("run_id", "1 AS page"),
        valid_pages.selectExpr("run_id", "page + 1 AS page"),
    ]
    stop_pages = (
        union_all([valid_pages.select("run_id", "page", "is_last"), *expected_pages])
        .groupBy("run_id", "page")
        .agg(F.max("is_last").alias("is_last"))
        .filter("is_last IS NOT FALSE")
        .groupBy("run_id")
        .agg(
            F.min("page").alias("stop"),
            F.min_by("is_last", "page").isNull().alias("broken"),
        )
    )
    page_error = F.when(
        F.col("broken"), F.format_string("page %d is missing or unreadable", "stop")
    )
    run_results = runs.join(stop_pages, "run_id").select(
        *runs.columns,
        (F.col("stop") - F.col("broken").cast("bigint")).alias("n_pages"),
        F.coalesce(run_error, page_error).alias("failure"),
    )
    combined = materialize(
        union_all(
            [
                run_results,
                join_lookup(valid_pages, run_results, ["run_id"]).filter(
                    "page <= n_pages"
                ),
            ]
        )
    )
    return PaginationResult(
        combined.filter("page IS NULL").select(*run_results.columns),
        combined.filter("page IS NOT NULL"),
    )

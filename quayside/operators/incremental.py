"""Bookmarks for incremental loads: the maximum cursor value loaded so far, tracked per scope (e.g. a repository)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import is_iso_timestamp, to_instant
from quayside.operators.keyed import join_lookup, latest_by_key
from quayside.operators.ordered import along, max_before


@dataclass(frozen=True)
class Cursor:
    """Incremental cursor configuration, used to distinguish new records from those already loaded.

    Attributes:
        column: The field that holds a record's last-modified timestamp.
        initial: The ISO timestamp from which the first load starts.
        scope: The parameter with a separate bookmark for each of its values. By default all runs share one bookmark.
    """

    column: str
    initial: str
    scope: str = "_ing_scope"

    def __post_init__(self) -> None:
        if not is_iso_timestamp(self.initial):
            raise ValueError(
                f"the initial value must be a time like 2026-01-01T00:00:00Z, not {self.initial!r}"
            )


def get_current_bookmarks(states_df: DataFrame, cursor: Cursor) -> DataFrame:
    """Return each scope's ``bookmark`` from the latest state in a history of ``state_id`` and ``cursor_value``.

    A state with no timestamp, such as after a reset, falls back to the initial value.
    """
    bookmark = F.coalesce(
        to_instant(F.col("cursor_value")), to_instant(F.lit(cursor.initial))
    )
    return latest_by_key(states_df, [cursor.scope], ["state_id"]).select(
        cursor.scope, bookmark.alias("bookmark")
    )


def with_bookmark(df: DataFrame, bookmarks_df: DataFrame, cursor: Cursor) -> DataFrame:
    """Add the ``bookmark`` of each row's scope, defaulting to the initial value."""
    return join_lookup(df, bookmarks_df, [cursor.scope], "left").withColumn(
        "bookmark", F.coalesce("bookmark", to_instant(F.lit(cursor.initial)))
    )


def filter_since_bookmark(
    df: DataFrame, bookmarks_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Keep the rows at or after their bookmark. The bound is inclusive, since a merge deduplicates the overlap."""
    return with_bookmark(df, bookmarks_df, cursor).filter(
        F.col(cursor.column) >= F.col("bookmark")
    )


def advance_bookmarks(
    df: DataFrame, bookmarks_df: DataFrame, cursor: Cursor, key: str
) -> DataFrame:
    """Advance the bookmark of every scope in either input to its maximum cursor value. Bookmarks never move back.

    ``n_rows`` counts the rows with a non-null key at or after ``old_bookmark``. ``n_boundary_ids`` counts the
    distinct keys exactly at ``new_bookmark``, which the next run will read again.
    """
    is_new = F.col(key).isNotNull() & (F.col(cursor.column) >= F.col("bookmark"))
    cursor_values_df = with_bookmark(df, bookmarks_df, cursor).select(
        cursor.scope,
        "bookmark",
        F.when(is_new, F.col(cursor.column)).alias("_time"),
        F.when(is_new, F.col(key)).alias("_key"),
    )
    return (
        cursor_values_df.unionByName(bookmarks_df, allowMissingColumns=True)
        .groupBy(cursor.scope, "bookmark", "_time")
        .agg(F.count("_key").alias("n_rows"), F.count_distinct("_key").alias("n_keys"))
        .groupBy(cursor.scope, F.col("bookmark").alias("old_bookmark"))
        .agg(
            F.max(F.coalesce("_time", "bookmark")).alias("new_bookmark"),
            F.sum("n_rows").alias("n_rows"),
            F.coalesce(F.max_by("n_keys", "_time"), F.lit(0)).alias("n_boundary_ids"),
        )
    )


def compute_run_watermarks(
    df: DataFrame, cursor: Cursor, run_order: Sequence[str]
) -> DataFrame:
    """Per scope and run, compute the maximum cursor value of that run (``run_mark``) and prior runs (``earlier_mark``).

    ``run_order`` names the columns that identify and order the runs. A run only skips rows below the bookmark, so
    the bookmark after any number of runs is the maximum cursor value across them. This allows a backlog of runs to
    be replayed in one batch instead of sequentially.
    """
    watermarks_df = df.groupBy(cursor.scope, *run_order).agg(
        F.max(cursor.column).alias("run_mark")
    )
    return along(
        watermarks_df,
        [cursor.scope],
        run_order,
        earlier_mark=max_before(F.col("run_mark")),
    )


def compute_run_bookmarks(
    df: DataFrame, bookmarks_df: DataFrame, cursor: Cursor, run_order: Sequence[str]
) -> DataFrame:
    """Compute ``bookmark_before`` and ``bookmark_after`` for every run in ``df``, resuming from ``bookmarks_df``."""
    bookmark_before = F.greatest("bookmark", "earlier_mark")
    return with_bookmark(
        compute_run_watermarks(df, cursor, run_order), bookmarks_df, cursor
    ).select(
        cursor.scope,
        *run_order,
        bookmark_before.alias("bookmark_before"),
        F.greatest(bookmark_before, "run_mark").alias("bookmark_after"),
    )


def get_final_bookmarks(runs: DataFrame, cursor: Cursor) -> DataFrame:
    """Return each scope's final ``bookmark`` from the output of ``compute_run_bookmarks``."""
    return runs.groupBy(cursor.scope).agg(F.max("bookmark_after").alias("bookmark"))

"""Bookmark-based incremental loads and lookback window restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.columns import LOAD_ID, PARENT_ID, ROW_ID
from quayside.functions.json_values import with_pushdown_barrier, json_string
from quayside.functions.text import numeric_option
from quayside.functions.times import run_stamp, shift_date, parse_iso_date
from quayside.operators.incremental import get_current_bookmarks, filter_since_bookmark
from quayside.operators.nested import join_parent_columns
from quayside.plans import issues as issue_jobs
from quayside.plans import ledger
from quayside.plans import trends as trend_jobs
from quayside.queries.workspace import (
    SECOND_LOAD_START_DATE,
    InputTables,
    before,
    create_file_dataset,
)
from quayside.reports import lateness
from quayside.reports.trends import READING_KEY, count_deliveries, find_date_gaps
from quayside.runtime import materialize
from quayside.sources import issues, listings, trends
from quayside.sources.issues import CURSOR

CANDIDATE_OVERLAP_DAYS = (1, 7, 30, 180)
DATE_SHIFTS = {
    "plus_2d_1m": {"days": 2, "months": 1},
    "plus_1m_1y": {"months": 1, "years": 1},
    "minus_180d": {"days": -180},
    "minus_1w_6m": {"weeks": -1, "months": -6},
}


def cursor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open-issue deliveries an incremental run would request, given each repository's saved bookmark."""
    inputs = InputTables(spark, data_dir)
    bookmarks = get_current_bookmarks(inputs.table("saved_bookmarks"), CURSOR)
    new_df = filter_since_bookmark(
        issues.with_cursor(inputs.deliveries().filter("state = 'open'")),
        bookmarks,
        CURSOR,
    )
    return new_df.select("arrival_id", "repository", "id", "updated_at", "bookmark")


def cursor_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the saved bookmarks to the high-water mark of all deliveries and append them to the state history.

    Returns one row per repository.
    """
    inputs = InputTables(spark, data_dir)
    dataset = create_file_dataset(spark, "issues")
    ledger.import_bookmarks(
        dataset, issue_jobs.TABLE, CURSOR, inputs.table("saved_bookmarks")
    )
    return issue_jobs.advance_bookmarks(inputs.deliveries(), dataset)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on daily incremental loads.

    Returns one row per repository and day, accounting for all of its deliveries.
    """
    return issue_jobs.catch_up(
        InputTables(spark, data_dir).deliveries(),
        create_file_dataset(spark, "issues"),
        "catch-up",
    )


def issues_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a loaded table's bookmarks and backfill it.

    Returns one row per issue with the action the reload took. Use this to recover records that incremental loads
    missed. Stored issues are never deleted.
    """
    deliveries = InputTables(spark, data_dir).deliveries()
    dataset = create_file_dataset(spark, "issues")
    issue_jobs.load_increment(
        deliveries.filter(before("fetched_at", SECOND_LOAD_START_DATE)),
        dataset,
        "start",
        everything=True,
    )
    initial_df = materialize(
        dataset.read("issues", "id bigint, arrival_id bigint").toDF("id", "earlier")
    )
    issue_jobs.reload_from_start(deliveries, dataset, "reload")
    reloaded_df = dataset.read(
        "issues",
        f"id bigint, arrival_id bigint, repository string, state string, updated_at timestamp, {LOAD_ID} string",
    )
    action = (
        F.when(F.col(LOAD_ID) == "start", "kept")
        .when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == F.col("arrival_id"), "unchanged")
        .otherwise("replaced")
    )
    return (
        reloaded_df.join(initial_df, "id", "left")
        .withColumn("action", action)
        .drop(LOAD_ID, "earlier")
    )


def incremental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues that bookmark-based loading misses or leaves stale, compared with a full load."""
    return lateness.find_missed_by_bookmark(InputTables(spark, data_dir).deliveries())


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows captured and the rows reread for each repository and candidate overlap."""
    return lateness.evaluate_lookback_overlaps(
        InputTables(spark, data_dir).deliveries(), CANDIDATE_OVERLAP_DAYS
    )


def lookback_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run's lookback window into the stored timelines and return one row per current reading.

    The source revises recent days, so the latest run that covers a day overwrites it; older days are unchanged.
    ``first_value`` and ``n_runs`` show how much each reading was restated.
    """
    readings = materialize(
        trends.readings(*InputTables(spark, data_dir).recorded("trends")).filter(
            trends.is_in_lookback_window()
        )
    )
    dataset = create_file_dataset(spark, "trends")
    trend_jobs.restate_days(readings, dataset, "restatement")
    days_df = dataset.read(
        trend_jobs.TABLE,
        f"{ROW_ID} string, keywords string, country_code string, day date, run_id bigint",
    )
    values_df = dataset.read(
        trend_jobs.VALUES_TABLE,
        f"{PARENT_ID} string, query string, extracted_value bigint",
    )
    current_df = join_parent_columns(
        values_df, days_df, *trends.TIMELINE_KEY, "day", "run_id"
    ).drop(PARENT_ID)
    return current_df.join(count_deliveries(readings), list(READING_KEY))


def lookback_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, time zone offset and formatted run timestamps of every timeline request."""
    return trends.with_lookback_window(
        InputTables(spark, data_dir).runs("trends")
    ).select(
        "run_id",
        "range_start",
        "range_end",
        "date_range",
        numeric_option(F.col("tz_offset")).alias("tz_minutes"),
        run_stamp(F.col("started_at"), "").alias("compact_stamp"),
        run_stamp(F.col("started_at")).alias("file_stamp"),
    )


def date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each record's registration date by four combinations of days, weeks, months and years."""
    records = listings.records(InputTables(spark, data_dir).payloads())
    shifts = [
        shift_date(F.col("date"), **shift).cast("string").alias(name)
        for name, shift in DATE_SHIFTS.items()
    ]
    return (
        with_pushdown_barrier(
            records,
            registration_date=json_string(F.col("listing"), "$.registration_date"),
        )
        .withColumn("date", parse_iso_date(F.col("registration_date")))
        .select("record_id", "registration_date", *shifts)
    )


def trend_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days missing from each timeline as date ranges to backfill."""
    return find_date_gaps(
        trends.readings(*InputTables(spark, data_dir).recorded("trends"))
    )

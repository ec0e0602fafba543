"""Audits of runs, loads and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.keyed import union_all
from quayside.queries.workspace import RESPONSE_TABLES, InputTables, write_and_read_back
from quayside.reports import fetching, lateness, loads, rejections, sketches
from quayside.runtime import run_concurrently
from quayside.sources import indicators, issues, trends

# Minimum share of a field's occurrences for a value to be reported as a hot key.
HOT_KEY_MIN_SHARE = 0.015


def key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each load for null keys, invalid cursors and duplicate keys, and report whether it can be merged."""
    deliveries = issues.with_cursor(InputTables(spark, data_dir).deliveries())
    return loads.key_checks(
        deliveries, "id", "updated_at", ["title", "state", "comments"]
    )


def rejected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run rejected by the issue or trend job, with the first reason, its page and the bad record count."""
    inputs = InputTables(spark, data_dir)
    reports = {
        "issues": rejections.rejected_issue_runs,
        "trends": rejections.rejected_trend_runs,
    }
    rejected_df = union_all(
        report(*inputs.recorded(name)).withColumn("source_name", F.lit(name))
        for name, report in reports.items()
    )
    return rejected_df.select(
        "run_id", "source_name", "target", "reason", "page", "n_bad"
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table that reconciles each load's ledger entry with its actual row count.

    It exposes two failure modes: loads that wrote data but never completed, and completed loads with no data.
    """
    inputs = InputTables(spark, data_dir)
    tables = {"issue": inputs.deliveries(), "listing": inputs.table("listing_records")}
    return write_and_read_back(
        loads.load_audit(inputs.table("load_log"), tables), "load_audit"
    )


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per source and day that succeeded on the first attempt, succeeded on retry or failed."""
    inputs = InputTables(spark, data_dir)
    return fetching.summarize_retries(
        {source: inputs.responses(source) for source in RESPONSE_TABLES}
    )


def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues that appear on multiple pages of one complete run.

    This happens when the result set shifts during pagination, so other issues may have been skipped.
    """
    runs, responses = InputTables(spark, data_dir).recorded("issues")
    return fetching.find_page_overlaps(
        issues.explode_pages(
            issues.read_pages(runs, responses).complete_pages, responses
        )
    )


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the record count of each complete XML run with the total reported by the server."""
    runs, responses = InputTables(spark, data_dir).recorded("indicators")
    return fetching.check_completeness(
        indicators.read_pages(runs, responses), responses
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each parameter set's last successful run and the number of failures since."""
    inputs = InputTables(spark, data_dir)
    outcome_readers = {
        "repository": lambda: issues.read_pages(*inputs.recorded("issues")).runs,
        "indicator_code": lambda: indicators.read_pages(
            *inputs.recorded("indicators")
        ).runs,
        "keywords": lambda: trends.get_run_outcomes(*inputs.recorded("trends")),
    }
    runs_by_target = zip(
        outcome_readers, run_concurrently(spark, outcome_readers.values()), strict=True
    )
    outcomes = union_all(
        runs.withColumn("target", F.col(target_column))
        for target_column, runs in runs_by_target
    )
    return fetching.compute_freshness(outcomes, inputs.table("source_runs"))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ingestion lag per repository."""
    return lateness.compute_lag_quantiles(InputTables(spark, data_dir).deliveries())


def approx_distinct_keys_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-load sketches, then estimate distinct issues and authors per month from the sketches alone."""
    summaries = sketches.load_summaries(InputTables(spark, data_dir).deliveries())
    return sketches.compute_monthly_rollup(
        write_and_read_back(summaries, "load_summaries")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent repositories, authors and labels (heavy hitters) in the deliveries.

    These values would cause skew if used to route or partition a table.
    """
    fields = {
        "repository": F.col("repository"),
        "author": F.col("author.login"),
        "label": F.explode("labels.name"),
    }
    return sketches.find_heavy_hitters(
        InputTables(spark, data_dir).deliveries(), fields, HOT_KEY_MIN_SHARE
    )

"""Analytical queries over the ingested issues, indicators, timelines and listings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.queries.workspace import InputTables, write_and_read_back
from quayside.reports import indicators, issues, listings, trends
from quayside.sources.trends import readings

POPULATION_INDICATOR = "PP.HEAD.TOTL"
FIRST_BACKLOG_DATE = date(2026, 1, 12)
BACKLOG_WEEKS = 24


def label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current issues, open issues and reactions per repository and label."""
    return issues.summarize_label_usage(InputTables(spark, data_dir).deliveries())


def assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open issues, bugs, labels and comments per assignee, without double counting."""
    return issues.summarize_assignee_workload(InputTables(spark, data_dir).deliveries())


def issue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with one row per validity period of an issue's tracked fields.

    A merge keeps only the current state. Periods are based on ``updated_at``, even for late-arriving versions.
    """
    return write_and_read_back(
        issues.build_validity_periods(InputTables(spark, data_dir).deliveries()),
        "issue_history",
    )


def label_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels added or removed by each new version of an issue."""
    return issues.find_label_changes(InputTables(spark, data_dir).deliveries())


def issue_backlog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's backlog on 24 Mondays, as known at the time and as corrected by late-arriving rows."""
    return issues.compute_weekly_backlog(
        InputTables(spark, data_dir).deliveries(), FIRST_BACKLOG_DATE, BACKLOG_WEEKS
    )


def sub_issue_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each issue's parent, root ancestor and depth, and flag cycles."""
    return issues.resolve_hierarchy(InputTables(spark, data_dir).deliveries())


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision the source made to a previously delivered indicator value."""
    return indicators.find_revisions(InputTables(spark, data_dir).lines())


def indicator_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed yearly, quarterly and monthly series with year-over-year growth."""
    return indicators.compute_yoy_growth(InputTables(spark, data_dir).lines())


def indicator_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per capita value of every yearly indicator and rank countries by it."""
    return indicators.per_head(
        InputTables(spark, data_dir).lines(), POPULATION_INDICATOR
    )


def trend_revision_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions to timeline points by age, to help size the lookback window."""
    return trends.summarize_revisions_by_age(
        readings(*InputTables(spark, data_dir).recorded("trends"))
    )


def trend_term_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's weekly share of its keyword set, using restated points."""
    return trends.compute_weekly_term_shares(
        readings(*InputTables(spark, data_dir).recorded("trends"))
    )


def trend_window_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch overlapping timeline windows, each normalized to its own peak, into series on a common scale."""
    return trends.stitch_windows(
        readings(*InputTables(spark, data_dir).recorded("trends"))
    )


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing price change across crawls."""
    return listings.find_price_changes(InputTables(spark, data_dir).payloads())


def listing_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active listings by make and model."""
    return listings.summarize_market(InputTables(spark, data_dir).payloads())


def relisted_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a group of listings for the same vehicle under different ids.

    Primary key deduplication misses these duplicates. Each group is identified by its minimum listing id.
    """
    return listings.group_duplicate_vehicles(InputTables(spark, data_dir).payloads())

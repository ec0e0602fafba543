"""Rejection reasons for issue and trend runs, based on the validation checks their jobs apply at load time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import LOAD_ID, POSITION, RUN_ID
from quayside.operators.keyed import union_all
from quayside.operators.schema import Schema
from quayside.plans import issues as issue_jobs
from quayside.plans import trends as trend_jobs
from quayside.plans.gating import evaluate_schema_drift
from quayside.plans.runner import record_checks, record_faults
from quayside.sources import issues, trends
from quayside.sources.paging import filter_successful


def rejected_issue_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each rejected issue run's ``target``, first ``reason``, first failing ``page`` and ``n_bad`` count."""
    outcomes, records = issues.extract(runs, responses, issue_jobs.JOB_RUN_ID)
    outcomes_with_page = outcomes.withColumn("page", (F.col("n_pages") + 1).cast("int"))
    failed_runs = _classify_failed_runs(
        outcomes_with_page, responses, ["run_id", "page"], F.col("repository").isNull()
    )
    failed_page = F.when(F.col("reason") != "missing_parameter", F.col("page"))
    invalid_runs = record_faults(
        records, record_checks(records, issue_jobs.FROM_PAGES, issues.CURSOR)
    )
    rejected_runs = union_all(
        [invalid_runs, failed_runs.withColumn("page", failed_page)]
    )
    return runs.selectExpr("run_id", "repository AS target").join(
        rejected_runs, "run_id"
    )


def rejected_trend_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return rejected trend runs like ``rejected_issue_runs``, without ``page`` as timelines are not paginated.

    Each data point is validated against the schema contract as a separate load.
    """
    outcomes, records = trends.extract(
        runs, responses, trend_jobs.JOB_RUN_ID
    ).materialized()
    spec = trend_jobs.GUARDED_POINTS
    points = records.withColumn(LOAD_ID, F.concat_ws("/", RUN_ID, POSITION))
    violations = (
        evaluate_schema_drift(points, spec, Schema())
        .filter("forbidden")
        .select(LOAD_ID, "forbidden")
        .distinct()
    )
    checks = {
        **record_checks(records, spec),
        "data_type": F.col("forbidden") | trends.has_nested_measure(),
    }
    invalid_runs = record_faults(points.join(violations, LOAD_ID, "left"), checks).drop(
        "page"
    )
    failed_runs = _classify_failed_runs(
        outcomes,
        responses,
        ["run_id"],
        F.expr("keywords IS NULL OR country_code IS NULL"),
    )
    return runs.selectExpr("run_id", "keywords AS target").join(
        union_all([invalid_runs, failed_runs]), "run_id"
    )


def _classify_failed_runs(
    outcomes: DataFrame,
    responses: DataFrame,
    request_key: list[str],
    is_missing_parameter: Column,
) -> DataFrame:
    """Assign each failed run a reason: a missing parameter, a malformed response or no successful response."""
    successful_requests = (
        filter_successful(responses)
        .select(*request_key, F.lit(True).alias("answered"))
        .distinct()
    )
    reason = (
        F.when(is_missing_parameter, "missing_parameter")
        .when(F.col("answered"), "malformed")
        .otherwise("no_answer")
    )
    failed_runs = outcomes.filter("failure IS NOT NULL").join(
        successful_requests, request_key, "left"
    )
    return failed_runs.select(*request_key, reason.alias("reason"))

"""Audits of the API runs: retries, overlapping pages, truncation and freshness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import day_of
from quayside.operators.keyed import join_lookup, union_all
from quayside.runtime import materialize
from quayside.sources import indicators
from quayside.sources.paging import PaginationResult, filter_successful
from quayside.sources.runs import RUN_ORDER


def summarize_retries(responses_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count first-try, recovered and failed requests per source and day, along with failed attempts by cause."""
    status = F.col("http_status")
    count_conditions = {
        "n_attempts": F.lit(True),
        "n_timeouts": status.isNull(),
        "n_throttled": status.isin(403, 429),
        "n_server_errors": status.between(500, 599),
    }
    requests = (
        union_all(
            df.withColumn("source_name", F.lit(name))
            for name, df in responses_by_source.items()
        )
        .groupBy("source_name", "run_id", "page")
        .agg(
            day_of(F.min("fetched_at")).alias("day"),
            F.max(F.when(status == 200, F.col("attempt") == 1)).alias("at_once"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    succeeded_first_try = F.col("at_once")
    return requests.groupBy("source_name", "day").agg(
        F.count("*").alias("n_requests"),
        F.count_if(succeeded_first_try).alias("n_first_try"),
        F.count_if(~succeeded_first_try).alias("n_recovered"),
        F.count_if(succeeded_first_try.isNull()).alias("n_failed"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )


def find_page_overlaps(page_elements: DataFrame) -> DataFrame:
    """Find issues that appear on multiple pages of one run, a sign that the results shifted during pagination."""
    return (
        page_elements.groupBy("run_id", "id", "repository")
        .agg(
            F.count("id").alias("n_copies"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            F.count_distinct("updated_at").alias("n_versions"),
        )
        .filter("n_copies > 0 AND first_page < last_page")
    )


def check_completeness(pagination: PaginationResult, responses: DataFrame) -> DataFrame:
    """Reconcile each completed XML run's record count with the total reported on its first page."""
    runs = pagination.runs.filter("failure IS NULL").select("run_id", "n_pages")
    key = F.struct(
        *(F.col("fields")[name].alias(name) for name in indicators.KEY_FIELDS)
    )
    read_counts = (
        pagination.complete_pages.withColumn("fields", F.explode_outer("records"))
        .groupBy("run_id")
        .agg(
            F.min_by("announced_records", "page").alias("announced"),
            F.max("n_pages").alias("n_pages"),
            F.count("fields").alias("n_records"),
            F.count_distinct(F.when(F.col("fields").isNotNull(), key)).alias("n_keys"),
        )
    )
    unread_counts = (
        join_lookup(filter_successful(responses), runs, ["run_id"])
        .filter("page > n_pages")
        .groupBy("run_id")
        .agg(F.count_distinct("page").alias("n_unread_pages"))
    )
    diff = F.col("n_records") - F.col("announced")
    verdict = (
        F.when(diff < 0, "short")
        .when(diff == 0, "match")
        .when(diff > 0, "over")
        .otherwise("unknown")
    )
    return (
        read_counts.join(unread_counts, "run_id", "left")
        .fillna(0, "n_unread_pages")
        .withColumn("verdict", verdict)
    )


def compute_freshness(run_results: DataFrame, all_runs: DataFrame) -> DataFrame:
    """Return the last completed run and the failure count since then, per ``source_name``, ``target`` and country.

    ``run_results`` holds runs with their ``failure`` column. Age is measured from the last completed run to the
    latest start date in ``all_runs``.
    """
    group_keys = ["source_name", "target", "country"]
    runs = materialize(
        run_results.select(
            "source_name",
            "target",
            F.col("country_code").alias("country"),
            F.struct(*RUN_ORDER).alias("run"),
            F.col("failure").isNull().alias("complete"),
        ).fillna("", ["target", "country"])
    )
    last_complete = (
        runs.filter("complete").groupBy(*group_keys).agg(F.max("run").alias("last"))
    )
    as_of_date = all_runs.agg(day_of(F.max("started_at"))).scalar()
    return (
        join_lookup(runs, last_complete, group_keys, "left")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if("complete").alias("n_complete"),
            F.max("last.started_at").alias("last_complete_at"),
            F.count_if(F.expr("last IS NULL OR run > last")).alias("failures_since"),
        )
        .withColumn(
            "age_days",
            F.datediff(as_of_date, day_of(F.col("last_complete_at"))).cast("bigint"),
        )
    )

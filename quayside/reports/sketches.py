"""Approximate distinct counts and heavy hitters, computed from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import truncate_to_month
from quayside.operators.keyed import union_all
from quayside.operators.profiling import SKETCH_BITS

# Tracking this many values keeps the error of each count below 0.05% of the total.
MAX_TRACKED_VALUES = 10_000


def load_summaries(issue_records: DataFrame) -> DataFrame:
    """Return the row count and mergeable HLL sketches of ``issues`` and ``authors`` per load and month."""
    return issue_records.groupBy(
        "load_id", truncate_to_month(F.col("fetched_at")).alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("id", SKETCH_BITS).alias("issues"),
        F.hll_sketch_agg("author.id", SKETCH_BITS).alias("authors"),
    )


def compute_monthly_rollup(summaries: DataFrame) -> DataFrame:
    """Estimate monthly distinct issues and authors, and cumulative issues, using only ``load_summaries`` output."""
    monthly_sketches = summaries.groupBy("month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("issues").alias("issues"),
        F.hll_union_agg("authors").alias("authors"),
    )
    # The unpartitioned window is safe because there is only one row per month.
    cumulative_issues = F.hll_union_agg("issues").over(Window.orderBy("month"))
    return monthly_sketches.select(
        "month",
        "n_rows",
        F.hll_sketch_estimate("issues").alias("approx_issues"),
        F.hll_sketch_estimate("authors").alias("approx_authors"),
        F.hll_sketch_estimate(cumulative_issues).alias("approx_issues_to_date"),
    )


def find_heavy_hitters(
    df: DataFrame, fields: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Return each field's string values with an estimated share of at least ``min_share``.

    A field may be an ``explode`` expression.
    """
    values = union_all(
        df.select(F.lit(name).alias("field"), value.alias("value"))
        for name, value in fields.items()
    )
    top_k = int(1 / min_share) + 1
    return (
        values.dropna()
        .groupBy("field")
        .agg(
            F.count("*").alias("n_total"),
            F.expr(f"approx_top_k(value, {top_k}, {MAX_TRACKED_VALUES}) AS top"),
        )
        .selectExpr("field", "n_total", "inline(top) AS (value, approx_count)")
        .filter(F.col("approx_count") >= min_share * F.col("n_total"))
        .select("field", "value", "n_total", "approx_count")
    )

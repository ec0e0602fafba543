"""Reports on delivery lag and the late-arriving data that bookmark-based incremental loads miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    day_of,
    micros_between,
    to_instant,
)
from quayside.operators.incremental import compute_run_watermarks
from quayside.operators.keyed import join_lookup
from quayside.sources import issues
from quayside.sources.issues import CURSOR

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_VERSION_KEY = ("repository", "id", "updated_at")


def _with_previous_high_water_mark(deliveries: DataFrame) -> DataFrame:
    """Return the valid deliveries, each with its repository's maximum cursor value from earlier days."""
    valid_deliveries = issues.filter_valid_deliveries(deliveries).withColumn(
        "day", day_of(F.col("fetched_at"))
    )
    return join_lookup(
        valid_deliveries,
        compute_run_watermarks(valid_deliveries, CURSOR, ["day"]),
        ["repository", "day"],
    )


def find_missed_by_bookmark(deliveries: DataFrame) -> DataFrame:
    """Find the issues that daily incremental loads leave ``missing`` or ``stale``, compared with a full load."""
    is_loaded = F.col("updated_at") >= F.greatest(
        "earlier_mark", to_instant(F.lit(CURSOR.initial))
    )
    return (
        _with_previous_high_water_mark(deliveries)
        .groupBy("id")
        .agg(
            F.max_by("repository", F.struct(*issues.RECENCY_ORDER)).alias("repository"),
            F.when(F.bool_or(is_loaded), "stale").otherwise("missing").alias("problem"),
            F.max("updated_at").alias("full_updated_at"),
            F.max(F.when(is_loaded, F.col("updated_at"))).alias("loaded_updated_at"),
        )
        .filter("loaded_updated_at IS DISTINCT FROM full_updated_at")
    )


def evaluate_lookback_overlaps(
    deliveries: DataFrame, overlap_days: Sequence[int]
) -> DataFrame:
    """Count the late versions captured and the duplicates reread, per repository and candidate lookback window.

    The high-water mark never decreases, so the first delivery of a version has the smallest lag.
    """
    lag = F.zeroifnull(micros_between(F.col("updated_at"), F.col("earlier_mark")))
    lookback_micros = {
        days: days * SECONDS_PER_DAY * MICROS_PER_SECOND for days in overlap_days
    }
    versions = (
        _with_previous_high_water_mark(deliveries)
        .groupBy(*_VERSION_KEY)
        .agg(
            F.min(lag).alias("lag"),
            *(
                F.count_if(lag.between(1, lookback_micros[days])).alias(
                    f"copies_{days}"
                )
                for days in lookback_micros
            ),
        )
    )
    first_lag = F.col("lag")
    lookback_metrics = [
        F.struct(
            F.lit(days).alias("overlap_days"),
            F.count_if(first_lag > 0).alias("n_late"),
            F.count_if(first_lag.between(1, micros)).alias("n_caught"),
            (F.sum(f"copies_{days}") - F.count_if(first_lag.between(1, micros))).alias(
                "n_reread"
            ),
            F.expr(f"max(if(lag > 0, lag, NULL)) div {MICROS_PER_SECOND}").alias(
                "max_lag_seconds"
            ),
        )
        for days, micros in lookback_micros.items()
    ]
    return (
        versions.groupBy("repository")
        .agg(F.array(*lookback_metrics).alias("all"))
        .select("repository", F.inline("all"))
    )


def compute_lag_quantiles(deliveries: DataFrame) -> DataFrame:
    """Compute each repository's maximum and approximate quantiles of update-to-first-delivery lag, in seconds."""
    lag_seconds = (
        F.min(micros_between(F.col("updated_at"), F.col("fetched_at")))
        / MICROS_PER_SECOND
    )
    return (
        issues.filter_valid_deliveries(deliveries)
        .groupBy(*_VERSION_KEY)
        .agg(lag_seconds.alias("lag"))
        .groupBy("repository")
        .agg(
            F.count("*").alias("n_versions"),
            F.max("lag").alias("max_lag"),
            F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
        )
        .selectExpr(
            "repository",
            "n_versions",
            "max_lag",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )

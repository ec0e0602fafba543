"""Compute per-source baselines for load metrics and flag the loads that deviate from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import MICROS_PER_SECOND, micros_between
from quayside.operators.keyed import join_lookup, union_all
from quayside.plans.ledger import COMPLETED
from quayside.runtime import materialize

DEFAULT_THRESHOLD = 3.5

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on the log-scale standard deviation, so that low-variance sources are not flagged for minor changes.
_MIN_SPREAD = 0.1

_NULL_RATE_COLUMNS = ("null_key_rate", "null_cursor_rate")


def compute_load_metrics(
    load_log: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the row count, null rates and duration (seconds from first fetch to completion) per source and load.

    Each source must have ``load_id``, ``fetched_at``, ``key`` and ``cursor``. A logged load with no rows gets a
    row count of 0.
    """
    source_metrics_df = union_all(
        source_df.groupBy("load_id").agg(
            F.lit(name).alias("source_name"),
            F.count("*").alias("n_rows"),
            (1 - F.count("key") / F.count("*")).alias("null_key_rate"),
            (1 - F.count("cursor") / F.count("*")).alias("null_cursor_rate"),
            F.min("fetched_at").alias("started_at"),
        )
        for name, source_df in sources.items()
    )
    logged_loads_df = load_log.groupBy("load_id").agg(
        F.min("schema_name").alias("schema_name"),
        F.min(F.when(F.col("status") == COMPLETED, F.col("inserted_at"))).alias(
            "completed_at"
        ),
    )
    return source_metrics_df.join(logged_loads_df, "load_id", "full").select(
        F.coalesce("source_name", "schema_name", F.lit("unknown")).alias("source_name"),
        "load_id",
        F.zeroifnull("n_rows").alias("n_rows"),
        *_NULL_RATE_COLUMNS,
        (
            micros_between(F.col("started_at"), F.col("completed_at"))
            / MICROS_PER_SECOND
        ).alias("duration_seconds"),
    )


def _excess_rate_z_score(rate: Column, baseline_rate: Column, n_rows: Column) -> Column:
    """Return the z-score of a rate above its baseline, based on the binomial likelihood ratio.

    Unlike the normal approximation, this does not overstate the significance of a single null in a small load.
    """

    def kl_term(observed: Column, expected: Column) -> Column:
        return F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))

    divergence = F.greatest(
        kl_term(rate, baseline_rate) + kl_term(1 - rate, 1 - baseline_rate), F.lit(0.0)
    )
    return F.when(rate > baseline_rate, F.sqrt(2 * n_rows * divergence))


def flag_anomalies(
    metrics_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add each load's highest z-score as ``score`` and list the metrics that exceed ``threshold`` in ``reasons``.

    Volume and duration are compared on a log scale with their source's quartiles, which are robust to outliers.
    """
    metrics_df = materialize(metrics_df)
    log_metrics = {
        "volume": F.log1p("n_rows"),
        "duration": F.log1p(F.abs("duration_seconds")),
    }
    baselines_df = metrics_df.groupBy("source_name").agg(
        *(
            F.percentile_approx(metric, [0.25, 0.5, 0.75]).alias(f"usual_{name}")
            for name, metric in log_metrics.items()
        ),
        *(
            F.try_divide(F.sum(F.col(name) * F.col("n_rows")), F.sum("n_rows")).alias(
                f"usual_{name}"
            )
            for name in _NULL_RATE_COLUMNS
        ),
    )
    scores = {
        name: _excess_rate_z_score(F.col(name), F.col(f"usual_{name}"), F.col("n_rows"))
        for name in _NULL_RATE_COLUMNS
    }
    for name, metric in log_metrics.items():
        q1, median, q3 = (F.col(f"usual_{name}")[index] for index in range(3))
        scores[name] = F.abs(metric - median) / F.greatest(
            (q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
        )
    score = F.greatest(*scores.values())
    reasons = F.concat_ws(
        ",",
        *(F.when(value > threshold, name) for name, value in sorted(scores.items())),
    )
    return join_lookup(metrics_df, baselines_df, ["source_name"]).select(
        *metrics_df.columns,
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
        reasons.alias("reasons"),
    )

"""Reports on trend timeline readings. Overlapping runs return the same readings, each run on its own scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import format_date_range, day_of
from quayside.operators.keyed import join_lookup, latest_by_key
from quayside.operators.ordered import (
    SkewAwareWindow,
    along,
    lead_value,
    lag_value,
    product_before,
    sum_before,
)
from quayside.runtime import materialize
from quayside.sources.runs import RUN_ORDER
from quayside.sources.trends import TIMELINE_KEY

READING_KEY = (*TIMELINE_KEY, "day", "query")


def find_date_gaps(readings: DataFrame) -> DataFrame:
    """Return the date ranges within each timeline that no run covers. Window partitions have one row per day."""
    next_covered_day = F.lead("day").over(
        Window.partitionBy(*TIMELINE_KEY).orderBy("day")
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        readings.select(*TIMELINE_KEY, "day")
        .distinct()
        .select(
            *TIMELINE_KEY,
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub(next_covered_day, 1).alias("gap_end"),
        )
        .filter(start <= end)
        .withColumns(
            {
                "n_days": (F.datediff(end, start) + 1).cast("bigint"),
                "date_range": format_date_range(start, end),
            }
        )
    )


def count_deliveries(readings: DataFrame) -> DataFrame:
    """Return the earliest run's value and the number of runs for each timeline, day and query."""
    first_value = F.min_by("extracted_value", F.struct(*RUN_ORDER))
    return readings.groupBy(*READING_KEY).agg(
        first_value.alias("first_value"), F.count("*").alias("n_runs")
    )


def summarize_revisions_by_age(readings: DataFrame) -> DataFrame:
    """Summarize how often and by how much the next run revises a reading, grouped by its age at extraction."""
    run_date = day_of(F.col("started_at"))
    value = F.col("extracted_value")
    abs_change = F.abs(F.col("next_value") - value)
    return (
        along(readings, READING_KEY, RUN_ORDER, next_value=lead_value(value))
        .filter("next_value IS NOT NULL")
        .groupBy(F.datediff(run_date, "day").cast("bigint").alias("age_days"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(abs_change > 0).alias("n_changed"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )


def compute_weekly_term_shares(readings: DataFrame) -> DataFrame:
    """Compute each term's weekly share and rank within its keyword set, using the latest run for each day.

    Each window partition holds the terms of at most seven responses.
    """
    week_window = Window.partitionBy(*TIMELINE_KEY, "week_start")
    return (
        latest_by_key(readings, [*TIMELINE_KEY, "day"], RUN_ORDER, ties=True)
        .groupBy(*TIMELINE_KEY, F.trunc("day", "week").alias("week_start"), "query")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("extracted_value").alias("mean_value"),
            F.sum("extracted_value").alias("sum"),
        )
        .withColumns(
            {
                "share": F.try_divide("sum", F.sum("sum").over(week_window)),
                "term_rank": F.rank()
                .over(week_window.orderBy(F.desc("sum")))
                .cast("bigint"),
            }
        )
        .drop("sum")
    )


def compute_scale_factors(readings: DataFrame) -> DataFrame:
    """Compute the ``factor`` that rescales each run to match the first run of its ``segment``.

    Each run is compared with the previous run on their overlapping readings, excluding the previous run's partial
    last day. A new segment starts when there is no overlap or either run's sum over it is not positive.
    """
    runs = readings.groupBy(*TIMELINE_KEY, *RUN_ORDER).agg(
        F.max("day").alias("last_day")
    )
    timeline_window = SkewAwareWindow(runs, TIMELINE_KEY, RUN_ORDER)
    runs_with_previous = timeline_window.along(
        timeline_window.rows, before=lag_value(F.struct("run_id", "last_day"))
    )
    previous_readings = (
        join_lookup(
            readings,
            runs_with_previous.selectExpr("before.*", "run_id AS next_run_id").dropna(),
            ["run_id"],
        )
        .filter("day < last_day")
        .selectExpr(
            "next_run_id AS run_id", "day", "query", "extracted_value AS earlier_value"
        )
    )
    previous_sum = F.sum("earlier_value")
    current_sum = F.sum("extracted_value")
    ratios = (
        readings.join(previous_readings, ["run_id", "day", "query"])
        .groupBy("run_id")
        .agg(
            F.when(
                (previous_sum > 0) & (current_sum > 0), previous_sum / current_sum
            ).alias("ratio")
        )
    )
    segment_start_flag = F.col("ratio").isNull().cast("bigint")
    ratio = F.coalesce("ratio", F.lit(1.0))
    with_segment_counts = timeline_window.along(
        runs_with_previous.join(ratios, "run_id", "left"),
        n_before=sum_before(segment_start_flag),
    )
    with_segments = with_segment_counts.withColumn(
        "segment", F.zeroifnull("n_before") + segment_start_flag
    )
    with_cumulative_ratio = timeline_window.along(
        with_segments, within=["segment"], so_far=product_before(ratio)
    )
    return with_cumulative_ratio.select(
        "run_id", "segment", (F.coalesce("so_far", F.lit(1.0)) * ratio).alias("factor")
    )


def stitch_windows(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each timeline, day and query, rescaled to match its segment."""
    readings = materialize(readings)
    return join_lookup(
        latest_by_key(readings, READING_KEY, RUN_ORDER),
        compute_scale_factors(readings),
        ["run_id"],
    ).selectExpr(
        *READING_KEY,
        "run_id",
        "segment",
        "factor",
        "extracted_value * factor AS stitched_value",
    )

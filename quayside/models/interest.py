"""Forecast search interest per term as a recent level times weekday seasonality. All terms are fitted together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.keyed import latest_by_key
from quayside.sources.runs import RUN_ORDER
from quayside.sources.trends import TIMELINE_KEY

HORIZON_DAYS = 7
MIN_HISTORY = 21

# Half-life of the exponentially decaying weights used to estimate the level.
LEVEL_HALF_LIFE_DAYS = 4


def backtest(readings_df: DataFrame) -> DataFrame:
    """Forecast the last complete week of each timeline's latest run from the preceding days, alongside ``actual``.

    The run's last day is incomplete and is ignored. Every window partition is bounded by a single API response.
    """
    run_window = Window.partitionBy(*TIMELINE_KEY)
    term_window = Window.partitionBy(*TIMELINE_KEY, "query")
    weekday_window = Window.partitionBy(*TIMELINE_KEY, "query", F.dayofweek("day"))
    age = F.col("age")
    history = F.col("history")
    seasonality = F.col("pattern")
    min_history_age = F.min(F.when(history.isNotNull(), age)).over(term_window)
    level = F.try_divide(
        F.sum(F.col("weight") * history).over(term_window),
        F.sum(F.col("weight") * seasonality).over(term_window),
    )
    return (
        latest_by_key(readings_df, TIMELINE_KEY, RUN_ORDER, ties=True)
        .withColumn("age", F.datediff(F.max("day").over(run_window), "day"))
        .withColumn("history", F.when(age > HORIZON_DAYS, F.col("extracted_value")))
        .withColumns(
            {
                "n_history": F.count(history).over(term_window),
                "pattern": F.coalesce(
                    F.try_divide(
                        F.avg(history).over(weekday_window),
                        F.avg(history).over(term_window),
                    ),
                    F.lit(1.0),
                ),
                "weight": F.when(
                    history.isNotNull(),
                    F.pow(0.5, (age - min_history_age) / LEVEL_HALF_LIFE_DAYS),
                ),
            }
        )
        .withColumn(
            "forecast",
            F.least(F.greatest(level * seasonality, F.lit(0.0)), F.lit(100.0)),
        )
        .filter(age.between(1, HORIZON_DAYS) & (F.col("n_history") >= MIN_HISTORY))
        .select(
            *TIMELINE_KEY,
            "query",
            "day",
            F.col("extracted_value").alias("actual"),
            "forecast",
        )
    )

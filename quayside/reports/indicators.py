"""Typed time series reports built from the string values in landed indicator lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import numeric_value
from quayside.operators.keyed import join_lookup, latest_by_key
from quayside.operators.ordered import SkewAwareWindow, lag_value, with_rank
from quayside.runtime import materialize
from quayside.sources import landed
from quayside.sources.indicators import KEY_COLUMN


def find_revisions(lines: DataFrame) -> DataFrame:
    """Find observations whose value differs from the previous delivery for the same folder and key."""
    observations = landed.observations(lines, "value").select(
        "line_id", "folder", KEY_COLUMN, "written_at", "value"
    )
    window = SkewAwareWindow(observations, ["folder", KEY_COLUMN], ["line_id"])
    revisions = window.along(window.rows, before=lag_value(F.struct("value"))).filter(
        "before IS NOT NULL AND before.value IS DISTINCT FROM value"
    )
    old, new = F.col("before.value"), F.col("value")
    return window.numbered(revisions, "revision_no").select(
        "line_id",
        "folder",
        KEY_COLUMN,
        "written_at",
        old.alias("old_value"),
        new.alias("new_value"),
        F.when(old.isNull(), "filled")
        .when(new.isNull(), "withdrawn")
        .otherwise("revised")
        .alias("kind"),
        "revision_no",
        (numeric_value(new) - numeric_value(old)).alias("delta"),
    )


def compute_yoy_growth(lines: DataFrame) -> DataFrame:
    """Compute the year-over-year growth factor of each folder's latest value per year, quarter or month."""
    latest = latest_by_key(
        landed.observations(lines, "date", "value"), ["folder", KEY_COLUMN], ["line_id"]
    )
    valid_periods = latest.filter(
        F.col("date").rlike(r"\A(19|2\d)\d\d(Q[1-4]|M0[1-9]|M1[0-2])?\z")
    )
    year = F.substring("date", 1, 4).cast("int")
    unit = F.substring("date", 5, 1)
    number = F.substring("date", 6, 2)
    next_year = F.concat((year + 1).cast("string"), unit, number)
    first_month = (
        F.when(unit == "Q", number.cast("int") * 3 - 2)
        .when(unit == "M", number.cast("int"))
        .otherwise(1)
    )
    value = numeric_value(F.col("value"))
    # Explode each value into its own period and the same period a year later to avoid a self-join.
    return (
        valid_periods.select(
            "folder",
            "line_id",
            value.alias("value"),
            F.posexplode(F.array("date", next_year)).alias("later", "date"),
        )
        .groupBy("folder", "date")
        .agg(
            F.max_by("value", F.when(F.col("later") == 0, F.col("line_id"))).alias(
                "value"
            ),
            F.max_by("value", F.when(F.col("later") == 1, F.col("line_id"))).alias(
                "prior_value"
            ),
            F.min("later").alias("absent"),
        )
        .filter("absent = 0")
        .select(
            "folder",
            "date",
            F.when(unit == "Q", "quarter")
            .when(unit == "M", "month")
            .otherwise("year")
            .alias("frequency"),
            F.make_date(year, first_month, F.lit(1)).alias("period_start"),
            "value",
            "prior_value",
            F.try_divide("value", "prior_value").alias("growth_factor"),
        )
    )


def per_head(lines: DataFrame, headcount_indicator: str) -> DataFrame:
    """Compute yearly per-capita values using each country's latest headcount as of that year, and rank the countries.

    Years have four digits, so a country's headcounts fit in one small array, which avoids a range join.
    """
    keys = ["indicator_id", "country_id", "date"]
    yearly = (
        landed.observations(lines, *keys, "value")
        .dropna(subset=keys)
        .filter(F.col("date").rlike(r"\A\d{4}\z"))
    )
    values = materialize(
        latest_by_key(yearly, keys, ["line_id"])
        .select(
            *keys[:2],
            F.col("date").cast("int").alias("year"),
            numeric_value(F.col("value")).alias("value"),
        )
        .filter("value IS NOT NULL")
    )
    is_headcount = F.col("indicator_id") == headcount_indicator
    headcount_entry = F.struct(
        F.col("year").alias("headcount_year"), F.col("value").alias("headcount")
    )
    headcounts = (
        values.filter(is_headcount & (F.col("value") > 0))
        .groupBy("country_id")
        .agg(F.collect_list(headcount_entry).alias("all"))
    )
    per_capita = (
        join_lookup(values.filter(~is_headcount), headcounts, ["country_id"], "left")
        .withColumn(
            "census",
            F.array_max(
                F.filter("all", lambda entry: entry["headcount_year"] <= F.col("year"))
            ),
        )
        .selectExpr(*values.columns, "census.*", "value / census.headcount AS per_head")
    )
    return with_rank(per_capita, ["indicator_id", "year"], "per_head", "country_rank")

"""Extract search-interest timelines from an unpaginated JSON API.

A run has ``keywords`` (comma-separated terms), a ``country_code`` and the string options ``days_overlap`` and
``tz_offset``. Its response is a list of data points, each with one value per term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import DOCUMENT, POSITION, RUN_ID
from quayside.functions.json_values import (
    with_pushdown_barrier,
    is_object,
    get_json_field,
    json_integer,
    json_list,
    json_string,
    parse_json,
)
from quayside.functions.text import UNLIMITED_JSON_OPTIONS, numeric_option
from quayside.functions.times import (
    format_date_range,
    day_of,
    epoch_seconds_to_date,
    lookback_start,
)
from quayside.operators.nested import with_constant_columns
from quayside.runtime import materialize, repartition_by_input_size
from quayside.sources.paging import get_first_successful_responses
from quayside.sources.runs import (
    ExtractResult,
    MaterializedExtractResult,
    arrival_columns,
)

DEFAULT_DAYS_OVERLAP = 180
TIMELINE_KEY = ("keywords", "country_code")

_POINTS_PATH = "$.interest_over_time.timeline_data"
_RAW_POINTS_SCHEMA = "interest_over_time struct<timeline_data: array<string>>"


def with_lookback_window(runs: DataFrame) -> DataFrame:
    """Add each run's lookback window as ``range_start``, ``range_end`` and the formatted ``date_range``."""
    end = day_of(F.col("started_at"))
    start = lookback_start(
        end,
        F.coalesce(numeric_option(F.col("days_overlap")), F.lit(DEFAULT_DAYS_OVERLAP)),
    )
    return runs.withColumns(
        {
            "range_start": start,
            "range_end": end,
            "date_range": format_date_range(start, end),
        }
    )


def is_in_lookback_window() -> Column:
    """Check whether a reading's ``day`` falls within its run's lookback window."""
    age_days = F.datediff(day_of(F.col("started_at")), "day")
    return age_days.between(
        0,
        F.coalesce(numeric_option(F.col("days_overlap")), F.lit(DEFAULT_DAYS_OVERLAP)),
    )


def filter_requestable_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose timeline key columns are all non-null."""
    return runs.dropna(subset=list(TIMELINE_KEY))


def answered(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join requestable runs to the ``attempt`` and ``body`` of their first successful response.

    The result is split by run into partitions of bounded size, so grouping a run's points needs no further shuffle.
    """
    bodies = get_first_successful_responses(
        repartition_by_input_size(responses, "run_id"), ["run_id"]
    ).select("run_id", "attempt", "body")
    return bodies.join(filter_requestable_runs(runs), "run_id")


def get_run_outcomes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every run with its ``failure``, which is null if it has a timeline key and a JSON object response."""
    return _with_failure_reason(runs, _parse_valid_bodies(answered(runs, responses)))


def points(bodies: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per point, with its ``position`` and the variant column ``point``."""
    point_array = json_list(parse_json(F.col("body")), _POINTS_PATH)
    return bodies.select(
        "*", F.posexplode(point_array).alias("position", "point")
    ).drop("body")


def parse_point_records(bodies: DataFrame) -> DataFrame:
    """Return one load-ready record per point, with ``date``, ``timestamp`` and a JSON document of its values."""
    return _explode_points(bodies).filter("position IS NOT NULL")


def has_nested_measure() -> Column:
    """Check whether a point record has an object or array in ``extracted_value``, where a number is expected."""
    values = json_list(parse_json(F.col(DOCUMENT)), "$.values")
    is_nested = F.exists(
        values,
        lambda value: F.schema_of_variant(
            get_json_field(value, "$.extracted_value")
        ).contains("<"),
    )
    return F.col(DOCUMENT).rlike(r'"extracted_value":[\[{]') & is_nested


def readings(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the integer ``extracted_value`` per run, ``day`` and ``query``, keeping the last of any duplicates."""
    epoch_seconds = F.nullif(
        F.regexp_extract("timestamp", r"\A\d{1,10}\z", 0), F.lit("")
    ).cast("bigint")
    point, value = F.col("point"), F.col("value")
    run_columns = ["run_id", *TIMELINE_KEY, "started_at", "days_overlap"]
    values_df = (
        with_pushdown_barrier(
            points(answered(runs.select(*run_columns), responses)),
            timestamp=json_string(point, "$.timestamp"),
        )
        .withColumn("day", epoch_seconds_to_date(epoch_seconds))
        .select("*", F.posexplode(json_list(point, "$.values")).alias("index", "value"))
    )
    return (
        with_pushdown_barrier(
            values_df,
            query=json_string(value, "$.query"),
            n=json_integer(value, "$.extracted_value"),
        )
        .dropna(subset=["day", "query", "n"])
        .groupBy(*run_columns, "day", "query")
        .agg(
            F.max_by(
                "n", F.shiftleft(F.col("position").cast("bigint"), 32) + F.col("index")
            ).alias("extracted_value")
        )
    )


def extract(runs: DataFrame, responses: DataFrame, job_run_id: int) -> ExtractResult:
    """Extract the points of successful runs, each with the run's full ``keyword`` set, country and ``job_run_id``.

    The responses are scanned only once. Both the points and the run outcomes are derived from the materialized rows.
    """
    runs = runs.withColumn("keyword", F.col("keywords"))
    points_df = _explode_points(answered(runs, responses))
    materialized_df = materialize(
        points_df.select(
            "keyword", "country_code", "date", "timestamp", *arrival_columns(), DOCUMENT
        )
    )
    successful_runs = materialized_df.filter(
        f"coalesce({POSITION}, 0) = 0"
    ).withColumnRenamed(RUN_ID, "run_id")
    records = with_constant_columns(
        materialized_df.filter(F.col(POSITION).isNotNull()), job_run_id=job_run_id
    )
    return MaterializedExtractResult(
        _with_failure_reason(runs, successful_runs), records
    )


def _parse_valid_bodies(bodies: DataFrame) -> DataFrame:
    """Parse ``body`` into the variant column ``answer`` and keep the rows where it is a JSON object."""
    return with_pushdown_barrier(bodies, answer=parse_json(F.col("body"))).filter(
        is_object(F.col("answer"))
    )


def _with_failure_reason(runs: DataFrame, successful_runs: DataFrame) -> DataFrame:
    success_flags = successful_runs.selectExpr("run_id", "true AS _complete")
    failure = F.when(
        F.col("keywords").isNull() | F.col("country_code").isNull(),
        "no keywords or country",
    ).when(F.col("_complete").isNull(), "the answer is missing or unreadable")
    return runs.join(success_flags, "run_id", "left").select(
        *runs.columns, failure.alias("failure")
    )


def _explode_points(bodies: DataFrame) -> DataFrame:
    """Explode bodies into point records. A valid body with no points yields one row with a null ``position``."""
    body = F.col("body").cast("string")
    point = F.col("element.point")
    # A variant does not preserve whether a number was written as 4 or 4.0, so take the values from the raw JSON.
    parsed_and_raw_points = F.arrays_zip(
        json_list(F.col("answer"), _POINTS_PATH).alias("point"),
        F.from_json(body, _RAW_POINTS_SCHEMA, UNLIMITED_JSON_OPTIONS)[
            "interest_over_time"
        ]["timeline_data"].alias("text"),
    )
    raw_values = F.from_json("element.text", "values string", UNLIMITED_JSON_OPTIONS)[
        "values"
    ]
    values = F.when(json_list(point, "$.values").isNotNull(), raw_values)
    exploded_df = _parse_valid_bodies(bodies).select(
        "*", F.posexplode_outer(parsed_and_raw_points).alias("position", "element")
    )
    return (
        with_pushdown_barrier(
            exploded_df,
            date=json_string(point, "$.date"),
            timestamp=json_string(point, "$.timestamp"),
        )
        .withColumn(DOCUMENT, F.concat(F.lit('{"values":'), values, F.lit("}")))
        .drop("body", "answer", "element")
    )

"""Extract country indicators from a paginated XML API. Each run has a ``country_code`` and an ``indicator_code``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import DOCUMENT, SYSTEM_PREFIX
from quayside.functions.arrow_batches import limit_arrow_batch_size
from quayside.functions.names import normal_name, normal_name_of
from quayside.functions.text import composite_key
from quayside.functions.xml_pages import xml_page
from quayside.operators.nested import with_constant_columns
from quayside.runtime import materialize, repartition_small_input
from quayside.sources.paging import PaginationResult, paginate_runs, filter_successful
from quayside.sources.runs import ExtractResult, arrival_columns

# The API uses the ``wb:data`` tag for both the root element and its records. Every field has the same namespace prefix.
XML_PREFIX = "wb:"
XML_TAG = "wb:data"

# The composite key of an observation and the fields it is built from.
KEY_COLUMN = "indicator_country_date"
KEY_FIELDS = ("indicator_id", "country_id", "date")

_RESERVED_COLUMNS = ("table_name", KEY_COLUMN, "job_id")
_MAX_PLAIN_FIELDS = 200


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each successful response into ``records``, ``n_records`` (null if malformed) and the totals it reports."""
    parsed_df = limit_arrow_batch_size(
        repartition_small_input(filter_successful(responses))
    ).select(
        "response_id",
        "run_id",
        "page",
        xml_page(F.col("body"), XML_TAG, XML_TAG, XML_PREFIX).alias("xml"),
    )
    total_pages, total_records = (
        F.col("xml.attributes")[name] for name in ("pages", "total")
    )
    return parsed_df.select(
        "response_id",
        "run_id",
        "page",
        F.array_size("xml.records").alias("n_records"),
        F.coalesce(total_pages.try_cast("bigint"), F.lit(1)).alias("announced_pages"),
        F.when(total_records.rlike(r"\A\d{1,9}\z"), total_records)
        .cast("bigint")
        .alias("announced_records"),
        "xml.records",
    )


def is_last_page() -> Column:
    """Return whether a parsed page is the last in its run, because it is empty or reaches the reported page count."""
    return (F.col("n_records") == 0) | (F.col("page") >= F.col("announced_pages"))


def read_pages(runs: DataFrame, responses: DataFrame) -> PaginationResult:
    """Paginate each run, parsing every page only once. The returned pages include their ``records``."""
    parsed_df = materialize(
        parse_pages(responses.join(runs.select("run_id"), "run_id", "left_semi"))
    )
    run_error = F.when(
        F.col("country_code").isNull() | F.col("indicator_code").isNull(),
        "no country or indicator",
    )
    pagination = paginate_runs(
        runs, parsed_df.drop("records"), is_last_page(), run_error
    )
    return PaginationResult(
        pagination.runs,
        parsed_df.select("response_id", "records").join(
            pagination.pages, "response_id"
        ),
    )


def records(pages: DataFrame) -> DataFrame:
    """Explode ``pages`` into one row per record, with its ``position`` and its ``fields`` as a map of strings."""
    return pages.select("*", F.posexplode("records").alias("position", "fields")).drop(
        "records"
    )


def table_name() -> Column:
    """Return the target table name for a run's records, e.g. ``xa_ec_out_cd`` for ``XA`` and ``EC.OUT.CD``."""
    return normal_name_of(F.concat("country_code", F.lit("_"), "indicator_code"))


def extract(runs: DataFrame, responses: DataFrame, job_id: int) -> ExtractResult:
    """Extract the records of successful runs, adding ``table_name``, the composite key and ``job_id``."""
    pagination = read_pages(runs.withColumn("table_name", table_name()), responses)
    records_df = records(pagination.complete_pages)
    keyed_df = records_df.select(
        "table_name",
        composite_key(*(F.col("fields")[name] for name in KEY_FIELDS)).alias(
            KEY_COLUMN
        ),
        *arrival_columns(F.col("page")),
        *_build_field_columns(records_df),
    )
    return ExtractResult(
        pagination.runs, with_constant_columns(keyed_df, job_id=job_id)
    )


def _build_field_columns(df: DataFrame) -> list[Column]:
    """Return one string column per field, or a JSON document for the load step if fields are too many or names collide."""
    keys = sorted(
        key
        for (key,) in df.select(F.explode(F.map_keys("fields")))
        .distinct()
        .take(_MAX_PLAIN_FIELDS)
    )
    names = {
        name
        for name in map(normal_name, keys)
        if name not in _RESERVED_COLUMNS and not name.startswith(SYSTEM_PREFIX)
    }
    if len(names) == len(keys) < _MAX_PLAIN_FIELDS:
        return [F.col("fields")[key].alias(normal_name(key)) for key in keys]
    return [F.to_json("fields").alias(DOCUMENT)]

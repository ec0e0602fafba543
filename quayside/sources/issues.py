"""Extract issues from a paginated JSON API, and validate and deduplicate already-typed issue deliveries.

Each run has a ``repository`` and the string options ``issue_state``, ``per_page`` and ``max_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import DOCUMENT
from quayside.functions.json_values import (
    with_pushdown_barrier,
    is_object,
    json_integer,
    json_list,
    json_string,
    parse_json,
    set_json_field,
)
from quayside.functions.text import (
    LOSSLESS_JSON_OPTIONS,
    UNLIMITED_JSON_OPTIONS,
    numeric_option,
)
from quayside.functions.times import to_instant
from quayside.operators.incremental import Cursor
from quayside.operators.keyed import join_lookup, latest_by_key
from quayside.operators.ordered import along, sum_before
from quayside.runtime import materialize, repartition_small_input
from quayside.sources.paging import PaginationResult, paginate_runs, filter_successful
from quayside.sources.runs import ExtractResult, arrival_columns

CURSOR = Cursor(column="updated_at", scope="repository", initial="2026-01-01T00:00:00Z")
DEFAULT_PAGE_SIZE = 100

# Ordering columns for deduplication: the delivery with the highest values is the latest for its issue.
RECENCY_ORDER = ("updated_at", "arrival_id")


def page_size() -> Column:
    """Return a run's ``per_page``, or the default if it is unset or less than 1."""
    per_page = numeric_option(F.col("per_page"))
    return F.when(per_page >= 1, per_page).otherwise(DEFAULT_PAGE_SIZE)


def record_cap() -> Column:
    """Return a run's ``max_records``, or null if it is unset."""
    return numeric_option(F.col("max_records"))


def parse_pages(responses: DataFrame) -> DataFrame:
    """Add ``n_records``, the number of elements in ``body``, or null if the body is not a JSON array."""
    return with_pushdown_barrier(
        repartition_small_input(responses),
        n_records=F.array_size(json_list(parse_json(F.col("body")))),
    )


def read_pages(runs: DataFrame, responses: DataFrame) -> PaginationResult:
    """Paginate each run through its first partial page. A page that is not a JSON array fails the run."""
    summaries = parse_pages(filter_successful(responses)).select(
        "response_id", "run_id", "page", "n_records"
    )
    run_error = F.when(F.col("repository").isNull(), "no repository")
    return paginate_runs(runs, summaries, F.col("n_records") < page_size(), run_error)


def cap_pages(pagination: PaginationResult) -> PaginationResult:
    """Stop each run once it has read at least ``max_records`` records. Pages are never truncated.

    Adds ``n_records``, ``stop_reason`` (``end``, ``failed`` or ``cap``) and ``cut_short`` (true for ``cap``) to
    the runs. Pages beyond the limit are never requested, so they cannot fail the run.
    """
    max_records = record_cap()
    pages_with_offset = along(
        pagination.pages, ["run_id"], ["page"], n_before=sum_before(F.col("n_records"))
    )
    within_limit = pages_with_offset.filter(
        max_records.isNull() | (F.coalesce("n_before", F.lit(0)) < max_records)
    )
    pages = materialize(within_limit.drop("n_before", "n_pages", "failure"))
    totals = pages.groupBy("run_id").agg(
        F.count("*").alias("n_pages"),
        F.sum("n_records").alias("n_records"),
        F.max("is_last").alias("ended"),
    )
    stop_reason = (
        F.when(F.col("ended"), "end")
        .when(F.col("n_records") >= max_records, "cap")
        .otherwise("failed")
    )
    failure = F.when(
        (stop_reason == "failed") | F.col("repository").isNull(), F.col("failure")
    )
    runs = (
        pagination.runs.drop("n_pages")
        .join(totals, "run_id", "left")
        .fillna(0, ["n_pages", "n_records"])
        .withColumns(
            {
                "stop_reason": stop_reason,
                "cut_short": stop_reason == "cap",
                "failure": failure,
            }
        )
        .drop("ended")
    )
    return PaginationResult(
        runs,
        join_lookup(pages, runs.select("run_id", "n_pages", "failure"), ["run_id"]),
    )


def explode_pages(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Explode ``pages`` into one row per JSON array element.

    Adds ``position``, the element as a variant (``issue``) and as a JSON string (``document``, null unless it is an
    object), and its ``id`` and ``updated_at``.
    """
    body = F.col("body").cast("string")
    issue = F.col("issue")
    elements = F.arrays_zip(
        json_list(parse_json(body)).alias("issue"),
        F.from_json(body, "array<string>", UNLIMITED_JSON_OPTIONS).alias("text"),
    )
    return (
        repartition_small_input(responses.select("response_id", "body"))
        .join(pages, "response_id")
        .select(*pages.columns, F.posexplode(elements).alias("position", "element"))
        .withColumn("issue", F.col("element.issue"))
        .withColumns(
            {
                "document": F.when(is_object(issue), F.col("element.text")),
                "id": json_integer(issue, "$.id"),
                "updated_at": to_instant(json_string(issue, "$.updated_at")),
            }
        )
        .drop("element")
    )


def extract(
    runs: DataFrame, responses: DataFrame, job_run_id: int, apply_cap: bool = False
) -> ExtractResult:
    """Extract the issues of successful runs, tagging each document with ``job_run_id``."""
    pagination = read_pages(runs, responses)
    pagination = cap_pages(pagination) if apply_cap else pagination
    document = F.col("document")
    tagged_document = F.when(
        document.isNotNull(),
        set_json_field(document, F.col("issue"), "job_run_id", F.lit(job_run_id)),
    )
    records = explode_pages(pagination.complete_pages, responses).select(
        "id",
        "updated_at",
        "repository",
        *arrival_columns(F.col("page")),
        tagged_document.alias(DOCUMENT),
    )
    return ExtractResult(pagination.runs, records)


def with_cursor(deliveries: DataFrame) -> DataFrame:
    """Parse the ``updated_at`` string as a timestamp. Invalid values become null."""
    return deliveries.withColumn("updated_at", to_instant(F.col("updated_at")))


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse ``updated_at`` and keep the deliveries that have both it and an ``id``, as required for merging."""
    return with_cursor(deliveries).filter("id IS NOT NULL AND updated_at IS NOT NULL")


def build_quarantine_rows(deliveries: DataFrame) -> DataFrame:
    """Return invalid deliveries as quarantine rows, with a ``reason`` and the full delivery as a JSON ``payload``."""
    reason = F.when(F.col("id").isNull(), "no_key").when(
        to_instant(F.col("updated_at")).isNull(), "bad_cursor"
    )
    payload = F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS)
    return deliveries.filter(reason.isNotNull()).select(
        "arrival_id",
        "repository",
        "fetched_at",
        reason.alias("reason"),
        payload.alias("payload"),
    )


def latest(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each issue."""
    return latest_by_key(filter_valid_deliveries(deliveries), ["id"], RECENCY_ORDER)


def deduplicate_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate valid deliveries by ``id`` and ``updated_at``, keeping the last to arrive."""
    return latest_by_key(
        filter_valid_deliveries(deliveries), ["id", "updated_at"], ["arrival_id"]
    )

"""Queries that read the raw sources and archive their responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.columns import DOCUMENT
from quayside.functions.json_values import (
    with_pushdown_barrier,
    json_integer,
    json_length,
    json_list,
    json_object_to_map,
    json_string,
    array_size_or_zero,
    parse_json,
)
from quayside.functions.text import unescape_path
from quayside.operators.keyed import latest_by_key
from quayside.plans.indicators import restore_files, validate_landed_files
from quayside.plans.issues import JOB_RUN_ID
from quayside.queries.workspace import InputTables, create_file_dataset
from quayside.runtime import new_scratch_path
from quayside.sinks import archive
from quayside.sources import indicators, issues, landed, trends


def paged_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per element of the pages that each issues run reads before it completes or fails.

    Elements are not filtered or deduplicated. Only failed attempts and pages past the end of the run are excluded.
    """
    runs, responses = InputTables(spark, data_dir).recorded("issues")
    issue = F.col("issue")
    return issues.explode_pages(
        issues.read_pages(runs, responses).pages, responses
    ).select(
        "run_id",
        "page",
        "position",
        "repository",
        "id",
        json_integer(issue, "$.number").alias("number"),
        json_string(issue, "$.title").alias("title"),
        json_string(issue, "$.state").alias("state"),
        "updated_at",
    )


def record_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, record count and stop reason of each issues run under its ``max_records`` limit.

    Limits are meant for trial and budgeted runs. Pages are read in full, so a run may exceed its limit by part of a
    page.
    """
    runs, responses = InputTables(spark, data_dir).recorded("issues")
    capped = issues.cap_pages(issues.read_pages(runs, responses))
    last_pages = latest_by_key(
        capped.pages.filter("n_records > 0"), ["run_id"], ["page"]
    )
    last_ids = (
        issues.explode_pages(last_pages, responses)
        .filter("position = n_records - 1")
        .select("run_id", "id")
    )
    return capped.runs.join(last_ids, "run_id", "left").select(
        "run_id",
        issues.record_cap().alias("max_records"),
        "n_pages",
        "n_records",
        F.col("id").alias("last_id"),
        "stop_reason",
    )


def paged_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of every record that each indicators run reads before it completes or fails.

    The result has one row per field, so new XML elements and attributes require no code change.
    """
    pages = indicators.read_pages(
        *InputTables(spark, data_dir).recorded("indicators")
    ).pages
    return indicators.records(pages).select(
        "run_id", "page", "position", F.explode("fields").alias("field", "value")
    )


def timeline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per point of each successful timeline response, with the search terms it has values for."""
    point = F.col("point")
    values = json_list(F.col("point"), "$.values")
    queries = F.transform(values, lambda value: json_string(value, "$.query"))
    return trends.points(
        trends.answered(*InputTables(spark, data_dir).recorded("trends"))
    ).select(
        "run_id",
        "position",
        "attempt",
        F.col("keywords").alias("keyword"),
        "country_code",
        json_string(point, "$.date").alias("date"),
        json_string(point, "$.timestamp").alias("timestamp"),
        array_size_or_zero(values).alias("n_values"),
        F.concat_ws("|", queries).alias("queries"),
    )


def jsonl_gz_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively read landed gzipped JSON Lines files and return each line's location and key or validation error."""
    root = new_scratch_path(spark, "landed")
    restore_files(InputTables(spark, data_dir).table("landed_lines"), root)
    file_path = unescape_path(F.col("file_path")).alias("file_path")
    lines = landed.locate_lines(
        landed.check_lines(landed.scan_files(spark, root)), root
    )
    return lines.select(
        "folder", file_path, "line_no", indicators.KEY_COLUMN, "problem"
    )


def landed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each landed gzipped JSON Lines file: invalid lines, keys and the first line that would fail a load."""
    root = new_scratch_path(spark, "landed")
    restore_files(InputTables(spark, data_dir).table("landed_lines"), root)
    files = validate_landed_files(root, create_file_dataset(spark, "validation"))
    return files.withColumn("file_path", unescape_path(F.col("file_path")))


def raw_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the issues of completed runs as tagged, nested JSON Lines and read back one row per line.

    Normalization is lossy (it changes the spelling of keys, for example), so reloads start from the archive.
    """
    root = new_scratch_path(spark, "archive")
    records = issues.extract(
        *InputTables(spark, data_dir).recorded("issues"), JOB_RUN_ID
    ).records
    archive.archive_records(records.filter(F.col(DOCUMENT).isNotNull()), root, "issues")
    issue = F.col("issue")
    return with_pushdown_barrier(
        archive.read_record_archive(spark, root), issue=parse_json(F.col("line_text"))
    ).select(
        "run_id",
        "line_no",
        "stamp",
        json_integer(issue, "$.id").alias("id"),
        json_string(issue, "$.title").alias("title"),
        json_integer(issue, "$.job_run_id").alias("job_run_id"),
        F.size(json_object_to_map(issue)).cast("bigint").alias("n_fields"),
        json_length(issue, "$.labels").alias("n_labels"),
    )


def raw_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each successfully fetched XML page byte for byte and return its stored size and SHA-256 digest."""
    dataset = create_file_dataset(spark, "archive")
    archive.archive_pages(*InputTables(spark, data_dir).recorded("indicators"), dataset)
    return dataset.scan(archive.PAGE_ARCHIVE).selectExpr(
        "run_id",
        "page",
        "archive_name",
        "bigint(length(body)) AS n_bytes",
        "sha2(body, 256) AS sha256",
    )

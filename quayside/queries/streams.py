"""Queries that replay the recorded inputs through the streaming jobs in batches, restarting between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.columns import LIST_IDX, PARENT_ID, ROW_ID
from quayside.operators.keyed import union_all
from quayside.operators.nested import (
    count_children,
    collect_ordered_list,
    aggregate_children,
)
from quayside.plans import indicators, ledger, trends
from quayside.queries.workspace import RESPONSE_TABLES, InputTables, create_file_dataset
from quayside.runtime import new_scratch_path
from quayside.session import listing_in_bulk
from quayside.sources import landed, listings
from quayside.sources.indicators import KEY_COLUMN
from quayside.streaming import loads, monitors, publishing
from quayside.streaming.replay import replay

NUM_FILE_BATCHES = 2


def stream_issue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of deliveries into the issues table and its child tables. Return one row per stored issue.

    Only a newer version replaces a stored one, so batch order and restarts do not affect the result.
    """
    dataset = create_file_dataset(spark, "issues")
    replay(
        [InputTables(spark, data_dir).deliveries()],
        partial(loads.merge_issue_stream, dataset=dataset),
    )
    issues_with_labels = aggregate_children(
        dataset.read(
            "issues",
            f"{ROW_ID} string, id bigint, arrival_id bigint, repository string, state string, updated_at timestamp",
        ),
        dataset.read(
            "issues__labels", f"{PARENT_ID} string, {LIST_IDX} bigint, name string"
        ),
        label_names=F.array_join(collect_ordered_list(F.col("name")), "|"),
    )
    assignees = dataset.read("issues__assignees", f"{PARENT_ID} string")
    return count_children(
        issues_with_labels.fillna("", "label_names"), n_assignees=assignees
    ).drop(ROW_ID)


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gzipped JSON Lines files as they land, appending each line exactly once. Return one row per folder."""
    lines = InputTables(spark, data_dir).table("landed_lines")
    dataset = create_file_dataset(spark, "indicators")
    root = new_scratch_path(spark, "landed")
    checkpoint = new_scratch_path(spark, "checkpoint")
    for batch in range(NUM_FILE_BATCHES):
        indicators.restore_files(
            lines.filter(
                F.pmod(F.xxhash64(*landed.FILE), F.lit(NUM_FILE_BATCHES)) == batch
            ),
            root,
        )
        with listing_in_bulk(spark):
            loads.append_landed_stream(root, dataset, checkpoint).awaitTermination()
    file_ddl = "folder string, file_path string"
    appended = dataset.read(
        indicators.TABLE, f"{file_ddl}, {KEY_COLUMN} string, value string"
    )
    quarantined = dataset.read(
        ledger.quarantine_table_name(indicators.TABLE), f"{file_ddl}, problem string"
    )
    return (
        union_all([appended, quarantined])
        .groupBy("folder")
        .agg(
            F.count_distinct("file_path").alias("n_files"),
            F.count(KEY_COLUMN).alias("n_rows"),
            F.count_distinct(KEY_COLUMN).alias("n_keys"),
            F.count("value").alias("n_values"),
            F.count("problem").alias("n_quarantined"),
        )
    )


def stream_trend_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate timeline points as responses arrive. Return one row per timeline and date."""
    runs, responses = InputTables(spark, data_dir).recorded("trends")
    dataset = create_file_dataset(spark, "trends")
    replay(
        [responses], partial(loads.restate_timeline_stream, runs=runs, dataset=dataset)
    )
    point_totals = aggregate_children(
        dataset.read(
            trends.TABLE,
            f"{ROW_ID} string, keywords string, country_code string, date string, response_id bigint",
        ),
        dataset.read(
            trends.VALUES_TABLE, f"{PARENT_ID} string, extracted_value bigint"
        ),
        n_values=F.count("*"),
        value_sum=F.sum("extracted_value"),
    )
    return point_totals.drop(ROW_ID).fillna(0)


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a stream of listing JSON for drift from the stored schema. Return one row per table, column and type."""
    inputs = InputTables(spark, data_dir)
    dataset = create_file_dataset(spark, "monitors")
    start_monitor = partial(
        monitors.watch_schema_drift,
        table=listings.TABLE,
        schema=inputs.stored_schema(),
        dataset=dataset,
    )
    replay([inputs.table("listing_records")], start_monitor)
    return dataset.read(
        monitors.DRIFT_SPEC.name,
        """table_name string, column_name string, value_type string, drift string,
           first_seen_at timestamp, last_seen_at timestamp, n_cells bigint""",
    )


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream of deliveries into a log that contains each issue version exactly once."""
    log_path = new_scratch_path(spark, "version-log")
    replay(
        [InputTables(spark, data_dir).deliveries()],
        partial(loads.log_issue_versions, path=log_path),
    )
    return spark.read.schema(
        "id bigint, updated_at timestamp, arrival_id bigint"
    ).parquet(log_path)


def stream_completed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish streamed deliveries once the ledger stream marks their load complete, and return the published rows.

    Readers never see a partial load, regardless of which stream is ahead or by how much.
    """
    inputs = InputTables(spark, data_dir)
    dataset = create_file_dataset(spark, "publishing")
    replay(
        [inputs.deliveries(), inputs.table("load_log")],
        partial(publishing.publish_completed_loads, dataset=dataset),
    )
    return dataset.read(
        publishing.PUBLISHED,
        "arrival_id bigint, load_id bigint, repository string, id bigint",
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each API's response failure rate over one-week sliding windows. Return one row per source and window."""
    inputs = InputTables(spark, data_dir)
    dataset = create_file_dataset(spark, "monitors")

    def start_monitor(*streams: DataFrame, checkpoint: str) -> StreamingQuery:
        return monitors.monitor_fetch_health(
            dict(zip(RESPONSE_TABLES, streams, strict=True)), dataset, checkpoint
        )

    replay([inputs.responses(source) for source in RESPONSE_TABLES], start_monitor)
    return dataset.read(
        monitors.FETCH_HEALTH_SPEC.name,
        """source_name string, window_start timestamp, n_responses bigint, n_failed bigint,
           failure_rate double, n_bytes bigint""",
    )

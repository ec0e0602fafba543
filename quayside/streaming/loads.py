"""Streaming loads for the data tables. None uses a watermark: late rows are corrections and must not be dropped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.columns import DOCUMENT
from quayside.operators.keyed import join_lookup
from quayside.operators.nested import with_constant_columns
from quayside.plans import indicators as indicator_jobs
from quayside.plans import issues as issue_jobs
from quayside.plans import trends as trend_jobs
from quayside.plans.loading import load
from quayside.plans.spec import TableSpec
from quayside.session import session_settings
from quayside.sinks.dataset import Dataset
from quayside.sources import issues, landed, trends
from quayside.sources.paging import filter_successful
from quayside.streaming.batches import load_batches, create_checkpointed_writer

LANDED_LINES_SPEC = TableSpec(
    indicator_jobs.TABLE,
    order_by=(*landed.FILE, "line_no"),
    detect_timestamps=False,
    coerce_to_text=False,
)
RESTATED_POINTS_SPEC = replace(
    trend_jobs.POINTS,
    primary_key=(*trends.TIMELINE_KEY, "date"),
    order_by=("response_id", "position"),
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def merge_issue_stream(
    deliveries: DataFrame, dataset: Dataset, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert deliveries into the issue tables. Only newer versions replace stored ones, so order does not matter."""

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        issue_jobs.merge_deliveries(batch_df, dataset, load_id, keep_newer=True)

    return load_batches(deliveries, merge_batch, checkpoint, every)


def log_issue_versions(
    deliveries: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each issue version to a Parquet log exactly once, even with duplicate or late deliveries.

    The deduplication state holds one key per version and never expires, so it is kept in RocksDB, off the heap.
    """
    deduplicated_df = issues.filter_valid_deliveries(deliveries).dropDuplicates(
        ["id", "updated_at"]
    )
    with session_settings(deliveries.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return (
            create_checkpointed_writer(deduplicated_df, checkpoint, every)
            .format("parquet")
            .start(path)
        )


def append_landed_stream(
    root: str, dataset: Dataset, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the lines of each file that lands under ``root``, with the file name. Invalid lines are quarantined."""

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        checked_df = landed.locate_lines(landed.check_lines(batch_df), root)
        valid_df = (
            checked_df.filter("problem IS NULL")
            .drop("problem")
            .withColumnRenamed("line_text", DOCUMENT)
        )
        records = with_constant_columns(valid_df, job_id=indicator_jobs.FILE_JOB_ID)
        load(
            records,
            LANDED_LINES_SPEC,
            dataset,
            load_id,
            quarantine=indicator_jobs.bad_lines(checked_df),
        )

    return load_batches(
        landed.stream_files(dataset.spark, root), append_batch, checkpoint, every
    )


def restate_timeline_stream(
    responses: DataFrame,
    runs: DataFrame,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the points of incoming responses by timeline and date. The highest ``response_id`` takes precedence."""
    run_params = trends.filter_requestable_runs(runs).select(
        "run_id", *trends.TIMELINE_KEY
    )

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        points_df = trends.parse_point_records(
            join_lookup(batch_df, run_params, ["run_id"])
        )
        load(
            points_df.filter("date IS NOT NULL"), RESTATED_POINTS_SPEC, dataset, load_id
        )

    return load_batches(
        filter_successful(responses).select("response_id", "run_id", "body"),
        merge_batch,
        checkpoint,
        every,
    )

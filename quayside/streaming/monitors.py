"""Streaming input monitors. Spark maintains running aggregates, and each micro-batch upserts the changed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.contracts import find_schema_drift
from quayside.operators.documents import explode_documents, explode_labels, parse_labels
from quayside.operators.keyed import union_all
from quayside.operators.schema import Schema
from quayside.plans.loading import load
from quayside.plans.spec import TableSpec
from quayside.sinks.dataset import Dataset
from quayside.streaming.batches import load_batches

DRIFT_SPEC = TableSpec(
    "schema_drift",
    "merge",
    ("table_name", "column_name", "value_type"),
    order_by=("n_cells",),
)
FETCH_HEALTH_SPEC = TableSpec(
    "fetch_health", "merge", ("source_name", "window_start"), order_by=("n_responses",)
)

_DRIFT_BY_RULE = {
    "tables": "new_table",
    "columns": "new_column",
    "data_type": "new_type",
}


def watch_schema_drift(
    payloads: DataFrame,
    table: str,
    schema: Schema,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``schema_drift``: the tables, columns and types in the JSON ``payload`` that are not in ``schema``.

    Payloads are streamed as text and their structure is treated as data, so schema changes never require a restart.
    """
    exploded_df = explode_documents(
        payloads.select("fetched_at", "payload"), "payload", table, values=False
    )
    totals_df = (
        parse_labels(explode_labels(exploded_df))
        .groupBy(*DRIFT_SPEC.primary_key)
        .agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.count("*").alias("n_cells"),
        )
    )

    def merge_drift(batch_df: DataFrame, load_id: str) -> None:
        drift_df = (
            find_schema_drift(batch_df, schema)
            .replace(_DRIFT_BY_RULE, subset="rule")
            .withColumnRenamed("rule", "drift")
        )
        load(drift_df, DRIFT_SPEC, dataset, load_id)

    return load_batches(totals_df, merge_drift, checkpoint, every, "update")


def monitor_fetch_health(
    responses_by_source: Mapping[str, DataFrame],
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
    window_duration: str = "7 days",
    slide_duration: str = "1 day",
) -> StreamingQuery:
    """Maintain ``fetch_health``: response, failure and byte counts per source over sliding windows."""
    attempts_df = union_all(
        stream.select(
            F.lit(source_name).alias("source_name"),
            "fetched_at",
            F.expr("http_status IS DISTINCT FROM 200").alias("failed"),
            F.coalesce(F.octet_length("body"), F.lit(0)).alias("size"),
        )
        for source_name, stream in responses_by_source.items()
    )
    totals_df = (
        attempts_df.groupBy(
            "source_name",
            F.window("fetched_at", window_duration, slide_duration)["start"].alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if("failed").alias("n_failed"),
            F.sum("size").alias("n_bytes"),
        )
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_responses"))
    )
    return load_batches(
        totals_df,
        lambda batch_df, load_id: load(batch_df, FETCH_HEALTH_SPEC, dataset, load_id),
        checkpoint,
        every,
        "update",
    )

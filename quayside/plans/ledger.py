"""Metadata tables that track a dataset's history: loads, schema versions, schema drift and bookmarks.

They are written last in the same commit as the data, so they never refer to data that has not been stored.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import LOAD_ID
from quayside.functions.times import format_iso_timestamp
from quayside.operators.incremental import Cursor, get_current_bookmarks
from quayside.operators.keyed import latest_by_key
from quayside.operators.schema import Schema
from quayside.runtime import materialize
from quayside.sinks.dataset import Change, Dataset

LOADS_TABLE = "ing_loads"
SCHEMA_VERSIONS_TABLE = "ing_schema_versions"
BOOKMARKS_TABLE = "ing_bookmarks"
DRIFT_TABLE = "ing_drift"

# Values of the ``status`` column in the loads table.
COMPLETED, FAILED = 0, 1

_LOADS_SCHEMA = """load_id string, schema_name string, status bigint, inserted_at timestamp,
                   schema_version_hash string, n_rows bigint, failure string"""


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the table that stores records rejected from ``table_name``."""
    return f"{table_name}_quarantine"


def _now() -> Column:
    return F.lit(datetime.now(UTC))


def read_load_attempts(dataset: Dataset, table_name: str) -> DataFrame:
    """Return all logged load attempts for ``table_name``."""
    return dataset.read(LOADS_TABLE, _LOADS_SCHEMA).filter(
        F.col("schema_name") == table_name
    )


def read_latest_attempts(dataset: Dataset, table_name: str) -> DataFrame:
    """Return the latest attempt for each load, since a failed load may have been retried."""
    return latest_by_key(
        read_load_attempts(dataset, table_name), ["load_id"], ["inserted_at"]
    )


def completed_loads(dataset: Dataset, table_name: str) -> DataFrame:
    """Recover any interrupted commit, then return the IDs of the completed loads."""
    dataset.recover()
    return (
        read_load_attempts(dataset, table_name)
        .filter(F.col("status") == COMPLETED)
        .select(F.col("load_id").alias(LOAD_ID))
    )


def record_loads(
    table_name: str, schema: Schema, attempts: DataFrame, written_df: DataFrame
) -> Change:
    """Build a change that logs each attempted load with its ``failure`` and its root row count in ``written_df``."""
    outcomes_df = (
        attempts.selectExpr(LOAD_ID, "failure", "0 AS n")
        .union(written_df.groupBy(LOAD_ID).count().selectExpr(LOAD_ID, "NULL", "count"))
        .groupBy(LOAD_ID)
        .agg(F.min("failure").alias("failure"), F.sum("n").alias("n_rows"))
    )
    log_df = outcomes_df.select(
        F.col(LOAD_ID).alias("load_id"),
        F.lit(table_name).alias("schema_name"),
        F.when(F.col("failure").isNull(), COMPLETED)
        .otherwise(FAILED)
        .cast("bigint")
        .alias("status"),
        _now().alias("inserted_at"),
        F.lit(schema.version_hash).alias("schema_version_hash"),
        "n_rows",
        "failure",
    )
    return Change(LOADS_TABLE, log_df)


def record_drift(table_name: str, drift_df: DataFrame) -> Change:
    """Build a change that logs drift evaluated against a contract. ``forbidden`` rows explain why a load failed."""
    drift_columns = [
        "rule",
        "forbidden",
        "table_name",
        "column_name",
        "value_type",
        "n_cells",
    ]
    log_df = drift_df.select(
        F.col(LOAD_ID).alias("load_id"),
        F.lit(table_name).alias("schema_name"),
        *drift_columns,
    )
    return Change(DRIFT_TABLE, log_df.withColumn("inserted_at", _now()))


def stored_schema(dataset: Dataset, table_name: str) -> Schema:
    """Return the latest schema of ``table_name`` and its child tables (empty, version 0, before the first load)."""
    if not dataset.has_table(SCHEMA_VERSIONS_TABLE):
        return Schema()
    latest_row = (
        dataset.scan(SCHEMA_VERSIONS_TABLE)
        .filter(F.col("schema_name") == table_name)
        .orderBy(F.desc("version"))
        .first()
    )
    return Schema.from_json(latest_row.schema) if latest_row else Schema()


def record_schema(dataset: Dataset, table_name: str, schema: Schema) -> Change:
    """Build a change that appends ``schema`` to the version history of ``table_name`` and its child tables."""
    version_df = dataset.spark.range(1, numPartitions=1).select(
        F.lit(table_name).alias("schema_name"),
        F.lit(schema.version).cast("bigint").alias("version"),
        F.lit(schema.version_hash).alias("version_hash"),
        _now().alias("inserted_at"),
        F.lit(schema.to_json()).alias("schema"),
    )
    return Change(SCHEMA_VERSIONS_TABLE, version_df)


def saved_bookmarks(dataset: Dataset, table_name: str, cursor: Cursor) -> DataFrame:
    """Recover any interrupted commit, then return the current ``bookmark`` for each scope of ``table_name``."""
    dataset.recover()
    states_df = dataset.read(
        BOOKMARKS_TABLE,
        "state_id bigint, schema_name string, scope string, cursor_value string",
    )
    return get_current_bookmarks(
        states_df.filter(F.col("schema_name") == table_name).withColumnRenamed(
            "scope", cursor.scope
        ),
        cursor,
    )


def record_bookmarks(
    dataset: Dataset, table_name: str, cursor: Cursor, bookmarks_df: DataFrame
) -> Change:
    """Build a change that appends a new state for each scope in ``bookmarks_df``. Earlier states are retained."""
    last_state_id = (
        dataset.scan(BOOKMARKS_TABLE).agg(F.max("state_id")).first()[0]
        if dataset.has_table(BOOKMARKS_TABLE)
        else None
    )
    states_df = bookmarks_df.select(
        F.lit((last_state_id or 0) + 1).cast("bigint").alias("state_id"),
        F.lit(table_name).alias("schema_name"),
        F.col(cursor.scope).cast("string").alias("scope"),
        _now().alias("saved_at"),
        format_iso_timestamp(F.col("bookmark")).alias("cursor_value"),
    )
    return Change(BOOKMARKS_TABLE, states_df)


def import_bookmarks(
    dataset: Dataset, table_name: str, cursor: Cursor, states_df: DataFrame
) -> None:
    """Import an external bookmark history with ``state_id``, scope, ``saved_at`` and ``cursor_value`` columns."""
    imported_df = states_df.select(
        "state_id",
        F.lit(table_name).alias("schema_name"),
        F.col(cursor.scope).alias("scope"),
        "saved_at",
        "cursor_value",
    )
    dataset.commit([Change(BOOKMARKS_TABLE, imported_df)])


def reset_bookmarks(dataset: Dataset, table_name: str, cursor: Cursor) -> None:
    """Reset every scope to the cursor's initial value. Data tables are not modified."""
    cleared_df = saved_bookmarks(dataset, table_name, cursor).withColumn(
        "bookmark", F.lit(None).cast("timestamp")
    )
    dataset.commit(
        [record_bookmarks(dataset, table_name, cursor, materialize(cleared_df))]
    )

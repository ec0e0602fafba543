"""Roll back incomplete loads from a table that was appended to without an atomic commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup
from quayside.plans.ledger import COMPLETED
from quayside.sinks.dataset import Change, Dataset


def rollback_table_name(table: str) -> str:
    """Return the name of the table that stores rows rolled back from ``table``."""
    return f"{table}_removed"


def roll_back_incomplete_loads(
    df: DataFrame, load_log_df: DataFrame, dataset: Dataset, table: str
) -> None:
    """Overwrite ``table`` with the rows of ``df`` from completed loads and archive the rest, partitioned by load ID."""
    completed_ids_df = load_log_df.filter(F.col("status") == COMPLETED).select(
        "load_id"
    )
    retained_df = join_lookup(df, completed_ids_df, ["load_id"], "left_semi")
    removed_df = join_lookup(df, completed_ids_df, ["load_id"], "left_anti")
    archive_change = Change(
        rollback_table_name(table), removed_df, partition_by=("load_id",)
    )
    dataset.commit([Change(table, retained_df, truncate=True), archive_change])

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.runtime import materialize
from quayside.session import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a 16-byte row key hashed from ``doc_id`` and the text, since ids may be null or duplicated."""
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty()))))


def wrap_input_columns(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and pack all input columns into a ``row`` struct to avoid name collisions."""
    return documents.select(
        F.struct("*").alias("row"), "doc_id", text_or_empty().alias("text")
    )


def restore_input_columns(
    wrapped_df: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Unpack the columns packed by ``wrap_input_columns``, then append ``new_columns`` or replace them by name."""
    df = wrapped_df.select(
        "row", *(column.alias(f"added_{name}") for name, column in new_columns.items())
    )
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: F.col(f"added_{name}").alias(name) for name in new_columns}
        ).values()
    )


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage. Recovery starts from there, so Spark can clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def compute_num_groups(df: DataFrame, total_size: int | None, group_size: int) -> int:
    """Return how many groups of ``group_size`` are needed for ``total_size``, at least one per shuffle partition."""
    return max(get_shuffle_partitions(df), -(-(total_size or 0) // group_size))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

"""Load a stream's micro-batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.runtime import materialize, temporary_steps


def create_checkpointed_writer(
    stream: DataFrame, checkpoint: str, every: str | None = None
) -> DataStreamWriter:
    """Create a writer with the trigger interval ``every``. If unset, it processes the available data and stops."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def load_batches(
    stream: DataFrame,
    load_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``load_batch`` with each micro-batch and a load id.

    The load id combines the query id and the batch id. Both are stable across restarts, so a batch that Spark
    replays has the id of a completed load and is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_steps(spark):
            # Spark commits aggregation state only if the whole batch is computed, even on a replay.
            load_batch(
                batch_df if output_mode == "append" else materialize(batch_df),
                f"{query_id}/{batch_id}",
            )

    return (
        create_checkpointed_writer(stream, checkpoint, every)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )

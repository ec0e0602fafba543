"""Buffer streamed rows until a second stream, the load ledger, marks their load as completed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.keyed import join_lookup, union_all
from quayside.plans.ledger import COMPLETED
from quayside.runtime import materialize, create_small_df
from quayside.sinks.dataset import Change
from quayside.sinks.files import FileDataset
from quayside.streaming.batches import load_batches

PUBLISHED, HELD = "published", "held"
_COMPLETED_LOADS = "completed_loads"
_APPLIED_BATCHES = "applied_batches"


def publish_completed_loads(
    rows: DataFrame,
    load_log: DataFrame,
    dataset: FileDataset,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each row to ``published`` exactly once, as soon as both it and its load's completion event have arrived.

    Pending rows are buffered in the ``held`` table. Because the wait is unbounded, a stream-stream join would keep
    every row in state forever, with all rows of a load under a single ``load_id`` key.
    """

    def read_or_empty(table: str, template_df: DataFrame) -> DataFrame:
        return dataset.scan(table) if dataset.has_table(table) else template_df.limit(0)

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        dataset.recover()
        batch_marker = create_small_df(dataset.spark, [(batch_id,)], "batch_id string")
        if (
            not read_or_empty(_APPLIED_BATCHES, batch_marker)
            .filter(F.col("batch_id") == batch_id)
            .isEmpty()
        ):
            return
        batch_df = materialize(batch_df)
        incoming_df = batch_df.filter("completed_id IS NULL").select("row.*")
        new_completed_ids = (
            batch_df.selectExpr("completed_id AS load_id").dropna().distinct()
        )
        all_completed_ids = read_or_empty(_COMPLETED_LOADS, new_completed_ids).union(
            new_completed_ids
        )
        released_df = join_lookup(
            read_or_empty(HELD, incoming_df),
            new_completed_ids,
            ["load_id"],
            "left_semi",
        )
        dataset.commit(
            [
                Change(
                    PUBLISHED,
                    join_lookup(
                        incoming_df, all_completed_ids, ["load_id"], "left_semi"
                    ).unionByName(released_df),
                ),
                Change(
                    HELD,
                    join_lookup(
                        incoming_df, all_completed_ids, ["load_id"], "left_anti"
                    ),
                    evict=new_completed_ids,
                ),
                Change(_COMPLETED_LOADS, new_completed_ids),
                Change(_APPLIED_BATCHES, batch_marker),
            ]
        )

    completions = load_log.filter(F.col("status") == COMPLETED).selectExpr(
        "load_id AS completed_id"
    )
    return load_batches(
        union_all([rows.selectExpr("struct(*) AS row"), completions]),
        publish_batch,
        checkpoint,
        every,
    )

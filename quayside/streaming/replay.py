"""Backfill a streaming job by replaying stored tables through it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.runtime import (
    run_concurrently,
    new_scratch_path,
    repartition_small_input,
    get_small_input_task_count,
)
from quayside.session import session_settings
from quayside.storage import Storage

_BYTES_PER_STATE_PARTITION = 1024**2


def replay(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay all rows of ``tables`` through a streaming query in ``num_chunks`` chunks to bound the batch size.

    ``start_query`` takes one stream per table and the keyword argument ``checkpoint``. It is called once per chunk,
    and the query must stop after processing the available data. Rows are assigned to chunks by a hash of their
    first column, so they arrive out of order.
    """
    spark = tables[0].sparkSession
    storage = Storage(spark)
    scratch_dir = new_scratch_path(spark, "replay")

    def stage_table(index: int, table: DataFrame) -> None:
        chunk = F.pmod(F.xxhash64(table.columns[0], F.lit(index)), F.lit(num_chunks))
        repartition_small_input(table).withColumn("_wave", chunk).write.partitionBy(
            "_wave"
        ).parquet(f"{scratch_dir}/waiting/{index}")
        storage.make_folder(f"{scratch_dir}/inbox/{index}")

    run_concurrently(
        spark,
        [partial(stage_table, index, table) for index, table in enumerate(tables)],
    )
    streams = [
        spark.readStream.schema(table.schema).parquet(
            f"{scratch_dir}/inbox/{index}", recursiveFileLookup=True
        )
        for index, table in enumerate(tables)
    ]
    # Spark never coalesces state store partitions, so use a low partition count for small tables from the start.
    task_counts = [
        get_small_input_task_count(table, _BYTES_PER_STATE_PARTITION)
        for table in tables
    ]
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": max(task_counts)} if all(task_counts) else {}
    )
    for chunk in range(num_chunks):
        for index in range(len(tables)):
            if storage.exists(
                staged_path := f"{scratch_dir}/waiting/{index}/_wave={chunk}"
            ):
                storage.rename(staged_path, f"{scratch_dir}/inbox/{index}/{chunk}")
        with session_settings(spark, shuffle_settings):
            query = start_query(*streams, checkpoint=f"{scratch_dir}/checkpoint")
        query.awaitTermination()

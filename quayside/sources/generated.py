"""Extract records from user-defined Python generators and iterables."""

from __future__ import annotations

import asyncio
import inspect
import json
from collections.abc import AsyncIterable, Callable, Iterable, Iterator, Mapping
from datetime import date, time
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.columns import DOCUMENT
from quayside.operators.keyed import join_lookup
from quayside.runtime import materialize, new_intermediate_path
from quayside.sources.runs import ExtractResult, arrival_columns

Records = Iterable[Mapping] | AsyncIterable[Mapping]

# Records are batched into chunks, each flushed once it reaches this many characters of JSON.
CHUNK_CHARACTERS = 8 * 1024**2
_CHARACTERS_PER_ROW = 200

_OUTPUT_SCHEMA = "run_id bigint, position bigint, document string, failure string"
_ARROW_OUTPUT_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("position", pa.int64()),
        ("document", pa.string()),
        ("failure", pa.string()),
    ]
)


def _json_default(value: object) -> str:
    if isinstance(value, (date, time)):
        return value.isoformat()
    if isinstance(value, Decimal):
        return str(value)
    raise TypeError(f"a {type(value).__name__} cannot be written as JSON")


def _iterate_records(records: Records) -> Iterator[Mapping]:
    if not isinstance(records, AsyncIterable):
        yield from records
        return
    iterator, sentinel = aiter(records), object()

    async def get_next_record() -> object:
        return await anext(iterator, sentinel)

    with asyncio.Runner() as runner:
        while (record := runner.run(get_next_record())) is not sentinel:
            yield record


def _execute_run(
    generator_fn: Callable[..., Records], run_id: int, kwargs: Mapping
) -> Iterator[dict]:
    """Yield the output rows of one run. An exception in user code fails only that run."""
    encode = json.JSONEncoder(allow_nan=False, default=_json_default).encode
    try:
        for position, record in enumerate(_iterate_records(generator_fn(**kwargs))):
            yield {
                "run_id": run_id,
                "position": position,
                "document": encode(dict(record)),
            }
    except Exception as error:
        yield {"run_id": run_id, "failure": f"{type(error).__name__}: {error}"}


def _chunks(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row.get("document", "")) + _CHARACTERS_PER_ROW
        if size >= CHUNK_CHARACTERS:
            yield pa.RecordBatch.from_pylist(chunk, _ARROW_OUTPUT_SCHEMA)
            chunk, size = [], 0
    yield pa.RecordBatch.from_pylist(chunk, _ARROW_OUTPUT_SCHEMA)


def extract(runs: DataFrame, source: Callable[..., Records] | Records) -> ExtractResult:
    """Call ``source`` once per run on the executors, passing the run's non-null columns that match its parameters.

    ``source`` can be a sync or async generator function, or any function that returns an iterable of dicts. Its output
    is materialized once, so it need not be deterministic. It can also be an iterable, which is consumed on the driver
    and staged to shared storage in chunks. In that case, every run receives all of its records.
    """
    output_df = (
        _run_generator_on_executors(runs, source)
        if callable(source)
        else _stage_records_in_chunks(runs, source)
    )
    run_results = runs.join(
        output_df.filter("failure IS NOT NULL").select("run_id", "failure"),
        "run_id",
        "left",
    )
    successful_runs = run_results.filter("failure IS NULL").select(
        "run_id", "started_at"
    )
    records = join_lookup(output_df, successful_runs, ["run_id"]).select(
        *arrival_columns(), F.col("document").alias(DOCUMENT)
    )
    return ExtractResult(run_results, records)


def _stage_records_in_chunks(runs: DataFrame, records: Records) -> DataFrame:
    spark = runs.sparkSession
    staging_dir = new_intermediate_path(runs.sparkSession)
    for chunk_index, chunk in enumerate(_chunks(_execute_run(lambda: records, 0, {}))):
        chunk_df = spark.createDataFrame(
            pa.Table.from_batches([chunk]), _OUTPUT_SCHEMA
        ).drop("run_id")
        chunk_df.coalesce(1).write.parquet(f"{staging_dir}/chunk={chunk_index}")
    run_chunks = runs.select(
        "run_id", F.explode(F.sequence(F.lit(0), F.lit(chunk_index))).alias("chunk")
    )
    return spark.read.parquet(staging_dir).join(run_chunks, "chunk")


def _run_generator_on_executors(
    runs: DataFrame, generator_fn: Callable[..., Records]
) -> DataFrame:
    params = [
        name
        for name in inspect.signature(generator_fn).parameters
        if name in runs.columns
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _chunks(
            row
            for batch in batches
            for run in batch.to_pylist()
            for row in _execute_run(
                generator_fn,
                run["run_id"],
                {name: run[name] for name in params if run[name] is not None},
            )
        )

    # Each run is a small row that is expensive to process, so distribute runs by row count rather than data size.
    repartitioned = runs.select(*sorted({"run_id", *params})).repartition(
        runs.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(repartitioned.mapInArrow(process_partition, _OUTPUT_SCHEMA))

"""Helpers for running multi-step jobs: shared scratch space, materialization and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.storage import WorkFolder

Result = TypeVar("Result")

# Target compressed input bytes per task for parsing and for writing, and the per-core threshold for a small input.
_PARSED_BYTES_PER_TASK = 64 * 1024
_WRITTEN_BYTES_PER_TASK = 2 * 1024**2
_SMALL_BYTES_PER_CORE = 16 * 1024**2

# Target compressed input bytes per task that sorts or groups all its parsed data, and the cap on shuffle partitions.
_IN_MEMORY_BYTES_PER_TASK = 2 * 1024**2
_MAX_TASKS = 50_000

_intermediate_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return spark_context.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/quayside-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path under the shared folder."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a new path for an intermediate table. Inside ``temporary_steps``, the path is deleted on exit."""
    folder = _intermediate_folder.get()
    return f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "step")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and return a DataFrame that reads it back.

    The result survives executor loss, supports column pruning, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_intermediate_path(spark)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized inside the block in a dedicated temporary folder, and delete it on exit."""
    folder = WorkFolder(spark, _get_application_folder(spark), "steps")
    token = _intermediate_folder.set(folder.path)
    try:
        yield
    finally:
        _intermediate_folder.reset(token)
        folder.remove()


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the inputs to ``rows``. Spark reports unknown sizes as ``Long.MaxValue``."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))


def get_small_input_task_count(
    rows: DataFrame, bytes_per_task: int = _PARSED_BYTES_PER_TASK
) -> int | None:
    """Return a task count for ``rows`` if the input is too small to use every core, otherwise None."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = _estimate_input_bytes(rows)
    return (
        min(num_cores, 1 + input_bytes // bytes_per_task)
        if input_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else None
    )


def repartition_small_input(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across cores before parsing. Large inputs are returned without a shuffle.

    Spark sizes tasks by compressed bytes, so it would otherwise assign many megabytes of repetitive JSON to one task.
    """
    num_tasks = get_small_input_task_count(rows)
    return rows.repartition(num_tasks, *key) if num_tasks and num_tasks > 1 else rows


def repartition_by_input_size(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` with a fixed input size per task, so the partition count scales with the input.

    Spark would otherwise coalesce partitions by compressed size, a poor estimate of the memory parsed text needs.
    """
    input_bytes = _estimate_input_bytes(rows)
    if input_bytes >= 2**63 - 1:
        return rows.repartition(*key)
    num_tasks = max(
        get_small_input_task_count(rows) or 1,
        min(1 + input_bytes // _IN_MEMORY_BYTES_PER_TASK, _MAX_TASKS),
    )
    return rows.repartition(num_tasks, *key)


def compact_small_input(rows: DataFrame) -> DataFrame:
    """Coalesce a small input to avoid writing many small files, if AQE partition coalescing is enabled."""
    coalesce_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
        == "true"
    )
    num_tasks = coalesce_enabled and get_small_input_task_count(
        rows, _WRITTEN_BYTES_PER_TASK
    )
    return rows.coalesce(num_tasks) if num_tasks else rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 16
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all of them to finish before raising the first error."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few rows of settings or metadata. ``columns`` is a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

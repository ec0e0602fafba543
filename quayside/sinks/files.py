"""Datasets stored as Parquet or gzipped JSON Lines files. Each table is a plain directory containing only current rows.

A commit first writes all of its tables to a staging directory, while the existing data stays readable. It then moves
the new files into place and swaps the rewritten partitions, one table at a time. If this step is interrupted, the next
writer completes it from the staging directory. Superseded files are archived alongside the tables and never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.columns import KEY_RANGE, ROUTE_GROUP, ROUTE_ID
from quayside.functions.names import quoted, short_name
from quayside.functions.text import LOSSLESS_JSON_OPTIONS, FAILFAST_JSON_OPTIONS
from quayside.operators.keyed import union_all
from quayside.runtime import (
    run_concurrently,
    compact_small_input,
    get_small_input_task_count,
)
from quayside.session import listing_in_bulk
from quayside.sinks.dataset import Change, Dataset
from quayside.storage import Storage, WorkFolder

# System directories alongside the tables, for table schemas, in-progress commits and superseded files.
SCHEMAS = "_ing_schemas"
STAGING = "_ing_staging"
SUPERSEDED = "_ing_superseded"

# For merges that touch at most this many key ranges, each task writes one file per range to avoid an extra shuffle.
_SMALL_RANGE_COUNT = 32

_READY = "_READY"
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_WRITE_OPTIONS = {
    "parquet": _NO_SUCCESS_FILE,
    "json": {"compression": "gzip", **LOSSLESS_JSON_OPTIONS, **_NO_SUCCESS_FILE},
}
_READ_OPTIONS = {"parquet": {}, "json": FAILFAST_JSON_OPTIONS}


@dataclass(frozen=True)
class FileStore:
    """A root directory with one subdirectory per dataset, stored as ``parquet`` or gzipped ``json`` lines."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def dataset(self, name: str) -> FileDataset:
        """Return the dataset in the subdirectory ``name``."""
        return FileDataset(self.spark, f"{self.root}/{name}", self.file_format)


class _TableMetadata(NamedTuple):
    """Table metadata, persisted so that readers can skip schema inference. Partitioning is fixed at table creation."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...]


class FileDataset(Dataset):
    """A dataset whose tables are stored under one root directory."""

    has_partitions = True

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in _WRITE_OPTIONS:
            raise ValueError(
                f"file_format must be one of {sorted(_WRITE_OPTIONS)}, not {file_format!r}"
            )
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self._storage = Storage(spark)

    def folder(self, table: str) -> str:
        """Return the path of the table's data directory."""
        return f"{self.root}/{short_name(table)}"

    def tables(self) -> list[str]:
        schema_files = (
            name
            for name in self._storage.children(f"{self.root}/{SCHEMAS}")
            if name.endswith(".json")
        )
        return sorted(
            self._table(name.removesuffix(".json")).name for name in schema_files
        )

    def has_table(self, table: str) -> bool:
        return self._storage.is_present(f"{self.root}/{_schema_file_path(table)}")

    def columns(self, table: str) -> list[str]:
        return self._table(table).schema.names

    def scan(self, table: str, within: DataFrame | None = None) -> DataFrame:
        metadata = self._table(table)
        return self._scan(
            metadata,
            (
                self._partitions(metadata, within)
                if _has_partition_columns(within, metadata)
                else [""]
            ),
        )

    def commit(self, changes: Sequence[Change]) -> None:
        self.recover()
        staging = WorkFolder(
            self.spark, f"{self.root}/{STAGING}", f"{datetime.now(UTC):%Y%m%d_%H%M%S}"
        )
        applicable = [
            change
            for change in changes
            if change.rows is not None or self.has_table(change.table)
        ]
        manifest = dict(self._losing_partitions(applicable))
        try:
            run_concurrently(
                self.spark,
                [
                    partial(self._stage, c, manifest[c.table], staging.path)
                    for c in applicable
                ],
            )
        except BaseException:
            staging.remove()
            raise
        self._storage.publish_text(f"{staging.path}/{_READY}", json.dumps(manifest))
        self._publish_all(staging.name, manifest)
        staging.remove()

    def recover(self) -> None:
        for commit_id in self._storage.children(f"{self.root}/{STAGING}"):
            if self._storage.is_present(
                ready_marker := f"{self.root}/{STAGING}/{commit_id}/{_READY}"
            ):
                self._publish_all(
                    commit_id, json.loads(self._storage.read_text(ready_marker))
                )
                self._storage.rename(ready_marker, f"{ready_marker}.finished")

    def compact(self, table: str) -> None:
        """Compact a table fragmented by many small commits into evenly sized files."""
        self.recover()
        self.commit([Change(table, self.scan(table).hint("rebalance"), truncate=True)])

    def _table(self, name: str) -> _TableMetadata:
        metadata = json.loads(
            self._storage.read_text(f"{self.root}/{_schema_file_path(name)}")
        )
        return _TableMetadata(
            metadata["name"],
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["partition_by"]),
        )

    def _partitions(self, table: _TableMetadata, df: DataFrame) -> list[str]:
        """Return the partition paths, such as ``/day=1``, for the rows in ``df``. An empty path means the whole table."""
        if not table.partition_by:
            return [""]
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        df = _with_route_group(df, table)
        values = df.select(
            *(F.col(quoted(name)).cast("string") for name in table.partition_by)
        ).distinct()
        return [
            "/"
            + "/".join(
                map(catalog_utils.getPartitionPathString, table.partition_by, row)
            )
            for row in values.collect()
        ]

    def _scan(self, table: _TableMetadata, partitions: Sequence[str]) -> DataFrame:
        table_dir = self.folder(table.name)
        # A unique option value stops Spark from treating scans from before and after a commit as the same data.
        reader = self.spark.read.schema(table.schema).options(
            scan=uuid.uuid4().hex, **_READ_OPTIONS[self.file_format]
        )
        # The closing brace is the only glob character that Spark does not escape in partition directory names.
        paths = [
            table_dir + p.replace("}", r"\}")
            for p in partitions
            if self._storage.is_present(table_dir + p)
        ]
        with listing_in_bulk(self.spark):
            return reader.load(
                paths, self.file_format, **{"basePath": table_dir} if paths else {}
            )

    def _losing_partitions(
        self, changes: Sequence[Change]
    ) -> Iterator[tuple[str, list[str]]]:
        """Yield each table with the partitions that may have rows deleted. Tables with the same keys share one lookup."""
        partition_cache: dict[tuple, list[str]] = {}
        for change in changes:
            if not (change.truncate or change.evict is not None) or not self.has_table(
                change.table
            ):
                yield change.table, []
            elif change.truncate:
                yield change.table, [""]
            elif _has_partition_columns(
                change.evict, table := self._table(change.table)
            ):
                if (
                    cache_key := (change.evict, table.partition_by)
                ) not in partition_cache:
                    partition_cache[cache_key] = self._partitions(table, change.evict)
                yield change.table, partition_cache[cache_key]
            else:
                deleted_df = self._scan(table, [""]).join(
                    change.evict, change.evict.columns[0], "left_semi"
                )
                yield change.table, self._partitions(table, deleted_df)

    def _stage(
        self, change: Change, partitions: Sequence[str], staging_dir: str
    ) -> None:
        """Stage the new rows together with the rows retained from the ``partitions`` being rewritten."""
        existing = self._table(change.table) if self.has_table(change.table) else None
        table = existing or _TableMetadata(
            change.table, StructType(), tuple(change.partition_by)
        )
        dfs = [] if change.rows is None else [change.rows]
        is_overwrite = (
            change.truncate
            or change.evicts_partitions
            and table.partition_by == tuple(change.partition_by)
        )
        if partitions and not is_overwrite:
            dfs.append(
                self._scan(table, partitions).join(
                    change.evict, change.evict.columns[0], "left_anti"
                )
            )
        output_dir = f"{staging_dir}/{short_name(table.name)}"
        if dfs:
            df = union_all(dfs)
            evolved = self._write(
                table,
                df,
                output_dir,
                self._has_few_ranges(table, df, change.evict, partitions),
            )
            if evolved != existing:
                metadata_json = json.dumps(
                    {**evolved._asdict(), "schema": evolved.schema.jsonValue()}
                )
                self._storage.publish_text(
                    f"{staging_dir}/{_schema_file_path(table.name)}", metadata_json
                )
        for partition in partitions:
            self._storage.make_folder(output_dir + partition)

    def _has_few_ranges(
        self,
        table: _TableMetadata,
        df: DataFrame,
        keys: DataFrame | None,
        partitions: Sequence[str],
    ) -> bool:
        """Return whether merging ``keys`` touches few enough key ranges to skip shuffling ``df`` by range."""
        if KEY_RANGE not in table.partition_by:
            return False
        if get_small_input_task_count(df):
            return True
        return (
            _has_partition_columns(keys, table)
            and len(partitions or self._partitions(table, keys)) <= _SMALL_RANGE_COUNT
        )

    def _write(
        self, table: _TableMetadata, df: DataFrame, output_dir: str, skip_shuffle: bool
    ) -> _TableMetadata:
        """Write ``df`` to a new directory in the table's layout and return the metadata with any new columns added."""
        df = _with_route_group(df, table)
        schema = StructType(
            [
                *table.schema,
                *(field for field in df.schema if field.name not in table.schema.names),
            ]
        )
        cols = table.partition_by
        if any(schema[name].dataType.typeName() == "timestamp" for name in cols):
            raise ValueError(
                "the name of a folder for a time depends on the time zone: partition by a date instead"
            )
        if missing_cols := [name for name in cols if name not in df.columns]:
            df = df.withColumns(
                {name: F.lit(None).cast(schema[name].dataType) for name in missing_cols}
            )
        writer = (
            compact_small_input(df)
            if skip_shuffle or not cols
            else _repartition_for_write(df, cols)
        ).write.partitionBy(*cols)
        writer.save(output_dir, self.file_format, **_WRITE_OPTIONS[self.file_format])
        if self.file_format == "json":
            for path in self._storage.matches(
                output_dir + "/*" * len(cols) + "/*.json.gz"
            ):
                self._storage.rename(path, path.removesuffix(".json.gz") + ".jsonl.gz")
        return table._replace(schema=schema)

    def _publish_all(
        self, commit_id: str, manifest: Mapping[str, Sequence[str]]
    ) -> None:
        for table, partitions in manifest.items():
            self._publish(commit_id, table, partitions)

    def _publish(self, commit_id: str, table: str, partitions: Sequence[str]) -> None:
        """Move a staged table into place. This is idempotent: paths already moved out of staging are skipped."""
        staging_dir = f"{self.root}/{STAGING}/{commit_id}"
        dir_name = short_name(table)
        for path in [
            _schema_file_path(table),
            *(dir_name + partition for partition in partitions),
        ]:
            if self._storage.is_present(f"{staging_dir}/{path}"):
                if self._storage.is_present(f"{self.root}/{path}"):
                    self._storage.rename(
                        f"{self.root}/{path}",
                        f"{self.root}/{SUPERSEDED}/{commit_id}/{path}",
                    )
                self._storage.rename(f"{staging_dir}/{path}", f"{self.root}/{path}")
        if self._storage.is_present(f"{staging_dir}/{dir_name}"):
            self._storage.move_into(f"{staging_dir}/{dir_name}", self.folder(table))


def _repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition so that small partitions are written as one file and large ones are split across tasks."""
    num_tasks = get_small_input_task_count(df)
    return (
        df.repartition(num_tasks, *partition_cols)
        if num_tasks
        else df.hint("rebalance", *partition_cols)
    )


def _schema_file_path(table: str) -> str:
    return f"{SCHEMAS}/{short_name(table)}.json"


def _with_route_group(df: DataFrame, table: _TableMetadata) -> DataFrame:
    """Add the route group column (the first byte of the route ID) if the table is partitioned by it."""
    if ROUTE_GROUP not in table.partition_by or ROUTE_ID not in df.columns:
        return df
    return df.withColumn(
        ROUTE_GROUP, F.conv(F.substring(ROUTE_ID, 1, 2), 16, 10).cast("int")
    )


def _has_partition_columns(df: DataFrame | None, table: _TableMetadata) -> bool:
    return df is not None and set(table.partition_by) <= set(
        _with_route_group(df, table).columns
    )

"""The single entry point for loading records into a dataset."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import (
    DOCUMENT,
    KEY_ID,
    KEY_RANGE,
    LOAD_ID,
    REQUIRED_COLUMNS,
    ROOT_ID,
    ROUTE_GROUP,
    ROUTE_ID,
    ROW_ID,
)
from quayside.functions.key_ranges import key_range_label
from quayside.functions.names import normal_name, quoted
from quayside.functions.text import hash_id
from quayside.operators.keyed import join_lookup, latest_by_key
from quayside.operators.ordered import numbered
from quayside.operators.schema import VARIANT_MARKER, Schema, SchemaTooLargeError
from quayside.plans import ledger
from quayside.plans.gating import validate_loads, with_load_id
from quayside.plans.shaping import (
    NormalizedRecords,
    infer_evolved_schema,
    normalize_records,
)
from quayside.plans.spec import TableSpec
from quayside.runtime import run_concurrently, materialize, temporary_steps
from quayside.sinks.dataset import Change, Dataset
from quayside.sources.runs import ARRIVAL_ORDER

logger = logging.getLogger(__name__)


class LoadRejected(Exception):
    """Raised when a load violates its schema contract or column limit. It is logged, but no rows are written."""


@dataclass(frozen=True)
class LoadResult:
    """The schema after a call to ``load``, and whether the load was skipped because it had already completed."""

    schema: Schema
    repeated: bool = False


def load(
    records: DataFrame,
    spec: TableSpec,
    dataset: Dataset,
    load_id: str | Column,
    *,
    attempts: DataFrame | None = None,
    quarantine: DataFrame | None = None,
    extra_changes: Sequence[Change] = (),
) -> LoadResult:
    """Normalize ``records`` into root and child tables and write them atomically.

    The schema evolves as far as the contract allows. Data, schema version and load history are written in one commit,
    and completed loads are skipped, so the call is idempotent and safe to retry after an interruption.

    Args:
        records: Typed, possibly nested columns, and optionally JSON text in the column ``columns.DOCUMENT``.
        load_id: The ID of a single load, or an expression that assigns records to multiple loads. Multiple loads are
            written together but validated and logged individually, and one failing does not block the others.
        attempts: One row per load, to which ``load_id`` is applied, with the route columns and optionally a
            ``failure``. This allows failed loads to be logged and empty loads to clear their routes. Derived from
            the records by default.
        quarantine: Flat rows, to which ``load_id`` is applied, to write to the quarantine table.
        extra_changes: Additional changes to include in the same commit, such as bookmarks.

    Raises:
        LoadRejected: ``load_id`` is a string and the load violated the contract or the column limit.
        SchemaTooLargeError: A load exceeded the column limit and cannot be excluded, since ``extra_changes`` may
            depend on it.
    """
    is_single_load = isinstance(load_id, str)
    completed_ids_df = ledger.completed_loads(dataset, spec.name)
    stored_schema, already_completed = run_concurrently(
        dataset.spark,
        [
            lambda: ledger.stored_schema(dataset, spec.name),
            lambda: is_single_load
            and not completed_ids_df.filter(F.col(LOAD_ID) == load_id).isEmpty(),
        ],
    )
    if already_completed:
        logger.info(
            "load %s of %s has completed before and is skipped", load_id, spec.name
        )
        return LoadResult(stored_schema, repeated=True)

    with temporary_steps(dataset.spark):
        base_schema = stored_schema.with_declared(spec.columns)
        validation = validate_loads(
            records, attempts, load_id, completed_ids_df, spec, base_schema
        )
        range_partitioning = (
            stored_schema.hints.get("key_ranges")
            if stored_schema.tables
            else _get_new_range_partitioning(spec, dataset)
        )
        schema_checked = validation.drift is not None
        try:
            normalized, schema = _prepare_records(
                validation.records, spec, dataset, base_schema, range_partitioning
            )
        except SchemaTooLargeError:
            if extra_changes:
                raise
            validation, schema_checked = (
                validate_loads(
                    records,
                    attempts,
                    load_id,
                    completed_ids_df,
                    spec,
                    base_schema,
                    check_size=True,
                ),
                True,
            )
            normalized, schema = _prepare_records(
                validation.records, spec, dataset, base_schema, range_partitioning
            )
        audit_changes = []
        if schema.tables != stored_schema.tables:
            schema = replace(
                schema,
                version=stored_schema.version + 1,
                hints={**spec.hints, "key_ranges": range_partitioning},
            )
            audit_changes.append(ledger.record_schema(dataset, spec.name, schema))
        if validation.drift is not None:
            audit_changes.append(ledger.record_drift(spec.name, validation.drift))
        if quarantine is not None:
            quarantine_df = with_load_id(quarantine, load_id)
            quarantine_df = (
                quarantine_df
                if is_single_load
                else join_lookup(
                    quarantine_df, completed_ids_df, [LOAD_ID], "left_anti"
                )
            )
            audit_changes.append(
                Change(ledger.quarantine_table_name(spec.name), quarantine_df)
            )

        tables = normalized.tables(schema)
        load_log_change = ledger.record_loads(
            spec.name, schema, validation.attempts, tables[spec.name]
        )
        dataset.commit(
            [
                *_build_data_changes(
                    tables, schema, spec, dataset, validation.accepted
                ),
                *audit_changes,
                *extra_changes,
                load_log_change,
            ]
        )
        logger.info(
            "%s: %s of %d tables, schema version %d",
            spec.name,
            spec.mode,
            len(tables),
            schema.version,
        )
        if (
            is_single_load
            and schema_checked
            and (
                failed_attempt := validation.attempts.filter(
                    "failure IS NOT NULL"
                ).first()
            )
        ):
            raise LoadRejected(
                f"load {load_id} of {spec.name} is rejected: {failed_attempt.failure}"
            )
    return LoadResult(schema)


def get_record_field(records: DataFrame, name: str) -> Column:
    """Return the column ``name``, falling back to that top-level field of the JSON document as a string."""
    if name not in records.columns and DOCUMENT in records.columns:
        return F.get_json_object(DOCUMENT, f"$['{name}']")
    return F.col(quoted(name))


def has_null_key(records: DataFrame, spec: TableSpec) -> Column:
    """Return a condition that is true when any primary key field is null."""
    return reduce(
        or_, (get_record_field(records, name).isNull() for name in spec.primary_key)
    )


def _get_new_range_partitioning(spec: TableSpec, dataset: Dataset) -> list | None:
    """Return the column and range width for range-partitioning a new table and its children, or None if unused."""
    use_range_partitioning = (
        spec.range_by
        and spec.mode == "merge"
        and dataset.has_partitions
        and not spec.partition_by
    )
    return [spec.range_by, spec.range_width] if use_range_partitioning else None


def _prepare_records(
    records: DataFrame,
    spec: TableSpec,
    dataset: Dataset,
    base_schema: Schema,
    range_partitioning: Sequence | None,
) -> tuple[NormalizedRecords, Schema]:
    """Select and normalize the records to write, and return them with the evolved schema."""
    records = records.drop(KEY_RANGE)
    if range_partitioning and range_partitioning[0] in spec.primary_key:
        records = records.withColumn(
            KEY_RANGE,
            key_range_label(
                get_record_field(records, range_partitioning[0]), range_partitioning[1]
            ),
        )
    is_merge = spec.mode == "merge"
    if is_merge and spec.infer_from_superseded:
        order_by = (
            ARRIVAL_ORDER
            if set(ARRIVAL_ORDER) <= set(records.columns)
            else spec.order_by
        )
        base_schema = infer_evolved_schema(records, spec, base_schema, order_by)
    keyed_df = (
        _deduplicate_by_key(records, spec, dataset)
        if is_merge
        else _assign_row_ids(records, spec)
    )
    normalized = normalize_records(keyed_df, spec, base_schema)
    return normalized, normalized.evolved_schema()


def _primary_key_hash(records: DataFrame, spec: TableSpec) -> Column:
    return hash_id(
        F.lit(spec.name),
        *(get_record_field(records, name) for name in spec.primary_key),
    )


def _assign_row_ids(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Derive row IDs from the load ID and ``order_by`` columns or, if unordered, from content and duplicate index."""
    table_name_col = F.lit(spec.name)
    if spec.primary_key:
        records = records.withColumn(KEY_ID, _primary_key_hash(records, spec))
    if spec.order_by:
        return records.withColumn(
            ROW_ID, hash_id(table_name_col, *map(F.col, [LOAD_ID, *spec.order_by]))
        )
    hashed_df = records.withColumns(
        {ROW_ID: hash_id(F.struct("*")), "_task": F.spark_partition_id()}
    )
    numbered_df = numbered(hashed_df, [ROW_ID], ["_task"], "_copy")
    return numbered_df.withColumn(
        ROW_ID, hash_id(table_name_col, F.col(ROW_ID), F.col("_copy"))
    ).drop("_task", "_copy")


def _deduplicate_by_key(
    records: DataFrame, spec: TableSpec, dataset: Dataset
) -> DataFrame:
    """Derive row IDs from the primary key and keep one record per key, by ``order_by`` or else by content hash."""
    null_key_error = F.raise_error(
        f"a record for table {spec.name} has a null in its primary key"
    )
    keyed_df = records.withColumn(
        ROW_ID,
        F.when(has_null_key(records, spec), null_key_error).otherwise(
            _primary_key_hash(records, spec)
        ),
    )
    if not spec.order_by:
        hashed_df = keyed_df.withColumn("_content", hash_id(F.struct("*")))
        return latest_by_key(hashed_df, [ROW_ID], ["_content"]).drop("_content")
    latest_df = latest_by_key(keyed_df, [ROW_ID], spec.order_by)
    return (
        _filter_newer_than_stored(latest_df, spec, dataset)
        if spec.keep_newer and dataset.has_table(spec.name)
        else latest_df
    )


def _filter_newer_than_stored(
    batch_df: DataFrame, spec: TableSpec, dataset: Dataset
) -> DataFrame:
    stored_names = [normal_name(name) for name in spec.order_by]
    order_cols = [
        F.col(quoted(name)).alias(stored_name)
        for name, stored_name in zip(spec.order_by, stored_names, strict=True)
    ]
    # Materialize the batch so Spark knows its size. A small batch can then be broadcast to filter the stored keys
    # as they are read.
    batch_df = materialize(batch_df)
    stored_df = dataset.read(
        spec.name,
        batch_df.select(ROW_ID, *order_cols).schema,
        within=_keys(batch_df, spec),
    )
    stored_df = stored_df.join(batch_df.select(ROW_ID), ROW_ID, "left_semi")
    return (
        batch_df.join(
            stored_df.select(ROW_ID, F.struct(*stored_names).alias("_stored")),
            ROW_ID,
            "left",
        )
        .filter(F.col("_stored").isNull() | (F.struct(*order_cols) > F.col("_stored")))
        .drop("_stored")
    )


def _build_data_changes(
    tables: Mapping[str, DataFrame],
    schema: Schema,
    spec: TableSpec,
    dataset: Dataset,
    accepted_df: DataFrame,
) -> list[Change]:
    """Build the write mode's change for the root table and every child table, including those with no new rows."""
    root_df = tables[spec.name]
    replace_by_route = spec.mode == "replace" and bool(spec.route_by)
    root_delete_keys = child_delete_keys = None
    if spec.mode == "merge":
        root_delete_keys = _find_superseded_roots(_keys(root_df, spec), spec, dataset)
        child_delete_keys = root_delete_keys.withColumnRenamed(ROW_ID, ROOT_ID)
    elif replace_by_route:
        root_delete_keys = child_delete_keys = materialize(
            accepted_df.select(ROUTE_ID, *spec.route_by).distinct()
        ).dropna("all")
    truncate = (
        spec.mode == "replace" and not replace_by_route and not accepted_df.isEmpty()
    )
    route_partition_column = ROUTE_GROUP if spec.group_routes else ROUTE_ID
    default_partition_by = (
        (KEY_RANGE,)
        if KEY_RANGE in root_df.columns
        else (route_partition_column,) if replace_by_route else ()
    )

    def build_change(
        table: str,
        delete_keys: DataFrame | None,
        partition_by: tuple[str, ...],
        key_columns: Sequence[str] = (),
    ) -> Change:
        overwrite_partitions = replace_by_route and partition_by in (
            spec.route_by,
            (ROUTE_ID,),
        )
        return Change(
            table,
            tables.get(table),
            delete_keys,
            truncate,
            partition_by,
            overwrite_partitions,
            (*REQUIRED_COLUMNS, *key_columns),
        )

    # A key column is null wherever its value went to a variant column, so it cannot be required.
    columns_with_variants = {
        name.partition(VARIANT_MARKER)[0]
        for name in root_df.columns
        if VARIANT_MARKER in name
    }
    required_key_columns = (
        sorted(set(map(normal_name, spec.primary_key)) - columns_with_variants)
        if spec.mode == "merge"
        else ()
    )
    return [
        build_change(
            spec.name,
            root_delete_keys,
            spec.partition_by or default_partition_by,
            required_key_columns,
        ),
        *(
            build_change(name, child_delete_keys, default_partition_by)
            for name in schema.tables
            if name != spec.name
        ),
    ]


def _keys(root_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select root row IDs and the partition columns that derive from the primary key and therefore never change."""
    key_partition_columns = [
        KEY_RANGE,
        *(name for name in spec.partition_by if name in spec.primary_key),
    ]
    return root_df.select(
        ROW_ID, *(name for name in key_partition_columns if name in root_df.columns)
    )


def _find_superseded_roots(
    keys_df: DataFrame, spec: TableSpec, dataset: Dataset
) -> DataFrame:
    """Return the IDs of the root rows that a merge of ``keys_df`` supersedes.

    Merged rows use the primary key hash as their row ID. Appended or replaced rows store that hash in ``KEY_ID``.
    """
    if not dataset.has_table(spec.name) or KEY_ID not in dataset.columns(spec.name):
        return keys_df
    stored_df = dataset.scan(spec.name, within=keys_df).select(KEY_ID, ROW_ID)
    return materialize(
        keys_df.unionByName(
            stored_df.join(keys_df.withColumnRenamed(ROW_ID, KEY_ID), KEY_ID).drop(
                KEY_ID
            )
        )
    )

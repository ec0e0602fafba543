"""Validate loads before any data is written."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import LOAD_ID, ROUTE_ID
from quayside.functions.text import hash_id
from quayside.operators.contracts import find_schema_drift
from quayside.operators.keyed import join_lookup, union_all
from quayside.operators.schema import Schema
from quayside.plans.shaping import count_cells_per_load
from quayside.plans.spec import TableSpec
from quayside.runtime import materialize


class LoadValidationResult(NamedTuple):
    """The result of validating a set of loads.

    Attributes:
        records: The records of the accepted loads.
        attempts: One row per new load and route, with its ``failure``.
        accepted: The rows of ``attempts`` for loads that passed validation.
        drift: Each load's schema drift and whether it is ``forbidden``. None if the contract has no frozen rules.
    """

    records: DataFrame
    attempts: DataFrame
    accepted: DataFrame
    drift: DataFrame | None


def with_load_id(df: DataFrame, load_id: str | Column) -> DataFrame:
    """Add the load ID column."""
    return df.withColumn(LOAD_ID, F.lit(load_id).cast("string"))


def validate_loads(
    records: DataFrame,
    attempts: DataFrame | None,
    load_id: str | Column,
    completed_ids_df: DataFrame,
    spec: TableSpec,
    schema: Schema,
    check_size: bool = False,
) -> LoadValidationResult:
    """Filter out the records of loads that have failed, have already completed or violate the contract.

    Every record is validated against ``schema``, including those a merge would later drop. With ``check_size``,
    loads that would exceed the column limit also fail, at the cost of an extra pass over the records.
    """
    is_single_load = isinstance(load_id, str)
    skip_validation = (
        is_single_load
        and attempts is None
        and not spec.contract.frozen_rules
        and not check_size
    )
    records = _with_route_id(with_load_id(records, load_id), spec)
    attempts = _build_load_attempts(records, attempts, load_id, spec)
    if skip_validation:
        return LoadValidationResult(records, attempts, attempts, None)

    drift_df = None
    if check_size:
        attempts = _fail_oversized_loads(
            attempts,
            count_cells_per_load(records, spec, schema),
            schema,
            spec.max_columns,
        )
    if spec.contract.frozen_rules:
        drift_df = materialize(
            evaluate_schema_drift(records, spec, schema).join(
                completed_ids_df, LOAD_ID, "left_anti"
            )
        )
        attempts = _fail_loads_with_violations(attempts, drift_df.filter("forbidden"))
    validated_df = materialize(
        attempts.join(
            completed_ids_df.withColumn("repeated", F.lit(True)), LOAD_ID, "left"
        )
    )
    # Usually few loads are excluded. Materializing their IDs gives Spark the size statistics it needs to
    # broadcast them instead of shuffling the records.
    excluded_ids_df = materialize(
        validated_df.filter("repeated OR failure IS NOT NULL").select(LOAD_ID)
    )
    records, accepted_df = (
        join_lookup(df, excluded_ids_df, [LOAD_ID], "left_anti")
        for df in (records, validated_df)
    )
    return LoadValidationResult(
        records, validated_df.filter("repeated IS NULL"), accepted_df, drift_df
    )


def evaluate_schema_drift(
    records: DataFrame, spec: TableSpec, schema: Schema
) -> DataFrame:
    """Return each load's drift from the enforced schema, flagging contract violations as ``forbidden``."""
    enforced_schema = (
        Schema().with_declared(spec.columns) if spec.judge_by_declared else schema
    )
    drift_df = find_schema_drift(
        count_cells_per_load(records, spec, enforced_schema), enforced_schema
    )
    return drift_df.withColumn("forbidden", spec.contract.forbids(F.col("rule")))


def _fail_oversized_loads(
    attempts: DataFrame, cell_counts_df: DataFrame, schema: Schema, max_columns: int
) -> DataFrame:
    """Accept loads, fewest columns first, while the combined schema stays within ``max_columns``; fail the rest."""
    entry_key = ["table_name", "column_name", "value_type"]
    cell_counts_df = materialize(cell_counts_df.select(LOAD_ID, *entry_key))
    widths_df = cell_counts_df.groupBy(LOAD_ID).agg(
        F.least(F.count("*"), F.lit(max_columns + 1)).alias("width")
    )
    existing_df = schema.to_columns(cell_counts_df.sparkSession).selectExpr(
        *entry_key[:2], "data_type AS value_type", "0 AS width"
    )
    min_widths_df = (
        union_all([join_lookup(cell_counts_df, widths_df, [LOAD_ID]), existing_df])
        .groupBy(*entry_key)
        .agg(F.min("width").alias("width"))
    )
    remaining_capacity = max_columns
    for width, n_entries in sorted(min_widths_df.groupBy("width").count().collect()):
        remaining_capacity -= n_entries
        if remaining_capacity < 0:
            failure_reason = F.lit(f"the schema would have over {max_columns} columns")
            return _mark_failed_loads(
                attempts,
                widths_df.filter(F.col("width") >= width).select(
                    LOAD_ID, failure_reason
                ),
            )
    return attempts


def _with_route_id(df: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        df.withColumn(ROUTE_ID, hash_id(*map(F.col, spec.route_by)))
        if spec.route_by
        else df
    )


def _build_load_attempts(
    records: DataFrame,
    attempts: DataFrame | None,
    load_id: str | Column,
    spec: TableSpec,
) -> DataFrame:
    key_columns = [LOAD_ID, ROUTE_ID, *spec.route_by] if spec.route_by else [LOAD_ID]
    if attempts is not None:
        failure_expr = (
            "failure" if "failure" in attempts.columns else "string(NULL) AS failure"
        )
        return (
            _with_route_id(with_load_id(attempts, load_id), spec)
            .selectExpr(*key_columns, failure_expr)
            .distinct()
        )
    # A load with a literal ID is logged even if it has no records.
    attempt_dfs = (
        [with_load_id(records.sparkSession.sql("SELECT 1"), load_id)]
        if isinstance(load_id, str)
        else []
    )
    if spec.route_by or not attempt_dfs:
        attempt_dfs.append(records.select(*key_columns).distinct())
    return union_all(attempt_dfs).selectExpr(*key_columns, "string(NULL) AS failure")


def _fail_loads_with_violations(
    attempts: DataFrame, violations_df: DataFrame
) -> DataFrame:
    failure_reason = F.format_string(
        "%s is frozen: %s in %s.%s", "rule", "value_type", "table_name", "column_name"
    )
    return _mark_failed_loads(
        attempts, violations_df.groupBy(LOAD_ID).agg(F.min(failure_reason))
    )


def _mark_failed_loads(attempts: DataFrame, reasons_df: DataFrame) -> DataFrame:
    """Mark loads as failed with the given reasons, preserving any existing failure."""
    joined_df = attempts.join(reasons_df.toDF(LOAD_ID, "_reason"), LOAD_ID, "left")
    return joined_df.withColumn("failure", F.coalesce("failure", "_reason")).drop(
        "_reason"
    )

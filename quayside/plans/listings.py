"""Jobs that load listing JSON, which is subject to schema drift, into ``listings`` and its child tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import DOCUMENT, LOAD_ID
from quayside.operators.contracts import Contract, find_schema_drift
from quayside.operators.documents import explode_labels, parse_labels
from quayside.operators.schema import Schema
from quayside.plans import ledger
from quayside.plans.loading import LoadResult, load
from quayside.plans.spec import TableSpec
from quayside.runtime import run_concurrently, materialize, temporary_steps
from quayside.sinks.dataset import Change, Dataset
from quayside.sources import listings
from quayside.sources.listings import TABLE

RECORD_ID = "_ing_record_id"
ACCEPTED_TABLE = "listing_records"

MERGE_SPEC = TableSpec(
    TABLE,
    mode="merge",
    primary_key=("id",),
    order_by=(RECORD_ID,),
    range_by="id",
    # Keep numeric prices numeric even if the first observed price was text, such as "on request".
    coerce_to_text=False,
)
APPEND_SPEC = TableSpec(TABLE, order_by=(RECORD_ID,))


def merge_listings(payloads: DataFrame, dataset: Dataset, load_id: str) -> LoadResult:
    """Upsert listings and their child rows by ID. Payloads that are malformed or lack a key are quarantined."""
    validated_df = materialize(listings.validate_payloads(payloads).drop("listing"))
    records = validated_df.filter("reason IS NULL").select(
        F.col("listing_id").alias("id"), *_record_columns()
    )
    return load(
        records,
        MERGE_SPEC,
        dataset,
        load_id,
        quarantine=validated_df.filter("reason IS NOT NULL").drop("listing_id"),
    )


def append_listings(
    payloads: DataFrame,
    dataset: Dataset,
    load_id: str | Column,
    contract: Contract = Contract(),
) -> LoadResult:
    """Append every payload that is a JSON object. Loads that violate ``contract`` are rejected and reported.

    The objects are materialized before being flattened, since a task that did both would hold two Python workers.
    """
    spec = replace(APPEND_SPEC, contract=contract)
    records = listings.records(payloads)
    with temporary_steps(dataset.spark):
        if isinstance(load_id, str):
            return load(
                materialize(records.select(*_record_columns())), spec, dataset, load_id
            )
        load_id_col = load_id.alias(LOAD_ID)
        materialized_df = materialize(records.select(load_id_col, *_record_columns()))
        return load(
            materialized_df,
            spec,
            dataset,
            F.col(LOAD_ID),
            attempts=payloads.select(load_id_col),
        )


def validate_and_write_listings(
    payloads: DataFrame, schema: Schema, dataset: Dataset
) -> DataFrame:
    """Write valid payloads to ``ACCEPTED_TABLE`` and invalid ones, unchanged, to the quarantine table.

    The ``reason`` is ``unreadable``, ``too_deep``, ``no_key`` or ``data_type``. For ``data_type``, ``detail`` lists
    the columns whose values are incompatible with ``schema``. Returns the quarantine table.
    """
    mismatched_columns = F.collect_set(F.concat_ws(".", "table_name", "column_name"))
    type_mismatches_df = (
        find_schema_drift(
            parse_labels(explode_labels(listings.shapes(payloads))), schema
        )
        .filter("rule = 'data_type'")
        .groupBy("record_id")
        .agg(F.array_join(F.sort_array(mismatched_columns), ",").alias("detail"))
    )
    is_valid = F.col("reason").isNull()
    validation_columns = {
        "reason": F.when(is_valid & F.col("detail").isNotNull(), "data_type").otherwise(
            F.col("reason")
        ),
        "detail": F.when(is_valid, F.col("detail")),
    }
    prevalidated_df = listings.validate_payloads(payloads).select(
        *payloads.columns, "reason"
    )
    validated_df = materialize(
        prevalidated_df.join(type_mismatches_df, "record_id", "left").withColumns(
            validation_columns
        )
    )
    accepted_df = validated_df.filter(is_valid).select(*payloads.columns)
    rejected_df = validated_df.filter(~is_valid)
    n_input, n_accepted, n_rejected = run_concurrently(
        dataset.spark, [payloads.count, accepted_df.count, rejected_df.count]
    )
    if n_accepted + n_rejected != n_input:
        raise RuntimeError(
            f"{n_accepted} accepted and {n_rejected} rejected do not add up to {n_input} payloads"
        )
    dataset.commit(
        [
            Change(ACCEPTED_TABLE, accepted_df),
            Change(ledger.quarantine_table_name(TABLE), rejected_df),
        ]
    )
    return dataset.scan(ledger.quarantine_table_name(TABLE))


def _record_columns() -> list[Column]:
    return [F.col("record_id").alias(RECORD_ID), F.col("payload").alias(DOCUMENT)]

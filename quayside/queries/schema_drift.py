"""Queries for type inference, schema evolution and schema contracts on listing JSON with schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.columns import LOAD_ID
from quayside.operators import documents, profiling
from quayside.operators.contracts import Contract
from quayside.plans import ledger
from quayside.plans.listings import append_listings, validate_and_write_listings
from quayside.queries.workspace import (
    InputTables,
    create_file_dataset,
    split_into_two_loads,
    write_and_read_back,
)
from quayside.reports import schemas
from quayside.runtime import create_small_df
from quayside.sources import listings

STORED_TYPES = {
    "price": "bigint",
    "mileage": "bigint",
    "seller__rating_average": "bigint",
    "fuel_consumption_combined": "double",
    "hot": "bool",
    "location_post_code": "text",
}
SOURCE_CONTRACT = Contract(tables="freeze", columns="evolve", data_type="freeze")
TABLE_CONTRACT = Contract(tables="evolve")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.rows(InputTables(spark, data_dir).payloads())


def _read_listing_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.shapes(InputTables(spark, data_dir).payloads())


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each listing table's columns from their first values, and count the values of each type."""
    column_types = profiling.infer_column_types(
        _read_listing_shapes(spark, data_dir), F.col("record_id")
    )
    return column_types.withColumnRenamed("first_seen", "first_record_id")


def detect_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column containing strings: timestamp count, range and whether it is inferred as a timestamp."""
    return profiling.profile_timestamp_columns(
        _rows(spark, data_dir), F.col("record_id")
    )


def variant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored types to six root columns, routing mismatched values to variant columns.

    Values are never rounded or parsed to match: 4.0 is not an integer, "1200" is not a number and 1 is not a boolean.
    """
    return documents.with_stored_types(
        _rows(spark, data_dir).filter("parent_table IS NULL"), STORED_TYPES
    ).select(
        "record_id",
        "price",
        "price__v_double",
        "price__v_text",
        "mileage",
        "mileage__v_text",
        "seller__rating_average",
        "seller__rating_average__v_double",
        "fuel_consumption_combined",
        "hot",
        "hot__v_bigint",
        "location_post_code",
    )


def null_only_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append listings in two loads and report whether each column that was all null in the first load was written.

    A type cannot be inferred from nulls, so such a column is tracked but not written until it has a non-null value.
    """
    loads = split_into_two_loads(InputTables(spark, data_dir).payloads(), "fetched_at")
    dataset = create_file_dataset(spark, "listings")
    for load_id, payloads in loads.items():
        append_listings(payloads, dataset, load_id)
    column_rows = [
        (table, column, True)
        for table in dataset.tables()
        for column in dataset.scan(table).columns
    ]
    written_columns = create_small_df(
        spark, column_rows, "table_name string, column_name string, written boolean"
    )
    untyped_columns = schemas.find_late_typed_columns(
        *map(listings.shapes, loads.values())
    )
    return untyped_columns.join(
        written_columns, list(profiling.COLUMN_KEY), "left"
    ).fillna(False, "written")


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the stored schema to cover all records, save it as a new version and return one row per column.

    ``change`` is the reason a column was added or typed, and ``first_record_id`` is the first record that required it.
    """
    stored_schema = InputTables(spark, data_dir).stored_schema()
    dataset = create_file_dataset(spark, "listings")
    type_observations = profiling.collect_type_observations(
        _read_listing_shapes(spark, data_dir), F.col("record_id")
    )
    dataset.commit(
        [
            ledger.record_schema(
                dataset, listings.TABLE, stored_schema.evolve(type_observations)
            )
        ]
    )
    evolved_schema = ledger.stored_schema(dataset, listings.TABLE)
    return evolved_schema.to_columns(spark).withColumnRenamed(
        "first_seen", "first_record_id"
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's violations of a contract that freezes the stored tables, columns and types."""
    return schemas.find_violations_by_load(
        _read_listing_shapes(spark, data_dir),
        InputTables(spark, data_dir).stored_schema(),
    )


def contract_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append or reject each load under a source contract with a table-level override. Return one row per load.

    The source contract freezes tables and types, and the override allows new tables. Each load is validated
    independently against the stored schema; ``source_accepts`` is whether it would pass without the override.
    """
    inputs = InputTables(spark, data_dir)
    dataset = create_file_dataset(spark, "listings")
    payloads = inputs.payloads()
    stored_schema = inputs.stored_schema()
    contract = SOURCE_CONTRACT.overridden_by(TABLE_CONTRACT)
    dataset.commit([ledger.record_schema(dataset, listings.TABLE, stored_schema)])
    append_listings(payloads, dataset, F.col("load_id"), contract)

    load_id = F.col("load_id")
    is_readable = F.expr("reason IS DISTINCT FROM 'unreadable'")
    received_by_load = listings.validate_payloads(payloads).groupBy(
        load_id.cast("string").alias("load_id")
    )
    contract_results = schemas.evaluate_contracts(
        dataset.scan(ledger.DRIFT_TABLE),
        source_accepts=SOURCE_CONTRACT,
        accepted=contract,
    )
    written_by_load = dataset.scan(listings.TABLE).groupBy(
        F.col(LOAD_ID).alias("load_id")
    )
    return (
        received_by_load.agg(F.count_if(is_readable).alias("n_records"))
        .join(contract_results, "load_id", "left")
        .join(written_by_load.agg(F.count("*").alias("n_written")), "load_id", "left")
        .withColumn("load_id", load_id.cast("bigint"))
        .fillna(0)
        .fillna(True)
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing payloads that match the stored schema, and return the rejected ones with their reasons."""
    inputs = InputTables(spark, data_dir)
    rejected = validate_and_write_listings(
        inputs.payloads(),
        inputs.stored_schema(),
        create_file_dataset(spark, "screening"),
    )
    return rejected.select("record_id", "load_id", "reason", "detail")


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a schema version for each load that introduces a column or type, and return one row per version."""
    versions = schemas.build_schema_versions(
        _read_listing_shapes(spark, data_dir),
        InputTables(spark, data_dir).table("listing_records"),
    )
    return write_and_read_back(versions, "schema_history").drop("entries")


def fill_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each root column's monthly fill rate, flagging columns that appear, disappear or drop by half.

    Missing values do not violate a contract, so contracts cannot detect a field that the source stops sending.
    """
    return schemas.compute_fill_rates(_read_listing_shapes(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each listing column, to identify candidate keys and constant columns."""
    return profiling.estimate_column_cardinality(_rows(spark, data_dir))

"""Queries that normalize nested records into linked flat tables and normalize their field names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.columns import LIST_IDX, PARENT_ID, ROOT_ID, ROW_ID
from quayside.functions.json_values import (
    json_double,
    json_integer,
    json_list,
    array_size_or_zero,
    parse_json,
)
from quayside.functions.text import hash_id
from quayside.operators import documents, nested
from quayside.operators.keyed import union_all
from quayside.operators.schema import SPARK_TYPES
from quayside.queries.workspace import InputTables
from quayside.reports import schemas
from quayside.runtime import materialize, repartition_small_input
from quayside.sources import issues, listings
from quayside.sources.paging import filter_successful


def _get_latest_payloads(inputs: InputTables) -> DataFrame:
    return repartition_small_input(
        listings.get_latest_records(
            listings.filter_with_listing_id(inputs.payloads())
        ).select("listing_id", "load_id", "payload")
    )


def flatten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivery into a root row, expanding structs into columns with normalized names and dropping arrays."""
    return nested.flatten_objects(
        InputTables(spark, data_dir).deliveries().drop("labels", "assignees")
    )


def child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery's labels and assignees into child rows linked to their parent."""
    deliveries = (
        InputTables(spark, data_dir)
        .deliveries()
        .withColumn(ROW_ID, hash_id(F.col("arrival_id")))
    )
    tables = nested.split_nested_tables(deliveries, "issues")
    root_df = tables.pop("issues")
    children_df = union_all(
        df.withColumn("child_table", F.lit(name)) for name, df in tables.items()
    )
    return nested.join_parent_columns(children_df, root_df, "arrival_id").selectExpr(
        "child_table",
        "arrival_id",
        f"{LIST_IDX} AS list_idx",
        "id AS element_id",
        "name",
        "color",
        "`default` AS is_default",
        "description",
        "login",
        "site_admin",
    )


def scalar_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the price percentiles, a nested array of scalars, into a child table with a ``value`` column."""
    percentiles = json_list(
        parse_json(F.col("payload")), "$.price_score.uniform_price_percentiles"
    )
    records = (
        InputTables(spark, data_dir)
        .payloads()
        .select(
            F.col("record_id").alias(ROW_ID),
            F.struct(percentiles.alias("uniform_price_percentiles")).alias(
                "price_score"
            ),
        )
    )
    return nested.split_nested_tables(records, "listings")[
        "listings__price_score__uniform_price_percentiles"
    ].select(
        F.col(PARENT_ID).alias("record_id"),
        F.col(LIST_IDX).alias("list_idx"),
        json_integer(F.col("value")).alias("value"),
        json_double(F.col("value")).alias("value__v_double"),
    )


def normalize_any_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-null cell of each listing's latest record, at any nesting depth, with its typed value.

    Paths are discovered from the data. A path that is a scalar in some records and an object or array in others is
    normalized according to its shape in each record.
    """
    cells = documents.explode_cells(
        listings.rows(_get_latest_payloads(InputTables(spark, data_dir)))
    ).filter("text IS NOT NULL")
    return documents.with_typed_values(cells).select(
        "listing_id",
        "table_name",
        documents.format_index_path(F.col("index_path")).alias("index_path"),
        "column_name",
        "value_type",
        *(f"{name}_value" for name in SPARK_TYPES),
    )


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every normalized row of each listing's latest record with its row, parent and root ids."""
    latest_df = _get_latest_payloads(InputTables(spark, data_dir))
    keyed_df = latest_df.withColumn(
        ROW_ID, hash_id(F.lit(listings.TABLE), F.col("listing_id"))
    )
    return documents.with_lineage(listings.rows(keyed_df)).select(
        "listing_id",
        "table_name",
        documents.format_index_path(F.col("index_path")).alias("index_path"),
        F.col(LIST_IDX).alias("list_idx"),
        "parent_table",
        F.when(F.col("parent_table").isNull(), F.col("load_id")).alias("load_id"),
        F.col(ROW_ID).alias("row_id"),
        F.col(PARENT_ID).alias("parent_id"),
        F.col(ROOT_ID).alias("root_id"),
    )


def snake_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every JSON key in the listings and issue pages to its normalized name, and report name collisions.

    Keys that normalize to the same name are loaded into one column, so check for collisions before the first load.
    """
    inputs = InputTables(spark, data_dir)
    pages = issues.parse_pages(filter_successful(inputs.responses("issues"))).filter(
        "n_records IS NOT NULL"
    )
    return schemas.find_key_spellings(
        {
            "listings": listings.records(inputs.payloads()).selectExpr(
                "payload AS text"
            ),
            "issues": pages.selectExpr("body AS text"),
        }
    )


def shorten_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every listing column to its database identifier, limited to 63 characters."""
    return schemas.map_database_column_names(
        listings.shapes(InputTables(spark, data_dir).payloads())
    )


def renest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each issue's latest delivery, then rebuild its document from the parent-child keys.

    This shows that normalization is reversible: only null arrays and all-null structs change in the round trip.
    """
    latest_df = issues.latest(InputTables(spark, data_dir).deliveries()).select(
        "id", "title", "author", "labels", "assignees"
    )
    tables = nested.split_nested_tables(
        materialize(latest_df.withColumn(ROW_ID, hash_id(F.col("id")))), "issues"
    )
    return nested.nest_tables(tables, "issues", latest_df.schema).select(
        "id",
        F.array_join("labels.name", "|").alias("label_names"),
        F.array_join("assignees.login", "|").alias("assignee_logins"),
        array_size_or_zero(F.col("labels")).alias("n_labels"),
        array_size_or_zero(F.col("assignees")).alias("n_assignees"),
        F.to_json(F.struct(*latest_df.columns)).alias("document"),
    )

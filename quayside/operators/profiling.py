"""Column profiling for schemaless records. Statistics are computed over all records, without sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_rows import DOUBLE, TEXT, TIMESTAMP
from quayside.functions.times import to_instant
from quayside.operators.documents import explode_cells, explode_labels, parse_labels
from quayside.operators.schema import ObservedType, collect_schema_rows

COLUMN_KEY = ("table_name", "column_name")
VALUE_TYPES = ("bool", "bigint", "double", "timestamp", "text")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def count_cells(
    df: DataFrame, group_by: Sequence[Column | str] = (), **aggregations: Column
) -> DataFrame:
    """Compute ``n_cells`` and ``aggregations`` per ``group_by`` value, table, column and value type.

    ``df`` is the output of ``explode_documents``.
    """
    grouped_labels = explode_labels(df).groupBy(
        *group_by, "table_name", "parent_table", "label"
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return parse_labels(grouped_labels.agg(F.count("*").alias("n_cells"), *agg_exprs))


def profile_types(df: DataFrame, order_col: Column) -> DataFrame:
    """Count cells (``n_cells``) per table, column and value type.

    The ``first`` struct holds the ``order`` and ``index_path`` of the earliest cell by ``order_col``.
    """
    return (
        count_cells(df, ["index_path"], order=F.min(order_col))
        .filter("column_name IS NOT NULL")
        .groupBy(*COLUMN_KEY, "parent_table", "value_type")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            F.min(F.struct("order", "index_path")).alias("first"),
        )
    )


def collect_type_observations(df: DataFrame, order_col: Column) -> list[ObservedType]:
    """Collect the observed value types for ``Schema.evolve``, earliest first. ``order_col`` supplies ``first_seen``."""
    type_rows = collect_schema_rows(
        profile_types(df, order_col).filter("value_type IS NOT NULL")
    )
    type_rows.sort(key=lambda row: (row.first, row.column_name, row.value_type))
    return [
        ObservedType(
            row.table_name,
            row.parent_table,
            row.column_name,
            row.value_type,
            row.first[0],
        )
        for row in type_rows
    ]


def infer_column_types(df: DataFrame, order_col: Column) -> DataFrame:
    """Infer each column's ``data_type`` and ``first_seen`` from its first non-null value, and count cells by type."""
    value_type = F.col("value_type")
    first_non_null = F.min(
        F.when(value_type.isNotNull(), F.struct("first", "value_type"))
    )
    type_conditions = {
        "null": value_type.isNull(),
        **{name: value_type == name for name in VALUE_TYPES},
    }
    return (
        profile_types(df, order_col)
        .groupBy(*COLUMN_KEY)
        .agg(
            first_non_null["value_type"].alias("data_type"),
            first_non_null["first"]["order"].alias("first_seen"),
            *(
                F.sum(F.when(cond, F.col("n_cells")).otherwise(0)).alias(f"n_{name}")
                for name, cond in type_conditions.items()
            ),
        )
    )


def profile_timestamp_columns(df: DataFrame, order_col: Column) -> DataFrame:
    """Compute the count and range of ISO timestamps in each column that contains strings.

    ``detected`` is true if the column's first string is a timestamp.
    """
    is_timestamp = F.col("value_type") == "timestamp"
    return (
        explode_cells(df)
        .filter(F.col("label").endswith(TEXT) | F.col("label").endswith(TIMESTAMP))
        .withColumn("time", F.when(is_timestamp, to_instant(F.col("text"))))
        .groupBy(*COLUMN_KEY, "value_type", "index_path")
        .agg(
            F.count("*").alias("n"),
            F.min(order_col).alias("order"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("n").alias("n_strings"),
            F.sum(F.when(is_timestamp, F.col("n")).otherwise(0)).alias("n_instants"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.min_by(is_timestamp, F.struct("order", "index_path")).alias("detected"),
        )
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and its approximate distinct count from a HyperLogLog sketch.

    Numbers are compared by value and strings verbatim. Types are distinguished: 4, 4.0 and "4" are three values.
    """
    label, text = F.col("label"), F.col("text")
    value_hash = F.when(
        label.endswith(DOUBLE), F.xxhash64(label, text.cast("double"))
    ).otherwise(F.xxhash64(label, text))
    distinct_estimate = F.hll_sketch_estimate(F.hll_sketch_agg("identity", SKETCH_BITS))
    return (
        explode_cells(df)
        .filter(text.isNotNull())
        .withColumn("identity", value_hash)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.least(distinct_estimate, F.count("*")).alias("approx_distinct"),
        )
    )

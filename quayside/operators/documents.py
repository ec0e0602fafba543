"""Normalize JSON documents into rows of parent and child tables, and those rows into typed cells.

Tables are identified by a ``table_name`` column, so a single pass handles every table, including new ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import LIST_IDX, PARENT_ID, ROOT_ID, ROW_ID
from quayside.functions.arrow_batches import limit_arrow_batch_size
from quayside.functions.json_rows import DIGITS_LABEL_SUFFIX, flatten_json
from quayside.functions.names import quoted
from quayside.functions.times import to_instant
from quayside.operators.schema import SPARK_TYPES, is_type_compatible


def explode_documents(
    df: DataFrame, json_column: str, table: str, **options: object
) -> DataFrame:
    """Explode JSON documents into one row per record and array element, keeping the record's other columns.

    Adds ``table_name``, ``parent_table``, ``index_path`` (array indexes, outermost first), ``shape`` and ``cells``.
    ``json_column`` names the column of JSON strings; ``options`` are passed to ``flatten_json``.
    """
    return (
        limit_arrow_batch_size(df)
        .select("*", F.inline(flatten_json(F.col(json_column), table, **options)))
        .drop(json_column)
    )


def parse_labels(cells_df: DataFrame) -> DataFrame:
    """Parse each ``label`` into ``column_name`` and ``value_type``, which is null for a null value."""
    return cells_df.selectExpr(
        "*",
        "substring_index(label, ':', 1) AS column_name",
        "nullif(split_part(label, ':', 2), '') AS value_type",
    )


def explode_labels(df: DataFrame) -> DataFrame:
    """Explode ``explode_documents`` output into one ``label`` row per cell. A row with no cells gets a null label."""
    return df.selectExpr(
        "* EXCEPT (shape)", "explode_outer(split(nullif(shape, ''), ',')) AS label"
    )


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode ``explode_documents`` output into one row per cell.

    Adds ``label``, ``column_name``, ``value_type`` and ``text``.
    """
    return parse_labels(
        df.select("*", F.explode("cells").alias("label", "text")).drop("shape", "cells")
    )


def select_cells(cells_column: str, labels: Iterable[str]) -> Column:
    """Extract the text of each of ``labels`` from the map in ``cells_column`` into a struct, in a single pass.

    A lookup by key would scan the whole map for every label. ``map_zip_with`` hashes the keys instead, and puts
    the requested labels first.
    """
    unique_labels = list(dict.fromkeys(labels))
    label_map_sql = f"str_to_map('{','.join(unique_labels)}', ',', '=')"
    fields_sql = ", ".join(
        f"texts[{index}] AS {quoted(label)}"
        for index, label in enumerate(unique_labels)
    )
    values_sql = f"map_values(map_zip_with({label_map_sql}, {cells_column}, (label, unset, text) -> text))"
    return F.expr(f"transform(array({values_sql}), texts -> struct({fields_sql}))[0]")


def parse_cell(text: Column, data_type: str) -> Column:
    """Cast a cell's text to ``data_type``. The value must be compatible with that type."""
    return (
        to_instant(text)
        if data_type == "timestamp"
        else text.cast(SPARK_TYPES[data_type])
    )


def with_typed_values(cells_df: DataFrame) -> DataFrame:
    """Add a column per type (``text_value``, ``bigint_value``, etc.) and populate the one matching each cell's type."""
    return cells_df.withColumns(
        {
            f"{name}_value": parse_cell(
                F.when(F.col("value_type") == name, F.col("text")), name
            )
            for name in SPARK_TYPES
        }
    )


def with_stored_types(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Add the given typed columns to ``explode_documents`` output, without rounding or coercing any value.

    Each column holds the values compatible with its type. Other values go to the variant column
    ``<column>__v_<value type>``.
    """
    type_by_suffix = {
        **{f":{value_type}": value_type for value_type in SPARK_TYPES},
        DIGITS_LABEL_SUFFIX: "text",
    }
    labels_by_target: dict[tuple[str, str], list[str]] = {}
    for column, data_type in column_types.items():
        for suffix, value_type in type_by_suffix.items():
            target = (
                (column, data_type)
                if is_type_compatible(value_type, data_type)
                else (f"{column}__v_{value_type}", value_type)
            )
            labels_by_target.setdefault(target, []).append(column + suffix)
    typed_columns = {
        name: parse_cell(
            F.coalesce(*(f"cells.{quoted(label)}" for label in labels)), data_type
        )
        for (name, data_type), labels in labels_by_target.items()
    }
    selected_cells = select_cells(
        "cells", (label for labels in labels_by_target.values() for label in labels)
    )
    return (
        df.withColumn("cells", selected_cells).withColumns(typed_columns).drop("cells")
    )


def format_index_path(index_path: Column) -> Column:
    """Join the array indexes with ``/``. A root row gives an empty string."""
    return F.array_join(index_path.cast("array<string>"), "/")


def with_lineage(df: DataFrame) -> DataFrame:
    """Add row, parent and root ids to ``explode_documents`` output, which must carry the source record's row id.

    Ids are hashes of the root id and the row's path, so they need no join and are deterministic across runs.
    """
    depth = "size(index_path)"
    format_id_sql = (
        f"md5(concat_ws('|', {ROW_ID}, {{}}, CAST({{}} AS array<string>)))".format
    )
    row_id_sql = format_id_sql("table_name", "index_path")
    parent_id_sql = format_id_sql("parent_table", f"slice(index_path, 1, {depth} - 1)")
    return df.withColumns(
        {
            ROW_ID: F.expr(f"CASE {depth} WHEN 0 THEN {ROW_ID} ELSE {row_id_sql} END"),
            PARENT_ID: F.expr(
                f"CASE {depth} WHEN 0 THEN NULL WHEN 1 THEN {ROW_ID} ELSE {parent_id_sql} END"
            ),
            ROOT_ID: F.expr(f"CASE {depth} WHEN 0 THEN NULL ELSE {ROW_ID} END"),
            LIST_IDX: F.expr("bigint(try_element_at(index_path, -1))"),
        }
    )

"""Normalize typed nested records into flat parent and child tables, and rebuild the records from those tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quayside.columns import (
    LIST_IDX,
    PARENT_ID,
    ROOT_ID,
    ROW_ID,
    SOURCE_PREFIX,
    SYSTEM_PREFIX,
)
from quayside.functions.names import SEPARATOR, normal_name, quoted
from quayside.operators.keyed import union_all


class _Leaf(NamedTuple):
    name: str
    path: str
    data_type: DataType


def _iter_leaves(
    schema: StructType, prefix: str = "", path: str = ""
) -> Iterator[_Leaf]:
    for field in schema:
        leaf = _Leaf(
            prefix + normal_name(field.name), path + quoted(field.name), field.dataType
        )
        if isinstance(field.dataType, StructType):
            yield from _iter_leaves(
                field.dataType, leaf.name + SEPARATOR, leaf.path + "."
            )
        else:
            yield leaf


def _array_leaves(schema: StructType) -> list[_Leaf]:
    return [
        leaf for leaf in _iter_leaves(schema) if isinstance(leaf.data_type, ArrayType)
    ]


def _scalar_element_name(element_type: DataType) -> str:
    """Return the column name for a non-struct array element."""
    return "list" if isinstance(element_type, ArrayType) else "value"


def _element_fields(element_type: DataType) -> Iterator[str]:
    """Yield the select expressions that expand an exploded ``_element`` into columns, prefixing reserved names."""
    if not isinstance(element_type, StructType):
        yield f"_element AS {_scalar_element_name(element_type)}"
        return
    for name in element_type.names:
        is_reserved = normal_name(name).startswith(SYSTEM_PREFIX)
        yield f"_element.{quoted(name)} AS {quoted(SOURCE_PREFIX + normal_name(name) if is_reserved else name)}"


def flatten_objects(df: DataFrame) -> DataFrame:
    """Flatten structs into top-level columns, joining normalized field names with ``__``. Arrays are left unchanged."""
    leaves = list(_iter_leaves(df.schema))
    duplicate_names = sorted(
        name
        for name, count in Counter(leaf.name for leaf in leaves).items()
        if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"several fields would be stored under one name: {', '.join(duplicate_names)}"
        )
    return df.selectExpr(*(f"{leaf.path} AS {quoted(leaf.name)}" for leaf in leaves))


def split_nested_tables(
    df: DataFrame, table: str, inherited_columns: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Flatten records that have a row id and explode every array, at any depth, into the table ``<table>__<column>``.

    Each child row has its array index, its own id, its parent and root ids, and the root's ``inherited_columns``.
    Null elements keep their positions. No shuffle is needed, and each table reads only the columns it uses.
    """
    flat_df = flatten_objects(df)
    array_leaves = _array_leaves(flat_df.schema)
    tables = {table: flat_df.drop(*(leaf.name for leaf in array_leaves))}
    foreign_keys = [
        f"{ROW_ID} AS {PARENT_ID}",
        ROOT_ID if ROOT_ID in flat_df.columns else f"{ROW_ID} AS {ROOT_ID}",
    ]
    for leaf in array_leaves:
        child_table = table + SEPARATOR + leaf.name
        element_type = leaf.data_type.elementType
        child_df = (
            flat_df.selectExpr(
                *foreign_keys,
                *inherited_columns,
                f"posexplode({leaf.path}) AS ({LIST_IDX}, _element)",
            )
            .withColumn(LIST_IDX, F.col(LIST_IDX).cast("bigint"))
            .withColumn(
                ROW_ID, F.md5(F.concat_ws("|", PARENT_ID, F.lit(child_table), LIST_IDX))
            )
            .selectExpr(*_element_fields(element_type), "* EXCEPT (_element)")
        )
        tables.update(split_nested_tables(child_df, child_table, inherited_columns))
    return tables


def join_parent_columns(
    children: DataFrame,
    parents: DataFrame,
    *columns: Column | str,
    through: str = PARENT_ID,
) -> DataFrame:
    """Join ``columns`` onto each child row from its parent, or from its root with ``through=ROOT_ID``."""
    return children.join(
        parents.select(F.col(ROW_ID).alias(through), *columns), through
    )


def aggregate_children(
    parents: DataFrame, children: DataFrame, **aggregations: Column
) -> DataFrame:
    """Add aggregates of each parent's child rows. They are null for parents with no children."""
    grouped_by_parent = children.groupBy(F.col(PARENT_ID).alias(ROW_ID))
    return parents.join(
        grouped_by_parent.agg(
            *(value.alias(name) for name, value in aggregations.items())
        ),
        ROW_ID,
        "left",
    )


def count_children(parents: DataFrame, **child_tables: DataFrame) -> DataFrame:
    """Add each parent's row count in every child table, using a single join for all tables."""
    all_children_df = union_all(
        df.select(PARENT_ID, F.lit(name).alias("_table"))
        for name, df in child_tables.items()
    )
    counts = {name: F.count_if(F.col("_table") == name) for name in child_tables}
    return aggregate_children(parents, all_children_df, **counts).fillna(
        0, list(child_tables)
    )


def collect_ordered_list(value: Column) -> Column:
    """Collect a parent's child rows into an array with the same order and length as in the source record."""
    return F.sort_array(F.collect_list(F.struct(LIST_IDX, value.alias("value"))))[
        "value"
    ]


def nest_tables(
    tables: Mapping[str, DataFrame], table: str, schema: StructType
) -> DataFrame:
    """Reverse ``split_nested_tables``: rebuild nested records with ``schema`` using only the parent-child keys.

    A null array is restored as empty, and a struct whose fields are all null is restored as null.
    """
    return _with_child_arrays(tables, table, schema).select(
        *_rebuild_fields(schema, "")
    )


def _with_child_arrays(
    tables: Mapping[str, DataFrame], table: str, schema: StructType
) -> DataFrame:
    df = tables[table]
    for leaf in _array_leaves(schema):
        element_type = leaf.data_type.elementType
        if isinstance(element_type, StructType):
            child_schema = element_type
            value = _rebuild_struct(element_type, "")
        else:
            name = _scalar_element_name(element_type)
            child_schema = StructType().add(name, element_type)
            value = F.col(name)
        child_df = _with_child_arrays(
            tables, table + SEPARATOR + leaf.name, child_schema
        )
        df = aggregate_children(
            df, child_df, **{leaf.name: collect_ordered_list(value)}
        )
        df = df.withColumn(leaf.name, F.coalesce(leaf.name, F.array()))
    return df


def _rebuild_fields(schema: StructType, prefix: str) -> Iterator[Column]:
    for field in schema:
        name = prefix + normal_name(field.name)
        is_struct = isinstance(field.dataType, StructType)
        yield (
            _rebuild_struct(field.dataType, name + SEPARATOR)
            if is_struct
            else F.col(name)
        ).alias(field.name)


def _rebuild_struct(schema: StructType, prefix: str) -> Column:
    any_not_null_sql = " OR ".join(
        f"{quoted(leaf.name)} IS NOT NULL" for leaf in _iter_leaves(schema, prefix)
    )
    return F.when(F.expr(any_not_null_sql), F.struct(*_rebuild_fields(schema, prefix)))


def drop_prefixed_columns(df: DataFrame, prefix: str = SYSTEM_PREFIX) -> DataFrame:
    """Drop the top-level columns that start with ``prefix``, so that previously loaded rows can be reloaded."""
    return df.drop(*(name for name in df.columns if name.startswith(prefix)))


def with_constant_columns(df: DataFrame, **constants: object) -> DataFrame:
    """Add constant columns, such as a job id. On load, they overwrite document fields of the same name."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})

"""Normalize records into root and child tables, infer their columns, and conform them to a schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from quayside.columns import (
    DOCUMENT,
    KEY_RANGE,
    LIST_IDX,
    LOAD_ID,
    PARENT_ID,
    ROOT_ID,
    ROUTE_ID,
    ROW_ID,
    SYSTEM_PREFIX,
)
from quayside.functions.names import SEPARATOR, normal_name, quoted
from quayside.functions.text import LOSSLESS_JSON_OPTIONS
from quayside.functions.times import format_iso_timestamp, to_instant
from quayside.operators.documents import explode_documents, select_cells, with_lineage
from quayside.operators.keyed import union_all
from quayside.operators.nested import split_nested_tables
from quayside.operators.profiling import infer_column_types, count_cells
from quayside.operators.schema import (
    SPARK_TYPES,
    VARIANT_MARKER,
    Schema,
    ObservedType,
    check_schema_size,
    collect_schema_rows,
    get_type_name,
)
from quayside.plans.spec import TableSpec
from quayside.runtime import materialize, repartition_small_input

_CELLS = "_ing_cells"
_SCHEMA_ENTRY_COLUMNS = (
    "table_name",
    "parent_table",
    "column_name",
    "value_type",
    "label",
)

# Maps (cell type, column type) to the type of the variant column that preserves the original value.
_ORIGINAL_TYPES = {("bigint", "double"): "bigint", ("timestamp", "timestamp"): "text"}


@dataclass
class NormalizedRecords:
    """Records split into table rows, before their columns are reconciled with the ``known`` schema.

    ``typed`` holds the flat tables built from the records' typed columns. ``documents`` holds the rows of all tables
    built from their JSON documents, if any; in that case the root table in ``typed`` also includes its document cells.
    """

    spec: TableSpec
    known: Schema
    typed: Mapping[str, DataFrame]
    documents: DataFrame | None

    def cell_counts(self, group_by: Sequence[str] = ()) -> DataFrame:
        """Return ``n_cells`` per table, column and value type, skipping typed columns that match the known schema."""
        count_dfs = [self._count_typed(table, group_by) for table in self.typed]
        if self.documents is not None:
            count_dfs.append(count_cells(self.documents, group_by))
        return union_all(count_dfs)

    def evolved_schema(self) -> Schema:
        """Return the known schema, evolved to accommodate these records."""
        new_column_types = defaultdict(set)
        for table, parent, column, value_type, _ in self._entries:
            if value_type and self.known.tables.get(table, {}).get(column) is None:
                new_column_types[table, parent, column].add(value_type)
        conflicts = {
            column: types
            for column, types in new_column_types.items()
            if len(types) > 1
        }
        resolved = [
            ObservedType(*column, data_type)
            for column, data_type in self._first_types(conflicts).items()
        ]
        observed = resolved + [ObservedType(*entry[:4]) for entry in self._entries]
        variants = self._originals(
            self.known.evolve(observed, self.spec.coerce_to_text)
        ).values()
        schema = self.known.evolve([*observed, *variants], self.spec.coerce_to_text)
        check_schema_size(sum(map(len, schema.tables.values())), self.spec.max_columns)
        return schema

    def tables(self, schema: Schema) -> dict[str, DataFrame]:
        """Return the root and child tables conformed to ``schema``.

        Each value goes to its base column or a variant column. Untyped columns are omitted.
        """
        table_names = dict.fromkeys(
            [self.spec.name, *(entry.table_name for entry in self._entries)]
        )
        return {name: self._fitted(name, schema) for name in table_names}

    @cached_property
    def _entries(self) -> list[Row]:
        return sorted(
            collect_schema_rows(
                self.cell_counts().select(*_SCHEMA_ENTRY_COLUMNS), self.spec.max_columns
            ),
            key=str,
        )

    def _originals(self, schema: Schema) -> dict[tuple[str, str], ObservedType]:
        """Return the variant columns that preserve values ``schema`` widens or parses, keyed by table and label."""
        variants = {}
        for table, parent, column, value_type, label in self._entries:
            if label and value_type and not self.spec.coerce_to_text:
                stored_type = schema.tables[table][
                    schema.column_for(table, column, value_type, coerce_to_text=False)
                ]
                if raw_type := _ORIGINAL_TYPES.get((value_type, stored_type)):
                    variants[table, label] = ObservedType(
                        table, parent, column + VARIANT_MARKER + raw_type, raw_type
                    )
        return variants

    def _count_typed(self, table: str, group_by: Sequence[str]) -> DataFrame:
        df = self.typed[table]
        known_types = self.known.tables.get(table, {})
        parent = max(
            (name for name in self.typed if table.startswith(name + SEPARATOR)),
            key=len,
            default="",
        )
        entry_exprs = ["struct(string(NULL), string(NULL), count(*))"] + [
            f"struct('{name}', if(count({quoted(name)}) > 0, '{data_type}', NULL), count({quoted(name)}))"
            for name, data_type in _get_column_types(df).items()
            if name not in known_types or known_types[name] != data_type
        ]
        return (
            df.groupBy(*group_by)
            .agg(
                F.expr(
                    f"CASE WHEN count(*) > 0 THEN array({', '.join(entry_exprs)}) END AS entries"
                )
            )
            .selectExpr(
                *group_by,
                f"'{table}' AS table_name",
                f"nullif('{parent}', '') AS parent_table",
                "inline(entries) AS (column_name, value_type, n_cells)",
                "string(NULL) AS label",
            )
        )

    def _first_types(self, conflicts: Mapping[tuple, set[str]]) -> dict[tuple, str]:
        """Resolve each new mixed-type column to its first value's type, or to the widest type without ``order_by``."""
        if not conflicts or not self.spec.order_by:
            return {
                key: "double" if types == {"bigint", "double"} else "text"
                for key, types in conflicts.items()
            }
        df = _filter_by_tables(self.documents, *{table for table, _, _ in conflicts})
        types_df = infer_column_types(df, F.col("order")).select(
            "table_name", "column_name", "data_type"
        )
        first_types = {
            (table, column): data_type
            for table, column, data_type in collect_schema_rows(
                types_df, self.spec.max_columns
            )
        }
        return {
            (table, parent, column): first_types[table, column]
            for table, parent, column in conflicts
        }

    def _rows(self, table: str) -> DataFrame:
        if table in self.typed:
            return self.typed[table]
        lineage_columns = [
            ROW_ID,
            PARENT_ID,
            ROOT_ID,
            LIST_IDX,
            *_get_inherited_columns(self.documents),
        ]
        return with_lineage(_filter_by_tables(self.documents, table)).selectExpr(
            *lineage_columns, f"cells AS {_CELLS}"
        )

    def _fitted(self, table: str, schema: Schema) -> DataFrame:
        df, target_types = self._rows(table), schema.tables.get(table, {})
        get_target = partial(
            schema.column_for, table, coerce_to_text=self.spec.coerce_to_text
        )
        source_types = _get_column_types(df)
        system_columns = [
            name for name in df.columns if name not in source_types and name != _CELLS
        ]
        document_entries = (
            entry
            for entry in self._entries
            if entry.table_name == table and entry.label
        )
        cells = {entry.label: entry for entry in document_entries if entry.value_type}
        if cells:
            df = df.withColumn(_CELLS, select_cells(_CELLS, cells)).select(
                "*", f"{_CELLS}.*"
            )

        mappings = [
            (name, get_target(name, data_type))
            for name, data_type in source_types.items()
            if data_type
        ]
        mappings += [
            (label, get_target(entry.column_name, entry.value_type))
            for label, entry in cells.items()
        ]
        for (variant_table, label), variant in self._originals(schema).items():
            mappings += (
                [(label, get_target(variant.column_name, variant.value_type))]
                if variant_table == table
                else []
            )
        sources, conversions = defaultdict(list), {}
        for source, target in mappings:
            # A plain cast between string and timestamp would depend on the session time zone.
            alias = f"{source} as {target}"
            if source in cells and target_types[target] == "timestamp":
                conversions[alias] = to_instant(F.col(source))
            elif (
                source_types.get(source) == "timestamp"
                and target_types.get(target) == "text"
            ):
                conversions[alias] = format_iso_timestamp(F.col(source))
            sources[target].append(quoted(alias if alias in conversions else source))
        cast_exprs = [
            f"CAST(coalesce({', '.join(sources[name])}) AS {SPARK_TYPES.get(data_type, data_type)}) AS {quoted(name)}"
            for name, data_type in target_types.items()
            if data_type and name in sources
        ]
        return (df.withColumns(conversions) if conversions else df).selectExpr(
            *cast_exprs, *system_columns
        )


def normalize_records(
    records: DataFrame, spec: TableSpec, known_schema: Schema
) -> NormalizedRecords:
    """Split records, which must have row and load ids, into root and child table rows.

    The records are materialized once here, so each table later reads only its own subset.
    """
    records, inherited_columns = _move_semi_structured_to_document(
        records
    ), _get_inherited_columns(records)
    if spec.partition_by:
        # Declare the partition columns up front: the table needs them even if its first load is empty.
        partition_types = {
            name: get_type_name(records.schema[name].dataType)
            for name in spec.partition_by
        }
        known_schema = known_schema.with_declared({spec.name: partition_types})
    if DOCUMENT not in records.columns:
        return NormalizedRecords(
            spec,
            known_schema,
            split_nested_tables(materialize(records), spec.name, inherited_columns),
            None,
        )
    has_arrays = any("array<" in data_type for _, data_type in records.dtypes)
    typed_tables = split_nested_tables(
        materialize(records) if has_arrays else records, spec.name, inherited_columns
    )
    input_df = repartition_small_input(typed_tables[spec.name]).select(
        ROW_ID,
        *inherited_columns,
        F.struct(*map(normal_name, spec.order_by or [ROW_ID])).alias("order"),
        F.expr(f"struct(* EXCEPT ({DOCUMENT})) AS record"),
        DOCUMENT,
    )
    record_if_root = F.when(F.col("parent_table").isNull(), F.col("record"))
    exploded_df = _normalize_documents(input_df, spec, records.columns).withColumn(
        "record", record_if_root
    )
    documents = materialize(exploded_df, ["table_hash"])
    root_df = _filter_by_tables(documents, spec.name).selectExpr(
        "record.*", f"cells AS {_CELLS}"
    )
    return NormalizedRecords(
        spec, known_schema, {**typed_tables, spec.name: root_df}, documents
    )


def infer_evolved_schema(
    records: DataFrame, spec: TableSpec, known_schema: Schema, order_by: Sequence[str]
) -> Schema:
    """Evolve the known schema to accommodate ``records`` without storing them.

    A new column takes the type of its first value in ``order_by`` order.
    """
    records = _move_semi_structured_to_document(records).withColumn(ROW_ID, F.lit(""))
    documents = None
    if DOCUMENT in records.columns:
        input_df = repartition_small_input(records).select(
            F.struct(*map(quoted, order_by)).alias("order"), DOCUMENT
        )
        documents = _normalize_documents(input_df, spec, records.columns, values=False)
    return NormalizedRecords(
        spec, known_schema, split_nested_tables(records, spec.name), documents
    ).evolved_schema()


def count_cells_per_load(
    records: DataFrame, spec: TableSpec, known_schema: Schema
) -> DataFrame:
    """Return ``n_cells`` per load, table, column and value type, without storing or decoding any values."""
    records = _move_semi_structured_to_document(records).withColumn(ROW_ID, F.lit(""))
    typed_tables = split_nested_tables(records, spec.name, [LOAD_ID])
    documents = None
    if DOCUMENT in records.columns:
        documents = _normalize_documents(
            records.select(LOAD_ID, DOCUMENT), spec, records.columns, values=False
        )
    return NormalizedRecords(spec, known_schema, typed_tables, documents).cell_counts(
        [LOAD_ID]
    )


def _normalize_documents(
    df: DataFrame, spec: TableSpec, record_columns: Sequence[str], values: bool = True
) -> DataFrame:
    """Explode JSON documents into table rows.

    Record columns override document fields of the same name, and system fields already in a document are dropped.
    """
    return explode_documents(
        df.fillna("{}", DOCUMENT),
        DOCUMENT,
        spec.name,
        values=values,
        detect_timestamps=spec.detect_timestamps,
        skip=frozenset(map(normal_name, record_columns)),
        skip_prefixes=(SYSTEM_PREFIX, *spec.drop_prefixes),
        reserved_prefixes=(SYSTEM_PREFIX,),
        strict=True,
    ).withColumn("table_hash", F.xxhash64("table_name"))


def _get_inherited_columns(df: DataFrame) -> list[str]:
    """Return the system columns that child rows inherit from their root row."""
    return [name for name in (ROUTE_ID, KEY_RANGE) if name in df.columns]


def _filter_by_tables(documents: DataFrame, *tables: str) -> DataFrame:
    hashes = ", ".join(f"xxhash64('{table}')" for table in tables)
    return documents.filter(
        F.expr(f"table_hash IN ({hashes})") & F.col("table_name").isin(*tables)
    )


def _is_semi_structured(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_is_semi_structured(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_semi_structured(data_type.elementType)
    return isinstance(data_type, (MapType, VariantType))


def _move_semi_structured_to_document(records: DataFrame) -> DataFrame:
    """Serialize columns containing maps or variants into the JSON document column, as they have no fixed schema."""
    column_names = [
        field.name for field in records.schema if _is_semi_structured(field.dataType)
    ]
    if not column_names:
        return records
    if DOCUMENT in records.columns:
        raise ValueError(
            f"records with a document cannot also have maps or variants: {', '.join(column_names)}"
        )
    document = F.to_json(
        F.struct(*map(quoted, column_names)),
        {**LOSSLESS_JSON_OPTIONS, "ignoreNullFields": "false"},
    )
    return records.withColumn(DOCUMENT, document).drop(*column_names)


def _get_column_types(df: DataFrame) -> dict[str, str | None]:
    return {
        field.name: get_type_name(field.dataType)
        for field in df.schema
        if not field.name.startswith(SYSTEM_PREFIX)
    }

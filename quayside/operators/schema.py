"""The inferred, versioned schema of a root table and its child tables, and the schema evolution rules."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import DataType, IntegralType

from quayside.functions.names import normal_name
from quayside.runtime import create_small_df

# Spark types for the five JSON value types. Other types from typed input, such as dates, keep their Spark names.
SPARK_TYPES = {
    "text": "string",
    "bigint": "bigint",
    "double": "double",
    "bool": "boolean",
    "timestamp": "timestamp",
}

# Variant columns are named <base column><marker><type>.
VARIANT_MARKER = "__v_"

# Default schema size limit. Exceeding it means data values are used as object keys, which no relational
# destination can store.
MAX_SCHEMA_ENTRIES = 50_000


class SchemaTooLargeError(ValueError):
    """Raised when a schema has too many entries to collect or broadcast."""


class ObservedType(NamedTuple):
    """A value type observed in a column.

    ``value_type`` is None for null values, and ``column_name`` is None for a row without cells.
    """

    table_name: str
    parent_table: str | None
    column_name: str | None
    value_type: str | None
    first_seen: int = 0


class SchemaChange(NamedTuple):
    """A type assignment to a column. ``change`` is ``new_table``, ``new_column``, ``typed`` or ``variant``."""

    table_name: str
    column_name: str
    change: str
    first_seen: int


def get_type_name(data_type: DataType) -> str | None:
    """Map a Spark data type to its schema type name."""
    if isinstance(data_type, IntegralType):
        return "bigint"
    spark_name = data_type.simpleString()
    return {"string": "text", "boolean": "bool", "float": "double", "void": None}.get(
        spark_name, spark_name
    )


def is_type_compatible(
    value_type: Column | str, data_type: Column | str
) -> Column | bool:
    """Check whether a ``value_type`` value can be stored in a ``data_type`` column.

    Equal types are compatible, integers widen to double, and any type converts to text. Accepts type names or columns.
    """
    return (
        (value_type == data_type)
        | (data_type == "text")
        | ((value_type == "bigint") & (data_type == "double"))
    )


def check_schema_size(n_entries: int, limit: int = MAX_SCHEMA_ENTRIES) -> None:
    """Raise ``SchemaTooLargeError`` if a schema is too large to collect or broadcast."""
    if n_entries > limit:
        raise SchemaTooLargeError(
            f"over {limit} columns: turn objects that are keyed by data into lists first"
        )


def collect_schema_rows(df: DataFrame, limit: int = MAX_SCHEMA_ENTRIES) -> list[Row]:
    """Collect a DataFrame with one row per column (or per column and type), raising if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    check_schema_size(len(rows), limit)
    return rows


@dataclass(frozen=True)
class Schema:
    """Tables and their ordered columns. A column whose type is None has only contained nulls and is not written.

    ``hints`` holds load metadata for consumers of the schema export, such as the primary key and write mode.
    """

    tables: Mapping[str, Mapping[str, str | None]] = field(default_factory=dict)
    parents: Mapping[str, str | None] = field(default_factory=dict)
    version: int = 0
    changes: tuple[SchemaChange, ...] = ()
    hints: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def from_columns(cls, columns_df: DataFrame, version: int = 1) -> Schema:
        """Build a schema from a DataFrame of ``column_id``, ``table_name``, ``column_name`` and ``data_type``."""
        tables: dict[str, dict[str, str | None]] = {}
        for row in sorted(
            collect_schema_rows(columns_df), key=lambda row: row.column_id
        ):
            tables.setdefault(row.table_name, {}).setdefault(
                row.column_name, row.data_type
            )
        return cls(tables, version=version)

    @classmethod
    def from_json(cls, json_str: str) -> Schema:
        """Deserialize a schema produced by ``to_json``."""
        parsed = json.loads(json_str)
        changes = tuple(SchemaChange(**change) for change in parsed["changes"])
        return cls(
            parsed["tables"],
            parsed["parents"],
            parsed["version"],
            changes,
            parsed["hints"],
        )

    def to_json(self) -> str:
        """Serialize the version, hash, hints, tables, parent links and this version's changes to JSON."""
        header = {
            "version": self.version,
            "version_hash": self.version_hash,
            "hints": self.hints,
        }
        changes = [change._asdict() for change in self.changes]
        return json.dumps(
            {
                **header,
                "tables": self.tables,
                "parents": self.parents,
                "changes": changes,
            },
            indent=2,
        )

    def to_columns(self, spark: SparkSession) -> DataFrame:
        """Return one row per column, with its position and its change in this version (``kept`` if unchanged)."""
        column_changes = {
            (entry.table_name, entry.column_name): (entry.change, entry.first_seen)
            for entry in self.changes
        }
        rows = [
            (
                table,
                column,
                data_type,
                *column_changes.get((table, column), ("kept", None)),
                position,
            )
            for table, columns in self.tables.items()
            for position, (column, data_type) in enumerate(columns.items())
        ]
        return create_small_df(
            spark,
            rows,
            "table_name string, column_name string, data_type string, change string, first_seen bigint, position int",
        )

    @property
    def version_hash(self) -> str:
        """An order-independent hash of the tables, columns and types."""
        return hashlib.sha256(
            json.dumps(self.tables, sort_keys=True).encode()
        ).hexdigest()

    def with_declared(
        self, declared_tables: Mapping[str, Mapping[str, str | None]]
    ) -> Schema:
        """Return a copy with the declared columns added. Existing types take precedence over declared ones."""
        tables = {name: dict(columns) for name, columns in self.tables.items()}
        for name, columns in declared_tables.items():
            existing = tables.setdefault(name, {})
            existing.update(
                {
                    column: existing.get(column) or data_type
                    for column, data_type in columns.items()
                }
            )
        return replace(self, tables=tables)

    def column_for(
        self, table: str, column: str, value_type: str, coerce_to_text: bool = True
    ) -> str:
        """Resolve a value's target column: ``column`` if compatible, else the variant ``<column>__v_<value type>``.

        If ``coerce_to_text`` is false, numbers and booleans are not stored in text columns, preserving their type.
        """
        data_type = self.tables.get(table, {}).get(column)
        preserve_type = (
            not coerce_to_text
            and data_type == "text"
            and value_type not in ("text", "timestamp")
        )
        if data_type is None or (
            is_type_compatible(value_type, data_type) and not preserve_type
        ):
            return column
        return self.column_for(
            table,
            f"{column}{VARIANT_MARKER}{normal_name(value_type)}",
            value_type,
            coerce_to_text,
        )

    def evolve(
        self, observations: Iterable[ObservedType], coerce_to_text: bool = True
    ) -> Schema:
        """Return the next schema version that accommodates ``observations``, or this schema if nothing changes.

        A new or untyped column takes its first observed type. Existing types and positions never change:
        new columns are appended, ordered by ``first_seen`` and name.
        """
        tables = {name: dict(columns) for name, columns in self.tables.items()}
        draft_schema = Schema(tables)
        parents = dict(self.parents)
        changes = []
        for table, parent, column, value_type, first_seen in observations:
            columns = tables.setdefault(table, {})
            parents.setdefault(table, parent)
            if column is None:
                continue
            target_column = (
                draft_schema.column_for(table, column, value_type, coerce_to_text)
                if value_type
                else column
            )
            if columns.setdefault(target_column) is None and value_type:
                columns[target_column] = value_type
                changes.append(
                    SchemaChange(
                        table,
                        target_column,
                        self._change(table, column, target_column),
                        first_seen,
                    )
                )
        if tables == self.tables:
            return self
        first_seen_by_column = {
            (change.table_name, change.column_name): change.first_seen
            for change in changes
        }
        for name, columns in tables.items():
            existing = self.tables.get(name, {})
            added = sorted(
                (first_seen_by_column.get((name, column), 0), column)
                for column in columns
                if column not in existing
            )
            tables[name] = {
                column: columns[column]
                for column in [*existing, *(column for _, column in added)]
            }
        return Schema(tables, parents, self.version + 1, tuple(changes))

    def _change(self, table: str, column: str, target_column: str) -> str:
        if target_column != column:
            return "variant"
        if table not in self.tables:
            return "new_table"
        return "typed" if column in self.tables[table] else "new_column"

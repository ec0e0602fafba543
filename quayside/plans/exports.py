"""Export schemas as JSON files for downstream consumers."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.columns import LIST_IDX, LOAD_ID, PARENT_ID, ROOT_ID, ROW_ID
from quayside.functions.names import SEPARATOR, normal_name
from quayside.operators.schema import VARIANT_MARKER, Schema
from quayside.plans import ledger
from quayside.sinks.dataset import Dataset
from quayside.storage import Storage

_SCHEMA_FILE_SUFFIX = ".schema.json"
_EXPORT_SCHEMA = """name string, version bigint, columns array<struct<
    table_name: string, column_name: string, data_type: string, parent_table: string, write_mode: string,
    primary_key: boolean, nullable: boolean, is_cursor: boolean, is_unique: boolean, links_to: string, role: string>>"""


def export_schema(dataset: Dataset, name: str, export_dir: str) -> str:
    """Write the latest schema to ``<export_dir>/<name>.v<version>.schema.json`` if absent, and return the path.

    The file contains the stored schema, the hashes of previous versions and a definition of every column. A column's
    ``role`` is ``data``, ``system``, ``variant``, ``parameter`` (supplied by the run rather than the record) or
    ``container`` (contained only nulls, where other records have an object or a list).
    """
    schema = ledger.stored_schema(dataset, name)
    storage = Storage(dataset.spark)
    path = f"{export_dir}/{name}.v{schema.version}{_SCHEMA_FILE_SUFFIX}"
    if not storage.is_present(path):
        versions_df = dataset.read(
            ledger.SCHEMA_VERSIONS_TABLE,
            "schema_name string, version bigint, version_hash string",
        )
        previous_versions = versions_df.filter(
            (F.col("schema_name") == name) & (F.col("version") < schema.version)
        ).collect()
        metadata = {
            "previous_hashes": [row.version_hash for row in sorted(previous_versions)],
            "columns": [*_iter_column_definitions(schema)],
        }
        storage.publish_text(
            path,
            json.dumps(
                {"name": name, **json.loads(schema.to_json()), **metadata}, indent=2
            ),
        )
    return path


def read_schema_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all schema files in ``export_dir`` into one row per column, with the schema's ``name`` and ``version``."""
    exports_df = spark.read.json(
        f"{export_dir}/*{_SCHEMA_FILE_SUFFIX}",
        _EXPORT_SCHEMA,
        multiLine=True,
        mode="FAILFAST",
    )
    return exports_df.select("name", "version", F.inline("columns"))


def _iter_column_definitions(schema: Schema) -> Iterator[dict[str, object]]:
    hints = schema.hints
    root_table = next(
        (table for table, parent in schema.parents.items() if parent is None), None
    )
    key_columns = set(map(normal_name, hints.get("primary_key", ())))
    cursor_column = hints.get("cursor") and normal_name(hints["cursor"])
    paths = [
        f"{table}{SEPARATOR}{column}".split(SEPARATOR)
        for table, columns in schema.tables.items()
        for column in columns
    ]
    container_paths = {
        *schema.tables,
        *(SEPARATOR.join(path[:depth]) for path in paths for depth in range(len(path))),
    }

    def get_column_role(table: str, column: str) -> str:
        if (
            VARIANT_MARKER in column
            and column.rpartition(VARIANT_MARKER)[0] in schema.tables[table]
        ):
            return "variant"
        if (
            schema.tables[table][column] is None
            and f"{table}{SEPARATOR}{column}" in container_paths
        ):
            return "container"
        return (
            "parameter"
            if table == root_table and column in hints.get("parameters", ())
            else "data"
        )

    for table, parent in schema.parents.items():
        foreign_keys = {PARENT_ID: parent, ROOT_ID: root_table} if parent else {}
        system_columns = dict.fromkeys([ROW_ID, *foreign_keys], "text") | (
            {LIST_IDX: "bigint"} if parent else {LOAD_ID: "text"}
        )
        for column, data_type in {**schema.tables[table], **system_columns}.items():
            is_primary_key = table == root_table and column in key_columns
            yield {
                "table_name": table,
                "column_name": column,
                "data_type": data_type,
                "parent_table": parent,
                "write_mode": hints.get("mode") if table == root_table else None,
                "primary_key": is_primary_key,
                "nullable": not is_primary_key and column not in system_columns,
                "is_cursor": table == root_table and column == cursor_column,
                "is_unique": column == ROW_ID,
                "links_to": foreign_keys.get(column),
                "role": (
                    "system"
                    if column in system_columns
                    else get_column_role(table, column)
                ),
            }

"""Interfaces that a load destination must implement."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.names import quoted
from quayside.functions.times import to_instant
from quayside.operators.schema import get_type_name


@dataclass(frozen=True)
class Change:
    """A change to one table: delete rows, then insert ``rows``, creating the table or evolving its schema as needed.

    The first column of ``evict`` is the delete key: stored rows that match it are deleted. ``truncate`` deletes all rows.
    ``partition_by`` sets the partition columns for file destinations. If ``evict`` also has those columns, only the
    matching partitions are scanned, and ``evicts_partitions`` drops them entirely. Databases enforce NOT NULL on the
    ``required`` columns.
    """

    table: str
    rows: DataFrame | None = None
    evict: DataFrame | None = None
    truncate: bool = False
    partition_by: tuple[str, ...] = ()
    evicts_partitions: bool = False
    required: tuple[str, ...] = ()


class Dataset(ABC):
    """A group of tables that are committed together. Supports one writer at a time."""

    spark: SparkSession
    has_partitions = False

    @abstractmethod
    def tables(self) -> list[str]:
        """Return the physical names of all existing tables."""

    @abstractmethod
    def scan(self, table: str, within: DataFrame | None = None) -> DataFrame:
        """Read an existing table with its stored schema. Partitions that match no row of ``within`` may be pruned."""

    @abstractmethod
    def commit(self, changes: Sequence[Change]) -> None:
        """Apply one change per table, in order. If interrupted, nothing is applied or ``recover`` applies the rest."""

    def recover(self) -> None:
        """Complete an interrupted commit. Writers call this before reading the output of previous loads."""

    def columns(self, table: str) -> list[str]:
        """Return the physical column names of an existing table."""
        return self.scan(table).columns

    def stored_name(self, name: str) -> str:
        """Return the physical name of a table or column in this dataset."""
        return name

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.stored_name(table) in self.tables()

    def read(
        self, table: str, schema: str | StructType, within: DataFrame | None = None
    ) -> DataFrame:
        """Read a table with the given schema, regardless of the schema inferred when it was written.

        Each column is coalesced from the stored columns of the requested type, including variant columns. Doubles
        also accept integers, and timestamps are also parsed from a text column. Missing columns are read as null,
        and a missing table as an empty DataFrame.
        """
        target_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        df = (
            self.scan(table, within)
            if self.has_table(table)
            else self.spark.range(0).drop("id").limit(0)
        )
        stored_types = {
            field.name: get_type_name(field.dataType) for field in df.schema
        }
        select_exprs = []
        for field in target_schema:
            target_type = get_type_name(field.dataType)
            compatible_types = (
                [target_type, "bigint"] if target_type == "double" else [target_type]
            )
            candidate_names = map(
                self.stored_name,
                [
                    field.name,
                    *(f"{field.name}__v_{type_name}" for type_name in compatible_types),
                ],
            )
            source_columns = [
                quoted(name)
                for name in candidate_names
                if stored_types.get(name) in compatible_types
            ] or ["NULL"]
            value = F.expr(
                f"CAST(coalesce({', '.join(source_columns)}) AS {field.dataType.simpleString()})"
            )
            if (
                target_type == "timestamp"
                and stored_types.get(name := self.stored_name(field.name)) == "text"
            ):
                value = F.coalesce(value, to_instant(F.col(name)))
            select_exprs.append(value.alias(field.name))
        return df.select(*select_exprs)


class Destination(Protocol):
    """A storage backend that contains datasets."""

    def dataset(self, name: str) -> Dataset:
        """Return the named dataset, which is created on its first commit."""

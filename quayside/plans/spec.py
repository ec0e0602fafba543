"""Table configuration: write mode, keys, partitioning and schema evolution options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from quayside.functions.names import normal_name
from quayside.operators.contracts import Contract
from quayside.operators.schema import MAX_SCHEMA_ENTRIES

WRITE_MODES = ("append", "replace", "merge")


@dataclass(frozen=True)
class TableSpec:
    """Configuration for a root table and, implicitly, its child tables.

    Attributes:
        name: The root table name, normalized on construction.
        mode: ``append`` adds rows, ``replace`` overwrites the whole table or a route, and ``merge`` upserts by key.
        primary_key: The columns, or top-level document fields, that identify a record. Required for a merge.
        order_by: Columns that uniquely order the records of a load by arrival. Deduplication keeps the last record
            per key, and a new column takes the type of its first value.
        keep_newer: In a merge, update a stored row only if it sorts before the incoming row in ``order_by``.
        route_by: Columns that split the table into routes (logical partitions), such as one per parameter set.
        partition_by: Columns by which a file destination partitions the root table.
        range_by: A primary key column by which a file destination range-partitions a merged table and its child
            tables, so that a merge reads and rewrites only the ranges in its batch. The range settings are fixed by
            the first load.
        range_width: The minimum width of a numeric range, or ``month`` for a date key.
        contract: The schema contract, which defines the schema changes that fail a load.
        columns: Declared column types, keyed by table and column.
        judge_by_declared: Enforce the contract only against the declared ``columns``, ignoring columns added by
            earlier loads.
        max_columns: The maximum number of columns across the root and child tables. A mixed-type column counts once
            per type. If loads would exceed the limit, the widest of them fail.
        infer_from_superseded: Include records superseded in a merge in schema inference, at the cost of one extra
            pass over them.
        detect_timestamps: Infer ISO date-time strings in documents as timestamps.
        coerce_to_text: Cast numbers and booleans to text when the target column is text. If false, original values
            are preserved: these go to variant columns, as do copies of widened integers and parsed date-times.
        drop_prefixes: Drop top-level document fields with these prefixes, such as another tool's system fields.
        notes: Additional hints to store with the saved schema.
        group_routes: In a file destination, hash replaced routes into 256 buckets instead of using one directory
            per route. This suits many small routes, but a load also rewrites the other routes in the buckets it
            touches.
    """

    name: str
    mode: str = "append"
    primary_key: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    keep_newer: bool = False
    route_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    range_by: str | None = None
    range_width: int | str = 2**20
    contract: Contract = Contract()
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    judge_by_declared: bool = False
    max_columns: int = MAX_SCHEMA_ENTRIES
    infer_from_superseded: bool = False
    detect_timestamps: bool = True
    coerce_to_text: bool = True
    drop_prefixes: tuple[str, ...] = ()
    notes: Mapping[str, object] = field(default_factory=dict)
    group_routes: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", normal_name(self.name))
        if self.mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {self.mode!r}")
        if self.mode == "merge" and not self.primary_key:
            raise ValueError("a merge needs a primary_key")
        if self.keep_newer and not self.order_by:
            raise ValueError("keep_newer needs order_by")
        if (
            self.range_by
            and self.mode == "merge"
            and self.range_by not in self.primary_key
        ):
            raise ValueError(
                "range_by must be part of the primary_key, so that a row never changes its folder"
            )

    @property
    def hints(self) -> dict[str, object]:
        """Table-level metadata included in the exported schema."""
        key_hints = {
            "primary_key": list(self.primary_key),
            "route_by": list(self.route_by),
        }
        return {
            "mode": self.mode,
            **key_hints,
            "frozen": self.contract.frozen_rules,
            **self.notes,
        }

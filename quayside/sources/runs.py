"""Shared run helpers. A run is one parameter set of a source plus a start time; a source reads all runs in one scan."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.columns import PAGE, POSITION, RUN_ID, STARTED_AT
from quayside.runtime import materialize

RUN_ORDER = ("started_at", "run_id")

# Sort key for record arrival order. It also uniquely identifies a record.
ARRIVAL_ORDER = (STARTED_AT, RUN_ID, PAGE, POSITION)


class ExtractResult(NamedTuple):
    """Output of a source: every run with its ``failure`` (null on success), and the records of the successful runs."""

    runs: DataFrame
    records: DataFrame

    def materialized(self) -> ExtractResult:
        """Return this result with its records materialized, for jobs that read them more than once."""
        return MaterializedExtractResult(self.runs, materialize(self.records))


class MaterializedExtractResult(ExtractResult):
    """An extract result whose records are backed by materialized data and need not be materialized again."""

    def materialized(self) -> ExtractResult:
        return self


def filter_runs_by_source(runs: DataFrame, source_name: str) -> DataFrame:
    """Return the runs with the given ``source_name``."""
    return runs.filter(F.col("source_name") == source_name)


def arrival_columns(page: Column | None = None) -> list[Column]:
    """Build the ``ARRIVAL_ORDER`` columns from ``started_at``, ``run_id`` and ``position``. ``page`` defaults to 1."""
    columns = (
        F.col("started_at"),
        F.col("run_id"),
        F.lit(1) if page is None else page,
        F.col("position"),
    )
    return [
        column.alias(name) for column, name in zip(columns, ARRIVAL_ORDER, strict=True)
    ]

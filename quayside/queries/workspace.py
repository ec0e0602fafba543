"""Input tables and scratch output datasets for the queries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import to_instant
from quayside.operators.schema import Schema
from quayside.runtime import is_local, new_scratch_path, repartition_small_input
from quayside.sinks.database import Database, DatabaseDataset
from quayside.sinks.dataset import Change
from quayside.sinks.files import FileDataset
from quayside.sources.runs import filter_runs_by_source
from quayside.storage import Storage

RESPONSE_TABLES = {
    "issues": "issue_pages",
    "indicators": "indicator_pages",
    "trends": "trend_responses",
}

# Cutoff date for jobs that split a table into an initial load and a second load.
SECOND_LOAD_START_DATE = "2026-04-01"

# Must point to a database server on a cluster, since an embedded database is visible to only one process.
JDBC_URL_CONFIG_KEY = "spark.quayside.jdbc.url"

_CLEAN_SHUTDOWN_SQLSTATE = "08006"


@dataclass(frozen=True)
class InputTables:
    """Reader for a folder that contains one Parquet table per type of raw input."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def runs(self, source: str) -> DataFrame:
        """Read the runs of a source: ``issues``, ``indicators`` or ``trends``."""
        return filter_runs_by_source(self.table("source_runs"), source)

    def responses(self, source: str) -> DataFrame:
        """Read a source's recorded responses."""
        return self.table(RESPONSE_TABLES[source])

    def recorded(self, source: str) -> tuple[DataFrame, DataFrame]:
        """Read a source's runs and their responses."""
        return self.runs(source), self.responses(source)

    def deliveries(self) -> DataFrame:
        """Read the typed issue deliveries."""
        return self.table("issue_versions")

    def payloads(self) -> DataFrame:
        """Read the listing payloads, repartitioning small inputs for parsing."""
        return repartition_small_input(self.table("listing_records"))

    def lines(self) -> DataFrame:
        """Read the landed lines, repartitioning small inputs for parsing."""
        return repartition_small_input(self.table("landed_lines"))

    def stored_schema(self) -> Schema:
        """Read the listing schema that was stored before the payloads arrived."""
        return Schema.from_columns(self.table("stored_columns"))


def before(column: str, day: str) -> Column:
    """Return a predicate that is true where ``column`` is before the start of ``day`` in UTC."""
    return F.col(column) < to_instant(F.lit(f"{day}T00:00:00Z"))


def split_into_two_loads(df: DataFrame, timestamp_column: str) -> dict[str, DataFrame]:
    """Split ``df`` into load ``1`` (before ``SECOND_LOAD_START_DATE``) and load ``2`` (on or after it)."""
    is_first_load = before(timestamp_column, SECOND_LOAD_START_DATE)
    return {"1": df.filter(is_first_load), "2": df.filter(~is_first_load)}


def create_file_dataset(
    spark: SparkSession, name: str, file_format: str = "parquet"
) -> FileDataset:
    """Create an empty dataset in the shared scratch folder."""
    return FileDataset(spark, new_scratch_path(spark, name), file_format)


def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` of a new dataset, and read it back."""
    dataset = create_file_dataset(df.sparkSession, name)
    dataset.commit([Change(name, df)])
    return dataset.scan(name)


@contextmanager
def new_database(
    spark: SparkSession, name: str, staging_layout: str = "%s_staging"
) -> Iterator[DatabaseDataset]:
    """Yield an empty dataset on the configured server, or else in an embedded Derby database closed on exit."""
    if url := spark.conf.get(JDBC_URL_CONFIG_KEY, None):
        yield Database(spark, url, staging_layout=staging_layout).dataset(
            f"{name}_{uuid.uuid4().hex[:8]}"
        )
        return
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database: set {JDBC_URL_CONFIG_KEY} to a server's URL"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    scheme, _, path = (
        Storage(spark).qualify(new_scratch_path(spark, "database")).partition(":")
    )
    url = (
        f"jdbc:derby:{path}"
        if scheme == "file"
        else f"jdbc:derby:memory:{uuid.uuid4()}"
    )
    close_action = "shutdown" if scheme == "file" else "drop"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, staging_layout=staging_layout).dataset(name)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};{close_action}=true")
        except Py4JJavaError as exc:
            # Derby reports a successful shutdown by raising an exception.
            if exc.java_exception.getSQLState() != _CLEAN_SHUTDOWN_SQLSTATE:
                raise

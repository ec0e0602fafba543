"""Spark session configuration tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Splits skewed join partitions even when that introduces an extra shuffle.
FORCE_SKEW_JOIN_CONFIG_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_CONFIG_KEY: "true",
    # Every load runs the same set of many small plans. These two settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_CONFIG_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def build_session(
    app_name: str = "quayside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block keep the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Use one file listing task per core, unless already configured. Spark's default is one task per path."""
    if spark.conf.get(_LISTING_PARALLELISM_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(
        _LISTING_PARALLELISM_CONFIG_KEY, spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_CONFIG_KEY)

"""Run an end-to-end ingestion job from a TOML config file. See ``examples`` for a sample config for each job."""

from __future__ import annotations

import argparse
import logging
import os
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import normal_name
from quayside.plans import indicators, issues, ledger, trends
from quayside.plans.exports import export_schema
from quayside.plans.runner import pending_runs, start_runs
from quayside.runtime import temporary_steps
from quayside.session import build_session
from quayside.sinks import Database, Dataset, FileStore
from quayside.sinks.database import DatabaseDataset
from quayside.sources import apis
from quayside.sources.http import ApiConfig
from quayside.sources.issues import CURSOR

logger = logging.getLogger(__name__)

MAX_LOGGED_FAILURES = 20


@dataclass(frozen=True)
class JobConfig:
    """Job configuration loaded from a TOML file.

    Attributes:
        job: ``issues``, ``indicators``, ``trends`` or ``landed_files``.
        dataset: The database schema or subdirectory to write to.
        destination: ``folder`` and ``format``, or ``user``, ``password_variable`` and the fields of ``Database``.
        raw_folder: The directory for raw responses and archives or, for ``landed_files``, the input directory.
        parameter_sets: One TOML table of options per run.
        api: The fields of ``ApiConfig``.
        options: Extra keyword arguments for the job's load function, such as ``mode``.
        schema_folder: The directory to export each schema version to.
    """

    job: str
    dataset: str
    destination: Mapping[str, Any]
    raw_folder: str
    parameter_sets: Sequence[Mapping[str, Any]] = ()
    api: Mapping[str, Any] = field(default_factory=dict)
    options: Mapping[str, Any] = field(default_factory=dict)
    schema_folder: str | None = None

    def __post_init__(self) -> None:
        if self.job not in _JOBS:
            raise ValueError(f"job must be one of {sorted(_JOBS)}, not {self.job!r}")

    @classmethod
    def read(cls, path: Path) -> JobConfig:
        """Parse a job config file."""
        return cls(**tomllib.loads(path.read_text()))

    @property
    def landing(self) -> str:
        """The landing directory for fetched API responses."""
        return f"{self.raw_folder}/responses"

    def open_dataset(self, spark: SparkSession) -> Dataset:
        """Open the destination dataset. The database password is read from the environment, never from the file."""
        settings = dict(self.destination)
        if "folder" in settings:
            return FileStore(
                spark, settings["folder"], settings.get("format", "parquet")
            ).dataset(self.dataset)
        properties = dict(settings.pop("properties", {}))
        if "user" in settings:
            properties["user"] = settings.pop("user")
        if "password_variable" in settings:
            properties["password"] = os.environ[settings.pop("password_variable")]
        return Database(spark, properties=properties, **settings).dataset(self.dataset)


def _run_issues_job(
    config: JobConfig, dataset: Dataset, started_at: datetime
) -> DataFrame:
    runs = start_runs(dataset.spark, config.parameter_sets, issues.OPTIONS, started_at)
    api_config = ApiConfig(**{"retry_waits": apis.PAGE_RETRY_DELAYS, **config.api})
    responses = apis.fetch_issues(
        pending_runs(runs, issues.TABLE, dataset, CURSOR), api_config, config.landing
    )
    options = {"apply_cap": True, **config.options}
    return issues.load_issue_pages(
        runs, responses, dataset, f"{config.raw_folder}/archive", **options
    )


def _run_indicators_job(
    config: JobConfig, dataset: Dataset, started_at: datetime
) -> DataFrame:
    runs = start_runs(
        dataset.spark, config.parameter_sets, indicators.OPTIONS, started_at
    )
    api_config = ApiConfig(**{"retry_waits": apis.PAGE_RETRY_DELAYS, **config.api})
    responses = apis.fetch_indicators(
        pending_runs(runs, indicators.TABLE, dataset), api_config, config.landing
    )
    archive = FileStore(dataset.spark, config.raw_folder).dataset("archive")
    return indicators.load_indicator_pages(
        runs, responses, dataset, archive, **config.options
    )


def _run_trends_job(
    config: JobConfig, dataset: Dataset, started_at: datetime
) -> DataFrame:
    runs = start_runs(dataset.spark, config.parameter_sets, trends.OPTIONS, started_at)
    api_config = ApiConfig(**{"retry_waits": apis.TIMELINE_RETRY_DELAYS, **config.api})
    responses = apis.fetch_timelines(
        pending_runs(runs, trends.TABLE, dataset), api_config, config.landing
    )
    return trends.load_timelines(runs, responses, dataset, **config.options)


def _run_landed_files_job(
    config: JobConfig, dataset: Dataset, started_at: datetime
) -> DataFrame:
    folders = [
        normal_name(f"{params['country_code']}_{params['indicator_code']}")
        for params in config.parameter_sets
    ]
    run_name = started_at.isoformat()
    report = indicators.load_landed_folders(
        config.raw_folder, dataset, run_name, folders or None, **config.options
    )
    if isinstance(dataset, DatabaseDataset):
        dataset.expose_routes(indicators.TABLE, "table_name")
    return report


_JOBS: dict[str, tuple[str, Callable[[JobConfig, Dataset, datetime], DataFrame]]] = {
    "issues": (issues.TABLE, _run_issues_job),
    "indicators": (indicators.TABLE, _run_indicators_job),
    "trends": (trends.TABLE, _run_trends_job),
    "landed_files": (indicators.TABLE, _run_landed_files_job),
}


def run_job(
    spark: SparkSession,
    config: JobConfig,
    started_at: datetime | None = None,
    reset: bool = False,
) -> int:
    """Run a job for each of its parameter sets and return the number of failed runs."""
    table, job_fn = _JOBS[config.job]
    dataset = config.open_dataset(spark)
    started_at = started_at or datetime.now(UTC)
    logger.info(
        "starting job %s; repeat its unfinished runs with --started-at %s",
        config.job,
        started_at.isoformat(),
    )
    with temporary_steps(spark):
        if reset:
            ledger.reset_bookmarks(dataset, table, CURSOR)
        report = job_fn(config, dataset, started_at)
        n_runs, n_rows, n_failed = report.agg(
            F.count("*"), F.sum("n_rows"), F.count("failure")
        ).first()
        for name, _, failure in (
            report.filter("failure IS NOT NULL").take(MAX_LOGGED_FAILURES)
            if n_failed
            else []
        ):
            logger.error("%s failed: %s", name, failure)
    if config.schema_folder:
        logger.info(
            "schema exported to %s", export_schema(dataset, table, config.schema_folder)
        )
    logger.info(
        "%d runs wrote %d rows and %d failed; all are in the table %s",
        n_runs,
        n_rows or 0,
        n_failed,
        ledger.LOADS_TABLE,
    )
    return n_failed


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code, which is 1 if any parameter set failed."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Run an ingestion job."
    )
    parser.add_argument("job_file", type=Path, help="the job's TOML file")
    parser.add_argument(
        "--reset",
        action="store_true",
        help="forget the bookmarks first; no table is emptied",
    )
    parser.add_argument(
        "--started-at",
        type=_parse_utc_timestamp,
        help="repeat the unfinished runs of the call that began then",
    )
    parser.add_argument("--log-file", type=Path, help="also write the log to this file")
    args = parser.parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(args.log_file)] if args.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("quayside").setLevel(logging.INFO)
    config = JobConfig.read(args.job_file)
    return int(
        run_job(
            build_session(f"quayside {config.job}"), config, args.started_at, args.reset
        )
        > 0
    )

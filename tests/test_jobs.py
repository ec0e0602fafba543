"""End-to-end job tests across multiple runs: incremental loads, reruns and reporting."""

import json
import weakref
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from quayside import cli
from quayside.plans import ledger
from quayside.queries.workspace import InputTables, before
from quayside.runtime import create_small_df
from quayside.sources.issues import CURSOR
from quayside.streaming.loads import append_landed_stream
from tests.support import fake_apis
from tests.support.comparing import rows
from tests.support.odd_inputs import at

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def handmade(spark, built_inputs):
    return InputTables(spark, str(built_inputs / "handmade"))


def example(name, tmp_path, **overrides):
    """Load an example job config that uses the fake APIs and writes to ``tmp_path``."""
    api = {
        "base_url": "https://api.example",
        "transport": fake_apis.serve,
        "requests_per_second": 10_000,
        "workers": 2,
    }
    folders = {
        "raw_folder": str(tmp_path / "raw"),
        "schema_folder": str(tmp_path / "schemas"),
    }
    config = cli.JobConfig.read(EXAMPLES_DIR / f"{name}.toml")
    return replace(
        config,
        **{
            "api": api,
            "destination": {"folder": str(tmp_path), "format": "json"},
            **folders,
            **overrides,
        },
    )


def test_issue_job_resumes_from_bookmark_until_reset(spark, tmp_path):
    config = example("issues_to_database", tmp_path)
    dataset = config.open_dataset(spark)
    limited_config = replace(
        config,
        parameter_sets=[{**config.parameter_sets[0], "per_page": 2, "max_records": 2}],
    )
    for day, (job, reset) in enumerate(
        [(limited_config, False), (config, False), (config, False), (config, True)], 1
    ):
        assert cli.run_job(spark, job, at(2, day), reset) == 0
    assert [
        n_rows
        for _, n_rows in rows(
            ledger.read_load_attempts(dataset, "issues"), "load_id", "n_rows"
        )
    ] == [2, 5, 1, 5]
    assert rows(dataset.scan("issues__labels"), "value") == [
        (day,) for day in range(1, 6)
    ]
    assert rows(ledger.saved_bookmarks(dataset, "issues", CURSOR)) == [
        ("example/editor", at(1, 5))
    ]
    assert len(list(tmp_path.glob("raw/archive/202602/*.jsonl.gz"))) == 4
    assert (tmp_path / "schemas/issues.v1.schema.json").exists()


def test_indicators_are_staged_as_files_and_loaded_into_database(
    spark, tmp_path, database
):
    fetch_config = example("indicators_to_files", tmp_path)
    unknown_params = {"country_code": "missing", "indicator_code": "X"}
    assert (
        cli.run_job(
            spark,
            replace(
                fetch_config,
                parameter_sets=[*fetch_config.parameter_sets, unknown_params],
            ),
        )
        == 1
    )
    assert cli.run_job(spark, fetch_config) == 0

    job_file = tmp_path / "reload.toml"
    job_file.write_text(f"""job = "landed_files"
            dataset = "{database.name}"
            raw_folder = "{tmp_path}/statistics/indicators"
            destination = {{ url = "{database.database.url}" }}""")
    assert cli.main([str(job_file)]) == 0
    assert rows(
        database.scan("indicators").groupBy("table_name", "job_id").count()
    ) == [
        ("xa_ec_out_cd", 2, 40),
        ("xa_pp_head_totl", 2, 40),
    ]
    merge_config = replace(
        cli.JobConfig.read(job_file),
        options={"mode": "merge"},
        parameter_sets=[fetch_config.parameter_sets[0], unknown_params],
    )
    assert cli.run_job(spark, merge_config) == 1
    assert [
        database.scan(view).count() for view in ("xa_ec_out_cd", "xa_pp_head_totl")
    ] == [20, 40]
    assert rows(database.scan("indicators").groupBy("table_name").count()) == [
        ("xa_ec_out_cd", 20),
        ("xa_pp_head_totl", 40),
    ]


def test_trend_job_requests_date_range_and_overwrites_overlap(spark, tmp_path):
    config = example("trends_to_database", tmp_path)
    overlap_config = replace(
        config,
        parameter_sets=[
            {**config.parameter_sets[0], "days_overlap": 1, "tz_offset": 7}
        ],
    )
    assert (
        cli.run_job(spark, config, at(3, 1))
        == cli.run_job(spark, overlap_config, at(3, 2))
        == 0
    )
    dataset = config.open_dataset(spark)
    assert rows(dataset.scan("trends"), "date") == [
        ("2025-09-02",),
        ("2026-03-01",),
        ("2026-03-02",),
    ]
    assert rows(dataset.scan("trends__values").groupBy("extracted_value").count()) == [
        (-120, 3),
        (7, 6),
    ]

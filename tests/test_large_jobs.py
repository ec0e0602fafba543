"""End-to-end jobs pass large strings to Python workers in small batches. All pages and listings are synthetic."""

import json

import pytest

from quayside import runtime
from quayside.queries import audits, schema_drift, streams
from tests.support import odd_inputs
from tests.support.comparing import rows
from tests.support.odd_inputs import at

RUNS, LISTINGS, NOTE = 100, 300, "x" * 60_000


@pytest.fixture(scope="module")
def long_texts(tmp_path_factory, sample_root):
    observation = f"<wb:data><wb:date>2020</wb:date><wb:note>{NOTE}</wb:note></wb:data>"
    xml_page = f'<wb:data total="1">{observation}</wb:data>'
    json_page = json.dumps(
        [{"id": 1, "updated_at": "2026-02-01T00:00:00Z", "note": NOTE}]
    )
    listings = [
        json.dumps({"id": f"a{n:03}", "note": NOTE, "images": [{"id": n}]})
        for n in range(LISTINGS)
    ]
    response = dict(page=1, attempt=1, fetched_at=at(3, 1), http_status=200)
    indicator_run = dict(
        source_name="indicators",
        started_at=at(3, 1),
        country_code="XA",
        indicator_code="B",
    )
    issue_run = dict(source_name="issues", started_at=at(3, 1), repository="a/b")
    tables = {
        "source_runs": [
            dict(indicator_run if n < RUNS else issue_run, run_id=n)
            for n in range(2 * RUNS)
        ],
        "indicator_pages": [
            dict(response, response_id=n, run_id=n, body=xml_page) for n in range(RUNS)
        ],
        "issue_pages": [
            dict(response, response_id=n, run_id=RUNS + n, body=json_page)
            for n in range(RUNS)
        ],
        "trend_responses": [],
        "listing_records": [
            dict(record_id=n, load_id=1, fetched_at=at(3, 1), payload=listing)
            for n, listing in enumerate(listings)
        ],
        "stored_columns": [
            dict(
                column_id=1,
                table_name="listings",
                column_name="note",
                data_type="bigint",
            )
        ],
    }
    tables_dir = tmp_path_factory.mktemp("long") / "tables"
    odd_inputs.write(tables, tables_dir, like=sample_root / "sf0.001")
    return str(tables_dir)


@pytest.fixture(autouse=True)
def read_as_large_input(monkeypatch):
    monkeypatch.setattr(runtime, "_SMALL_BYTES_PER_CORE", 0)


def test_source_freshness_handles_large_pages(spark, long_texts, small_workers):
    freshness_df = audits.source_freshness(spark, long_texts)
    assert rows(freshness_df, "source_name", "n_complete") == [
        ("indicators", RUNS),
        ("issues", RUNS),
    ]


def test_extract_completeness_counts_records_in_large_pages(
    spark, long_texts, small_workers
):
    assert (
        rows(audits.extract_completeness(spark, long_texts), "n_records", "verdict")
        == [(1, "match")] * RUNS
    )


def test_quarantines_large_listings_with_type_mismatch(
    spark, long_texts, small_workers
):
    quarantined_df = schema_drift.quarantine_bad_records(spark, long_texts)
    assert (
        rows(quarantined_df, "reason", "detail")
        == [("data_type", "listings.note")] * LISTINGS
    )


def test_detects_schema_drift_in_stream_of_large_listings(
    spark, long_texts, small_workers
):
    drift_df = streams.stream_schema_drift(spark, long_texts).filter(
        "column_name = 'note'"
    )
    assert rows(drift_df, "drift", "n_cells") == [("new_type", LISTINGS)]

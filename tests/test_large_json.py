"""Tests for valid JSON that exceeds the default limits of Spark's parser. All data is synthetic."""

import json

import pytest

from quayside.functions.json_values import with_parsed_json
from quayside.operators.documents import explode_documents
from quayside.queries import normal_form, scans, schema_drift
from quayside.runtime import create_small_df
from quayside.sources.indicators import KEY_COLUMN
from tests.support import odd_inputs
from tests.support.comparing import rows
from tests.support.odd_inputs import at

LONG_STRING_LENGTH = 21_000_000
NESTING_DEPTH = 1_200


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sample_root):
    payloads = [
        json.dumps({"id": "long", "title": "x" * LONG_STRING_LENGTH}),
        '{"id": "deep", "title": "t", "a": '
        + '{"a": ' * NESTING_DEPTH
        + "1"
        + "}" * (NESTING_DEPTH + 1),
        json.dumps({"id": "cut", "title": "x" * 5000})[:-1],
        "[" * 200_000 + "]" * 200_000,
    ]
    page = json.dumps([{"id": 1, "title": "x" * LONG_STRING_LENGTH}])
    tables = {
        "listing_records": [
            {
                "record_id": record_id,
                "load_id": 1,
                "fetched_at": at(1, 1),
                "payload": payload,
            }
            for record_id, payload in enumerate(payloads)
        ],
        "stored_columns": [],
        "source_runs": [
            {
                "run_id": 1,
                "source_name": "issues",
                "started_at": at(1, 1),
                "repository": "a/b",
            }
        ],
        "issue_pages": [
            dict(
                response_id=1,
                run_id=1,
                page=1,
                attempt=1,
                fetched_at=at(1, 1),
                http_status=200,
                body=page,
            )
        ],
    }
    tables_dir = tmp_path_factory.mktemp("large") / "tables"
    odd_inputs.write(tables, tables_dir, like=sample_root / "sf0.001")
    return str(tables_dir)


def test_preserves_all_cells_of_large_and_deeply_nested_listings(spark, folder):
    cells_df = normal_form.normalize_any_depth(spark, folder).filter(
        "column_name <> 'id'"
    )
    assert rows(
        cells_df.selectExpr(
            "length(column_name)", "coalesce(length(text_value), bigint_value)"
        )
    ) == [(5, 1), (5, LONG_STRING_LENGTH), (1 + 3 * NESTING_DEPTH, 1)]


def test_only_malformed_json_is_quarantined_as_unreadable(spark, folder):
    quarantined_df = schema_drift.quarantine_bad_records(spark, folder)
    assert rows(quarantined_df, "record_id", "reason") == [
        (2, "unreadable"),
        (3, "too_deep"),
    ]


def test_reads_page_with_long_string_value(spark, folder):
    assert rows(
        scans.paged_json_scan(spark, folder).selectExpr("id", "length(title)")
    ) == [(1, LONG_STRING_LENGTH)]


def make_large_payloads_df(spark, suffix):
    payload_expr = f"""concat('{{"id":"', id, '","note":"', repeat('x', 10000), '{suffix}') AS payload"""
    return spark.range(1000, numPartitions=1).selectExpr("id", payload_expr)


def test_explodes_large_documents_in_small_batches(spark, small_workers):
    exploded_df = explode_documents(make_large_payloads_df(spark, '"}'), "payload", "t")
    actual = exploded_df.selectExpr(
        "id", "cells['id:text']", "length(cells['note:text'])"
    ).collect()
    assert sorted(actual) == [(n, str(n), 10_000) for n in range(1000)]


def test_reparses_large_malformed_documents_in_small_batches(spark, small_workers):
    # Synthetic payloads truncated in the middle of a string.
    parsed_df = with_parsed_json(make_large_payloads_df(spark, ""), "payload", "parsed")
    assert parsed_df.filter("parsed IS NULL AND NOT too_deep").count() == 1000

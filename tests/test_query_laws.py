"""Invariant tests for queries whose output is not fully specified (ids, hashes, estimates, predictions)."""

import json
import math
import re
from collections import Counter
from datetime import timedelta
from statistics import mean, median

from quayside.queries import audits, normal_form, predictions, schema_drift, streams
from tests.support import plain
from tests.support.comparing import assert_same_rows, rows
from tests.support.odd_inputs import at
from tests.support.plain import field, group_by

# The sample tables are large enough for the accuracy checks to apply.
INPUTS = ["handmade", "sf0.01"]


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_shortened_name(short_name, name):
    if len(name) <= 63:
        return short_name == name
    return re.fullmatch(f"{name[:29]}[a-z0-9]{{6}}{name[-28:]}", short_name)


def test_every_row_has_a_unique_id_and_references_its_parent_and_root(spark, data_dir):
    result = rows(normal_form.row_lineage(spark, data_dir))
    ids = {row[:3]: row[6] for row in result}
    assert None not in ids.values() and len(set(ids.values())) == len(result)
    expected = []
    for record in plain.get_latest_records(data_dir):
        for table, parent, path, _ in plain.normalize_to_rows(record.listing):
            row_key = record.id, table, "/".join(map(str, path))
            if path:
                ancestor_ids = (
                    ids[record.id, parent, "/".join(map(str, path[:-1]))],
                    ids[record.id, "listings", ""],
                )
                expected.append(
                    (*row_key, path[-1], parent, None, ids[row_key], *ancestor_ids)
                )
            else:
                expected.append(
                    (*row_key, None, None, record.load_id, ids[row_key], None, None)
                )
    assert_same_rows(result, expected)


def test_shortened_names_fit_length_limit_and_are_unique(spark, data_dir):
    result = rows(normal_form.shorten_names(spark, data_dir))
    columns = plain.by_column(plain.cells(plain.records(data_dir)))
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, len(cells), len(key[1]) > 63) for key, cells in columns.items()],
    )
    assert all(is_shortened_name(row[4], row[1]) for row in result)
    assert len({(row[0], row[4]) for row in result}) == len(result)


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            key: cleaned
            for key, item in value.items()
            if (cleaned := drop_nulls(item)) is not None
        } or None
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def test_renested_documents_match_source_documents(spark, data_dir):
    result = rows(normal_form.renest_documents(spark, data_dir))
    issues = plain.latest(data_dir)
    assert [row[0] for row in result] == sorted(issues)
    for key, names, logins, n_labels, n_assignees, document in result:
        issue = issues[key]
        labels, assignees = issue.labels or [], issue.assignees or []
        source = {
            "id": key,
            "title": issue.title,
            "author": issue.author,
            "labels": labels,
            "assignees": assignees,
        }
        assert drop_nulls(json.loads(document)) == drop_nulls(source)
        assert names == "|".join(
            label["name"] for label in labels if label and label["name"] is not None
        )
        assert logins == "|".join(
            user["login"] for user in assignees if user and user["login"] is not None
        )
        assert (n_labels, n_assignees) == (len(labels), len(assignees))


def test_schema_versions_form_a_hash_chain(spark, data_dir):
    result = rows(schema_drift.schema_history(spark, data_dir))
    entries = set()
    expected = []
    for load_id, load_rows in sorted(
        group_by(plain.payloads(data_dir), lambda row: row.load_id).items()
    ):
        cells = plain.cells(row for row in load_rows if row.listing is not None)
        if (
            added := {
                f"{cell.table}.{cell.column}:{cell.type}" for cell in cells if cell.type
            }
            - entries
        ):
            entries |= added
            started_at = min(row.fetched_at for row in load_rows)
            expected.append(
                (
                    len(expected) + 1,
                    load_id,
                    started_at,
                    ",".join(sorted(added)),
                    len(added),
                    len(entries),
                )
            )
    assert [row[:6] for row in result] == expected
    hashes = [row[6] for row in result]
    assert len(set(hashes) - {None}) == len(result)
    assert [row[7] for row in result] == [None, *hashes][:-1]


def test_stream_dedup_keeps_one_row_per_version(spark, data_dir):
    by_version = group_by(
        (row for row in plain.deliveries(data_dir) if row.time),
        lambda row: (row.id, row.time),
    )
    result = rows(streams.stream_dedup_deliveries(spark, data_dir))
    assert [row[:2] for row in result] == sorted(by_version)
    assert all(
        arrival_id in {row.arrival_id for row in by_version[key, time]}
        for key, time, arrival_id in result
    )


def test_column_cardinality_estimates_are_within_tolerance(spark, data_dir):
    columns = plain.by_column(
        cell for cell in plain.cells(plain.records(data_dir)) if cell.type
    )
    result = rows(schema_drift.approx_column_cardinality(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(cells)) for key, cells in columns.items()
    )
    for table, column, n_values, estimate in result:
        assert 1 <= estimate <= n_values
        assert is_within_tolerance(
            estimate, len({(cell.type, cell.value) for cell in columns[table, column]})
        )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    by_version = group_by(
        (row for row in plain.deliveries(data_dir) if row.time),
        lambda row: (row.repository, row.id, row.time),
    )
    versions = group_by(by_version.values(), lambda group: group[0].repository)
    result = rows(audits.approx_ingest_lag_quantiles(spark, data_dir))
    assert [row[0] for row in result] == sorted(versions)
    for repository, n, max_lag, *estimates in result:
        lags = sorted(
            min(row.fetched_at - row.time for row in group).total_seconds()
            for group in versions[repository]
        )
        assert (n, max_lag) == (len(lags), lags[-1]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = max(1, math.floor((quantile - 0.005) * n))
            high = min(n, math.ceil((quantile + 0.005) * n) + 1)
            assert lags[low - 1] <= estimate <= lags[high - 1]


def test_distinct_count_rollup_is_within_tolerance(spark, data_dir):
    by_month = group_by(
        plain.deliveries(data_dir), lambda row: row.fetched_at.date().replace(day=1)
    )
    result = rows(audits.approx_distinct_keys_rollup(spark, data_dir))
    cumulative_ids = set()
    assert [row[:2] for row in result] == sorted(
        (month, len(deliveries)) for month, deliveries in by_month.items()
    )
    for month, _, n_issues, n_authors, n_to_date in result:
        ids = {row.id for row in by_month[month]} - {None}
        cumulative_ids |= ids
        assert is_within_tolerance(n_issues, len(ids)) and is_within_tolerance(
            n_to_date, len(cumulative_ids)
        )
        assert is_within_tolerance(
            n_authors,
            len({field(row.author, "id", int) for row in by_month[month]} - {None}),
        )


def test_hot_keys_include_frequent_values_and_exclude_rare_ones(spark, data_dir):
    deliveries = plain.deliveries(data_dir)
    occurrences = {
        "repository": [row.repository for row in deliveries],
        "author": [field(row.author, "login", str) for row in deliveries],
        "label": [
            field(label, "name", str)
            for row in deliveries
            for label in row.labels or []
        ],
    }
    reported = group_by(
        rows(audits.approx_hot_keys(spark, data_dir)), lambda row: row[0]
    )
    for name, values in occurrences.items():
        counts = Counter(value for value in values if value is not None)
        total = counts.total()
        assert {row[1] for row in reported[name]} >= {
            value for value, n in counts.items() if n >= 0.02 * total
        }
        for _, value, n_total, estimate in reported[name]:
            assert n_total == total and counts[value] >= 0.01 * total
            assert abs(estimate - counts[value]) <= 0.005 * total


def test_price_model_halves_median_baseline_error(spark, data_dir):
    train_ids = {row.id for row in plain.records(data_dir) if row.fetched_at < at(5, 1)}
    prices = {
        row.id: max(field(row.listing, "price", float) or 0, 0) or None
        for row in plain.get_latest_records(data_dir)
    }
    train_prices = [
        price for key, price in prices.items() if key in train_ids and price
    ]
    result = rows(predictions.listing_price_model(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(key, price) for key, price in prices.items() if key not in train_ids],
    )
    assert all(
        0 < row[2] < math.inf if train_prices else row[2] is None for row in result
    )
    if len(train_prices) >= 200:
        median_price = median(train_prices)
        labelled = [row[1:] for row in result if row[1]]
        baseline_error = median(
            abs(median_price - price) / price for price, _ in labelled
        )
        assert (
            median(abs(predicted - price) / price for price, predicted in labelled)
            <= baseline_error / 2
        )


def test_classifier_beats_majority_class_baseline(spark, data_dir):
    known_kinds = {"bug", "feature", "question", "docs"}
    train_counts = Counter()
    held_out = []
    for key, issue in plain.latest(data_dir).items():
        matched_kinds = known_kinds & {
            field(label, "name", str) for label in issue.labels or []
        }
        kind = matched_kinds.pop() if len(matched_kinds) == 1 else None
        if kind and issue.time < at(5, 15):
            train_counts[kind] += 1
        else:
            held_out.append((key, kind))
    result = rows(predictions.issue_kind_classifier(spark, data_dir))
    assert_same_rows([row[:2] for row in result], held_out)
    assert {row[2] for row in result} <= known_kinds
    if train_counts.total() >= 300:
        majority = train_counts.most_common(1)[0][0]
        labelled = [row[1:] for row in result if row[1]]
        assert (
            mean(kind == pred for kind, pred in labelled)
            >= mean(kind == majority for kind, _ in labelled) + 0.15
        )


def test_forecast_beats_historical_mean_baseline(spark, data_dir):
    latest_runs = {
        (run.keywords, run.country_code): run
        for run in plain.read_trend_runs(data_dir)
        if run.readings
    }
    expected, baseline_errors = [], []
    for series_key, run in latest_runs.items():
        last_day = max(day for day, _ in run.readings)
        for query, keys in group_by(run.readings, lambda key: key[1]).items():
            history = [
                run.readings[key] for key in keys if key[0] < last_day - timedelta(7)
            ]
            for day, _ in keys if len(history) >= 21 else []:
                if last_day - timedelta(7) <= day < last_day:
                    expected.append((*series_key, query, day, run.readings[day, query]))
                    baseline_errors.append(
                        abs(run.readings[day, query] - mean(history))
                    )
    result = rows(predictions.trend_forecast(spark, data_dir))
    assert_same_rows([row[:5] for row in result], expected)
    assert all(0 <= row[5] <= 100 for row in result)
    if result:
        assert mean(abs(row[4] - row[5]) for row in result) <= 0.8 * mean(
            baseline_errors
        )


def test_anomaly_detection_scores_every_load(spark, data_dir):
    tables = {"issues": "issue_versions", "listings": "listing_records"}
    counts = Counter(
        (source, row.load_id)
        for source, name in tables.items()
        for row in plain.table(data_dir, name)
    )
    scored = predictions.load_anomaly_detection(spark, data_dir).collect()
    assert {
        (row.source_name, row.load_id): row.n_rows for row in scored if row.n_rows
    } == counts
    assert {row.load_id for row in scored} >= {
        row.load_id for row in plain.table(data_dir, "load_log")
    }
    assert all(row.score >= 0 and row.is_anomaly == bool(row.reasons) for row in scored)

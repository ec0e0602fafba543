"""Brute-force reference implementations of the queries that have no SQL statement. Each yields the expected rows."""

import hashlib
import json
import re
from collections import Counter
from fractions import Fraction

from tests.support import plain
from tests.support.plain import APRIL_START, INITIAL_CURSOR, field, group_by, instant


def _format_run_timestamp(run):
    return run.started_at.strftime("%Y%m%d_%H%M%S")


def _list_length(value, path):
    return len(field(value, path, list) or [])


def _parse_cursor(issue):
    return instant(field(issue, "updated_at", str))


def _iter_loaded_issues(data_dir):
    bookmarks = {}
    for run in plain.read_issue_runs(data_dir):
        if run.complete and all(
            field(issue, "id", int) is not None and _parse_cursor(issue)
            for issue in run.records
        ):
            loaded = [
                issue
                for issue in run.records
                if _parse_cursor(issue) >= bookmarks.get(run.repository, INITIAL_CURSOR)
            ]
            yield from ((run, issue) for issue in loaded)
            if loaded:
                bookmarks[run.repository] = max(map(_parse_cursor, loaded))


def _has_non_integer_measure(point):
    measures = (
        value.get("extracted_value")
        for value in field(point, "values", list) or []
        if isinstance(value, dict)
    )
    return any(
        plain.value_type(measure) != "bigint"
        for measure in measures
        if measure is not None
    )


def rejected_runs(data_dir):
    responses = plain.read_response_bodies(data_dir, "issue_pages")
    for run in plain.read_issue_runs(data_dir):
        next_page, paged_issues = len(run.pages) + 1, [
            (page, issue)
            for page, issues in enumerate(run.pages, 1)
            for issue in issues
        ]
        null_key_pages = [
            page for page, issue in paged_issues if field(issue, "id", int) is None
        ]
        null_cursor_pages = [
            page for page, issue in paged_issues if not _parse_cursor(issue)
        ]
        run_fields = run.run_id, "issues", run.repository
        if run.repository is None:
            yield *run_fields, "missing_parameter", None, None
        elif not run.complete:
            yield *run_fields, (
                "malformed" if (run.run_id, next_page) in responses else "no_answer"
            ), next_page, None
        elif invalid_pages := null_key_pages or null_cursor_pages:
            yield *run_fields, (
                "null_key" if null_key_pages else "null_cursor"
            ), invalid_pages[0], len(invalid_pages)
    responses = plain.read_response_bodies(data_dir, "trend_responses")
    for run in plain.read_trend_runs(data_dir):
        run_fields = (run.run_id, "trends", run.keywords)
        n_null_dates = sum(field(p, "date", str) is None for p in run.records)
        if None in (run.keywords, run.country_code):
            yield *run_fields, "missing_parameter", None, None
        elif not run.complete:
            yield *run_fields, (
                "malformed" if (run.run_id, 1) in responses else "no_answer"
            ), None, None
        elif n_invalid := n_null_dates or sum(
            map(_has_non_integer_measure, run.records)
        ):
            yield *run_fields, (
                "null_key" if n_null_dates else "data_type"
            ), None, n_invalid


def exported_schema(data_dir):
    rejected_run_ids = {run_id for run_id, *_ in rejected_runs(data_dir)}
    field_types = {"date": str, "timestamp": str, "values": list}
    points = [
        {
            "keyword": run.keywords,
            **{
                name: field(point, name, data_type)
                for name, data_type in field_types.items()
            },
        }
        for run in plain.read_trend_runs(data_dir)
        if run.run_id not in rejected_run_ids
        for point in run.records
    ]
    primary_keys = {("issues", "id"), ("trends", "keyword"), ("trends", "date")}
    for source, records in (
        ("issues", [issue for _, issue in _iter_loaded_issues(data_dir)]),
        ("trends", points),
    ):
        types, parents = {}, {}
        for record in records:
            for table, parent, _, cells in plain.normalize_to_rows(
                {**record, "job_run_id": 1}, source
            ):
                parents[table] = parent
                for column, value in cells.items():
                    types[table, column] = types.get(
                        (table, column)
                    ) or plain.value_type(value)
        paths = [*(f"{table}__" for table in parents), *map("__".join, types)]
        for (table, column), data_type in types.items():
            if data_type or not any(
                path.startswith(f"{table}__{column}__") for path in paths
            ):
                is_primary_key = (table, column) in primary_keys
                write_mode = None if parents[table] else "merge"
                is_cursor = (table, column) == ("issues", "updated_at")
                yield source, table, column, data_type, parents[
                    table
                ], write_mode, is_primary_key, not is_primary_key, is_cursor


def database_route_tables(data_dir):
    lines = [
        line
        for line in plain.table(data_dir, "landed_lines")
        if line.file_path.endswith(".jsonl.gz")
    ]
    for folder, folder_lines in group_by(lines, lambda line: line.folder).items():
        records = [plain.parsed(line.line_text, dict) for line in folder_lines]
        keys = {field(record, "indicator_country_date", str) for record in records}
        if None in keys:
            yield folder, False, None, None, None
            continue
        cells = [
            cell
            for record in records
            for cell in next(plain.normalize_to_rows({**record, "job_id": 2}))[
                3
            ].items()
        ]
        column_names = {
            name
            for name, value in cells
            if value is not None and not name.startswith("_ing_")
        }
        yield folder, True, len(folder_lines), len(keys), ",".join(sorted(column_names))


def database_key_constraints(data_dir):
    valid_rows = [row for row in plain.deliveries(data_dir) if row.time]
    sorted_rows = sorted(
        valid_rows,
        key=lambda row: (row.fetched_at >= APRIL_START, row.time, row.arrival_id),
    )
    latest_rows = {row.id: row for row in sorted_rows}.values()
    n_loads = len({row.fetched_at >= APRIL_START for row in latest_rows})
    tables = {
        "issues": (
            len(latest_rows),
            [
                ("primary_key", "id", len(latest_rows)),
                ("load", "_ing_load_id", n_loads),
            ],
        )
    }
    for name in ("labels", "assignees"):
        sizes = [len(getattr(row, name)) for row in latest_rows if getattr(row, name)]
        distinct_counts = {
            "parent_id": len(sizes),
            "root_id": len(sizes),
            "list_idx": max(sizes, default=0),
        }
        tables[f"issues__{name}"] = sum(sizes), [
            (role, f"_ing_{role}", n) for role, n in distinct_counts.items()
        ]
    for table, (n_rows, roles) in tables.items():
        for role, column, n_distinct in (
            [("row_id", "_ing_id", n_rows), *roles] if n_rows else []
        ):
            yield table, role, column, False, role == "row_id" or None, 0, n_rows, n_distinct


def issues_api_to_database(data_dir):
    latest_by_id = {}
    for run, issue in _iter_loaded_issues(data_dir):
        if issue["id"] not in latest_by_id or _parse_cursor(issue) >= _parse_cursor(
            latest_by_id[issue["id"]][1]
        ):
            latest_by_id[issue["id"]] = run, issue
    field_types = {
        "number": int,
        "title": str,
        "state": str,
        "comments": int,
        "user.login": str,
        "reactions.+1": int,
    }
    for issue_id, (run, issue) in latest_by_id.items():
        body = field(issue, "body", str)
        sizes = (
            None if body is None else len(body),
            _list_length(issue, "labels"),
            _list_length(issue, "assignees"),
        )
        values = (field(issue, *field_spec) for field_spec in field_types.items())
        yield issue_id, run.run_id, run.repository, *values, _parse_cursor(
            issue
        ), *sizes, 3


def _iter_observations(data_dir):
    for run in plain.read_indicator_runs(data_dir):
        for record in run.records if run.complete else []:
            key = "_".join(
                str(record.get(name)) for name in ("indicator_id", "country_id", "date")
            )
            yield plain.normal(
                f"{run.country_code}_{run.indicator_code}"
            ), run.run_id, key, record


def indicators_api_to_files(data_dir):
    columns = """indicator_id indicator_text_text country_id country_text_text countryiso3code
               date value obs_status decimal"""
    for table, run_id, key, record in _iter_observations(data_dir):
        yield table, run_id, key, *map(record.get, columns.split()), 1


def indicators_api_via_files_to_database(data_dir):
    for key, record in {
        (table, key): record for table, _, key, record in _iter_observations(data_dir)
    }.items():
        yield *key, *map(
            record.get, ["indicator_id", "country_id", "date", "value", "obs_status"]
        ), 2


def _all_runs(data_dir):
    return (
        plain.read_issue_runs(data_dir)
        + plain.read_indicator_runs(data_dir)
        + plain.read_trend_runs(data_dir)
    )


def run_parameter_sets(data_dir):
    tables = {
        "issues": "issue_pages",
        "indicators": "indicator_pages",
        "trends": "trend_responses",
    }
    response_counts = Counter(
        (source, row.run_id)
        for source, name in tables.items()
        for row in plain.table(data_dir, name)
    )
    record_counts = {
        run.run_id: len(run.records) for run in _all_runs(data_dir) if run.complete
    }
    for run in plain.table(data_dir, "source_runs"):
        status = (
            "failed"
            if run.run_id not in record_counts
            else "loaded" if record_counts[run.run_id] else "empty"
        )
        yield run.run_id, run.source_name, status, response_counts[
            run.source_name, run.run_id
        ], record_counts.get(run.run_id, 0)


def source_freshness(data_dir):
    target_fields = {
        "issues": "repository",
        "indicators": "indicator_code",
        "trends": "keywords",
    }
    as_of_date = max(
        (run.started_at.date() for run in plain.table(data_dir, "source_runs")),
        default=None,
    )

    def get_parameter_set(run):
        return (
            run.source_name,
            getattr(run, target_fields[run.source_name]) or "",
            run.country_code or "",
        )

    for key, runs in group_by(_all_runs(data_dir), get_parameter_set).items():
        last_success, consecutive_failures = None, 0
        for run in runs:
            last_success, consecutive_failures = (
                (run.started_at, 0)
                if run.complete
                else (last_success, consecutive_failures + 1)
            )
        yield *key, len(runs), sum(
            run.complete for run in runs
        ), last_success, consecutive_failures, last_success and (
            as_of_date - last_success.date()
        ).days


def paged_json_scan(data_dir):
    field_types = {"id": int, "number": int, "title": str, "state": str}
    for run in plain.read_issue_runs(data_dir):
        for page_number, page in enumerate(run.pages, 1):
            for position, issue in enumerate(page):
                values = (
                    field(issue, *field_spec) for field_spec in field_types.items()
                )
                yield run.run_id, page_number, position, run.repository, *values, _parse_cursor(
                    issue
                )


def record_cap(data_dir):
    for run in plain.read_issue_runs(data_dir):
        max_records = plain.option(run.max_records)
        records = []
        n_pages = 0
        stop_reason = None
        while stop_reason is None:
            if max_records is not None and len(records) >= max_records:
                stop_reason = "cap"
            elif n_pages == len(run.pages):
                stop_reason = "failed"
            else:
                records += run.pages[n_pages]
                stop_reason = "end" if len(run.pages[n_pages]) < run.size else None
                n_pages += 1
        yield run.run_id, max_records, n_pages, len(records), (
            field(records[-1], "id", int) if records else None
        ), stop_reason


def page_overlap_audit(data_dir):
    for run in plain.read_issue_runs(data_dir):
        paged_issues = [
            (page_number, issue)
            for page_number, page in enumerate(run.pages, 1)
            for issue in page
        ]
        for issue_id, occurrences in group_by(
            paged_issues, lambda occurrence: field(occurrence[1], "id", int)
        ).items():
            if (
                run.complete
                and issue_id is not None
                and occurrences[0][0] != occurrences[-1][0]
            ):
                cursors = {_parse_cursor(issue) for _, issue in occurrences} - {None}
                yield run.run_id, issue_id, run.repository, len(
                    occurrences
                ), occurrences[0][0], occurrences[-1][0], len(cursors)


def raw_json_archive(data_dir):
    for run in plain.read_issue_runs(data_dir):
        for position, issue in enumerate(
            issue for issue in run.records if run.complete and isinstance(issue, dict)
        ):
            sizes = len({*issue, "job_run_id"}), _list_length(issue, "labels")
            yield run.run_id, position, _format_run_timestamp(run), field(
                issue, "id", int
            ), field(issue, "title", str), 3, *sizes


def paged_xml_scan(data_dir):
    for run in plain.read_indicator_runs(data_dir):
        for page_number, page in enumerate(run.pages, 1):
            for position, record in enumerate(page):
                yield from (
                    (run.run_id, page_number, position, *entry)
                    for entry in record.items()
                )


def extract_completeness(data_dir):
    requests_by_run = group_by(
        plain.read_response_bodies(data_dir, "indicator_pages"),
        lambda request: request[0],
    )
    for run in plain.read_indicator_runs(data_dir):
        if run.complete:
            total = int(run.total) if re.fullmatch("[0-9]{1,9}", run.total) else None
            n_records = len(run.records)
            keys = {
                tuple(map(record.get, ("indicator_id", "country_id", "date")))
                for record in run.records
            }
            n_unread_pages = sum(
                page > len(run.pages) for _, page in requests_by_run[run.run_id]
            )
            status = (
                "unknown"
                if total is None
                else (
                    "short"
                    if n_records < total
                    else "match" if n_records == total else "over"
                )
            )
            yield run.run_id, total, len(run.pages), n_records, len(
                keys
            ), n_unread_pages, status


def raw_page_archive(data_dir):
    runs = {run.run_id: run for run in plain.runs(data_dir, "indicators")}
    for (run_id, page), body in plain.read_response_bodies(
        data_dir, "indicator_pages"
    ).items():
        if (run := runs.get(run_id)) and body is not None:
            file_name = f"indicators_{run.country_code}_{run.indicator_code}_{_format_run_timestamp(run)}_page{page}.xml"
            yield run_id, page, file_name, len(body.encode()), hashlib.sha256(
                body.encode()
            ).hexdigest()


def incremental_load(data_dir):
    for repository, rows in group_by(
        plain.deliveries(data_dir), lambda row: row.repository
    ).items():
        bookmark, seen_ids = INITIAL_CURSOR, set()
        for day, batch in sorted(
            group_by(rows, lambda row: row.fetched_at.date()).items()
        ):
            valid_rows = [row for row in batch if row.time]
            loaded = [row for row in valid_rows if row.time >= bookmark]
            ids = {row.id for row in loaded}
            next_bookmark = max((row.time for row in loaded), default=bookmark)
            counts = (
                len(batch) - len(valid_rows),
                len(valid_rows) - len(loaded),
                len(loaded),
                len(ids - seen_ids),
                len(ids & seen_ids),
            )
            yield repository, day, bookmark, next_bookmark, *counts
            bookmark, seen_ids = next_bookmark, seen_ids | ids


def sub_issue_hierarchy(data_dir):
    issues = plain.latest(data_dir)
    id_by_url = {
        row.url: issue_id
        for issue_id, row in sorted(issues.items(), reverse=True)
        if row.url is not None
    }
    parents = {
        issue_id: id_by_url.get(row.parent_issue_url)
        for issue_id, row in issues.items()
    }
    for issue_id in issues:
        chain = [issue_id]
        while parents[chain[-1]] not in (None, *chain):
            chain.append(parents[chain[-1]])
        has_root = parents[chain[-1]] is None
        yield issue_id, parents[issue_id], chain[-1] if has_root else None, (
            len(chain) - 1 if has_root else None
        ), not has_root


def trend_window_stitching(data_dir):
    runs_with_readings = [
        run for run in plain.read_trend_runs(data_dir) if run.readings
    ]
    for series_key, runs in group_by(
        runs_with_readings, lambda run: (run.keywords, run.country_code)
    ).items():
        previous_readings, segment, factor, result = {}, 0, 1.0, {}
        for run in runs:
            partial_day = max((day for day, _ in previous_readings), default=None)
            overlap = [
                key
                for key in run.readings
                if key in previous_readings and key[0] != partial_day
            ]
            previous_sum = sum(previous_readings[key] for key in overlap)
            current_sum = sum(run.readings[key] for key in overlap)
            segment, factor = (
                (segment, factor * previous_sum / current_sum)
                if previous_sum > 0 and current_sum > 0
                else (segment + 1, 1.0)
            )
            result.update(
                {
                    key: (run.run_id, segment, factor, value * factor)
                    for key, value in run.readings.items()
                }
            )
            previous_readings = run.readings
        yield from ((*series_key, *key, *values) for key, values in result.items())


def relisted_vehicle_groups(data_dir):
    components = {}
    for record in plain.records(data_dir):
        if record.id is not None:
            vin = (field(record.listing, "vin", str) or "").strip(" ")
            match_keys = {
                field(image, "id", int)
                for image in field(record.listing, "images", list) or []
            } - {None}
            match_keys |= (
                {("vin", vin.upper())}
                if re.fullmatch("[A-Za-z0-9]{17}", vin)
                else set()
            )
            merged = set().union(
                *(components.get(node, {node}) for node in [record.id, *match_keys])
            )
            components.update(dict.fromkeys(merged, merged))
    for node, component in components.items():
        if isinstance(node, str):
            listing_ids = [member for member in component if isinstance(member, str)]
            yield node, min(listing_ids), len(listing_ids)


def _merge_in_two_loads(data_dir):
    return plain.get_latest_records(
        data_dir, lambda row: (row.fetched_at >= APRIL_START, row.record_id)
    )


def expected_listings_to_tables(data_dir):
    text_paths = "title status make.const_key seller.type.name registration_date"
    list_paths = "images catalog_features vehicle_tags advertising_rules price_score.uniform_price_percentiles"
    for row in _merge_in_two_loads(data_dir):
        yield (
            row.id,
            row.record_id,
            *(field(row.listing, path, str) for path in text_paths.split()),
            instant(field(row.listing, "created_at.date", str)),
            *(
                field(row.listing, path, float)
                for path in ("price", "seller.rating_average")
            ),
            *(_list_length(row.listing, path) for path in list_paths.split()),
        )


def expected_merge_children(data_dir):
    for row in _merge_in_two_loads(data_dir):
        for index, image in enumerate(field(row.listing, "images", list) or []):
            format_counts = [
                _list_length(rendition, "formats")
                for rendition in field(image, "renditions", list) or []
            ]
            load_no = 1 + (row.fetched_at >= APRIL_START)
            yield row.id, index, field(image, "id", int), field(
                image, "path", str
            ), len(format_counts), sum(format_counts), load_no


def _split_by_type(value, *data_types):
    return [
        value if plain.value_type(value) == data_type else None
        for data_type in data_types
    ]


def expected_scalar_child_tables(data_dir):
    for row in plain.records(data_dir):
        for index, value in enumerate(
            field(row.listing, "price_score.uniform_price_percentiles", list) or []
        ):
            yield row.record_id, index, *_split_by_type(value, "bigint", "double")


def _cast_value(value, data_type):
    if data_type == "text":
        return value if isinstance(value, str) else json.dumps(value)
    return {"timestamp": instant, "double": float}.get(data_type, lambda x: x)(value)


def expected_normalize_any_depth(data_dir):
    for cell in plain.cells(plain.get_latest_records(data_dir)):
        if cell.type:
            data_types = ("text", "bigint", "double", "bool", "timestamp")
            values = (
                _cast_value(cell.value, data_type) if data_type == cell.type else None
                for data_type in data_types
            )
            yield cell.record.id, cell.table, "/".join(
                map(str, cell.path)
            ), cell.column, cell.type, *values


def expected_variant_columns(data_dir):
    stored_types = dict.fromkeys(
        ["price", "mileage", "seller__rating_average"], "bigint"
    )
    stored_types.update(
        fuel_consumption_combined="double", hot="bool", location_post_code="text"
    )
    output_columns = """price price__v_double price__v_text mileage mileage__v_text seller__rating_average
                  seller__rating_average__v_double fuel_consumption_combined hot hot__v_bigint location_post_code"""
    for record in plain.records(data_dir):
        row = {}
        for cell in plain.cells([record]):
            if cell.table == "listings" and cell.column in stored_types and cell.type:
                if plain.is_type_compatible(cell.type, stored_types[cell.column]):
                    row[cell.column] = _cast_value(
                        cell.value, stored_types[cell.column]
                    )
                else:
                    row[f"{cell.column}__v_{cell.type}"] = _cast_value(
                        cell.value, cell.type
                    )
        yield record.record_id, *map(row.get, output_columns.split())


def _keys(value):
    if isinstance(value, dict):
        yield from value
        value = list(value.values())
    for child in value if isinstance(value, list) else []:
        yield from _keys(child)


def expected_snake_case_names(data_dir):
    pages = [
        plain.parsed(row.body, list)
        for row in plain.table(data_dir, "issue_pages")
        if row.http_status == 200
    ]
    for source, documents in {
        "listings": [row.listing for row in plain.records(data_dir)],
        "issues": pages,
    }.items():
        key_counts = Counter(_keys(documents))
        spelling_counts = Counter(map(plain.normal, key_counts))
        yield from (
            (source, key, plain.normal(key), n, spelling_counts[plain.normal(key)])
            for key, n in key_counts.items()
        )


def _cells_by_column(data_dir):
    return plain.by_column(plain.cells(plain.records(data_dir))).items()


def expected_infer_types(data_dir):
    for column, cells in _cells_by_column(data_dir):
        first_non_null = next(
            ((cell.type, cell.record.record_id) for cell in cells if cell.type),
            (None, None),
        )
        type_counts = Counter(cell.type for cell in cells)
        yield *column, *first_non_null, *(
            type_counts[data_type]
            for data_type in (None, "bool", "bigint", "double", "timestamp", "text")
        )


def detect_timestamps(data_dir):
    for column, cells in _cells_by_column(data_dir):
        if parsed_values := [
            instant(cell.value) for cell in cells if isinstance(cell.value, str)
        ]:
            timestamps = [timestamp for timestamp in parsed_values if timestamp]
            time_range = min(timestamps, default=None), max(timestamps, default=None)
            yield *column, len(parsed_values), len(timestamps), *time_range, bool(
                parsed_values[0]
            )


def expected_null_only_columns(data_dir):
    for column, cells in _cells_by_column(data_dir):
        first_load_types = [
            cell.type for cell in cells if cell.record.fetched_at < APRIL_START
        ]
        second_load_types = [
            cell.type
            for cell in cells
            if cell.record.fetched_at >= APRIL_START and cell.type
        ]
        if first_load_types and not any(first_load_types):
            yield *column, len(first_load_types), len(second_load_types), (
                second_load_types[0] if second_load_types else None
            ), bool(second_load_types)


def expected_evolve_schema(data_dir):
    stored_types = plain.read_stored_types(data_dir)
    schema = {
        column: (data_type, "kept", None) for column, data_type in stored_types.items()
    }
    for cell in plain.cells(plain.records(data_dir)):
        column = cell.table, cell.column
        column_type = schema.get(column, [None])[0]
        if cell.type and not column_type:
            table_exists = any(table == cell.table for table, _ in stored_types)
            change = (
                "typed"
                if column in stored_types
                else "new_column" if table_exists else "new_table"
            )
            schema[column] = cell.type, change, cell.record.record_id
        elif cell.type and not plain.is_type_compatible(cell.type, column_type):
            schema.setdefault(
                (cell.table, f"{cell.column}__v_{cell.type}"),
                (cell.type, "variant", cell.record.record_id),
            )
    added_columns = sorted(
        schema.keys() - stored_types, key=lambda column: (schema[column][2], column)
    )
    for columns in group_by(
        [*stored_types, *added_columns], lambda column: column[0]
    ).values():
        yield from (
            (*column, *schema[column], position)
            for position, column in enumerate(columns)
        )


def expected_contract_violations(data_dir):
    def get_violation_key(violation):
        cell, rule = violation
        return cell.record.load_id, cell.table, cell.column, cell.type, rule

    for key, violations in group_by(plain.drift(data_dir), get_violation_key).items():
        record_ids = {cell.record.record_id for cell, _ in violations}
        yield *key, len(violations), len(record_ids), min(record_ids)


def expected_contract_gated_load(data_dir):
    violations = group_by(
        plain.drift(data_dir),
        lambda violation: (violation[0].record.load_id, violation[1]),
    )
    for load_id, rows in group_by(
        plain.payloads(data_dir), lambda row: row.load_id
    ).items():
        n_records = sum(row.listing is not None for row in rows)
        n_new_tables = len({cell.table for cell, _ in violations[load_id, "tables"]})
        n_new_columns, n_type_mismatches = (
            len({(cell.table, cell.column) for cell, _ in violations[load_id, rule]})
            for rule in ("columns", "data_type")
        )
        yield load_id, n_records, n_new_tables, n_new_columns, n_type_mismatches, not n_new_tables and not n_type_mismatches, not n_type_mismatches, (
            0 if n_type_mismatches else n_records
        )


def expected_quarantine_bad_records(data_dir):
    type_mismatches = group_by(
        (cell for cell, rule in plain.drift(data_dir) if rule == "data_type"),
        lambda c: c.record.record_id,
    )
    for row in plain.payloads(data_dir):
        if row.id is None:
            yield row.record_id, row.load_id, (
                "unreadable" if row.listing is None else "no_key"
            ), None
        elif column_names := {
            f"{cell.table}.{cell.column}" for cell in type_mismatches[row.record_id]
        }:
            yield row.record_id, row.load_id, "data_type", ",".join(
                sorted(column_names)
            )


def expected_stream_schema_drift(data_dir):
    change_by_rule = {
        "tables": "new_table",
        "columns": "new_column",
        "data_type": "new_type",
    }
    drift_events = [
        (cell.table, cell.column, cell.type, change_by_rule[rule], cell.record)
        for cell, rule in plain.drift(data_dir)
    ]
    for key, events in group_by(drift_events, lambda event: event[:4]).items():
        fetch_times = [event[4].fetched_at for event in events]
        yield *key, min(fetch_times), max(fetch_times), len(fetch_times)


def expected_fill_rate_drift(data_dir):
    monthly_rows = sorted(
        group_by(
            plain.records(data_dir), lambda row: row.fetched_at.date().replace(day=1)
        ).items()
    )
    non_null_counts = Counter(
        (month, c.column)
        for month, rows in monthly_rows
        for c in plain.cells(rows)
        if c.type and not c.path
    )
    for column in {column for _, column in non_null_counts}:
        previous_rate = None
        for month, rows in monthly_rows:
            rate = Fraction(non_null_counts[month, column], len(rows))
            change = None
            if previous_rate is not None and bool(previous_rate) != bool(rate):
                change = "appeared" if rate else "vanished"
            elif previous_rate is not None and rate < previous_rate / 2:
                change = "dropped"
            rates = float(rate), None if previous_rate is None else float(previous_rate)
            yield month, column, len(rows), non_null_counts[
                month, column
            ], *rates, change
            previous_rate = rate

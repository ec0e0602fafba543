"""Row-by-row Python reference implementation of the input parsing rules, independent of the library under test."""

import json
import re
from collections import defaultdict, namedtuple
from datetime import UTC, datetime
from itertools import count
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

INITIAL_CURSOR = datetime(2026, 1, 1, tzinfo=UTC)
APRIL_START = datetime(2026, 4, 1, tzinfo=UTC)

Cell = namedtuple("Cell", "record table path column value type")


def table(data_dir, name):
    """Read the rows of an input table, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return [
        SimpleNamespace(**row)
        for row in arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
    ]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def instant(text):
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    )
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def option(text):
    return int(text) if text and re.fullmatch(r" *-?[0-9]{1,9} *", text) else None


def parsed(text, expected_type):
    """Parse JSON as ``expected_type`` (``dict`` or ``list``). Return None if it is malformed or another type."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def value_type(value):
    if isinstance(value, str):
        return "timestamp" if instant(value) else "text"
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "text"
    return {bool: "bool", float: "double"}.get(type(value))


def field(value, path, expected_type):
    """Return the value at a dotted path if it matches ``expected_type``, else None. ``float`` matches any number."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if expected_type is float:
        return float(value) if type(value) in (int, float) else None
    return (
        value
        if type(value) is expected_type
        and (expected_type is not int or value_type(value) == "bigint")
        else None
    )


def is_type_compatible(data_type, column_type):
    return column_type in (data_type, "text") or (data_type, column_type) == (
        "bigint",
        "double",
    )


def normal(key):
    parts = []
    for part in key.split("__"):
        part = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", part).replace("+", "x")
        part = re.sub(r"[^a-zA-Z0-9]+", "_", part).lower()
        parts.append("_" + part if part[:1].isdigit() else part)
    return "__".join(parts)


def runs(data_dir, source):
    source_runs = [
        run for run in table(data_dir, "source_runs") if run.source_name == source
    ]
    return sorted(source_runs, key=lambda run: (run.started_at, run.run_id))


def read_response_bodies(data_dir, table_name):
    bodies = {}
    for response in table(data_dir, table_name):
        if response.http_status == 200:
            bodies.setdefault(
                (response.run_id, getattr(response, "page", 1)), response.body
            )
    return bodies


def read_issue_runs(data_dir):
    """Return issue runs by start time, with ``pages`` (lists of elements), ``ended`` and ``complete`` set."""
    bodies = read_response_bodies(data_dir, "issue_pages")
    issue_runs = runs(data_dir, "issues")
    for run in issue_runs:
        run.size = option(run.per_page) if (option(run.per_page) or 0) >= 1 else 100
        run.pages, run.ended = [], False
        while (
            not run.ended
            and (page := parsed(bodies.get((run.run_id, len(run.pages) + 1)), list))
            is not None
        ):
            run.pages.append(page)
            run.ended = len(page) < run.size
        run.complete = run.ended and run.repository is not None
        run.records = [element for page in run.pages for element in page]
    return issue_runs


def _parse_xml_fields(record):
    fields = {}
    for leaf in record.childNodes:
        if leaf.nodeType == leaf.ELEMENT_NODE:
            name, text = (
                leaf.tagName.removeprefix("wb:"),
                "".join(node.data for node in leaf.childNodes).strip(),
            )
            fields.update(
                {f"{name}_{key}": value for key, value in leaf.attributes.items()}
            )
            if not leaf.attributes.length:
                fields[name] = text or None
            elif text:
                fields[f"{name}_text_text"] = text
    return fields


def read_indicator_runs(data_dir):
    """Return indicator runs by start time, with ``pages`` (lists of field dicts), ``total`` and ``complete`` set."""
    bodies = read_response_bodies(data_dir, "indicator_pages")
    indicator_runs = runs(data_dir, "indicators")
    for run in indicator_runs:
        run.pages, run.complete = [], False
        for page_number in count(1):
            try:
                root = minidom.parseString(
                    (bodies.get((run.run_id, page_number)) or "").encode()
                ).documentElement
            except ExpatError:
                break
            records = [
                node
                for node in root.childNodes
                if node.nodeName == "wb:data" == root.nodeName
            ]
            run.pages.append([_parse_xml_fields(record) for record in records])
            run.total = root.getAttribute("total") if page_number == 1 else run.total
            if not records or page_number >= (option(root.getAttribute("pages")) or 1):
                run.complete = None not in (run.country_code, run.indicator_code)
                break
        run.records = [record for page in run.pages for record in page]
    return indicator_runs


def read_trend_runs(data_dir):
    """Return trend runs by start time, with ``complete``, ``records`` (points) and ``readings`` by (day, query)."""
    bodies = read_response_bodies(data_dir, "trend_responses")
    trend_runs = runs(data_dir, "trends")
    for run in trend_runs:
        response = parsed(bodies.get((run.run_id, 1)), dict)
        run.complete = None not in (response, run.keywords, run.country_code)
        run.records = (
            run.complete
            and field(response, "interest_over_time.timeline_data", list)
            or []
        )
        run.readings = {}
        for point in run.records:
            if re.fullmatch("[0-9]{1,10}", field(point, "timestamp", str) or ""):
                day = datetime.fromtimestamp(int(point["timestamp"]), UTC).date()
                for value in field(point, "values", list) or []:
                    if None not in (
                        field(value, "query", str),
                        field(value, "extracted_value", int),
                    ):
                        run.readings[day, value["query"]] = value["extracted_value"]
    return trend_runs


def deliveries(data_dir):
    """Return all issue versions, with ``time`` set to the parsed ``updated_at``, or None for invalid rows."""
    versions = table(data_dir, "issue_versions")
    for row in versions:
        row.time = None if row.id is None else instant(row.updated_at)
    return versions


def latest(data_dir):
    """Return the latest valid version of each issue, keyed by ID."""
    valid_versions = [row for row in deliveries(data_dir) if row.time]
    return {
        row.id: row
        for row in sorted(valid_versions, key=lambda row: (row.time, row.arrival_id))
    }


def payloads(data_dir):
    """Return the listing rows, with ``listing`` (None unless the payload is a JSON object) and ``id`` set."""
    rows = table(data_dir, "listing_records")
    for row in rows:
        row.listing = parsed(row.payload, dict)
        row.id = field(row.listing, "id", str)
    return rows


def records(data_dir):
    return [row for row in payloads(data_dir) if row.listing is not None]


def get_latest_records(data_dir, sort_key=lambda row: row.record_id):
    """Return the latest record for each listing according to ``sort_key``."""
    return list(
        {
            row.id: row
            for row in sorted(records(data_dir), key=sort_key)
            if row.id is not None
        }.values()
    )


def _flatten_dict(value, prefix=()):
    for key, child in value.items():
        if isinstance(child, dict):
            yield from _flatten_dict(child, (*prefix, normal(key)))
        else:
            yield "__".join((*prefix, normal(key))), child


def normalize_to_rows(value, table_name="listings", parent_table=None, path=()):
    """Yield ``(table, parent table, index path, column values)`` for a value and each nested list element."""
    fields = (
        value
        if isinstance(value, dict)
        else {"list": value} if isinstance(value, list) else {"value": value}
    )
    yield table_name, parent_table, path, {
        column: child
        for column, child in _flatten_dict(fields)
        if not isinstance(child, list)
    }
    for column, child in _flatten_dict(fields):
        for index, element in enumerate(child if isinstance(child, list) else []):
            yield from normalize_to_rows(
                element, f"{table_name}__{column}", table_name, (*path, index)
            )


def cells(listing_records):
    """Flatten the records into cells, sorted by record ID and then by index path."""
    all_cells = [
        Cell(record, table_name, path, column, value, value_type(value))
        for record in listing_records
        for table_name, _, path, values in normalize_to_rows(record.listing)
        for column, value in values.items()
    ]
    return sorted(all_cells, key=lambda cell: (cell.record.record_id, cell.path))


def by_column(input_cells):
    return group_by(input_cells, lambda cell: (cell.table, cell.column))


def read_stored_types(data_dir):
    return {
        (row.table_name, row.column_name): row.data_type
        for row in table(data_dir, "stored_columns")
    }


def drift(data_dir):
    """Yield each cell that does not conform to the stored schema, with the rule it violates."""
    stored_types = read_stored_types(data_dir)
    known_tables = {table_name for table_name, _ in stored_types}
    for cell in cells(records(data_dir)):
        column_type = stored_types.get((cell.table, cell.column))
        if cell.type and not (
            column_type and is_type_compatible(cell.type, column_type)
        ):
            yield cell, (
                "data_type"
                if column_type
                else "columns" if cell.table in known_tables else "tables"
            )

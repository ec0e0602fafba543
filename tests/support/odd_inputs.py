"""Small input tables covering edge cases. All data is synthetic, and much of it is intentionally malformed."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

LONG_KEY = "a_key_that_goes_on_and_on_and_{}_until_it_is_too_long_for_any_database"


def at(month, day, hour=0, micros=0):
    return datetime(2026, month, day, hour, microsecond=micros, tzinfo=UTC)


def write(rows_by_table, output_dir, like):
    """Write each table to Parquet with shuffled rows, using the matching schema from the ``like`` directory."""
    output_dir.mkdir()
    for name, rows in rows_by_table.items():
        shuffled = random.Random(7).sample(rows, len(rows))
        pq.write_table(
            pa.Table.from_pylist(shuffled, pq.read_schema(like / f"{name}.parquet")),
            output_dir / f"{name}.parquet",
        )


class _RunRecorder:
    """Collect source runs and their responses. Each response is a body or a ``(page, status, body)`` tuple."""

    def __init__(self):
        self.runs = []
        self.responses = {"issues": [], "indicators": [], "trends": [], "Issues": []}

    def run(self, source, started_at, *responses, **options):
        run_id = len(self.runs) + 1
        recorded = self.responses[source]
        self.runs.append(
            {
                "run_id": run_id,
                "source_name": source,
                "started_at": started_at,
                **options,
            }
        )
        for position, response in enumerate(responses, 1):
            page, status, body = (
                response if isinstance(response, tuple) else (position, 200, response)
            )
            recorded.append(
                {
                    "response_id": len(recorded) + 1,
                    "run_id": run_id,
                    "page": page,
                    "attempt": 1
                    + sum(
                        (row["run_id"], row["page"]) == (run_id, page)
                        for row in recorded
                    ),
                    "fetched_at": started_at + timedelta(minutes=40 * (position - 1)),
                    "http_status": status,
                    "body": (
                        body
                        if body is None or isinstance(body, str)
                        else json.dumps(body)
                    ),
                }
            )


def _make_issue(key, updated_at, **fields):
    return {
        "id": key,
        "number": 1,
        "title": f'"Zoë" 🧩 \\ {key}',
        "state": "open",
        "updated_at": updated_at,
        **fields,
    }


def _record_issue_runs(record):
    def add_run(started_at, *responses, repository="a/one", per_page="2", **options):
        record(
            "issues",
            started_at,
            *responses,
            repository=repository,
            per_page=per_page,
            **options,
        )

    early = "2026-01-05T00:00:00Z"
    late = "2026-02-01T10:00:00+02:00"
    later = "2026-05-01 00:00:00.5"
    full_page = [
        _make_issue(1, early, labels=[{"name": "x"}, None, {"name": "x"}]),
        _make_issue(2, "2025-12-31T23:59:59Z"),
    ]
    extra_fields = {
        "user": {"login": "u"},
        "reactions": {"+1": 4, "-1": 1},
        "body": "🧩" * 40_000,
        "job_run_id": "old",
    }
    extra_fields |= {"comments": 1.5, "state": "2026-01-01 01:00:00+01:00"}
    add_run(
        at(1, 6, 23),
        (1, 503, "busy"),
        (1, 200, full_page),
        (2, 200, [_make_issue(3, early, **extra_fields)]),
        (3, 200, full_page),
    )
    add_run(
        at(2, 2),
        [_make_issue(1, late, labels=[]), _make_issue(4, early)],
        [_make_issue(1, late, title="last"), _make_issue(5, late)],
        [],
    )
    add_run(
        at(2, 2),
        [
            _make_issue(6, early),
            _make_issue(7, "2026-02-01T08:00:00Z", number="7", title=7),
        ],
        "[]",
        max_records=" 1 ",
    )
    add_run(
        at(3, 8, 2),
        [_make_issue(None, later), _make_issue(8, later)],
        [{}],
        max_records="3",
    )
    add_run(
        at(3, 9),
        [_make_issue(9, "2026-03-09"), _make_issue(9, later)],
        [_make_issue(9, None)],
        max_records="0",
    )
    add_run(
        at(3, 10),
        [_make_issue(10, later), json.dumps(_make_issue(11, later))],
        [None],
        max_records="-1",
    )
    add_run(at(4, 1), full_page, json.dumps(full_page)[:-9], [], max_records="2")
    add_run(at(4, 2), (1, 200, full_page), (3, 200, []), max_records="99")
    add_run(at(4, 3), (1, 200, None), (1, 200, []), max_records="many")
    add_run(at(4, 4), "[] trailing")
    add_run(at(4, 5), {"message": "not a list"})
    add_run(at(4, 6), (1, None, None), (1, 429, "slow down"))
    add_run(
        at(5, 2),
        [
            _make_issue(5, early, assignees=[None]),
            _make_issue(12, later, labels="none", comments=7),
        ],
        repository="A/one",
        per_page="0",
    )
    add_run(at(5, 3), [_make_issue(13, later)], repository=None)
    add_run(at(5, 4), repository="b/quiet")
    record("Issues", at(6, 30), [])


def _make_xml_page(*records, root="wb:data", **attributes):
    attributes_xml = "".join(f' {name}="{value}"' for name, value in attributes.items())
    body = "".join(f"<wb:data>{record}</wb:data>" for record in records)
    return f'<?xml version="1.0" encoding="utf-8"?>\n<{root} xmlns:wb="urn:example"{attributes_xml}>{body}</{root}>'


def _make_observation(date, value):
    dimensions = '<wb:indicator id="EC.OUT">Goods &amp; tolls</wb:indicator><wb:country id="NA"> </wb:country>'
    return (
        f"{dimensions}<wb:date>{date}</wb:date><wb:value>{value}</wb:value><wb:unit/>"
    )


def _record_indicator_runs(record):
    def add_run(started_at, *responses, country_code="NA"):
        record(
            "indicators",
            started_at,
            *responses,
            country_code=country_code,
            indicator_code="EC.OUT",
        )

    first_page = _make_xml_page(
        _make_observation(2024, " 007\n"),
        _make_observation(2023, "<![CDATA[<1]]>"),
        pages=2,
        total=4,
    )
    irregular_record = '<wb:value>2026-01-01T00:00:00Z</wb:value><wb:footNote lang="" ref="é">x</wb:footNote>'
    add_run(
        at(1, 2),
        "\ufeff" + first_page,
        _make_xml_page(_make_observation(2024, ""), irregular_record, "", pages=2),
        _make_xml_page(_make_observation(1999, 1)),
    )
    add_run(
        at(5, 1),
        (1, 500, "<oops"),
        (
            1,
            200,
            _make_xml_page(
                _make_observation(2023, "1.5E+07"), pages="many", total="+1"
            ),
        ),
    )
    add_run(at(3, 1), first_page, _make_xml_page(pages=9), country_code="1A")
    add_run(
        at(3, 1), _make_xml_page(_make_observation(2020, 1), total=1), country_code="1A"
    )
    add_run(at(3, 2), first_page, first_page[:-4])
    add_run(at(3, 3), first_page)
    add_run(at(3, 4), _make_xml_page(_make_observation(2020, 1), root="wb:error"))
    add_run(at(3, 5), _make_xml_page(_make_observation(2020, 1)), country_code=None)
    add_run(at(6, 6), None)
    add_run(at(6, 7), "")


def _make_timeline_point(day, *values, **fields):
    entries = [
        {"query": query, "value": str(value), "extracted_value": value}
        for query, value in zip("ab", values, strict=False)
    ]
    return {
        "date": f"{day:%b %d, %Y}",
        "timestamp": str(int(day.timestamp())),
        "values": entries,
        **fields,
    }


def _make_timeline_response(*points):
    return {"interest_over_time": {"timeline_data": points}}


def _record_trend_runs(record):
    def add_run(started_at, *responses, keywords="a,b", country_code="XA", **options):
        record(
            "trends",
            started_at,
            *responses,
            keywords=keywords,
            country_code=country_code,
            **options,
        )

    def make_daily_points(start, n_days, scale):
        days = [start + timedelta(offset) for offset in range(n_days)]
        return [
            _make_timeline_point(
                day, int(scale * (20 + 5 * day.weekday())), int(scale * 30)
            )
            for day in days
        ]

    add_run(
        at(1, 10, 1),
        _make_timeline_response(*make_daily_points(at(1, 1), 10, 2)),
        days_overlap="7 ",
        tz_offset="-120",
    )
    add_run(
        at(1, 15),
        (1, 502, None),
        (
            1,
            200,
            _make_timeline_response(
                *make_daily_points(at(1, 6), 10, 1), _make_timeline_point(at(1, 7), 9)
            ),
        ),
        days_overlap="-3",
    )
    add_run(
        at(1, 15),
        _make_timeline_response(*make_daily_points(at(1, 12), 4, 1.5)),
        (1, 200, _make_timeline_response(_make_timeline_point(at(1, 12), 1))),
        days_overlap="0",
    )
    add_run(
        at(3, 8, 2),
        _make_timeline_response(*make_daily_points(at(2, 1), 36, 2)),
        days_overlap="40000",
        tz_offset="east",
    )
    add_run(
        at(2, 1),
        _make_timeline_response(
            _make_timeline_point(at(1, 9), 0, 0),
            _make_timeline_point(at(1, 30), None, values=None),
        ),
        country_code="XB",
    )
    add_run(at(4, 1), {"error": "no results"}, country_code="XB")
    malformed_values = [
        None,
        5,
        "bare",
        {"query": 7, "value": 7, "extracted_value": 7, "extra": [1.0]},
        {"query": "a"},
    ]
    add_run(
        at(2, 3),
        _make_timeline_response(
            _make_timeline_point(at(2, 1), values=malformed_values),
            _make_timeline_point(at(2, 2), values={}),
        ),
        keywords="a,,a",
        days_overlap="2",
    )
    add_run(
        at(2, 4),
        _make_timeline_response(
            _make_timeline_point(at(2, 3), 3, timestamp=17),
            _make_timeline_point(at(2, 4), 4, 4),
        ),
        keywords="a,,a",
    )
    for invalid_value in ("n/a", 4.0, {"nested": 1}, [], True, 2**70):
        add_run(
            at(4, 2),
            _make_timeline_response(_make_timeline_point(at(4, 1), 5, invalid_value)),
            keywords="typed",
        )
    add_run(
        at(4, 3),
        _make_timeline_response(
            _make_timeline_point(at(4, 2), 6, date=None), None, "text"
        ),
        keywords="typed",
    )
    add_run(
        at(4, 4),
        json.dumps(_make_timeline_response(_make_timeline_point(at(4, 3), 1)))[:-1],
    )
    add_run(at(4, 5), {"interest_over_time": [1]}, keywords="")
    add_run(
        at(4, 6),
        _make_timeline_response(_make_timeline_point(at(4, 3), 1)),
        country_code=None,
        days_overlap="1",
    )
    add_run(at(4, 7), [], keywords=None)


def _make_deliveries():
    rows = []

    def add_version(key, updated_at, fetched_at, labels=(), parent=None, **fields):
        label_structs = (
            None
            if labels is None
            else [
                name and {"id": 1, "name": name.strip("?") or None} for name in labels
            ]
        )
        defaults = {
            "repository": "a/one",
            "url": f"url/{key}",
            "title": "title",
            "state": "open",
            "labels": label_structs,
        }
        metadata = {
            "arrival_id": len(rows) + 1,
            "load_id": fetched_at.month,
            "fetched_at": fetched_at,
        }
        issue_fields = {
            "id": key,
            "updated_at": updated_at,
            "parent_issue_url": parent and f"url/{parent}",
        }
        rows.append({**metadata, **issue_fields, **defaults, **fields})

    ann = {"login": "ann", "id": 1, "site_admin": True}
    bob = {"login": None, "id": 2}
    app = {"id": 1, "permissions": {"pull_requests_comment_only_reviews": "🧩é"}}
    add_version(
        1,
        "2026-01-05T00:00:00Z",
        at(1, 6, 1, 999_999),
        ["bug", None, "bug", "?", "Bug"],
        assignees=[ann, None, ann],
    )
    add_version(
        1, "2026-01-05T02:00:00+02:00", at(1, 6, 23), ["docs"], title=None, author=ann
    )
    add_version(
        1, "2026-01-12 00:00:00", at(1, 12), ["docs", "bug"], title=None, comments=2
    )
    add_version(1, "2026-01-12 08:00:00", at(2, 1), ["bug"], assignee=ann)
    add_version(
        1,
        "2026-03-08T02:30:00.000001Z",
        at(3, 9),
        None,
        state="closed",
        assignee=ann,
        body="🧩" * 40_000,
    )
    add_version(
        1,
        "2026-02-01T00:00:00-03:30",
        at(4, 1),
        ["bug"],
        repository="A/one",
        performed_via_hosted_app=app,
    )
    add_version(1, "2026-01-05T00:00:00Z", at(5, 1), ["feature"])
    add_version(
        2,
        "2025-12-31T23:59:59Z",
        at(1, 6),
        ["question"],
        assignees=[bob, {**ann, "login": "al"}, ann],
        comments=3,
    )
    add_version(
        3,
        "2026-01-01T00:00:00Z",
        at(1, 6),
        ["bug"],
        assignees=[bob, {"login": "no id"}],
        created_at="2025-01-01",
    )
    add_version(
        3,
        "2026-01-04T23:59:59.5Z",
        at(1, 7),
        ["bug", "x"],
        assignees=[bob],
        created_at="2025-01-01 10:00:00",
    )
    add_version(
        3,
        "2026-01-04T23:59:59.500Z",
        at(2, 7),
        ["bug", "x"],
        assignees=[bob],
        reactions={"+1": 5},
        author=bob,
    )
    add_version(
        4,
        "2026-05-20T00:00:00Z",
        at(5, 21),
        ["feature"],
        milestone={"title": "", "due_on": "soon"},
        author={},
    )
    add_version(4, "2026-06-20T00:00:00Z", at(6, 21), ["feature", "x"], state="OPEN")
    add_version(
        5,
        "2026-06-01T00:00:00Z",
        at(3, 1),
        repository="c/ahead",
        url="url/4",
        state=None,
    )
    for invalid_timestamp in (
        None,
        "",
        "2026-03-01",
        "2026-02-30T00:00:00Z",
        "2026-03-01T24:00:00Z",
        "2026-03-01T00:00:00Z\n",
    ):
        add_version(6, invalid_timestamp, at(3, 2), ["bug"], repository="d/unusable")
    add_version(None, "2026-06-29T00:00:00Z", at(2, 2), ["bug"])
    add_version(None, None, at(2, 2))
    parents = {
        10: 11,
        11: 12,
        12: 10,
        13: 12,
        14: 14,
        15: 999,
        16: 4,
        **{key: key + 1 for key in range(20, 30)},
        30: None,
    }
    for key, parent in parents.items():
        add_version(
            key, "2026-04-10T00:00:00Z", at(4, 11), parent=parent, repository="e/tree"
        )
    add_version(31, "2026-04-10T00:00:00Z", at(4, 12), url=None, repository="e/tree")
    return rows


def _make_landed_lines():
    rows = []

    def add_file(folder, path, month, *lines):
        for line in lines:
            text = (
                line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)
            )
            file_metadata = {
                "folder": folder,
                "file_path": path,
                "written_at": at(month, 1),
            }
            rows.append(
                {
                    "line_id": 400_000 * (len(rows) + 1),
                    **file_metadata,
                    "line_text": text,
                }
            )

    def make_record(date, value, indicator="EC.OUT", country="NA", **fields):
        observation = {
            "indicator_id": indicator,
            "country_id": country,
            "date": date,
            "value": value,
        }
        return {
            **observation,
            "indicator_country_date": f"{indicator}_{country}_{date}",
            "job_id": 1,
            "_ing_id": "old",
            **fields,
        }

    period_records = [
        make_record("2023Q4", "0"),
        make_record("2024Q4", "5"),
        make_record("2024M02", "1e999"),
        make_record("2024M13", "1"),
        make_record("1899", "1"),
    ]
    add_file(
        "na_ec_out",
        "1.jsonl.gz",
        1,
        make_record("2023", "10"),
        make_record("2024", None),
        make_record("2024", None),
        *period_records,
    )
    add_file(
        "na_ec_out",
        "2026/04/é 100%+.jsonl.gz",
        4,
        make_record("2023", "1.5E+01"),
        make_record("2024", "-30"),
        make_record("2022", 5),
    )
    add_file(
        "na_ec_out",
        "_old/.a:b=c.jsonl.gz",
        2,
        make_record("2023", None),
        make_record("2023", "n/a"),
        make_record("2023", "10"),
    )
    add_file(
        "na_ec_out",
        "9.jsonl.gz",
        5,
        make_record("2024", "60", indicator_country_date="EC.OUT_NA_2024 "),
    )
    add_file("na_ec_out", "notes.txt", 1, "no JSON")
    add_file("na_ec_out", "3.jsonl.gz.tmp", 1, make_record("2023", "99"))
    add_file("na_ec_out", "4.json.gz", 1, make_record("2023", "98"))
    population_records = [
        make_record("2020", "2", "PP.HEAD.TOTL", country)
        for country in ("NA", "1A", "XB")
    ]
    add_file(
        "_1a_mixed",
        "1.jsonl.gz",
        3,
        *population_records,
        make_record("2024", "0", "PP.HEAD.TOTL"),
        make_record(None, "1", country=None),
    )
    other_country_records = [
        make_record("2024", value, country=country)
        for country, value in (("1A", "60"), ("XB", "-1"), ("XC", "3"))
    ]
    add_file("_1a_mixed", "2.jsonl.gz", 4, *other_country_records)
    add_file(
        "xb_broken",
        "1.jsonl.gz",
        1,
        make_record("2021", "1"),
        "",
        "[]",
        '{"value": "1"}',
        '{"cut',
        make_record("2021", "2"),
    )
    add_file(
        "xb_broken",
        "2.jsonl.gz",
        5,
        {"indicator_country_date": 7},
        json.dumps(make_record("2020", "1")) + " x",
    )
    add_file("xc_blank", "1.jsonl.gz", 1, "")
    add_file("xd_stray", "readme", 1, "nothing to load")
    return rows


def _make_listing_records():
    rows = []

    def add_record(month, payload):
        text = (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        )
        metadata = {
            "record_id": len(rows) + 1,
            "load_id": 100 - len(rows) // 3,
            "fetched_at": at(month, 1, micros=len(rows)),
        }
        rows.append({**metadata, "payload": text})

    def make_listing(key, price, day=1, images=(), **fields):
        defaults = {
            "status": "active",
            "make": {"const_key": "M"},
            "model": {"const_key": "X"},
            "sold_at": None,
        }
        image_structs = [
            (
                image
                if not isinstance(image, int)
                else {"id": image, "path": f"{image}.jpg"}
            )
            for image in images
        ]
        return {
            "id": key,
            "price": price,
            "updated_at": f"2026-01-{day:02}T00:00:00Z",
            "images": image_structs,
            **defaults,
            **fields,
        }

    nested_image = {
        "id": 2,
        "renditions": [{"formats": ["jpg", None]}, None, {"formats": []}],
    }
    features = [{"const_key": "B"}, {"const_key": "B"}, {"const_key": "A"}, None]
    add_record(
        1,
        make_listing(
            "first",
            "on request",
            1,
            [{"id": 1.5}, 2**60 + 1],
            registration_date="2020-01-01T01:00:00+01:00",
        ),
    )
    add_record(
        1,
        make_listing(
            "z",
            "on request",
            title="",
            never=None,
            later=None,
            registration_date="2024-01-30",
            vin="N/A",
        ),
    )
    add_record(
        1,
        make_listing(
            "a",
            100,
            1,
            [1, nested_image, None],
            seller={"id": "s", "rating_average": 4},
            hot=False,
            gone=1,
        ),
    )
    add_record(
        1,
        make_listing(
            "b",
            200,
            1,
            [nested_image],
            seller={"rating_average": 4.0},
            hot=1,
            mileage="1200",
            catalog_features=features,
        ),
    )
    add_record(
        2,
        make_listing(
            "a",
            90.5,
            3,
            [3],
            location_post_code=1.5,
            vin=" abcdefgh123456789 ",
            registration_date="2024-02-29",
        ),
    )
    add_record(
        2,
        make_listing(
            "a",
            90.0,
            2,
            [nested_image],
            location_post_code=True,
            fuel_consumption_combined=7,
            registration_date=2024,
        ),
    )
    add_record(
        2,
        make_listing(
            "A",
            0,
            extras={
                "Tow Bar": True,
                "+1": 2,
                "-1": -3,
                "größe": "L",
                "a__B c": {},
                "CO2.class": "A",
            },
        ),
    )
    for invalid_payload in (
        None,
        "",
        '{"id": "cut',
        "[]",
        '{"id": "x"} trailing',
        "<html>",
    ):
        add_record(3, invalid_payload)
    add_record(
        4,
        make_listing(
            "a",
            100.0,
            4,
            warranty=["engine", 12, [], {"months": 1}],
            registration_date="2023-02-29",
        ),
    )
    add_record(
        2,
        make_listing(
            "a",
            70,
            4,
            [9],
            warranty=24,
            extras={"towBar": "yes"},
            created_at={"date": "2025-02-30T10:00:00Z"},
        ),
    )
    add_record(
        4,
        make_listing(
            "c",
            300,
            1,
            [4],
            warranty={"months": 12},
            later="2026-01-01 10:00:00.25",
            vin="ABCDEFGH123456789",
        ),
    )
    scores = {
        "uniform_price_percentiles": [1, 1, None, 2.0, 2.5, "3", True, [4], 2**70],
        "bands": [[1, None], [], [[2.5]]],
    }
    add_record(
        4,
        make_listing(
            "d",
            50,
            1,
            [4, 5],
            price_score=scores,
            later=5,
            created_at={"date": "2026-01-01T00:00:00+05:30"},
        ),
    )
    add_record(
        4,
        make_listing(
            None,
            1,
            **{
                LONG_KEY.format("on"): 1,
                LONG_KEY.format("up"): None,
                "k" * 63: 'a "quoted": \\',
            },
        ),
    )
    add_record(4, make_listing(7, 1e3, hot="yes"))
    add_record(4, {})
    for key, images in {
        "p": [20],
        "n": [21, 22],
        "y": [20, 21],
        "m": [23],
        "x": [22, 23],
    }.items():
        add_record(6, make_listing(key, 100, 1, images, power=None, vin="N/A"))
    nested = "bottom"
    for _ in range(3):
        nested = {"down": [{"in": nested}]}
    add_record(1, make_listing("reserved", 1, 1, [{"_ing_id": "x", "id": 31}]))
    add_record(6, {"id": "deep", "make": None, "price": -5, **nested})
    return rows


def _make_stored_columns():
    types = {
        "id": "text",
        "price": "bigint",
        "status": "text",
        "hot": "bool",
        "mileage": "bigint",
        "sold_at": None,
    }
    types |= {
        "later": None,
        "unused": "double",
        "location_post_code": "text",
        "fuel_consumption_combined": "double",
    }
    columns = [("listings", *column) for column in types.items()] + [
        ("listings__images", "id", "bigint")
    ]
    field_names = ("column_id", "table_name", "column_name", "data_type")
    return [
        dict(zip(field_names, (column_id, *column), strict=True))
        for column_id, column in enumerate(columns)
    ]


def tables():
    """Return the rows of all ten input tables, keyed by table name."""
    recorder = _RunRecorder()
    for record_runs in (_record_issue_runs, _record_indicator_runs, _record_trend_runs):
        record_runs(recorder.run)
    bookmarks = [
        ("a/one", "2026-05-01T00:00:00Z"),
        ("a/one", "2026-01-05T01:00:00+01:00"),
        ("e/tree", "2026-06-01T00:00:00Z"),
    ]
    bookmarks += [
        ("e/tree", None),
        ("A/one", "2026-12-01T00:00:00Z"),
        ("retired", "2025-01-01T00:00:00Z"),
        ("c/ahead", "x"),
    ]
    load_log = [
        (1, "issues", 0, 2),
        (1, "issues", 0, 2),
        (1, None, 0, 1),
        (2, "issues", 1, 3),
        (2, "a", 0, 4),
        (3, None, 1, 5),
    ]
    load_log += [(4, "issues", 0, 6), (100, "listings", 0, 7), (77, "issues", 0, 8)]
    return {
        "source_runs": recorder.runs,
        "issue_pages": recorder.responses["issues"],
        "indicator_pages": recorder.responses["indicators"],
        "trend_responses": recorder.responses["trends"],
        "issue_versions": _make_deliveries(),
        "landed_lines": _make_landed_lines(),
        "listing_records": _make_listing_records(),
        "stored_columns": _make_stored_columns(),
        "saved_bookmarks": [
            {
                "state_id": state_id,
                "repository": repository,
                "saved_at": at(6, 20 - state_id),
                "cursor_value": cursor,
            }
            for state_id, (repository, cursor) in enumerate(bookmarks, 1)
        ],
        "load_log": [
            {
                "load_id": load_id,
                "schema_name": name,
                "status": status,
                "inserted_at": at(6, day),
            }
            for load_id, name, status, day in load_log
        ],
    }

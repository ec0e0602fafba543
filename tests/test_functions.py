"""Tests for column expressions: timestamps, name normalization, text, JSON and XML."""

import json
from datetime import UTC, date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions import json_values as js
from quayside.functions import names, text, times
from quayside.runtime import create_small_df
from quayside.session import session_settings
from tests.support import plain


def apply(spark, function, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return (
        df.select(function(F.col("value")))
        .toArrow()
        .column(0)
        .to_pylist(maps_as_pydicts="strict")
    )


def test_timestamp_parsing_matches_in_spark_and_python(spark):
    dates = [
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "1500-01-01",
        "2026-13-01",
        "2026-1-01",
    ]
    time_parts = [
        "",
        "T00:00:00",
        " 23:59:59.123456",
        "T24:00:00",
        "T10:00:60",
        "T10:00",
        "T10:00:00.1234567",
        "t10:00:00",
    ]
    offsets = ["", "Z", "+05:30", "-18:00", "+18:01", "+01:60", "+0100", "z", "\n"]
    inputs = ["".join(parts) for parts in product(dates, time_parts, offsets)]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        parsed = apply(spark, times.to_instant, inputs)
    assert parsed == [
        plain.instant(value) if times.is_iso_timestamp(value) else None
        for value in inputs
    ]
    assert sum(timestamp is not None for timestamp in parsed) == 16


def test_date_extraction_and_formatting_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 5, 120, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert apply(spark, times.day_of, timestamps, "timestamp") == [
            date(2026, 3, 8),
            date(1969, 12, 31),
        ]
        assert apply(spark, times.run_stamp, timestamps, "timestamp") == [
            "20260308_023005",
            "19691231_235959",
        ]
        assert (
            apply(
                spark,
                lambda ts: times.to_instant(times.format_iso_timestamp(ts)),
                timestamps,
                "timestamp",
            )
            == timestamps
        )


@pytest.mark.parametrize(
    ("start", "shift", "end"),
    [
        ("2024-01-30", {"days": 2, "months": 1}, "2024-03-01"),
        ("2023-02-28", {"months": 1}, "2023-03-28"),
        ("2024-02-29", {"years": 1}, "2025-02-28"),
        ("2024-02-29", {"years": 1, "months": 1}, "2025-03-29"),
        ("2026-03-01", {"days": -180}, "2025-09-02"),
        ("2026-09-07", {"weeks": -1, "months": -6}, "2026-02-28"),
        ("1899-12-31", {"days": 1}, None),
    ],
)
def test_shift_date_applies_days_before_months(spark, start, shift, end):
    shifted = apply(
        spark,
        lambda value: times.shift_date(times.parse_iso_date(value), **shift).cast(
            "string"
        ),
        [start],
    )
    assert shifted == [end]


def test_normalizes_keys_to_snake_case():
    keys = [
        "towBar",
        "Tow Bar",
        "+1",
        "-1",
        "EC.OUT.CD",
        "größe",
        "0-100 km/h",
        "a__B",
        "co2Class",
    ]
    expected = [
        "tow_bar",
        "tow_bar",
        "x1",
        "_1",
        "ec_out_cd",
        "gr_e",
        "_0_100_km_h",
        "a__b",
        "co2_class",
    ]
    assert list(map(names.normal_name, keys)) == expected
    assert names.normal_name("reactions___1") == "reactions___1"


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aZ9_+-. é🧩\n", max_size=90), min_size=20, max_size=30))
def test_naming_rules_match_in_spark_and_python(spark, keys):
    keys = [*keys, "n" * 63, "n" * 64]
    assert apply(spark, names.normal_name_of, keys) == list(
        map(names.normal_name, keys)
    )
    assert list(map(names.normal_name, keys)) == list(map(plain.normal, keys))
    assert apply(spark, names.short_name_of, keys) == list(map(names.short_name, keys))


def test_shortened_names_with_same_prefix_and_suffix_do_not_collide():
    short_names = {
        names.short_name(f"{'h' * 40}{middle}{'t' * 40}") for middle in range(1_000)
    }
    assert len(short_names) == 1_000 and set(map(len, short_names)) == {63}


def test_parses_numeric_strings_strictly(spark):
    assert apply(
        spark, text.numeric_option, [" 5 ", "-1", "+1", "1234567890", "5\t", "", None]
    ) == [5, -1, *[None] * 5]
    assert apply(
        spark, text.numeric_value, ["007", "-1.5E+02", "1e999", "NaN", ".5", " 1", "1d"]
    ) == [7, -150, *[None] * 5]


def test_composite_and_hash_keys_preserve_null_positions(spark):
    assert apply(
        spark, lambda part: text.composite_key(F.lit("a"), part, F.lit(3)), ["b", None]
    ) == ["a_b_3", "a_None_3"]
    pairs_df = create_small_df(
        spark,
        [("a", None), (None, "a"), ("a", ""), ("a ", ""), ("", "a")],
        "x string, y string",
    )
    assert pairs_df.select(text.hash_id(F.col("x"), F.col("y"))).distinct().count() == 5


def test_path_escaping_round_trips(spark):
    paths = ["../up", "_a/.b", "50%25 + é:1"]
    assert apply(spark, text.escape_path, paths)[:2] == ["%2E./up", "%5Fa/%2Eb"]
    assert (
        apply(spark, lambda path: text.unescape_path(text.escape_path(path)), paths)
        == paths
    )


def test_parse_json_returns_null_for_malformed_input(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        None,
        "",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
    ]
    is_parsed = apply(
        spark,
        lambda value: js.parse_json(value).isNotNull(),
        [" {} ", "[]", "4", *malformed],
    )
    assert is_parsed == [True] * 3 + [False] * len(malformed)


def test_json_getters_return_null_on_type_mismatch(spark):
    documents = [
        f'{{"a": {value}}}' for value in ("4", "4.0", '"4"', "true", "null", "[4]")
    ]

    def extract_field(getter):
        return apply(
            spark, lambda value: getter(js.parse_json(value), "$.a"), documents
        )

    assert extract_field(js.json_integer) == [4, None, None, None, None, None]
    assert extract_field(js.json_double) == [None, 4.0, None, None, None, None]
    assert extract_field(js.json_number) == [4.0, 4.0, None, None, None, None]
    assert extract_field(js.json_string) == [None, None, "4", None, None, None]
    assert extract_field(js.json_length) == [0, 0, 0, 0, 0, 1]


def test_set_json_field_preserves_other_fields(spark):
    documents = [
        {},
        {"a": None, "b": [2, {"job": 1}, None], "c": 'é"\n'},
        {"job": None, "n": None, "z": [0.5, 1]},
    ]
    updated = apply(
        spark,
        lambda value: js.set_json_field(value, js.parse_json(value), "job", F.lit(3)),
        map(json.dumps, documents),
    )
    assert [json.loads(value) for value in updated] == [
        {**document, "job": 3} for document in documents
    ]

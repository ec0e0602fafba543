"""Tests for the generic operators, checked against plain Python reference implementations."""

import json
import random
from statistics import median

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.columns import LIST_IDX, PARENT_ID, ROOT_ID, ROW_ID
from quayside.operators import documents, graph, nested, ordered, schema
from quayside.operators.contracts import Contract
from quayside.operators.schema import Schema, ObservedType
from quayside.runtime import create_small_df
from quayside.session import session_settings
from tests.support import plain
from tests.support.comparing import assert_same_rows, rows


@pytest.fixture(params=[1_000, 20], ids=["no hot key", "one hot key"])
def hot_key_limit(request, spark):
    conf = {
        ordered.HOT_KEY_ROWS_CONF: request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf):
        yield


def make_skewed_rows():
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 8 + ["a", "b", None]),
            time,
            rng.choice([-2.5, 0.0, 1.0, 1.001, 3.0]),
        )
        for time in range(90)
    ]


def test_window_functions_match_reference_implementation(spark, hot_key_limit):
    value = F.col("value")
    result_df = ordered.numbered(
        create_small_df(
            spark, make_skewed_rows(), "key string, time int, value double"
        ),
        ["key"],
        ["time"],
        "number",
        before=ordered.lag_value(value),
        after=ordered.lead_value(value),
        first=ordered.first_before(value),
        peak=ordered.max_before(value),
    )
    expected = []
    for group in plain.group_by(make_skewed_rows(), lambda row: row[0]).values():
        values = [row[2] for row in group]
        for index, row in enumerate(group):
            lag_and_lead = [None, *values][index], [*values, None][index + 1]
            expected.append(
                (
                    *row,
                    index + 1,
                    *lag_and_lead,
                    values[0] if index else None,
                    max(values[:index], default=None),
                )
            )
    assert_same_rows(rows(result_df), expected)


def test_ranks_and_medians_are_exact(spark, hot_key_limit):
    data = [*make_skewed_rows(), ("even", 0, 1.0), ("even", 1, 2.0), ("even", 2, None)]
    df = create_small_df(spark, data, "key string, time int, value double")
    values_by_key = {
        key: [row[2] for row in data if row[0] == key and row[2] is not None]
        for key, _, _ in data
    }
    ranks = [
        (
            *row,
            (
                None
                if row[2] is None
                else 1 + sum(other > row[2] for other in values_by_key[row[0]])
            ),
        )
        for row in data
    ]
    assert_same_rows(rows(ordered.with_rank(df, ["key"], "value", "rank")), ranks)
    assert_same_rows(
        rows(ordered.median_by_key(df, ["key"], "value", "m")),
        [(key, median(values)) for key, values in values_by_key.items()],
    )


def test_resolves_roots_of_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    cycle_edges = [
        (100, 100),
        (101, 102),
        (102, 103),
        (103, 101),
        (104, 103),
        (105, 104),
    ]
    result_df = graph.resolve_roots(
        create_small_df(spark, chain_edges + cycle_edges, "node int, parent int")
    )
    assert rows(result_df) == [(node, 0, node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cycle_edges
    ]


def test_randomly_ordered_token_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(40), 40)
    chain_edges = [
        (node, token)
        for index, node in enumerate(nodes)
        for token in (index, index + 1)
    ]
    star_edges = [(node, -1) for node in range(100, 130)] + [(500, -2)]
    result_df = graph.connected_components(
        create_small_df(spark, chain_edges + star_edges, "node int, token int")
    )
    assert rows(result_df) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 130)
    ]


ORDERS_SCHEMA = """id int, Buyer struct<fullName: string, `a.b`: struct<tags: array<string>>>,
            items array<struct<`+1`: int, parts: array<struct<n: int>>>>, grid array<array<int>>"""


def test_split_and_nest_round_trip(spark):
    populated_order = (
        1,
        ("x", (["t", None, "t"],)),
        [(1, [(5,), (6,)]), (2, [])],
        [[1, None], [], [3]],
    )
    orders_df = spark.createDataFrame(
        [populated_order, (2, (None, ([],)), [], [])], ORDERS_SCHEMA
    )
    tables = nested.split_nested_tables(
        orders_df.withColumn(ROW_ID, F.col("id").cast("string")), "orders"
    )
    assert {name: df.count() for name, df in tables.items()} == {
        "orders": 2,
        "orders__buyer__a_b__tags": 3,
        "orders__items": 2,
        "orders__items__parts": 2,
        "orders__grid": 3,
        "orders__grid__list": 3,
    }
    assert tables["orders"].columns == ["id", "buyer__full_name", ROW_ID]
    parts_df = nested.join_parent_columns(
        tables["orders__items__parts"], tables["orders__items"], "x1"
    )
    assert rows(parts_df, ROOT_ID, "x1", LIST_IDX, "n") == [
        ("1", 1, 0, 5),
        ("1", 1, 1, 6),
    ]
    assert sorted(
        nested.nest_tables(tables, "orders", orders_df.schema).collect()
    ) == sorted(orders_df.collect())


def test_flatten_rejects_normalized_column_name_collision(spark):
    with pytest.raises(ValueError, match="tow_bar"):
        nested.flatten_objects(spark.sql("SELECT 1 AS towBar, 2 AS `Tow Bar`"))


def test_drops_system_columns_and_overwrites_with_constants(spark):
    loaded_df = spark.sql(f"SELECT 1 AS job_id, 'x' AS {ROW_ID}, 'y' AS a{PARENT_ID}")
    assert nested.with_constant_columns(
        nested.drop_prefixed_columns(loaded_df), job_id=2
    ).first().asDict() == {"job_id": 2, f"a{PARENT_ID}": "y"}


JSON_KEYS = st.sampled_from(["a", "bC", "+1", "é", "x y"])
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=4)
)
JSON_VALUES = st.recursive(
    JSON_SCALARS | st.just("2026-01-01T00:00:00Z"),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children, max_size=3),
    max_leaves=12,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.dictionaries(JSON_KEYS, JSON_VALUES), min_size=15, max_size=20))
def test_explode_preserves_all_document_values(spark, input_documents):
    df = create_small_df(
        spark,
        enumerate(map(json.dumps, input_documents)),
        "number int, document string",
    )
    cells_df = documents.explode_cells(
        documents.explode_documents(df, "document", "listings")
    )
    expected = [
        (
            index,
            table_name,
            list(path),
            column,
            plain.value_type(value),
            value if value is None or isinstance(value, str) else json.dumps(value),
        )
        for index, document in enumerate(input_documents)
        for table_name, _, path, values in plain.normalize_to_rows(document)
        for column, value in values.items()
    ]
    assert_same_rows(
        rows(
            cells_df,
            "number",
            "table_name",
            "index_path",
            "column_name",
            "value_type",
            "text",
        ),
        expected,
    )


def test_preserves_numeric_literals_at_any_depth(spark):
    document = '{"a":[' * 200 + '1.50, 1E+2, "\\ud800"' + "]}" * 200
    cells_df = documents.explode_cells(
        documents.explode_documents(
            create_small_df(spark, [(document,)], "d string"), "d", "t"
        )
    )
    assert rows(cells_df, F.size("index_path"), "text") == [
        (200, "1.50"),
        (200, "1E+2"),
        (200, "?"),
    ]


def make_sightings(column, *value_types):
    return [
        ObservedType("t", None, column, value_type, position)
        for position, value_type in enumerate(value_types)
    ]


def test_first_value_sets_column_type_and_mismatches_get_variant_columns():
    evolved = Schema().evolve(
        make_sightings("a", "bigint", "double")
        + make_sightings("b", "double", "bigint")
        + make_sightings("c", None)
    )
    assert evolved.tables == {
        "t": {"a": "bigint", "a__v_double": "double", "b": "double", "c": None}
    }
    assert evolved.evolve(make_sightings("a", "double", "bigint")) is evolved
    assert Schema.from_json(evolved.to_json()) == evolved


def test_schema_evolution_preserves_existing_column_order():
    stored = Schema({"t": {"z": "text", "later": None}}, version=3)
    evolved = stored.evolve(
        make_sightings("z", "bool")
        + make_sightings("later", "bool")
        + make_sightings("a", "text")
    )
    assert list(evolved.tables["t"].items()) == [
        ("z", "text"),
        ("later", "bool"),
        ("a", "text"),
    ]
    assert (evolved.version, [change.change for change in evolved.changes]) == (
        4,
        ["typed", "new_column"],
    )
    assert evolved.version_hash != stored.version_hash
    assert (
        "z__v_bool"
        in stored.evolve(make_sightings("z", "bool"), coerce_to_text=False).tables["t"]
    )


def test_oversized_schema_is_rejected_instead_of_truncated(spark):
    with pytest.raises(ValueError, match="keyed by data"):
        schema.collect_schema_rows(spark.range(schema.MAX_SCHEMA_ENTRIES + 1))


def test_table_contract_overrides_source_contract_per_rule():
    source_contract = Contract(tables="freeze", data_type="freeze")
    assert source_contract.overridden_by(
        Contract(tables="evolve", columns="freeze")
    ).frozen_rules == ["columns", "data_type"]
    assert Contract().frozen_rules == []
    with pytest.raises(ValueError):
        Contract(tables="ignore")

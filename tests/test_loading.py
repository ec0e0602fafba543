"""Tests for loading records into files and databases: write modes, schema evolution, contracts and failures."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside import runtime
from quayside.columns import DOCUMENT, LIST_IDX, PARENT_ID, ROOT_ID, ROW_ID
from quayside.operators.contracts import Contract
from quayside.operators.nested import drop_prefixed_columns, join_parent_columns
from quayside.plans import LoadRejected, TableSpec, ledger, load
from quayside.plans.exports import export_schema
from quayside.runtime import create_small_df
from quayside.sinks.files import FileDataset
from tests.support.comparing import rows

APPEND_SPEC = TableSpec("t", order_by=("n",))
MERGE_SPEC = TableSpec("t", "merge", primary_key=("id",), order_by=("n",))


def records(spark, *documents, first=0):
    return create_small_df(
        spark,
        enumerate(map(json.dumps, documents), first),
        f"n bigint, {DOCUMENT} string",
    )


def get_load_statuses(dataset):
    return rows(ledger.read_load_attempts(dataset, "t"), "load_id", "status", "n_rows")


def test_normalizes_documents_into_typed_parent_and_child_tables(spark, dataset):
    long_key = "a_very_long_name_" * 5
    first = {
        "createdAt": "2026-01-01T01:00:00.000001+01:00",
        "seller": {"rating": 4},
        "tags": ["x", None],
        "sold": None,
    }
    second = {
        "seller": {"rating": 4.5},
        "day": "2026-01-01",
        "hot": True,
        long_key: "🧩" * 40_000,
        "n": "overwritten",
    }
    schema = load(records(spark, first, second), APPEND_SPEC, dataset, "1").schema
    root_df = dataset.scan("t")
    assert dict(drop_prefixed_columns(root_df).dtypes) == {
        "created_at": "timestamp",
        "seller__rating": "bigint",
        "seller__rating__v_double": "double",
        "day": "string",
        "hot": "boolean",
        dataset.stored_name(long_key): "string",
        "n": "bigint",
    }
    assert schema.tables["t"]["sold"] is None and schema == ledger.stored_schema(
        dataset, "t"
    )
    assert rows(
        dataset.read(
            "t",
            f"n bigint, created_at timestamp, seller__rating double, {long_key} string",
        )
    ) == [
        (0, datetime(2026, 1, 1, microsecond=1, tzinfo=UTC), 4.0, None),
        (1, None, 4.5, "🧩" * 40_000),
    ]
    assert rows(
        join_parent_columns(dataset.scan("t__tags"), root_df, "n"),
        "n",
        LIST_IDX,
        "value",
    ) == [(0, 0, "x"), (0, 1, None)]


def test_stores_edge_case_keys_and_large_values(spark, dataset):
    large_value = "x" * 21_000_000
    document = {
        "": 1,
        "_metadata": 2,
        "order": 3,
        'it\'s `a` "key"': 4,
        "_ing_id": "old",
        "select": [{"": large_value}],
    }
    load(records(spark, document), APPEND_SPEC, dataset, "1")
    assert rows(
        dataset.read(
            "t", "`` bigint, _metadata bigint, order bigint, it_s_a_key_ bigint"
        )
    ) == [(1, 2, 3, 4)]
    assert rows(dataset.read("t__select", "`` string")) == [(large_value,)]


def test_merge_replaces_entire_rows_and_their_descendants(spark, dataset):
    nested_fields = {"title": "old", "items": [{"parts": [1, 2]}, {"parts": [3]}]}
    load(
        records(spark, {"id": 1, **nested_fields}, {"id": 2, **nested_fields}),
        MERGE_SPEC,
        dataset,
        "1",
    )
    batch_df = records(
        spark, {"id": 1, **nested_fields}, {"id": 1, "new": 1.5}, {"id": 3}
    )
    for load_id in ("2", "3"):
        load(batch_df, MERGE_SPEC, dataset, load_id)
        assert rows(dataset.scan("t"), "id", "title", "new") == [
            (1, None, 1.5),
            (2, "old", None),
            (3, None, None),
        ]
        parts_df = dataset.scan("t__items__parts")
        assert rows(
            join_parent_columns(parts_df, dataset.scan("t"), "id", through=ROOT_ID),
            "id",
            "value",
        ) == [(2, 1), (2, 2), (2, 3)]
        assert (dataset.scan("t__items").count(), parts_df.count()) == (2, 3)
    assert rows(dataset.scan(ledger.SCHEMA_VERSIONS_TABLE), "version") == [(1,), (2,)]


def test_rerunning_completed_load_is_idempotent(spark, dataset):
    duplicates_df = records(spark, {"a": [1]}, {"a": [1]}).drop("n")
    assert not load(duplicates_df, TableSpec("t"), dataset, "1").repeated
    assert load(duplicates_df, TableSpec("t"), dataset, "1").repeated
    assert dataset.scan("t__a").select(PARENT_ID).distinct().count() == 2
    assert get_load_statuses(dataset) == [("1", 0, 2)]


def test_replace_truncates_child_tables_missing_from_new_load(spark, dataset):
    spec = TableSpec("t", "replace", order_by=("n",))
    load(records(spark, {"a": 1, "tags": [1]}), spec, dataset, "1")
    load(records(spark, {"a": 2}), spec, dataset, "2")
    assert rows(dataset.scan("t"), "a") == [(2,)] and dataset.scan("t__tags").isEmpty()


def test_replace_overwrites_only_routes_of_successful_loads(spark, dataset):
    spec = TableSpec("t", "replace", order_by=("route",), route_by=("route",))
    initial_df = spark.sql(
        "SELECT explode(array('changed', 'emptied', 'failed', 'absent')) AS route, array(1, 2) AS items"
    )
    load(initial_df, spec, dataset, "first")
    batch_df = spark.sql(
        "SELECT explode(array('changed', 'failed')) AS route, array(9) AS items"
    )
    attempts_df = create_small_df(
        spark,
        [("changed", None), ("emptied", None), ("failed", "no")],
        "route string, failure string",
    )
    load(batch_df, spec, dataset, F.col("route"), attempts=attempts_df)
    items_df = dataset.scan("t__items").join(
        dataset.scan("t").selectExpr(f"{ROW_ID} AS {PARENT_ID}", "route"),
        PARENT_ID,
        "full",
    )
    assert rows(items_df, "route", "value") == [
        ("absent", 1),
        ("absent", 2),
        ("changed", 9),
        ("failed", 1),
        ("failed", 2),
    ]
    assert get_load_statuses(dataset) == [
        ("changed", 0, 1),
        ("emptied", 0, 0),
        ("failed", 1, 0),
        ("first", 0, 4),
    ]


def test_merge_replaces_previously_appended_rows(spark, files):
    append_spec = TableSpec("t", primary_key=("id",), order_by=("n",))
    load(
        records(spark, {"id": 1, "v": [1]}, {"id": 1, "v": [2]}, {"id": 2, "v": [3]}),
        append_spec,
        files,
        "1",
    )
    load(records(spark, {"id": 1, "v": [4]}), MERGE_SPEC, files, "2")
    assert rows(files.scan("t"), "id") == [(1,), (2,)] and rows(
        files.scan("t__v"), "value"
    ) == [(3,), (4,)]


def test_keep_newer_ignores_older_records(spark, dataset):
    spec = TableSpec(
        "t", "merge", primary_key=("a", "b"), order_by=("version",), keep_newer=True
    )
    schema = "a string, b string, version int"
    load(
        create_small_df(spark, [("x", "y", 5), ("x", "y ", 5)], schema),
        spec,
        dataset,
        "1",
    )
    load(
        create_small_df(spark, [("x", "y", 4), ("x", "y ", 6), ("xy", "", 1)], schema),
        spec,
        dataset,
        "2",
    )
    assert rows(dataset.scan("t"), "a", "b", "version") == [
        ("x", "y", 5),
        ("x", "y ", 6),
        ("xy", "", 1),
    ]


def test_merge_does_not_read_or_rewrite_unaffected_range_partitions(
    spark, files, monkeypatch
):
    monkeypatch.setattr(runtime, "_SMALL_BYTES_PER_CORE", 0)
    spec = TableSpec(
        "t",
        "merge",
        ("id",),
        order_by=("n",),
        keep_newer=True,
        range_by="id",
        range_width=1000,
    )
    load(
        spark.range(32_000).selectExpr("id", "5 AS n", "array(1) AS v"),
        spec,
        files,
        "1",
    )
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(files.root).glob("t*/*/*.parquet")
        if "=7000" not in path.parent.name
    }
    assert len({path.parent for path in unaffected_files}) == 2 * 31
    for path in unaffected_files:
        path.write_text("made-up damage, which any reader would trip over")
    load(
        spark.range(7100, 7300).selectExpr(
            "id", "if(id = 7100, 4, 6) AS n", "array(8, 9) AS v"
        ),
        spec,
        files,
        "2",
    )
    for path, content in unaffected_files.items():
        assert path.read_text().startswith("made-up damage")
        path.write_bytes(content)
    root_df, child_df = (
        spark.read.parquet(files.folder(table)) for table in ("t", "t__v")
    )
    assert rows(root_df.groupBy("n").count()) == [(5, 31_801), (6, 199)]
    assert rows(
        join_parent_columns(child_df, root_df, "n").groupBy("n", "value").count()
    ) == [(5, 1, 31_801), (6, 8, 199), (6, 9, 199)]


def test_table_hierarchy_keeps_range_partitioning_of_first_load(spark, files):
    for load_id, width in enumerate((10, 1000)):
        spec = TableSpec(
            "t", "merge", ("id",), order_by=("n",), range_by="id", range_width=width
        )
        batch_df = records(
            spark, *({"id": key, "v": [load_id]} for key in ("a15", "a25", "none"))
        )
        load(batch_df, spec, files, str(load_id))
    assert rows(files.scan("t__v"), "_ing_range", "value") == [
        (None, 1),
        ("10", 1),
        ("20", 1),
    ]


def test_renames_reserved_field_names_in_array_elements(spark, files):
    load(records(spark, {"items": [{"_ing_id": "x"}]}), APPEND_SPEC, files, "1")
    load(
        spark.sql("SELECT 1 AS n, array(named_struct('_ing_id', 'y')) AS items"),
        APPEND_SPEC,
        files,
        "2",
    )
    assert rows(
        join_parent_columns(files.scan("t__items"), files.scan("t"), "n"),
        "n",
        "source_ing_id",
    ) == [(0, "x"), (1, "y")]


def test_widened_and_parsed_values_round_trip(spark, dataset):
    no_coercion_spec = TableSpec("t", order_by=("n",), coerce_to_text=False)
    load(
        records(spark, {"a": 1.5, "b": "2020-01-01 01:00:00+01:00"}),
        no_coercion_spec,
        dataset,
        "1",
    )
    load(
        records(spark, {"a": 2**60 + 1, "b": "soon"}, {"a": 7.0}, first=1),
        no_coercion_spec,
        dataset,
        "2",
    )
    assert rows(dataset.read("t", "n bigint, a bigint, b string")) == [
        (0, None, "2020-01-01 01:00:00+01:00"),
        (1, 2**60 + 1, "soon"),
        (2, None, None),
    ]
    assert rows(dataset.read("t", "a double, b timestamp"))[0] == (
        1.5,
        datetime(2020, 1, 1, tzinfo=UTC),
    )


def test_load_exceeding_max_columns_is_rejected_and_recorded(spark, files):
    with pytest.raises(LoadRejected, match="over 10 columns"):
        load(
            records(spark, dict.fromkeys("abcdefghijk", 1)),
            TableSpec("t", max_columns=10),
            files,
            "1",
        )
    assert get_load_statuses(files) == [("1", 1, 0)]


def test_database_rejects_null_primary_key_after_empty_first_load(spark, database):
    load(records(spark), MERGE_SPEC, database, "1")
    load(records(spark, {"id": 1, "title": "a"}), MERGE_SPEC, database, "2")
    with pytest.raises(
        Exception, match="'id' +cannot accept a NULL"
    ), database.database.transaction() as txn:
        assert txn.execute('UPDATE "dataset"."t" SET "title" = NULL') == 1
        txn.execute('UPDATE "dataset"."t" SET "id" = NULL')


def test_schema_drift_in_typed_columns_is_handled_like_documents(spark, dataset):
    first_query = """SELECT 1 AS n, 4 AS a, 'x' AS b, date'2026-01-02' AS day, 1.50 AS cost,
                      string(NULL) AS idle, map('k', 1) AS m"""
    load(spark.sql(first_query), APPEND_SPEC, dataset, "1")
    load(
        spark.sql("SELECT 2 AS n, 'four' AS a, timestamp'2026-01-01 00:00:00Z' AS b"),
        APPEND_SPEC,
        dataset,
        "2",
    )
    assert "idle" not in dataset.scan("t").columns
    assert rows(
        dataset.scan("t"), "n", "a", "a__v_text", "b", "day", "cost", "m__k"
    ) == [
        (1, 4, None, "x", date(2026, 1, 2), Decimal("1.50"), 1),
        (2, None, "four", "2026-01-01T00:00:00Z", None, None, None),
    ]


def test_mixed_type_column_uses_widest_type_without_order_by(spark, files):
    load(
        records(spark, {"a": 4, "b": 4}, {"a": 4.5, "b": True}).drop("n"),
        TableSpec("t"),
        files,
        "1",
    )
    assert rows(files.scan("t"), "a", "b") == [(4.0, "4"), (4.5, "true")]


def test_row_ids_are_independent_of_input_partitioning(spark, tmp_path):
    documents_df = records(
        spark, *({"k": n % 3, "items": [[1], [1]]} for n in range(9))
    ).drop("n")
    results = []
    for num_partitions in (1, 4):
        dataset = FileDataset(spark, str(tmp_path / str(num_partitions)))
        load(documents_df.repartition(num_partitions), TableSpec("t"), dataset, "1")
        results.append(rows(dataset.scan("t__items__list"), ROW_ID, PARENT_ID, ROOT_ID))
    assert results[0] == results[1] and len({row[0] for row in results[0]}) == 18


@pytest.mark.parametrize(
    ("rule", "document"),
    [("tables", {"more": [1]}), ("columns", {"idle": 1}), ("data_type", {"a": "text"})],
)
def test_contract_violation_rejects_load_before_writing_rows(
    spark, files, rule, document
):
    initial_schema = load(
        records(spark, {"a": 1, "idle": None}), APPEND_SPEC, files, "1"
    ).schema
    frozen_spec = TableSpec("t", order_by=("n",), contract=Contract(**{rule: "freeze"}))
    with pytest.raises(LoadRejected):
        load(records(spark, {"a": 2}, document), frozen_spec, files, "2")
    assert (
        rows(files.scan("t"), "a") == [(1,)]
        and ledger.stored_schema(files, "t") == initial_schema
    )
    assert rows(
        files.scan(ledger.DRIFT_TABLE).filter("forbidden"), "load_id", "rule"
    ) == [("2", rule)]
    assert get_load_statuses(files) == [("1", 0, 1), ("2", 1, 0)]


@pytest.mark.parametrize(
    ("document", "message"),
    [({"id": None}, "null in its primary key"), ([1], "not a JSON object")],
)
def test_invalid_record_fails_load_and_leaves_dataset_unchanged(
    spark, files, document, message
):
    load(records(spark, {"id": 1}), MERGE_SPEC, files, "1")
    with pytest.raises(Exception, match=message):
        load(
            records(spark, {"id": 2}, document),
            MERGE_SPEC if isinstance(document, dict) else APPEND_SPEC,
            files,
            "2",
        )
    assert rows(files.scan("t"), "id") == [(1,)] and get_load_statuses(files) == [
        ("1", 0, 1)
    ]


def test_each_schema_version_is_exported_once(spark, files, tmp_path):
    for load_id, document in enumerate([{"a": 1}, {"a": 2}, {"b": [True]}]):
        load(records(spark, document), APPEND_SPEC, files, str(load_id))
        export_schema(files, "t", str(tmp_path / "schemas"))
    exports = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("schemas/t.*.json"))
    ]
    assert [export["parents"] for export in exports] == [
        {"t": None},
        {"t": None, "t__b": "t"},
    ]
    assert exports[-1]["hints"]["mode"] == "append"
    assert exports[-1]["previous_hashes"] == [exports[0]["version_hash"]]
    references = {
        column["column_name"]: column["links_to"]
        for column in exports[-1]["columns"]
        if not column["nullable"]
    }
    assert references == {
        ROW_ID: None,
        "_ing_load_id": None,
        PARENT_ID: "t",
        ROOT_ID: "t",
        LIST_IDX: None,
    }


def test_grouped_routes_share_partitions_but_are_replaced_independently(spark, files):
    spec = TableSpec(
        "t", "replace", order_by=("route",), route_by=("route",), group_routes=True
    )
    load(
        spark.range(300).selectExpr("id AS route", "array(id) AS items"),
        spec,
        files,
        "1",
    )
    assert all(
        len(list(Path(files.folder(table)).iterdir())) <= 256
        for table in ("t", "t__items")
    )
    updates_df = spark.range(10).selectExpr("id AS route", "array(id + 1000) AS items")
    attempts_df = spark.range(20)
    load(updates_df, spec, files, "2", attempts=attempts_df.toDF("route"))
    items_df = files.scan("t__items").join(
        files.scan("t").withColumnRenamed(ROW_ID, PARENT_ID), PARENT_ID, "full"
    )
    expected = [(n, n + 1000) for n in range(10)] + [(n, n) for n in range(20, 300)]
    assert sorted(items_df.select("route", "value").collect()) == expected

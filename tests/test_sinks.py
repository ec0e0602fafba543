"""Tests for sink guarantees: atomic commits, minimal rewrites, and no lost or duplicate rows."""

import gzip
import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from quayside import runtime
from quayside.columns import KEY_RANGE, ROW_ID
from quayside.runtime import create_small_df
from quayside.sinks import Change
from quayside.sinks.files import STAGING, SUPERSEDED, FileDataset
from quayside.sinks.line_files import write_line_files
from quayside.storage import Storage
from tests.support.comparing import rows


def make_range_df(spark, start, end):
    return spark.range(start, end).withColumn(ROW_ID, F.md5(F.col("id").cast("string")))


def test_failed_commit_leaves_tables_unchanged(spark, dataset):
    dataset.commit([Change("a", make_range_df(spark, 0, 3))])
    failing_df = make_range_df(spark, 0, 1).withColumn(
        "id", F.raise_error("disk full").cast("bigint")
    )
    with pytest.raises(Exception, match="disk full"):
        dataset.commit(
            [
                Change("a", make_range_df(spark, 7, 9), truncate=True),
                Change("b", failing_df),
            ]
        )
    assert dataset.tables() == ["a"] and rows(dataset.scan("a"), "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_missing_table_reads_as_empty(dataset):
    empty_df = dataset.read("absent", "a int, b string")
    assert empty_df.dtypes == [("a", "int"), ("b", "string")] and empty_df.isEmpty()


def test_failed_transaction_is_rolled_back(spark, database):
    database.commit(
        [
            Change("a", make_range_df(spark, 0, 3)),
            Change("b", make_range_df(spark, 0, 3)),
        ]
    )
    merge = Change(
        "a",
        make_range_df(spark, 5, 6).withColumn("new", F.lit(1)),
        evict=make_range_df(spark, 0, 2).select(ROW_ID),
    )
    with pytest.raises(Exception, match="duplicate key"):
        database.commit([merge, Change("b", make_range_df(spark, 2, 4))])
    assert rows(database.scan("a").drop(ROW_ID)) == [(0,), (1,), (2,)]
    with database.database.transaction() as txn:
        assert (
            database.staging == "dataset_staging" and txn.tables(database.staging) == []
        )


def test_duplicate_rows_staged_by_task_retry_are_stored_once(
    spark, database, monkeypatch
):
    original_upload, calls = database._upload, []

    def upload_with_duplicates_once(table, staged_df):
        calls.append(table)
        original_upload(
            table, staged_df.union(staged_df.limit(2)) if len(calls) == 1 else staged_df
        )

    monkeypatch.setattr(database, "_upload", upload_with_duplicates_once)
    database.commit([Change("a", spark.range(5))])
    assert len(calls) == 2 and database.scan("a").count() == 5


def test_rows_staged_after_validation_roll_back_the_commit(
    spark, database, monkeypatch
):
    original_stage = database._stage

    def stage_with_late_row(table, staged_df):
        expected = original_stage(table, staged_df)
        database._upload(table, staged_df.limit(1))
        return expected

    monkeypatch.setattr(database, "_stage", stage_with_late_row)
    with pytest.raises(RuntimeError, match="changed after"):
        database.commit([Change("a", spark.range(5))])
    assert database.tables() == []


def test_delete_rewrites_only_affected_partitions(spark, tmp_path):
    dataset = FileDataset(spark, str(tmp_path / "with space"))
    for start, route in ((0, "007"), (10, "a b/{c}%"), (20, None)):
        partition_df = make_range_df(spark, start, start + 2).withColumn(
            "route", F.lit(route).cast("string")
        )
        dataset.commit([Change("t", partition_df, partition_by=("route",))])
    files_before = dataset.scan("t").inputFiles()
    dataset.commit([Change("t", evict=make_range_df(spark, 11, 30).select(ROW_ID))])
    assert len(set(files_before) & set(dataset.scan("t").inputFiles())) == 1
    assert rows(dataset.scan("t"), "id", "route") == [
        (0, "007"),
        (1, "007"),
        (10, "a b/{c}%"),
    ]
    assert len(list(tmp_path.glob(f"*/{SUPERSEDED}/*/t/*/*.parquet"))) == 2


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_table_directory_contains_exactly_the_current_rows(
    spark, tmp_path, file_format
):
    dataset = FileDataset(spark, str(tmp_path), file_format)

    def read_ids_from_directory():
        return [
            value
            for (value,) in rows(
                spark.read.load(dataset.folder("t"), file_format), "id"
            )
        ]

    for start in range(20):
        dataset.commit([Change("t", make_range_df(spark, start, start + 1))])
    assert read_ids_from_directory() == list(range(20))
    dataset.commit(
        [
            Change(
                "t",
                make_range_df(spark, 18, 22),
                evict=make_range_df(spark, 17, 22).select(ROW_ID),
            )
        ]
    )
    assert read_ids_from_directory() == [*range(17), *range(18, 22)]
    dataset.commit([Change("t", make_range_df(spark, 5, 7), truncate=True)])
    assert read_ids_from_directory() == [5, 6]


@pytest.mark.parametrize("moves", range(7))
def test_commit_interrupted_after_any_move_is_recovered_by_next_writer(
    spark, files, monkeypatch, moves
):
    files.commit(
        [
            Change("a", make_range_df(spark, 0, 2), partition_by=("id",)),
            Change("b", make_range_df(spark, 0, 1)),
        ]
    )
    original_rename, moved_paths = Storage.rename, []

    def rename_until_failure(storage, source, target):
        if STAGING not in target:
            if len(moved_paths) == moves:
                raise OSError("made-up stop")
            moved_paths.append(target)
        original_rename(storage, source, target)

    merge = Change(
        "a",
        make_range_df(spark, 1, 3).withColumn("new", F.lit(1)),
        evict=make_range_df(spark, 0, 3).select(ROW_ID),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(Storage, "rename", rename_until_failure)
        files.commit([merge, Change("b", make_range_df(spark, 1, 2))])
    FileDataset(spark, files.root).commit([Change("b", make_range_df(spark, 2, 3))])
    assert rows(files.scan("a"), "id", "new") == [(1, 1), (2, 1)]
    assert rows(spark.read.parquet(files.folder("b")), "id") == [(0,), (1,), (2,)]


def test_compaction_reduces_file_count_and_preserves_rows(spark, files):
    for start in range(4):
        files.commit([Change("t", make_range_df(spark, start, start + 1))])
    files.compact("t")
    assert len(files.scan("t").inputFiles()) == 1 and files.scan("t").count() == 4


def test_json_tables_are_written_as_partitioned_gzipped_jsonl(spark, tmp_path):
    dataset = FileDataset(spark, str(tmp_path), "json")
    time = datetime(2026, 1, 1, microsecond=7, tzinfo=UTC)
    for _ in range(2):
        dataset.commit(
            [
                Change(
                    "t",
                    create_small_df(spark, [("x", time)], "route string, at timestamp"),
                    partition_by=("route",),
                )
            ]
        )
    records = [
        json.loads(gzip.decompress(path.read_bytes()))
        for path in tmp_path.glob("t/route=x/*.jsonl.gz")
    ]
    assert records == [{"at": "2026-01-01T00:00:00.000007Z"}] * 2
    assert rows(dataset.scan("t"), "route", "at") == [("x", time)] * 2


def test_corrupt_json_table_raises_instead_of_returning_nulls(spark, tmp_path):
    dataset = FileDataset(spark, str(tmp_path), "json")
    dataset.commit([Change("t", spark.range(2))])
    # Simulate a file truncated mid-line.
    (tmp_path / "t/cut.jsonl.gz").write_bytes(gzip.compress(b'{"id": '))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        dataset.scan("t").collect()


def test_line_files_are_ordered_and_never_overwritten(spark, tmp_path):
    def write_lines(*lines):
        lines_df = create_small_df(spark, lines, "path string, n int, line string")
        write_line_files(
            lines_df, str(tmp_path / "a b"), F.col("path"), F.col("n"), F.col("line")
        )

    write_lines(("x/1.gz", 2, "é"), ("x/1.gz", 1, ""), ("plain", 1, "first"))
    write_lines(("plain", 1, "second"))
    assert gzip.decompress((tmp_path / "a b/x/1.gz").read_bytes()).decode() == "\né\n"
    assert (tmp_path / "a b/plain").read_text() == "first\n"
    with pytest.raises(Exception, match="points outside"):
        write_lines(("../escaped", 1, ""))


@pytest.mark.parametrize("n_ranges, files_per_range", [(3, 2), (40, 1)])
def test_large_merge_repartitions_before_write_only_with_many_key_ranges(
    spark, files, monkeypatch, n_ranges, files_per_range
):
    monkeypatch.setattr(runtime, "_SMALL_BYTES_PER_CORE", 0)
    ids_df = spark.range(160, numPartitions=2)
    batch_df = ids_df.selectExpr(
        "id", f"md5(string(id)) AS {ROW_ID}", f"string(id % {n_ranges}) AS {KEY_RANGE}"
    )
    for _ in range(2):
        files.commit(
            [
                Change(
                    "t",
                    batch_df,
                    batch_df.select(ROW_ID, KEY_RANGE),
                    partition_by=(KEY_RANGE,),
                )
            ]
        )
        assert len(files.scan("t").inputFiles()) == n_ranges * files_per_range
        assert sorted(files.scan("t").select("id").collect()) == [
            (n,) for n in range(160)
        ]

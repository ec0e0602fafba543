"""Idempotency tests for streams that replay a micro-batch after crashing between the write and the checkpoint."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quayside.operators.schema import Schema
from quayside.plans import ledger
from quayside.runtime import create_small_df
from quayside.sinks.files import FileDataset
from quayside.streaming import loads, monitors, publishing
from tests.support import plain
from tests.support.comparing import rows
from tests.support.odd_inputs import at


class CrashAfterCommitDataset(FileDataset):
    """Dataset that fails the stream after committing a batch, before Spark checkpoints it."""

    def commit(self, changes):
        super().commit(changes)
        raise RuntimeError("made-up crash")


def make_file_stream(df, source_dir: Path):
    df.write.mode("append").parquet(str(source_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(source_dir))


def crash_and_resume(start_query, dataset):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_query(
            CrashAfterCommitDataset(dataset.spark, dataset.root)
        ).awaitTermination()
    start_query(dataset).awaitTermination()


def test_replayed_batch_is_merged_and_recorded_once(
    spark, built_inputs, files, tmp_path
):
    input_dir = built_inputs / "handmade"
    stream = make_file_stream(
        spark.read.parquet(str(input_dir / "issue_versions.parquet")), tmp_path / "in"
    )
    crash_and_resume(
        lambda dataset: loads.merge_issue_stream(
            stream, dataset, str(tmp_path / "progress")
        ),
        files,
    )
    assert rows(ledger.read_load_attempts(files, "issues"), "status", "n_rows") == [
        (0, len(plain.latest(input_dir)))
    ]
    assert files.scan("issues_quarantine").count() == sum(
        row.time is None for row in plain.deliveries(input_dir)
    )


def test_replayed_batch_is_not_double_counted(spark, files, tmp_path):
    schema = Schema({"t": {"a": "bigint"}})
    for day in (1, 2):
        payloads_df = create_small_df(
            spark,
            [(at(1, day), '{"a": "x"}'), (at(1, 9), '{"a": 1}')],
            "fetched_at timestamp, payload string",
        )
        stream = make_file_stream(payloads_df, tmp_path / "in")
        crash_and_resume(
            lambda dataset: monitors.watch_schema_drift(
                stream, "t", schema, dataset, str(tmp_path / "progress")
            ),
            files,
        )
    assert rows(
        files.scan("schema_drift"), "drift", "first_seen_at", "last_seen_at", "n_cells"
    ) == [("new_type", at(1, 1), at(1, 2), 2)]


def test_rows_are_buffered_until_load_completes_and_published_once(
    spark, files, tmp_path
):
    def process_batch(data_rows, log_rows):
        data_stream = make_file_stream(
            create_small_df(spark, data_rows, "load_id bigint, name string"),
            tmp_path / "data",
        )
        log_stream = make_file_stream(
            create_small_df(spark, log_rows, "load_id bigint, status bigint"),
            tmp_path / "log",
        )
        checkpoint_dir = str(tmp_path / "progress")
        crash_and_resume(
            lambda dataset: publishing.publish_completed_loads(
                data_stream, log_stream, dataset, checkpoint_dir
            ),
            files,
        )
        return [
            [name for (name,) in rows(files.scan(table), "name")]
            for table in (publishing.PUBLISHED, publishing.HELD)
        ]

    assert process_batch([(1, "a"), (3, "never")], [(1, 1), (2, 0)]) == [
        [],
        ["a", "never"],
    ]
    assert process_batch([(2, "b")], [(1, 0), (1, 0)]) == [["a", "b"], ["never"]]
    assert process_batch([(1, "c")], [(1, 0), (2, 0)]) == [["a", "b", "c"], ["never"]]

"""Every row must be written exactly once when tasks fail partway through and are retried."""

import gzip

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayside.columns import DOCUMENT
from quayside.operators.nested import join_parent_columns
from quayside.plans import TableSpec, load
from quayside.sinks import Change
from quayside.sinks.line_files import write_line_files
from tests.support.comparing import rows

N_ROWS = 40


def make_fail_once_df(spark):
    """Return a DataFrame of IDs where each task's first attempt emits all its rows and then fails."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise pa.ArrowIOError("made-up loss of an executor")

    return spark.range(N_ROWS, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_commit_keeps_only_output_of_successful_task_attempts(spark, dataset):
    dataset.commit([Change("t", make_fail_once_df(spark))])
    assert rows(dataset.scan("t")) == [(n,) for n in range(N_ROWS)]


def test_parent_and_child_rows_are_consistent_with_nondeterministic_source(
    spark, files
):
    tokens_df = make_fail_once_df(spark).selectExpr(
        "id", "reflect('java.util.UUID', 'randomUUID') AS token"
    )
    records_df = tokens_df.select(
        "id",
        F.to_json(F.struct("token", F.array("token").alias("copies"))).alias(DOCUMENT),
    )
    load(records_df, TableSpec("t"), files, "1")
    joined_df = join_parent_columns(
        files.scan("t__copies"), files.scan("t"), "id", "token"
    )
    assert rows(joined_df.filter("value = token"), "id") == [
        (n,) for n in range(N_ROWS)
    ]


def test_ignores_temp_file_left_by_failed_task(spark, tmp_path):
    (tmp_path / ".abandoned.tmp").write_text("half a line")
    write_line_files(
        make_fail_once_df(spark),
        str(tmp_path),
        F.lit("all.gz"),
        F.col("id"),
        F.col("id").cast("string"),
    )
    assert gzip.decompress((tmp_path / "all.gz").read_bytes()).split() == [
        b"%d" % n for n in range(N_ROWS)
    ]

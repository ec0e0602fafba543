"""Test that large appends need no more Python workers than small ones. The listings are synthetic test data."""

import os

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayside import runtime
from quayside.plans.listings import append_listings
from tests.support.comparing import rows


@pytest.mark.parametrize("by_column", [False, True])
def test_large_append_uses_one_python_worker_per_task(
    spark, files, tmp_path_factory, monkeypatch, by_column
):
    marker_dir = tmp_path_factory.mktemp("workers")
    arrow_udf = F.arrow_udf

    def instrumented_udf(function, return_type):
        def wrapper(values: pa.Array) -> pa.Array:
            (marker_dir / f"{TaskContext.get().taskAttemptId()}.{os.getpid()}").touch()
            return function(values)

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", instrumented_udf)
    monkeypatch.setattr(runtime, "_SMALL_BYTES_PER_CORE", 0)
    records = [(1, 7, '{"id": "a"}'), (2, 7, "[]"), (3, 8, '{"id": "b"}'), (4, 8, None)]
    payloads_df = runtime.materialize(
        runtime.create_small_df(
            spark, records, "record_id long, load_id long, payload string"
        )
    )
    append_listings(payloads_df, files, F.col("load_id") if by_column else "only")
    assert rows(files.scan("listings"), "id") == [("a",), ("b",)]
    task_ids = [marker.stem for marker in marker_dir.iterdir()]
    assert 0 < len(task_ids) == len(set(task_ids))

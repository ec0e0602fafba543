"""A task with many large XML pages parses them in small batches."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.functions.arrow_batches import convert_in_slices
from quayside.sources.indicators import parse_pages


@pytest.mark.parametrize(
    "texts", [[], [None], ["é" * 5000, None, ""] * 200, ["a", "b" * 2**20, "c"]]
)
def test_slices_are_small_and_preserve_values_and_order(texts):
    slice_sizes = []

    def copy_slice(values):
        slice_sizes.append(len(values))
        return pa.array(values, pa.string())

    assert (
        convert_in_slices(pa.array(texts, pa.string()), copy_slice).to_pylist() == texts
    )
    assert max(slice_sizes) < 50


def test_parses_large_pages_in_small_batches(spark, small_workers):
    page_template = "<wb:data><wb:data><wb:date>%d</wb:date><wb:note>%s</wb:note></wb:data></wb:data>"
    body = F.format_string(page_template, "run_id", F.repeat(F.lit("x"), 10_000))
    ids_df = spark.range(1000, numPartitions=1)
    responses_df = ids_df.selectExpr(
        "id AS response_id", "id AS run_id", "1 AS page", "200 AS http_status"
    )
    parsed_df = parse_pages(responses_df.withColumn("body", body))
    actual = parsed_df.selectExpr(
        "run_id", "records[0].date", "length(records[0].note)"
    ).collect()
    assert sorted(actual) == [(n, str(n), 10_000) for n in range(1000)]

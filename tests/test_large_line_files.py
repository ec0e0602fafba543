"""Files with many long lines are written without buffering all the lines in memory."""

from pyspark.sql import functions as F

from quayside.sinks.line_files import write_line_files


def test_writes_long_lines_in_small_batches(spark, small_workers, tmp_path):
    line = F.rpad(F.col("id").cast("string"), 10_000, ".")
    write_line_files(
        spark.range(1000), str(tmp_path), F.lit("long.txt"), F.col("id"), line
    )
    assert (tmp_path / "long.txt").read_text().splitlines() == [
        str(n).ljust(10_000, ".") for n in range(1000)
    ]

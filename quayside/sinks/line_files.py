"""Write text files with names derived from the data, which Spark's built-in writers do not support."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession

from quayside.functions.arrow_batches import limit_arrow_batch_size
from quayside.storage import Storage

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Arrow file systems accept."""
    scheme, _, location = Storage(spark).qualify(path).partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"


def write_line_files(
    df: DataFrame, root: str, path: Column, order_by: Column, text: Column
) -> None:
    """Write each ``text`` value as a line of ``root/path``, sorted by ``order_by`` and gzipped if the name ends in ``.gz``.

    Lines are streamed rather than collected in memory. Each file is written under a temporary name and renamed when
    complete, and existing files are skipped, so task retries and repeated calls are idempotent. Each file is written
    by a single task, so include a part number in ``path`` if a file could grow without bound.
    """
    spark = df.sparkSession
    Storage(spark).make_folder(root)
    uri = to_arrow_uri(spark, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for name, file_rows in groupby(rows, itemgetter(0)):
            if ".." in name.split("/"):
                raise ValueError(f"{name!r} points outside of {root}")
            target_path = f"{base_path}/{name}"
            if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
                parent_dir = posixpath.dirname(target_path)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(
                    temp_path, "gzip" if name.endswith(".gz") else None, 1 << 16
                ) as stream:
                    for _, line in file_rows:
                        stream.write(f"{line}\n".encode())
                filesystem.move(temp_path, target_path)
        return iter(())

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    (
        limit_arrow_batch_size(df)
        .select(path.alias("path"), order_by.alias("order"), text.alias("text"))
        .repartition(num_partitions, "path")
        .sortWithinPartitions("path", "order")
        .drop("order")
        .mapInArrow(write_partition, "path string")
        .write.save(format="noop", mode="append")
    )

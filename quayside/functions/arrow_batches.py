"""Bound Python worker memory usage regardless of the number of rows in a task.

Spark sends up to 10,000 rows per Arrow batch, and a parsed page uses many times the memory of its raw text.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of text that a worker receives per Arrow batch, and that it converts to Python objects per slice.
MAX_BATCH_BYTES = 2 * 1024**2
_SLICE_BYTES = 128 * 1024


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to ``MAX_BATCH_BYTES`` unless a limit is already set, and return ``df``."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    return df


def convert_in_slices(texts: pa.Array, convert: Callable[[list], pa.Array]) -> pa.Array:
    """Apply ``convert`` to small slices of ``texts``. It takes a list of whole texts and returns one value per text."""
    return pa.concat_arrays(
        [convert(chunk.to_pylist()) for chunk in _iter_slices(texts)]
    )


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    start = buffered_bytes = 0
    for index, size in enumerate(
        pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_pylist()
    ):
        if buffered_bytes >= _SLICE_BYTES:
            yield texts[start:index]
            start, buffered_bytes = index, 0
        buffered_bytes += size
    yield texts[start:]

"""Range partitioning by key, which colocates rows that tend to be updated together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH = "month"

# Maximum number of ranges between any number and its double. Bounds the partition count for sparse keys.
_RANGES_PER_DOUBLING = 1024


def key_range_label(key: Column, width: int | str) -> Column:
    """Return the range partition label for a key.

    If ``width`` is ``month``, the label is the key's year and month. Otherwise the key's digits are parsed as
    a number, and the label is the lower bound of its range, which spans at least ``width`` values.
    """
    key_str = key.cast("string")
    if width == MONTH:
        parts = (
            F.regexp_extract(key_str, pattern, 0)
            for pattern in (r"\d{4}", r"\A[A-Za-z]{3}|(?<=\A\d{4}-)\d\d")
        )
        return F.concat_ws("-", *parts)
    number = F.left(F.regexp_replace(key_str, r"\D", ""), F.lit(18)).try_cast("bigint")
    step = F.greatest(
        F.lit(width),
        (F.pow(2.0, F.length(F.bin(number)) - 1) / _RANGES_PER_DOUBLING).cast("bigint"),
    )
    return (number - number % step).cast("string")

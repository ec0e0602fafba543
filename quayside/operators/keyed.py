"""Deduplication and lookup joins that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import FORCE_SKEW_JOIN_CONFIG_KEY


def first_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], ties: bool = False
) -> DataFrame:
    """Keep the first row per key, sorted by ``order``. With ``ties``, keep all rows tied for first.

    Spark plans a ``rank = 1`` filter as a window group limit before and after the shuffle. Each task emits one
    row per key, so the duplicates of a hot key are never all shuffled to a single task.
    """
    rank = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*key).orderBy(*order)
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], ties: bool = False
) -> DataFrame:
    """Keep the latest row per key, sorted by ``order`` descending with nulls last."""
    return first_by_key(df, key, [F.desc(name) for name in order], ties)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of ``df``, which may be skewed, to a lookup table with one row per key.

    Broadcasting is left to Spark's size estimates. Otherwise, adaptive query execution splits the skewed partition,
    but only if both sides come directly from a shuffle. The null-safe comparison guarantees that, even when
    ``lookup_df`` was just aggregated by the same key. Forces skew join optimization on unless the session already
    sets that option.
    """
    conf = df.sparkSession.conf
    if conf.get(FORCE_SKEW_JOIN_CONFIG_KEY, None) is None:
        conf.set(FORCE_SKEW_JOIN_CONFIG_KEY, "true")
    aliases = {name: f"_lookup_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Skew-aware lag, lead, running totals, ranks and medians per key that avoid sorting a hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup
from quayside.runtime import materialize

# A key with more rows than this threshold is hot and is split into range partitions (spans).
HOT_KEY_ROWS_CONF = "spark.quayside.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate over a key's preceding rows, or over its following rows if ``backwards`` is set."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, value: Column, key: Sequence[str], order: Sequence[str]) -> Column:
        """Aggregate ``value`` over the rows of ``key`` that precede the current row in the measure's sort direction."""
        direction = F.desc if self.backwards else F.asc
        window = Window.partitionBy(*key).orderBy(*map(direction, order))
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def total(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression that computes this measure over an entire span."""
        if self.fold not in (F.first, F.last):
            return self.fold(self.value)
        use_last_row = (self.fold is F.last) != self.backwards
        return (F.max_by if use_last_row else F.min_by)(self.value, F.struct(*order))


def lag_value(value: Column) -> WindowMeasure:
    """Return the previous row's value. ``value`` must not be null: wrap nullable values in a struct."""
    return WindowMeasure(value, F.last, F.coalesce)


def lead_value(value: Column) -> WindowMeasure:
    """Return the next row's value. ``value`` must not be null: wrap nullable values in a struct."""
    return WindowMeasure(value, F.last, F.coalesce, backwards=True)


def first_before(value: Column) -> WindowMeasure:
    """Return the value in the key's first row, or null for that row itself. The first value must not be null."""
    return WindowMeasure(
        value, F.first, lambda in_span, carry: F.coalesce(carry, in_span)
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return the sum over all preceding rows, or null if there are none."""
    return WindowMeasure(
        value, F.sum, lambda in_span, carry: F.coalesce(in_span + carry, in_span, carry)
    )


def product_before(value: Column) -> WindowMeasure:
    """Return the product over all preceding rows, or null if there are none."""
    return WindowMeasure(
        value,
        F.product,
        lambda in_span, carry: F.coalesce(in_span * carry, in_span, carry),
    )


def max_before(value: Column) -> WindowMeasure:
    """Return the maximum over all preceding rows, or null if there are none."""
    return WindowMeasure(value, F.max, F.greatest)


class SkewAwareWindow:
    """A window over materialized ``rows``, ordered within each key. Hot keys are detected once and reused across calls.

    Non-skewed keys use a regular window. Hot keys are range-partitioned into spans of roughly equal size, each with
    its own window, and one partial aggregate row per span carries the measures across span boundaries.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], order: Sequence[str]):
        self.rows = materialize(df)
        self.key = key
        self.order = order
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
        )
        hot_keys_df = (
            self.rows.select(*key)
            .groupBy(*key)
            .count()
            .filter(F.col("count") > threshold)
            .drop("count")
        )
        self._hot_keys = None if hot_keys_df.isEmpty() else materialize(hot_keys_df)

    def along(
        self, df: DataFrame, within: Sequence[str] = (), **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure to ``df``, which is ``self.rows`` or derived from it without adding rows to a key.

        ``within`` lists additional columns to partition by.
        """
        key = [*self.key, *within]
        window_columns = {
            name: measure.over(measure.value, key, self.order)
            for name, measure in measures.items()
        }
        if self._hot_keys is None:
            return df.withColumns(window_columns)
        df = df if df is self.rows else materialize(df)
        skewed_df = _compute_across_spans(
            join_lookup(df, self._hot_keys, self.key, "left_semi"),
            key,
            self.order,
            measures,
        )
        return (
            join_lookup(df, self._hot_keys, self.key, "left_anti")
            .withColumns(window_columns)
            .unionByName(skewed_df)
        )

    def numbered(
        self, df: DataFrame, name: str, **measures: WindowMeasure
    ) -> DataFrame:
        """Like ``along``, but also add a 1-based row number per key as the column ``name``."""
        counted_df = self.along(df, **{name: sum_before(F.lit(1))}, **measures)
        return counted_df.withColumn(name, F.zeroifnull(name) + 1)


def along(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by ``key`` and sorted by ``order``.

    For multiple passes over the same data, use ``SkewAwareWindow``.
    """
    window = SkewAwareWindow(df, key, order)
    return window.along(window.rows, **measures)


def _compute_across_spans(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the spans to ensure both consumers see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*key, *order).withColumn("_span", F.spark_partition_id())
    )
    span_key = [*key, "_span"]
    span_totals_df = partitioned_df.groupBy(*span_key).agg(
        *(measure.total(order).alias(name) for name, measure in measures.items())
    )
    carry_columns = (
        measure.over(F.col(name), key, ["_span"]).alias(name)
        for name, measure in measures.items()
    )
    carry_df = span_totals_df.select(
        *span_key, F.struct(*carry_columns).alias("_carried")
    )
    columns = {
        name: measure.combine(
            measure.over(measure.value, span_key, order), F.col("_carried")[name]
        )
        for name, measure in measures.items()
    }
    return (
        join_lookup(partitioned_df, materialize(carry_df), span_key, "left")
        .withColumns(columns)
        .drop("_span", "_carried")
    )


def numbered(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a 1-based row number per key as the column ``name``, plus any other measures as in ``along``."""
    window = SkewAwareWindow(df, key, order)
    return window.numbered(window.rows, name, **measures)


def _value_counts(df: DataFrame, key: Sequence[str], value_column: str) -> DataFrame:
    """Return each key's distinct non-null values with their ``count`` and the row counts ``below`` and ``above``."""
    counts_df = (
        df.filter(F.col(value_column).isNotNull()).groupBy(*key, value_column).count()
    )
    count_below = sum_before(F.col("count"))
    cumulative_df = along(
        counts_df,
        key,
        [value_column],
        below=count_below,
        above=replace(count_below, backwards=True),
    )
    return cumulative_df.fillna(0, ["below", "above"])


def with_rank(
    df: DataFrame, key: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Add the descending rank of ``value_column`` within each key, with gaps after ties. Nulls get a null rank."""
    df = materialize(df)
    ranks_df = _value_counts(df, key, value_column).select(
        *key, value_column, (F.col("above") + 1).alias(name)
    )
    return join_lookup(df, ranks_df, [*key, value_column], "left")


def median_by_key(
    df: DataFrame, key: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Compute the exact median of ``value_column`` per key.

    Avoids Spark's built-in ``median``, which buffers all of a key's values in a single task.
    """
    middle_values_df = _value_counts(df, key, value_column).filter(
        F.abs(F.col("below") - F.col("above")) <= F.col("count")
    )
    return middle_values_df.groupBy(*key).agg(F.avg(value_column).alias(name))

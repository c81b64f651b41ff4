"""Ordered window aggregates that scale to skewed groups.

A window sorts each group in one task, which fails when one feed, url or source holds a large share
of the table. This module splits each group into consecutive slices, applies a regular window within
each slice, and combines the result with one partial aggregate from each of the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wiredesk.operators.reuse import cached, checkpoint_reliably

# Slice ID column. Within a group, the ID must be non-decreasing in the group's sort order.
SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A `sum`, `min` or `max` over the preceding rows, following rows or all rows of a group."""

    merge: Callable[[Column | str], Column]
    value: Column | str
    rows: Literal["before", "after", "all"]

    def over(
        self, value: Column | str, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        """Build the window expression that aggregates `value`."""
        if self.rows == "all":
            return self.merge(value).over(window)
        # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort instead.
        direction = asc if self.rows == "before" else desc
        frame = window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self.merge(value).over(frame)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the aggregate within a row's slice with the aggregate across slices."""
        if self.rows == "all":
            return coalesce(across_slices, within_slice)
        if self.merge is F.sum:
            return coalesce(within_slice, lit(0)) + coalesce(across_slices, lit(0))
        return {F.min: least, F.max: greatest}[self.merge](within_slice, across_slices)


def agg_preceding(agg_func: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over the preceding rows. The `max` of the sort columns gives the previous row."""
    return RunningAggregate(agg_func, value, "before")


def agg_following(agg_func: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over the following rows. The `min` of the sort columns gives the next row."""
    return RunningAggregate(agg_func, value, "after")


def agg_group(agg_func: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over the whole group."""
    return RunningAggregate(agg_func, value, "all")


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a `SLICE` column that splits the rows into roughly equal ranges, regardless of skew.

    Range partitioning samples the data to pick its bounds, so the result is checkpointed: every
    downstream reader and every retried task must see the same slices.
    """
    with cached(df):
        partitioned = df.repartitionByRange(*keys, *order_by)
        return checkpoint_reliably(partitioned.withColumn(SLICE, spark_partition_id()))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of `keys`, sorted ascending by `order_by`.

    Null is a valid key. Over an empty frame, a sum is 0 and a `min` or `max` is null. An existing
    `SLICE` column is reused; otherwise slices are assigned first. The result always includes the
    column, so a second pass with the same ordering can skip the range partitioning.
    """
    sliced = df if SLICE in df.columns else assign_range_slices(df, keys, order_by)
    # Put the hash first so that sorts compare a number rather than urls with a common prefix.
    slice_keys = {"_hash": xxhash64(*keys, SLICE), "_place": struct(*keys, SLICE)}
    group_window = Window.partitionBy(xxhash64(struct(*keys)), *keys)

    partial_aggs = sliced.groupBy(*keys, SLICE).agg(
        *(spec.merge(spec.value).alias(name) for name, spec in aggs.items())
    )
    across_slices = partial_aggs.select(
        *(value.alias(name) for name, value in slice_keys.items()),
        *(
            spec.over(name, group_window, [SLICE]).alias(f"_far_{name}")
            for name, spec in aggs.items()
        ),
        count("*").over(group_window).alias("_slices"),
    ).where(col("_slices") > 1)

    slice_window = Window.partitionBy(*slice_keys)
    within_slice = sliced.withColumns(slice_keys).withColumns(
        {
            f"_near_{name}": spec.over(spec.value, slice_window, order_by)
            for name, spec in aggs.items()
        }
    )
    return within_slice.join(across_slices, list(slice_keys), "left").select(
        *sliced.columns,
        *(
            spec.combine(col(f"_near_{name}"), col(f"_far_{name}")).alias(name)
            for name, spec in aggs.items()
        ),
    )


def with_exact_quantiles(
    histogram: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per `key` from values in `value_col` and counts in `weight_col`.

    Each quantile q becomes a column that holds the value in the row covering rank ceil(q * n) of
    the key's n ascending values, and null elsewhere. Taking its `max` per key gives the quantile.
    """
    cumulative = with_running_aggregates(
        histogram,
        [key],
        [value_col],
        _below=agg_preceding(F.sum, weight_col),
        _all=agg_group(F.sum, weight_col),
    )

    def value_at(quantile: Fraction) -> Column:
        target = col("_all") * quantile.numerator
        start = col("_below") * quantile.denominator
        end = start + col(weight_col) * quantile.denominator
        return when((start < target) & (target <= end), col(value_col))

    return cumulative.select(
        *histogram.columns, *(value_at(q).alias(name) for name, q in quantiles.items())
    )

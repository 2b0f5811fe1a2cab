"""Order-dependent calculations that avoid moving a whole table or a large group to a single task.

Rows are range-partitioned into consecutive slices of roughly equal size. Each slice is processed
independently, and a small per-slice aggregate propagates results across slice boundaries. The
slices are materialized to shared storage first, because range boundaries are sampled and must not
change when partitions are recomputed after an executor failure.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dialbook.operators.sizing import materialize_if_shuffled
from dialbook.operators.skew import find_hot_keys, key_hash
from dialbook.scratch import materialize

_Function = Callable[..., Column]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as column ``name``, from ``start`` and sorted by ``order_by``."""
    sliced_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    return add_row_numbers_by_slice(sliced_df, ["_slice"], name, start).drop("_slice")


def add_row_numbers_by_slice(
    sliced_df: DataFrame, slice_by: Sequence[str], name: str, start: int
) -> DataFrame:
    """Add global row numbers to a materialized DataFrame that is split into ordered slices.

    ``_place`` must be consecutive within each slice. Only one row per slice is collected to the
    driver, and the input rows are not shuffled.
    """
    slice_stats = (
        sliced_df.groupBy(*slice_by)
        .agg(F.count("*").alias("size"), F.min("_place").alias("first_place"))
        .toArrow()
        .sort_by([(column, "ascending") for column in slice_by])
    )
    sizes = slice_stats["size"].to_numpy()
    offsets = start + sizes.cumsum() - sizes - slice_stats["first_place"].to_numpy()
    offset_table = slice_stats.select(slice_by).append_column(
        "_shift", pa.array(offsets)
    )
    return (
        sliced_df.join(
            F.broadcast(sliced_df.sparkSession.createDataFrame(offset_table)),
            list(slice_by),
        )
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop("_place", "_shift")
    )


@dataclass(frozen=True)
class SplitWindow:
    """Skew-safe window functions over ordered groups of any size.

    ``SplitWindow.over(df, keys, order).lag(value, name).result()`` is equivalent to ``lag(value)``
    over ``Window.partitionBy(keys).orderBy(order)``; ``order`` must be unique within a group.
    Groups that fit in one task use that window directly. Only hot keys are split into slices.
    """

    ordinary: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: str

    @classmethod
    def over(cls, df: DataFrame, keys: Sequence[str], order: str) -> Self:
        """Separate the rows of ``df`` that have hot keys and range-partition them into slices."""
        df = materialize_if_shuffled(df)
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return cls(df, None, keys, order)
        is_hot = key_hash(keys).isin(list(hot_keys))
        hot_df = df.filter(is_hot).repartitionByRange(*keys, order)
        sliced_df = materialize(hot_df.withColumn("_slice", F.spark_partition_id()))
        return cls(df.filter(~is_hot), sliced_df, keys, order)

    def lag(self, value: Column, name: str) -> Self:
        """Add the previous row's value within each group, or null for the first row."""
        return self._neighbour(value, name, F.lag, F.max_by)

    def lead(self, value: Column, name: str) -> Self:
        """Add the next row's value within each group, or null for the last row."""
        return self._neighbour(value, name, F.lead, F.min_by)

    def running_sum(self, value: Column, name: str) -> Self:
        """Add the cumulative sum within each group, including the current row; nulls count as 0."""
        return self._running(
            F.zeroifnull(value), name, F.sum, lambda a, b: a + F.zeroifnull(b)
        )

    def running_min(self, value: Column, name: str) -> Self:
        """Add the cumulative minimum within each group, including the current row."""
        return self._running(value, name, F.min, F.least)

    def row_number(self, name: str) -> Self:
        """Add the 1-based row number within each group."""
        return self.running_sum(F.lit(1), name)

    def result(self) -> DataFrame:
        """Return all rows with the window columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def _neighbour(
        self, value: Column, name: str, offset_fn: _Function, boundary_fn: _Function
    ) -> Self:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = F.struct(value.alias("value"))
        return self._add(
            name,
            whole=offset_fn(value).over(self._window()),
            summary=boundary_fn(wrapped, self.order),
            carry=offset_fn("_summary").over(self._across_slices()),
            carried=F.coalesce(
                offset_fn(wrapped).over(self._window("_slice")), "_carry"
            )["value"],
        )

    def _running(
        self, value: Column, name: str, agg_fn: _Function, combine_fn: _Function
    ) -> Self:
        def with_cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
            return window.rowsBetween(Window.unboundedPreceding, end)

        slice_agg = agg_fn(value).over(with_cumulative_frame(self._window("_slice"), 0))
        return self._add(
            name,
            whole=agg_fn(value).over(with_cumulative_frame(self._window(), 0)),
            summary=agg_fn(value),
            carry=agg_fn("_summary").over(
                with_cumulative_frame(self._across_slices(), -1)
            ),
            carried=combine_fn(slice_agg, F.col("_carry")),
        )

    def _add(
        self, name: str, whole: Column, summary: Column, carry: Column, carried: Column
    ) -> Self:
        """Add column ``name``, using ``whole`` for unsliced groups and ``carried`` for sliced ones.

        Each slice of a group is aggregated with ``summary``, and its ``carry`` is computed from the
        other slices' aggregates. Only one group can span a slice boundary, so there is at most one
        carry row per boundary.
        """
        sliced_df = self.sliced
        if sliced_df is not None:
            group_key = F.struct(*self.keys).alias("_group")
            carry_df = (
                sliced_df.groupBy("_slice", *self.keys)
                .agg(summary.alias("_summary"))
                .select("_slice", group_key, carry.alias("_carry"))
                .filter(F.isnotnull("_carry"))
            )
            sliced_df = (
                sliced_df.select("*", group_key)
                .join(F.broadcast(carry_df), ["_slice", "_group"], "left")
                .withColumn(name, carried)
                .drop("_group", "_carry")
            )
        return replace(
            self, ordinary=self.ordinary.withColumn(name, whole), sliced=sliced_df
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *self.keys).orderBy(self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

"""Skew-aware running aggregates, lag and lead over ordered groups of any size.

A window function processes each group in a single task, which a placeholder account with a third of
all contracts would overload. This module range-partitions hot groups into consecutive slices. The
window runs within each slice, and the contribution of the other slices is joined in as one summary
row. All other groups use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from loadcast.functions.values import as_column
from loadcast.operators.joins import lookup_join
from loadcast.operators.skew import group_hash, get_hot_key_threshold, find_hot_keys
from loadcast.sources.scratch import materialize

# Together with MAX_HOT_KEYS, this limits the number of summary rows that are broadcast.
MAX_SLICES = 20_000

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (including nulls) and sorted by ``order``, which must be unique within a group.

    Create an instance with :meth:`of`, add columns with the ``with_`` methods, and get the result from :attr:`rows`.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Create an instance from ``df``, range-partitioning its hot groups into slices.

        ``df`` is read several times, so materialize it first if it is expensive to compute.
        """
        hot_keys = find_hot_keys(df, group_hash(keys))
        if not hot_keys:
            return cls(df, keys, order)
        is_hot = group_hash(keys).isin(*hot_keys)
        partitioned = df.where(is_hot).repartitionByRange(
            _slice_count(df, sum(hot_keys.values())), *keys, *order
        )
        # Range boundaries are sampled, so materialize the slice IDs before anything depends on them.
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        return cls(
            df.where(~is_hot).unionByName(sliced, allowMissingColumns=True), keys, order
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``, preserving their order."""
        return replace(self, _rows=self._rows.where(condition))

    def with_sum_before(self, **values: Column | str) -> OrderedGroups:
        """Add the sum of each value over the group's preceding rows (0 for the first row)."""
        return self._scan(
            values,
            look=lambda value, window: coalesce(
                F.sum(value).over(_preceding_rows(window)), lit(0)
            ),
            summarize=F.sum,
            combine=lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
        )

    def with_max_before(self, **values: Column | str) -> OrderedGroups:
        """Add the maximum of each value over the group's preceding rows (null for the first row)."""
        return self._scan(
            values,
            look=lambda value, window: F.max(value).over(_preceding_rows(window)),
            summarize=F.max,
            combine=greatest,
        )

    def with_previous(self, **values: Column | str) -> OrderedGroups:
        """Add each value from the previous row (lag). Wrap nullable values in a struct."""
        return self._scan(
            values,
            look=lambda value, window: lag(value).over(window),
            summarize=lambda value: max_by(value, struct(*self.order)),
            combine=coalesce,
        )

    def with_next(self, **values: Column | str) -> OrderedGroups:
        """Add each value from the next row (lead). Wrap nullable values in a struct."""
        return self._scan(
            values,
            look=lambda value, window: lead(value).over(window),
            summarize=lambda value: min_by(value, struct(*self.order)),
            combine=coalesce,
        )

    def with_position(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        counted = self.with_sum_before(**{name: lit(1)})
        return replace(self, _rows=counted._rows.withColumn(name, col(name) + 1))

    def _scan(
        self,
        values: Mapping[str, Column | str],
        look: Callable[[Column, WindowSpec], Column],
        summarize: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply the window function ``look`` within each slice and across slice summaries, then combine the results."""
        columns = {name: as_column(value) for name, value in values.items()}
        if _SLICE not in self._rows.columns:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return replace(
                self,
                _rows=self._rows.withColumns(
                    {n: look(v, group_window) for n, v in columns.items()}
                ),
            )

        slice_key = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cross_slice_values = struct(
            *(look(col(name), cross_slice_window).alias(name) for name in columns)
        )
        summaries = (
            self._rows.where(isnotnull(_SLICE))
            .groupBy(*slice_key)
            .agg(*(summarize(value).alias(name) for name, value in columns.items()))
            .select(*slice_key, cross_slice_values.alias("_outside"))
        )
        combined = lookup_join(
            self._rows, broadcast(summaries), slice_key, match_nulls=True
        ).withColumns(
            {
                name: combine(look(value, slice_window), col("_outside")[name])
                for name, value in columns.items()
            }
        )
        return replace(self, _rows=combined.drop("_outside"))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_count(df: DataFrame, n_hot_rows: int) -> int:
    """Return the slice count, targeting half the hot-key threshold per slice.

    The count is capped at ``MAX_SLICES`` and at four slices per partition, enough to balance the load.
    """
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(
        2 * n_hot_rows // get_hot_key_threshold(spark), 4 * n_partitions, MAX_SLICES
    )

"""Exact medians of groups too large for one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log1p, signum

from loadcast.operators.joins import lookup_join
from loadcast.operators.ordered import OrderedGroups
from loadcast.sources.scratch import materialize

# Each bin has a relative width of about 1.5%, and the full range of doubles needs fewer than 100,000 bins.
_BINS_PER_LOG_UNIT = 64


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Compute the median of a non-null ``value`` per group, averaging the two middle values for even counts.

    The input is read twice and only aggregates are shuffled. A log-scale histogram, combined map-side,
    locates the bins that contain the median, and only the distinct values in those bins are ranked.
    Spark's built-in ``median`` would hold an entire group in one buffer.
    """
    bin_index = signum(value) * ceil(log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = df.select(*keys, value.alias("value"), bin_index.cast("int").alias("band"))
    group_window = Window.partitionBy(*keys)
    contains_median = col("size").between(
        2 * col("below"), 2 * (col("below") + col("count"))
    )
    median_bins = materialize(
        binned.groupBy(*keys, "band")
        .count()
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("band")) - col("count")
        )
        .withColumn("size", F.sum("count").over(group_window))
        .where(contains_median)
        .select(*keys, "band", "size", col("below").alias("below_band"))
    )
    candidates = lookup_join(
        binned, median_bins, [*keys, "band"], "inner", match_nulls=True
    )
    histogram = materialize(candidates.groupBy(candidates.columns).count())
    return (
        OrderedGroups.of(histogram, [*keys, "band"], ["value"])
        .with_sum_before(below="count")
        .rows.withColumn("below", col("below") + col("below_band"))
        .where(contains_median)
        .groupBy(*keys)
        .agg(((F.min("value") + F.max("value")) / 2).alias(output_column))
    )

"""Detection of heavy hitters in the enrollment feed, such as placeholder account numbers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

from loadcast.functions.values import remove_apostrophes
from loadcast.sources.tables import ENROLLMENTS
from loadcast.sources.warehouse import Warehouse

# A sketch with c counters has a count error of at most 3.5/c of all rows. This many counters per
# potentially frequent value keeps the error below a tenth of the ``share`` threshold.
_COUNTERS_PER_VALUE = 40
_REPORTING_MARGIN = 0.8

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_frequent_feed_keys(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Return every account and campaign that occurs in more than ``share`` of feed rows, with estimated counts.

    Values slightly below the threshold may also be returned. Each task builds a fixed-size
    frequent-items sketch, so the feed is scanned once and its many distinct accounts are never shuffled.
    """
    n_counters = lit(math.ceil(_COUNTERS_PER_VALUE / share))
    n_candidates = lit(math.ceil(2 / share))
    sketch = call_function("approx_top_k_accumulate", "feed_value", n_counters)
    merged_sketch = call_function("approx_top_k_combine", "sketch", n_counters)
    sketches = (
        Warehouse(spark, folder)
        .read(ENROLLMENTS)
        .withColumns(
            {
                "account": remove_apostrophes("account"),
                "group": spark_partition_id() % _MERGE_GROUPS,
            }
        )
        .unpivot("group", ["account", "campaign"], "feed_column", "feed_value")
        .where(isnotnull("feed_value"))
        .groupBy("feed_column", "group")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        .groupBy("feed_column")
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
    )
    top_k = inline(call_function("approx_top_k_estimate", "sketch", n_candidates))
    return sketches.select(
        "feed_column", top_k.alias("feed_value", "estimated_rows"), "n_total"
    ).where(col("estimated_rows") >= share * _REPORTING_MARGIN * col("n_total"))

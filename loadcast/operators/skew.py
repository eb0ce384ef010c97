"""Detect hot keys, which have too many rows for a single task.

Detection is based on a sample and only selects the execution strategy for each row. Both strategies
give the same result, so a misclassified key affects performance but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, desc, isnotnull, xxhash64

from loadcast.operators.sizes import input_bytes

HOT_KEY_ROWS_CONF = "spark.loadcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Limits the keys collected to the driver. Any key beyond the limit has at most 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLES_AT_THRESHOLD = 32
_STORED_BYTES_PER_ROW = 32


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def group_hash(keys: Sequence[str]) -> Column:
    """Hash a row's key columns, which may be null, into a single value."""
    return xxhash64(*keys)


def find_hot_keys(df: DataFrame, key: Column) -> dict[object, int]:
    """Return the estimated row count for each hot, non-null value of ``key``.

    Sampling is skipped if the entire input is small enough for a single task.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if input_bytes(df) < threshold * _STORED_BYTES_PER_ROW:
        return {}
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    hot_key_counts = (
        df.select(key.alias("key"))
        .where(isnotnull("key"))
        .sample(fraction=fraction, seed=0)
        .groupBy("key")
        .agg(ceil(count("*") / fraction).alias("n_rows"))
        .where(col("n_rows") >= threshold)
        .orderBy(desc("n_rows"))
        .limit(MAX_HOT_KEYS)
    )
    return dict(hot_key_counts.collect())

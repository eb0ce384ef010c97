"""Hash bucketing of rows into buckets of bounded size, with salting for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from loadcast.llm.tasks import count_partitions, stored
from loadcast.operators.joins import lookup_join


def assign_hash_buckets(
    df: DataFrame, key_hash: Column, bucket_size: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and assign its rows to buckets of about ``bucket_size`` rows.

    Returns the DataFrame with bucket ids in ``bucket_col``, and the number of buckets.

    ``key_hash`` determines a row's bucket, so the buckets don't depend on the input partitioning. The
    exception is a hot key that would overflow a bucket by itself, whose rows are salted across all
    buckets. The salt comes from materialized row ids, so a retried task assigns the same buckets.
    """
    numbered_df = stored(df.withColumn(bucket_col, monotonically_increasing_id()))
    n_buckets = count_partitions(numbered_df.count(), bucket_size)
    keyed_df = numbered_df.withColumn("_key", key_hash)
    keys_df = keyed_df.groupBy("_key").agg(
        (count("*") > bucket_size).alias("_is_frequent")
    )
    flagged_df = lookup_join(keyed_df, stored(keys_df.where("_is_frequent")), "_key")
    bucket_hash = when(col("_is_frequent"), xxhash64(bucket_col)).otherwise(col("_key"))
    return (
        flagged_df.withColumn(bucket_col, pmod(bucket_hash, lit(n_buckets))).drop(
            "_key", "_is_frequent"
        ),
        n_buckets,
    )

"""Salt and bucket a large table so it can be joined repeatedly on one key without being shuffled.

Plain bucketing would send a hot key to a single task. Rows with hot or null keys are therefore
salted, and the table is bucketed by key and salt. All other keys use salt 0.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loadcast.operators.sizes import input_bytes
from loadcast.operators.skew import get_hot_key_threshold, find_hot_keys
from loadcast.sources.buckets import is_bucketed, materialize_buckets
from loadcast.sources.tables import Table

SALT_COLUMN = "key_slice"

# Each task sorts its bucket in memory, where rows take over ten times their on-disk size.
STORED_BYTES_PER_BUCKET = 8 * 2**20
MIN_BUCKETS = 8
MAX_BUCKETS = 100_000


def estimate_bucket_count(*tables: DataFrame) -> int:
    """Estimate the number of buckets needed to join these stored tables in memory.

    Falls back to the shuffle partition count if their size is unknown or needs more buckets than Spark allows.
    """
    n_buckets = ceil(sum(map(input_bytes, tables)) / STORED_BYTES_PER_BUCKET)
    if n_buckets > MAX_BUCKETS:
        return min(
            int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")),
            MAX_BUCKETS,
        )
    return max(n_buckets, MIN_BUCKETS)


def materialize_salted(
    df: DataFrame, key: str, n_buckets: int, *, has_hot_keys: bool = True
) -> DataFrame:
    """Shuffle ``df`` once into a scratch table bucketed by ``key`` and an added ``SALT_COLUMN``.

    With ``has_hot_keys``, ``df`` is read twice, so it should come directly from a stored table.
    """
    salted = df.withColumn(
        SALT_COLUMN, _row_salt(df, key, n_buckets) if has_hot_keys else lit(0)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in salted.dtypes)
    return materialize_buckets(
        salted, Table("sliced", schema, bucketed_by=(key, SALT_COLUMN)), n_buckets
    )


def is_salted(df: DataFrame, key: str) -> bool:
    """Return whether ``df`` reads from a single table bucketed by ``key`` and ``SALT_COLUMN``."""
    return (
        SALT_COLUMN in df.columns
        and is_bucketed(df, SALT_COLUMN)
        and is_bucketed(df, key)
    )


def join_salted(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Inner or left join without shuffling or sorting the salted ``df``, by replicating ``lookup_df`` for each salt."""
    max_salts = (
        df.where((col(SALT_COLUMN) > 0) & isnotnull(key))
        .groupBy(key)
        .agg(F.max(SALT_COLUMN).alias("_last_slice"))
    )
    exploded_salt = explode(sequence(lit(0), coalesce("_last_slice", lit(0)))).alias(
        SALT_COLUMN
    )
    replicated = lookup_df.join(broadcast(max_salts), key, "left").select(
        *lookup_df.columns, exploded_salt
    )
    return df.join(replicated.hint("shuffle_hash"), [key, SALT_COLUMN], how)


def _row_salt(df: DataFrame, key: str, n_buckets: int) -> Column:
    n_salts = when(isnull(key), n_buckets)
    if hot_keys := find_hot_keys(df, col(key)):
        threshold = get_hot_key_threshold(df.sparkSession)
        salt_counts = map_from_arrays(
            lit(list(hot_keys)),
            lit([ceil(n_rows / threshold) for n_rows in hot_keys.values()]),
        )
        typed_salt_counts = salt_counts.cast(f"map<{dict(df.dtypes)[key]}, int>")
        n_salts = n_salts.when(col(key).isin(*hot_keys), typed_salt_counts[col(key)])
    # Include the partition ID in the hash so that exact duplicates are also spread across salts.
    return coalesce(
        pmod(xxhash64(spark_partition_id(), *df.columns), n_salts), lit(0)
    ).cast("int")

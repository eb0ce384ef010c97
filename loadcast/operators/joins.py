"""Skew-aware joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from loadcast.operators.sizes import fits_broadcast
from loadcast.operators.skew import find_hot_keys
from loadcast.operators.slices import is_salted, join_salted
from loadcast.sources.buckets import is_bucketed

# Limits the number of keys collected to the driver for a pushed-down IN filter.
MAX_IN_LIST_KEYS = 256

TILE_ROWS = 2000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on shared key columns, broadcasting the lookup table if it is small enough.

    A larger table is shuffled in a way that lets adaptive query execution (AQE) split hot keys.
    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. That rules out the most common case, where the lookup table
    was just grouped by the join key. Null-safe equality partitions by derived expressions instead of
    the key itself, which decouples the join's partitioning from that of adjacent operators.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_lookup = (
        lookup_df if match_nulls else lookup_df.dropna(subset=keys)
    ).withColumnsRenamed(aliases)
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = df.join(
        broadcast(aliased_lookup) if fits_broadcast(lookup_df) else aliased_lookup,
        join_condition,
        how,
    )
    return joined.drop(*aliases.values())


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table that is unique on ``key``, without shuffling hot-key rows.

    A lookup table within the session's broadcast threshold is broadcast in full. Otherwise, only its
    hot-key rows are broadcast and the remaining keys use a shuffle join. Both sides are then read more
    than once, so they should be cheap to recompute from stored tables. If ``df`` is bucketed by
    ``key``, it is never shuffled.
    """
    if is_salted(df, key):
        return join_salted(df, lookup_df, key, how)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    hot_keys = {} if is_bucketed(df, key) else find_hot_keys(df, col(key))
    if not hot_keys:
        return df.join(lookup_df, key, how)
    is_hot = col(key).isin(*hot_keys)
    hot_joined = df.where(is_hot).join(broadcast(lookup_df.where(is_hot)), key, how)
    return (
        df.where(~is_hot | isnull(key))
        .join(lookup_df.where(~is_hot), key, how)
        .unionByName(hot_joined)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in the materialized ``keys_df``.

    A small key set is pushed down as an IN filter and a larger one as a min/max range filter, so the
    scan can skip files and row groups that contain no matches.
    """
    distinct_keys = keys_df.select(key).distinct()
    key_values = [
        value for (value,) in distinct_keys.limit(MAX_IN_LIST_KEYS + 1).collect()
    ]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return df.where(col(key).isin(key_values))
    in_range = col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    return lookup_join(df.where(in_range), distinct_keys, key, "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two stored tables that may both have many rows for the same join key.

    Each side of such a key is salted into slices of about ``tile_rows`` rows, and each pair of slices
    (a tile) is joined separately. AQE misses this skew because only the join output is large.
    """
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    salt_counts = [
        ceil(count_if(side) / tile_rows) for side in (col("is_left"), ~col("is_left"))
    ]
    grid_sizes = (
        tagged_keys.groupBy(*keys)
        .agg(array(*salt_counts).alias("_grid"))
        .where(array_max("_grid") > 1)
    )

    def get_salt_count(side: int) -> Column:
        return greatest(col("_grid")[side], lit(1))

    def salt_and_replicate(df: DataFrame, side: int) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), get_salt_count(side)).alias(f"_slice{side}")
        other_salt = explode(sequence(lit(0), get_salt_count(1 - side) - 1)).alias(
            f"_slice{1 - side}"
        )
        return (
            lookup_join(df, grid_sizes, keys)
            .select(*df.columns, salt, other_salt)
            .repartition(n_partitions, *join_keys)
        )

    join_keys = [*keys, "_slice0", "_slice1"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salt_and_replicate(left, 0)
        .join(salt_and_replicate(right, 1), join_keys)
        .drop("_slice0", "_slice1")
    )

"""Updates and upserts, implemented as joins that return the updated table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, rank, struct, when

from loadcast.operators.joins import lookup_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def update_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching ``target`` rows with the non-key columns of ``updates``, including null values.

    ``updates`` must have one row per key; ``target`` may have many.
    """
    update_columns = [column for column in updates.columns if column not in keys]
    joined = lookup_join(
        target, updates.select(*keys, struct(*update_columns).alias("_update")), keys
    )
    update = col("_update")
    values = {
        column: when(update.isNull(), col(column)).otherwise(update[column])
        for column in update_columns
    }
    return joined.withColumns(values).drop("_update")


def replace_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``source`` plus the ``target`` rows whose key is not in ``source``. Key matching is null-safe."""
    unmatched = lookup_join(
        target, source.select(*keys), keys, "left_anti", match_nulls=True
    )
    return unmatched.unionByName(source)


def upsert_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``source`` into ``target`` on a unique, non-null key. Existing rows retain their ``keep`` columns."""
    value_columns = [column for column in target.columns if column not in keys]

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(*keys, struct(*value_columns).alias(struct_name))

    prefer_source = coalesce("_new", "_stored")
    prefer_target = coalesce("_stored", "_new")
    merged_columns = {
        column: (prefer_target if column in keep else prefer_source)[column]
        for column in value_columns
    }
    joined = pack_values(target, "_stored").join(
        pack_values(source, "_new"), list(keys), "full"
    )
    return joined.withColumns(merged_columns).select(*target.columns)


def get_latest_changes(
    change_sets: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return each key's rows from the last change set that contains the key."""
    if len(change_sets) == 1:
        return change_sets[0]
    changes = union_all(
        df.withColumn("_set", lit(index)) for index, df in enumerate(change_sets)
    )
    recency_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("_set")))
    return (
        changes.withColumn("_recency", recency_rank)
        .where(col("_recency") == 1)
        .drop("_set", "_recency")
    )

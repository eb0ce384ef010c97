"""Hash-bucketed tables, which can be joined on the bucket column without being shuffled.

Spark keeps bucketing metadata only in its catalog. Each bucketed folder is therefore registered
as an external table on read, so no persistent metastore is required.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from loadcast.sources.paths import iter_file_relations
from loadcast.sources.scratch import create_scoped_folder
from loadcast.sources.tables import Table


def write_buckets(df: DataFrame, table: Table, folder: str, num_buckets: int) -> None:
    """Write one file per bucket into a new folder."""
    write_buckets_without_shuffle(
        table.conform(df).repartition(num_buckets, *table.bucket_columns),
        table,
        folder,
        num_buckets,
    )


def write_buckets_without_shuffle(
    df: DataFrame, table: Table, folder: str, num_buckets: int
) -> None:
    """Write buckets into a new folder without a shuffle. Each task writes one file per bucket in its partition."""
    writer = (
        table.conform(df)
        .write.bucketBy(num_buckets, *table.bucket_columns)
        .sortBy(*table.bucket_columns)
    )
    writer.saveAsTable(_catalog_name(table, folder), format="parquet", path=folder)


def read_buckets(
    spark: SparkSession, table: Table, folder: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by :func:`write_buckets` in this or another Spark application."""
    name = _catalog_name(table, folder)
    layout = f"USING parquet CLUSTERED BY ({', '.join(table.bucket_columns)}) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) {layout} OPTIONS (path :folder)",
        {"folder": folder},
    )
    return spark.table(name)


def materialize_buckets(df: DataFrame, table: Table, num_buckets: int) -> DataFrame:
    """Materialize ``df`` as a bucketed scratch table without leaving a catalog entry."""
    spark = df.sparkSession
    folder = str(create_scoped_folder(spark))
    write_buckets(df, table, folder, num_buckets)
    bucketed_df = read_buckets(spark, table, folder, num_buckets)
    spark.sql(f"DROP TABLE {_catalog_name(table, folder)}")
    return bucketed_df


def is_bucketed(df: DataFrame, column: str) -> bool:
    """Return whether ``df`` reads from a single table that is bucketed by ``column``."""
    specs = [relation.bucketSpec() for relation in iter_file_relations(df)]
    return (
        len(specs) == 1
        and specs[0].isDefined()
        and specs[0].get().bucketColumnNames().contains(column)
    )


def _catalog_name(table: Table, folder: str) -> str:
    return f"loadcast_{table.name}_{sha256(folder.encode()).hexdigest()[:16]}"

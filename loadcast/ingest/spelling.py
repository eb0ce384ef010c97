"""Standardize feed values that differ from the reference tables only in case or padding.

Jobs match strings exactly. Data from a database that ignores case and trailing spaces must be
standardized during ingest, or the affected rows are dropped or remain unresolved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, trim, upper, when

from loadcast.operators.joins import lookup_join
from loadcast.sources.release import publish_table
from loadcast.sources.tables import CAMPAIGNS, ENROLLMENTS, UTILITIES, Table
from loadcast.sources.warehouse import Warehouse

STANDARDIZED_ENROLLMENTS = Table("standardized_enrollments", ENROLLMENTS.schema)

# Maps each feed column to the reference table that holds its canonical values.
REFERENCE_TABLE_BY_COLUMN = {
    "ldc": UTILITIES,
    "campaign": CAMPAIGNS,
    "offer": CAMPAIGNS,
}


def standardize_spelling(df: DataFrame, column: str, reference: DataFrame) -> DataFrame:
    """Replace ``column`` with its ``reference`` value where exactly one matches, ignoring case and padding."""
    canonical_values = (
        reference.groupBy(_folded(column).alias("_folded"))
        .agg(when(F.min(column) == F.max(column), F.min(column)).alias("_proper"))
        .where(isnotnull("_proper"))
    )
    joined = lookup_join(
        df.withColumn("_folded", _folded(column)), canonical_values, "_folded"
    )
    return joined.withColumn(column, coalesce("_proper", column)).drop(
        "_folded", "_proper"
    )


def _folded(column: str) -> Column:
    return upper(trim(column))


def read_standardized_feed(warehouse: Warehouse) -> DataFrame:
    """Read the feed and standardize utility, campaign and offer names against the reference tables."""
    feed = warehouse.read(ENROLLMENTS)
    for column, table in REFERENCE_TABLE_BY_COLUMN.items():
        feed = standardize_spelling(feed, column, warehouse.read(table))
    return feed


def standardize_enrollments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the standardized feed, as used by ingest with ``ignore_case``, to ``standardized_enrollments``."""
    warehouse = Warehouse(spark, folder)
    return publish_table(
        warehouse,
        output,
        "standardize",
        STANDARDIZED_ENROLLMENTS,
        read_standardized_feed(warehouse),
    )

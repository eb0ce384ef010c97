"""Recomputation of the profile's first- and last-month proration factors from contract dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    greatest,
    last_day,
    lit,
    when,
)

from loadcast.functions.months import month_index
from loadcast.functions.terms import effective_end
from loadcast.operators.joins import skew_join
from loadcast.sources.release import publish_table
from loadcast.sources.tables import CONTRACTS, USAGE_PROFILE, Table
from loadcast.sources.warehouse import Warehouse

CORRECTED_PROFILE = Table("corrected_profile", USAGE_PROFILE.schema)


def share_of_month_before(timestamp: Column) -> Column:
    """Return the fraction of the month's days that precede the day of ``timestamp``."""
    return (dayofmonth(timestamp) - 1) / dayofmonth(last_day(timestamp))


def with_proration_shares(usage_profile: DataFrame, contracts: DataFrame) -> DataFrame:
    """Recompute ``s_pr`` and ``e_pr`` from contract dates, keeping the existing values where dates are unknown.

    The start date is inclusive and the end date exclusive. If both are in the same month, the two factors are equal.
    """
    before_start = share_of_month_before(col("startdate"))
    before_end = share_of_month_before(effective_end())
    is_same_month = month_index("startdate") == month_index(effective_end())
    same_month_share = when(
        is_same_month, greatest(before_end - before_start, lit(0.0))
    )
    shares = contracts.select(
        "row_id",
        coalesce(same_month_share, 1 - before_start).alias("first_share"),
        coalesce(same_month_share, before_end).alias("last_share"),
    )
    return (
        skew_join(usage_profile, shares, "row_id", "left")
        .withColumns(
            {
                "s_pr": coalesce("first_share", "s_pr"),
                "e_pr": coalesce("last_share", "e_pr"),
            }
        )
        .select(*usage_profile.columns)
    )


def refresh_proration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recompute each contract's first- and last-month proration and write the result to ``corrected_profile``.

    Ingestion updates contract dates but not the profile, so after a drop notice the forecast would
    prorate the new last month with a stale factor. The profile's owner can adopt this table as a replacement.
    """
    warehouse = Warehouse(spark, folder)
    profile = with_proration_shares(
        warehouse.read(USAGE_PROFILE), warehouse.read(CONTRACTS)
    )
    return publish_table(warehouse, output, "prorate", CORRECTED_PROFILE, profile)

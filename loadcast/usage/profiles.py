"""Usage profile filters, joins and aggregations shared by several jobs.

The table is skewed: a town booked as a single contract can account for many of its rows. Profiles are
therefore aggregated before joining to contracts or, when individual readings are needed, joined without
shuffling hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from loadcast.functions.months import MONTHS_OF_YEAR
from loadcast.operators.joins import skew_join


def is_valid_month() -> Column:
    """Return a predicate that is true when ``mo`` is between 1 and 12."""
    return col("mo").between(1, 12)


def month_mask() -> Column:
    """Aggregate a group's valid months into a bitmask, from bit 0 (January) to bit 11 (December)."""
    return bit_or(when(is_valid_month(), expr("shiftleft(1, mo - 1)")).otherwise(0))


def get_valid_readings(usage_profile: DataFrame) -> DataFrame:
    """Return the profile rows with a valid month and non-null ``kwh``."""
    return usage_profile.where(is_valid_month() & isnotnull("kwh"))


def join_readings_to_contracts(
    usage_profile: DataFrame, contracts: DataFrame, *contract_columns: str
) -> DataFrame:
    """Inner join valid readings to their contracts, adding ``contract_columns``."""
    return skew_join(
        get_valid_readings(usage_profile),
        contracts.select("row_id", *contract_columns),
        "row_id",
    )


def with_annual_kwh(contracts: DataFrame, usage_profile: DataFrame) -> DataFrame:
    """Add each contract's ``annual_kwh``, summed across its meters, or 0 if it has no profile."""
    annual_usage = (
        get_valid_readings(usage_profile)
        .groupBy("row_id")
        .agg(F.sum("kwh").alias("annual_kwh"))
    )
    return contracts.join(annual_usage, "row_id", "left").fillna({"annual_kwh": 0.0})


def aggregate_yearly_energy(usage_profile: DataFrame) -> DataFrame:
    """Aggregate to one row per ``row_id`` with a 12-month ``energy`` array, in which missing months are null.

    Each element sums kWh across meters: unprorated (``whole``), and prorated as a ``first`` or ``last`` month.
    """
    kwh_exprs = {
        "whole": col("kwh"),
        "first": col("kwh") * col("s_pr"),
        "last": col("kwh") * col("e_pr"),
    }

    def aggregate_month(mo: int) -> Column:
        sums = (
            F.sum(when(col("mo") == mo, kwh)).alias(name)
            for name, kwh in kwh_exprs.items()
        )
        return when(bit_get(month_mask(), lit(mo - 1)) == 1, struct(*sums))

    energy = array(*map(aggregate_month, MONTHS_OF_YEAR)).alias("energy")
    return usage_profile.where(is_valid_month()).groupBy("row_id").agg(energy)

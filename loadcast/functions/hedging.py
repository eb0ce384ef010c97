"""Scaling factors that convert typical usage into hedged load.

These expressions use the month index columns ``month``, ``start_month`` and ``end_month`` of an
expanded contract.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from loadcast.functions.months import days_in_month, month_index
from loadcast.rules import CURVE_MONTHS, CURVE_TAIL, LOAD_FACTOR_SHARE


def served_share() -> Column:
    """The share of the month that is served. A contract inside one month takes its starting share."""
    return (
        when(~col("has_service"), 0.0)
        .when(col("month") == col("start_month"), col("s_pr"))
        .when(col("month") == col("end_month"), col("e_pr"))
        .otherwise(1.0)
    )


def served_energy(energy: Column, end_date: Column) -> Column:
    """Return one month's served kWh from a contract's yearly ``energy``, or null for months after ``end_date``."""
    month = col("month")
    end_month = month_index(end_date)
    return (
        when(month > end_month, None)
        .when(end_date <= col("startdate"), 0.0)
        .when(month == col("start_month"), energy["first"])
        .when(month == end_month, energy["last"])
        .otherwise(energy["whole"])
    )


def months_of_churn(run_month: int | Column) -> Column:
    """Return the number of months over which churn applies.

    Churn is counted from the run month, but does not start until the contract's first full month is over.
    """
    last_churn_free_month = greatest(lit(run_month), col("start_month") + 1)
    return greatest(col("month") - last_churn_free_month, lit(0))


def retained_share(run_month: int | Column) -> Column:
    """Return the fraction of a fixed-price contract's load expected to remain, given its monthly ``retention``."""
    return F.pow("retention", months_of_churn(run_month))


def curve_period(month: Column, run_month: int) -> Column:
    """Return the variable curve period for a month, or null for past months."""
    months_ahead = month - run_month
    return when(months_ahead > CURVE_MONTHS, CURVE_TAIL).when(
        months_ahead >= 0, months_ahead
    )


def load_factor() -> Column:
    """Return a forecast row's discounted average load divided by its peak, or null if the peak is zero or null."""
    return try_divide(
        LOAD_FACTOR_SHARE * col("tot_usg"), 24 * col("pk_demand") * days_in_month()
    )

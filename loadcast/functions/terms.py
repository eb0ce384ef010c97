"""Column expressions over the ``startdate``, ``enddate`` and ``dropdate`` of a contract or feed row."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, to_date, when

from loadcast.functions.months import month_index
from loadcast.functions.values import timestamp_ntz_literal, strict_least
from loadcast.rules import DAYS_PER_MONTH, OPEN_ENDED, RENEWAL_HORIZON_MONTHS


def effective_end() -> Column:
    """Return the service end date: the earlier of ``enddate`` and ``dropdate``, or null if either is null."""
    return strict_least("enddate", "dropdate")


def has_service() -> Column:
    """Return whether the contract has a non-empty service period."""
    return effective_end() > col("startdate")


def is_active(as_of: datetime) -> Column:
    """Return whether the contract has started and has neither ended nor dropped at ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    return (
        (col("startdate") <= as_of_ts)
        & (col("enddate") > as_of_ts)
        & (col("dropdate") > as_of_ts)
    )


def drops_early() -> Column:
    """Return whether the customer drops before the contract end date."""
    return col("dropdate") < col("enddate")


def is_fixed_term() -> Column:
    """Return whether the contract expires at its end date without renewing."""
    return col("auto_renew") == 0


def is_renewal() -> Column:
    """Return whether the contract auto-renews monthly."""
    return col("auto_renew") == 1


def is_pending() -> Column:
    """Return whether a feed row has yet to be merged."""
    return col("complete") == 0


def is_open_ended() -> Column:
    """Return whether a feed row's ``enddate`` is the ``OPEN_ENDED`` sentinel. The result is never null."""
    return col("enddate").eqNullSafe(timestamp_ntz_literal(OPEN_ENDED))


def rolled_end(current_month: Column) -> Column:
    """Return a feed row's end date, substituting a rolling end date if it is open-ended.

    The rolling end date falls ``RENEWAL_HORIZON_MONTHS`` after ``current_month``, on the same day
    of the month as ``startdate``, or on the last day if that month is too short.
    """
    months_to_horizon = (
        current_month + RENEWAL_HORIZON_MONTHS - month_index("startdate")
    )
    horizon_date = add_months(to_date("startdate"), months_to_horizon).cast(
        "timestamp_ntz"
    )
    return when(is_open_ended(), horizon_date).otherwise(col("enddate"))


def term_months(end_date: Column) -> Column:
    """Return the rounded number of months from ``startdate`` to ``end_date``; negative if ``end_date`` is earlier."""
    return F.round(datediff(end_date, "startdate") / DAYS_PER_MONTH).cast("int")

"""Estimate the churn assumptions behind the hedge ratios and the variable curve from historical drops."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
)

from loadcast.functions.months import (
    MonthRange,
    month_index,
    to_month_index,
    next_month_start,
)
from loadcast.functions.terms import drops_early, is_fixed_term, is_renewal
from loadcast.functions.values import timestamp_ntz_literal
from loadcast.rules import (
    CURVE_MONTHS,
    DAYS_PER_MONTH,
    DEFAULT_RUN_TIME,
    FORECAST_CALENDAR,
)
from loadcast.sources.tables import CONTRACTS, UTILITIES, VARIABLE_CURVE
from loadcast.sources.warehouse import Warehouse


def fit_retention_rates(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate monthly retention of fixed-term contracts by state and term, for use in a new hedge version.

    The hazard rate is early drops per month of exposure, so contracts that are still active
    (right-censored) contribute the time observed so far.
    """
    as_of = timestamp_ntz_literal(run_time)
    exposure_days = datediff(least("enddate", "dropdate", as_of), "startdate")
    return (
        _read_contracts_with_state(Warehouse(spark, folder))
        .dropna(subset=["term", "enddate", "dropdate"])
        .where(is_fixed_term() & (exposure_days > 0))
        .groupBy("state", "term")
        .agg(
            count("*").alias("n_contracts"),
            count_if(drops_early() & (col("dropdate") <= as_of)).alias("n_drops"),
            (F.sum(exposure_days) / DAYS_PER_MONTH).alias("exposure_months"),
        )
        .withColumn("scale", exp(-col("n_drops") / col("exposure_months")))
    )


def fit_variable_curve(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Estimate the survival rate of active renewals by state and curve period, alongside the current curve.

    A renewal contributes one observation for each month start at which it is active and whose full
    curve horizon is in the past. These months are consecutive, so they are counted without being exploded.
    """
    warehouse = Warehouse(spark, folder)
    base_months = calendar.through(to_month_index(run_time) - CURVE_MONTHS - 1)
    first_month = col("first")
    last_month = col("last")
    last_survived = least(last_month, col("drop_month") - col("period") - 1)
    return (
        _read_contracts_with_state(warehouse)
        .where(is_renewal())
        .dropna(subset=["startdate", "dropdate"])
        .groupBy(
            "state",
            greatest(next_month_start("startdate"), lit(base_months.first)).alias(
                "first"
            ),
            least(next_month_start("dropdate") - 1, lit(base_months.last)).alias(
                "last"
            ),
            month_index("dropdate").alias("drop_month"),
        )
        .count()
        .where(first_month <= last_month)
        .withColumn("period", explode(sequence(lit(0), lit(CURVE_MONTHS))))
        .groupBy("state", "period")
        .agg(
            _count_observations(first_month, last_month).alias("n_observed"),
            _count_observations(first_month, last_survived).alias("n_survived"),
        )
        .withColumn("fitted_scale", col("n_survived") / col("n_observed"))
        .join(
            warehouse.read(VARIABLE_CURVE).withColumnRenamed("scale", "current_scale"),
            ["state", "period"],
            "left",
        )
    )


def _read_contracts_with_state(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(CONTRACTS).join(
        warehouse.read(UTILITIES).where(isnotnull("state")), "ldc"
    )


def _count_observations(first_month: Column, last_month: Column) -> Column:
    return F.sum(col("count") * greatest(last_month - first_month + 1, lit(0)))

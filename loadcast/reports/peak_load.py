"""Peak load contributions (PLC): each customer's billable share of network and capacity."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    try_divide,
)

from loadcast.forecast.expansion import (
    SERVICE_MONTHS,
    prorate_usage,
    with_service_months,
)
from loadcast.forecast.zone_factors import FACTOR_COLUMN_BY_MEASURE, with_zone_factors
from loadcast.functions.months import (
    MONTHS_OF_YEAR,
    MonthRange,
    calendar_year,
    explode_months,
    first_day,
    to_month_index,
    month_of_year,
    period,
    year_and_month,
)
from loadcast.functions.terms import effective_end
from loadcast.functions.values import sum_or_zero
from loadcast.operators.joins import skew_join
from loadcast.rules import DEFAULT_RUN_TIME, FORECAST_CALENDAR
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import CONTRACTS, PLC_FACTORS, UTILITIES
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.compaction import read_profile_for_sums
from loadcast.usage.profiles import is_valid_month

# The grid's planning year begins in June, and its peak is set in the summer.
PLANNING_YEAR_START_MONTH = 6
PEAK_SEASON = (6, 7, 8, 9)


def planning_year(as_of: date) -> MonthRange:
    """Return the June-to-May planning year that contains ``as_of``."""
    first_month = to_month_index(as_of) - (as_of.month - PLANNING_YEAR_START_MONTH) % 12
    return MonthRange(first_month, first_month + 11)


def daily_plc_obligation(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the served contract count and PLC obligation by utility and day for the current planning year.

    A contract is served from its start date (inclusive) to its effective end date (exclusive). A month
    has fewer than 500 possible date ranges, so contracts are pre-aggregated by date range and only
    the ranges are exploded into days.
    """
    warehouse = Warehouse(spark, folder)
    year = planning_year(run_time)
    contracts = (
        with_service_months(warehouse.read(CONTRACTS), year)
        .withColumns(
            {
                "from_day": to_date("startdate"),
                "to_day": date_sub(to_date(effective_end()), 1),
            }
        )
        .select("row_id", "ldc", "first_month", "last_month", "from_day", "to_day")
    )
    counts = contracts.withColumn(
        "month", explode_months("first_month", "last_month")
    ).withColumn("n_contracts", lit(1))
    loads = skew_join(
        read_profile_for_sums(warehouse).where(is_valid_month()), contracts, "row_id"
    ).withColumn(
        "month", year.first + pmod(col("mo") - PLANNING_YEAR_START_MONTH, lit(12))
    )
    sum_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("n_contracts", *FACTOR_COLUMN_BY_MEASURE)
    ]
    return (
        counts.unionByName(loads, allowMissingColumns=True)
        .withColumn("month_start", first_day("month"))
        .withColumns(
            {
                "from_day": greatest("from_day", "month_start"),
                "to_day": least("to_day", last_day("month_start")),
            }
        )
        .where(col("from_day") <= col("to_day"))
        .groupBy("ldc", "from_day", "to_day")
        .agg(*sum_exprs)
        .withColumn("service_day", explode(sequence("from_day", "to_day")))
        .groupBy("ldc", "service_day")
        .agg(*sum_exprs)
    )


def compute_zone_peak_load(
    warehouse: Warehouse, calendar: MonthRange, season: Collection[int] = MONTHS_OF_YEAR
) -> DataFrame:
    """Sum the prorated ``pk_demand``, ``net_plc`` and ``cap_plc`` of all contracts by ``load_zone`` and ``month``."""
    contracts = with_service_months(warehouse.read(CONTRACTS), calendar).select(
        "row_id", "ldc", *SERVICE_MONTHS
    )
    return (
        prorate_usage(
            contracts, read_profile_for_sums(warehouse).where(col("mo").isin(*season))
        )
        .join(warehouse.read(UTILITIES).where(isnotnull("load_zone")), "ldc")
        .groupBy("load_zone", "month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("pk_demand", *FACTOR_COLUMN_BY_MEASURE)
            )
        )
    )


def derive_plc_factors(zone_load: DataFrame) -> DataFrame:
    """Derive zone factors that scale PLC to match each summer's peak demand.

    Factors come from the summer month with the highest demand and take effect in the next planning year.
    """
    peak = F.max(struct("pk_demand", "month", *FACTOR_COLUMN_BY_MEASURE)).alias("peak")
    return (
        zone_load.where(
            month_of_year("month").isin(*PEAK_SEASON) & (col("pk_demand") > 0)
        )
        .groupBy(
            "load_zone",
            period(calendar_year("month") + 1, lit(PLANNING_YEAR_START_MONTH)).alias(
                "eff_period"
            ),
        )
        .agg(peak)
        .select(
            *PLC_FACTORS.key,
            *(
                try_divide("peak.pk_demand", f"peak.{plc}").alias(factor)
                for plc, factor in FACTOR_COLUMN_BY_MEASURE.items()
            ),
        )
    )


def scale_plc(zone_load: DataFrame, factors: DataFrame) -> DataFrame:
    """Return monthly PLC by zone with the effective factors and the scaled values."""
    return with_zone_factors(zone_load, factors).select(
        "load_zone",
        *year_and_month(),
        *FACTOR_COLUMN_BY_MEASURE,
        "eff_period",
        *FACTOR_COLUMN_BY_MEASURE.values(),
        *(
            (col(plc) * col(factor)).alias(f"scaled_{plc}")
            for plc, factor in FACTOR_COLUMN_BY_MEASURE.items()
        ),
    )


def estimate_plc_factors(
    spark: SparkSession, folder: str, calendar: MonthRange = FORECAST_CALENDAR
) -> DataFrame:
    """Estimate each zone's yearly PLC factors from the portfolio's summer peaks, in the ``plc_factors`` schema."""
    return derive_plc_factors(
        compute_zone_peak_load(Warehouse(spark, folder), calendar, PEAK_SEASON)
    )


def scale_plc_by_zone(
    spark: SparkSession, folder: str, calendar: MonthRange = FORECAST_CALENDAR
) -> DataFrame:
    """Return monthly network and capacity PLC by zone, scaled by the effective zone factors.

    Factors are read from the ``plc_factors`` table. If it doesn't exist, they are estimated
    as in :func:`estimate_plc_factors`.
    """
    warehouse = Warehouse(spark, folder)
    zone_load = materialize(compute_zone_peak_load(warehouse, calendar))
    return scale_plc(
        zone_load,
        (
            warehouse.read(PLC_FACTORS)
            if warehouse.has(PLC_FACTORS)
            else derive_plc_factors(zone_load)
        ),
    )

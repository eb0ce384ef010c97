"""Monthly size and retention metrics for the contract portfolio.

Contracts are aggregated by start and end month first, so only the aggregates are
exploded across calendar months.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from loadcast.forecast.expansion import with_service_months
from loadcast.functions.months import (
    MonthRange,
    calendar_year,
    explode_months,
    month_index,
    to_month_index,
    month_of_year,
    period,
    year_and_month,
)
from loadcast.functions.terms import (
    drops_early,
    effective_end,
    has_service,
    is_fixed_term,
)
from loadcast.functions.values import sum_or_zero
from loadcast.rules import DEFAULT_RUN_TIME, FORECAST_CALENDAR
from loadcast.sources.tables import CONTRACTS, UTILITIES
from loadcast.sources.warehouse import Warehouse

# 2^14 registers give a standard error of 0.8% at 16 kB per sketch.
SKETCH_PRECISION = 14


def book_movement(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Return opening and closing contract counts, starts, drops and expiries per utility for each month so far."""
    months = calendar.through(to_month_index(run_time))
    start = col("start")
    end = col("end")
    month = col("month")
    movements = {
        "n_opening": (start < month) & (end >= month),
        "n_starts": start == month,
        "n_drops": (end == month) & col("drops"),
        "n_expiries": (end == month) & ~col("drops"),
        "n_closing": (start <= month) & (end > month),
    }
    return (
        Warehouse(spark, folder)
        .read(CONTRACTS)
        .where(has_service())
        .groupBy(
            "ldc",
            greatest(month_index("startdate"), lit(months.first - 1)).alias("start"),
            least(month_index(effective_end()), lit(months.last + 1)).alias("end"),
            drops_early().alias("drops"),
        )
        .count()
        .withColumn("month", explode_months(lit(months.first), lit(months.last)))
        .groupBy("ldc", *year_and_month())
        .agg(
            *(
                sum_or_zero(when(condition, col("count"))).alias(name)
                for name, condition in movements.items()
            )
        )
        .withColumn("churn_rate", try_divide("n_drops", "n_opening"))
    )


def cohort_retention(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute retention after each full month for fixed-term contracts, grouped by start month and term."""
    run_month = to_month_index(run_time)
    start, age = col("start"), col("age_months")
    return (
        Warehouse(spark, folder)
        .read(CONTRACTS)
        .where(is_fixed_term() & has_service())
        .groupBy(
            month_index("startdate").alias("start"),
            "term",
            least(month_index(effective_end()), lit(run_month)).alias("end"),
        )
        .count()
        .withColumn("age_months", explode_months(lit(0), run_month - 1 - start))
        .groupBy(
            period(calendar_year(start), month_of_year(start)).alias("start_period"),
            "term",
            "age_months",
        )
        .agg(
            F.sum("count").alias("n_started"),
            sum_or_zero(when(col("end") > start + age, col("count"))).alias(
                "n_retained"
            ),
        )
        .withColumn("retained_share", col("n_retained") / col("n_started"))
    )


def approx_served_accounts(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Estimate distinct accounts served per zone for each month so far and its trailing 12 months.

    Each account is added to one HyperLogLog sketch per contract. Monthly and yearly estimates come
    from unions of these sketches.
    """
    warehouse = Warehouse(spark, folder)
    months = calendar.through(to_month_index(run_time))
    served_contracts = warehouse.read(CONTRACTS).where(
        isnotnull("account") & has_service()
    )
    month = col("month")
    monthly_sketches = (
        with_service_months(
            served_contracts, MonthRange(months.first - 11, months.last)
        )
        .join(warehouse.read(UTILITIES).where(isnotnull("load_zone")), "ldc")
        .groupBy("load_zone", "first_month", "last_month")
        # Hash first, because the sketch would skip an empty account number.
        .agg(hll_sketch_agg(xxhash64("account"), SKETCH_PRECISION).alias("sketch"))
        .withColumn("month", explode_months("first_month", "last_month"))
        .groupBy("load_zone", "month")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    window_ends = explode_months(
        greatest(month, lit(months.first)), least(month + 11, lit(months.last))
    )
    return (
        monthly_sketches.withColumn("year_end", window_ends)
        .groupBy("load_zone", *year_and_month("year_end"))
        .agg(
            F.max(when(month == col("year_end"), hll_sketch_estimate("sketch"))).alias(
                "month_accounts"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("year_accounts"),
        )
        .where(isnotnull("month_accounts"))
    )

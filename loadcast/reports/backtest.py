"""Backtest of the churn assumptions used for hedging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from loadcast.forecast.expansion import with_retention
from loadcast.forecast.rollups import get_hedged_campaigns
from loadcast.functions.hedging import retained_share, served_energy
from loadcast.functions.months import (
    MonthRange,
    explode_months,
    month_index,
    to_month_index,
    month_of_year,
    period,
    year_and_month,
)
from loadcast.functions.terms import effective_end
from loadcast.functions.values import sum_or_zero
from loadcast.operators.joins import lookup_join
from loadcast.rules import DEFAULT_RUN_TIME, FORECAST_CALENDAR
from loadcast.sources.tables import CONTRACTS, HEDGE_RATIOS, UTILITIES
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.compaction import read_profile_for_sums
from loadcast.usage.profiles import aggregate_yearly_energy


def backtest_hedges(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Compare the fixed-price hedge as of each past month with the load served, by state and lead time.

    Each base month includes the contracts that were stored and not yet dropped at its start. Hedged load
    runs to the agreed end date at the assumed churn rate; served load runs to the effective end date.

    Contracts with the same base months and retention curve are pre-aggregated into cohorts, so the
    work per base month doesn't grow with the number of contracts.
    """
    warehouse = Warehouse(spark, folder)
    past = calendar.through(to_month_index(run_time) - 1)
    dated = warehouse.read(CONTRACTS).dropna(
        subset=["startdate", "enddate", "dropdate"]
    )
    fixed_price = lookup_join(
        dated,
        get_hedged_campaigns(warehouse).where(~col("is_variable")),
        "campaign_id",
        "left_semi",
    )
    contracts = with_retention(
        fixed_price, warehouse.read(UTILITIES), warehouse.read(HEDGE_RATIOS)
    ).withColumns(
        {
            "start_month": month_index("startdate"),
            "first_base": greatest(month_index("date_added") + 1, lit(past.first)),
            "drop_month": month_index("dropdate"),
        }
    )
    months = explode_months(
        greatest("start_month", "first_base"),
        least(month_index("enddate"), lit(past.last)),
    )
    energy = element_at("energy", month_of_year("month"))
    cohorts = (
        contracts.where(col("first_base") <= least("drop_month", lit(past.last)))
        .join(aggregate_yearly_energy(read_profile_for_sums(warehouse)), "row_id")
        .withColumn("month", months)
        .where(energy.isNotNull())
        .withColumn("last_base", least("drop_month", "month"))
        .groupBy(
            "state", "retention", "start_month", "month", "first_base", "last_base"
        )
        .agg(
            count("*").alias("n_contracts"),
            F.sum(served_energy(energy, col("enddate"))).alias("agreed_kwh"),
            F.sum(served_energy(energy, effective_end())).alias("served_kwh"),
        )
    )
    return (
        cohorts.withColumn("base", explode_months("first_base", "last_base"))
        .groupBy(
            "state",
            period(*year_and_month("base")).alias("base_period"),
            (col("month") - col("base")).alias("lead_months"),
        )
        .agg(
            F.sum("n_contracts").alias("n_contracts"),
            sum_or_zero(
                when(col("last_base") < col("month"), col("n_contracts"))
            ).alias("n_dropped"),
            sum_or_zero(col("agreed_kwh") * retained_share(col("base"))).alias(
                "hedged_kwh"
            ),
            sum_or_zero("served_kwh").alias("served_kwh"),
        )
        .withColumn("hedge_cover", try_divide("hedged_kwh", "served_kwh"))
    )

"""Load exposure reports: churn, contract expiries, municipal campaigns on hold and large accounts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    month,
    row_number,
    try_divide,
    year,
)

from loadcast.catalog import is_on_hold
from loadcast.forecast.expansion import (
    SERVICE_MONTHS,
    select_contracts_to_forecast,
    prorate_usage,
    with_retention,
    with_service_months,
)
from loadcast.forecast.rollups import get_hedgeable_offers
from loadcast.functions.hedging import months_of_churn, retained_share
from loadcast.functions.months import (
    MonthRange,
    explode_months,
    to_month_index,
    period,
    year_and_month,
)
from loadcast.functions.terms import (
    effective_end,
    has_service,
    is_active,
    is_fixed_term,
)
from loadcast.operators.joins import lookup_join
from loadcast.operators.sizes import materialize_unless_small
from loadcast.rules import DEFAULT_RUN_TIME, FORECAST_CALENDAR
from loadcast.sources.tables import (
    CAMPAIGNS,
    CONTRACTS,
    HEDGE_RATIOS,
    USAGE_PROFILE,
    UTILITIES,
)
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.compaction import read_profile_for_sums
from loadcast.usage.profiles import with_annual_kwh

ENERGY_MEASURES = ("tot_usg", "on_pk_usg", "off_pk_usg")


def hedge_sensitivity(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
    churn_percents: Sequence[int] = (0, 50, 100, 200),
) -> DataFrame:
    """Return upcoming fixed-price load by offer state, with the assumed churn scaled by each given percentage.

    Load is pre-aggregated by retention and months of churn, so additional scenarios are cheap.
    """
    warehouse = Warehouse(spark, folder)
    run_month = to_month_index(run_time)
    fixed_offers = get_hedgeable_offers(warehouse).where(~col("is_variable"))
    contracts = select_contracts_to_forecast(
        warehouse, fixed_offers, calendar.since(run_month), full=True
    )
    retention = greatest(
        1 - (1 - col("retention")) * col("churn_percent") / 100, lit(0.0)
    )
    return (
        prorate_usage(contracts, read_profile_for_sums(warehouse))
        .groupBy(
            col("offer_state").alias("state"),
            "month",
            "retention",
            months_of_churn(run_month).alias("exposed"),
        )
        .agg(*(F.sum(measure).alias(measure) for measure in ENERGY_MEASURES))
        .withColumn("churn_percent", explode(lit(sorted(set(churn_percents)))))
        .groupBy("churn_percent", "state", *year_and_month())
        .agg(
            *(
                F.sum(col(measure) * F.pow(retention, "exposed")).alias(measure)
                for measure in ENERGY_MEASURES
            )
        )
    )


def expected_contract_counts(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Count fixed-term contracts by utility and upcoming month, before and after expected churn."""
    warehouse = Warehouse(spark, folder)
    run_month = to_month_index(run_time)
    contracts = with_service_months(
        warehouse.read(CONTRACTS).where(is_fixed_term() & has_service()),
        calendar.since(run_month),
    )
    return (
        with_retention(
            contracts, warehouse.read(UTILITIES), warehouse.read(HEDGE_RATIOS)
        )
        .groupBy("ldc", "retention", "start_month", "first_month", "last_month")
        .count()
        .withColumn("month", explode_months("first_month", "last_month"))
        .groupBy("ldc", *year_and_month())
        .agg(
            F.sum("count").alias("n_contracts"),
            F.sum(col("count") * retained_share(run_month)).alias("expected_contracts"),
        )
    )


def held_campaign_load(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Return the monthly load, before churn, that each campaign on hold would add if released."""
    warehouse = Warehouse(spark, folder)
    upcoming = with_service_months(
        warehouse.read(CONTRACTS), calendar.since(to_month_index(run_time))
    )
    on_hold = lookup_join(
        upcoming,
        warehouse.read(CAMPAIGNS).where(is_on_hold()),
        "campaign_id",
        "left_semi",
    )
    contracts = materialize_unless_small(
        on_hold.select("row_id", "campaign_id", *SERVICE_MONTHS)
    )
    sum_exprs = [F.sum(measure).alias(measure) for measure in ("tot_usg", "cap_plc")]
    return (
        prorate_usage(contracts, read_profile_for_sums(warehouse))
        .groupBy("campaign_id", *year_and_month())
        .agg(count_distinct("row_id").alias("n_contracts"), *sum_exprs)
    )


def expiry_ladder(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return expiring and remaining counts and annual load of active fixed-term contracts, by zone and end month."""
    warehouse = Warehouse(spark, folder)
    active_contracts = (
        warehouse.read(CONTRACTS)
        .where(is_active(run_time) & is_fixed_term())
        .join(warehouse.read(UTILITIES), "ldc", "left")
        .select(
            "row_id",
            "load_zone",
            period(year(effective_end()), month(effective_end())).alias("end_period"),
        )
    )
    later_months = (
        Window.partitionBy("load_zone")
        .orderBy(desc("end_period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_annual_kwh(active_contracts, warehouse.read(USAGE_PROFILE))
        .groupBy("load_zone", "end_period")
        .agg(count("*").alias("n_ending"), F.sum("annual_kwh").alias("ending_kwh"))
        .withColumns(
            {
                "n_remaining": F.sum("n_ending").over(later_months),
                "remaining_kwh": F.sum("ending_kwh").over(later_months),
            }
        )
        .fillna(0, ["n_remaining", "remaining_kwh"])
    )


def top_accounts_by_zone(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    top_n: int = 10,
) -> DataFrame:
    """Return each zone's ``top_n`` active accounts by annual load, with their share of the zone total.

    The zone subtotal is ranked first, ahead of the account rows. This lets Spark shuffle only each
    task's top rows to the window, and one scan of the profile yields both account and zone totals.
    """
    warehouse = Warehouse(spark, folder)
    active_contracts = (
        warehouse.read(CONTRACTS)
        .where(is_active(run_time) & isnotnull("account"))
        .join(warehouse.read(UTILITIES).where(isnotnull("load_zone")), "ldc")
        .select("row_id", "load_zone", "account")
    )
    rank_window = Window.partitionBy("load_zone").orderBy(
        isnotnull("account"), desc("annual_kwh"), "account"
    )
    return (
        with_annual_kwh(active_contracts, warehouse.read(USAGE_PROFILE))
        .groupingSets([["load_zone", "account"], ["load_zone"]], "load_zone", "account")
        .agg(count("*").alias("n_contracts"), F.sum("annual_kwh").alias("annual_kwh"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n + 1)
        .withColumn(
            "zone_share",
            try_divide("annual_kwh", first("annual_kwh").over(rank_window)),
        )
        .where(col("rank") > 1)
        .select(
            "load_zone",
            (col("rank") - 1).alias("place"),
            "account",
            "n_contracts",
            "annual_kwh",
            "zone_share",
        )
    )

"""Diagnostic queries that expose intermediate forecast steps for tracing published values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcast.catalog import is_on_hold
from loadcast.forecast.expansion import with_retention, with_service_months
from loadcast.functions import hedging
from loadcast.functions.months import (
    MonthRange,
    explode_months,
    to_month_index,
    year_and_month,
)
from loadcast.functions.terms import term_months
from loadcast.operators.joins import lookup_join
from loadcast.rules import DEFAULT_RUN_TIME, FORECAST_CALENDAR
from loadcast.sources.tables import (
    CAMPAIGNS,
    CONTRACTS,
    FORECAST,
    HEDGE_RATIOS,
    OFFERS,
    UTILITIES,
)
from loadcast.sources.warehouse import Warehouse


def join_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each contract to the offer its load is booked under and to its campaign's on-hold status."""
    warehouse = Warehouse(spark, folder)
    campaigns = warehouse.read(CAMPAIGNS).select(
        "campaign_id", "offercode", is_on_hold().alias("on_hold")
    )
    offers = warehouse.read(OFFERS).select(
        "offercode", "deal_id", "product", "green_perc"
    )
    contracts = warehouse.read(CONTRACTS).select("acct_prod_id", "campaign_id")
    return lookup_join(
        contracts,
        lookup_join(campaigns, offers, "offercode", "inner"),
        "campaign_id",
        "inner",
    )


def contract_term(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each contract's stored term with the term computed from its current dates.

    The stored term determines the hedge ratio. It is set only on insert, so it becomes stale
    when the feed updates the dates.
    """
    contracts = Warehouse(spark, folder).read(CONTRACTS)
    terms = contracts.select(
        "acct_prod_id",
        "auto_renew",
        "term",
        term_months(col("enddate")).alias("current_term"),
    )
    return terms.withColumn("is_stale", ~col("term").eqNullSafe(col("current_term")))


def churn_decay(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Return each contract's monthly retention and retained share of load for every month from the run month on."""
    warehouse = Warehouse(spark, folder)
    run_month = to_month_index(run_time)
    contracts = with_service_months(
        warehouse.read(CONTRACTS), calendar.since(run_month)
    )
    return (
        with_retention(
            contracts, warehouse.read(UTILITIES), warehouse.read(HEDGE_RATIOS)
        )
        .withColumn("month", explode_months("first_month", "last_month"))
        .select(
            "acct_prod_id",
            *year_and_month(),
            "retention",
            hedging.retained_share(run_month).alias("hedge_scale")
        )
    )


def load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecast row's published load factor and the value implied by its usage and peak demand."""
    forecast = Warehouse(spark, folder).read(FORECAST)
    return forecast.select(
        *FORECAST.key, "load_factor", hedging.load_factor().alias("implied_load_factor")
    )

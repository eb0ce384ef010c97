"""Expand contracts into one row per calendar month of service."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, pmod

from loadcast.catalog import filter_active_campaigns
from loadcast.forecast.flags import get_flagged_campaigns
from loadcast.functions.hedging import retained_share, served_share
from loadcast.functions.months import (
    MonthRange,
    explode_months,
    month_index,
    to_month_index,
    month_of_year,
    year_and_month,
)
from loadcast.functions.terms import effective_end, has_service
from loadcast.operators.joins import skew_join, lookup_join
from loadcast.operators.sizes import materialize_unless_small
from loadcast.rules import DEFAULT_RUN_TIME, FORECAST_CALENDAR
from loadcast.sources.release import publish_table
from loadcast.sources.scratch import scratch_scope
from loadcast.sources.tables import (
    CAMPAIGNS,
    CONTRACT_MONTHS,
    CONTRACTS,
    HEDGE_RATIOS,
    MEASURES,
    OFFERS,
    UTILITIES,
)
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.compaction import read_profile_for_sums

# Columns added by with_service_months and required by prorate_usage.
SERVICE_MONTHS = (
    "has_service",
    "start_month",
    "end_month",
    "first_month",
    "last_month",
)


def with_service_months(contracts: DataFrame, calendar: MonthRange) -> DataFrame:
    """Add the ``SERVICE_MONTHS`` columns, keeping contracts with non-null dates that overlap the calendar.

    ``start_month`` and ``end_month`` bound the contract's service period; ``first_month`` and
    ``last_month`` are those bounds clipped to the calendar.
    """
    start = month_index("startdate")
    end = month_index(effective_end())
    return (
        contracts.where(
            isnotnull("startdate") & isnotnull("enddate") & isnotnull("dropdate")
        )
        .withColumns(
            {
                "has_service": has_service(),
                "start_month": start,
                "end_month": end,
                "first_month": greatest(start, lit(calendar.first)),
                "last_month": least(end, lit(calendar.last)),
            }
        )
        .where(col("first_month") <= col("last_month"))
    )


def with_retention(
    contracts: DataFrame, utilities: DataFrame, hedge_ratios: DataFrame
) -> DataFrame:
    """Inner join contracts to utilities and look up the monthly ``retention`` by hedge version and term.

    Retention defaults to 1.0 (no churn) for contracts without a hedge ratio.
    """
    ratios = hedge_ratios.select(*HEDGE_RATIOS.key, col("scale").alias("retention"))
    return (
        contracts.join(utilities.select("ldc", "state", "load_zone"), "ldc")
        .join(ratios, list(HEDGE_RATIOS.key), "left")
        .withColumn("retention", coalesce("retention", lit(1.0)))
    )


def select_contracts_to_forecast(
    warehouse: Warehouse, offers: DataFrame, calendar: MonthRange, full: bool
) -> DataFrame:
    """Return the contracts to recompute for ``offers``, joined with their offer columns.

    Selects contracts whose campaign is not on hold and, unless ``full`` is set, is flagged.
    These filters are applied at campaign level, so they need only one join with the contract
    table. The result is materialized so that, when few campaigns have changed, it is known to be
    small and the usage profile is not shuffled.
    """
    contracts = warehouse.read(CONTRACTS)
    campaigns = filter_active_campaigns(warehouse.read_as_spelled(CAMPAIGNS)).select(
        "campaign_id",
        warehouse.match_key("offercode").alias("offercode"),
        col("campaign").alias("campaign_code"),
    )
    if not full:
        campaigns = campaigns.join(
            get_flagged_campaigns(contracts), "campaign_id", "left_semi"
        )
    enriched_contracts = with_retention(
        with_service_months(contracts, calendar),
        warehouse.read(UTILITIES),
        warehouse.read(HEDGE_RATIOS),
    )
    contract_terms = enriched_contracts.select(
        "row_id",
        "acct_prod_id",
        "campaign_id",
        "load_zone",
        "rate_code",
        "dropdate",
        "retention",
        *SERVICE_MONTHS,
    )
    campaign_offers = materialize_unless_small(
        lookup_join(campaigns, offers, "offercode", "inner")
    )
    return materialize_unless_small(
        lookup_join(contract_terms, campaign_offers, "campaign_id", "inner")
    )


def prorate_usage(contracts: DataFrame, usage_profile: DataFrame) -> DataFrame:
    """Expand each usage profile row to every ``month`` it applies to and prorate the six measures.

    The profile is joined first and then exploded by year within the same task, so each contract
    and profile row is shuffled only once regardless of term length. ``contracts`` should be
    materialized and include the ``SERVICE_MONTHS`` columns.
    """
    contract_usage = skew_join(
        usage_profile.where(col("mo").between(1, 12)), contracts, "row_id"
    )
    first_occurrence = col("first_month") + pmod(
        col("mo") - month_of_year("first_month"), lit(12)
    )
    return (
        contract_usage.withColumn(
            "month", explode_months(first_occurrence, "last_month", step=12)
        )
        .withColumn("share", served_share())
        .select(
            *contracts.columns,
            "month",
            *(
                (col(source_column) * col("share")).alias(measure)
                for measure, source_column in MEASURES.items()
            ),
        )
    )


def expand_months(
    spark: SparkSession, folder: str, calendar: MonthRange = FORECAST_CALENDAR
) -> DataFrame:
    """Return one row per contract and calendar month, from its start month through its effective end month."""
    contracts = with_service_months(Warehouse(spark, folder).read(CONTRACTS), calendar)
    contract_months = contracts.select(
        "acct_prod_id",
        "row_id",
        explode_months("first_month", "last_month").alias("month"),
    )
    return contract_months.select("acct_prod_id", "row_id", *year_and_month())


def contract_month_usage(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
    full: bool = False,
) -> DataFrame:
    """Write and return the prorated usage per contract and month that a refresh is based on.

    ``hedge_scale`` is the churn factor that the fixed-price rollup applies; it is not applied here.
    """
    warehouse = Warehouse(spark, folder)
    with scratch_scope():
        contracts = select_contracts_to_forecast(
            warehouse, warehouse.read(OFFERS).select("offercode"), calendar, full
        )
        contract_months = (
            prorate_usage(contracts, read_profile_for_sums(warehouse))
            .groupBy("acct_prod_id", "offercode", "month")
            .agg(
                *(F.sum(measure).alias(measure) for measure in MEASURES),
                F.max(retained_share(to_month_index(run_time))).alias("hedge_scale"),
            )
            .select("*", *year_and_month())
        )
        return publish_table(
            warehouse,
            output,
            "expand",
            CONTRACT_MONTHS,
            contract_months.orderBy(*CONTRACT_MONTHS.key),
        )

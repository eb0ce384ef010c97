"""Forecast coverage and reconciliation audits."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_get,
    col,
    collect_set,
    count,
    count_if,
    every,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    when,
)

from loadcast.catalog import is_on_hold, filter_active_campaigns
from loadcast.forecast.rollups import get_hedgeable_offers, read_hedged_load
from loadcast.functions.hedging import curve_period
from loadcast.functions.months import (
    MonthRange,
    month_index,
    to_month_index,
    period,
    to_period,
)
from loadcast.functions.terms import (
    effective_end,
    is_active,
    is_fixed_term,
    is_open_ended,
    is_pending,
    is_renewal,
)
from loadcast.functions.values import first_matching_name, timestamp_ntz_literal
from loadcast.ingest.feed import with_utility
from loadcast.operators.joins import lookup_join
from loadcast.rules import (
    CURVE_MONTHS,
    CURVE_TAIL,
    DEFAULT_RUN_TIME,
    FORECAST_CALENDAR,
    RENEWAL_HORIZON_MONTHS,
)
from loadcast.sources.tables import (
    CAMPAIGNS,
    CONTRACTS,
    ENROLLMENTS,
    FORECAST,
    HEDGE_RATIOS,
    OFFERS,
    USAGE_PROFILE,
    UTILITIES,
    VARIABLE_CURVE,
)
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.profiles import month_mask, with_annual_kwh


def forecast_exclusions(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Return the first reason a full refresh would exclude each contract, or its number of forecast months.

    Usage profiles are aggregated into a month bitmask first, which keeps one row per contract throughout.
    """
    warehouse = Warehouse(spark, folder)
    profile_masks = (
        warehouse.read(USAGE_PROFILE)
        .groupBy("row_id")
        .agg(month_mask().alias("profile"))
    )
    contract_spans = (
        warehouse.read(CONTRACTS)
        .join(
            warehouse.read(UTILITIES).select("ldc", lit(True).alias("has_utility")),
            "ldc",
            "left",
        )
        .select(
            "row_id",
            "acct_prod_id",
            "campaign_id",
            "has_utility",
            (isnull("startdate") | effective_end().isNull()).alias("is_undated"),
            greatest(month_index("startdate"), lit(calendar.first)).alias(
                "first_month"
            ),
            least(month_index(effective_end()), lit(calendar.last)).alias("last_month"),
        )
    )
    has_months = col("first_month") <= col("last_month")
    coverage = (
        lookup_join(contract_spans, _get_campaign_details(warehouse), "campaign_id")
        .join(profile_masks, "row_id", "left")
        .withColumn(
            "profiled",
            F.filter(
                when(has_months, sequence("first_month", "last_month")),
                _has_profile_month,
            ),
        )
        .withColumn(
            "hedged",
            F.filter(
                "profiled",
                lambda month: ~col("is_variable") | _has_curve_period(month, run_time),
            ),
        )
    )
    reason = first_matching_name(
        {
            "unknown_utility": isnull("has_utility"),
            "no_campaign": isnull("on_hold"),
            "on_hold": col("on_hold"),
            "no_offer": isnull("has_offer"),
            "no_product_type": isnull("is_variable"),
            "null_date": col("is_undated"),
            "no_months": ~has_months,
            "no_profile": size("profiled") == 0,
            "no_curve": size("hedged") == 0,
        },
        "included",
    )
    n_months = when(col("reason") == "included", size("hedged")).otherwise(0)
    return coverage.withColumn("reason", reason).select(
        "acct_prod_id", "reason", n_months.alias("n_months")
    )


def _get_campaign_details(warehouse: Warehouse) -> DataFrame:
    """Return every campaign with any available offer attributes, including the offer's curve ``periods``."""
    curves = (
        warehouse.read(VARIABLE_CURVE)
        .where(col("period").between(CURVE_TAIL, CURVE_MONTHS))
        .groupBy(col("state").alias("offer_state"))
        .agg(collect_set("period").alias("periods"))
    )
    offers = (
        warehouse.read(OFFERS)
        .select("offercode", lit(True).alias("has_offer"))
        .join(
            get_hedgeable_offers(warehouse).join(curves, "offer_state", "left"),
            "offercode",
            "left",
        )
    )
    campaigns = warehouse.read(CAMPAIGNS).select(
        "campaign_id", "offercode", is_on_hold().alias("on_hold")
    )
    return lookup_join(
        campaigns,
        offers.select("offercode", "has_offer", "is_variable", "periods"),
        "offercode",
    )


def _has_profile_month(month: Column) -> Column:
    return bit_get("profile", month % 12) == 1


def _has_curve_period(month: Column, run_time: datetime) -> Column:
    return array_contains("periods", curve_period(month, to_month_index(run_time)))


def reconcile_forecast(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compare published kWh with a full refresh for each offer and month, from the run month onward.

    Rows missing from one side are ``unpublished`` or ``orphaned``. The rest are marked ``agrees`` or
    ``differs`` based on the relative ``tolerance``.
    """
    warehouse = Warehouse(spark, folder)
    run_month = to_month_index(run_time)
    recomputed = read_hedged_load(
        warehouse,
        get_hedgeable_offers(warehouse),
        run_time,
        calendar.since(run_month),
        full=True,
    )
    stored = warehouse.read(FORECAST).where(period() >= to_period(run_month))

    def select_kwh(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *FORECAST.key,
            col("tot_usg").alias(f"{name}_kwh"),
            lit(True).alias(f"is_{name}"),
        )

    published = col("published_kwh")
    expected = col("expected_kwh")
    status = first_matching_name(
        {
            "unpublished": isnull("is_published"),
            "orphaned": isnull("is_expected"),
            "agrees": published.eqNullSafe(expected)
            | (F.abs(published - expected) <= tolerance * F.abs(expected)),
        },
        "differs",
    )
    joined = select_kwh(stored, "published").join(
        select_kwh(recomputed, "expected"), list(FORECAST.key), "full"
    )
    return joined.select(*FORECAST.key, published, expected, status.alias("status"))


def partial_offer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Report offers that an incremental refresh would understate, and the annual load it would omit.

    Recalculation flags propagate by campaign, but totals are published by offer. If only some of an
    offer's campaigns are flagged, their partial total overwrites the full total.
    """
    warehouse = Warehouse(spark, folder)
    campaign_totals = (
        with_annual_kwh(warehouse.read(CONTRACTS), warehouse.read(USAGE_PROFILE))
        .groupBy("campaign_id")
        .agg(
            every(col("recalc") != 1).alias("is_clean"),
            count("*").alias("n"),
            F.sum("annual_kwh").alias("kwh"),
        )
    )
    priced_campaigns = lookup_join(
        filter_active_campaigns(warehouse.read(CAMPAIGNS)),
        warehouse.read(OFFERS),
        "offercode",
        "left_semi",
    )
    is_clean = col("is_clean")
    return (
        campaign_totals.join(priced_campaigns, "campaign_id")
        .groupBy("offercode")
        .agg(
            count_if(~is_clean).alias("n_flagged"),
            count_if(is_clean).alias("n_clean"),
            F.sum("n").alias("n_contracts"),
            F.sum(when(is_clean, col("n"))).alias("n_left_out"),
            F.sum(when(is_clean, col("kwh"))).alias("left_out_kwh"),
        )
        .where((col("n_flagged") > 0) & (col("n_clean") > 0))
    )


def hedge_ratio_coverage(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize active fixed-term contracts and their load by state, term and hedge ratio status.

    Any status other than ``covered`` gives the reason no churn decay is applied.
    """
    warehouse = Warehouse(spark, folder)
    ratios = warehouse.read(HEDGE_RATIOS)
    versions = ratios.select(
        "hrr_id", "state", lit(True).alias("has_version")
    ).distinct()
    status = first_matching_name(
        {
            "no_state": isnull("state"),
            "no_version": isnull("hrr_id"),
            "unknown_version": isnull("has_version"),
            "no_term": isnull("has_term"),
            "null_scale": isnull("scale"),
        },
        "covered",
    )
    active_contracts = (
        warehouse.read(CONTRACTS)
        .where(is_active(run_time) & is_fixed_term())
        .join(warehouse.read(UTILITIES), "ldc", "left")
        .join(versions, ["hrr_id", "state"], "left")
        .join(ratios.withColumn("has_term", lit(True)), list(HEDGE_RATIOS.key), "left")
        .select("row_id", "state", "term", status.alias("status"))
    )
    return (
        with_annual_kwh(active_contracts, warehouse.read(USAGE_PROFILE))
        .groupBy("state", "term", "status")
        .agg(count("*").alias("n_contracts"), F.sum("annual_kwh").alias("annual_kwh"))
    )


def lapsing_renewals(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report ongoing renewals that end before the renewal horizon and that no pending feed row will extend.

    Their load drops out of the forecast even though the customer is still served.
    """
    warehouse = Warehouse(spark, folder)
    now = timestamp_ntz_literal(run_time)
    pending_renewals = with_utility(
        warehouse.read(ENROLLMENTS), warehouse.read(UTILITIES)
    ).where(is_pending() & is_open_ended())
    months_behind = (
        to_month_index(run_time) + RENEWAL_HORIZON_MONTHS - month_index("enddate")
    )
    return (
        warehouse.read(CONTRACTS)
        .where(is_renewal() & (col("dropdate") > now) & (months_behind > 0))
        .join(
            pending_renewals.select("acct_prod_id").distinct(),
            "acct_prod_id",
            "left_anti",
        )
        .select(
            "acct_prod_id",
            "ldc",
            "enddate",
            months_behind.alias("months_behind"),
            (col("enddate") <= now).alias("lapsed"),
        )
    )

"""Aggregate contract usage into hedged load per offer and month."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit, min_by, to_date, when

from loadcast.catalog import classify_offers, filter_active_campaigns
from loadcast.forecast.expansion import select_contracts_to_forecast, prorate_usage
from loadcast.forecast.zone_factors import apply_zone_factors
from loadcast.functions.hedging import curve_period, retained_share
from loadcast.functions.months import MonthRange, to_month_index, year_and_month
from loadcast.operators.joins import lookup_join
from loadcast.rules import (
    ACCOUNT_NAME,
    DEFAULT_RUN_TIME,
    FORECAST_CALENDAR,
    NEVER_DATE,
    TIMESTAMP_FORMAT,
    SUMMARY_VALID_FROM,
)
from loadcast.sources.release import publish_table
from loadcast.sources.scratch import scratch_scope
from loadcast.sources.tables import (
    CAMPAIGNS,
    MEASURES,
    OFFER_MONTHS,
    OFFERS,
    PRODUCTS,
    UTILITIES,
    VARIABLE_CURVE,
)
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.compaction import read_profile_for_sums


def get_hedgeable_offers(warehouse: Warehouse) -> DataFrame:
    """Return the offers classified as fixed or variable, with the columns the rollup requires."""
    offers = classify_offers(
        warehouse.read(OFFERS), warehouse.read(UTILITIES), warehouse.read(PRODUCTS)
    )
    return offers.select("offercode", "ldc", "product", "is_variable", "offer_state")


def get_hedged_campaigns(warehouse: Warehouse) -> DataFrame:
    """Return each ``campaign_id`` in forecast scope, with its ``offercode``, ``is_variable`` and ``offer_state``."""
    campaigns = filter_active_campaigns(warehouse.read(CAMPAIGNS)).select(
        "campaign_id", "offercode"
    )
    return lookup_join(
        campaigns,
        get_hedgeable_offers(warehouse).drop("ldc", "product"),
        "offercode",
        "inner",
    )


def compute_hedged_load(
    contracts: DataFrame,
    usage_profile: DataFrame,
    variable_curve: DataFrame,
    run_time: datetime,
    zone_factors: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the six hedged measures by ``offercode``, ``yr`` and ``mo`` for both product types in one pass.

    Fixed-price load is reduced for churn per contract. Variable load is scaled by the curve for
    the offer's state, which is the same across an offer and is therefore applied after
    aggregation; months missing from the curve, such as past months, are not hedged. ``row_id``
    identifies the contract with the lowest ``acct_prod_id`` in each group. ``zone_factors`` scale
    the peak load contributions based on the load zone of each contract's utility.
    """
    run_month = to_month_index(run_time)
    is_variable = col("is_variable")
    usage = prorate_usage(contracts, usage_profile).where(
        ~is_variable | (col("month") >= run_month)
    )
    if zone_factors is not None:
        usage = apply_zone_factors(usage, zone_factors)
    totals = (
        usage.withColumn(
            "retained", when(is_variable, 1.0).otherwise(retained_share(run_month))
        )
        .groupBy("offercode", "is_variable", "offer_state", "month")
        .agg(
            *(
                F.sum(col(measure) * col("retained")).alias(measure)
                for measure in MEASURES
            ),
            min_by("row_id", "acct_prod_id").alias("row_id"),
        )
    )
    scaled_totals = apply_variable_curve(totals, variable_curve, run_month, MEASURES)
    return scaled_totals.select("offercode", *year_and_month(), *MEASURES, "row_id")


def apply_variable_curve(
    totals: DataFrame,
    variable_curve: DataFrame,
    run_month: int,
    measures: Iterable[str],
) -> DataFrame:
    """For variable offers, scale ``measures`` by the state's curve and drop months missing from the curve."""
    is_variable = col("is_variable")
    join_condition = [
        col("offer_state") == col("state"),
        curve_period(col("month"), run_month) == col("period"),
    ]
    scale = when(is_variable, col("scale")).otherwise(1.0)
    return (
        totals.join(variable_curve, join_condition, "left")
        .where(~is_variable | isnotnull("period"))
        .withColumns({measure: col(measure) * scale for measure in measures})
        .select(totals.columns)
    )


def read_hedged_load(
    warehouse: Warehouse,
    offers: DataFrame,
    run_time: datetime,
    calendar: MonthRange,
    full: bool,
) -> DataFrame:
    """Compute hedged load, without label columns, for a subset of :func:`get_hedgeable_offers`."""
    contracts = select_contracts_to_forecast(warehouse, offers, calendar, full)
    return compute_hedged_load(
        contracts,
        read_profile_for_sums(warehouse),
        warehouse.read(VARIABLE_CURVE),
        run_time,
    ).drop("row_id")


def label_offer_months(
    hedged_load: DataFrame, contracts: DataFrame, run_time: datetime
) -> DataFrame:
    """Add label columns from each row's representative contract and conform to the ``offer_months`` schema.

    Labels are joined afterwards because string columns would slow the aggregation over all profile rows.
    """
    labels = contracts.select(
        "row_id",
        "ldc",
        "product",
        "rate_code",
        "campaign_code",
        to_date("dropdate").alias("dropdate"),
    )
    labelled_load = hedged_load.join(labels, "row_id").withColumns(
        {
            "account": concat(
                "campaign_code", lit(run_time.strftime(TIMESTAMP_FORMAT))
            ),
            "acct_name": lit(ACCOUNT_NAME),
            "startdate": lit(SUMMARY_VALID_FROM),
            "enddate": lit(NEVER_DATE.date()),
        }
    )
    return OFFER_MONTHS.conform(labelled_load)


def compute_offer_months(
    warehouse: Warehouse,
    run_time: datetime,
    calendar: MonthRange,
    full: bool,
    usage_profile: DataFrame | None = None,
    zone_factors: DataFrame | None = None,
) -> DataFrame:
    """Compute the ``offer_months`` rows for a run. ``usage_profile`` defaults to the warehouse's profile."""
    usage_profile = (
        read_profile_for_sums(warehouse) if usage_profile is None else usage_profile
    )
    contracts = select_contracts_to_forecast(
        warehouse, get_hedgeable_offers(warehouse), calendar, full
    )
    hedged_load = compute_hedged_load(
        contracts, usage_profile, warehouse.read(VARIABLE_CURVE), run_time, zone_factors
    )
    return label_offer_months(hedged_load, contracts, run_time)


def split_by_product_type(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each offer's pricing as ``variable`` (curve-scaled), ``fixed`` (churn-adjusted) or null (not hedged)."""
    warehouse = Warehouse(spark, folder)
    pricing = when(col("is_variable"), "variable").otherwise("fixed")
    offer_pricing = get_hedgeable_offers(warehouse).select(
        "offercode", pricing.alias("pricing")
    )
    return (
        warehouse.read(OFFERS)
        .select("offercode", "ldc", "product")
        .join(offer_pricing, "offercode", "left")
    )


def rollup_fixed(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
    full: bool = False,
) -> DataFrame:
    """Return monthly hedged load for the fixed-price offers of changed campaigns, net of expected churn."""
    warehouse = Warehouse(spark, folder)
    return read_hedged_load(
        warehouse,
        get_hedgeable_offers(warehouse).where(~col("is_variable")),
        run_time,
        calendar,
        full,
    )


def rollup_variable(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
    full: bool = False,
) -> DataFrame:
    """Return monthly hedged load for the variable offers of changed campaigns, scaled by the state's curve.

    Months before the run month are excluded.
    """
    warehouse = Warehouse(spark, folder)
    remaining_calendar = calendar.since(to_month_index(run_time))
    return read_hedged_load(
        warehouse,
        get_hedgeable_offers(warehouse).where("is_variable"),
        run_time,
        remaining_calendar,
        full,
    )


def build_offer_months(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
    full: bool = False,
) -> DataFrame:
    """Overwrite the ``offer_months`` summary table with this run's labelled rollups, and return it."""
    warehouse = Warehouse(spark, folder)
    with scratch_scope():
        offer_months = compute_offer_months(warehouse, run_time, calendar, full)
        return publish_table(warehouse, output, "summarize", OFFER_MONTHS, offer_months)

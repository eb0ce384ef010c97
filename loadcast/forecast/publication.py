"""Merge a run's offer months into the published forecast and flag offers for repricing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcast.forecast.rollups import (
    compute_offer_months,
    get_hedgeable_offers,
    read_hedged_load,
)
from loadcast.functions.hedging import load_factor
from loadcast.functions.months import MonthRange, period
from loadcast.functions.values import timestamp_ntz_literal
from loadcast.operators.joins import lookup_join
from loadcast.operators.merge import update_rows, upsert_rows
from loadcast.operators.sizes import materialize_unless_small
from loadcast.rules import (
    DEFAULT_RUN_TIME,
    FORECAST_CALENDAR,
    FORECAST_VALID_FROM,
    NEVER_DATE,
)
from loadcast.sources.release import Release, publish_table
from loadcast.sources.scratch import materialize, scratch_scope
from loadcast.sources.tables import FORECAST, OFFERS, REPLACED_OFFERS
from loadcast.sources.warehouse import Warehouse

# Columns that keep their existing values when a forecast row is upserted.
UPSERT_PRESERVED_COLUMNS = ("dropdate", "campaign_code")


def replaced_offers(offer_months: DataFrame) -> DataFrame:
    """Return one row per distinct offer in ``offer_months``."""
    return (
        offer_months.select("offercode")
        .distinct()
        .withColumn("dropdate", lit(NEVER_DATE.date()))
    )


def flag_offers(
    offers: DataFrame, recomputed_offers: DataFrame, run_time: datetime
) -> DataFrame:
    """Return all offers, with those in ``recomputed_offers`` flagged for repricing."""
    updates = recomputed_offers.select(
        "offercode",
        lit(1).alias("reprice"),
        timestamp_ntz_literal(run_time).alias("date_modified"),
    )
    return update_rows(offers, updates, OFFERS.key)


def to_forecast_rows(offer_months: DataFrame, offers: DataFrame) -> DataFrame:
    """Convert offer months to the forecast table schema."""
    forecast_rows = offer_months.join(
        offers.select("offercode", "deal_id"), "offercode"
    ).withColumns(
        {
            "startdate": lit(FORECAST_VALID_FROM),
            "dropdate": lit(NEVER_DATE.date()),
            "load_factor": load_factor(),
            "period": period(),
        }
    )
    return FORECAST.conform(forecast_rows)


def next_forecast(
    forecast: DataFrame,
    offer_months: DataFrame,
    offers: DataFrame,
    keep_stale_months: bool = False,
) -> DataFrame:
    """Merge a run's offer months into the forecast.

    Existing months in which a recomputed offer no longer has load are deleted unless
    ``keep_stale_months`` is set. Offers absent from ``offer_months`` always keep their rows.
    """
    new_rows = to_forecast_rows(offer_months, offers)
    if keep_stale_months:
        return upsert_rows(
            forecast, new_rows, FORECAST.key, keep=UPSERT_PRESERVED_COLUMNS
        )
    recomputed_offers = materialize_unless_small(replaced_offers(offer_months))
    return lookup_join(
        forecast, recomputed_offers, "offercode", "left_anti"
    ).unionByName(new_rows)


def list_replaced_offers(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Return the offers whose forecast a refresh would replace (dry run)."""
    warehouse = Warehouse(spark, folder)
    return replaced_offers(
        read_hedged_load(
            warehouse, get_hedgeable_offers(warehouse), run_time, calendar, full=False
        )
    )


def retire_forecast_rows(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Return the published rows that a refresh would delete without replacing (dry run).

    The hedges for these rows must be unwound.
    """
    warehouse = Warehouse(spark, folder)
    hedged_load = read_hedged_load(
        warehouse, get_hedgeable_offers(warehouse), run_time, calendar, full=False
    )
    recomputed_keys = materialize(hedged_load.select(*FORECAST.key))
    existing_rows = lookup_join(
        warehouse.read(FORECAST),
        replaced_offers(recomputed_keys),
        "offercode",
        "left_semi",
    )
    return lookup_join(existing_rows, recomputed_keys, FORECAST.key, "left_anti")


def flag_reprice(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Set ``reprice`` on the offers that a refresh recomputes and write them to ``replaced_offers``.

    Returns the updated offers table.
    """
    warehouse = Warehouse(spark, folder)
    release = Release(warehouse, output, "reprice")
    with scratch_scope():
        hedged_load = read_hedged_load(
            warehouse, get_hedgeable_offers(warehouse), run_time, calendar, full=False
        )
        recomputed_offers = release.replace(
            REPLACED_OFFERS, replaced_offers(hedged_load)
        )
    release.replace(
        OFFERS, flag_offers(warehouse.read(OFFERS), recomputed_offers, run_time)
    )
    return release.publish().read(OFFERS)


def upsert_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Upsert the recomputed months without deleting any rows, and return the written forecast."""
    warehouse = Warehouse(spark, folder)
    with scratch_scope():
        offer_months = compute_offer_months(warehouse, run_time, calendar, full=False)
        merged_forecast = next_forecast(
            warehouse.read(FORECAST),
            offer_months,
            warehouse.read(OFFERS),
            keep_stale_months=True,
        )
        return publish_table(warehouse, output, "upsert", FORECAST, merged_forecast)

"""Nightly pipeline: ingest followed by a forecast refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.months import MonthRange
from loadcast.plans.ingest import IngestJob
from loadcast.plans.refresh import RefreshJob
from loadcast.rules import DEFAULT_RUN_TIME, FORECAST_CALENDAR
from loadcast.sources.tables import FORECAST
from loadcast.sources.warehouse import Warehouse


def ingest_then_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
    full: bool = False,
    keep_stale_months: bool = False,
    include_green_only: bool = False,
    ignore_case: bool = False,
    repair: bool = False,
    caseless: bool = False,
    scale_plc: bool = False,
) -> DataFrame:
    """Ingest the feed, refresh the forecast from the ingested tables and return the published forecast.

    If ingest fails, it raises before the refresh starts. If the refresh fails, the ingest output
    stays published and its contracts stay flagged. Options are passed through to the two jobs.
    """
    ingested = IngestJob(
        Warehouse(spark, folder),
        output,
        run_time,
        include_green_only,
        ignore_case,
        caseless,
    ).run()
    refresh_job = RefreshJob(
        ingested,
        ingested.folder,
        run_time,
        calendar,
        full,
        keep_stale_months,
        repair,
        caseless,
        scale_plc,
    )
    return refresh_job.run().read(FORECAST)


def ingest_repair_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Run the nightly pipeline with profile repair and a full refresh, so contracts without a profile are hedged."""
    return ingest_then_refresh(
        spark, folder, output, run_time, calendar, full=True, repair=True
    )


def caseless_nightly_cycle(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Run the nightly pipeline on data from a database whose collation ignores case and trailing spaces.

    Leading spaces and accents remain significant. Utilities, offers, products and ratios are
    deduplicated by normalized key, keeping the row whose original key sorts first. A recomputed
    offer's old forecast rows are removed for every spelling of its code.
    """
    return ingest_then_refresh(spark, folder, output, run_time, calendar, caseless=True)

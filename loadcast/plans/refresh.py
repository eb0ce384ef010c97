"""The forecast refresh job."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadcast.forecast.flags import clear_flags
from loadcast.forecast.publication import flag_offers, next_forecast, replaced_offers
from loadcast.forecast.rollups import compute_offer_months
from loadcast.forecast.snapshots import stage_history
from loadcast.forecast.spellings import (
    restore_offer_spelling,
    drop_superseded_spellings,
)
from loadcast.functions.months import MonthRange
from loadcast.operators.slices import estimate_bucket_count
from loadcast.plans.concurrency import run_concurrently
from loadcast.rules import (
    DEFAULT_RUN_TIME,
    FORECAST_CALENDAR,
    SNAPSHOT_RETENTION_MONTHS,
)
from loadcast.sources.caseless import CaseInsensitiveWarehouse
from loadcast.sources.release import Release
from loadcast.sources.tables import (
    CAMPAIGNS,
    CONTRACTS,
    FORECAST,
    FORECAST_HISTORY,
    HEDGE_RATIOS,
    OFFER_MONTHS,
    OFFERS,
    PLC_FACTORS,
    PRODUCTS,
    REPLACED_OFFERS,
    USAGE_PROFILE,
    UTILITIES,
    VARIABLE_CURVE,
)
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.repair import REPAIRED_PROFILE, repair_profile


class RefreshJob:
    """A single forecast refresh attempt. Retrying with the same arguments resumes from its progress."""

    INPUTS = (
        CONTRACTS,
        USAGE_PROFILE,
        UTILITIES,
        CAMPAIGNS,
        OFFERS,
        PRODUCTS,
        HEDGE_RATIOS,
        VARIABLE_CURVE,
        PLC_FACTORS,
        FORECAST,
        FORECAST_HISTORY,
    )

    def __init__(
        self,
        warehouse: Warehouse,
        output: str | None,
        run_time: datetime,
        calendar: MonthRange = FORECAST_CALENDAR,
        full: bool = False,
        keep_stale_months: bool = False,
        repair: bool = False,
        caseless: bool = False,
        scale_plc: bool = False,
    ):
        warehouse.check_schema(USAGE_PROFILE, exact_types=False)
        self._books = warehouse
        self._run_time = run_time
        self._calendar = calendar
        self._full = full
        self._keep_stale_months = keep_stale_months
        self._repair = repair
        self._caseless_books = CaseInsensitiveWarehouse(warehouse) if caseless else None
        self._zone_factors = (
            (self._caseless_books or warehouse).read(PLC_FACTORS) if scale_plc else None
        )
        options = [
            run_time,
            calendar,
            full,
            keep_stale_months,
            repair,
            caseless,
            scale_plc,
        ]
        self._buckets = (
            estimate_bucket_count(
                warehouse.read(USAGE_PROFILE), warehouse.read(CONTRACTS)
            )
            if repair
            else 0
        )
        if repair:
            options.append(self._buckets)
        self.release = Release(
            warehouse, output, "refresh", [*options, warehouse.fingerprint(self.INPUTS)]
        )
        self.release.show_source()

    def write_backup(self) -> None:
        """Stage the forecast history without publishing it, adding this run's snapshot and dropping expired ones."""
        stage_history(
            self.release, self._run_time, retention_months=SNAPSHOT_RETENTION_MONTHS
        )

    def write_forecast(self) -> None:
        """Write the offer-month summary, then the replaced offers, flagged offers and forecast derived from it."""
        warehouse, release = self._books, self.release
        offers = warehouse.read(OFFERS)
        summary = release.compute(
            OFFER_MONTHS, partial(self._offer_months, self._repaired_profile())
        )
        replaced = replaced_offers(summary)
        existing_forecast = warehouse.read(FORECAST)
        if self._caseless_books:
            existing_forecast = drop_superseded_spellings(
                summary, self._caseless_books, self._keep_stale_months
            )
        build_forecast = partial(
            next_forecast, existing_forecast, summary, offers, self._keep_stale_months
        )
        run_concurrently(
            warehouse.spark,
            lambda: release.replace(REPLACED_OFFERS, replaced),
            lambda: release.replace(
                OFFERS, flag_offers(offers, replaced, self._run_time)
            ),
            lambda: release.compute(FORECAST, build_forecast),
        )

    def write_cleared_flags(self) -> None:
        """Write the contracts with all flags cleared."""
        self.release.replace(CONTRACTS, clear_flags(self._books.read(CONTRACTS)))

    def run(self) -> Warehouse:
        """Write all six tables and publish them atomically."""
        run_concurrently(self._books.spark, self.write_backup, self.write_forecast)
        self.write_cleared_flags()
        return self.release.publish()

    def _repaired_profile(self) -> DataFrame | None:
        if not self._repair:
            return None
        run_repair = partial(
            repair_profile,
            self._books.read(USAGE_PROFILE),
            self._books.read(CONTRACTS),
            self._buckets,
        )
        return self.release.compute_bucketed(
            REPAIRED_PROFILE, run_repair, self._buckets
        )

    def _offer_months(self, usage_profile: DataFrame | None) -> DataFrame:
        warehouse = self._caseless_books or self._books
        summary = compute_offer_months(
            warehouse,
            self._run_time,
            self._calendar,
            self._full,
            usage_profile,
            self._zone_factors,
        )
        return (
            restore_offer_spelling(summary, warehouse)
            if self._caseless_books
            else summary
        )


def refresh_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
    full: bool = False,
    keep_stale_months: bool = False,
    repair: bool = False,
    caseless: bool = False,
    scale_plc: bool = False,
) -> DataFrame:
    """Recompute the load to hedge for changed campaigns, then publish and return the forecast.

    Snapshots the previous forecast, expires old snapshots, flags recomputed offers for repricing
    and clears the contract flags. With ``full``, every campaign is treated as changed. With
    ``keep_stale_months``, recomputed offers retain months that are absent from the new result.

    With ``repair``, load comes from a ``repaired_profile``, which is also published: missing months
    are imputed and shares are derived from the contract dates. With ``caseless``, all joins ignore case
    and trailing spaces. With ``scale_plc``, peak load contributions are scaled by the zone factors.
    """
    job = RefreshJob(
        Warehouse(spark, folder),
        output,
        run_time,
        calendar,
        full,
        keep_stale_months,
        repair,
        caseless,
        scale_plc,
    )
    return job.run().read(FORECAST)


def refresh_forecast_full(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Run a full refresh to pick up churn and updates that did not set a flag."""
    return refresh_forecast(spark, folder, output, run_time, calendar, full=True)


def refresh_with_zone_factors(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Run a full refresh with peak load contributions scaled to match the grid operator's billing."""
    return refresh_forecast(
        spark, folder, output, run_time, calendar, full=True, scale_plc=True
    )

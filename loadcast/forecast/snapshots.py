"""Create, expire and restore forecast snapshots.

The history table is partitioned by snapshot month. A run therefore writes only its own snapshot,
and expiry just drops partitions from the table without reading or rewriting any rows.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    left,
    lit,
    regexp_extract,
    right,
    sort_array,
    substring,
)

from loadcast.functions.months import to_month_index, to_period
from loadcast.rules import DEFAULT_RUN_TIME, SNAPSHOT_RETENTION_MONTHS, TIMESTAMP_FORMAT
from loadcast.sources.release import Release
from loadcast.sources.tables import FORECAST, FORECAST_HISTORY
from loadcast.sources.warehouse import Location, Warehouse

SNAPSHOT_PREFIX = "forecast_snapshot_"
CURRENT_VERSION = "current"
DEFAULT_RESTORE_TIME = datetime(2016, 5, 31, 12)

_TIMESTAMPED_NAME_PATTERN = rf"\A{SNAPSHOT_PREFIX}[0-9]{{14}}\z"
_SNAPSHOT_PERIOD_PATTERN = rf"\A{SNAPSHOT_PREFIX}([0-9]{{4}}(?:0[1-9]|1[0-2]))"
_PARTITION_COLUMN = "snapshot_period"
_NO_EXPIRY = 999912


def snapshot_name(run_time: datetime) -> str:
    """Return the snapshot name for a run. These names sort chronologically."""
    return SNAPSHOT_PREFIX + run_time.strftime(TIMESTAMP_FORMAT)


def filter_timestamped_snapshots(history: DataFrame) -> DataFrame:
    """Filter the history to snapshots with timestamped names, excluding manually named copies."""
    return history.where(col("snapshot_name").rlike(_TIMESTAMPED_NAME_PATTERN))


def snapshot_month() -> Column:
    """Parse the month index from a timestamped snapshot name."""
    year_month = substring("snapshot_name", len(SNAPSHOT_PREFIX) + 1, 6)
    return (
        left(year_month, lit(4)).try_cast("int") * 12
        + right(year_month, lit(2)).try_cast("int")
        - 1
    )


def snapshot_period() -> Column:
    """Return the ``yyyymm`` period after the snapshot name's prefix, or null if it is missing or invalid."""
    return regexp_extract("snapshot_name", _SNAPSHOT_PERIOD_PATTERN, 1).try_cast("int")


def is_expired(run_time: datetime, retention_months: int) -> Column:
    """Return whether a snapshot's month precedes the retention window. Snapshots with no valid month never expire."""
    return coalesce(
        snapshot_period() < _oldest_retained_period(run_time, retention_months),
        lit(False),
    )


def _oldest_retained_period(run_time: datetime, retention_months: int) -> int:
    return to_period(to_month_index(run_time) - retention_months)


def stage_history(
    release: Release,
    run_time: datetime,
    *,
    back_up: bool = True,
    retention_months: int | None = None,
) -> None:
    """Append the source forecast to the history as this run's snapshot, and drop expired snapshots.

    An existing snapshot is left unchanged, so a rerun cannot overwrite its own backup. Nothing
    expires if ``retention_months`` is None. Unpartitioned history is rewritten into monthly
    partitions the first time retention is applied.
    """
    warehouse = release.source
    paths = (
        warehouse.locate(FORECAST_HISTORY).folders
        if warehouse.has(FORECAST_HISTORY)
        else []
    )
    name = snapshot_name(run_time)

    def read_history(history_paths: list[str]) -> DataFrame:
        return Location(history_paths).read(warehouse.spark, FORECAST_HISTORY)

    rows_to_write = FORECAST_HISTORY.empty(warehouse.spark)
    if back_up and read_history(paths).where(col("snapshot_name") == name).isEmpty():
        rows_to_write = warehouse.read(FORECAST).withColumn("snapshot_name", lit(name))
    if retention_months is not None:
        unpartitioned_paths = [
            path for path in paths if _parse_partition_period(path) is None
        ]
        rows_to_write = rows_to_write.unionByName(
            read_history(unpartitioned_paths).where(
                ~is_expired(run_time, retention_months)
            )
        )
        cutoff_period = _oldest_retained_period(run_time, retention_months)
        paths = [
            path
            for path in paths
            if path not in unpartitioned_paths
            and _parse_partition_period(path) >= cutoff_period
        ]

    rows_with_period = rows_to_write.withColumn(
        _PARTITION_COLUMN, coalesce(snapshot_period(), lit(_NO_EXPIRY))
    )
    release.replace(
        FORECAST_HISTORY,
        rows_with_period,
        keeping=paths,
        partition_by=_PARTITION_COLUMN,
    )


def _parse_partition_period(path: str) -> int | None:
    column, _, value = path.rpartition("/")[2].partition("=")
    return int(value) if column == _PARTITION_COLUMN else None


def get_forecast_as_of(
    forecast: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the forecast version that was current at ``as_of``.

    Each run takes its snapshot before making changes, so this is the first snapshot after
    ``as_of``, or the current forecast if there is no later snapshot.
    """
    later_snapshots = filter_timestamped_snapshots(history).where(
        col("snapshot_name") > snapshot_name(as_of)
    )
    name = (
        later_snapshots.select("snapshot_name")
        .distinct()
        .agg(F.min("snapshot_name"))
        .first()[0]
    )
    return (
        forecast
        if name is None
        else history.where(col("snapshot_name") == name).drop("snapshot_name")
    )


def find_available_backup_time(
    forecast: DataFrame, history: DataFrame, run_time: datetime
) -> datetime:
    """Return the first second at or after ``run_time`` whose snapshot is missing or identical to the forecast."""
    while True:
        snapshot = history.where(col("snapshot_name") == snapshot_name(run_time)).drop(
            "snapshot_name"
        )
        if snapshot.isEmpty() or (
            snapshot.count() == forecast.count()
            and snapshot.exceptAll(forecast).isEmpty()
        ):
            return run_time
        run_time += timedelta(seconds=1)


def snapshot_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Snapshot the forecast under the run timestamp without expiring old snapshots, and return the history."""
    release = Release(Warehouse(spark, folder), output, "snapshot")
    stage_history(release, run_time)
    return release.publish().read(FORECAST_HISTORY)


def expire_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    retention_months: int = SNAPSHOT_RETENTION_MONTHS,
) -> DataFrame:
    """Remove expired snapshots without creating a new one, and return the history."""
    release = Release(Warehouse(spark, folder), output, "expire")
    stage_history(release, run_time, back_up=False, retention_months=retention_months)
    return release.publish().read(FORECAST_HISTORY)


def rotate_forecast_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    retention_months: int = SNAPSHOT_RETENTION_MONTHS,
) -> DataFrame:
    """Snapshot the forecast, remove expired snapshots, and return the history."""
    release = Release(Warehouse(spark, folder), output, "rotate")
    stage_history(release, run_time, retention_months=retention_months)
    return release.publish().read(FORECAST_HISTORY)


def list_expired_snapshots(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    retention_months: int = SNAPSHOT_RETENTION_MONTHS,
) -> DataFrame:
    """Return one summary row of expired snapshot names and counts, or no rows if none have expired (dry run)."""
    return (
        Warehouse(spark, folder)
        .read(FORECAST_HISTORY)
        .where(is_expired(run_time, retention_months))
        .groupBy("snapshot_name")
        .count()
        .agg(
            array_join(sort_array(collect_list("snapshot_name")), ",").alias(
                "snapshot_names"
            ),
            count("*").alias("n_snapshots"),
            F.sum("count").alias("n_rows"),
        )
        .where(col("n_snapshots") > 0)
    )


def restore_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    target_time: datetime = DEFAULT_RESTORE_TIME,
) -> DataFrame:
    """Restore the forecast to its state at ``target_time``, and return it.

    The current forecast is backed up first so the restore can be undone. If a different snapshot
    already has this run's timestamp, the next available timestamp is used.
    """
    warehouse = Warehouse(spark, folder)
    release = Release(warehouse, output, "restore")
    forecast = warehouse.read(FORECAST)
    history = warehouse.read(FORECAST_HISTORY)
    stage_history(release, find_available_backup_time(forecast, history, run_time))
    release.replace(FORECAST, get_forecast_as_of(forecast, history, target_time))
    return release.publish().read(FORECAST)

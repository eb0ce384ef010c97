"""Tests for creating, expiring and restoring forecast snapshots."""

from datetime import datetime
from pathlib import Path

import pytest

from loadcast.forecast.snapshots import (
    expire_snapshots,
    list_expired_snapshots,
    restore_forecast,
    rotate_forecast_snapshots,
)
from loadcast.sources.housekeeping import find_unused_folders
from loadcast.sources.warehouse import Warehouse
from tests.books import forecast_row
from tests.comparison import values

FEBRUARY_SNAPSHOT = "forecast_snapshot_20160229235959"
MARCH_SNAPSHOT = "forecast_snapshot_20160301000000"
MAY_SNAPSHOT = "forecast_snapshot_20160531120000"
MANUAL_SNAPSHOT = "forecast_snapshot_before_audit"
CURRENT_SNAPSHOT = "forecast_snapshot_20160627183000"


@pytest.fixture
def folder(books):
    snapshots = {
        FEBRUARY_SNAPSHOT: 2.0,
        MARCH_SNAPSHOT: 3.0,
        MAY_SNAPSHOT: 5.0,
        MANUAL_SNAPSHOT: 0.0,
    }
    return books(
        forecast=[forecast_row("O", 2016, 7, tot_usg=6.0)],
        forecast_history=[
            forecast_row("O", 2016, 7, tot_usg=kwh, snapshot_name=name)
            for name, kwh in snapshots.items()
        ],
    )


def test_retention_uses_calendar_months(spark, folder):
    history = values(
        rotate_forecast_snapshots(spark, folder), "snapshot_name", "tot_usg"
    )
    assert history == [
        (MARCH_SNAPSHOT, 3),
        (MAY_SNAPSHOT, 5),
        (CURRENT_SNAPSHOT, 6),
        (MANUAL_SNAPSHOT, 0),
    ]
    expired_df = list_expired_snapshots(spark, folder, retention_months=1)
    assert values(expired_df, "snapshot_names") == [
        (f"{FEBRUARY_SNAPSHOT},{MARCH_SNAPSHOT}",)
    ]
    assert list_expired_snapshots(spark, folder, retention_months=4).isEmpty()


def test_subsequent_rotations_write_only_new_snapshot(spark, folder, output):
    june_files = set(rotate_forecast_snapshots(spark, folder, output).inputFiles())
    assert (
        set(rotate_forecast_snapshots(spark, output, output).inputFiles()) == june_files
    )

    july_df = rotate_forecast_snapshots(spark, output, output, datetime(2016, 7, 1))
    assert (
        len(set(july_df.inputFiles()) - june_files)
        == len(june_files - set(july_df.inputFiles()))
        == 1
    )
    assert values(july_df, "snapshot_name") == [
        (MAY_SNAPSHOT,),
        (CURRENT_SNAPSHOT,),
        ("forecast_snapshot_20160701000000",),
        (MANUAL_SNAPSHOT,),
    ]
    assert values(
        expire_snapshots(spark, output, output, datetime(2030, 1, 1)), "snapshot_name"
    ) == [(MANUAL_SNAPSHOT,)]


def test_expired_snapshot_folders_are_reported_as_unused(spark, folder, output):
    june_files = set(rotate_forecast_snapshots(spark, folder, output).inputFiles())
    [march_file] = june_files - set(
        rotate_forecast_snapshots(
            spark, output, output, datetime(2016, 7, 1)
        ).inputFiles()
    )
    assert [
        Path(unused) for unused in find_unused_folders(Warehouse(spark, output))
    ] == [Path(march_file).parent]
    assert find_unused_folders(Warehouse(spark, output), keep_versions=2) == []


def test_first_snapshot_creates_history_table(spark, folder):
    Path(folder, "forecast_history.parquet").unlink()
    assert values(rotate_forecast_snapshots(spark, folder), "snapshot_name") == [
        (CURRENT_SNAPSHOT,)
    ]


@pytest.mark.parametrize(
    ("target", "kwh"),
    [("2015-01-01", 2), ("2016-05-31 11:59:59", 5), ("2016-05-31 12:00", 6)],
)
def test_restore_uses_first_snapshot_after_target_time(spark, folder, target, kwh):
    assert values(
        restore_forecast(spark, folder, target_time=datetime.fromisoformat(target)),
        "tot_usg",
    ) == [(kwh,)]


def test_restore_can_be_rolled_back(spark, folder, output):
    restore_forecast(spark, folder, output, target_time=datetime(2015, 1, 1))
    rolled_back_df = restore_forecast(
        spark, output, output, datetime(2016, 6, 28), target_time=datetime(2016, 6, 27)
    )
    assert values(rolled_back_df, "tot_usg") == [(6,)]

"""End-to-end tests for job outputs, idempotency and recovery after failure."""

from pathlib import Path

import pytest

from loadcast.forecast.snapshots import restore_forecast
from loadcast.plans.ingest import IngestJob, ingest_enrollments
from loadcast.plans.nightly import ingest_then_refresh
from loadcast.plans.refresh import (
    RefreshJob,
    refresh_forecast,
    refresh_forecast_full,
    refresh_with_zone_factors,
)
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.tables import (
    ACCOUNTS,
    CONTRACTS,
    ENROLLMENTS,
    FORECAST,
    FORECAST_HISTORY,
    OFFER_MONTHS,
    OFFERS,
    PLC_FACTORS,
    REPLACED_OFFERS,
)
from loadcast.sources.warehouse import Warehouse
from tests.books import (
    GREEN,
    GREEN_RENEWAL,
    HELD,
    MARKET,
    contract,
    overwrite_in_place,
    enrollment,
    forecast_row,
    profile,
    write_table,
)
from tests.comparison import assert_same_rows, values

CURRENT_SNAPSHOT = "forecast_snapshot_20160627183000"
STORED_FORECAST = [("BROWN_FIXED", 12, 1), ("GREEN_FIXED", 12, 1)]
REFRESHED_FORECAST = [("BROWN_FIXED", 7, 900), ("GREEN_FIXED", 12, 1)]


@pytest.fixture
def folder(books):
    return books(
        contracts=[
            contract(1),
            contract(2, campaign_id=GREEN, recalc=0),
            contract(3, campaign_id=HELD),
        ],
        enrollments=[enrollment(50)],
        usage_profile=[row for row_id in (1, 2, 3, 4) for row in profile(row_id, [7])],
        forecast=[
            forecast_row("BROWN_FIXED", 2016, 12),
            forecast_row("GREEN_FIXED", 2016, 12),
        ],
        forecast_history=[
            forecast_row(
                "BROWN_FIXED",
                2016,
                12,
                snapshot_name="forecast_snapshot_20160101000000",
            )
        ],
    )


def load(forecast_df) -> list[tuple]:
    return values(forecast_df, "offercode", "mo", "tot_usg")


def count_write_attempts(output: str, table) -> int:
    return len(list(Path(output, table.name).iterdir()))


def break_down(job) -> None:
    raise OSError("storage is away")


def test_ingest_applies_campaign_corrections_in_order(spark, books):
    unresolved_green = {"campaign_id": -1, "campaign": "ECO", "offer": "G12"}
    folder = books(
        contracts=[
            contract(1, account="A", enddate="2015-01-01"),
            contract(2, account="A", enddate="2016-01-01", **unresolved_green),
            contract(3, account="A", auto_renew=1, **unresolved_green),
        ],
        enrollments=[enrollment(4, account="'A", enddate="2050-01-01")],
    )
    campaigns = values(ingest_enrollments(spark, folder), "acct_prod_id", "campaign_id")
    assert campaigns[1:] == [(2, GREEN), (3, GREEN_RENEWAL), (4, GREEN_RENEWAL)]


def test_case_insensitive_ingest_leaves_feed_unchanged(spark, books, output):
    folder = books(
        enrollments=[enrollment(1, ldc="north ", campaign="eco", offer="g12")]
    )
    contracts_df = ingest_enrollments(spark, folder, output, ignore_case=True)
    assert values(contracts_df, "ldc", "campaign", "campaign_id") == [
        ("NORTH", "ECO", GREEN)
    ]
    warehouse = Warehouse(spark, output)
    assert values(warehouse.read(ACCOUNTS), "acct_no") == [("A1",)]
    assert values(warehouse.read(ENROLLMENTS), "ldc") == [("north ",)]


def test_ingest_is_idempotent(spark, awkward_books, output):
    input_contents = {path: path.read_bytes() for path in Path(awkward_books).iterdir()}
    ingest_enrollments(spark, awkward_books, output)
    after_first_run = Warehouse(spark, output)
    ingest_enrollments(spark, output, output)
    for table in (CONTRACTS, ACCOUNTS, ENROLLMENTS):
        assert_same_rows(
            Warehouse(spark, output).read(table), after_first_run.read(table)
        )
    assert {
        path: path.read_bytes() for path in Path(awkward_books).iterdir()
    } == input_contents


def test_failed_ingest_publishes_nothing_and_resumes_on_retry(
    spark, folder, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        patch.setattr(IngestJob, "write_accounts", break_down)
        ingest_then_refresh(spark, folder, output)
    after_failure = Warehouse(spark, output)
    assert (
        after_failure.read(CONTRACTS).count(),
        after_failure.read(ACCOUNTS).count(),
    ) == (3, 0)
    assert not Path(output, FORECAST_HISTORY.name).exists()

    assert values(ingest_enrollments(spark, folder, output), "row_id", "acct_prod_id")[
        2:
    ] == [(3, 3), (4, 50)]
    assert values(Warehouse(spark, output).read(ACCOUNTS), "acct_no") == [("A50",)]
    assert count_write_attempts(output, CONTRACTS) == 1


def test_restart_recomputes_when_feed_changes(spark, folder):
    IngestJob(Warehouse(spark, folder), folder, DEFAULT_RUN_TIME).write_contracts()
    write_table(
        Path(folder, "enrollments.parquet"),
        ENROLLMENTS,
        [enrollment(50), enrollment(40)],
    )
    assert values(ingest_enrollments(spark, folder, folder), "row_id", "acct_prod_id")[
        3:
    ] == [(4, 40), (5, 50)]


def test_restart_detects_same_size_part_file_overwrite(spark, folder):
    feed_path = Path(folder, "enrollments.parquet")
    feed_path.unlink()
    write_table(feed_path / "part.parquet", ENROLLMENTS, [enrollment(50)])
    IngestJob(Warehouse(spark, folder), folder, DEFAULT_RUN_TIME).write_contracts()
    overwrite_in_place(feed_path / "part.parquet", ENROLLMENTS, [enrollment(40)])
    assert values(ingest_enrollments(spark, folder, folder), "row_id", "acct_prod_id")[
        3:
    ] == [(4, 40)]


def test_restore_creates_snapshot_despite_timestamp_collision(spark, folder, output):
    refresh_forecast(spark, folder, output)
    assert load(restore_forecast(spark, output, output)) == STORED_FORECAST
    history_df = Warehouse(spark, output).read(FORECAST_HISTORY)
    assert (
        load(history_df.where(history_df.snapshot_name == CURRENT_SNAPSHOT))
        == STORED_FORECAST
    )
    assert (
        load(
            history_df.where(
                history_df.snapshot_name == "forecast_snapshot_20160627183001"
            )
        )
        == REFRESHED_FORECAST
    )


def test_refresh_writes_six_tables_and_is_safe_to_rerun(spark, folder, output):
    assert load(refresh_forecast(spark, folder, output)) == REFRESHED_FORECAST
    after_first_run = Warehouse(spark, output)
    assert load(after_first_run.read(OFFER_MONTHS)) == REFRESHED_FORECAST[:1]
    assert values(after_first_run.read(REPLACED_OFFERS), "offercode") == [
        ("BROWN_FIXED",)
    ]
    assert values(after_first_run.read(OFFERS).where("reprice = 1"), "offercode") == [
        ("BROWN_FIXED",)
    ]
    assert values(after_first_run.read(CONTRACTS), "recalc") == [(0,)] * 3
    assert (
        values(after_first_run.read(FORECAST_HISTORY), "snapshot_name")
        == [(CURRENT_SNAPSHOT,)] * 2
    )

    assert_same_rows(
        refresh_forecast(spark, output, output), after_first_run.read(FORECAST)
    )
    after_rerun = Warehouse(spark, output)
    assert load(after_rerun.read(FORECAST_HISTORY)) == STORED_FORECAST
    assert after_rerun.read(OFFER_MONTHS).isEmpty()
    assert after_rerun.read(REPLACED_OFFERS).isEmpty()


def test_failed_refresh_preserves_recalc_flags_and_snapshots_once(
    spark, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        patch.setattr(RefreshJob, "write_cleared_flags", break_down)
        refresh_forecast(spark, folder, folder)
    after_failure = Warehouse(spark, folder)
    assert values(after_failure.read(CONTRACTS), "recalc") == [(0,), (1,), (1,)]
    assert load(after_failure.read(FORECAST)) == STORED_FORECAST

    assert load(refresh_forecast(spark, folder, folder)) == REFRESHED_FORECAST
    after_retry = Warehouse(spark, folder)
    assert load(after_retry.read(FORECAST_HISTORY)) == STORED_FORECAST
    assert values(after_retry.read(CONTRACTS), "recalc") == [(0,)] * 3
    assert [
        count_write_attempts(folder, table)
        for table in (FORECAST_HISTORY, OFFER_MONTHS, FORECAST)
    ] == [1, 1, 1]


def test_full_refresh_includes_unflagged_campaigns(spark, folder):
    assert load(refresh_forecast_full(spark, folder)) == [
        ("BROWN_FIXED", 7, 900),
        ("GREEN_FIXED", 7, 900),
    ]


def test_zone_factors_scale_plc_by_contract_zone(spark, books):
    factors = [
        ("Z1", 201507, 2.0, None),
        ("Z2", 201607, 10.0, 0.5),
        ("Z2", 201513, 99.0, 99.0),
    ]
    folder = books(
        utilities=[*MARKET["utilities"], {"ldc": "SOUTH", "load_zone": "Z2"}],
        contracts=[contract(1, recalc=0), contract(2, ldc="SOUTH", recalc=0)],
        usage_profile=[*profile(1, [6, 7]), *profile(2, [6, 7])],
        plc_factors=[
            dict(zip(PLC_FACTORS.columns, row, strict=True)) for row in factors
        ],
    )
    actual = values(
        refresh_with_zone_factors(spark, folder), "mo", "tot_usg", "net_plc", "cap_plc"
    )
    assert actual == [(6, 2000, 6 + 3, 4 + 4), (7, 1900, 2.7 + 30, 3.6 + 2)]


def test_refresh_can_keep_stale_months(spark, folder):
    assert (
        load(refresh_forecast(spark, folder, keep_stale_months=True))
        == REFRESHED_FORECAST[:1] + STORED_FORECAST
    )


def test_nightly_job_forecasts_newly_ingested_contracts(spark, folder, output):
    july_usage = values(
        ingest_then_refresh(spark, folder, output).where("mo = 7"), "yr", "tot_usg"
    )
    assert july_usage == [(2016, 900 + 500), (2017, round(250 * 0.8**11, 6))]
    warehouse = Warehouse(spark, output)
    assert values(warehouse.read(CONTRACTS), "acct_prod_id", "recalc") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (50, 0),
    ]
    assert warehouse.read(ACCOUNTS).count() == 1

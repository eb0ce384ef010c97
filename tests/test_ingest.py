"""Tests for the ingestion steps, with hand-calculated expected values."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadcast.ingest.accounts import upsert_accounts
from loadcast.ingest.campaigns import backfill_campaign, resolve_campaign
from loadcast.ingest.contracts import contract_change_log, upsert_contracts
from loadcast.ingest.feed import prepare_enrollments
from loadcast.ingest.green import green_after_brown, green_rollover
from loadcast.ingest.hedge_versions import assign_hedge_version
from loadcast.ingest.history import rebuild_contracts_from_feed
from loadcast.ingest.spelling import standardize_enrollments
from loadcast.ingest.validation import (
    ACCEPTED_ENROLLMENTS,
    REJECTED_ENROLLMENTS,
    validate_enrollments,
)
from loadcast.sources.warehouse import SchemaMismatchError, Warehouse
from tests.books import (
    GREEN,
    GREEN_RENEWAL,
    MARKET,
    RENEWAL,
    STANDARD,
    campaign,
    contract,
    enrollment,
)
from tests.comparison import values

OPEN_END_DATE = "2050-01-01"
NOW = "2016-06-27 18:30:00"


def test_open_end_dates_roll_to_renewal_horizon(spark, books):
    folder = books(
        enrollments=[
            enrollment(1, startdate="2016-01-31 09:00", enddate=OPEN_END_DATE),
            enrollment(2, startdate="2017-03-10", enddate=OPEN_END_DATE),
            enrollment(3, startdate=None, enddate=OPEN_END_DATE),
            enrollment(4, startdate="2049-01-01", enddate="2050-01-01 12:00"),
        ]
    )
    assert values(
        prepare_enrollments(spark, folder),
        "acct_prod_id",
        "enddate",
        "auto_renew",
        "term",
    ) == [
        (1, "2016-12-31", 1, 11),
        (2, "2016-12-10", 1, -3),
        (3, None, 1, None),
        (4, "2050-01-01 12:00:00", 0, 12),
    ]
    august_run_df = prepare_enrollments(spark, folder, run_time=datetime(2016, 8, 31))
    assert values(august_run_df, "acct_prod_id", "enddate")[0] == (1, "2017-02-28")


def test_pending_enrollments_are_deduplicated_without_mixing_rows(spark, books):
    folder = books(
        enrollments=[
            enrollment(1, account="Z", date_provisioned="2016-06-01"),
            enrollment(1, account="Y", date_provisioned=None),
            enrollment(1, account=None),
            enrollment(1, account="'0'7’ ", offer=None),
            enrollment(1, date_provisioned="2016-06-20", complete=1),
            enrollment(1, date_provisioned="2016-06-20", ldc="north"),
            enrollment(None),
        ]
    )
    assert values(
        prepare_enrollments(spark, folder), "account", "offer", "muni_agg"
    ) == [("07’ ", "", "None")]


def test_hedge_version_takes_effect_at_midnight(spark, books):
    folder = books(
        enrollments=[
            enrollment(1, date_provisioned="2016-06-01"),
            enrollment(2, date_provisioned="2016-05-31 23:59:59.999999"),
            enrollment(3, date_provisioned="2015-12-31"),
            enrollment(4, date_provisioned="2016-02-01"),
            enrollment(4, date_provisioned="2016-06-02", complete=1),
        ]
    )
    versions = values(assign_hedge_version(spark, folder), "acct_prod_id", "hrr_id")
    assert versions == [(1, 11), (2, 10), (3, None), (4, 11)]


def test_renewals_resolve_to_renewal_campaign(spark, books):
    folder = books(
        campaigns=[
            *MARKET["campaigns"],
            campaign(9, "STD", None, None),
            campaign(8, "FAR", "F12", None, zone="Z2"),
        ],
        contracts=[contract(3, auto_renew=1)],
        enrollments=[
            enrollment(1),
            enrollment(2, enddate=OPEN_END_DATE),
            enrollment(3),
            enrollment(4, offer=""),
            enrollment(5, campaign="FAR"),
        ],
    )
    resolved = values(resolve_campaign(spark, folder), "acct_prod_id", "campaign_id")
    assert resolved == [(1, STANDARD), (2, RENEWAL), (3, RENEWAL), (4, 9), (5, -1)]


def test_contract_upsert_updates_selected_columns_and_preserves_others(spark, books):
    folder = books(
        contracts=[
            contract(1, recalc=0, term=3),
            contract(2, auto_renew=1, enddate="2016-10-05"),
            contract(3, auto_renew=1, enddate="2016-10-05"),
            contract(40),
        ],
        enrollments=[
            enrollment(
                1,
                enddate=OPEN_END_DATE,
                dropdate=None,
                muni_agg="Town",
                date_provisioned=None,
            ),
            enrollment(2, enddate="2016-08-01"),
            enrollment(3, enddate=OPEN_END_DATE),
            enrollment(9, muni_agg="Town"),
            enrollment(-5),
        ],
    )
    merged_df = upsert_contracts(spark, folder)
    assert values(
        merged_df,
        "row_id",
        "acct_prod_id",
        "enddate",
        "dropdate",
        "hrr_id",
        "date_modified",
    ) == [
        (1, 1, "2016-12-01", None, None, NOW),
        (2, 2, "2016-10-05", "2099-12-31", 11, NOW),
        (3, 3, "2016-12-01", "2099-12-31", 11, NOW),
        (40, 40, "2016-09-10", "2099-12-31", 10, "2016-05-01"),
        (41, -5, "2017-07-01", "2099-12-31", 11, NOW),
        (42, 9, "2017-07-01", "2099-12-31", 11, NOW),
    ]
    preserved_values = values(
        merged_df,
        "row_id",
        "auto_renew",
        "term",
        "recalc",
        "muni_agg",
        "rate_code",
        "date_added",
    )
    assert preserved_values[0] == (1, 0, 3, 0, "None", "RS", "2016-05-01")
    assert preserved_values[-1] == (42, 0, 12, 1, "Town", None, NOW)


def test_change_log_flags_changes_missed_by_refresh(spark, books):
    baseline = {
        "startdate": "2016-07-01",
        "enddate": "2017-07-01",
        "hrr_id": 11,
        "recalc": 0,
    }
    folder = books(
        contracts=[contract(contract_id, **baseline) for contract_id in (1, 2, 3)],
        enrollments=[
            enrollment(1),
            enrollment(2, dropdate=None),
            enrollment(3, campaign="ECO", offer="G12"),
            enrollment(4),
        ],
    )
    change_log_df = contract_change_log(spark, folder)
    assert values(change_log_df, *change_log_df.columns) == [
        (1, "unchanged", "", False),
        (2, "update", "dropdate", False),
        (3, "update", "campaign_id,campaign,offer", True),
        (4, "insert", "", False),
    ]


def test_backfill_ignores_zones_and_does_not_match_null_offers(spark, books):
    folder = books(
        campaigns=[
            campaign(9, "FAR", "F12", None),
            campaign(8, "FAR", "F12", None, zone=None),
            campaign(7, "FAR", None, None),
        ],
        contracts=[
            contract(1, campaign_id=-1, campaign="FAR"),
            contract(2, campaign_id=-1, campaign="FAR", offer=""),
            contract(3, campaign_id=404, campaign="FAR"),
        ],
    )
    backfilled_df = backfill_campaign(spark, folder)
    assert values(backfilled_df, *backfilled_df.columns) == [
        (1, -1, 8),
        (2, -1, -1),
        (3, 404, 404),
    ]


@pytest.fixture
def green_books(books):
    green = {"campaign_id": GREEN, "enddate": "2016-03-01"}
    renewal = {"campaign_id": RENEWAL, "auto_renew": 1, "startdate": "2016-03-01"}
    return books(
        contracts=[
            contract(10, account="went green", enddate="2015-03-01"),
            contract(11, account="went green", **green),
            contract(12, account="went green", **renewal),
            contract(13, account="went green", **renewal | {"startdate": "2016-02-29"}),
            contract(14, account="went green", **renewal, enddate="2016-03-01"),
            contract(20, account="tie", enddate="2016-03-01"),
            contract(21, account="tie", **green),
            contract(22, account="tie", **renewal),
            contract(31, account="always green", **green),
            contract(32, account="always green", **renewal),
            contract(40, account="undated brown", enddate="2020-01-01", dropdate=None),
            contract(41, account="undated brown", **green),
            contract(42, account="undated brown", **renewal),
        ]
    )


def test_green_must_end_strictly_after_brown(spark, green_books):
    assert dict(values(green_after_brown(spark, green_books), "account", "status")) == {
        "went green": "eligible",
        "tie": "brown_last",
        "always green": "green_only",
        "undated brown": "eligible",
    }


@pytest.mark.parametrize(
    ("include_green_only", "moved"), [(False, [12, 42]), (True, [12, 32, 42])]
)
def test_renewals_after_green_term_roll_over_to_green_campaign(
    spark, green_books, include_green_only, moved
):
    rollover_df = green_rollover(
        spark, green_books, include_green_only=include_green_only
    )
    changed = values(
        rollover_df.where("campaign_id <> old_campaign_id"),
        "acct_prod_id",
        "campaign_id",
    )
    assert changed == [(contract_id, GREEN_RENEWAL) for contract_id in moved]


def test_account_upsert_does_not_normalize_account_numbers(spark, books):
    folder = books(
        accounts=[
            {"acct_no": "01", "ldc_id": 99},
            {"acct_no": "ends today", "ldc_id": 99},
        ],
        enrollments=[
            enrollment(1, account="01", complete=1),
            enrollment(None, account="'01", enddate="2016-06-28"),
            enrollment(3, account="ends today", enddate="2016-06-27 23:59"),
        ],
    )
    assert values(upsert_accounts(spark, folder), "acct_no", "ldc_id") == [
        ("'01", 7),
        ("01", 7),
        ("ends today", 99),
    ]


def test_feed_replay_preserves_last_rolled_end_date_of_renewal(spark, books):
    updates = [
        ("2015-01-10", OPEN_END_DATE),
        ("2015-08-20", OPEN_END_DATE),
        ("2015-09-01", "2015-10-01"),
    ]
    feed = [
        enrollment(1, startdate="2015-01-31", date_provisioned=day, enddate=end)
        for day, end in updates
    ]
    rebuilt_df = rebuild_contracts_from_feed(spark, books(enrollments=feed))
    assert values(
        rebuilt_df, "enddate", "auto_renew", "term", "first_day", "last_day"
    ) == [("2016-02-29", 1, 6, "2015-01-10", "2015-09-01")]


def test_names_are_standardized_only_when_match_is_unambiguous(spark, books):
    folder = books(
        campaigns=[*MARKET["campaigns"], campaign(9, "Eco", "G12", None)],
        enrollments=[
            enrollment(1, ldc=" north ", campaign="std ", offer="f12"),
            enrollment(2, ldc="south", campaign="eco", offer=None),
        ],
    )
    standardized = values(
        standardize_enrollments(spark, folder), "ldc", "campaign", "offer"
    )
    assert standardized == [("NORTH", "STD", "F12"), ("south", "eco", None)]


def test_validation_quarantines_rejected_rows_with_all_columns(spark, books, output):
    feed = [
        enrollment(1),
        enrollment(2, account="' '", dropdate="2016-07-01"),
        enrollment(None, ldc=None, muni_agg="Town"),
        enrollment(4, ldc=None, complete=1),
    ]
    validate_enrollments(spark, books(enrollments=feed), output)
    warehouse = Warehouse(spark, output)
    assert values(warehouse.read(REJECTED_ENROLLMENTS), "muni_agg", "problems") == [
        ("Town", "no_id,unknown_utility")
    ]
    accepted = values(
        warehouse.read(ACCEPTED_ENROLLMENTS), "acct_prod_id", "problems", "verdict"
    )
    assert accepted == [
        (1, "", "clean"),
        (2, "no_account,dropped_before_start", "warned"),
    ]


def test_validation_raises_on_schema_mismatch(spark, books):
    folder = books(enrollments=[enrollment(1)])
    path = f"{folder}/enrollments.parquet"
    invalid_table = (
        pq.read_table(path)
        .drop_columns(["dropdate", "account"])
        .append_column("account", pa.array([1]))
    )
    pq.write_table(invalid_table, path)
    with pytest.raises(
        SchemaMismatchError,
        match="account is bigint, expected string; dropdate is missing",
    ):
        validate_enrollments(spark, folder)

"""Tests for the audits, with hand-computed expected results."""

from loadcast.audits.campaign_catalog import ambiguous_campaigns, missing_campaigns
from loadcast.audits.coverage import (
    hedge_ratio_coverage,
    lapsing_renewals,
    partial_offer_refresh,
)
from loadcast.audits.integrity import (
    reconcile_accounts,
    reference_audit,
    usage_profile_audit,
)
from tests.books import (
    GREEN,
    HELD,
    MARKET,
    campaign,
    contract,
    enrollment,
    forecast_row,
    profile,
)
from tests.comparison import all_values, values

NOW = "2016-06-27 18:30:00"
JUST_AFTER = "2016-06-27 18:30:00.000001"


def test_contracts_without_campaign_are_reported_until_drop_date(spark, books):
    orphans = [
        contract(1, campaign_id=-1, dropdate=JUST_AFTER),
        contract(2, campaign_id=77, startdate="2016-08-01"),
        contract(3, campaign_id=-1, dropdate=NOW),
        contract(4, campaign_id=-1, dropdate=None),
        contract(5, campaign_id=-1, campaign=None, ldc="GONE"),
    ]
    folder = books(
        contracts=[*orphans, contract(6)], usage_profile=profile(1, [1, 1, 13])
    )
    assert all_values(missing_campaigns(spark, folder)) == [
        (None, "F12", None, 1, 0, "2016-05-16"),
        ("STD", "F12", "Z1", 2, 2000, "2016-05-16"),
    ]


def test_null_and_empty_offers_have_same_campaign_key(spark, books):
    campaigns = [
        campaign(1, "A", None, "X"),
        campaign(2, "A", "", None),
        campaign(3, "A", "", "X", zone="Z2"),
    ]
    campaigns += [
        campaign(4, "B", "F", "X"),
        campaign(5, "B", "F", "X"),
        campaign(6, None, "F", "X"),
        campaign(7, None, "F", "X"),
    ]
    folder = books(
        campaigns=campaigns,
        contracts=[contract(1), contract(2, campaign_id=2), contract(3, campaign_id=2)],
    )
    assert all_values(ambiguous_campaigns(spark, folder)) == [
        ("A", "", "Z1", 2, 1, True, 2),
        ("B", "F", "Z1", 2, 4, False, 0),
    ]


def test_offer_refresh_is_partial_only_if_open_campaign_is_skipped(spark, books):
    extra_campaigns = [
        campaign(6, "B", "F", "BROWN_FIXED"),
        campaign(7, "C", "F", "GREEN_FIXED", muni_agg_hold=None),
    ]
    unflagged = [
        contract(i, campaign_id=campaign_id, recalc=0)
        for i, campaign_id in enumerate([1, 6, 6, 7, HELD], 3)
    ]
    folder = books(
        campaigns=[*MARKET["campaigns"], *extra_campaigns],
        contracts=[contract(1), contract(2, campaign_id=GREEN), *unflagged],
        usage_profile=[
            *profile(3),
            *profile(4, [0, 1, 12]),
            *profile(5, [1], kwh=None),
        ],
    )
    assert all_values(partial_offer_refresh(spark, folder)) == [
        ("BROWN_FIXED", 1, 1, 4, 2, 2000)
    ]


def test_uncovered_contracts_report_first_matching_reason(spark, books):
    uncovered = [
        {"ldc": "GONE", "hrr_id": None},
        {"hrr_id": None},
        {"hrr_id": 99},
        {"term": None},
        {"term": 6},
    ]
    edge_cases = [
        {"startdate": NOW},
        {"startdate": JUST_AFTER},
        {"enddate": NOW},
        {"auto_renew": 1},
    ]
    folder = books(
        contracts=[
            contract(i, **overrides)
            for i, overrides in enumerate(uncovered + edge_cases)
        ],
        hedge_ratios=[
            *MARKET["hedge_ratios"],
            {"hrr_id": 10, "state": "S1", "term": 6},
        ],
        usage_profile=profile(5),
    )
    assert all_values(hedge_ratio_coverage(spark, folder)) == [
        (None, 12, "no_state", 1, 0),
        ("S1", None, "no_term", 1, 0),
        ("S1", 6, "null_scale", 1, 0),
        ("S1", 12, "covered", 1, 12000),
        ("S1", 12, "no_version", 1, 0),
        ("S1", 12, "unknown_version", 1, 0),
    ]


def test_renewal_lapses_unless_extended_by_pending_enrollment(spark, books):
    end_dates = [NOW, "2016-11-30 23:59:59", "2016-12-01", None, "2016-01-01"]
    renewals = [
        contract(i, auto_renew=1, enddate=end) for i, end in enumerate(end_dates)
    ]
    feed = [
        enrollment(4, enddate="2050-01-01"),
        enrollment(0, enddate="2050-01-01", complete=1),
        enrollment(1),
    ]
    folder = books(
        contracts=[*renewals, contract(9, auto_renew=1, dropdate=NOW)], enrollments=feed
    )
    assert values(
        lapsing_renewals(spark, folder), "acct_prod_id", "months_behind", "lapsed"
    ) == [
        (0, 6, True),
        (1, 1, False),
    ]


def test_null_and_dangling_references_are_counted_separately(spark, books):
    folder = books(
        enrollments=[
            enrollment(1, ldc=ldc) for ldc in ("NORTH", "north", "north", "", None)
        ],
        contracts=[contract(1), contract(2, campaign_id=-1, hrr_id=None)],
        usage_profile=[*profile(1, [1, 2]), *profile(9, [1, 2]), *profile(None, [1])],
        forecast=[forecast_row("GONE", 2016, 1)],
    )
    assert all_values(reference_audit(spark, folder)) == [
        ("accounts.ldc_id", 0, 0, 0, 0),
        ("campaigns.offercode", 5, 0, 0, 0),
        ("contracts.campaign_id", 2, 0, 1, 1),
        ("contracts.hrr_id", 2, 1, 0, 0),
        ("contracts.ldc", 2, 0, 0, 0),
        ("contracts.row_id", 2, 0, 1, 1),
        ("enrollments.ldc", 5, 1, 3, 2),
        ("forecast.offercode", 1, 0, 1, 1),
        ("offers.ldc", 4, 0, 0, 0),
        ("usage_profile.row_id", 5, 1, 2, 1),
    ]


def test_usage_audit_tolerates_half_kwh_imbalance(spark, books):
    edge_cases = [
        *profile(1, [3], kwh=1000.5),
        *profile(1, [4], kwh=1000.75),
        *profile(1, [None, None, 13], on_kwh=None),
    ]
    folder = books(
        contracts=[contract(1), contract(2)],
        usage_profile=[
            *edge_cases,
            *profile(1, range(5, 12)),
            *profile(3),
            *profile(None),
        ],
    )
    assert all_values(usage_profile_audit(spark, folder)) == [
        (1, True, 12, 1, 3, 3, 1, "1,2,12"),
        (2, True, 0, 0, 0, 0, 0, "1,2,3,4,5,6,7,8,9,10,11,12"),
        (3, False, 12, 0, 0, 0, 0, ""),
    ]


def test_served_accounts_are_reconciled_with_registry(spark, books):
    registry = {"A2": 7, "'A2": 7, "A3'": 9, "A4": None, "A5": 7, "A6": None, "a1": 7}
    unserved = [contract(7, enddate=NOW), contract(8, account=None)]
    folder = books(
        contracts=[
            *map(contract, range(1, 6)),
            contract(6, ldc="GONE", startdate=NOW),
            *unserved,
        ],
        accounts=[
            {"acct_no": acct_no, "ldc_id": ldc_id}
            for acct_no, ldc_id in registry.items()
        ],
    )
    assert all_values(reconcile_accounts(spark, folder)) == [
        ("A1", 7, 0, "unregistered"),
        ("A2", 7, 2, "duplicate"),
        ("A3", 7, 1, "apostrophe"),
        ("A4", 7, 1, "wrong_utility"),
        ("A5", 7, 1, "ok"),
        ("A6", None, 1, "ok"),
    ]

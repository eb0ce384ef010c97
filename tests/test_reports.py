"""Tests for reports, audits and customer timelines against manually calculated results."""

from datetime import date
from pathlib import Path

from loadcast.audits.coverage import forecast_exclusions, reconcile_forecast
from loadcast.customers.links import linked_accounts
from loadcast.customers.timelines import (
    account_service_spans,
    overlapping_contracts,
    renewal_chains,
)
from loadcast.functions.months import MonthRange
from loadcast.reports.peak_load import (
    daily_plc_obligation,
    planning_year,
    scale_plc_by_zone,
)
from loadcast.reports.revisions import forecast_drift
from loadcast.sources.tables import PLC_FACTORS
from loadcast.usage.gaps import fill_missing_profiles
from loadcast.usage.proration import refresh_proration
from tests.books import (
    HELD,
    MARKET,
    RENEWAL,
    campaign,
    contract,
    enrollment,
    forecast_row,
    profile,
    write_table,
)
from tests.comparison import values


def term(contract_id: int, start: str, end: str):
    return contract(
        contract_id, account="A", startdate=f"2016-{start}", enddate=f"2016-{end}"
    )


def test_zone_factors_apply_for_one_year_unless_superseded(spark, books):
    folder = books(
        contracts=[contract(1, startdate="2014-01-01", enddate="2019-01-01")],
        usage_profile=profile(1),
    )
    factors = [
        {"load_zone": "Z1", "eff_period": 201512, "net_factor": 2.0, "cap_factor": 0.5},
        {
            "load_zone": "Z1",
            "eff_period": 201603,
            "net_factor": 3.0,
            "cap_factor": None,
        },
        {"load_zone": "Z2", "eff_period": 201701, "net_factor": 9.0, "cap_factor": 9.0},
    ]
    write_table(Path(folder, "plc_factors.parquet"), PLC_FACTORS, factors)
    scaled_df = scale_plc_by_zone(spark, folder, MonthRange.parse("2015-11:2017-03"))
    actual = [
        row[2:]
        for row in values(scaled_df, "yr", "mo", "scaled_net_plc", "scaled_cap_plc")
    ]
    assert actual == [(3, 4), *[(6, 2)] * 3, *[(9, 4)] * 12, (3, 4)]


def test_planning_year_starts_in_june():
    assert (
        planning_year(date(2016, 6, 1))
        == planning_year(date(2017, 5, 31))
        == MonthRange.parse("2016-06:2017-05")
    )


def test_plc_obligation_excludes_contract_end_date(spark, books):
    folder = books(
        contracts=[term(1, "06-29 23:00", "07-02 23:00")],
        usage_profile=profile(1, [6, 6]),
    )
    obligations = values(
        daily_plc_obligation(spark, folder), "service_day", "n_contracts", "net_plc"
    )
    assert obligations == [
        ("2016-06-29", 1, 6),
        ("2016-06-30", 1, 6),
        ("2016-07-01", 1, 0),
    ]


def test_drift_detects_removed_and_readded_offer(spark, books):
    names = [f"forecast_snapshot_2016060{day}000000" for day in (1, 2, 3)]
    history = [
        forecast_row(code, 2016, 7, snapshot_name=name)
        for code, name in zip("ABA", names, strict=True)
    ]
    drift_df = forecast_drift(spark, books(forecast_history=history)).where(
        "offercode = 'A'"
    )
    assert values(drift_df, "from_version", "to_version", "n_added", "n_removed") == [
        (names[0], names[1], 0, 1),
        (names[1], names[2], 1, 0),
        (names[2], "current", 0, 1),
    ]


def test_forecast_exclusions_reports_each_reason(spark, books):
    cases = {
        "unknown_utility": {"ldc": "SOUTH", "campaign_id": -1},
        "no_campaign": {"campaign_id": -1},
        "on_hold": {"campaign_id": HELD},
        "no_offer": {"campaign_id": 8},
        "no_product_type": {"campaign_id": 9},
        "null_date": {"dropdate": None},
        "no_months": {"startdate": "2021-01-01", "enddate": "2022-01-01"},
        "no_profile": {"startdate": "2016-08-01"},
        "no_curve": {"campaign_id": RENEWAL, "enddate": "2016-05-31"},
        "included": {"campaign_id": RENEWAL, "enddate": "2017-05-01"},
    }
    folder = books(
        campaigns=[
            *MARKET["campaigns"],
            campaign(8, "X", "X", "GONE"),
            campaign(9, "X", "X", "PILOT"),
        ],
        offers=[
            *MARKET["offers"],
            {"offercode": "PILOT", "ldc": "NORTH", "product": "PILOT"},
        ],
        contracts=[
            contract(contract_id, **overrides)
            for contract_id, overrides in enumerate(cases.values())
        ],
        usage_profile=[
            row
            for contract_id in range(len(cases))
            for row in profile(contract_id, [5, 7, 7])
        ],
    )
    assert values(
        forecast_exclusions(spark, folder), "acct_prod_id", "reason", "n_months"
    ) == [
        (contract_id, reason, 2 if reason == "included" else 0)
        for contract_id, reason in enumerate(cases)
    ]


def test_reconciliation_applies_one_percent_tolerance(spark, books):
    published_kwh = {5: 1.0, 6: 1010.0, 7: 910.0, 8: None, 12: 1.0}
    folder = books(
        contracts=[contract(1, recalc=0)],
        usage_profile=profile(1, [5, 6, 7, 9]) + profile(1, [8], kwh=None),
        forecast=[
            forecast_row("BROWN_FIXED", 2016, mo, tot_usg=kwh)
            for mo, kwh in published_kwh.items()
        ],
    )
    statuses = dict(values(reconcile_forecast(spark, folder), "mo", "status"))
    assert statuses == {
        6: "agrees",
        7: "differs",
        8: "agrees",
        9: "unpublished",
        12: "orphaned",
    }


def test_missing_months_are_imputed_from_most_specific_peer_group(spark, books):
    folder = books(
        contracts=[
            contract(1),
            contract(2),
            contract(3, rate_code=None),
            contract(4, ldc="SOUTH"),
        ],
        usage_profile=[
            *profile(1, range(5, 13)),
            *profile(2, [1], kwh=10.0),
            *profile(3, [1, 2], kwh=20.0),
            *profile(4, [1, 2, 3], kwh=60.0),
        ],
    )
    estimates = values(
        fill_missing_profiles(spark, folder).where("row_id = 1"),
        "mo",
        "kwh",
        "basis",
        "n_readings",
    )
    assert estimates == [
        (1, 10, "rate", 1),
        (2, 20, "utility", 1),
        (3, 60, "book", 1),
        (4, None, "none", 0),
    ]


def test_proration_is_recomputed_only_from_non_null_contract_dates(spark, books):
    folder = books(
        contracts=[
            contract(1, startdate="2016-06-07", dropdate="2016-09-04"),
            contract(2, startdate=None, enddate=None),
        ],
        usage_profile=[*profile(1, [1]), *profile(2, [1]), *profile(None, [1])],
    )
    proration_factors = values(
        refresh_proration(spark, folder), "row_id", "s_pr", "e_pr"
    )
    assert proration_factors == [(None, 0.5, 0.25), (1, 0.8, 0.1), (2, 0.5, 0.25)]


def test_adjacent_contracts_do_not_overlap_and_one_day_gap_does_not_split_span(
    spark, books
):
    folder = books(
        contracts=[
            term(1, "01-01", "03-01"),
            term(2, "01-01", "01-10"),
            term(3, "01-10", "01-20"),
            term(4, "03-02", "04-01"),
            term(5, "04-02 00:00:01", "05-01"),
        ]
    )
    assert values(
        overlapping_contracts(spark, folder), "acct_prod_id", "n_overlaps"
    ) == [(1, 2), (2, 1), (3, 1)]
    spans = values(
        account_service_spans(spark, folder),
        "span_no",
        "span_end",
        "n_contracts",
        "gap_days",
    )
    assert spans == [(1, "2016-04-01", 4, None), (2, "2016-05-01", 1, 1)]


def test_renewal_links_to_earlier_contract_with_latest_end_date(spark, books):
    folder = books(
        contracts=[
            term(1, "01-01", "01-31"),
            term(2, "01-05", "02-01"),
            term(3, "01-09", "02-01"),
            term(4, "02-01 08:00", "02-01 20:00"),
            term(5, "02-01 08:00", "03-01"),
            term(6, "02-01 09:00", "04-01"),
            term(7, "04-02", "05-01"),
            term(8, "05-03", "06-01"),
        ]
    )
    assert values(
        renewal_chains(spark, folder), "acct_prod_id", "previous_id", "root_id", "depth"
    )[3:] == [
        (4, 2, 2, 1),
        (5, 2, 2, 1),
        (6, 4, 2, 2),
        (7, 6, 2, 3),
        (8, None, 8, 0),
    ]


def test_account_linking_ignores_placeholders(spark, books):
    edges = [
        (1, " 'c "),
        (1, "b"),
        (2, "b"),
        (2, "a"),
        (2, "'000"),
        (3, "000"),
        (3, "d\t"),
        (None, "e"),
    ]
    folder = books(
        enrollments=[
            enrollment(contract_id, account=account) for contract_id, account in edges
        ]
    )
    groups_df = linked_accounts(spark, folder)
    assert values(groups_df, *groups_df.columns) == [
        *((account, "a", 3, 2) for account in "abc"),
        ("d\t", "d\t", 1, 1),
    ]

"""Tests for the position, exposure and hedge reports, with hand-calculated expected values."""

from pathlib import Path

from loadcast.functions.months import MonthRange
from loadcast.reports.attribution import explain_load_change
from loadcast.reports.backtest import backtest_hedges
from loadcast.reports.exposure import (
    expected_contract_counts,
    hedge_sensitivity,
    held_campaign_load,
)
from loadcast.reports.peak_load import estimate_plc_factors, scale_plc_by_zone
from loadcast.reports.position import green_energy_obligation, hedge_position_rollup
from loadcast.reports.revisions import forecast_revision_by_lead
from tests.books import (
    HELD,
    MARKET,
    RENEWAL,
    campaign,
    contract,
    enrollment,
    forecast_row,
    profile,
)
from tests.comparison import all_values, values


def test_doubled_churn_never_turns_retention_negative(spark, books):
    folder = books(
        contracts=[contract(1, recalc=0), contract(2, campaign_id=RENEWAL)],
        usage_profile=[*profile(1, [5, 6, 8], on_kwh=None), *profile(2)],
        hedge_ratios=[{"hrr_id": 10, "state": "S1", "term": 12, "scale": 0.4}],
    )
    assert values(
        hedge_sensitivity(spark, folder), "mo", "churn_percent", "tot_usg", "on_pk_usg"
    ) == [
        *((6, percent, 1000, None) for percent in (0, 50, 100, 200)),
        *(
            (8, percent, kwh, None)
            for percent, kwh in {0: 1000, 50: 490, 100: 160, 200: 0}.items()
        ),
    ]


def test_contracts_decay_only_after_their_first_full_month(spark, books):
    excluded = [
        contract(4, dropdate=None),
        contract(5, auto_renew=1),
        contract(6, startdate="2016-09-10"),
    ]
    included = [
        contract(1),
        contract(2, startdate="2016-07-31"),
        contract(3, hrr_id=None, dropdate="2016-07-01"),
    ]
    result_df = expected_contract_counts(spark, books(contracts=included + excluded))
    assert values(result_df, "mo", "n_contracts", "expected_contracts") == [
        (6, 2, 2),
        (7, 3, 2.9),
        (8, 2, 1.81),
        (9, 2, 1.629),
    ]


def test_null_hold_flag_is_treated_as_on_hold(spark, books):
    folder = books(
        campaigns=[
            *MARKET["campaigns"],
            campaign(6, "B", "F", None, muni_agg_hold=None),
        ],
        contracts=[
            contract(1, campaign_id=HELD),
            contract(2, campaign_id=6, startdate="2016-09-10"),
            contract(3),
        ],
        usage_profile=[
            *profile(1, [5, 6, 6, 9], cap_plc=None),
            *profile(2),
            *profile(3),
        ],
    )
    assert all_values(held_campaign_load(spark, folder)) == [
        (HELD, 2016, 6, 1, 2000, None),
        (HELD, 2016, 9, 1, 250, None),
        (6, 2016, 9, 1, 0, 0),
    ]


def test_plc_factors_fall_back_to_summer_peak_estimates_when_table_is_missing(
    spark, books
):
    peaks = [
        *profile(1, [5, 10], peak_demand=99.0),
        *profile(1, [6]),
        *profile(1, [9], peak_demand=6.0, cap_plc=None),
    ]
    folder = books(
        contracts=[contract(1, startdate="2015-01-01", enddate="2016-07-10")],
        usage_profile=peaks,
    )
    assert all_values(estimate_plc_factors(spark, folder)) == [
        ("Z1", 201606, 2, None),
        ("Z1", 201706, 0.666667, 0.5),
    ]
    Path(folder, "plc_factors.parquet").unlink()
    scaled_df = scale_plc_by_zone(spark, folder).where("yr = 2016")
    assert values(scaled_df, "mo", "scaled_net_plc", "scaled_cap_plc") == [
        (5, 3, 4),
        (6, 6, 4),
    ]


def test_rollup_distinguishes_null_zone_from_grand_total(spark, books):
    rows = [
        forecast_row("A", 2016, 6, ldc="NORTH", tot_usg=2000.0),
        forecast_row("B", 2016, 6, tot_usg=None),
    ]
    result_df = hedge_position_rollup(
        spark, books(forecast=[*rows, forecast_row("A", 2016, 5, ldc="NORTH")])
    )
    assert values(result_df, "grain", "rto", "load_zone", "n_offers", "total_mwh") == [
        ("rto", None, None, 1, None),
        ("rto", "R1", None, 1, 2),
        ("total", None, None, 2, 2),
        ("zone", None, None, 1, None),
        ("zone", "R1", "Z1", 1, 2),
    ]


def test_brown_energy_is_rated_but_has_no_green_obligation(spark, books):
    loads = {"GREEN_FIXED": 1000.0, "BROWN_FIXED": 2000.0, "GONE": 5000.0}
    rows = [
        forecast_row(code, 2016, 1, ldc="NORTH", tot_usg=kwh)
        for code, kwh in loads.items()
    ]
    result_df = green_energy_obligation(
        spark, books(forecast=[*rows, forecast_row("GREEN_VAR", 2017, 1, tot_usg=None)])
    )
    assert all_values(result_df) == [
        (None, 2017, 0, 0, 0, None),
        ("S1", 2016, 8, 1, 5, 0.125),
    ]


def test_positive_and_negative_revisions_do_not_cancel(spark, books):
    kwh_by_timestamp = {
        "20160601000000": 8.0,
        "20160630235959": 13.0,
        "20160501000000": None,
        "20160701000000": 1.0,
        "201604": 1.0,
    }
    history = [
        forecast_row("A", 2016, 6, snapshot_name=f"forecast_snapshot_{ts}", tot_usg=kwh)
        for ts, kwh in kwh_by_timestamp.items()
    ]
    history.append(
        forecast_row("B", 2017, 1, snapshot_name="forecast_snapshot_20160601000000")
    )
    current = [
        forecast_row("A", 2016, 6, product="FIXED", tot_usg=10.0),
        forecast_row("B", 2017, 1, tot_usg=0.0),
    ]
    result_df = forecast_revision_by_lead(
        spark, books(forecast=current, forecast_history=history)
    )
    assert all_values(result_df) == [
        (None, 7, 1, 1, 0, None),
        ("FIXED", 0, 2, 21, 20, 0.25),
    ]


def test_backtest_uses_end_date_for_hedged_load_and_drop_date_for_served_load(
    spark, books
):
    terms = {
        "startdate": "2016-01-01",
        "enddate": "2016-05-10",
        "date_added": "2016-02-29 23:59:59",
        "recalc": 0,
    }
    excluded = [
        contract(3, **terms, dropdate=None),
        contract(4, **terms, campaign_id=RENEWAL),
        contract(5),
    ]
    folder = books(
        contracts=[contract(1, **terms, dropdate="2016-04-01"), *excluded],
        usage_profile=[
            *profile(1),
            *profile(1, [3], kwh=None),
            *profile(3),
            *profile(4),
            *profile(5),
        ],
    )
    assert all_values(backtest_hedges(spark, folder).drop("state")) == [
        (201603, 0, 1, 0, 1000, 1000, 1),
        (201603, 1, 1, 0, 900, 250, 3.6),
        (201603, 2, 1, 1, 202.5, 0, None),
        (201604, 0, 1, 0, 1000, 250, 4),
        (201604, 1, 1, 1, 225, 0, None),
    ]


def test_load_change_is_attributed_to_first_matching_cause_under_old_and_new_offers(
    spark, books
):
    baseline = {
        "startdate": "2016-05-16",
        "enddate": "2016-09-10",
        "date_provisioned": "2016-05-01",
    }
    changes = [
        {"campaign": "ECO", "offer": "G12", "dropdate": "2016-07-05"},
        {"dropdate": None},
        {"enddate": "2016-07-01"},
    ]
    changes += [{"date_provisioned": "2016-06-01"}, {}, {}]
    folder = books(
        contracts=[contract(contract_id, recalc=0) for contract_id in range(1, 6)],
        enrollments=[
            enrollment(contract_id, **baseline | change)
            for contract_id, change in enumerate(changes, 1)
        ],
        usage_profile=[row for row_id in range(1, 7) for row in profile(row_id)],
    )
    result_df = explain_load_change(
        spark, folder, calendar=MonthRange.parse("2016-07:2016-07")
    )
    assert all_values(result_df.drop("yr", "mo")) == [
        ("BROWN_FIXED", "campaign", 1, 0, 900, 0),
        ("BROWN_FIXED", "dates", 1, 1, 900, 225),
        ("BROWN_FIXED", "drop", 1, 0, 900, 0),
        ("BROWN_FIXED", "hedge_version", 1, 1, 900, 800),
        ("BROWN_FIXED", "new", 0, 1, 0, 1000),
        ("BROWN_FIXED", "unchanged", 1, 1, 900, 900),
        ("GREEN_FIXED", "campaign", 0, 1, 0, 225),
    ]

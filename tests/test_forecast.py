"""Tests for the forecast steps, with hand-calculated expected values."""

from datetime import datetime

import pytest

from loadcast.forecast.expansion import contract_month_usage
from loadcast.forecast.flags import propagate_recalc
from loadcast.forecast.publication import flag_reprice, upsert_forecast
from loadcast.forecast.rollups import build_offer_months, rollup_fixed, rollup_variable
from loadcast.functions.months import MonthRange
from loadcast.sources.tables import REPLACED_OFFERS
from loadcast.sources.warehouse import Warehouse
from tests.books import GREEN, HELD, RENEWAL, contract, forecast_row, profile
from tests.comparison import values

FIXED_CASES = {
    "running": ({}, {5: 500, 6: 1000, 7: 900, 8: 810, 9: 182.25}),
    "new": ({"startdate": "2016-06-16"}, {6: 500, 7: 1000, 8: 900, 9: 202.5}),
    "without a ratio": ({"term": 4}, {5: 500, 6: 1000, 7: 1000, 8: 1000, 9: 250}),
    "inside one month": (
        {"startdate": "2016-06-05", "enddate": "2016-06-20"},
        {6: 500},
    ),
    "dropped just before the start": (
        {"startdate": "2016-06-16", "dropdate": "2016-06-10"},
        {6: 0},
    ),
    "dropped a month before the start": (
        {"startdate": "2016-06-16", "dropdate": "2016-05-31"},
        {},
    ),
    "unknown drop date": ({"dropdate": None}, {}),
    "on hold": ({"campaign_id": HELD}, {}),
}


@pytest.mark.parametrize(("terms", "expected"), FIXED_CASES.values(), ids=FIXED_CASES)
def test_fixed_load_is_prorated_and_decays(spark, books, terms, expected):
    folder = books(contracts=[contract(1, **terms)], usage_profile=profile(1))
    assert dict(values(rollup_fixed(spark, folder), "mo", "tot_usg")) == expected


def test_variable_load_follows_retention_curve_including_tail(spark, books):
    folder = books(
        contracts=[contract(1, campaign_id=RENEWAL, enddate="2017-02-10")],
        usage_profile=profile(1),
    )
    monthly_kwh = [
        kwh for *_, kwh in values(rollup_variable(spark, folder), "yr", "mo", "tot_usg")
    ]
    assert monthly_kwh == [1000, 937.5, 875, 812.5, 750, 687.5, 625, 500, 125]


def test_run_time_and_calendar_are_configurable(spark, books):
    folder = books(
        contracts=[contract(1, enddate="2030-01-01")],
        usage_profile=profile(1, months=[1, 12]),
    )
    load_df = rollup_fixed(
        spark, folder, datetime(2024, 12, 31), MonthRange.parse("2023-12:2025-11")
    )
    assert values(load_df, "yr", "mo", "tot_usg") == [
        (2023, 12, 1000),
        (2024, 1, 1000),
        (2024, 12, 1000),
        (2025, 1, 900),
    ]


def test_usage_is_summed_across_meters_ignoring_nulls(spark, books):
    meters = [
        *profile(1, [5, 6], cap_plc=None),
        *profile(1, [5, 6, 7], s_pr=None, cap_plc=None),
        *profile(1, [0, 13]),
    ]
    usage_df = contract_month_usage(
        spark, books(contracts=[contract(1)], usage_profile=meters)
    )
    actual = values(usage_df, "mo", "tot_usg", "cap_plc", "hedge_scale")
    assert actual == [(5, 500, None, 1), (6, 2000, None, 1), (7, 1000, None, 0.9)]


def test_contract_months_are_written_in_key_order(spark, sample_books):
    files = sorted(contract_month_usage(spark, sample_books).inputFiles())
    keys = [
        (row.acct_prod_id, row.yr, row.mo)
        for file in files
        for row in spark.read.parquet(file).collect()
    ]
    assert keys == sorted(set(keys))


def test_recalc_flag_propagates_only_within_campaign(spark, books):
    flags = [(1, -1, 1), (2, -1, 0), (3, GREEN, 0), (4, GREEN, 2)]
    folder = books(
        contracts=[
            contract(contract_id, campaign_id=campaign, recalc=flag)
            for contract_id, campaign, flag in flags
        ]
    )
    assert values(propagate_recalc(spark, folder), "acct_prod_id", "recalc") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 2),
    ]


def test_offer_month_attributes_come_from_lowest_contract_id(spark, books):
    folder = books(
        contracts=[
            contract(1, row_id=9, rate_code=None, dropdate="2016-06-20 12:00"),
            contract(2, recalc=0),
        ],
        usage_profile=[*profile(9, [6, 7], kwh=None), *profile(2, [6, 7])],
    )
    assert values(
        build_offer_months(spark, folder),
        "mo",
        "tot_usg",
        "rate_code",
        "dropdate",
        "account",
    ) == [
        (6, 1000, None, "2016-06-20", "STD20160627183000"),
        (7, 900, "RS", "2099-12-31", "STD20160627183000"),
    ]


def test_upsert_preserves_other_months_and_existing_campaign_code(spark, books):
    folder = books(
        contracts=[contract(1)],
        usage_profile=[*profile(1, [6]), *profile(1, [7], peak_demand=0.0)],
        forecast=[
            forecast_row("BROWN_FIXED", 2016, 6),
            forecast_row("BROWN_FIXED", 2016, 12),
        ],
    )
    assert values(
        upsert_forecast(spark, folder),
        "mo",
        "tot_usg",
        "load_factor",
        "campaign_code",
        "dropdate",
    ) == [
        (6, 1000, 0.486111, "OLD", None),
        (7, 900, None, "STD", "2099-12-31"),
        (12, 1, None, "OLD", None),
    ]


def test_only_offers_with_forecast_rows_are_flagged_for_repricing(spark, books, output):
    folder = books(
        contracts=[contract(1), contract(2, campaign_id=GREEN)],
        usage_profile=profile(1, kwh=None),
    )
    flagged_df = flag_reprice(spark, folder, output).where("reprice IS NOT NULL")
    assert values(flagged_df, "offercode", "reprice", "date_modified") == [
        ("BROWN_FIXED", 1, "2016-06-27 18:30:00")
    ]
    replaced_df = Warehouse(spark, output).read(REPLACED_OFFERS)
    assert values(replaced_df, "offercode", "dropdate") == [
        ("BROWN_FIXED", "2099-12-31")
    ]

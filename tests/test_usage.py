"""Tests for usage profile statistics, proration and repair, with hand-calculated expected values."""

from loadcast.plans.nightly import ingest_repair_refresh, ingest_then_refresh
from loadcast.sources.tables import CONTRACTS, USAGE_PROFILE
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.distributions import seasonal_shape, usage_outliers
from loadcast.usage.proration import refresh_proration
from loadcast.usage.repair import REPAIRED_PROFILE
from tests.books import contract, enrollment, profile
from tests.comparison import all_values, values


def make_meter_profiles(
    month: int, *kwh_values: float | None, **overrides: object
) -> list:
    return [
        row for kwh in kwh_values for row in profile(1, [month], kwh=kwh, **overrides)
    ]


def test_seasonal_index_weights_months_equally(spark, books):
    readings = [
        *make_meter_profiles(1, 1000.0, 3000.0, None),
        *make_meter_profiles(1, 2000.0, on_kwh=None),
        *make_meter_profiles(12, 0.0),
        *make_meter_profiles(13, 9.0),
    ]
    result_df = seasonal_shape(
        spark, books(contracts=[contract(1)], usage_profile=[*readings, *profile(9)])
    )
    assert all_values(result_df) == [
        ("NORTH", None, 1, 3, 2000, 1000, 2, 0.3),
        ("NORTH", None, 12, 1, 0, None, 0, None),
    ]


def test_outliers_must_strictly_exceed_eight_median_absolute_deviations(spark, books):
    readings = [
        *make_meter_profiles(1, 2.0, 9.0, 9.5, 10.5, 11.0, 18.5, None),
        *make_meter_profiles(2, 5.0, 5.0, 900.0),
    ]
    result_df = usage_outliers(
        spark, books(contracts=[contract(1, rate_code=None)], usage_profile=readings)
    )
    assert all_values(result_df) == [(1, 1, "NORTH", None, 18.5, 10, 1, 8.5)]


def test_single_month_contract_is_prorated_between_start_and_drop_dates(spark, books):
    contracts = [
        contract(1, startdate="2016-06-07", dropdate="2016-06-13"),
        contract(2, dropdate="2016-05-02"),
    ]
    result_df = refresh_proration(
        spark,
        books(contracts=contracts, usage_profile=[*profile(1, [1]), *profile(2, [1])]),
    )
    assert values(result_df, "row_id", "s_pr", "e_pr") == [(1, 0.2, 0.2), (2, 0, 0)]


def test_new_contract_without_profile_adds_load_only_after_repair(spark, books, output):
    input_dir = books(
        contracts=[contract(1)],
        enrollments=[enrollment(50, startdate="2016-06-16", enddate="2016-12-01")],
        usage_profile=[
            *make_meter_profiles(6, 1000.0),
            *make_meter_profiles(6, 3000.0, cap_plc=None),
            *make_meter_profiles(6, None, cap_plc=10.0),
        ],
    )
    assert values(
        ingest_then_refresh(spark, input_dir), "mo", "tot_usg", "cap_plc"
    ) == [(6, 4000, 14)]
    assert values(
        ingest_repair_refresh(spark, input_dir, output), "mo", "tot_usg", "cap_plc"
    ) == [(6, 5000, 16)]
    output_warehouse = Warehouse(spark, output)
    assert values(
        output_warehouse.read(REPAIRED_PROFILE), "row_id", "estimated", "basis"
    ) == [(1, 0, None)] * 3 + [(2, 1, "utility")]
    assert output_warehouse.read(USAGE_PROFILE).count() == 3
    assert values(output_warehouse.read(CONTRACTS), "recalc") == [(0,), (0,)]

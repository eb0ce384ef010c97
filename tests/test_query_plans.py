"""Tests for scans and shuffles in the main jobs' physical plans on large tables."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from loadcast.forecast.rollups import rollup_fixed
from loadcast.ingest.campaigns import backfill_campaign
from loadcast.ingest.feed import prepare_enrollments
from loadcast.ingest.green import green_rollover
from loadcast.plain_sql import plain_sql
from loadcast.plans.ingest import IngestJob
from loadcast.plans.refresh import refresh_forecast
from loadcast.reports.exposure import expiry_ladder, top_accounts_by_zone
from loadcast.reports.peak_load import estimate_plc_factors
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.session import overridden
from loadcast.sources.scratch import create_scratch_folder
from loadcast.sources.tables import USAGE_PROFILE
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.compaction import compact_usage_profile
from loadcast.usage.distributions import usage_outliers
from tests.books import GREEN, contract, overwrite_in_place, profile, write_table
from tests.comparison import assert_same_rows, run_sql, values

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def no_broadcast(spark):
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        yield


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def written_plans(explain, monkeypatch) -> list[str]:
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(explain(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def count_scans(table: str, plan: str) -> int:
    return len(re.findall(rf"Location: .*/{table}\.parquet", plan))


def count_shuffles(column: str, plan: str) -> int:
    return sum(
        f"{column}#" in exchange
        for exchange in re.findall(r"\) Exchange\nInput .*", plan)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_books, explain):
    assert "EqualTo(complete,0)" in explain(prepare_enrollments(spark, sample_books))
    assert "ReadSchema: struct<row_id:bigint,mo:int,kwh:double>" in explain(
        expiry_ladder(spark, sample_books)
    )


def test_top_accounts_uses_partial_window_group_limit(spark, sample_books, explain):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*, 11, Partial",
        explain(top_accounts_by_zone(spark, sample_books)),
    )


def test_ingest_shuffles_full_contract_rows_once(
    spark, sample_books, no_broadcast, written_plans
):
    IngestJob(Warehouse(spark, sample_books), None, DEFAULT_RUN_TIME).write_contracts()
    assert count_shuffles("load_profile", "".join(written_plans)) == 1
    assert count_scans("contracts", "".join(written_plans)) == 3


def test_usage_outliers_scans_profile_once_and_deletes_unused_scratch(
    spark, sample_books, no_broadcast, written_plans, explain
):
    scratch_root = Path(urlparse(str(create_scratch_folder(spark, "test"))).path).parent
    existing_folders = set(scratch_root.iterdir())
    outliers_df = usage_outliers(spark, sample_books)
    assert (
        count_scans("usage_profile", "".join([*written_plans, explain(outliers_df)]))
        == 1
    )
    assert len(set(scratch_root.iterdir()) - existing_folders) == 2


def test_plc_factor_estimation_pushes_down_summer_filter(spark, sample_books, explain):
    assert "In(mo, [6,7,8,9])" in explain(estimate_plc_factors(spark, sample_books))


@pytest.mark.parametrize("job", [backfill_campaign, green_rollover])
def test_previous_campaign_lookup_does_not_rescan_contracts(
    spark, sample_books, explain, job
):
    assert count_scans("contracts", explain(job(spark, sample_books))) == 0


def test_rollup_shuffles_profile_once(spark, sample_books, no_broadcast, explain):
    assert count_shuffles("s_pr", explain(rollup_fixed(spark, sample_books))) == 1


def test_refresh_with_repair_shuffles_each_reading_once(
    spark, books, no_broadcast, written_plans, explain, monkeypatch
):
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer, *args, **kwargs):
        written_plans.append(explain(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    folder = books(contracts=[contract(1), contract(2)], usage_profile=profile(1, [6]))
    assert values(
        refresh_forecast(spark, folder, full=True, repair=True), "tot_usg"
    ) == [(2000,)]
    exchanges = re.findall(r"\) Exchange\nInput .*", "".join(written_plans))
    usage_exchanges = [
        exchange
        for exchange in exchanges
        if "row_id#" in exchange and "on_kwh#" in exchange
    ]
    # Source rows are shuffled first, then imputed rows, which have no proration factors yet.
    assert ["s_pr#" in exchange for exchange in usage_exchanges] == [True, False]


def test_small_incremental_refresh_avoids_profile_shuffle(spark, books, explain):
    unchanged = [
        contract(contract_id, campaign_id=GREEN, recalc=0)
        for contract_id in range(2, 5000)
    ]
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "32k"}):
        rollup_df = rollup_fixed(
            spark, books(contracts=[contract(1), *unchanged], usage_profile=profile(1))
        )
        assert count_shuffles("s_pr", explain(rollup_df)) == 0


def test_compacted_profile_gives_same_rollup_without_shuffle(
    spark, awkward_books, tmp_path, as_if_large, explain
):
    compact_usage_profile(spark, awkward_books, str(tmp_path / "compacted"))
    uncataloged_path = (tmp_path / "compacted").rename(tmp_path / "moved o'er")
    rollup_df = rollup_fixed(spark, str(uncataloged_path))
    assert count_shuffles("s_pr", explain(rollup_df)) == 0
    assert explain(rollup_df).count("Bucketed: true") == 1
    assert_same_rows(rollup_df, run_sql(awkward_books, plain_sql("rollup_fixed")))


def test_stale_compacted_profile_is_ignored(spark, books):
    folder = books(contracts=[contract(1)], usage_profile=profile(1, [6]))
    compact_usage_profile(spark, folder, folder)
    write_table(
        Path(folder, "usage_profile.parquet"), USAGE_PROFILE, profile(1, [6], kwh=7.0)
    )
    assert values(rollup_fixed(spark, folder), "tot_usg") == [(7,)]


def test_same_size_part_file_overwrite_invalidates_compacted_profile(spark, books):
    folder = books(contracts=[contract(1)])
    part_file = Path(folder, "usage_profile.parquet", "part.parquet")
    part_file.parent.unlink()
    write_table(part_file, USAGE_PROFILE, profile(1, [6]))
    compact_usage_profile(spark, folder, folder)
    overwrite_in_place(part_file, USAGE_PROFILE, profile(1, [6], kwh=2000.0))
    assert values(rollup_fixed(spark, folder), "tot_usg") == [(2000,)]

"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loadcast.audits.flooding import approx_frequent_feed_keys
from loadcast.customers.book import approx_served_accounts
from loadcast.plain_sql import plain_sql
from loadcast.usage.distributions import QUANTILES, approx_usage_quantiles
from loadcast.usage.sampling import sample_load_research
from tests.comparison import assert_same_rows, run_sql, values


@pytest.fixture(params=["large sample", "awkward"])
def folder(request, data_folder, awkward_books):
    return awkward_books if request.param == "awkward" else str(data_folder / "sf0.1")


def query_as_dict(folder: str, query: str) -> dict:
    """Run a query and return its last column, keyed by the tuple of its other columns."""
    return {
        tuple(keys): value
        for *keys, value in (row.values() for row in run_sql(folder, query).to_pylist())
    }


def test_served_accounts_are_within_five_percent(spark, folder):
    exact = run_sql(folder, f"{plain_sql('exact_served_accounts')} ORDER BY ALL")
    estimates = values(approx_served_accounts(spark, folder), *exact.column_names)
    for estimate, expected in zip(
        estimates, (tuple(row.values()) for row in exact.to_pylist()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = query_as_dict(
        folder,
        f"SELECT ldc, mo, list(kwh) FROM ({plain_sql('contract_readings')}) GROUP BY ALL",
    )
    estimates = approx_usage_quantiles(spark, folder).collect()
    assert sorted((row.ldc, row.mo) for row in estimates) == sorted(groups)
    for row in estimates:
        readings = groups[row.ldc, row.mo]
        assert row.n_readings == len(readings)
        assert (
            min(readings) <= row.p10 <= row.p50 <= row.p90 <= row.p99 <= max(readings)
        )
        for name, quantile in QUANTILES.items():
            assert (
                sum(kwh < row[name] for kwh in readings)
                <= (quantile + 0.005) * len(readings) + 1
            )
            assert (
                sum(kwh <= row[name] for kwh in readings)
                >= (quantile - 0.005) * len(readings) - 1
            )


def test_finds_all_heavy_hitters(spark, folder):
    feed = pq.read_table(
        f"{folder}/enrollments.parquet", columns=["account", "campaign"]
    )
    heavy_hitters = approx_frequent_feed_keys(spark, folder).collect()
    for column in feed.column_names:
        keys = feed[column].drop_null().to_pylist()
        counts = Counter(
            key.replace("'", "") if column == "account" else key for key in keys
        )
        reported = [row for row in heavy_hitters if row.feed_column == column]
        assert {row.feed_value for row in reported} >= {
            key for key, n in counts.items() if n > 0.01 * len(keys)
        }
        assert len({row.feed_value for row in reported}) == len(reported) > 0
        for row in reported:
            assert row.n_total == len(keys)
            assert (
                counts[row.feed_value]
                >= 0.005 * len(keys)
                >= abs(row.estimated_rows - counts[row.feed_value])
            )


def test_each_stratum_is_sampled_uniformly_with_exact_size(spark, folder):
    active_contracts = f"({plain_sql('dated_contracts')}) WHERE is_active"
    strata = query_as_dict(
        folder,
        f"SELECT ldc, rate_code, list_sort(list(acct_prod_id)) FROM {active_contracts} GROUP BY ALL",
    )
    sample = sample_load_research(spark, folder).collect()
    quotas = {
        stratum: math.ceil(len(members) / 20) for stratum, members in strata.items()
    }
    assert Counter((row.ldc, row.rate_code) for row in set(sample)) == quotas
    relative_ranks = []
    for row in sample:
        members = strata[row.ldc, row.rate_code]
        assert (row.stratum_size, row.weight) == (
            len(members),
            len(members) / quotas[row.ldc, row.rate_code],
        )
        relative_ranks.append((members.index(row.acct_prod_id) + 0.5) / len(members))
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_but_not_data_layout(
    spark, sample_books, books, request
):
    sample = sample_load_research(spark, sample_books).toArrow()
    reseeded_sample = sample_load_research(spark, sample_books, seed=1).toArrow()
    assert set(reseeded_sample["acct_prod_id"].to_pylist()) != set(
        sample["acct_prod_id"].to_pylist()
    )

    request.getfixturevalue("as_if_large")
    reversed_dir = books(
        contracts=pq.read_table(f"{sample_books}/contracts.parquet").to_pylist()[::-1]
    )
    assert_same_rows(sample_load_research(spark, reversed_dir), sample)

"""Tests that jobs which sample, number rows or iterate are deterministic under repeated shuffle output loss."""

import pytest

from loadcast.jobs import all_jobs
from loadcast.plain_sql import plain_sql
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["upsert_contracts", "renewal_chains", "stream_dedupe_feed"]
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, awkward_books, as_if_large, losing_executors, name
):
    assert_same_rows(
        all_jobs()[name](spark, awkward_books), run_sql(awkward_books, plain_sql(name))
    )

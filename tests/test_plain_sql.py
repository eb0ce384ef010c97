"""Check that every job with a deterministic result matches its plain SQL reference query.

Query planning dominates the runtime of small jobs, so several run concurrently, each in its own Spark session.
"""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from loadcast.jobs import all_jobs
from loadcast.plain_sql import has_plain_sql, plain_sql
from loadcast.sources.tables import SOURCE_TABLES
from tests.books import write_warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import LARGE_DATA_SETTINGS

PLAIN_SQL_JOBS = [name for name in all_jobs() if has_plain_sql(name)]
SETTINGS = {"sample": {}, "awkward": LARGE_DATA_SETTINGS, "empty": {}}

# Matches Cartesian and nested loop joins, Python and pandas UDFs, and windows without partition columns.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|Python|Pandas|windowspecdefinition\((specified|[^,]* (ASC|DESC) )"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def folders(sample_books, awkward_books, tmp_path_factory):
    empty_warehouse = write_warehouse(
        tmp_path_factory.mktemp("empty"), **{table.name: [] for table in SOURCE_TABLES}
    )
    return {"sample": sample_books, "awkward": awkward_books, "empty": empty_warehouse}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Submit the job for each selected test case and yield futures keyed by (kind, name).

    Each future holds the job's result and the physical plans of all DataFrames it wrote or returned.
    """
    writes_by_session = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        writes_by_session[writer._spark].append(writer._df)
        original_write(writer, *args, **kwargs)

    def run_job(kind, name):
        session = spark.newSession()
        for key, value in SETTINGS[kind].items():
            session.conf.set(key, value)
        result_df = all_jobs()[name](session, folders[kind])
        return result_df.toArrow(), [
            get_physical_plan(df)
            for df in [*writes_by_session.pop(session, []), result_df]
        ]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield {
            (case["kind"], case["name"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLAIN_SQL_JOBS)
@pytest.mark.parametrize("kind", SETTINGS)
def test_job_output_matches_reference_sql(outcomes, folders, kind, name):
    actual, plans = outcomes[kind, name].result()
    assert_same_rows(actual, run_sql(folders[kind], plain_sql(name)))
    assert actual.num_rows > 0 or kind != "sample"
    assert [
        line
        for plan in plans
        for line in plan.splitlines()
        if UNSCALABLE_PLAN_PATTERN.search(line)
    ] == []


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(9) a, range(9) b",
        "SELECT sum(id) OVER (ORDER BY id) FROM range(9)",
    ],
)
def test_unscalable_plans_are_recognized(spark, statement):
    assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(spark.sql(statement)))

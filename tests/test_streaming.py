"""Streaming tests for late data, restarts and batch replay. Final results are validated against SQL elsewhere."""

import shutil
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from loadcast.jobs import all_jobs
from loadcast.plain_sql import has_plain_sql, plain_sql
from loadcast.sources import release as release_module
from loadcast.sources.release import Release, publish_table
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import ACCOUNTS, CONTRACTS, ENROLLMENTS
from loadcast.sources.warehouse import Warehouse
from loadcast.streaming import contracts as contract_streams
from loadcast.streaming.alerts import (
    ACCOUNT_BURSTS,
    BurstStream,
    EarlyDropStream,
    match_early_drops,
)
from loadcast.streaming.contracts import (
    AccountStream,
    ContractStream,
    stream_register_accounts,
    stream_upsert_contracts,
)
from loadcast.streaming.feed import (
    DailyCountStream,
    DedupeStream,
    stream_daily_enrollments,
)
from loadcast.streaming.inbox import BACKLOG_BATCHES, Inbox
from loadcast.streaming.usage import OfferUsageStream
from tests.books import (
    RENEWAL,
    STANDARD,
    contract,
    enrollment,
    profile,
    to_arrow,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql, values


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that writes a file to the inbox, restarts the stream and processes all available data."""
    file_counter = count()

    def write_and_process(stream_cls, folder, rows):
        inbox = tmp_path / "inbox"
        write_table(inbox / f"{next(file_counter)}.parquet", stream_cls.source, rows)
        stream = stream_cls(Warehouse(spark, folder), output)
        stream.start(Inbox(str(inbox), state_partitions=2)).awaitTermination()
        return stream.result()

    return write_and_process


def remove_last_batch_commit(output: str, stream_cls) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output, "_streams", stream_cls.name, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.mark.parametrize("source", ["sample_books", "awkward_books"])
def test_streaming_upsert_matches_batch_upsert(spark, request, source):
    folder = request.getfixturevalue(source)
    streamed_df = stream_upsert_contracts(spark, folder)
    expected = run_sql(folder, plain_sql("upsert_contracts"))
    actual = streamed_df.toArrow()
    assert_same_rows(actual.drop_columns("row_id"), expected.drop_columns("row_id"))
    assert_same_rows(actual.select(["row_id"]), expected.select(["row_id"]))
    assert (
        Warehouse(spark, folder)
        .read(CONTRACTS)
        .join(streamed_df, ["row_id", "acct_prod_id"], "left_anti")
        .isEmpty()
    )


def test_higher_priority_row_updates_new_contract_and_preserves_row_id(
    books, deliver, output
):
    folder = books(contracts=[contract(1)])
    columns = ("row_id", "acct_prod_id", "auto_renew", "campaign_id", "hrr_id")
    first_df = deliver(
        ContractStream,
        folder,
        [enrollment(9, enddate="2050-01-01", date_provisioned="2016-02-01")],
    )
    assert values(first_df, *columns)[1:] == [(2, 9, 1, RENEWAL, 10)]

    remove_last_batch_commit(output, ContractStream)
    next_batch = [
        enrollment(9, date_provisioned="2016-03-01"),
        enrollment(9, complete=1),
        enrollment(5),
    ]
    second_df = deliver(ContractStream, output, next_batch)
    assert values(second_df, *columns)[1:] == [
        (2, 9, 0, STANDARD, 11),
        (3, 5, 0, STANDARD, 11),
    ]


def test_inserted_account_keeps_origin_across_batches(spark, books, deliver, output):
    folder = books(
        accounts=[{"acct_no": "A1", "ldc_id": 99}, {"acct_no": "A2", "ldc_id": 99}]
    )
    deliver(AccountStream, folder, [enrollment(3)])
    registry_df = deliver(AccountStream, folder, [enrollment(3), enrollment(2)])
    assert values(registry_df, *registry_df.columns) == [
        ("A1", 99, "kept"),
        ("A2", 7, "refreshed"),
        ("A3", 7, "inserted"),
    ]
    assert_same_rows(
        Warehouse(spark, output).read(ACCOUNTS), registry_df.drop("origin")
    )


def test_replayed_batch_does_not_double_count_usage(books, deliver, output):
    folder = books(contracts=[contract(1), contract(2)])
    deliver(OfferUsageStream, folder, profile(1, [7, 8], on_kwh=None))
    remove_last_batch_commit(output, OfferUsageStream)
    totals_df = deliver(OfferUsageStream, folder, profile(2, [7]))
    assert values(totals_df, "mo", "n_readings", "kwh", "on_kwh") == [
        (7, 2, 2000, 600),
        (8, 1, 1000, None),
    ]


def test_stream_fails_after_checkpoint_loss(books, deliver, output):
    folder = books()
    for contract_id in (1, 2):
        deliver(DailyCountStream, folder, [enrollment(contract_id)])
    shutil.rmtree(Path(output, "_streams", DailyCountStream.name, "checkpoint"))
    with pytest.raises(StreamingQueryException, match="behind the published batch 1"):
        deliver(DailyCountStream, folder, [enrollment(3)])


def test_redelivered_rows_are_deduplicated(books, deliver, output):
    folder = books()
    undated = enrollment(None, date_provisioned=None)
    deliver(DedupeStream, folder, [undated, undated, enrollment(1)])
    remove_last_batch_commit(output, DedupeStream)
    deduped_df = deliver(
        DedupeStream,
        folder,
        [undated, enrollment(1), enrollment(1, date_provisioned="2001-01-01")],
    )
    assert values(deduped_df, "acct_prod_id", "date_provisioned") == [
        (None, None),
        (1, "2001-01-01"),
        (1, "2016-06-10"),
    ]


def test_late_event_merges_two_bursts(books, deliver):
    def make_events(*days):
        return [
            enrollment(day, account="A", date_provisioned=f"2016-03-{day:02}")
            for day in days
        ]

    folder = books()
    columns = ("first_at", "last_at", "n_rows", "n_contracts")
    bursts_df = deliver(BurstStream, folder, make_events(1, 2, 16, 17))
    assert values(bursts_df, *columns) == [
        ("2016-03-01", "2016-03-02", 2, 2),
        ("2016-03-16", "2016-03-17", 2, 2),
    ]
    assert values(deliver(BurstStream, folder, make_events(9, 1, 25)), *columns) == [
        ("2016-03-01", "2016-03-17", 6, 5)
    ]


def test_drop_notice_matches_late_arriving_signup(books, deliver, output):
    timestamps = [
        "2016-01-31 23:59:59",
        "2016-02-01",
        "2016-04-01",
        "2016-04-01 00:00:00.000001",
    ]
    folder = books()
    signup = enrollment(1, date_provisioned="2016-02-01")
    notices = [
        enrollment(1, dropdate="2016-08-01", date_provisioned=timestamp)
        for timestamp in timestamps
    ]
    assert deliver(EarlyDropStream, folder, notices).isEmpty()
    deliver(EarlyDropStream, folder, [signup, signup])
    remove_last_batch_commit(output, EarlyDropStream)
    matches_df = deliver(EarlyDropStream, folder, [signup, *notices])
    assert values(matches_df, "noticed_at") == [("2016-02-01",), ("2016-04-01",)]


def test_running_stream_publishes_after_each_batch(spark, books, tmp_path, output):
    stream = DailyCountStream(Warehouse(spark, books()), output)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    original_conf = spark.conf.getAll
    query = stream.start(
        Inbox(str(inbox), state_partitions=2), interval="100 milliseconds"
    )
    try:
        for file_number in (1, 2):
            write_table(tmp_path / "upload", stream.source, [enrollment(file_number)])
            (tmp_path / "upload").rename(inbox / f"{file_number}.parquet")
            query.processAllAvailable()
            assert values(stream.result(), "n_rows") == [(file_number,)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def append_rows(
    folder: Path, rows: pa.Table, n_files: int, partition_by: list[str] | None = None
) -> None:
    """Append rows to a Parquet dataset, split across `n_files` writes."""
    for file_index in range(n_files):
        pq.write_to_dataset(
            rows.take(list(range(file_index, len(rows), n_files))), folder, partition_by
        )


@pytest.mark.parametrize(
    ("n_files", "n_batches"), [(1, 1), (2, 2), (9, BACKLOG_BATCHES)]
)
def test_existing_and_appended_files_are_processed_exactly_once(
    spark, books, output, n_files, n_batches
):
    folder = books()
    feed_path = Path(folder, "enrollments.parquet")
    feed_path.unlink()
    append_rows(feed_path, to_arrow(ENROLLMENTS, map(enrollment, range(9))), n_files)
    for _ in range(2):
        assert values(stream_daily_enrollments(spark, folder, output), "n_rows") == [
            (9,)
        ]
    assert (
        Warehouse(spark, output).version.marks[f"{DailyCountStream.name}.batch"]
        == n_batches - 1
    )
    append_rows(feed_path, to_arrow(ENROLLMENTS, [enrollment(9)]), 1)
    assert values(stream_daily_enrollments(spark, folder, output), "n_rows") == [(10,)]


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name.startswith("stream_")]
)
def test_incremental_runs_on_partitioned_table_match_batch_job(
    spark, awkward_books, tmp_path, output, name
):
    table, partition_col = (
        ("usage_profile", "mo")
        if name == "stream_offer_usage"
        else ("enrollments", "complete")
    )
    folder = shutil.copytree(
        awkward_books, tmp_path / "books", ignore=shutil.ignore_patterns(f"{table}.*")
    )
    rows = pq.read_table(Path(awkward_books, f"{table}.parquet"))
    for batch in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        append_rows(folder / f"{table}.parquet", batch, 1, [partition_col])
        streamed_df = all_jobs()[name](spark, str(folder), output).drop("row_id")
    expected = run_sql(
        awkward_books, plain_sql(name if has_plain_sql(name) else "upsert_contracts")
    )
    assert_same_rows(streamed_df, expected.select(streamed_df.columns))


def test_stream_processes_appends_but_rejects_rewritten_source(spark, books, output):
    folder = books(enrollments=[enrollment(1)])
    new_rows_df = Warehouse(spark, books(enrollments=[enrollment(2)])).read(ENROLLMENTS)
    for n_rows in (1, 2, 3):
        assert values(stream_daily_enrollments(spark, folder, output), "n_rows") == [
            (n_rows,)
        ]
        release = Release(Warehouse(spark, folder), folder, "load")
        release.append(ENROLLMENTS, new_rows_df)
        release.publish()
    publish_table(Warehouse(spark, folder), folder, "tidy", ENROLLMENTS, new_rows_df)
    with pytest.raises(RuntimeError, match="was rewritten"):
        stream_daily_enrollments(spark, folder, output)


def test_stream_rejects_files_in_non_partition_subfolders(spark, books, tmp_path):
    write_table(tmp_path / "inbox/monday/0.parquet", ENROLLMENTS, [enrollment(1)])
    with pytest.raises(ValueError, match="no partitions"):
        stream_daily_enrollments(spark, books(), inbox=str(tmp_path / "inbox"))


def test_account_origin_is_relative_to_stream_baseline(
    spark, books, deliver, output, tmp_path
):
    deliver(AccountStream, books(), [enrollment(1), enrollment(2)])
    write_table(tmp_path / "later/0.parquet", ENROLLMENTS, [enrollment(2)])
    registry_df = stream_register_accounts(spark, output, inbox=str(tmp_path / "later"))
    assert values(registry_df, "acct_no", "origin") == [
        ("A1", "kept"),
        ("A2", "refreshed"),
    ]


def test_small_batches_avoid_contract_rewrites_and_repeated_max_id_scans(
    spark, books, tmp_path, output, monkeypatch
):
    highest_row_id_spy = Mock(wraps=contract_streams.highest_row_id)
    monkeypatch.setattr(contract_streams, "highest_row_id", highest_row_id_spy)
    monkeypatch.setattr(release_module, "MAX_CHANGE_SETS", 2)
    source = Warehouse(spark, books(contracts=[contract(1)]))
    append_rows(
        tmp_path / "inbox", to_arrow(ENROLLMENTS, map(enrollment, range(1, 7))), 6
    )
    stream = ContractStream(source, output)
    stream.start(
        Inbox(str(tmp_path / "inbox"), files_per_batch=1, state_partitions=1)
    ).awaitTermination()
    assert values(stream.result(), "row_id") == [(row_id,) for row_id in range(1, 7)]
    assert (
        Warehouse(spark, output).locate(CONTRACTS).folders
        == source.locate(CONTRACTS).folders
    )
    assert highest_row_id_spy.call_count == 1


def test_unchanged_bursts_are_not_rewritten(spark, books, deliver, output):
    folder = books()
    deliver(
        BurstStream,
        folder,
        [
            enrollment(n, account="A", date_provisioned=f"2016-0{mo}-01")
            for mo in (1, 3)
            for n in (1, 2)
        ],
    )
    bursts_df = deliver(
        BurstStream,
        folder,
        [enrollment(n, account="A", date_provisioned="2016-03-08") for n in (2, 3)],
    )
    assert values(bursts_df, "first_at", "n_rows", "n_contracts") == [
        ("2016-01-01", 2, 2),
        ("2016-03-01", 4, 3),
    ]
    last_change_set = Warehouse(spark, output).locate(ACCOUNT_BURSTS).changes[-1]
    assert values(spark.read.parquet(last_change_set), "first_at") == [("2016-03-01",)]


def test_early_drop_join_distributes_hot_key_across_partitions(spark):
    # A self-join of the existing events would compare 40 billion pairs.
    events_df = spark.range(400_001).selectExpr(
        "1L AS acct_prod_id",
        "TIMESTAMP_NTZ '2016-02-01' + make_dt_interval(0, 0, 0, id) AS date_provisioned",
        "if(id % 2 = 1, TIMESTAMP_NTZ '2099-12-31', TIMESTAMP_NTZ '2016-08-01') AS dropdate",
        "id = 400000 AS is_new",
    )
    matches_df = match_early_drops(materialize(events_df))
    rows_per_partition = [
        n for (n,) in values(matches_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(rows_per_partition) == 200_000
    assert max(rows_per_partition) < 60_000

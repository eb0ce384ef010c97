"""Tests for publishing warehouse versions and managing scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from loadcast.sources import release as release_module
from loadcast.sources.housekeeping import compact_table, find_unused_folders
from loadcast.sources.release import Release, StaleSourceError, publish_table
from loadcast.sources.scratch import (
    frees_scratch,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from loadcast.sources.tables import ACCOUNTS, ENROLLMENTS, UTILITIES
from loadcast.sources.warehouse import BASELINE_MARK, Warehouse
from tests.books import enrollment, to_arrow
from tests.comparison import values


@pytest.fixture
def source(spark, books):
    return Warehouse(
        spark,
        books(accounts=[{"acct_no": "a", "ldc_id": 0}, {"acct_no": "b", "ldc_id": 0}]),
    )


@pytest.fixture
def accounts(spark):
    return lambda **ldc_ids: spark.createDataFrame(
        to_arrow(
            ACCOUNTS,
            [
                {"acct_no": acct_no, "ldc_id": ldc_id}
                for acct_no, ldc_id in ldc_ids.items()
            ],
        )
    )


def read_account_ldc_ids(books: Warehouse) -> dict:
    return dict(values(books.read(ACCOUNTS), "acct_no", "ldc_id"))


def test_writes_are_not_visible_until_published(spark, source, accounts):
    release = Release(source, source.folder, "test")
    release.replace(ACCOUNTS, accounts(c=1))
    reader = Warehouse(spark, source.folder)
    release.publish()
    assert read_account_ldc_ids(reader) == {"a": 0, "b": 0}
    assert read_account_ldc_ids(Warehouse(spark, source.folder)) == {"c": 1}
    assert read_account_ldc_ids(Warehouse(spark, source.folder, version=0)) == {
        "a": 0,
        "b": 0,
    }


def test_unmodified_tables_are_readable_from_output_folder(
    spark, source, accounts, tmp_path
):
    output = str(tmp_path / "with space é")
    publish_table(source, output, "test", ACCOUNTS, accounts(c=1))
    assert values(Warehouse(spark, output).read(UTILITIES), "ldc") == [("NORTH",)]
    assert read_account_ldc_ids(Warehouse(spark, output)) == {"c": 1}


def test_warehouse_folder_can_be_moved(spark, source, accounts, tmp_path):
    publish_table(source, source.folder, "test", ACCOUNTS, accounts(c=1))
    moved_warehouse = Warehouse(
        spark, str(Path(urlparse(source.folder).path).rename(tmp_path / "moved"))
    )
    assert read_account_ldc_ids(moved_warehouse) == {"c": 1}
    assert moved_warehouse.read(UTILITIES).count() == 1


def test_publish_fails_on_concurrent_write_conflict(spark, source, accounts, output):
    slow_release = Release(source, output, "slow")
    slow_release.replace(ACCOUNTS, accounts(slow=1))
    publish_table(source, output, "fast", ACCOUNTS, accounts(fast=1))
    with pytest.raises(FileExistsError):
        slow_release.publish()
    assert read_account_ldc_ids(Warehouse(spark, output)) == {"fast": 1}


def test_stale_source_cannot_revert_table_published_by_another_job(
    spark, source, accounts, output
):
    for _ in range(2):
        publish_table(source, output, "first", ACCOUNTS, accounts(c=1))
    with pytest.raises(StaleSourceError, match="accounts"):
        publish_table(source, output, "second", UTILITIES, UTILITIES.empty(spark))
    publish_table(
        Warehouse(spark, output), output, "second", UTILITIES, UTILITIES.empty(spark)
    )
    assert read_account_ldc_ids(Warehouse(spark, output)) == {"c": 1}


def test_upsert_change_sets_are_merged_and_compacted_on_demand(
    source, accounts, monkeypatch
):
    monkeypatch.setattr(release_module, "MAX_CHANGE_SETS", 2)
    warehouse = source
    expected = {"a": 0, "b": 0}
    change_set_counts = []
    for change in ({"a": 1, "c": 1}, {"a": None}, {"c": 3}, {"d": 4}):
        release = Release(warehouse, warehouse.folder, "test")
        release.upsert(ACCOUNTS, accounts(**change))
        warehouse = release.publish()
        expected |= change
        assert read_account_ldc_ids(warehouse) == expected
        assert warehouse.locate(ACCOUNTS).folders == source.locate(ACCOUNTS).folders
        change_set_counts.append(len(warehouse.locate(ACCOUNTS).changes))
    assert (change_set_counts[:2], max(change_set_counts)) == ([1, 2], 2)
    compacted = compact_table(warehouse, ACCOUNTS)
    assert (read_account_ldc_ids(compacted), compacted.locate(ACCOUNTS).changes) == (
        expected,
        [],
    )


def test_replaced_tables_are_unused_unless_referenced_by_stream_baseline(
    source, accounts
):
    warehouse, written_folders = source, []
    for marks in ({f"stream{BASELINE_MARK}": 1}, {}, {}):
        release = Release(warehouse, warehouse.folder, "test")
        release.replace(ACCOUNTS, accounts(a=1))
        warehouse = release.publish(marks)
        written_folders += warehouse.locate(ACCOUNTS).folders
    assert find_unused_folders(warehouse) == [written_folders[1]]


def test_appends_are_compacted_when_folder_limit_is_exceeded(
    spark, source, monkeypatch
):
    monkeypatch.setattr(release_module, "MAX_APPENDED_FOLDERS", 2)
    warehouse, folder_and_row_counts = source, []
    for _ in range(3):
        release = Release(warehouse, warehouse.folder, "test")
        release.append(
            ENROLLMENTS,
            spark.createDataFrame(
                to_arrow(ENROLLMENTS, [enrollment(1)]), ENROLLMENTS.schema
            ),
        )
        warehouse = release.publish()
        folder_and_row_counts.append(
            (
                len(warehouse.locate(ENROLLMENTS).folders),
                warehouse.read(ENROLLMENTS).count(),
            )
        )
    assert folder_and_row_counts == [(2, 1), (1, 2), (2, 3)]


def test_append_rejects_keyed_tables(source, accounts):
    with pytest.raises(ValueError, match="upsert instead"):
        Release(source, None, "test").append(ACCOUNTS, accounts(a=1))


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.parent.exists()
    assert unscoped_df.count() == 3


def test_frees_scratch_retains_only_folders_referenced_by_result(spark):
    folders = []

    @frees_scratch
    def materialize_twice():
        first_df = materialize(spark.range(3))
        second_df = materialize(first_df)
        folders.extend(
            Path(urlparse(df.inputFiles()[0]).path).parent
            for df in (first_df, second_df)
        )
        return second_df.where("id > 0")

    with scratch_scope():
        assert materialize_twice().count() == 2
        assert [folder.exists() for folder in folders] == [False, True]
    assert not folders[1].exists()


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(
        urlparse(str(create_scratch_folder(spark, "test"))).path
    ).parent == Path(urlparse(checkpoint_dir).path)


def test_scratch_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "test")

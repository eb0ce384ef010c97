"""The ingest job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadcast.ingest.accounts import merge_accounts, merge_caseless_accounts
from loadcast.ingest.campaigns import (
    apply_reassignments,
    compute_backfill_reassignments,
    is_unresolved,
)
from loadcast.ingest.contracts import FEED_COLUMNS, merge_changes, read_feed_changes
from loadcast.ingest.green import compute_green_reassignments, compute_green_status
from loadcast.ingest.spelling import read_standardized_feed
from loadcast.operators.merge import get_latest_changes, replace_rows, union_all
from loadcast.operators.sizes import materialize_unless_small
from loadcast.plans.concurrency import run_concurrently
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.caseless import CASE_INSENSITIVE_COLUMNS, CaseInsensitiveWarehouse
from loadcast.sources.release import Release
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import (
    ACCOUNTS,
    CAMPAIGNS,
    CONTRACTS,
    ENROLLMENTS,
    HEDGE_RATIOS,
    OFFERS,
    PRODUCTS,
    UTILITIES,
)
from loadcast.sources.warehouse import Warehouse

# The contract columns needed to compute campaign reassignments.
_MERGE_COLUMNS = (*CONTRACTS.key, *FEED_COLUMNS, "auto_renew")


def build_ingested_contracts(
    warehouse: Warehouse,
    feed: DataFrame,
    run_time: datetime,
    include_green_only: bool = False,
) -> DataFrame:
    """Return the contracts table with feed changes and campaign reassignments applied.

    Both are joined on the table's key, so the full-width rows are shuffled at most once.
    """
    contracts = warehouse.read_as_spelled(CONTRACTS)
    changes = read_feed_changes(warehouse, feed, run_time)
    projected = replace_rows(
        contracts.select(*_MERGE_COLUMNS),
        changes.select(*_MERGE_COLUMNS),
        CONTRACTS.key,
    )
    projected = projected.withColumns(
        {
            name: warehouse.match_key(name)
            for name in CASE_INSENSITIVE_COLUMNS[CONTRACTS]
        }
    )
    merged_parts, reassignments = run_concurrently(
        warehouse.spark,
        lambda: merge_changes(contracts, changes),
        lambda: materialize(
            _compute_campaign_updates(
                warehouse, materialize_unless_small(projected), include_green_only
            )
        ),
    )
    return union_all(apply_reassignments(part, reassignments) for part in merged_parts)


def _compute_campaign_updates(
    warehouse: Warehouse, merged: DataFrame, include_green_only: bool
) -> DataFrame:
    """Compute campaign reassignments from the backfill, followed by the green rollover.

    The rollover uses the backfilled campaigns and takes precedence when both update a contract.
    """
    campaigns = warehouse.read(CAMPAIGNS)
    backfilled = compute_backfill_reassignments(merged, campaigns)
    resolved = merged.where(~is_unresolved()).unionByName(backfilled)
    green_updates = compute_green_reassignments(
        merged,
        compute_green_status(resolved, campaigns, warehouse.read(OFFERS)),
        warehouse,
        include_green_only,
    )
    return get_latest_changes(
        [
            updates.select(*CONTRACTS.key, "campaign_id")
            for updates in (backfilled, green_updates)
        ],
        CONTRACTS.key,
    )


class IngestJob:
    """A single attempt at an ingest run. A retry with the same arguments resumes where it stopped."""

    INPUTS = (
        ENROLLMENTS,
        CONTRACTS,
        ACCOUNTS,
        UTILITIES,
        CAMPAIGNS,
        OFFERS,
        PRODUCTS,
        HEDGE_RATIOS,
    )

    def __init__(
        self,
        warehouse: Warehouse,
        output: str | None,
        run_time: datetime,
        include_green_only: bool = False,
        ignore_case: bool = False,
        caseless: bool = False,
    ):
        warehouse.check_schema(ENROLLMENTS, exact_types=False)
        self._books = CaseInsensitiveWarehouse(warehouse) if caseless else warehouse
        self._merge_accounts = merge_caseless_accounts if caseless else merge_accounts
        self._feed = (
            read_standardized_feed(warehouse)
            if ignore_case
            else warehouse.read(ENROLLMENTS)
        )
        self._run_time = run_time
        self._include_green_only = include_green_only
        resume_key = [
            run_time,
            include_green_only,
            ignore_case,
            caseless,
            warehouse.fingerprint(self.INPUTS),
        ]
        self.release = Release(warehouse, output, "ingest", resume_key)
        self.release.show_source()

    def write_contracts(self) -> None:
        """Stage the updated contracts table without publishing it."""
        self.release.compute(
            CONTRACTS,
            lambda: build_ingested_contracts(
                self._books, self._feed, self._run_time, self._include_green_only
            ),
        )

    def write_accounts(self) -> None:
        """Stage the updated accounts table without publishing it."""
        self.release.compute(
            ACCOUNTS,
            lambda: self._merge_accounts(self._books, self._feed, self._run_time),
        )

    def run(self) -> Warehouse:
        """Write both tables and publish them together."""
        run_concurrently(self._books.spark, self.write_contracts, self.write_accounts)
        return self.release.publish()


def ingest_enrollments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    include_green_only: bool = False,
    ignore_case: bool = False,
    caseless: bool = False,
) -> DataFrame:
    """Merge pending enrollments into the contracts and accounts tables, and return the written contracts.

    Merges the feed, backfills unresolved campaigns, keeps green customers' renewals on green
    campaigns, and registers accounts. The feed is not modified: its owner marks rows as complete,
    and merging the same rows again is idempotent.

    With ``include_green_only``, accounts that were never brown also stay green. With ``ignore_case``,
    names in the feed are first standardized to the warehouse's spelling. With ``caseless``, values keep
    their original spelling, but all lookups and account matching ignore case and trailing spaces.
    """
    job = IngestJob(
        Warehouse(spark, folder),
        output,
        run_time,
        include_green_only,
        ignore_case,
        caseless,
    )
    return job.run().read(CONTRACTS)

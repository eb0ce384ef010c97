"""Streaming versions of the contract merge and account registration jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from loadcast.ingest.accounts import get_enrolled_accounts
from loadcast.ingest.contracts import (
    to_new_contract_rows,
    compute_feed_changes,
    highest_row_id,
    assign_new_contract_ids,
    summarize_feed,
    apply_contract_updates,
)
from loadcast.operators.joins import lookup_join, filter_by_keys
from loadcast.operators.merge import update_rows
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.release import Release
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import (
    ACCOUNTS,
    CAMPAIGNS,
    CONTRACTS,
    HEDGE_RATIOS,
    UTILITIES,
    Table,
)
from loadcast.sources.warehouse import Warehouse
from loadcast.streaming.base import MergeStream

# State tables that the two streams maintain across micro-batches.
ASSIGNED_ROW_IDS = Table("given_row_ids", "acct_prod_id bigint, row_id bigint")
ACCOUNT_ORIGINS = Table(
    "account_origins", "acct_no string, origin string", ACCOUNTS.key
)


class ContractStream(MergeStream):
    """Merges enrollments into the contract table.

    The state is the same per-contract summary that the batch merge uses. When a summary changes,
    the contract is recomputed from its baseline row, so the result is independent of arrival order.
    """

    name = "contract-merge"
    target = CONTRACTS

    _HIGHEST_ID = f"{name}.highest_id"

    def prepare(self, release: Release) -> None:
        """Clear the assigned row IDs and start from the stored contracts."""
        release.clear(ASSIGNED_ROW_IDS)

    def transform(self, df: DataFrame) -> DataFrame:
        return summarize_feed(
            df, self.baseline.read(UTILITIES), self.baseline.read(HEDGE_RATIOS)
        )

    def merge(self, batch: DataFrame, release: Release) -> None:
        summary = materialize(batch, self.spark)
        contracts, utilities, campaigns = map(
            self.baseline.read, (CONTRACTS, UTILITIES, CAMPAIGNS)
        )
        matched = materialize(filter_by_keys(contracts, summary, "acct_prod_id"))
        changes = materialize(
            compute_feed_changes(summary, matched, utilities, campaigns, self.run_time)
            .withColumn("is_new", isnull("row_id"))
            .drop("row_id")
            .join(self._known_ids(summary, matched, release), "acct_prod_id", "left")
        )
        max_row_id = self._highest_id(release.source)
        assigned_ids = release.append(
            ASSIGNED_ROW_IDS, assign_new_contract_ids(changes, max_row_id)
        )
        release.marks[self._HIGHEST_ID] = max_row_id + assigned_ids.count()
        inserts = update_rows(changes.where("is_new"), assigned_ids, CONTRACTS.key)
        release.upsert(
            CONTRACTS,
            apply_contract_updates(matched, changes).unionByName(
                to_new_contract_rows(inserts)
            ),
        )

    def _known_ids(
        self, summary: DataFrame, matched: DataFrame, release: Release
    ) -> DataFrame:
        assigned_ids = filter_by_keys(
            release.read(ASSIGNED_ROW_IDS), summary, "acct_prod_id"
        )
        return assigned_ids.unionByName(ASSIGNED_ROW_IDS.conform(matched))

    def _highest_id(self, warehouse: Warehouse) -> int:
        """Return the highest row ID, scanning the table only initially or after another job writes to the folder."""
        if (
            warehouse.version.job == self.name
            and self._HIGHEST_ID in warehouse.version.marks
        ):
            return warehouse.version.marks[self._HIGHEST_ID]
        return highest_row_id(warehouse.read(CONTRACTS))


class AccountStream(MergeStream):
    """Upserts accounts into the registry. The state is the highest utility ID seen for each account."""

    name = "account-registry"
    target = ACCOUNTS

    def prepare(self, release: Release) -> None:
        """Clear the account origins and start from the stored registry."""
        release.clear(ACCOUNT_ORIGINS)

    def transform(self, df: DataFrame) -> DataFrame:
        return get_enrolled_accounts(df, self.baseline.read(UTILITIES), self.run_time)

    def merge(self, batch: DataFrame, release: Release) -> None:
        enrolled = materialize(batch, self.spark)
        existing = filter_by_keys(self.baseline.read(ACCOUNTS), enrolled, "acct_no")
        with_origin = enrolled.join(
            existing.select("acct_no", lit("refreshed").alias("origin")),
            "acct_no",
            "left",
        )
        release.upsert(ACCOUNTS, enrolled)
        release.upsert(ACCOUNT_ORIGINS, with_origin.fillna({"origin": "inserted"}))

    def result(self) -> DataFrame:
        """Return the registry with each account's ``origin`` relative to the stream's baseline."""
        latest = Warehouse(self.spark, self.baseline.folder)
        return lookup_join(
            latest.read(ACCOUNTS), latest.read(ACCOUNT_ORIGINS), "acct_no"
        ).fillna({"origin": "kept"})


def stream_upsert_contracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert enrollments into the contract table in micro-batches and return the table.

    The result matches the batch merge, except that new contracts are assigned row IDs in arrival order.
    """
    return ContractStream(Warehouse(spark, folder), output, run_time).catch_up(inbox)


def stream_register_accounts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert accounts in micro-batches. Return the registry with rows marked ``inserted``, ``refreshed`` or ``kept``."""
    return AccountStream(Warehouse(spark, folder), output, run_time).catch_up(inbox)

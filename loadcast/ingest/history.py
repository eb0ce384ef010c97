"""Reconstruct contract history from the feed, since the merge overwrites earlier values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, to_date, when

from loadcast.functions.months import month_index
from loadcast.functions.terms import is_renewal
from loadcast.functions.values import remove_apostrophes
from loadcast.ingest.feed import normalize, row_precedence_struct, with_utility
from loadcast.operators.ordered import OrderedGroups
from loadcast.operators.sizes import materialize_unless_small
from loadcast.sources.release import publish_table
from loadcast.sources.tables import ENROLLMENTS, UTILITIES, Table
from loadcast.sources.warehouse import Warehouse

REBUILT_CONTRACTS = Table(
    "rebuilt_contracts",
    """acct_prod_id bigint, ldc string, account string, startdate timestamp_ntz, enddate timestamp_ntz,
    dropdate timestamp_ntz, auto_renew int, term int, first_day date, last_day date""",
    key=("acct_prod_id",),
)

TRACKED_TERMS = (
    "ldc",
    "account",
    "campaign",
    "offer",
    "startdate",
    "enddate",
    "dropdate",
)


def replay_feed(enrollments: DataFrame, utilities: DataFrame) -> DataFrame:
    """Return the contracts that would result from merging the feed day by day into an empty table.

    No loop is needed because only three days affect each contract: the first sets ``auto_renew``
    and ``term``, the last provides the current values, and the last with an open-ended enrollment
    provides a renewal's end date.
    """
    daily = (
        with_utility(enrollments, utilities)
        .where(isnotnull("date_provisioned"))
        .groupBy("acct_prod_id", to_date("date_provisioned").alias("day"))
        .agg(F.max(row_precedence_struct()).alias("row"))
        .select("acct_prod_id", "day", "row.*")
    )
    contract_summary = (
        normalize(daily, month_index("day"))
        .groupBy("acct_prod_id")
        .agg(
            F.min(struct("day", "auto_renew", "term")).alias("first"),
            F.max(
                struct("day", "ldc", "account", "startdate", "enddate", "dropdate")
            ).alias("last"),
            F.max(when(is_renewal(), struct("day", "enddate"))).alias("rolled"),
        )
    )
    end_date = when(col("first.auto_renew") == 1, col("rolled.enddate")).otherwise(
        col("last.enddate")
    )
    return contract_summary.select(
        "acct_prod_id",
        "last.ldc",
        "last.account",
        "last.startdate",
        end_date.alias("enddate"),
        "last.dropdate",
        "first.auto_renew",
        "first.term",
        col("first.day").alias("first_day"),
        col("last.day").alias("last_day"),
    )


def build_term_versions(enrollments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a contract's tracked terms were unchanged."""
    snapshots = (
        enrollments.dropna(subset=["acct_prod_id", "date_provisioned"])
        .withColumns(
            {
                "account": remove_apostrophes("account"),
                "offer": coalesce("offer", lit("")),
            }
        )
        .groupBy("acct_prod_id", col("date_provisioned").alias("valid_from"))
        .agg(F.max(struct(*TRACKED_TERMS)).alias("terms"))
    )
    versions = (
        OrderedGroups.of(
            materialize_unless_small(snapshots),
            keys=["acct_prod_id"],
            order=["valid_from"],
        )
        .with_previous(earlier_terms="terms")
        .where(~col("terms").eqNullSafe(col("earlier_terms")))
        .with_position("version_no")
        .with_next(valid_to="valid_from")
    )
    return versions.rows.select(
        "acct_prod_id",
        col("version_no").cast("int"),
        "terms.*",
        "valid_from",
        "valid_to",
    )


def rebuild_contracts_from_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild each contract's dates and term from the feed alone, and write them to ``rebuilt_contracts``."""
    warehouse = Warehouse(spark, folder)
    rebuilt = replay_feed(warehouse.read(ENROLLMENTS), warehouse.read(UTILITIES))
    return publish_table(warehouse, output, "rebuild", REBUILT_CONTRACTS, rebuilt)


def enrollment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each contract's terms, with ``valid_from`` and ``valid_to`` timestamps."""
    return build_term_versions(Warehouse(spark, folder).read(ENROLLMENTS))

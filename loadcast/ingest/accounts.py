"""Upsert accounts from the enrollment feed into the account registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date

from loadcast.operators.joins import lookup_join
from loadcast.operators.merge import update_rows, upsert_rows
from loadcast.operators.sizes import materialize_unless_small
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.caseless import CaseInsensitiveWarehouse
from loadcast.sources.release import publish_table
from loadcast.sources.tables import ACCOUNTS, ENROLLMENTS, UTILITIES
from loadcast.sources.warehouse import Warehouse


def filter_unexpired(enrollments: DataFrame, run_time: datetime) -> DataFrame:
    """Return enrollments that end after the run date, including those already merged or dropped."""
    return enrollments.where(to_date("enddate") > lit(run_time.date()))


def get_enrolled_accounts(
    enrollments: DataFrame, utilities: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one registry row per account with an unexpired enrollment.

    Account numbers are kept exactly as they appear in the feed. An account enrolled with
    multiple utilities gets the highest ``ldc_id``.
    """
    return (
        filter_unexpired(enrollments, run_time)
        .where(isnotnull("account"))
        .join(utilities.where(isnotnull("ldc_id")), "ldc")
        .groupBy(col("account").alias("acct_no"))
        .agg(F.max("ldc_id").alias("ldc_id"))
    )


def merge_accounts(
    books: Warehouse, enrollments: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the registry after upserting the accounts with unexpired enrollments."""
    enrolled = get_enrolled_accounts(enrollments, books.read(UTILITIES), run_time)
    return upsert_rows(books.read(ACCOUNTS), enrolled, ACCOUNTS.key)


def merge_caseless_accounts(
    books: CaseInsensitiveWarehouse, enrollments: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert accounts like :func:`merge_accounts`, using a case-insensitive key.

    All existing variants of an account number are updated. A new account uses the variant that sorts first.
    """
    incoming = get_enrolled_accounts(
        enrollments.withColumn("ldc", books.match_key("ldc")),
        books.read(UTILITIES),
        run_time,
    )
    key = books.match_key("acct_no").alias("key")
    enrolled = materialize_unless_small(
        incoming.groupBy(key).agg(
            F.min("acct_no").alias("acct_no"), F.max("ldc_id").alias("ldc_id")
        )
    )
    existing = books.read(ACCOUNTS).select(key, "*")
    inserts = lookup_join(enrolled, existing.select("key"), "key", "left_anti")
    return (
        update_rows(existing, enrolled.drop("acct_no"), ["key"])
        .unionByName(inserts)
        .drop("key")
    )


def active_enrollments(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the unexpired enrollments used to update the account registry."""
    return filter_unexpired(Warehouse(spark, folder).read(ENROLLMENTS), run_time)


def upsert_accounts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the account and utility ID of each unexpired enrollment, and return the written registry."""
    warehouse = Warehouse(spark, folder)
    return publish_table(
        warehouse,
        output,
        "register",
        ACCOUNTS,
        merge_accounts(warehouse, warehouse.read(ENROLLMENTS), run_time),
    )

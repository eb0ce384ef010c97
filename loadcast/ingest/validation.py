"""Validate pending enrollments before ingest, which silently drops invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, lit, translate

from loadcast.functions.terms import is_pending
from loadcast.functions.values import first_matching_name, concat_matching_names
from loadcast.sources.release import Release
from loadcast.sources.tables import ENROLLMENTS, UTILITIES, Table
from loadcast.sources.warehouse import Warehouse

_VALIDATED_SCHEMA = f"{ENROLLMENTS.schema}, problems string, verdict string"
ACCEPTED_ENROLLMENTS = Table("accepted_enrollments", _VALIDATED_SCHEMA)
REJECTED_ENROLLMENTS = Table("rejected_enrollments", _VALIDATED_SCHEMA)


def validate_feed(enrollments: DataFrame, utilities: DataFrame) -> DataFrame:
    """Run data quality checks on pending enrollments, adding ``problems`` and ``verdict`` columns.

    The verdict is ``rejected`` if the row can't be ingested, ``warned`` if it can be ingested but
    not forecast as is, and ``clean`` otherwise.
    """
    error_checks = {
        "no_id": isnull("acct_prod_id"),
        "unknown_utility": isnull("known_utility"),
    }
    warning_checks = {
        "no_account": isnull("account") | (translate("account", "' ", "") == ""),
        "no_campaign": isnull("campaign"),
        "missing_date": greatest(
            *map(isnull, ("startdate", "enddate", "dropdate", "date_provisioned"))
        ),
        "empty_term": col("enddate") <= col("startdate"),
        "dropped_before_start": col("dropdate") <= col("startdate"),
    }
    verdict = first_matching_name(
        {"rejected": greatest(*error_checks.values()), "warned": col("problems") != ""},
        "clean",
    )
    return (
        enrollments.where(is_pending())
        .join(utilities.select("ldc", lit(True).alias("known_utility")), "ldc", "left")
        .withColumn("problems", concat_matching_names(error_checks | warning_checks))
        .select(*ENROLLMENTS.columns, "problems", verdict.alias("verdict"))
    )


def validate_enrollments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split pending enrollments into accepted and rejected tables, and return each row's validation result.

    Fails before reading any rows if the feed doesn't match its declared schema.
    """
    warehouse = Warehouse(spark, folder)
    warehouse.check_schema(ENROLLMENTS)
    validated = validate_feed(warehouse.read(ENROLLMENTS), warehouse.read(UTILITIES))
    is_rejected = col("verdict") == "rejected"
    release = Release(warehouse, output, "validate")
    rejected = release.replace(REJECTED_ENROLLMENTS, validated.where(is_rejected))
    accepted = release.replace(ACCEPTED_ENROLLMENTS, validated.where(~is_rejected))
    release.publish()
    return accepted.unionByName(rejected).select(
        "acct_prod_id", "ldc", "account", "date_provisioned", "problems", "verdict"
    )

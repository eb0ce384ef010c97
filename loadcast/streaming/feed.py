"""Streaming deduplication and daily counts for the enrollment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    sha2,
    spark_partition_id,
    struct,
    to_date,
    to_json,
    unhex,
)

from loadcast.functions.terms import drops_early, is_open_ended, is_pending
from loadcast.sources.tables import ENROLLMENTS, UTILITIES, Table
from loadcast.sources.warehouse import Warehouse
from loadcast.streaming.base import AppendStream, MergeStream

DISTINCT_ENROLLMENTS = Table("distinct_enrollments", ENROLLMENTS.schema)
DAILY_ENROLLMENTS = Table(
    "daily_enrollments",
    "load_zone string, feed_day date, n_rows bigint, n_pending bigint, n_open_ended bigint, n_drops bigint",
    key=("load_zone", "feed_day"),
)

_N_SALTS = 256


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate rows over the lifetime of the stream.

    The state holds a SHA-256 digest of each row that distinguishes null from any string. Streaming
    deduplication has no map-side combine, so a heavily duplicated row would overload one task.
    A first pass, salted by input partition, limits each row to a few copies.
    """
    row_json = to_json(struct(*(col(name).cast("string") for name in df.columns)))
    salted = df.withColumns(
        {
            "_digest": unhex(sha2(row_json, 256)),
            "_salt": spark_partition_id() % _N_SALTS,
        }
    )
    return (
        salted.dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .select(df.columns)
    )


class DedupeStream(AppendStream):
    """Emits only the first occurrence of each pending row."""

    name = "feed-dedupe"
    target = DISTINCT_ENROLLMENTS

    def transform(self, df: DataFrame) -> DataFrame:
        return deduplicate_stream(df.where(is_pending()))


class DailyCountStream(MergeStream):
    """Counts feed rows by load zone and day. Late-arriving rows update the counts for their event date."""

    name = "daily-counts"
    target = DAILY_ENROLLMENTS

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            df.where(isnotnull("date_provisioned"))
            .join(self.baseline.read(UTILITIES), "ldc", "left")
            .groupBy("load_zone", to_date("date_provisioned").alias("feed_day"))
            .agg(
                count("*").alias("n_rows"),
                count_if(is_pending()).alias("n_pending"),
                count_if(is_open_ended()).alias("n_open_ended"),
                count_if(drops_early()).alias("n_drops"),
            )
        )


def stream_dedupe_feed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append pending enrollments to ``distinct_enrollments``, dropping duplicates however late they arrive."""
    return DedupeStream(Warehouse(spark, folder), output).catch_up(inbox)


def stream_daily_enrollments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update ``daily_enrollments`` with total, pending, open-ended and early-drop counts by load zone and day."""
    return DailyCountStream(Warehouse(spark, folder), output).catch_up(inbox)

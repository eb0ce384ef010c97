"""Streaming alerts for suspicious patterns in the enrollment feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    every,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from loadcast.functions.months import day_bucket
from loadcast.functions.terms import drops_early
from loadcast.functions.values import timestamp_ntz_literal, remove_apostrophes
from loadcast.operators.joins import tiled_join, lookup_join, filter_by_keys
from loadcast.rules import NEVER_DATE
from loadcast.sources.release import Release
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import Table
from loadcast.sources.warehouse import Warehouse
from loadcast.streaming.base import MergeStream

BURST_GAP_DAYS = 7
EARLY_NOTICE_DAYS = 60

ACCOUNT_SIGHTINGS = Table(
    "account_sightings", "account string, week bigint, acct_prod_id bigint"
)
# All sessions, including single-contract ones, which may still grow. A session that late data has
# merged into an earlier one remains as a tombstone with counts of 0.
ACCOUNT_BURSTS = Table(
    "account_bursts",
    "account string, first_at timestamp_ntz, last_at timestamp_ntz, n_rows bigint, n_contracts bigint",
    key=("account", "first_at"),
)
SIGNUPS_AND_NOTICES = Table(
    "signups_and_notices",
    "acct_prod_id bigint, date_provisioned timestamp_ntz, dropdate timestamp_ntz",
)
EARLY_DROPS = Table(
    "early_drops",
    "acct_prod_id bigint, signed_at timestamp_ntz, noticed_at timestamp_ntz, dropdate timestamp_ntz",
)


def _week(timestamp: Column | str) -> Column:
    return day_bucket(timestamp, BURST_GAP_DAYS)


def find_affected_sessions(weekly_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return a batch's weekly aggregates and the stored sessions within the session gap of them.

    Each row is a segment of the merged session that starts at ``opened_at``. No gap within one week
    is long enough to end a session, so an account has at most 52 segments per year.
    """
    timeline = Window.partitionBy("account").orderBy("first_at")
    session = Window.partitionBy("account", "opened_at")
    previous_end = F.max("last_at").over(
        timeline.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = col("first_at") <= previous_end + make_dt_interval(lit(BURST_GAP_DAYS))
    return (
        weekly_df.withColumns({"n_contracts": lit(0), "is_stored": lit(False)})
        .unionByName(
            sessions_df.where(col("n_rows") > 0).withColumn("is_stored", lit(True))
        )
        .withColumn("opened_at", when(within_gap, None).otherwise(col("first_at")))
        .withColumn("opened_at", F.max("opened_at").over(timeline))
        .withColumns(
            {
                "fuses": count_if("is_stored").over(session) > 1,
                "untouched": every("is_stored").over(session),
            }
        )
        .where(~col("untouched"))
    )


def merge_sessions(
    segments_df: DataFrame, new_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Merge the segments from :func:`find_affected_sessions` into sessions, with tombstones for superseded ones.

    A session's contract count is the sum over its stored segments, minus duplicates, plus the contracts
    first seen in ``new_df``. So ``stored_df`` only needs the sightings of contracts in ``new_df`` and of
    stored sessions that merge with each other.
    """
    week = explode(sequence(_week("first_at"), _week("last_at")))
    weeks_df = segments_df.select(
        "account", week.alias("week"), "is_stored", "first_at", "opened_at"
    )
    sightings_df = new_df.withColumn("is_stored", lit(False)).unionByName(
        stored_df.withColumn("is_stored", lit(True))
    )
    count_deltas_df = (
        lookup_join(
            sightings_df,
            materialize(weeks_df),
            ["account", "week", "is_stored"],
            "inner",
        )
        .groupBy("account", "opened_at", "acct_prod_id")
        .agg(
            (1 - count_distinct(when(col("is_stored"), col("first_at")))).alias(
                "n_contracts"
            )
        )
    )
    merged_df = (
        segments_df.unionByName(count_deltas_df, allowMissingColumns=True)
        .groupBy("account", col("opened_at").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in ("n_rows", "n_contracts"))
        )
    )
    superseded_df = segments_df.where(
        col("is_stored") & (col("first_at") != col("opened_at"))
    )
    return merged_df.union(
        superseded_df.select("account", "first_at", "last_at", lit(0), lit(0))
    )


def match_early_drops(events_df: DataFrame) -> DataFrame:
    """Join each sign-up to the drop notices in the following 60 days, where at least one side ``is_new``.

    The join key includes the contract and a 60-day time bucket. A sign-up probes its own bucket and
    the next, so it is only compared with nearby notices. Existing sign-ups join only to new notices,
    so existing pairs are never reprocessed.
    """
    is_signup = col("dropdate") == timestamp_ntz_literal(NEVER_DATE)
    event_time = col("date_provisioned")
    bucket = day_bucket(event_time, EARLY_NOTICE_DAYS)
    is_new_values = when(col("is_new"), lit([True, False])).otherwise(lit([True]))
    signups_df = (
        events_df.where(is_signup)
        .withColumn("block", explode(array(bucket, bucket + 1)))
        .select(
            "acct_prod_id",
            "block",
            explode(is_new_values).alias("is_new"),
            event_time.alias("signed_at"),
        )
    )
    notices_df = events_df.where(~is_signup).withColumns(
        {"block": bucket, "noticed_at": event_time}
    )
    signed_at = col("signed_at")
    in_window = col("noticed_at").between(
        signed_at, signed_at + make_dt_interval(lit(EARLY_NOTICE_DAYS))
    )
    pairs_df = tiled_join(signups_df, notices_df, ["acct_prod_id", "block", "is_new"])
    return pairs_df.where(in_window).select(*EARLY_DROPS.columns)


class BurstStream(MergeStream):
    """Records the weeks in which each account appears under each contract, and upserts the affected sessions."""

    name = "account-bursts"
    target = ACCOUNT_BURSTS

    def prepare(self, release: Release) -> None:
        super().prepare(release)
        release.clear(ACCOUNT_SIGHTINGS)

    def transform(self, df: DataFrame) -> DataFrame:
        derived_cols = {
            "account": remove_apostrophes("account"),
            "week": _week("date_provisioned"),
        }
        return (
            df.select("acct_prod_id", "account", "date_provisioned")
            .dropna()
            .withColumns(derived_cols)
        )

    def merge(self, batch_df: DataFrame, release: Release) -> None:
        aggs = [
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_rows").alias("n_rows"),
        ]
        event_time = col("date_provisioned")
        events_df = batch_df.withColumns(
            {"first_at": event_time, "last_at": event_time, "n_rows": lit(1)}
        )
        new_df = materialize(
            events_df.groupBy(ACCOUNT_SIGHTINGS.columns).agg(*aggs), self.spark
        )
        sessions_df = filter_by_keys(release.read(ACCOUNT_BURSTS), new_df, "account")
        segments_df = materialize(
            find_affected_sessions(
                new_df.groupBy("account", "week").agg(*aggs).drop("week"), sessions_df
            )
        )

        first_week, last_week = segments_df.agg(
            _week(F.min("first_at")), _week(F.max("last_at"))
        ).first()
        sightings_df = release.read(ACCOUNT_SIGHTINGS).where(
            col("week").between(first_week, last_week)
        )
        merging_sightings_df = filter_by_keys(
            sightings_df, segments_df.where("fuses"), "account"
        )
        stored_df = filter_by_keys(sightings_df, new_df, "acct_prod_id").union(
            merging_sightings_df
        )
        appended_df = release.append(ACCOUNT_SIGHTINGS, new_df)
        release.upsert(
            ACCOUNT_BURSTS, merge_sessions(segments_df, appended_df, stored_df)
        )

    def result(self) -> DataFrame:
        """Return the sessions that involve more than one contract."""
        return super().result().where(col("n_contracts") > 1)


class EarlyDropStream(MergeStream):
    """Stores deduplicated sign-ups and drop notices, and appends each batch's new matches.

    The events are stored in a table. Without a watermark, a stream-stream join would retain just as
    many, fetch them from the state store one by one, and be unable to split a skewed contract key.
    """

    name = "early-drops"
    target = EARLY_DROPS

    def prepare(self, release: Release) -> None:
        super().prepare(release)
        release.clear(SIGNUPS_AND_NOTICES)

    def transform(self, df: DataFrame) -> DataFrame:
        drop_date = col("dropdate")
        never_date = timestamp_ntz_literal(NEVER_DATE)
        events_df = df.where(
            (drop_date == never_date) | ((drop_date < never_date) & drops_early())
        )
        return SIGNUPS_AND_NOTICES.conform(events_df).dropna()

    def merge(self, batch_df: DataFrame, release: Release) -> None:
        incoming_df = materialize(batch_df.distinct(), self.spark)
        bucket = day_bucket("date_provisioned", EARLY_NOTICE_DAYS)
        keys_df = incoming_df.select(
            "acct_prod_id", explode(sequence(bucket - 1, bucket + 1)).alias("block")
        ).distinct()
        stored_df = filter_by_keys(
            release.read(SIGNUPS_AND_NOTICES), incoming_df, "acct_prod_id"
        ).withColumn("block", bucket)
        candidates_df = lookup_join(
            stored_df, keys_df, keys_df.columns, "left_semi"
        ).drop("block")
        events_df = materialize(
            incoming_df.withColumn("is_new", lit(True))
            .unionByName(candidates_df.withColumn("is_new", lit(False)))
            .groupBy(*incoming_df.columns)
            .agg(every("is_new").alias("is_new"))
        )
        release.append(SIGNUPS_AND_NOTICES, events_df.where("is_new"))
        release.append(EARLY_DROPS, match_early_drops(events_df))


def stream_account_bursts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update ``account_bursts`` with accounts signed up under several contracts in quick succession."""
    return BurstStream(Warehouse(spark, folder), output).catch_up(inbox)


def stream_early_drops(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Pair each sign-up with every drop notice in the following 60 days and append the pairs to ``early_drops``."""
    return EarlyDropStream(Warehouse(spark, folder), output).catch_up(inbox)

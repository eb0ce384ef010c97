"""Tests for month arithmetic, using Python's calendar as the reference."""

import calendar
from datetime import datetime, timedelta

from pyspark.sql.functions import array, col, lit

from loadcast.functions.months import (
    days_in_month,
    explode_months,
    first_day,
    month_index,
    to_month_index,
    next_month_start,
    period,
    to_period,
    year_and_month,
)
from loadcast.sources.tables import ENROLLMENTS
from tests.books import to_arrow
from tests.comparison import values

ONE_MICROSECOND = timedelta(microseconds=1)


def test_month_boundaries_fall_at_midnight_in_leap_and_non_leap_years(spark):
    month_starts = [
        datetime(year, mo, 1)
        for year in (1969, 2000, 2016, 2100)
        for mo in range(1, 13)
    ]
    timestamps = [
        month_start + offset * ONE_MICROSECOND
        for month_start in month_starts
        for offset in (-1, 0, 1)
    ]
    result_df = (
        spark.createDataFrame(
            to_arrow(ENROLLMENTS, [{"startdate": ts} for ts in timestamps]),
            ENROLLMENTS.schema,
        )
        .withColumn("month", month_index("startdate"))
        .select("startdate", "month", *year_and_month())
        .select(
            "startdate",
            "month",
            period(),
            days_in_month(),
            first_day("month"),
            next_month_start("startdate"),
        )
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (
            ts,
            to_month_index(ts),
            int(ts.strftime("%Y%m")),
            calendar.monthrange(ts.year, ts.month)[1],
            ts.date().replace(day=1),
            to_month_index(ts) + (ts not in month_starts),
        )
        for ts in timestamps
    ]
    assert all(
        to_period(to_month_index(ts)) == int(ts.strftime("%Y%m")) for ts in timestamps
    )


def test_explode_months_returns_no_rows_for_reversed_or_null_range(spark):
    ranges_df = spark.range(3).withColumn(
        "last", array(lit(4), lit(None), lit(6))[col("id").cast("int")]
    )
    months_df = ranges_df.withColumn("month", explode_months(lit(5), "last"))
    assert values(months_df, "id", "month") == [(2, 5), (2, 6)]

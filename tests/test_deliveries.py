"""Tests for CSV feed ingestion. All records, including the corrupt ones, are synthetic."""

from pathlib import Path

import pytest

from loadcast.ingest.deliveries import CSV_FORMAT, QUARANTINED_RECORDS, load_feed_files
from loadcast.sources.tables import ENROLLMENTS
from loadcast.sources.warehouse import Warehouse
from tests.books import enrollment
from tests.comparison import assert_same_rows, values

HEADER = ",".join(ENROLLMENTS.columns)
DATES = "2016-07-01 00:00:00,2017-07-01 00:00:00,,2016-06-10 08:15:00"
EDGE_CASE_TEXTS = [
    *(None, "", " ", " x ", "007", "\\N", "null", "#"),
    *("'", '"', '""', 'say "hi"', ",", "\\", '\\"'),
    *("\t", "\0", "\n", "\r", "\r\n", "a\n\nb", "a\r\nb", "a\rb"),
    *("\N{BYTE ORDER MARK}x", "Côte ’ø \N{HOUSE BUILDING}", "town, " * 2000),
]


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(
        name: str, *records: str, header: str = HEADER, line_end: str = "\n"
    ) -> str:
        (tmp_path / name).mkdir()
        (tmp_path / name / "feed.csv").write_bytes(
            line_end.join([header, *records, ""]).encode()
        )
        return str(tmp_path / name)

    return write_delivery


def test_csv_round_trip_preserves_all_values(spark, books, tmp_path, output):
    dst_gap_time = "2016-03-13 02:30:00.000001"
    rows = [
        enrollment(None, account=text, muni_agg=text, startdate=dst_gap_time)
        for text in EDGE_CASE_TEXTS
    ]
    boundary_row = enrollment(
        -(2**63),
        startdate="0001-01-01",
        enddate="9999-12-31 23:59:59.999999",
        dropdate="1582-10-10",
    )
    feed_df = Warehouse(
        spark, books(enrollments=[*rows, *rows, boundary_row, {}])
    ).read(ENROLLMENTS)
    feed_df.write.options(**CSV_FORMAT).csv(str(tmp_path / "delivery"))
    assert_same_rows(
        load_feed_files(spark, str(tmp_path / "delivery"), output), feed_df
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_intact(spark, deliver, output, line_end):
    malformed = [
        "2,N,A,C,O,T,2016-02-30 00:00:00,,,,0",
        '3,N,A,C,O,"T,U",n/a,,,,0',
        "4,N,A",
        f"5,N,A,C,O,T,{DATES},0,surplus",
        f"six,N,A,C,O,T,{DATES},0",
    ]
    loaded_df = load_feed_files(
        spark,
        deliver("monday", f'1,N,007,"",,T,{DATES},0', *malformed, line_end=line_end),
        output,
    )
    assert values(
        loaded_df, "acct_prod_id", "account", "campaign", "offer", "dropdate"
    ) == [(1, "007", "", None, None)]
    quarantined = values(
        Warehouse(spark, output).read(QUARANTINED_RECORDS), "raw_record", "source_file"
    )
    assert [record.strip() for record, _ in quarantined] == malformed
    assert all(source.endswith("monday/feed.csv") for _, source in quarantined)


def test_deliveries_are_appended_idempotently(spark, deliver, output):
    monday = deliver("monday", f"1,N,A,C,O,T,{DATES},0")
    tuesday = deliver("tuesday", f"2,N,A,C,O,T,{DATES},0")
    feed_dfs = [
        load_feed_files(spark, delivery, output)
        for delivery in (monday, tuesday, monday)
    ]
    assert values(feed_dfs[-1], "acct_prod_id") == [(1,), (2,)]


def test_reloading_delivery_loads_only_new_files(spark, deliver, output):
    delivery = deliver("daily", f"1,N,A,C,O,T,{DATES},0")
    load_feed_files(spark, delivery, output)
    Path(delivery, "late [2] é%.csv").write_text(f"{HEADER}\n2,N,A,C,O,T,{DATES},0\n")
    assert values(load_feed_files(spark, delivery, output), "acct_prod_id") == [
        (1,),
        (2,),
    ]


def test_swapped_columns_are_rejected(spark, deliver, output):
    swapped_header = HEADER.replace("ldc,account", "account,ldc")
    with pytest.raises(Exception, match="header does not conform"):
        load_feed_files(
            spark,
            deliver("monday", f"1,A,N,C,O,T,{DATES},0", header=swapped_header),
            output,
        )
    assert not Warehouse(spark, output).has(ENROLLMENTS)

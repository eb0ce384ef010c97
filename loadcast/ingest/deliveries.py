"""Load delivered CSV files into the enrollment feed table."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from loadcast.sources.paths import as_pattern, list_data_files
from loadcast.sources.release import Release
from loadcast.sources.scratch import materialize, scratch_scope
from loadcast.sources.tables import ENROLLMENTS, Table
from loadcast.sources.warehouse import Warehouse

# The agreed file format: RFC 4180 with a header. An empty field is null, and "" is an empty string.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

QUARANTINED_RECORDS = Table(
    "quarantined_records", "source_file string, raw_record string"
)
LOADED_FILES = Table("loaded_files", "path string, length bigint, modified bigint")


def parse_delivery(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read enrollment CSV files, adding ``source_file`` and capturing malformed records in ``raw_record``.

    Values may contain line breaks, so files are not splittable: prefer many moderately sized files.
    The read fails if a file's header doesn't match the schema.
    """
    return (
        spark.read.schema(f"{ENROLLMENTS.schema}, raw_record string")
        .options(
            **CSV_FORMAT,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord="raw_record",
        )
        # Spark reads both an empty field and this sentinel as null. The default would also turn "" into null.
        .option("nullValue", uuid4().hex)
        .csv(list(map(as_pattern, files)))
        .withColumn("source_file", col("_metadata.file_path"))
    )


def load_feed_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Append a folder of enrollment files to the feed in ``output``, and return the whole feed.

    Records with any unparseable value are written verbatim to the quarantine table.
    Loading is incremental: each file is loaded once, and a modified file is treated as new.
    """
    warehouse = Warehouse(spark, output)
    release = Release(warehouse, output, "load")
    with scratch_scope():
        new_files = materialize(
            list_data_files(spark, [folder]).join(
                release.read(LOADED_FILES), LOADED_FILES.columns, "anti"
            )
        )
        paths = [file.path for file in new_files.collect()]
        if not paths:
            return release.read(ENROLLMENTS)
        # Materialize first: with column pruning, Spark only detects malformed values in the columns a query reads.
        records = materialize(parse_delivery(spark, paths))
        release.append(QUARANTINED_RECORDS, records.where(isnotnull("raw_record")))
        release.append(ENROLLMENTS, records.where(isnull("raw_record")))
        release.append(LOADED_FILES, new_files)
    return release.publish().read(ENROLLMENTS)

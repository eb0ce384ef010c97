"""Helpers for running vectorized code in Spark tasks and materializing the results.

Mapped functions take Arrow data and yield dictionaries of columns, given as NumPy arrays, Arrow
arrays or lists. Columns are matched to the declared schema by name, and missing columns are null.
"""

import ctypes
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from io import BytesIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.llm.arrays import rebatch_by_text_size
from loadcast.session import overridden
from loadcast.sources.scratch import materialize, create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

# Cap batches by bytes, since by default Spark sends a worker 10,000 full documents at once.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 21
_SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()

# glibc mallopt settings M_TRIM_THRESHOLD (-1) and M_MMAP_THRESHOLD (-3), in bytes.
_MALLOC_OPTIONS = {-1: 1 << 25, -3: 1 << 24}

# Text compresses much better with zstd, and shuffle files are never reread once a step is materialized.
_STORAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must keep group sizes bounded."""
    _prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups. Either side may be empty."""
    _prepare_session(left.sparkSession)
    arrow_schema = _arrow_schema(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _to_arrow_table(func(lhs, rhs), arrow_schema), schema
    )


def make_text_udf(
    factory: Callable[..., Callable[[pa.Array], object]], model: tuple, result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that applies the function returned by ``factory(*model)`` to small batches of texts.

    Texts are passed as bytes, with nulls replaced by empty values. The model is broadcast, so its
    size must not grow with the data.
    """
    spark = SparkSession.active()
    _prepare_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    arrow_type = _arrow_schema(f"result {result_type}").types[0]

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _configure_allocator()
        func = factory(*broadcast_model.value)
        for texts in columns:
            batches = rebatch_by_text_size(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            yield pa.concat_arrays(
                [pa.array(func(batch["text"]), arrow_type) for batch in batches]
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    udf = arrow_udf(apply, result_type).asNondeterministic()
    return lambda text: udf(coalesce(text, lit("")).cast("binary"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _STORAGE_SETTINGS):
        return materialize(df)


def create_local_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame that Spark can read without starting Python workers."""
    arrow_schema = _arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, keeping its name and replacing nulls with empty values."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def count_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batches(results: Iterable[Columns], arrow_schema: pa.Schema) -> Batches:
    _configure_allocator()
    for columns in results:
        nulls = pa.nulls(len(next(iter(columns.values()))))
        yield from pa.table(
            {name: columns.get(name, nulls) for name in arrow_schema.names},
            arrow_schema,
        ).to_batches()


def _to_arrow_table(results: Iterable[Columns], arrow_schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        _to_record_batches(results, arrow_schema), arrow_schema
    )


@cache
def _configure_allocator() -> None:
    """Tune glibc malloc to reuse memory across batches, avoiding the page faults caused by returning it to the OS."""
    if platform.libc_ver()[0] == "glibc":
        for option, threshold in _MALLOC_OPTIONS.items():
            ctypes.CDLL(None).mallopt(option, threshold)
        pa.set_memory_pool(pa.system_memory_pool())


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless it is already configured, and ship the package to executors."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors. If it was submitted as an archive, they already have it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    path = folder / f"{folder.name}.zip"
    path.create(buffer.getvalue())
    sc.addPyFile(str(path))
    _shipped_app_ids.add(sc.applicationId)

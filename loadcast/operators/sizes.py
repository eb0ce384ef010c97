"""Estimate DataFrame sizes from query plan statistics, without reading any rows."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from loadcast.sources.scratch import materialize


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``. Inputs of unknown size are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(leaves.apply(index)) for index in range(leaves.size()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``, by either of two measures.

    The size of all their inputs bounds whatever filters, aggregates and lookups make of them,
    though not an explode. Spark's own estimate allows for unread columns, but takes a join for the
    product of its sides: by that alone, a large table is shuffled before the other proves tiny.
    """
    threshold = _broadcast_limit(rows)
    return (
        input_bytes(rows) <= threshold
        or _estimated_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold
    )


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless the inputs are small enough that recomputing is cheaper.

    Useful for DataFrames that are read repeatedly, and for aggregates of a large table, which can
    often be broadcast once their actual size is known.
    """
    return rows if input_bytes(rows) <= _broadcast_limit(rows) else materialize(rows)


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))

"""General-purpose column expressions that Spark lacks or defines differently."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    least,
    lit,
    replace,
    when,
)

# A function that normalizes a string column for comparison.
MatchKey = Callable[[Column | str], Column]


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def strict_least(left: Column | str, right: Column | str) -> Column:
    """Return the smaller value, or null if either is null. Spark's ``least`` skips nulls instead."""
    return when(isnotnull(left) & isnotnull(right), least(left, right))


def remove_apostrophes(text: Column | str) -> Column:
    """Remove all ASCII apostrophes, which spreadsheets prepend to account numbers."""
    return replace(text, lit("'"), lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in mapping order, or '' if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the first name whose condition is true, or ``default`` if none match."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit(default)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))

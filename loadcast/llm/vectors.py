"""Column expressions shared by the embedding operators."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, greatest, lit


def max_abs_component(vector: Column) -> Column:
    """Return the largest absolute component, NaN if any component is NaN, or 0 for an empty vector."""
    return greatest(array_max(vector), -array_min(vector), lit(0.0))


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite numbers. Never returns null."""
    has_no_null = array_contains(vector, float("inf")).isNotNull()
    return has_no_null & (max_abs_component(vector) < float("inf"))

"""Bounded, deterministic sampling of labelled rows for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    isnull,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

MAX_CLASSES = 1000

_HASH_RANGE = 1 << 52


def sample(df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` rows (never more) with :func:`sample_per_class`, or all rows if there are fewer."""
    return (
        sample_per_class(df.withColumn("class", lit(0)), "class", size)
        .drop("class")
        .limit(size)
    )


def sample_per_class(df: DataFrame, label_col: str, per_class: int) -> DataFrame:
    """Return a stratified sample of about ``per_class`` rows per non-null label, or all its rows if it has fewer.

    The total is capped at twice ``per_class`` times the number of classes. Rows are sampled by a hash of
    ``doc_id``, or of all columns if it is null, so the sample doesn't depend on the table's layout.
    The hash is scaled to [0, 1) and returned as ``lot``, and the result is sorted by it. Rows are
    deduplicated on label and ``lot``, keeping the minimum, so a frequent id can't dominate the sample.
    """
    counts = (
        df.dropna(subset=label_col)
        .groupBy(label_col)
        .count()
        .orderBy(label_col)
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    fraction = lit(0.0)
    if counts:
        fractions = create_map(
            *(
                lit(item)
                for value, count in counts
                for item in (value, per_class / count)
            )
        )
        fraction = try_element_at(fractions, col(label_col))
    row_hash = when(isnull("doc_id"), xxhash64(struct("*"))).otherwise(
        xxhash64("doc_id")
    )
    sampled = df.withColumn(
        "lot", pmod(row_hash, lit(_HASH_RANGE)) / _HASH_RANGE
    ).where(col("lot") < fraction)
    deduplicated = sampled.groupBy("lot", label_col).agg(
        F.min(struct("*")).alias("least")
    )
    return (
        deduplicated.select("least.*")
        .orderBy("lot", label_col)
        .limit(2 * per_class * len(counts))
    )

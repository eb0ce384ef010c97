"""K-d tree partitioning into shards that are balanced by byte size and clustered by metadata.

Each tree level is one range shuffle of narrow rows that splits every node at its exact weighted
median. Texts are never shuffled. The driver collects only one row per node and per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from loadcast.llm.arrays import sizes_to_offsets
from loadcast.llm.tasks import (
    Batches,
    create_local_df,
    map_batches,
    count_partitions,
    stored,
)
from loadcast.operators.joins import lookup_join
from loadcast.sources.scratch import free_scratch_except, frees_scratch

# Caps the number of nodes per level, since they are collected and broadcast.
MAX_SHARDS = 1 << 20

# A group of duplicates may be split if it exceeds both this fraction of a shard and the largest single row.
GROUP_SHARE = 0.02


@frees_scratch
def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row (``doc_id``, ``text`` and ``dimensions``) a ``shard`` and a consecutive ``slot`` within it.

    Nodes are split until they reach ``target_bytes``, or the total size divided by ``shards``.
    Each split uses the dimension with the widest range relative to the whole table; ties go to
    the one listed first. Numbers are ordered by value and other types by hash, with nulls and
    non-finite numbers first. Duplicate texts are co-located, using the metadata of the smallest
    ``doc_id``. Only a group large enough to unbalance a shard may be split at a shard boundary.

    Also returns each row's ``size`` (UTF-8 length plus one) and ``text_crc32``. Null text is treated
    as empty. Duplicate rows and rows with null ids each get their own slot. Other columns are ignored.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "name at least one dimension, and either target_bytes or shards"
        )
    documents = stored(_compute_document_stats(rows, dimensions))
    total_bytes, max_row_bytes = documents.agg(F.sum("size"), F.max("size")).first()
    shards = shards or count_partitions(total_bytes, target_bytes)
    if shards > MAX_SHARDS:
        raise ValueError(f"{shards} shards are more than {MAX_SHARDS}")

    points = _build_points(
        documents,
        heaviest=max(max_row_bytes or 0, GROUP_SHARE * (total_bytes or 0) / shards),
    )
    points = stored(points.withColumns({"shard": lit(0), "n_shards": lit(shards)}))
    nodes = _collect_nodes(points, len(dimensions))
    root_widths = nodes[0].widths if nodes else []
    while any(node.n_shards > 1 for node in nodes):
        points = _split_nodes(points, nodes, root_widths)
        free_scratch_except(documents, points)
        nodes = _collect_nodes(points, len(dimensions))
    return _with_slots(_with_shard(documents, points), nodes)


def write_shards(rows: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write rows with unique ids to a new folder, partitioned as ``shard=N`` and sorted by slot.

    Each shard is range-partitioned by slot across as many tasks as its size requires, so reading
    its files by part number preserves slot order. Existing ``shard`` and ``slot`` columns are
    replaced.
    """
    positions = assignment.select("doc_id", "shard", "slot")
    assigned = lookup_join(
        rows.drop("shard", "slot"), positions, "doc_id", match_nulls=True
    )
    partitioned = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(folder)


def _compute_document_stats(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    def to_coordinate(name: str) -> Column:
        if isinstance(rows.schema[name].dataType, NumericType):
            value = col(name).cast("double")
            return when(F.abs(value) < float("inf"), value)
        return when(isnotnull(name), F.hash(name).cast("double"))

    text = coalesce("text", lit("")).cast("binary")
    return rows.select(
        col("doc_id").cast("long"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("digest"),
        array(*map(to_coordinate, dimensions)).alias("coordinates"),
        monotonically_increasing_id().alias("row"),
    )


def _build_points(documents: DataFrame, heaviest: float) -> DataFrame:
    """Build one point per group of identical texts, or one per ``row`` for groups over ``heaviest`` bytes."""
    groups = stored(
        documents.groupBy("digest").agg(
            F.min(struct("doc_id", "coordinates")).alias("first"),
            F.sum("size").alias("size"),
            count("*").alias("n_rows"),
        )
    )
    is_oversized = col("size") > heaviest
    group_points = groups.where(~is_oversized).select(
        "digest", "first.*", "size", "n_rows"
    )
    oversized_groups = groups.where(is_oversized).select("digest", "first.coordinates")
    rows_to_split = lookup_join(
        documents.drop("coordinates"), oversized_groups, "digest", "inner"
    )
    row_points = rows_to_split.select(
        "digest", "doc_id", "coordinates", "size", lit(1).alias("n_rows"), "row"
    )
    return group_points.unionByName(row_points, allowMissingColumns=True)


def _collect_nodes(points: DataFrame, n_dimensions: int) -> list[Row]:
    """Collect node summaries in order. Each node is identified by its first shard and will have ``n_shards`` leaves."""
    axes = [col("coordinates")[axis] for axis in range(n_dimensions)]
    widths = array(
        *(coalesce(F.max(axis) / 2 - F.min(axis) / 2, lit(0.0)) for axis in axes)
    )
    summaries = points.groupBy("shard", "n_shards").agg(
        F.sum("size").alias("size"),
        F.sum("n_rows").alias("n_rows"),
        widths.alias("widths"),
    )
    return sorted(summaries.collect())


def _split_nodes(
    points: DataFrame, nodes: list[Row], root_widths: list[float]
) -> DataFrame:
    """Split each node at its weighted median, or proportionally if its target leaf count is odd."""
    splits = []
    for node, start in zip(
        nodes, sizes_to_offsets([node.size for node in nodes]).tolist(), strict=False
    ):
        relative_widths = [
            width / root if root else 0
            for width, root in zip(node.widths, root_widths, strict=True)
        ]
        split_offset = start + node.size * (node.n_shards // 2) / node.n_shards
        splits.append(
            (node.shard, relative_widths.index(max(relative_widths)), split_offset)
        )
    with_splits = _join_local_rows(points, splits, "shard int, axis int, cut double")
    sort_keys = ["shard", get("coordinates", "axis"), "digest", "doc_id", "row"]

    is_left = col("before") + col("size") / 2 <= col("cut")
    n_left = shiftright("n_shards", 1)
    child_columns = {
        "shard": when(is_left, col("shard")).otherwise(col("shard") + n_left),
        "n_shards": when(is_left, n_left).otherwise(col("n_shards") - n_left),
    }
    return (
        _with_cumulative_offset(with_splits, sort_keys, "size")
        .withColumns(child_columns)
        .select(points.columns)
    )


def _with_shard(documents: DataFrame, points: DataFrame) -> DataFrame:
    group_shards = points.where(isnull("row")).select("digest", "shard")
    row_shards = points.where(isnotnull("row")).select(
        "row", col("shard").alias("own_shard")
    )
    joined = lookup_join(
        lookup_join(documents, group_shards, "digest"), row_shards, "row"
    )
    return joined.select(
        "doc_id",
        "size",
        "text_crc32",
        coalesce("shard", "own_shard").alias("shard"),
        "row",
    )


def _with_slots(documents: DataFrame, leaves: list[Row]) -> DataFrame:
    ranked = _with_cumulative_offset(
        documents.withColumn("n_rows", lit(1)), ["shard", "doc_id", "row"], "n_rows"
    )
    starts = sizes_to_offsets([leaf.n_rows for leaf in leaves]).tolist()
    shard_offsets = [
        (leaf.shard, start) for leaf, start in zip(leaves, starts, strict=False)
    ]
    return _join_local_rows(ranked, shard_offsets, "shard int, start long").select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (col("before") - col("start")).alias("slot"),
    )


def _with_cumulative_offset(
    rows: DataFrame, sort_keys: Sequence[Column | str], weight_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight_col``.

    Sums are computed within each range partition, then offset by the totals of the preceding partitions.
    """

    def accumulate(batches: Batches):
        running_total = 0
        for batch in batches:
            prefix_sums = running_total + sizes_to_offsets(batch[weight_col].to_numpy())
            running_total = prefix_sums[-1]
            yield {
                **dict(zip(batch.column_names, batch.columns, strict=True)),
                "before": prefix_sums[:-1],
            }

    partitioned = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("range", spark_partition_id())
    )
    # Range bounds are sampled and can change on recomputation, so materialize the partitions before using them.
    local_sums = stored(
        map_batches(
            partitioned,
            accumulate,
            f"{partitioned.schema.toNullable().toDDL()}, before long",
        )
    )
    totals = dict(sorted(local_sums.groupBy("range").sum(weight_col).collect()))
    partition_offsets = list(
        zip(totals, sizes_to_offsets(list(totals.values())).tolist(), strict=False)
    )
    with_offsets = _join_local_rows(
        local_sums, partition_offsets, "range int, shift long"
    )
    return with_offsets.withColumn("before", col("before") + col("shift")).drop(
        "range", "shift"
    )


def _join_local_rows(
    rows: DataFrame, local_rows: list[tuple], schema: str
) -> DataFrame:
    """Broadcast join one tuple per node or partition, using the first column as the join key."""
    lookup_df = create_local_df(rows.sparkSession, local_rows, schema)
    return rows.join(broadcast(lookup_df), lookup_df.columns[0])

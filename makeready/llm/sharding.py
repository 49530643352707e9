"""Split an ordered table into contiguous shards of nearly equal byte size.

Rows are range-partitioned on the sort keys, and each partition computes a running sum of its row
sizes. Per-partition totals convert those sums into global byte offsets, which are split at equal
intervals. These steps read only the sizes. The full rows are shuffled once, then assigned to shards
by joining a table of shard ranges. No task processes more than its own partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    greatest,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from makeready.llm.tables import read_corpus
from makeready.operators.joins import lookup
from makeready.workspace import materialize

NUM_SHARDS = 24
_RECORD_HEADER_BYTES = 8


def record_size(text_col: str = "text") -> Column:
    """Return the UTF-8 byte length of a text (0 if null) plus the size of a length header."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + _RECORD_HEADER_BYTES


def file_order_columns() -> list[Column]:
    """Return sort keys for rows read directly from files: file name, then position in the file."""
    return [input_file_name(), input_file_block_start(), monotonically_increasing_id()]


def assign_shards(
    df: DataFrame,
    num_shards: int = NUM_SHARDS,
    order: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
    keep_groups: bool = False,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both zero-based along ``order``.

    A row is assigned to the shard containing its middle byte, so no shard deviates from the mean
    size by more than the largest row. Some shards stay empty if there are too few rows.

    Args:
        df: Any table. All rows are kept, including duplicates; ``shard`` and ``slot`` are replaced.
        num_shards: The number of shards.
        order: Ascending sort keys, nulls first. End with a unique key, as ties go to the same task.
        size: Row size in bytes, by default :func:`record_size`. Null and negative sizes count as 0.
        keep_groups: Keep rows with the same first sort key in the same shard. A group bigger than
            the largest row may still be split, to keep the shards balanced.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    size = greatest(record_size() if size is None else size, lit(0)).cast("long")
    sort_keys = [f"key_{i}" for i in range(len(order))]
    # Materialize, because range partition boundaries are sampled and would change on recomputation.
    sorted_df = materialize(
        df.select(struct("*"), size, *order)
        .toDF("row", "size", *sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "size")
        .select(
            "row",
            "size",
            sort_keys[0],
            spark_partition_id(),
            monotonically_increasing_id(),
        )
        .toDF("row", "size", "group", "part", "place")
    )
    assigned = _with_global_offsets(sorted_df.drop("row")).withColumn(
        "shard", _shard_by_midpoint(num_shards)
    )
    ranges = _compute_shard_ranges(
        _reassign_split_groups(assigned, num_shards) if keep_groups else assigned
    )
    slot = col("first_slot") + col("place") - col("first")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    joined = sorted_df.join(broadcast(ranges), "part").filter(
        "place BETWEEN first AND last"
    )
    return joined.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest that assigns documents to 24 shards of nearly equal byte size.

    Shards are contiguous in ``text_hash``, then ``doc_id``, so identical texts are adjacent and the
    order is otherwise pseudorandom. A null text gets the size, checksum and hash of an empty one.
    """
    text = coalesce("text", lit("")).cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(
        materialize(records),
        order=["text_hash", "doc_id"],
        size=col("size"),
        keep_groups=True,
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "text_hash",
    )


def _with_global_offsets(sizes: DataFrame) -> DataFrame:
    """Add each row's byte ``offset``, the table's ``total`` size and its ``largest`` row size."""
    global_window = Window.partitionBy(lit(0))
    partition_stats = (
        sizes.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.max("size").alias("most"))
        .select(
            "part",
            _sum_preceding("bytes", global_window.orderBy("part")).alias(
                "bytes_before"
            ),
            F.sum("bytes").over(global_window).alias("total"),
            F.max("most").over(global_window).alias("largest"),
        )
    )
    local_offset = _sum_preceding("size", Window.partitionBy("part").orderBy("place"))
    return (
        sizes.withColumn("offset", local_offset)
        .join(broadcast(partition_stats), "part")
        .withColumn("offset", col("bytes_before") + col("offset"))
    )


def _compute_shard_ranges(assigned: DataFrame) -> DataFrame:
    """Return each shard's row range in each partition, in fewer than shards + partitions rows."""
    ranges = assigned.groupBy("part", "shard").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        count("*").alias("rows"),
    )
    first_slot = _sum_preceding("rows", Window.partitionBy("shard").orderBy("part"))
    return ranges.withColumn("first_slot", first_slot)


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _shard_by_midpoint(num_shards: int) -> Column:
    shard = expr(
        f"(2 * offset + size)::decimal(20) * {num_shards} div greatest(2 * total, 1)"
    )
    return least(shard, lit(num_shards - 1)).cast("int")


def _reassign_split_groups(assigned: DataFrame, num_shards: int) -> DataFrame:
    split_groups = (
        assigned.groupBy("group", "total", "largest")
        .agg(
            F.min("offset").alias("offset"),
            F.sum("size").alias("size"),
            (F.min("shard") < F.max("shard")).alias("is_cut"),
        )
        .filter("is_cut AND size <= largest")
        .select("group", _shard_by_midpoint(num_shards).alias("group_shard"))
    )
    joined = lookup(assigned, broadcast(split_groups), ["group"], "left")
    return joined.withColumn("shard", coalesce("group_shard", "shard"))

"""Distributed row numbering for tables and groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.operators.joins import left_join
from sectorlink.workspace import materialize


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    out: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers sorted by ``order``, globally or within each ``group_keys`` group.

    ``row_number`` would sort a whole group in one task. Instead, the table is split into evenly
    sized, sorted range partitions, and offsets come from a running sum over one count per group and
    partition. Tied rows get consecutive numbers and may span partitions.
    """
    sort_key = [*group_keys, *order, "_source"]
    # Range boundaries are sampled, so materialize to keep them stable across both reads.
    partitioned = materialize(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    keys = [*group_keys, "_range"]
    sizes = partitioned.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    last_row_number = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy("_range")
    )
    offsets = sizes.select(*keys, (last_row_number - F.col("_last")).alias("_shift"))
    if not group_keys:
        # Safe to broadcast: there is at most one row per shuffle partition.
        offsets = F.broadcast(offsets)
    row_number = F.col("_serial") + F.col("_shift")
    return left_join(partitioned, offsets, keys).select(
        *df.columns, row_number.alias(out)
    )

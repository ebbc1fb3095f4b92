"""Skew-safe group operations that never send an unbounded group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.operators.joins import MAX_HOT_KEYS, equi_join, left_join
from sectorlink.workspace import materialize

# Keys with fewer rows than this are not worth broadcasting as hot keys.
_HOT_KEY_MIN_ROWS = 32

# Size limit for broadcasting a full count table, and the overhead per entry excluding its key.
BROADCAST_BYTES = 16 << 20
_ENTRY_BYTES = 48


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Null keys form one group. Reads ``df`` twice."""
    totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return left_join(df, totals, keys)


def join_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``totals``, which has one row per key with that key's row count in ``count_col``.

    Hot keys are identified from the counts, so this does not depend on adaptive execution. They
    use a bounded broadcast join, and only the remaining keys are shuffled. Both inputs are read
    twice, so pass plain scans. ``how`` is inner or left, and the join is null-safe.
    """
    hot_totals = _broadcast_hot_keys(totals, keys, count_col, MAX_HOT_KEYS)
    non_hot_rows = equi_join(equi_join(df, hot_totals, keys, "anti"), totals, keys, how)
    return equi_join(df, hot_totals, keys).unionByName(non_hot_rows)


def add_group_counts(
    df: DataFrame,
    count_specs: Mapping[str, Sequence[str]],
    hot_keys: int = MAX_HOT_KEYS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add a group row count for each output column name and its keys in ``count_specs``.

    Null keys form one group. ``df`` is read twice: once to compute all counts, which are
    materialized and sized, and once to join them back. Count tables within ``broadcast_bytes`` are
    broadcast in full. For larger ones, only the ``hot_keys`` most frequent keys are broadcast, and
    their rows are salted to avoid skew in the shuffle join for the remaining keys.
    """
    key_cols = list(dict.fromkeys(key for keys in count_specs.values() for key in keys))
    grouping_sets = sorted({tuple(sorted(keys)) for keys in count_specs.values()})
    grouping_flags = F.array(*map(F.grouping, key_cols)).alias("_left_out")
    set_filters = {
        name: F.col("_left_out")
        == F.lit([int(column not in keys) for column in key_cols])
        for name, keys in count_specs.items()
    }
    all_counts = materialize(
        df.groupingSets(grouping_sets, *key_cols).agg(
            grouping_flags, F.count("*").alias("_n")
        )
    )
    key_strings = (F.col(column).cast("string") for column in key_cols)
    entry_bytes = F.octet_length(F.concat_ws("", *key_strings)) + _ENTRY_BYTES
    byte_sizes = all_counts.select(
        *(F.sum(F.when(in_set, entry_bytes)) for in_set in set_filters.values())
    ).first()
    for (name, keys), n_bytes in zip(count_specs.items(), byte_sizes, strict=True):
        counts = all_counts.filter(set_filters[name]).select(
            *keys, F.col("_n").alias(name)
        )
        if (n_bytes or 0) <= broadcast_bytes:
            df = left_join(df, F.broadcast(counts), keys)
        else:
            df = _join_counts_salted(df, counts, keys, name, hot_keys)
    return df


def _join_counts_salted(
    df: DataFrame, counts: DataFrame, keys: Sequence[str], count_col: str, hot_keys: int
) -> DataFrame:
    hot_counts = _broadcast_hot_keys(
        counts.withColumnRenamed(count_col, "_hot"), keys, "_hot", hot_keys
    )
    salt = F.nvl2("_hot", F.spark_partition_id(), F.lit(-1))
    salted = left_join(df, hot_counts, keys).withColumn("_salt", salt)
    joined = left_join(
        salted, counts.withColumn("_salt", _unsalted_key(count_col)), [*keys, "_salt"]
    )
    return joined.withColumn(count_col, F.coalesce("_hot", count_col)).drop(
        "_hot", "_salt"
    )


def _broadcast_hot_keys(
    totals: DataFrame, keys: Sequence[str], count_col: str, limit: int
) -> DataFrame:
    frequent_keys = totals.filter(F.col(count_col) >= _HOT_KEY_MIN_ROWS)
    return F.broadcast(frequent_keys.orderBy(F.desc(count_col), *keys).limit(limit))


def _unsalted_key(count_col: str) -> Column:
    """Return -1 in a form that avoids constant folding, since a literal would not be a join key."""
    return F.least(F.col(count_col), F.lit(-1)).cast("int")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, including any nulls.

    Uses a single aggregation with map-side partial aggregation. It supports streaming DataFrames
    and can compute additional per-key ``aggregates`` in the same pass.
    """
    columns = df.columns
    row_struct = F.struct(
        *order, *(name for name in columns if name not in (*keys, *order))
    )
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    latest = df.groupBy(*keys).agg(F.max(row_struct).alias("_row"), *extra_aggs)
    return latest.select(
        *(n if n in keys else f"_row.{n}" for n in columns), *aggregates
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order``, with a 1-based ``rank`` column.

    Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)

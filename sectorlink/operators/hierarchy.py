"""Operators for navigating the levels of a code hierarchy.

Prefix matching uses equi-joins on each prefix of a code rather than a cross join of all codes.
This multiplies the row count by the code length, so reduce records to their distinct codes first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import total
from sectorlink.functions.codes import ancestor, code_at_level, prefix_lengths
from sectorlink.functions.text import trim_whitespace
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.joins import (
    TASK_ROWS,
    equi_join,
    join_lookup,
    disable_broadcast,
)
from sectorlink.workspace import materialize_concurrently


def tag_code_level(df: DataFrame, code: str, levels: Mapping[str, int]) -> DataFrame:
    """Copy the code to the level column whose width equals its length; other levels are null."""
    return df.withColumns(
        {name: code_at_level(code, width) for name, width in levels.items()}
    )


def expand_code_ancestors(
    df: DataFrame, code: str, levels: Mapping[str, int]
) -> DataFrame:
    """Populate each level column whose width is at most the code length with its ancestor code."""
    return df.withColumns(
        {name: ancestor(code, width) for name, width in levels.items()}
    )


def split_to_rows(
    df: DataFrame, tokens: Column, out: str, position_col: str = "token_no"
) -> DataFrame:
    """Explode ``tokens`` into one row per trimmed token, with its 1-based position.

    Empty tokens are kept, and a null array produces one row with a null token.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(tokens).alias(position_col, "_token")
    )
    token_exprs = {
        position_col: F.coalesce(position_col, F.lit(0)) + 1,
        out: trim_whitespace("_token"),
    }
    return exploded_df.withColumns(token_exprs).drop("_token")


def explode_prefixes(df: DataFrame, code: str, out: str = "prefix") -> DataFrame:
    """Explode each code into one row per non-empty prefix, including the full code.

    A null or empty code produces one row with a null prefix.
    """
    lengths_df = df.withColumn(out, F.explode_outer(prefix_lengths(code)))
    return lengths_df.withColumn(out, F.substr(code, F.lit(1), out))


def prefix_join(
    records: DataFrame,
    entries: DataFrame,
    code: str,
    scope: Sequence[str],
    keep_all: bool = False,
) -> DataFrame:
    """Join each record to the entries in the same ``scope`` whose code is a prefix of its own.

    The code column must have the same name on both sides; the entry's code is returned as
    ``prefix``. With ``keep_all``, a record with no exact code match also gets one row with nulls.
    """
    join_keys = {**{name: name for name in scope}, "_sought": code}
    prefixes_df = explode_prefixes(records, code, "_sought")
    lookup_df = disable_broadcast(entries.withColumn("prefix", F.col(code)))
    if not keep_all:
        return equi_join(prefixes_df, lookup_df, join_keys, nulls_match=False).drop(
            "_sought"
        )
    is_full_code = F.isnull("_sought") | F.equal_null("_sought", code)
    return (
        join_lookup(prefixes_df, lookup_df, join_keys)
        .filter(is_full_code | F.isnotnull("prefix"))
        .drop("_sought")
    )


def inherit_from_nearest_ancestor(
    records: DataFrame,
    entries: DataFrame,
    code: str,
    scope: Sequence[str],
    origin_cols: Mapping[str, str],
    by_branch: bool = False,
) -> DataFrame:
    """Add the nearest non-null values to each record, from its own code or an ancestor.

    ``records`` must be deduplicated, and ``entries`` must have one row per scope and code.
    ``origin_cols`` maps each value column of ``entries`` to a new column recording the prefix it
    came from. Each value is inherited independently from the longest prefix where it is not null.
    Both columns are null if there is no such prefix.

    A *branch* is a code's scope and first character, which it shares with all its ancestors. With
    ``by_branch``, both DataFrames are materialized, counted and repartitioned by branch to avoid
    shuffling the much larger set of prefixes and matches. If any branch is too large for one task,
    this falls back to a regular shuffle, which spreads the skewed branch across partitions.
    """
    group_keys = record_cols = records.columns
    lookup_df = entries.select(*scope, code, *origin_cols)
    if by_branch:
        records, lookup_df = materialize_concurrently(records, lookup_df)
        branch_key = F.concat_ws(" ", *scope, F.substring(code, 1, 1))
        if n_parts := _estimate_partition_count([records, lookup_df], branch_key):
            records, lookup_df = (
                _repartition_by_branch(df, branch_key, n_parts)
                for df in (records, lookup_df)
            )
            scope = [*scope, "_part"]
            group_keys = [*record_cols, _partition_join_key()]
    matches_df = prefix_join(records, lookup_df, code, scope, keep_all=True)
    # Among the prefixes of one code, the lexicographic maximum is the longest.
    nearest_aggs = [
        F.max(F.when(F.isnotnull(value_col), F.struct("prefix", value_col))).alias(
            value_col
        )
        for value_col in origin_cols
    ]
    inherited_cols = [
        name
        for value_col, origin_col in origin_cols.items()
        for name in (origin_col, value_col)
    ]
    return (
        matches_df.groupBy(*group_keys)
        .agg(*nearest_aggs)
        .select(*record_cols, *(f"{value_col}.*" for value_col in origin_cols))
        .toDF(*record_cols, *inherited_cols)
    )


def _estimate_partition_count(
    dfs: Sequence[DataFrame], branch_key: Column
) -> int | None:
    """Estimate one partition per ``TASK_ROWS`` rows, with the default parallelism as a minimum.

    Return ``None`` if any single branch exceeds ``TASK_ROWS`` rows.
    """
    counts_df = (
        union_by_name(df.select(branch_key.alias("key")) for df in dfs)
        .groupBy("key")
        .count()
    )
    n_rows, n_oversized = counts_df.select(
        total("count"), F.count_if(F.col("count") > TASK_ROWS)
    ).first()
    default_parallelism = counts_df.sparkSession.sparkContext.defaultParallelism
    return None if n_oversized else max(n_rows // TASK_ROWS + 1, default_parallelism)


def _repartition_by_branch(
    df: DataFrame, branch_key: Column, n_parts: int
) -> DataFrame:
    """Hash-partition rows by branch and store the partition ID in ``_part``.

    A join or aggregation whose keys include the partition ID preserves this partitioning. After a
    plain ``repartition`` on a subset of the join keys, the join would shuffle the rows again.
    """
    with_partition_id_df = df.withColumn(
        "_part", F.pmod(F.hash(branch_key), F.lit(n_parts))
    )
    return with_partition_id_df.repartitionById(n_parts, _partition_join_key())


def _partition_join_key() -> Column:
    """Return ``_part`` in Spark's null-safe join key form, so the planner treats the two as equal."""
    return F.coalesce("_part", F.lit(0))

"""Equi-joins that handle skewed keys.

Mapping tables grow with the data, so they are never given a broadcast hint: Spark broadcasts a side
only when it is under the size threshold. Above that, adaptive execution splits a hot key across
tasks, but only if both sides are read directly from a shuffle. A side that was just aggregated on
the join key is not, so the hot key stays in one task. Null-safe keys are partitioned differently
from grouping keys, so joining on them always produces a plan that can be split.

Spark may choose a broadcast join from a size estimate alone. Use ``disable_broadcast`` for tables
whose size it underestimates.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.operators.columns import quoted, union_by_name

# Column names shared by both sides, or a mapping from left to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]

NUM_SALTS = 64

# Maximum number of hot keys to broadcast. No remaining key can exceed 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Target number of output rows per task for a single key.
TASK_ROWS = 100_000

# Maximum number of values to push down to a scan as an IN predicate.
MAX_PUSHDOWN_VALUES = 1_000


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an unbounded table, so its next join broadcasts neither side.

    Spark estimates table size from file size. Repeated codes compress so well that a table
    estimated at 10 MB can take a gigabyte on the driver and on every executor. A sort-merge join
    holds only one partition per task and can spill to disk.
    """
    return table.hint("merge")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    nulls_match: bool = True,
    condition: Column | None = None,
) -> DataFrame:
    """Join on equal keys and an optional extra ``condition``, keeping the left key columns."""
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if not key_map:
        raise ValueError("A join needs at least one key column")
    if not nulls_match:
        right = right.filter(
            " and ".join(f"{quoted(name)} is not null" for name in key_map.values())
        )
    # Alias the right keys to avoid ambiguous column references in self-joins.
    aliases = {name: f"_right_{name}" for name in key_map.values()}
    keys_equal = F.expr(
        " and ".join(
            f"{quoted(left_key)} <=> {quoted(aliases[right_key])}"
            for left_key, right_key in key_map.items()
        )
    )
    join_condition = keys_equal if condition is None else keys_equal & condition
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys | None = None,
    nulls_match: bool = True,
) -> DataFrame:
    """Left-join ``right`` to ``left``, keeping all matches and padding unmatched rows with nulls.

    ``on`` defaults to all columns common to both sides. The join is null-safe unless
    ``nulls_match`` is false.
    """
    common_cols = [name for name in left.columns if name in right.columns]
    keys = common_cols if on is None else on
    right_keys = keys.values() if isinstance(keys, Mapping) else keys
    ambiguous_cols = [name for name in common_cols if name not in right_keys]
    if ambiguous_cols:
        raise ValueError(
            f"Both sides have the columns {ambiguous_cols}, which are not join keys"
        )
    return equi_join(left, right, keys, "left", nulls_match)


def join_lookup(records: DataFrame, mapping: DataFrame, on: JoinKeys) -> DataFrame:
    """Left-join a mapping table to records. Null keys never match."""
    return left_join(records, mapping, on, nulls_match=False)


def make_semi_join_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows matching a non-null value in the single-column ``keys_df``.

    Small value sets become an IN predicate that can be pushed down; larger ones use a semi join.
    """
    (key,) = keys_df.columns
    values = [
        value for (value,) in keys_df.dropna().distinct().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) <= MAX_PUSHDOWN_VALUES:
        return lambda df: df.filter(F.col(key).isin(values))
    return lambda df: equi_join(df, keys_df, [key], "semi", nulls_match=False)


def left_join_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``left_join``, optimized for a large or skewed right side.

    Spark cannot split a hot key on the right side of a left outer join. This uses an inner join,
    which can be split, and unions it with the unmatched rows. Both sides are read twice, and
    neither is broadcast.
    """
    right = disable_broadcast(right)
    unmatched = equi_join(left, right.select(*on).distinct(), on, "anti")
    return union_by_name([unmatched, equi_join(right, left, on)])


def assemble_crosswalk(
    spine: DataFrame,
    mappings: Sequence[DataFrame],
    on: Sequence[str],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Left-join several mappings to the spine by exact key, with one row per match combination.

    Join fan-out can skew the output even when no input is skewed, which adaptive execution does not
    detect, so rows are counted per key first. The ``MAX_HOT_KEYS`` keys with the most output rows
    are salted into buckets of about ``task_rows`` output rows: the table with the most rows for the
    key is hashed across the buckets, and the other tables are replicated to each. All joins share
    one partitioning, by key and bucket.
    """
    tables = [spine, *mappings]
    hot_keys = F.broadcast(_find_hot_keys(tables, on, task_rows))
    n_buckets = F.coalesce("_n_cells", F.lit(1))
    split_side = F.col("_dealt_side")

    def assign_buckets(side: int) -> DataFrame:
        hash_bucket = F.array(
            F.pmod(F.hash(*map(quoted, tables[side].columns)), n_buckets)
        )
        buckets = F.when(split_side == side, hash_bucket).otherwise(
            F.sequence(F.lit(0), n_buckets - 1)
        )
        return left_join(tables[side], hot_keys, on).withColumn(
            "_cell", F.explode(buckets)
        )

    joined = assign_buckets(0)
    for side in range(1, len(tables)):
        mapping = (
            assign_buckets(side)
            .drop("_n_cells", "_dealt_side")
            .withColumn("_found", F.lit(True))
        )
        # An empty bucket on the split side does not mean that the key is unmatched.
        is_valid = F.isnotnull("_found") | ~split_side.eqNullSafe(side)
        joined = (
            left_join(joined, disable_broadcast(mapping), [*on, "_cell"])
            .filter(is_valid)
            .drop("_found")
        )
    return joined.drop("_n_cells", "_dealt_side", "_cell")


def _find_hot_keys(
    tables: Sequence[DataFrame], on: Sequence[str], task_rows: int
) -> DataFrame:
    all_keys = union_by_name(
        table.select(*on, F.lit(side).alias("_side"))
        for side, table in enumerate(tables)
    )
    counts = [F.count_if(F.col("_side") == side) for side in range(len(tables))]
    n_joined = math.prod(
        (F.greatest(count, F.lit(1.0)) for count in counts[1:]), start=counts[0]
    )
    max_count = F.array_max(F.array(*counts))
    key_stats = all_keys.groupBy(*on).agg(
        F.least(F.ceil(n_joined / task_rows), max_count).cast("int").alias("_n_cells"),
        (F.array_position(F.array(*counts), max_count) - 1).alias("_dealt_side"),
    )
    return (
        key_stats.filter("_n_cells > 1")
        .orderBy(F.desc("_n_cells"), *on)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    n_salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner-join ``large_df`` to the much smaller ``small_df``, salting each key across tasks.

    Use this when only the output is skewed, such as a few hundred rows matching millions of narrow
    rows. Adaptive execution sees small inputs in that case and would not split them.
    """
    salted = large_df.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(n_salts)))
    replicated = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return equi_join(salted, replicated, [*on, "_salt"], nulls_match=False).drop(
        "_salt"
    )


def audit_join_fanout(
    left: DataFrame, right: DataFrame, on: Sequence[str], **left_measures: Column
) -> DataFrame:
    """Return the keys that are duplicated on both sides of a join, without running that join.

    The result has the keys, ``n_left``, ``n_right``, their product ``n_joined``, and any additional
    aggregates of the left side. Keys are compared with null-safe equality.
    """
    measures = [measure.alias(name) for name, measure in left_measures.items()]
    left_counts = left.groupBy(*on).agg(F.count("*").alias("n_left"), *measures)
    right_counts = right.groupBy(*on).agg(F.count("*").alias("n_right"))
    duplicate_keys = equi_join(
        left_counts.filter("n_left > 1"), right_counts.filter("n_right > 1"), on
    )
    n_joined = F.col("n_left") * F.col("n_right")
    return duplicate_keys.select(
        *on, "n_left", "n_right", n_joined.alias("n_joined"), *left_measures
    )

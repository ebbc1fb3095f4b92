"""Helpers for distributing operator work across tasks while keeping per-task memory bounded."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sectorlink.llm.words import iter_chunk_slices, get_text_byte_lengths
from sectorlink.operators.groups import join_totals
from sectorlink.operators.joins import equi_join
from sectorlink.workspace import materialize

# Composite key that identifies a document even if its id is null or shared by several texts.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_BLOOM_FILTER_WORDS = 1 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active ``freeing_shuffles`` contexts, and the setting to restore.
_SHUFFLE_CLEANUP_STATE: dict[SparkSession, tuple[int, str]] = {}
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def document_key() -> list[Column]:
    """Compute the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def document_order() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by text hash."""
    return F.struct(F.isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)


def document_tiebreaker(struct_col: str) -> Column:
    """Return a tiebreaker for rows sharing a document key: the struct as JSON, without ``text``."""
    return F.to_json(F.col(struct_col).dropFields("text"))


def join_documents(
    docs: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join results on the document key, nesting all ``docs`` columns in a ``document`` struct."""
    keyed_df = docs.select(*document_key(), F.struct("*").alias("document"))
    return equi_join(keyed_df, results_df, DOCUMENT_KEY, how)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hashed ``key`` may be in ``keys_df`` and the remaining rows.

    The keys are stored in a fixed-size Bloom filter, which is broadcast to avoid shuffling ``df``.
    There are no false negatives, but the false positive rate grows with the number of keys.
    """
    slot = F.pmod(key, F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(shiftrightunsigned({key}, 58)))")
    bitmap_df = keys_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (slot == F.col("_slot")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return tuple(
        df.join(F.broadcast(bitmap_df), might_contain, how) for how in ("semi", "anti")
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory, clean up its shuffle files, and return a scan."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query for as long as any such context is active."""
    with _SHUFFLE_CLEANUP_LOCK:
        ref_count, original_value = _SHUFFLE_CLEANUP_STATE.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _SHUFFLE_CLEANUP_STATE[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            ref_count, original_value = _SHUFFLE_CLEANUP_STATE.pop(spark)
            if ref_count > 1:
                _SHUFFLE_CLEANUP_STATE[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Python workers are reused across tasks, so each allocator would otherwise retain its peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on size-bounded chunks of texts.

    The first argument must be the text column. Other columns are sliced at the same boundaries.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = iter_chunk_slices(get_text_byte_lengths(columns[0]))
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        release_memory()
        return pa.chunked_array(results, return_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))


def split_into_tiles(
    df: DataFrame, keys: Sequence[str], salt: Column, load: Column
) -> DataFrame:
    """Replicate rows into tiles so each host/guest pair with the same key shares exactly one tile.

    The ``is_host`` column splits rows into the two sides of the join, hosts and guests. ``load`` is
    the fraction of a task's capacity that a row uses. For each key, each side is bucketed by
    ``salt`` into slices with a total load of about 1, and the added ``tile`` column identifies a
    pair of slices, one from each side. Keys missing either side are dropped.
    """
    is_host, host_slices, guest_slices = map(
        F.col, ["is_host", "_host_slices", "_guest_slices"]
    )
    sizes_df = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.ceil(F.sum(F.when(is_host, load))).alias("_host_slices"),
        F.ceil(F.sum(F.when(~is_host, load))).alias("_guest_slices"),
    )
    sizes_df = checkpoint(sizes_df.where(host_slices * guest_slices > 0))
    row_slice = F.pmod(salt, F.when(is_host, host_slices).otherwise(guest_slices))
    other_slices = F.sequence(
        F.lit(0), F.when(is_host, guest_slices).otherwise(host_slices) - 1
    )
    other_slice = F.col("_other")
    tile = F.when(is_host, row_slice * guest_slices + other_slice).otherwise(
        other_slice * guest_slices + row_slice
    )
    replicated_df = join_totals(df, sizes_df, keys, "_rows").withColumn(
        "_other", F.explode(other_slices)
    )
    return replicated_df.select(*df.columns, tile.alias("tile"))

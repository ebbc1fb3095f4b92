"""An exact size bound for pruning comparisons between pages generated from the same template.

Such pages share signatures through their template, even when their unique content makes them too
dissimilar to match. A shingle exclusive to one group cannot appear in any cross-group intersection,
so the number of remaining shingles in a set bounds the size of any set it can match.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.llm.arrays import (
    run_length_encode,
    is_run_start,
    lengths_to_offsets,
    positions_by_key,
    run_sums,
)
from sectorlink.llm.tasks import release_memory
from sectorlink.llm.words import iter_chunk_slices, get_text_byte_lengths, to_utf8_bytes

_SHINGLES_PER_BUCKET = 1_000_000
_CHUNK_BYTES = 4 << 20

# A shingle with more postings in one chunk is assumed to be shared, which only loosens the bound.
_MAX_RARE_POSTINGS = 8
_MULTIPLE_GROUPS = 0
_POSTING_DTYPE = np.dtype(
    [("shingle", np.uint64), ("group", np.int64), ("set_id", np.int64)]
)


def compute_match_size_bounds(sets: DataFrame, min_percent: int) -> DataFrame:
    """Compute each set's ``reach``, an upper bound on the size of a match with another ``label``.

    ``sets`` must have ``set_id``, ``label``, ``n_shingles`` and ``shingles``. It is read three times.
    """
    n_shingles = sets.select(F.sum("n_shingles")).first()[0] or 1
    partition_fn = partial(
        _partition_shingles, n_buckets=math.ceil(n_shingles / _SHINGLES_PER_BUCKET)
    )
    set_shingles = sets.select("set_id", F.xxhash64("label").alias("group"), "shingles")
    buckets = set_shingles.mapInArrow(
        partition_fn, "bucket bigint, entries binary"
    ).groupBy("bucket")
    partial_counts = buckets.applyInArrow(
        _count_exclusive_shingles, "set_id bigint, n_private bigint"
    )
    exclusive_counts = partial_counts.groupBy("set_id").agg(
        F.sum("n_private").alias("n_private")
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    max_match_size = F.floor(max_overlap * (100 + min_percent) / min_percent) - F.col(
        "n_shingles"
    )
    return sets.join(exclusive_counts, "set_id", "left").select(
        "set_id", "n_shingles", max_match_size.alias("reach")
    )


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition postings by shingle, emitting one sentinel per chunk for a frequent shingle."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            get_text_byte_lengths(batch["shingles"]), _CHUNK_BYTES
        ):
            sets = batch[chunk_slice]
            shingles = np.frombuffer(
                b"".join(to_utf8_bytes(sets["shingles"])), np.uint64
            )
            set_indices = np.repeat(
                np.arange(len(sets)), get_text_byte_lengths(sets["shingles"]) // 8
            )
            order = np.argsort(shingles)
            _, n_postings = run_length_encode(shingles[order])
            is_frequent = np.repeat(n_postings > _MAX_RARE_POSTINGS, n_postings)
            should_emit = ~is_frequent | is_run_start(shingles[order])
            postings = np.empty(should_emit.sum(), _POSTING_DTYPE)
            postings["shingle"] = shingles[order[should_emit]]
            for name in ("group", "set_id"):
                values = sets[name].to_numpy()[set_indices[order[should_emit]]]
                postings[name] = np.where(
                    is_frequent[should_emit], _MULTIPLE_GROUPS, values
                )
            positions_by_bucket = dict(
                positions_by_key(postings["shingle"] % n_buckets)
            )
            packed = [
                postings[positions].tobytes()
                for positions in positions_by_bucket.values()
            ]
            yield pa.record_batch(
                {"bucket": list(positions_by_bucket), "entries": packed}
            )
    release_memory()


def _count_exclusive_shingles(parcels: pa.Table) -> pa.Table:
    """Count, per set, the shingles in a bucket that occur in only one group."""
    postings = np.frombuffer(b"".join(parcels["entries"].to_pylist()), _POSTING_DTYPE)
    postings = postings[np.argsort(postings["shingle"])]
    _, n_postings = run_length_encode(postings["shingle"])
    is_group_change = is_run_start(postings["group"]) & ~is_run_start(
        postings["shingle"]
    )
    is_exclusive = np.repeat(
        run_sums(is_group_change, lengths_to_offsets(n_postings)) == 0, n_postings
    )
    exclusive_set_ids = postings["set_id"][
        is_exclusive & (postings["group"] != _MULTIPLE_GROUPS)
    ]
    set_ids, n_exclusive = run_length_encode(np.sort(exclusive_set_ids))
    return pa.table({"set_id": set_ids, "n_private": n_exclusive})

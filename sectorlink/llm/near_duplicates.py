"""Cluster near-duplicate documents with an exact Jaccard similarity join on PartEnum signatures.

A group may contain a large fraction of the corpus, so no step materializes all of its pairs:

1. Documents with identical shingle sets are deduplicated into one set.
2. Signatures shared by multiple sets are found in a single shuffle of packed arrays. Each set drops
   as many of its most frequent signatures as it safely can, which mostly come from boilerplate.
3. Sets with remaining signatures are candidates. They are partitioned into bounded-size blocks by
   the smallest set id they share a signature with, and each block is verified exactly.
4. Where a signature still spans multiple blocks and groups, sets from the smaller groups probe the
   blocks of the larger ones. In the first pass each set probes up to two blocks, and matching groups
   are merged. In the second, unresolved sets probe every block that an exact bound cannot prune, so
   no match is missed.

Shingles and sets are compared by their 64-bit hashes.
"""

import math
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sectorlink.llm.arrays import is_run_start, positions_by_key, run_sums, hash_int64
from sectorlink.llm.near_misses import compute_match_size_bounds
from sectorlink.llm.partenum import BAND_BITS, PartEnum
from sectorlink.llm.shingles import shingle_sets, cluster_similar_sets
from sectorlink.llm.tasks import (
    DOCUMENT_KEY,
    checkpoint,
    document_key,
    document_order,
    join_documents,
    document_tiebreaker,
    chunked_text_udf,
    release_memory,
    split_by_bloom_filter,
    split_into_tiles,
)
from sectorlink.llm.words import iter_text_chunks
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.graphs import contract_to_stars
from sectorlink.operators.groups import join_totals, top_per_key
from sectorlink.operators.joins import equi_join, left_join
from sectorlink.workspace import temporary_tables

_SHINGLES_PER_BUCKET = 2_000_000
_SHINGLES_PER_BLOCK = 1_000_000
_CHUNKS_PER_SHUFFLE_BATCH = 8
_POSTINGS_PER_SALT = 4_096

_SIGNATURE_BATCH_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "signatures": pa.binary(), "set_ids": pa.binary()}
)
_SUMMARY_TYPE = pa.struct({"set_id": pa.int64(), "n_shingles": pa.int64()})
_LINK_SCHEMA = pa.schema({"high": pa.binary(), "low": pa.binary()})


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, min_percent: int = 80, block_sets: int = 512
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into connected components of near-duplicates.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. A text with fewer words is a single shingle. Each task compares
    at most about twice ``block_sets`` sets at a time.

    Returns one row per input row, with its document key, ``n_shingles``, ``component_id`` (the
    smallest id in its group), ``group_size`` in rows, and ``is_first``, which flags the document
    with that id. Null or empty texts match nothing. Null ids sort last, and different texts with
    the same id are ordered by hash. Duplicate rows get identical results.
    """
    scheme = PartEnum(min_percent)
    docs = docs.select("doc_id", "text")
    summary = chunked_text_udf(
        partial(_summarize_shingle_sets, width=width), _SUMMARY_TYPE
    )("text")
    members = docs.select(*document_key(), summary.alias("set")).select(
        *DOCUMENT_KEY, "set.*"
    )
    set_id = F.when(F.col("n_shingles") > 0, F.col("set_id")).otherwise(
        F.xxhash64(*DOCUMENT_KEY)
    )
    members = checkpoint(members.withColumn("set_id", set_id))
    sets = members.groupBy(*_SUMMARY_TYPE.names).agg(
        F.min(document_order()).alias("first"), F.count("*").alias("n_rows")
    )
    sets = checkpoint(sets)

    n_shingles = members.select(F.sum("n_shingles")).first()[0] or 1
    postings = _find_shared_signatures(
        docs, width, scheme, math.ceil(n_shingles / _SHINGLES_PER_BUCKET)
    )
    load = F.greatest(F.lit(1 / block_sets), F.col("n_shingles") / _SHINGLES_PER_BLOCK)
    with temporary_tables() as retain:
        candidates = _select_candidates(checkpoint(postings), sets, scheme)
        blocks = checkpoint(
            _cluster_within_blocks(docs, candidates, width, min_percent, load)
        )
        merges = _cluster_across_blocks(blocks, min_percent, load)
        groups = retain(_groups_by_set(sets, _apply_label_merges(blocks, merges)))

    grouped = join_totals(members, groups, ["set_id"], "n_rows", "left")
    first_doc = F.coalesce("group_first", document_order())
    return grouped.select(
        *DOCUMENT_KEY,
        "n_shingles",
        first_doc["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (first_doc == document_order()).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, with all its columns.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept.
    """
    first_docs = near_duplicate_groups(docs, width, min_percent).where("is_first")
    key_counts = checkpoint(first_docs.groupBy(*DOCUMENT_KEY).count())
    deduplicated = join_documents(docs, key_counts)
    if not key_counts.where("count > 1").isEmpty():
        deduplicated = top_per_key(
            deduplicated, DOCUMENT_KEY, [document_tiebreaker("document")], 1, "place"
        )
    return deduplicated.select("document.*")


def _find_shared_signatures(
    docs: DataFrame, width: int, scheme: PartEnum, n_buckets: int
) -> DataFrame:
    """Return the ``signature`` and ``set_id`` postings of signatures shared by multiple sets."""
    partition_fn = partial(
        _partition_signatures, width=width, scheme=scheme, n_buckets=n_buckets
    )
    bucketed = docs.select("text").mapInArrow(
        partition_fn, from_arrow_schema(_SIGNATURE_BATCH_SCHEMA)
    )
    return bucketed.groupBy("bucket").applyInArrow(
        _filter_shared_signatures, "signature bigint, set_id bigint"
    )


def _select_candidates(
    postings: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return the sets with shared ``signatures`` left after pruning, each with a document ``key``."""
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("n_holders"), F.min("set_id").alias("least")
    )
    with_stats = join_totals(
        postings, checkpoint(signature_stats), ["signature"], "n_holders"
    )
    band = F.pmod("signature", F.lit(1 << BAND_BITS)).cast("int")
    frequency_window = Window.partitionBy("set_id", band).orderBy(
        F.desc("n_holders"), "signature"
    )
    ranked = with_stats.repartition("set_id").withColumn(
        "place", F.dense_rank().over(frequency_window)
    )
    retained_by_set = ranked.where(F.col("place") > F.lit(scheme.spares)[band]).groupBy(
        "set_id"
    )
    candidates = retained_by_set.agg(
        F.collect_list("signature").alias("signatures"), F.min("least").alias("anchor")
    )
    key = F.xxhash64("first.doc_id", "first.text_hash")
    return checkpoint(candidates.join(sets, "set_id").withColumn("key", key))


def _cluster_within_blocks(
    docs: DataFrame, candidates: DataFrame, width: int, min_percent: int, load: Column
) -> DataFrame:
    """Add each candidate's ``block``, ``shingles`` and block-local group ``label``."""
    anchor_stats = candidates.groupBy("anchor").agg(
        F.count("*").alias("n_sets"), F.ceil(F.sum(load)).alias("n_blocks")
    )
    with_stats = join_totals(candidates, checkpoint(anchor_stats), ["anchor"], "n_sets")
    block = F.xxhash64("anchor", F.pmod("set_id", "n_blocks")).alias("block")
    assignments = with_stats.select(
        "key", "set_id", "n_shingles", "first", "n_rows", "signatures", block
    )
    texts = docs.select(F.xxhash64(*document_key()).alias("key"), "text")
    prefiltered, _ = split_by_bloom_filter(texts, candidates, "key")
    with_text = top_per_key(
        prefiltered.join(assignments, "key"), ["key"], ["set_id"], 1, "place"
    )

    def cluster_block(block: pa.Table) -> pa.Table:
        return _label_block(block, width, min_percent)

    schema = (
        StructType([*assignments.schema])
        .add("shingles", "binary")
        .add("label", "binary")
    )
    return (
        with_text.select(*assignments.columns, "text")
        .groupBy("block")
        .applyInArrow(cluster_block, schema)
    )


def _cluster_across_blocks(
    blocks: DataFrame, min_percent: int, load: Column
) -> DataFrame:
    """Map each label to merge (``high``) to the smallest label in its component (``low``)."""

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_labels(tile, min_percent)

    def find_links(probes: DataFrame) -> DataFrame:
        build_side = blocks.select("set_id", "block", "label", "n_shingles", "shingles")
        probe_side = checkpoint(probes.join(build_side.drop("block"), "set_id"))
        combined = union_by_name(
            [build_side.withColumn("is_host", F.lit(True)), probe_side]
        ).fillna(False, "is_host")
        tiles = split_into_tiles(combined, ["block"], F.xxhash64("set_id"), load)
        return checkpoint(
            tiles.groupBy("block", "tile").applyInArrow(link_tile, links.schema)
        )

    links = blocks.sparkSession.createDataFrame(_LINK_SCHEMA.empty_table())
    postings = blocks.select(
        "set_id", "block", "label", F.explode("signatures").alias("signature")
    )
    if (unresolved := _find_unresolved_postings(postings)) is not None:
        unresolved = checkpoint(unresolved)
        links = find_links(_first_visits(unresolved))
        direct_merges = links.groupBy("high").agg(F.min("low").alias("low"))
        unresolved = _find_unresolved_postings(
            _apply_label_merges(unresolved.select(*postings.columns), direct_merges)
        )
    if unresolved is not None:
        unresolved = checkpoint(unresolved)
        unresolved_sets = blocks.drop("label").join(
            unresolved.select("set_id", "label").distinct(), "set_id"
        )
        with_bounds = checkpoint(
            unresolved.join(
                compute_match_size_bounds(unresolved_sets, min_percent), "set_id"
            )
        )
        links = links.union(find_links(_all_visits(with_bounds)))
    return links if links.isEmpty() else contract_to_stars(links)


def _apply_label_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap labels using ``merges``. A label from a single block is never a hot join key."""
    relabelled = left_join(df, merges, {"label": "high"})
    return relabelled.withColumn("label", F.coalesce("low", "label")).drop("low")


def _find_unresolved_postings(postings: DataFrame) -> DataFrame | None:
    """Return the postings of signatures spanning multiple blocks and labels, or None if none do.

    The added ``best`` column holds the signature's smallest label and a block containing it.
    """
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("n_holders"),
        F.min(F.struct("label", "block")).alias("best"),
        ((F.min("block") < F.max("block")) & (F.min("label") < F.max("label"))).alias(
            "is_open"
        ),
    )
    signature_stats = checkpoint(signature_stats.where("is_open"))
    return (
        None
        if signature_stats.isEmpty()
        else join_totals(postings, signature_stats, ["signature"], "n_holders")
    )


def _first_visits(unresolved: DataFrame) -> DataFrame:
    """Route each set to the blocks with the smallest label overall and for its rarest signature."""
    cross_block = unresolved.where("label > best.label and block != best.block")
    rarest_signature_block = F.min(F.struct("n_holders", "best"))["best"]["block"]
    blocks = F.array_distinct(
        F.array(F.min("best")["block"], rarest_signature_block)
    ).alias("blocks")
    return (
        cross_block.groupBy("set_id")
        .agg(blocks)
        .select("set_id", F.explode("blocks").alias("block"))
    )


def _all_visits(unresolved: DataFrame) -> DataFrame:
    """Route each set to every other block where one of its signatures has a smaller label.

    A block is pruned if the sizes and ``reach`` bounds of the signature's sets rule out a match.
    The filter is first applied per signature, so most sets are dropped before the join to blocks.
    """
    bounds = F.min("n_shingles").alias("least_size"), F.max("reach").alias("most_reach")
    can_match = F.expr("reach >= least_size and n_shingles <= most_reach")
    signature_stats = unresolved.groupBy("signature").agg(
        F.count("*").alias("n_sets"), *bounds
    )
    signature_stats = checkpoint(signature_stats.where("most_reach >= least_size"))
    candidates = join_totals(
        unresolved, signature_stats, ["signature"], "n_sets"
    ).where(can_match)
    n_salts = F.ceil(F.col("n_holders") / _POSTINGS_PER_SALT)
    probe_postings = candidates.where("label > best.label").select(*unresolved.columns)
    target_blocks = (
        candidates.groupBy(
            "signature", "n_holders", F.col("block").alias("other_block")
        )
        .agg(F.min("label").alias("other_label"), *bounds)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop("n_holders")
    )
    is_merge_target = F.expr("label > other_label and block != other_block")
    salted = probe_postings.withColumn("salt", F.pmod("set_id", n_salts))
    probes = equi_join(
        salted,
        target_blocks,
        ["signature", "salt"],
        condition=is_merge_target & can_match,
    )
    return probes.select("set_id", F.col("other_block").alias("block")).distinct()


def _groups_by_set(sets: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the group's first document and size for each set that may have duplicates."""
    exact_duplicates = sets.where("n_rows > 1").join(
        labelled.select("set_id"), "set_id", "anti"
    )
    exact_duplicates = exact_duplicates.withColumns(
        {"group_first": F.col("first"), "group_size": F.col("n_rows")}
    )
    groups = labelled.groupBy("label").agg(
        F.min("first").alias("group_first"), F.sum("n_rows").alias("group_size")
    )
    grouped = join_totals(labelled, checkpoint(groups), ["label"], "group_size")
    return union_by_name([grouped, exact_duplicates]).select(
        "set_id", "n_rows", "group_first", "group_size"
    )


def _summarize_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    hashes, offsets = shingle_sets(texts, width)
    columns = [run_sums(hashes, offsets).view(np.int64), np.diff(offsets)]
    return pa.StructArray.from_arrays(columns, type=_SUMMARY_TYPE)


def _partition_signatures(
    batches: Iterable[pa.RecordBatch], width: int, scheme: PartEnum, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition signatures into buckets so that shared ones can be detected per bucket.

    Each shuffle batch sends only one posting per signature to that signature's own bucket. If the
    batch has multiple sets with the signature, those postings show that it is shared in any bucket,
    so they are sent together to a salted bucket. This avoids skew from hot signatures.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = shingle_sets(chunk["text"], width)
        signatures, set_indices = scheme.signatures(hashes, offsets)
        return signatures, run_sums(hashes, offsets)[set_indices]

    def partition_chunks(chunks: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        signatures, set_ids = map(
            np.concatenate, zip(*map(compute_signatures, chunks), strict=True)
        )
        unique_indices, shared_indices = _find_shared_indices(signatures, set_ids)
        indices = np.concatenate([unique_indices, shared_indices])
        partition_keys = np.concatenate(
            [signatures[unique_indices], signatures[shared_indices] + set_ids.sum()]
        )
        bucket_rows = [
            (
                bucket,
                signatures[indices[positions]].tobytes(),
                set_ids[indices[positions]].tobytes(),
            )
            for bucket, positions in positions_by_key(
                hash_int64(partition_keys) % n_buckets
            )
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(bucket_rows, pa.struct(_SIGNATURE_BATCH_SCHEMA))
        )

    for shuffle_batch in map(
        partition_chunks, batched(iter_text_chunks(batches), _CHUNKS_PER_SHUFFLE_BATCH)
    ):
        release_memory()
        yield shuffle_batch


def _find_shared_indices(
    signatures: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of one posting per signature, and of all distinct postings of shared ones."""
    order = np.argsort(signatures)
    is_first = is_run_start(signatures[order])
    run_ids = np.cumsum(is_first)
    is_shared = np.zeros(len(order) + 1, bool)
    is_shared[run_ids[is_run_start(set_ids[order]) & ~is_first]] = True
    shared = order[is_shared[run_ids]]
    shared = shared[np.lexsort([set_ids[shared], signatures[shared]])]
    return (
        np.sort(order[is_first]),
        shared[is_run_start(signatures[shared]) | is_run_start(set_ids[shared])],
    )


def _filter_shared_signatures(parcels: pa.Table) -> pa.Table:
    signatures, set_ids = (
        np.frombuffer(b"".join(parcels[name].to_pylist()), np.int64)
        for name in ("signatures", "set_ids")
    )
    _, shared_indices = _find_shared_indices(signatures, set_ids)
    release_memory()
    return pa.table(
        {"signature": signatures[shared_indices], "set_id": set_ids[shared_indices]}
    )


def _label_block(block: pa.Table, width: int, min_percent: int) -> pa.Table:
    """Label each group by its size and a representative set id, so larger groups sort first."""
    hashes, offsets = shingle_sets(block["text"].combine_chunks(), width)
    sets = np.split(hashes, offsets[1:-1])
    groups = cluster_similar_sets(sets, min_percent)
    label_keys = zip(
        -np.bincount(groups)[groups], block["set_id"].to_numpy()[groups], strict=True
    )
    shingles = pa.array([shingle_set.tobytes() for shingle_set in sets], pa.binary())
    labels = pa.array(
        [struct.pack(">iq", *label_key) for label_key in label_keys], pa.binary()
    )
    labelled = block.append_column("shingles", shingles).append_column("label", labels)
    return labelled.drop_columns("text")


def _link_labels(tile: pa.Table, min_percent: int) -> pa.Table:
    """Link each label to the smallest label it is connected to within the tile."""
    tile = tile.sort_by("label")
    sets = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    min_labels = tile["label"].take(cluster_similar_sets(sets, min_percent))
    pairs = zip(tile["label"].to_pylist(), min_labels.to_pylist(), strict=True)
    links = {(high, low) for high, low in pairs if high != low}
    return pa.Table.from_struct_array(pa.array(list(links), pa.struct(_LINK_SCHEMA)))

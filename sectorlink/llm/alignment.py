"""Align two tokenizers over a corpus to learn which of their tokens correspond to each other.

A corpus has about one link per two bytes, far too many to shuffle as rows. Instead, each block of
documents spills its (pair, document) records as compressed sorted runs, one per radix of the B id.
A multi-pass merge with bounded fan-in reduces each radix's runs to corpus-wide counts. The runs are
then streamed against those counts to compute the per-document sums.

A run stores a pair once per document, however often it occurs there. Task size is therefore not
skewed by frequent tokens or duplicate documents: about ``fan_in`` runs plus one radix's counts.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sectorlink.llm import pair_runs
from sectorlink.llm.tasks import checkpoint, release_memory
from sectorlink.llm.token_links import ID_BITS, Aligner
from sectorlink.llm.words import iter_text_chunks

_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_FRAMES_TYPE = pa.list_(pa.binary())

# A spilled row is either a document (`place` is its index in the block) or a run (`radix` is set).
_SPILL_SCHEMA = pa.schema(
    dict.fromkeys(["block", "place", "doc_id", *_COUNT_COLUMNS], pa.int64())
    | {
        "groups": pa.string(),
        "radix": pa.int32(),
        "tally": _FRAMES_TYPE,
        "postings": _FRAMES_TYPE,
    }
)


class Alignment(NamedTuple):
    """The results of ``align_corpus``.

    ``documents`` has ``doc_id``; the token, group and link counts; ``n_best``, the number of links
    whose pair is the most frequent for its B id, ties included; and ``count_sum``, the sum of its
    links' pair counts. ``pairs`` has ``a_id``, ``b_id``, ``n_links`` and ``is_best``.
    """

    documents: DataFrame
    pairs: DataFrame


def align_corpus(
    docs_df: DataFrame,
    byte_level_file: str,
    piece_model_file: str,
    keep: Sequence[Column | str] = ("groups",),
    radix_bits: int = 5,
    fan_in: int = 64,
    block_bytes: int = 2 << 20,
) -> Alignment:
    """Tokenize each full ``text``, prefixed with a space, with tokenizers A and B and align them.

    Two tokens are *linked* if their byte ranges overlap, and a *group* ends at each token boundary
    shared by both sides. The ``groups`` column lists their ids, as in ``a1,a2|b1;a3|b2,b3``. It is
    several times longer than the text, so ``keep`` selects what to derive from it for the output.

    Special token strings are treated as plain text. A text that is null, empty, or not reproduced
    exactly by both tokenizers gets zero counts and empty ``groups``. Every input row is counted and
    yields one output row, even with a null or duplicate id. The last three arguments are
    performance settings and do not affect the result.
    """
    if fan_in < 2 or not 0 <= radix_bits <= pair_runs.MAX_RADIX_BITS:
        raise ValueError(
            f"fan_in is at least 2, and radix_bits at most {pair_runs.MAX_RADIX_BITS}"
        )
    file_contents = [
        Path(file).read_bytes() for file in (byte_level_file, piece_model_file)
    ]
    definitions = docs_df.sparkSession.sparkContext.broadcast(file_contents)
    spill_partition = partial(_spill_blocks, definitions, radix_bits, block_bytes)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    aligned_df = texts_df.mapInArrow(spill_partition, from_arrow_schema(_SPILL_SCHEMA))
    spilled_df = checkpoint(
        aligned_df.select(*aligned_df.drop("groups").columns, *keep)
    )

    n_slices = max(math.ceil(spilled_df.where("place = 0").count() / fan_in), 1)
    slice_id = F.pmod(F.xxhash64("block"), F.lit(n_slices)).alias("slice")
    runs_df = spilled_df.where("radix >= 0").select(
        "radix", slice_id, "block", "tally", "postings"
    )
    totals = checkpoint(
        _tree_merge_counts(runs_df.select("radix", "slice", "tally"), n_slices, fan_in)
    )

    score_cols = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")
    ]
    documents_df = (
        spilled_df.where("place >= 0")
        .join(
            _aggregate_link_scores(runs_df, totals, n_slices, fan_in),
            ["block", "place"],
            "left",
        )
        .select(
            "doc_id", *_COUNT_COLUMNS, *score_cols, *aligned_df.select(*keep).columns
        )
    )
    pairs_df = totals.mapInArrow(
        _unpack_pair_counts, "a_id long, b_id long, n_links long, is_best boolean"
    )
    return Alignment(documents_df, pairs_df)


def _spill_blocks(
    definitions: Broadcast,
    radix_bits: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aligner = None
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, chunk in enumerate(
        iter_text_chunks(batches, block_bytes), first_block_id
    ):
        aligner = aligner or Aligner(*definitions.value)
        links, columns = aligner.align(chunk["text"])
        position_cols = {
            "block": np.full(len(chunk), block_id),
            "place": np.arange(len(chunk)),
        }
        columns |= position_cols | {"doc_id": chunk["doc_id"]}
        arrays = [
            columns.get(field.name, pa.nulls(len(chunk), field.type))
            for field in _SPILL_SCHEMA
        ]
        yield pa.record_batch(arrays, _SPILL_SCHEMA)
        runs = [
            run | {"block": block_id}
            for run in pair_runs.build_spill_runs(links, radix_bits)
        ]
        yield pa.RecordBatch.from_pylist(runs, _SPILL_SCHEMA)
        release_memory()


def _tree_merge_counts(counts_df: DataFrame, n_slices: int, fan_in: int) -> DataFrame:
    """Merge pair counts within each slice, then ``fan_in`` slices at a time until one remains."""

    def merge_counts(runs: pa.Table) -> pa.Table:
        pair_counts = pair_runs.merge_pair_counts(runs["tally"].to_pylist())
        return runs.select(["radix", "slice"])[:1].append_column(
            "tally", pa.array([pair_counts])
        )

    merged_df = counts_df.groupBy("radix", "slice").applyInArrow(
        merge_counts, counts_df.schema
    )
    if n_slices == 1:
        return merged_df
    parent_df = merged_df.withColumn("slice", F.expr(f"slice div {fan_in}"))
    return _tree_merge_counts(parent_df, math.ceil(n_slices / fan_in), fan_in)


def _replicate_to_slices(totals: DataFrame, n_slices: int, fan_in: int) -> DataFrame:
    """Replicate the totals down the merge tree, so that no single task makes all the copies."""
    if n_slices == 1:
        return totals
    n_parents = math.ceil(n_slices / fan_in)
    parent_df = _replicate_to_slices(totals, n_parents, fan_in).repartition(
        n_parents, "radix", "slice"
    )
    first_child = F.col("slice") * fan_in
    child_slices = F.sequence(
        first_child, F.least(first_child + fan_in, F.lit(n_slices)) - 1
    )
    return parent_df.withColumn("slice", F.explode(child_slices))


def _aggregate_link_scores(
    runs_df: DataFrame, totals: DataFrame, n_slices: int, fan_in: int
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` per (``block``, ``place``) across all radixes."""

    def compute_partial_sums(slice_runs: pa.Table, radix_totals: pa.Table) -> pa.Table:
        sums = pair_runs.compute_document_sums(
            radix_totals["tally"][0].as_py(), slice_runs.to_pylist()
        )
        return pa.table(
            {"block": slice_runs["block"], "sums": pa.array(list(sums), _FRAMES_TYPE)}
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        parts = [
            np.stack(pair_runs.decompress_columns(frames))
            for frames in partial_sums["sums"].to_pylist()
        ]
        sums = np.zeros((2, max(part.shape[1] for part in parts)), np.int64)
        for part in parts:
            sums[:, : part.shape[1]] += part
        positions = np.arange(sums.shape[1])
        block_ids = np.full_like(positions, partial_sums["block"][0].as_py())
        return pa.table(
            {
                "block": block_ids,
                "place": positions,
                "n_best": sums[0],
                "count_sum": sums[1],
            }
        )

    replicated_totals = _replicate_to_slices(totals, n_slices, fan_in).groupBy(
        "radix", "slice"
    )
    cogrouped = runs_df.groupBy("radix", "slice").cogroup(replicated_totals)
    sums_by_block = cogrouped.applyInArrow(
        compute_partial_sums, "block long, sums array<binary>"
    ).groupBy("block")
    return sums_by_block.applyInArrow(
        merge_partial_sums, "block long, place long, n_best long, count_sum long"
    )


def _unpack_pair_counts(totals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in totals:
        for packed_counts in batch["tally"]:
            pairs, counts, is_best = pair_runs.score_pairs(packed_counts.as_py())
            b_id, a_id = np.divmod(pairs, 1 << ID_BITS)
            ids = {"a_id": a_id, "b_id": b_id}
            yield pa.record_batch(ids | {"n_links": counts, "is_best": is_best})

"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a few megabytes, and each group is tokenized and packed
by one task. Only the text is shuffled, since it is smaller than its token ids.
"""

import math
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sectorlink.llm.arrays import lengths_to_offsets, concat_ranges
from sectorlink.llm.tasks import release_memory
from sectorlink.llm.tokenizer import BatchTokenizer

# Each task packs this many groups sequentially, so that it can reuse its cache of tokenized words.
_GROUPS_PER_TASK = 16

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "copy": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and assign every token to exactly one sequence.

    A document is split only if it exceeds ``sequence_length``. The result has one row per piece:
    ``doc_id``; the piece's ``start`` in the document and its ``length``; ``doc_tokens``; its
    ``sequence_id`` and ``offset`` in that sequence, contiguous from 0; and ``token_ids``, as
    little-endian unsigned 32-bit integers. ``tokenizer_file`` is the path to a file saved by the
    ``tokenizers`` library.

    A null or empty text becomes the single token ``end_id``. Every row is packed, including rows
    with null or duplicate ids. Rows with the same id and text are distinguished by a 0-based
    ``copy`` index and assigned to groups independently. Pieces of equal length are packed in a
    seeded random order.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    has_null_or_duplicate_ids = F.count("*") > F.count_distinct("doc_id")
    if texts.select(has_null_or_duplicate_ids).first()[0]:
        copy_index = F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        numbered = (
            texts.groupBy("doc_id", "text")
            .count()
            .withColumn("copy", copy_index)
            .drop("count")
        )
    else:
        numbered = texts.withColumn("copy", F.lit(0).cast("long"))
    n_bytes = texts.select(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_groups = math.ceil(n_bytes / group_bytes)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_groups / _GROUPS_PER_TASK), min(n_groups, n_cores))
    tokenizer = BatchTokenizer(
        spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group.sort_by("lot"), tokenizer, end_id, sequence_length)

    hashed = numbered.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "copy", "text")
    )
    hashed = hashed.withColumn("group", F.pmod("lot", F.lit(n_groups)))
    groups = hashed.repartition(n_tasks, "group").groupBy("group")
    return groups.applyInArrow(pack_group, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and padded ``token_ids``.

    ``offsets`` lists the start offset of each piece, for masking attention between documents.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, padded.alias("token_ids")
    )


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign each item, longest first, to the first bin it fits, and return the bins and offsets.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so finding a bin and updating the tree both take logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length, node = lengths[item], 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while (
            node > 1
            and (max_free := max(free_space[node], free_space[node ^ 1]))
            < free_space[node // 2]
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _pack_group(
    group: pa.Table, tokenizer: BatchTokenizer, end_id: int, capacity: int
) -> pa.Table:
    release_memory()
    token_ids, doc_tokens = tokenizer.encode(group["text"].combine_chunks(), end_id)
    release_memory()
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(group)), n_pieces)
    starts = concat_ranges(0, n_pieces) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    bins, offsets = first_fit_decreasing(lengths.tolist(), capacity)
    columns = [
        group["doc_id"].take(doc_indices),
        group["copy"].take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        (group["group"][0].as_py() << 32) + np.array(bins),
        offsets,
        [
            ids.tobytes()
            for ids in np.split(token_ids, lengths_to_offsets(lengths)[1:-1])
        ],
    ]
    return pa.table(columns, schema=_PIECE_SCHEMA)

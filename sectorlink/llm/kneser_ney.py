"""A byte-level interpolated modified Kneser-Ney language model for UTF-8 text.

Byte n-grams need no tokenizer, work for any script, and limit each context to 256 continuations,
which avoids hot keys. Spark counts every n-gram in the corpus and estimates the model (Chen and
Goodman, "An empirical study of smoothing techniques for language modeling", 1998). Every n-gram is
stored.

The model is sharded, and each shard holds a sorted array of n-gram hashes and a parallel array of
weights. It is never broadcast or collected: each block of documents sends lookup requests for its
distinct n-grams to the shards.

Back-off factors are folded into the weights (Heafield et al., "Language model rest costs and
space-efficient storage", 2012). The log-probability of a text is then the sum, over its positions,
of the weight of the longest known n-gram ending at each position. N-grams are sharded by their last
two bytes, so all candidates for a position are in the same shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sectorlink.llm.arrays import run_length_encode, positions_by_key, hash_int64
from sectorlink.llm.tasks import checkpoint, chunked_text_udf, release_memory
from sectorlink.llm.words import iter_chunk_slices, iter_text_chunks, to_utf8_bytes
from sectorlink.operators.columns import union_by_name

# This byte never occurs in UTF-8, so it is used to pad both ends of every text.
_BOUNDARY = b"\xff"
_CHUNK_BYTES = 4 << 20
_CHUNKS_PER_COUNT = 8
_BLOCKS_PER_LOOKUP_TASK = 4
_SHARD_KEY_BITS = 16

# Fallback discounts for counts 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = 0.5, 1.0, 1.5

_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "hashes": pa.binary(), "weights": pa.binary()}
)
_REQUEST_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "grams": pa.binary()}
)
_RESPONSE_SCHEMA = _REQUEST_SCHEMA.append(pa.field("weights", pa.binary()))


class LanguageModel(NamedTuple):
    """A DataFrame of ``shard``, ``hashes`` and ``weights``, plus the metadata to query it."""

    shards: DataFrame
    n_shards: int
    order: int


def train_model(
    docs: DataFrame,
    order: int = 5,
    min_count: int = 2,
    ngrams_per_shard: int = 1 << 16,
    only: Callable[[pa.Array], np.ndarray] | None = None,
) -> LanguageModel:
    """Train a model on each row's full ``text``, with about ``ngrams_per_shard`` n-grams per shard.

    N-grams that occur fewer than ``min_count`` times are fully discounted. Otherwise the model
    would memorize gibberish and give it the lowest perplexity when scoring the training corpus.

    ``only`` returns a boolean mask selecting which texts in a chunk to count. It runs inside the
    counting task because a separate upstream Python filter would need a second worker.

    Null texts are treated as empty, and duplicates are counted each time. Empty input produces a
    uniform distribution over bytes.
    """
    if not 2 <= order <= 6:
        raise ValueError("The order must be from 2 to 6")
    count_fn = partial(_count_ngrams, order=order, only=only)
    partial_counts = docs.select("text").mapInArrow(count_fn, "gram bigint, n bigint")
    highest_order = checkpoint(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    )
    counts = checkpoint(_with_continuation_counts(highest_order, order))
    counts_of_counts = (
        counts.groupBy("length", F.least("n", F.lit(5))).count().collect()
    )
    frequencies = {(length, n): n_grams for length, n, n_grams in counts_of_counts}
    discounts = [
        _estimate_discounts([frequencies.get((length, n), 0) for n in range(1, 5)])
        for length in range(1, order + 1)
    ]
    weights = _interpolate_weights(
        checkpoint(_apply_discounts(counts, discounts, min_count)), order
    )
    # Use an odd shard count so that the shard id depends on both of the last two bytes.
    n_shards = math.ceil(sum(frequencies.values()) / ngrams_per_shard) | 1
    suffix_shard = F.array(F.col("gram") % (1 << 16) % n_shards)
    shard_ids = F.when(F.col("length") >= 2, suffix_shard).otherwise(
        F.sequence(F.lit(0), F.lit(n_shards - 1))
    )
    by_shard = weights.withColumn("shard", F.explode(shard_ids)).groupBy("shard")
    shards = checkpoint(
        by_shard.applyInArrow(_sort_shard, from_arrow_schema(_SHARD_SCHEMA))
    )
    return LanguageModel(shards, n_shards, order)


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[Column | str],
    block_bytes: int = 24 << 20,
) -> DataFrame:
    """Return each row's ``passthrough_cols`` and the per-byte ``perplexity`` of its ``text``.

    The end-of-text boundary is also scored, so null and empty texts still get a perplexity. Texts
    are compressed and shuffled once into blocks of about ``block_bytes``.
    """
    n_shards, order = model.n_shards, model.order
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + order
    n_blocks = math.ceil((docs.select(F.sum(size)).first()[0] or 1) / block_bytes)
    compressed = chunked_text_udf(_compress, pa.binary())("text")
    compressed_docs = docs.select(
        F.struct(*passthrough_cols).alias("carried"), compressed.alias("packed")
    )
    block_id = F.pmod(F.xxhash64("carried", "packed"), F.lit(n_blocks))
    blocks = (
        compressed_docs.withColumn("block", block_id)
        .repartition("block")
        .groupBy("block")
    )

    def build_requests(texts: pa.Table) -> pa.Table:
        release_memory()
        return _build_lookup_requests(texts, order, n_shards)

    def serve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        return _serve_lookup_requests(requests, shard, order)

    def score_texts(texts: pa.Table, responses: pa.Table) -> pa.Table:
        release_memory()
        return _score_block(texts, responses, order)

    # Every block queries every shard, so replicate the shards as the number of blocks grows.
    n_replicas = math.ceil(n_blocks / (_BLOCKS_PER_LOOKUP_TASK * n_shards))
    replicas = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1).cast("long")))
    shards = model.shards.withColumn("replica", replicas).groupBy("shard", "replica")
    requests = blocks.applyInArrow(build_requests, from_arrow_schema(_REQUEST_SCHEMA))
    requests = requests.withColumn("replica", F.col("block") % n_replicas)
    cogrouped = requests.groupBy("shard", "replica").cogroup(shards)
    responses = cogrouped.applyInArrow(
        serve_requests, from_arrow_schema(_RESPONSE_SCHEMA)
    ).groupBy("block")
    schema = compressed_docs.select("carried").schema.add("perplexity", "double")
    return (
        blocks.cogroup(responses)
        .applyInArrow(score_texts, schema)
        .select("carried.*", "perplexity")
    )


def _with_continuation_counts(highest_order: DataFrame, order: int) -> DataFrame:
    """Add all lower-order n-grams with their continuation counts (distinct preceding bytes)."""
    levels = [
        highest_order.withColumns({"occurrences": F.col("n"), "length": F.lit(order)})
    ]
    aggregations = F.count("*").alias("n"), F.sum("occurrences").alias("occurrences")
    for length in range(order - 1, 0, -1):
        suffixes = levels[-1].groupBy((F.col("gram") % (1 << 8 * length)).alias("gram"))
        levels.append(suffixes.agg(*aggregations, F.lit(length).alias("length")))
    return union_by_name(levels)


def _estimate_discounts(frequencies: Sequence[int]) -> Sequence[float]:
    """Estimate the three discounts from the number of n-grams with counts 1, 2, 3 and 4."""
    if not all(frequencies):
        return _DEFAULT_DISCOUNTS
    scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = [
        n - (n + 1) * scale * frequencies[n] / frequencies[n - 1] for n in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _apply_discounts(
    counts: DataFrame, discounts: Sequence[Sequence[float]], min_count: int
) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and back-off factor (``spare``)."""
    discount_table = F.array(
        *(F.lit(list(order_discounts)) for order_discounts in discounts)
    )
    discount = discount_table[F.col("length") - 1][
        F.least("n", F.lit(3)).cast("int") - 1
    ]
    discount = F.when(F.col("occurrences") >= min_count, discount).otherwise(F.col("n"))
    context_window = Window.partitionBy("length", "context")
    total = F.sum("n").over(context_window)
    return counts.withColumn("context", F.shiftright("gram", 8)).select(
        "length",
        "gram",
        "context",
        ((F.col("n") - discount) / total).alias("own"),
        (F.sum(discount).over(context_window) / total).alias("spare"),
    )


def _interpolate_weights(discounted: DataFrame, order: int) -> DataFrame:
    """Interpolate probabilities from the lowest order up and fold in the back-off factors.

    Each weight includes the back-off factors of the n-gram's suffixes, as if the next byte backed
    off completely, and cancels out those of its context. The row of length 0 represents bytes not
    seen in the corpus.
    """
    spark = discounted.sparkSession

    def filter_by_length(length: int) -> DataFrame:
        return discounted.where(F.col("length") == length)

    unseen_weight = F.log(F.coalesce(F.max("spare"), F.lit(1.0)) / 256).alias("weight")
    weights = [
        filter_by_length(1).select(
            F.lit(0).alias("length"), F.lit(0).alias("gram"), unseen_weight
        )
    ]
    lower_order = spark.range(1).selectExpr(
        "id as suffix", "1d / 256 as lower", "0d as lower_charge"
    )
    for length in range(1, order + 1):
        backoffs = (
            filter_by_length(length + 1)
            .groupBy("context")
            .agg(F.max("spare"))
            .toDF("gram", "onward")
        )
        level = filter_by_length(length).withColumn(
            "suffix", F.col("gram") % (1 << 8 * (length - 1))
        )
        level = level.join(lower_order, "suffix")
        backoff_term = F.col("lower_charge") - (F.log("spare") if length > 1 else 0.0)
        if length < order:
            level = level.join(backoffs, "gram", "left")
            backoff_term += F.coalesce(F.log("onward"), F.lit(0.0))
        probability = F.col("own") + F.col("spare") * F.col("lower")
        weight = (F.log(probability) + backoff_term).alias("weight")
        weights.append(level.select("length", "gram", weight))
        lower_order = level.select("gram", probability, backoff_term).toDF(
            *lower_order.columns
        )
    return union_by_name(weights)


def _extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return the integer-encoded n-gram ending at each text byte and trailing boundary byte."""
    stream = (_BOUNDARY * (order - 1)).join([b"", *texts, bytes(8 - order)])
    ngrams = np.ndarray(len(stream) - 7, ">u8", stream, strides=(1,)).astype(np.uint64)
    ngrams >>= 64 - 8 * order
    return ngrams


def _hash_ngrams(ngrams: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return hash_int64(ngrams.astype(np.int64) << 8 | lengths)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch],
    order: int,
    only: Callable[[pa.Array], np.ndarray] | None,
) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_chunks(batches, _CHUNK_BYTES * _CHUNKS_PER_COUNT):
        if only is not None:
            rows = rows.filter(
                np.concatenate(
                    [only(chunk["text"]) for chunk in iter_text_chunks([rows])]
                )
            )
        if not len(rows):
            continue
        chunk_counts = [
            run_length_encode(
                np.sort(_extract_ngrams(to_utf8_bytes(chunk["text"]), order))
            )
            for chunk in iter_text_chunks([rows], _CHUNK_BYTES)
        ]
        ngrams, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
        unique_ngrams, inverse = np.unique(ngrams.view(np.int64), return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        yield pa.record_batch({"gram": unique_ngrams, "n": totals})
        release_memory()


def _sort_shard(rows: pa.Table) -> pa.Table:
    hashes = _hash_ngrams(rows["gram"].to_numpy(), rows["length"].to_numpy())
    sort_indices = np.argsort(hashes)
    weights = rows["weight"].to_numpy().astype(np.float32)
    columns = [
        rows["shard"][:1],
        [hashes[sort_indices].tobytes()],
        [weights[sort_indices].tobytes()],
    ]
    return pa.table(columns, schema=_SHARD_SCHEMA)


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(1).compress, to_utf8_bytes(texts)), pa.binary()
    )


def _decompress_block(block: pa.Table) -> Iterator[list[bytes]]:
    frames = block["packed"].to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    for chunk_slice in iter_chunk_slices(
        list(map(zstandard.frame_content_size, frames)), _CHUNK_BYTES
    ):
        yield list(map(decompress, frames[chunk_slice]))


def _concat_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _build_lookup_requests(block: pa.Table, order: int, n_shards: int) -> pa.Table:
    chunk_ngrams = [
        run_length_encode(np.sort(_extract_ngrams(texts, order)))[0]
        for texts in _decompress_block(block)
    ]
    ngrams, _ = run_length_encode(np.sort(np.concatenate(chunk_ngrams)))
    requests = [
        {
            "block": block["block"][0].as_py(),
            "shard": shard,
            "grams": ngrams[positions].tobytes(),
        }
        for shard, positions in positions_by_key(ngrams % (1 << 16) % n_shards)
    ]
    return pa.Table.from_pylist(requests, _REQUEST_SCHEMA)


def _serve_lookup_requests(requests: pa.Table, shard: pa.Table, order: int) -> pa.Table:
    hashes = _concat_to_numpy(shard["hashes"], np.uint64)
    weights = _concat_to_numpy(shard["weights"], np.float32)
    responses = [
        _look_up_weights(
            np.frombuffer(ngrams, np.uint64), order, hashes, weights
        ).tobytes()
        for ngrams in requests["grams"].to_pylist()
    ]
    return pa.table(
        [*requests.select(_REQUEST_SCHEMA.names).columns, responses],
        schema=_RESPONSE_SCHEMA,
    )


def _look_up_weights(
    ngrams: np.ndarray, order: int, hashes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Binary search the shard for the weight of each n-gram's longest stored suffix."""
    result = np.empty(len(ngrams), np.float32)
    pending = np.arange(len(ngrams))
    for length in range(order, -1, -1):
        suffix_hashes = _hash_ngrams(ngrams[pending] % (1 << 8 * length), length)
        indices = np.searchsorted(hashes, suffix_hashes).clip(max=len(hashes) - 1)
        result[pending] = weights[indices]
        pending = pending[hashes[indices] != suffix_hashes]
    return result


def _score_block(block: pa.Table, responses: pa.Table, order: int) -> pa.Table:
    lookup_keys = _concat_to_numpy(responses["grams"], np.uint64)
    weights = _concat_to_numpy(responses["weights"], np.float32)
    sort_indices = np.argsort(lookup_keys)
    lookup_keys = lookup_keys[sort_indices]
    weights = weights[sort_indices]
    mean_log_probs = []
    for texts in _decompress_block(block):
        lengths = np.array([len(text) + order - 1 for text in texts])
        # Tag each n-gram with its text index and sort, so each distinct n-gram is looked up once.
        tagged = _extract_ngrams(texts, order) << _SHARD_KEY_BITS
        tagged |= np.repeat(np.arange(len(texts), dtype=np.uint16), lengths)
        tagged.sort()
        ngrams, counts = run_length_encode(tagged >> _SHARD_KEY_BITS)
        ngram_weights = np.repeat(weights[np.searchsorted(lookup_keys, ngrams)], counts)
        mean_log_probs.append(
            np.bincount(tagged.astype(np.uint16), ngram_weights) / lengths
        )
    return pa.table(
        {
            "carried": block["carried"],
            "perplexity": np.exp(-np.concatenate(mean_log_probs)),
        }
    )

"""Zstandard-compressed sorted runs of linked token id pairs, and the task-level operations on them.

A run holds the (pair, document, link count) records for one block of documents and one radix (the
low bits of the B id). It is sorted by B id, A id and document, and has two parts: ``tally`` holds
each distinct pair with its total count, and ``postings`` breaks that count down by document.
"""

import heapq
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from sectorlink.llm.arrays import run_length_encode, lengths_to_offsets, run_sums
from sectorlink.llm.token_links import ID_BITS
from sectorlink.llm.words import CHUNK_TEXTS

_DOC_INDEX_BITS = (CHUNK_TEXTS - 1).bit_length()
_RADIX_SHIFT = 2 * ID_BITS + _DOC_INDEX_BITS

MAX_RADIX_BITS = 64 - _RADIX_SHIFT


def compress_columns(*columns: np.ndarray) -> list[bytes]:
    """Compress columns of non-negative integers, first grouping their bytes by significance."""
    frames = []
    for column in columns:
        width = np.min_scalar_type(int(column.max(initial=0))).itemsize
        byte_planes = column.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        frames.append(
            zstandard.compress(bytes([width]) + byte_planes.tobytes(), level=1)
        )
    return frames


def decompress_columns(frames: Sequence[bytes]) -> list[np.ndarray]:
    """Decompress the frames produced by ``compress_columns``."""
    columns = []
    for frame in map(zstandard.decompress, frames):
        byte_planes = np.frombuffer(frame, np.uint8, offset=1).reshape(frame[0], -1)
        columns.append(
            byte_planes.T.copy().view(f"<u{frame[0]}").ravel().astype(np.int64)
        )
    return columns


def build_spill_runs(links: pa.ListArray, radix_bits: int) -> Iterator[dict]:
    """Partition the links of a document block by radix, yielding one run per non-empty radix."""
    pairs = links.values.to_numpy()
    keys = (pairs >> ID_BITS & (1 << radix_bits) - 1) << _RADIX_SHIFT
    keys |= pairs << _DOC_INDEX_BITS
    keys |= np.repeat(np.arange(len(links), dtype=np.uint64), np.diff(links.offsets))
    keys.sort()
    bounds = np.searchsorted(
        keys, np.arange(1, 1 << radix_bits, dtype=np.uint64) << _RADIX_SHIFT
    )
    for radix, radix_keys in enumerate(np.split(keys, bounds)):
        if len(radix_keys):
            records, n_links = run_length_encode(radix_keys & (1 << _RADIX_SHIFT) - 1)
            distinct_pairs, n_records = run_length_encode(records >> _DOC_INDEX_BITS)
            yield {
                "radix": radix,
                "tally": compress_columns(
                    distinct_pairs, run_sums(n_links, lengths_to_offsets(n_records))
                ),
                "postings": compress_columns(
                    n_records, records & (1 << _DOC_INDEX_BITS) - 1, n_links
                ),
            }


def merge_pair_counts(partial_counts: Iterable[Sequence[bytes]]) -> list[bytes]:
    """Combine sorted pair counts with a k-way heap merge, summing the counts of equal pairs."""
    pairs = array("q")
    counts = array("q")
    previous_pair = None
    streams = (
        zip(*map(memoryview, decompress_columns(frames)), strict=True)
        for frames in partial_counts
    )
    for pair, count in heapq.merge(*streams):
        if pair == previous_pair:
            counts[-1] += count
        else:
            pairs.append(previous_pair := pair)
            counts.append(count)
    return compress_columns(np.asarray(pairs), np.asarray(counts))


def score_pairs(
    total_counts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a radix's pairs, their total counts, and a mask of the most frequent pairs per B id.

    Pairs with the same B id are contiguous, so each maximum is taken over a single slice.
    """
    pairs, counts = decompress_columns(total_counts)
    _, group_sizes = run_length_encode(pairs >> ID_BITS)
    max_counts = np.maximum.reduceat(counts, lengths_to_offsets(group_sizes)[:-1])
    return pairs, counts, counts == np.repeat(max_counts, group_sizes)


def compute_document_sums(
    total_counts: Sequence[bytes], runs: Iterable[dict]
) -> Iterator[list[bytes]]:
    """Look up each run's pairs in the total counts and yield its compressed per-document sums.

    The two sums are the number of links whose pair is the most frequent for its B id, and the sum
    of the corpus-wide counts of all links.
    """
    pairs, counts, is_best = score_pairs(total_counts)
    for run in runs:
        n_records, doc_indices, n_links = decompress_columns(run["postings"])
        pair_indices = np.repeat(
            np.searchsorted(pairs, decompress_columns(run["tally"])[0]), n_records
        )
        sums = np.zeros((2, doc_indices.max() + 1), np.int64)
        np.add.at(sums[0], doc_indices, n_links * is_best[pair_indices])
        np.add.at(sums[1], doc_indices, n_links * counts[pair_indices])
        yield compress_columns(*sums)

"""Word shingle sets, and exact pairwise Jaccard comparison of a bounded number of sets."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sectorlink.llm.arrays import hash_runs, is_run_start, lengths_to_offsets, run_sums
from sectorlink.llm.words import TokenizedTexts, to_utf8_bytes

_COLUMNS_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or
    none if it is empty.
    """
    words = TokenizedTexts([text.lower() for text in to_utf8_bytes(texts)])
    _, hashes = words.windows(width)
    n_shingles = np.maximum(words.counts - width + 1, 0)
    is_short = (words.counts > 0) & (n_shingles == 0)
    if is_short.any():
        short_texts = TokenizedTexts(
            [text.lower() for text in to_utf8_bytes(texts.filter(is_short))]
        )
        short_hashes = hash_runs(
            short_texts.hashes(), short_texts.offsets[:-1], short_texts.counts
        )
        hashes = np.insert(
            hashes, lengths_to_offsets(n_shingles)[:-1][is_short], short_hashes
        )
    offsets = lengths_to_offsets(n_shingles + is_short)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = is_run_start(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    return hashes[is_first], lengths_to_offsets(run_sums(is_first, offsets))


def cluster_similar_sets(sets: Sequence[np.ndarray], min_percent: int) -> np.ndarray:
    """Label each set with the smallest index in its connected component of the similarity graph."""
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _intersection_sizes(np.concatenate(sets), sizes)
    is_similar = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    labels = np.arange(len(sets))
    while True:
        new_labels = np.minimum(
            labels, np.where(is_similar, labels, len(sets)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]


def _intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    The matrix has one row per set and one column per shingle that occurs in multiple sets.
    """
    order = np.argsort(hashes, kind="stable")
    is_first = is_run_start(hashes[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    column_indices = np.cumsum(is_first[is_shared]) - 1
    n_columns = column_indices.max(initial=-1) + 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        end = min(start + _COLUMNS_PER_PRODUCT, n_columns)
        block = slice(*np.searchsorted(column_indices, [start, end]))
        incidence = np.zeros((len(sizes), end - start), np.float32)
        incidence[set_indices[block], column_indices[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps

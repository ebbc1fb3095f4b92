"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Sets are bucketed into size bands wide enough that similar sets fall in the same or adjacent bands.
A pair is assigned to the band of its smaller set, which bounds the Hamming distance k between the
two shingle sets. Each set therefore gets signatures for both its own band and the one below.

For each band, the shingle hash space is split into n partitions of three cells each. Every
combination of two cells in a partition yields a signature: a hash of the set's shingles in those
cells. The first difference in a partition changes two of its signatures, and a second is needed to
change the third. A similar pair thus shares at least 2n - k signatures, and n is chosen to keep
that number positive.
"""

from itertools import combinations

import numpy as np

from sectorlink.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    hash_int64,
)

# The low bits of a signature store its band index.
BAND_BITS = 8

_NUM_CELLS = 3
_CELL_COMBINATIONS = list(combinations(range(_NUM_CELLS), _NUM_CELLS - 1))

# Use enough partitions that a pair shares one extra signature per this many allowed differences.
_DIFFERENCES_PER_SPARE = 5
_MAX_SET_SIZE = 1 << 31


class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``min_percent`` percent.

    ``spares`` holds, for each band, the number of signatures a set can safely drop. If every set
    drops that many from the start of one global ordering, a similar pair still retains its last
    shared signature.
    """

    def __init__(self, min_percent: int):
        if not 0 < min_percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent")
        max_sizes = [0]
        while max_sizes[-1] < _MAX_SET_SIZE:
            max_sizes.append((max_sizes[-1] + 1) * 100 // min(min_percent, 90))
        self._largest = np.array(max_sizes)
        max_distances = self._largest * (100 - min_percent) // min_percent
        padded_distances = max_distances + max_distances // _DIFFERENCES_PER_SPARE
        # Bands that allow no differences only match identical sets, which need no signatures.
        self._n_parts = np.where(max_distances > 0, padded_distances // 2 + 1, 0)
        self.spares = np.maximum(2 * self._n_parts - max_distances - 1, 0).tolist()

    def signatures(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures of the given sorted hash sets, and each signature's set index."""
        sizes = np.diff(offsets)
        signatures = []
        set_indices = []
        high_bits = (hashes >> 33).view(np.int64)
        size_bands = np.searchsorted(self._largest, sizes)
        for bands in (size_bands, np.maximum(size_bands - 1, 0)):
            n_partitions = self._n_parts[bands]
            n_cells = _NUM_CELLS * n_partitions
            cell_offsets = lengths_to_offsets(n_cells)
            set_cell_counts = np.repeat(n_cells, sizes)
            cell_indices = np.repeat(cell_offsets[:-1], sizes) + (
                high_bits * set_cell_counts >> 31
            )
            cell_sizes = np.bincount(
                cell_indices[set_cell_counts > 0], minlength=cell_offsets[-1]
            )
            cell_sums = run_sums(
                hashes[set_cell_counts > 0], lengths_to_offsets(cell_sizes)
            ).reshape(-1, _NUM_CELLS)
            pair_sums = np.column_stack(
                [cell_sums[:, a] + cell_sums[:, b] for a, b in _CELL_COMBINATIONS]
            )
            positions = concat_ranges(0, len(_CELL_COMBINATIONS) * n_partitions)
            set_indices.append(
                np.repeat(np.arange(len(sizes)), len(_CELL_COMBINATIONS) * n_partitions)
            )
            digests = hash_int64(pair_sums.ravel() + hash_int64(positions))
            signatures.append(
                digests << BAND_BITS | bands.astype(np.uint8)[set_indices[-1]]
            )
        return np.concatenate(signatures), np.concatenate(set_indices)

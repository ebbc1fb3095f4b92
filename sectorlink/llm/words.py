"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sectorlink.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, hash_int64

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limits on how much text a task processes at once. An oversized text gets its own chunk, unsplit.
CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1 << 16

_LONG_WORD_BYTES = 64
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_chunk_slices(
    sizes: Sequence[int], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that group texts of the given sizes into consecutive chunks."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + CHUNK_TEXTS)
        yield slice(start, end)
        start = end


def get_text_byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            get_text_byte_lengths(batch["text"]), chunk_bytes
        ):
            yield batch[row_slice]


class TokenizedTexts:
    """The words of a batch of texts, stored as byte ranges in a shared buffer.

    Text ``t`` starts at byte ``text_starts[t]`` and contains the words from ``offsets[t]`` up to
    ``offsets[t + 1]``. Every text is followed by a newline.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.buffer = b"\n".join([b"", *texts, b"\n" * 8])
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        is_whitespace = (self.bytes == 0x20) | (self.bytes - 0x09 <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = np.clip(self.ends - self.starts, None, max_bytes)
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
        pending = slice(None)
        for byte_offset in range(0, min(lengths.max(initial=0), _LONG_WORD_BYTES), 8):
            block = uint64_view[self.starts[pending] + byte_offset]
            block &= _PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - byte_offset, 8)]
            hashes[pending] = hash_int64(hashes[pending] ^ block)
            pending = np.flatnonzero(lengths > byte_offset + 8)
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            start = self.starts[i]
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.buffer[start : start + lengths[i]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a single text."""
        hashes = self.hashes()
        n_windows = max(len(hashes) - width + 1, 0)
        window_hashes = hashes[:n_windows].copy()
        for offset in range(1, width):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += hashes[offset : offset + n_windows]
        text_indices = self.owners()
        window_starts = np.flatnonzero(
            text_indices[:n_windows] == text_indices[width - 1 :]
        )
        return window_starts, hash_int64(window_hashes[window_starts])

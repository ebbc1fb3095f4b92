"""Batch tokenization that encodes each distinct word only once when the tokenizer allows it."""

from array import array
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast
from tokenizers import Tokenizer

_CACHE_BYTES = 24 << 20
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PUNCTUATION = '.,;:!?")]#*$%&|'
_PROBE_TEXT = (
    f" One two,\tthree!?\n\n4  five's\x0bsix\x0c(seven)\r\n{_LETTERS}{_PUNCTUATION} "
    + " ".join(f"{letter}e{mark}" for letter in _LETTERS for mark in _PUNCTUATION)
)


class BatchTokenizer:
    """Wrapper for a ``tokenizers`` tokenizer, lazily loaded from its broadcast definition.

    A probe text checks whether the tokenizer drops whitespace and splits off punctuation. If so, a
    text's token IDs are the concatenated IDs of its words, which are served from a bounded cache.
    This is many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: Broadcast):
        self._definition = definition
        self._heads = SubwordCache()
        self._tails = SubwordCache()

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text counts, appending ``eos_id`` to each non-null text."""
        encoded = self.token_lists(texts)
        ids = encoded.values.to_numpy()
        counts = np.diff(encoded.offsets).astype(np.int64)
        return (
            np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False),
            counts + 1,
        )

    def token_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each non-null text."""
        return self._by_word(texts) if self._splits_words else self._whole(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_words(self) -> bool:
        if self._tokenizer.normalizer is None or self._tokenizer.pre_tokenizer is None:
            return False
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])

    @cached_property
    def _encode_letters(self) -> Callable[[str], bytes]:
        """Encoder for Latin letters, where normalization and pre-tokenization reduce to a lookup."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        char_map = {
            ord(c): "".join(part for part, _ in pre_tokenize(normalize(c)))
            for c in _LETTERS
        }
        return lambda letters: self._encode_word(letters.translate(char_map))

    def _encode_word(self, word: str) -> bytes:
        return array(
            "I", [token.id for token in self._tokenizer.model.tokenize(word)]
        ).tobytes()

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        return _encode_each(texts, self._encode_text)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        return concat_part_ids(
            self._words(words.dictionary), words.indices, word_lists.offsets
        )

    def _words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a head of letters and a tail of trailing punctuation.

        A word that does not match this pattern has an empty head and is encoded whole as the tail.
        """
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        is_splittable = pc.equal(
            pc.binary_join_element_wise(letters, punctuation, ""), words
        )
        heads = pc.if_else(is_splittable, letters, "").dictionary_encode()
        tails = pc.if_else(is_splittable, punctuation, words).dictionary_encode()
        head_ids = self._heads.look_up(heads.dictionary, self._encode_letters)
        tail_ids = self._tails.look_up(tails.dictionary, self._encode_text)
        index_pairs = np.column_stack(
            [heads.indices, tails.indices.to_numpy() + len(head_ids)]
        )
        part_ids = pa.concat_arrays([head_ids, tail_ids])
        return concat_part_ids(
            part_ids, index_pairs.ravel(), np.arange(0, index_pairs.size + 1, 2)
        )


class SubwordCache:
    """Bounded cache of token IDs by word part, with no eviction.

    Entries are stored in Arrow arrays, which use a fraction of the memory of a dict.
    """

    def __init__(self):
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def look_up(self, parts: pa.Array, encode: Callable[[str], bytes]) -> pa.ListArray:
        """Return the token IDs of distinct ``parts``. Misses are encoded, and cached if they fit."""
        match_indices = pc.index_in(self._parts, parts)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(parts)), hit_indices)
        new_parts = parts.take(miss_indices)
        new_ids = _encode_each(new_parts, encode)
        all_ids = pa.concat_arrays(
            [self._ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            sum(arr.nbytes for arr in (self._parts, self._ids, new_parts, new_ids))
            < _CACHE_BYTES
        ):
            self._parts = pa.concat_arrays([self._parts, new_parts])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def _encode_each(texts: pa.Array, encode: Callable[[str], bytes]) -> pa.ListArray:
    ids, byte_offsets = bytearray(), array("q", [0])
    for text in texts.to_numpy(False):
        ids += encode(text)
        byte_offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.asarray(byte_offsets) // 4, np.frombuffer(ids, np.uint32)
    )


def concat_part_ids(
    part_ids: pa.ListArray, indices: ArrayLike, offsets: ArrayLike
) -> pa.ListArray:
    """Gather ``part_ids`` by ``indices`` and concatenate them per text, as delimited by ``offsets``."""
    gathered = part_ids.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)

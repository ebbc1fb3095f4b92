"""Encode a corpus to token ids and decode it, matching the output of the ``tokenizers`` library.

The library is only used for normalization and pre-tokenization. Token ids come from
``PrefixEncoder`` and are cached per distinct word within a task. There is no shuffle, and only the
tokenizer file is broadcast.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sectorlink.llm.arrays import lengths_to_offsets, run_sums
from sectorlink.llm.prefix_encoder import PrefixEncoder
from sectorlink.llm.tasks import chunked_text_udf, release_memory
from sectorlink.llm.tokenizer import BatchTokenizer
from sectorlink.llm.words import iter_text_chunks, get_text_byte_lengths, to_utf8_bytes

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

_CHUNK_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1 << 17
_MAX_CACHED_WORD_LENGTH = 64
_MODEL_OPTIONS = "dropout", "continuing_subword_prefix", "ignore_merges"
_TOKEN_OPTIONS = "single_word", "lstrip", "rstrip", "normalized"


class BpeCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Token ids are stored in binary columns as little-endian unsigned 32-bit integers. Texts are
    never truncated or padded, and special tokens are only emitted where their strings appear in the
    text. Files with other options that would change the ids are rejected.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = Path(tokenizer_file).read_bytes()
        _check_supported(json.loads(definition))
        self._tokenizer = _PrefixTokenizer(spark.sparkContext.broadcast(definition))

    def encode_documents(self, docs_df: DataFrame) -> DataFrame:
        """Encode each row's full ``text``, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

        Null or empty text has no tokens. Every row is kept, even with a null or duplicate id.
        """
        tokenizer = self._tokenizer

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
                ids = tokenizer.token_lists(chunk["text"])
                columns = [
                    chunk["doc_id"],
                    ids.value_lengths().cast(pa.int64()),
                    _as_binary(ids),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "n_tokens", "token_ids"]
                )
            release_memory()

        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), F.nvl("text", F.lit("")).alias("text")
        )
        return texts_df.mapInArrow(
            encode_batches, "doc_id bigint, n_tokens bigint, token_ids binary"
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids to text, keeping special tokens and skipping unknown ids. Null becomes empty.

        If the file defines no decoder, the vocabulary entries are joined with spaces. With the
        byte-level decoder, invalid UTF-8 bytes become replacement characters.
        """
        return chunked_text_udf(self._tokenizer.decode, pa.string())(token_ids)


def entry_bytes(entry: str) -> bytes:
    """Return the raw bytes that a byte-level vocabulary entry represents."""
    if _CODE_POINT_TO_BYTE.keys() >= set(map(ord, entry)):
        return entry.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    return entry.encode()


class _PrefixTokenizer(BatchTokenizer):
    """A ``BatchTokenizer`` that uses ``PrefixEncoder`` instead of the library's merge loop."""

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode an array of binary-packed token id sequences to strings."""
        byte_lengths = get_text_byte_lengths(token_ids)
        if (byte_lengths % 4).any():
            raise ValueError("Token ids take four bytes each")
        entries, separator = self._decoding
        ids = np.minimum(
            np.frombuffer(b"".join(to_utf8_bytes(token_ids)), "<u4"), len(entries) - 1
        )
        is_known = entries.is_valid().to_numpy(False)[ids]
        offsets = lengths_to_offsets(
            run_sums(is_known, lengths_to_offsets(byte_lengths // 4))
        )
        tokens = pa.ListArray.from_arrays(offsets, entries.take(ids[is_known]))
        joined = pc.binary_join(tokens, separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _settings(self) -> dict:
        return json.loads(self._definition.value)

    @cached_property
    def _decoding(self) -> tuple[pa.Array, bytes]:
        """The id-to-bytes lookup array, ending in a null sentinel, and the token separator."""
        settings = self._settings()
        entries = {
            token_id: entry for entry, token_id in settings["model"]["vocab"].items()
        }
        entries |= {token["id"]: token["content"] for token in settings["added_tokens"]}
        to_bytes, separator = (
            (entry_bytes, b"") if settings["decoder"] else (str.encode, b" ")
        )
        token_bytes = [
            to_bytes(entries[i]) if i in entries else None
            for i in range(max(entries) + 2)
        ]
        return pa.array(token_bytes, pa.binary()), separator

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        return Tokenizer.from_str(json.dumps(self._settings() | empty_model))

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        model = self._settings()["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = list(map(chr, _CODE_POINT_TO_BYTE))
        return PrefixEncoder(
            model["vocab"], merges, alphabet, model["end_of_word_suffix"] or ""
        )

    @cached_property
    def _added_tokens(self) -> tuple[re.Pattern, dict[str, bytes]]:
        tokens = self._settings()["added_tokens"]
        ids = {
            token["content"]: array("I", [token["id"]]).tobytes() for token in tokens
        }
        longest_first = "|".join(map(re.escape, sorted(ids, key=len, reverse=True)))
        return re.compile(f"({longest_first or '(?!)'})"), ids

    @cached_property
    def _encode_common_word(self) -> Callable[[str], bytes]:
        return lru_cache(_MAX_CACHED_WORDS)(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        return array("I", self._encoder.encode(word)).tobytes()

    def _encode_text(self, text: str) -> bytes:
        pattern, added_ids = self._added_tokens
        return b"".join(
            added_ids.get(part) or self._encode_plain(part)
            for part in pattern.split(text)
        )

    def _encode_plain(self, text: str) -> bytes:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        encode_cached = self._encode_common_word
        encode_uncached = self._encode_word
        words = (
            word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
        return b"".join(
            (
                encode_cached(w)
                if len(w) <= _MAX_CACHED_WORD_LENGTH
                else encode_uncached(w)
            )
            for w in words
        )


def _as_binary(ids: pa.ListArray) -> pa.Array:
    offsets = pc.multiply_checked(ids.offsets, pa.scalar(4, pa.int32()))
    values = pa.py_buffer(ids.values.to_numpy().astype("<u4", copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], values]
    )


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"]
    decoder = settings["decoder"]
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else []
    if model["type"] != "BPE" or not any(step["type"] == "ByteLevel" for step in steps):
        raise ValueError("The tokenizer must be a byte-level BPE")
    unsupported = [name for name in _MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _TOKEN_OPTIONS
        if any(t[name] for t in settings["added_tokens"])
    ]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )

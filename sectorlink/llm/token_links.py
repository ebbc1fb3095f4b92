"""Alignment of two tokenizers' outputs for a batch of texts, based on token byte ranges."""

import re
from array import array
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from sectorlink.functions.text import WHITE_SPACE
from sectorlink.llm.arrays import is_run_start, lengths_to_offsets, run_sums
from sectorlink.llm.bpe import entry_bytes
from sectorlink.llm.tokenizer import SubwordCache, concat_part_ids
from sectorlink.llm.words import get_text_byte_lengths, to_utf8_bytes

# A linked id pair is packed into one integer: the B id in the high bits, the A id in the low bits.
ID_BITS = 20

_PIECE_SPACE = "▁"
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(0x100), [space.encode()[-1] for space in WHITE_SPACE]
)
_CROSSES_SEGMENT_BOUNDARY = re.compile(rb"\S |.\n|\n.", re.DOTALL)
_PROBE_TEXT = " One  two,\n\nthree \t4's\n five  "


class AlignedTexts(NamedTuple):
    """Per-text ``links``, plus ``columns`` holding the counts and serialized alignment groups."""

    links: pa.ListArray
    columns: dict[str, pa.Array]


class _CachedTokenizer:
    """A tokenizer with its token byte strings and a bounded cache of encoded segments."""

    def __init__(
        self, encode: Callable[[str], list[int]], token_bytes: Sequence[bytes]
    ):
        if len(token_bytes) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary can have up to {1 << ID_BITS} tokens")
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self._encode, self._cache = encode, SubwordCache()
        self._widths = get_text_byte_lengths(self.token_bytes)

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each of the given distinct segments."""
        return self._cache.look_up(
            segments, lambda text: array("I", self._encode(text)).tobytes()
        )

    def spells(self, ids: pa.ListArray, segments: pa.Array) -> np.ndarray:
        """Return a mask of the segments whose tokens round-trip to the original bytes."""
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self.token_bytes.take(ids.values)
        )
        return pc.equal(
            pc.binary_join(tokens, b""), segments.cast(pa.binary())
        ).to_numpy(False)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token in a sequence."""
        return np.cumsum(self._widths[ids], dtype=np.int64)


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece model (B), both given as file bytes.

    Both tokenize the text with a leading space. If neither has tokens that span a word and the
    following space or line break, texts are split at those boundaries, and each distinct segment is
    tokenized and aligned only once.
    """

    def __init__(self, tokenizer_json: bytes, sp_model_proto: bytes):
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        vocab_entries = (
            tokenizer.id_to_token(i) or ""
            for i in range(max(tokenizer.get_vocab().values()) + 1)
        )
        self._a = _CachedTokenizer(
            _byte_level_encoder(tokenizer), list(map(entry_bytes, vocab_entries))
        )
        sp_model = SentencePieceProcessor(model_proto=sp_model_proto)
        pieces = [_piece_bytes(sp_model, token) for token in range(len(sp_model))]
        self._cuts_words = (
            _splits_before_spaces(tokenizer)
            and b"".join(pieces[token] for token in sp_model.encode(_PROBE_TEXT[1:]))
            == _PROBE_TEXT.encode()
            and not any(map(_CROSSES_SEGMENT_BOUNDARY.search, pieces))
        )
        self._b = _CachedTokenizer(_piece_encoder(sp_model, self._cuts_words), pieces)
        n_ids = max(len(pieces), len(self._a.token_bytes))
        self._written_ids = pa.array(
            [f"{n}{delimiter}" for n in range(n_ids) for delimiter in ",|;"]
        )

    def align(self, texts: pa.Array) -> AlignedTexts:
        """Align whole texts.

        A text gets no tokens if it is null, empty, or fails to round-trip through either tokenizer.
        """
        segments, offsets = self._segments(texts)
        distinct_segments, indices = segments.dictionary, segments.indices.to_numpy()
        ids_a = self._a.encode(distinct_segments)
        ids_b = self._b.encode(distinct_segments)
        is_lossless = self._a.spells(ids_a, distinct_segments) & self._b.spells(
            ids_b, distinct_segments
        )
        if not is_lossless.all():
            is_valid_text = run_sums(~is_lossless[indices], offsets) == 0
            lengths = np.diff(offsets)
            indices = (
                np.cumsum(is_lossless)[indices[np.repeat(is_valid_text, lengths)]] - 1
            )
            offsets = lengths_to_offsets(lengths * is_valid_text)
            ids_a = ids_a.filter(is_lossless)
            ids_b = ids_b.filter(is_lossless)
        links, n_groups, groups = self._line_up(ids_a, ids_b)
        counts = {
            "n_a": np.diff(ids_a.offsets),
            "n_b": np.diff(ids_b.offsets),
            "n_groups": n_groups,
            "n_links": np.diff(links.offsets),
        }
        columns = {
            name: pa.array(run_sums(n[indices], offsets)) for name, n in counts.items()
        }
        columns["groups"] = pc.ascii_rtrim(
            _join_runs(groups.take(indices), offsets), ";"
        )
        return AlignedTexts(concat_part_ids(links, indices, offsets), columns)

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Prefix texts with a space and split them, returning the segments and per-text offsets."""
        prefixed_texts = [text and b" " + text for text in to_utf8_bytes(texts)]
        buffer = b"".join(prefixed_texts)
        text_starts = lengths_to_offsets([len(text) for text in prefixed_texts])
        is_boundary = np.zeros(len(buffer) + 1, bool)
        if self._cuts_words:
            byte_values = np.frombuffer(buffer, np.uint8)
            separator_indices = np.flatnonzero(
                (byte_values == ord(" ")) | (byte_values == ord("\n"))
            )
            is_boundary[separator_indices] = ~_IS_WHITESPACE_LAST_BYTE[
                byte_values[separator_indices - 1]
            ]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, buffer))
        )
        return segments.dictionary_encode(), np.searchsorted(boundaries, text_starts)

    def _line_up(
        self, ids_a: pa.ListArray, ids_b: pa.ListArray
    ) -> tuple[pa.ListArray, np.ndarray, pa.Array]:
        """Return each segment's links, group count, and serialized groups (each ending in ``;``).

        The token end offsets of both tokenizers split the bytes into intervals, one per link.
        """
        a = ids_a.values.to_numpy()
        b = ids_b.values.to_numpy()
        offsets_a = ids_a.offsets.to_numpy()
        offsets_b = ids_b.offsets.to_numpy()
        ends_a, ends_b = self._a.ends(a), self._b.ends(b)
        boundaries = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        boundaries = boundaries[is_run_start(boundaries)]
        indices_a = np.searchsorted(ends_a, boundaries)
        indices_b = np.searchsorted(ends_b, boundaries)
        pairs = b[indices_b].astype(np.uint64) << ID_BITS | a[indices_a]
        links = pa.ListArray.from_arrays(np.searchsorted(indices_a, offsets_a), pairs)

        is_group_end = ends_a[indices_a] == ends_b[indices_b]
        last_a = indices_a[is_group_end]
        last_b = indices_b[is_group_end]
        sizes = np.column_stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
        ).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        string_indices = np.empty(len(is_b), np.int64)
        string_indices[~is_b], string_indices[is_b] = 3 * a, 3 * b
        last_positions = np.cumsum(sizes) - 1
        string_indices[last_positions] += 1 + is_b[last_positions]
        groups = _join_runs(
            self._written_ids.take(string_indices), offsets_a + offsets_b
        )
        return links, np.diff(np.searchsorted(last_a, offsets_a)), groups


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _byte_level_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Return an encode function with a fast path for single words.

    A space followed by ASCII letters is one word, so it can skip the slow pre-tokenizer.
    """
    is_word = re.compile(
        " [A-Za-z]+" if _splits_before_spaces(tokenizer) else "(?!)"
    ).fullmatch
    ((space_symbol, _),) = pre_tokenizers.ByteLevel().pre_tokenize_str(" ")
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if is_word(text):
            return [token.id for token in tokenize(space_symbol + text[1:])]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


def _piece_encoder(
    model: SentencePieceProcessor, is_segmented: bool
) -> Callable[[str], list[int]]:
    """Return an encode function that compensates for the space SentencePiece prepends to its input.

    A whole text already starts with that space, so it is stripped. A segment might not, so it is
    encoded after a newline and the prefix tokens are dropped.
    """
    if not is_segmented:
        return lambda text: model.encode(text[1:])
    n_prefix_tokens = len(model.encode("\n"))
    return lambda segment: model.encode("\n" + segment)[n_prefix_tokens:]


def _piece_bytes(model: SentencePieceProcessor, token: int) -> bytes:
    piece = model.id_to_piece(token)
    if model.is_byte(token):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace(_PIECE_SPACE, " ").encode()


def _join_runs(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, strings), "")

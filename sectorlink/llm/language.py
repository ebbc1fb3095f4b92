"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary of sample text. A document compresses best with
the dictionary of its own language, which provides the most and longest matches.
"""

import string
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlink.llm.tasks import chunked_text_udf
from sectorlink.llm.words import to_utf8_bytes
from sectorlink.operators.groups import top_per_key

UNDETERMINED = "und"

# Limit on the combined size of all dictionaries, since they are broadcast together.
MAX_MODEL_CHARS = 64 << 20

# Softmax temperature: saving this many bytes makes one language e times as likely as another.
_BYTES_PER_NAT = 2.0
_MIN_MATCH_LENGTH = 4
_PIECE_BYTES = 4 << 10
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()

_DETECTION_TYPE = pa.struct(
    {
        "language": pa.string(),
        "best_language": pa.string(),
        "score": pa.float64(),
        "margin": pa.float64(),
    }
)


def build_dictionaries(
    docs: DataFrame,
    texts_per_language: int = 256,
    dictionary_chars: int = 128 << 10,
    piece_chars: int = 512,
    seed: int = 0,
) -> dict[str, bytes]:
    """Build a dictionary of up to ``dictionary_chars`` per ``lang`` from a sample of its ``text``.

    Each sampled text is split in full into pieces. Pieces are selected round-robin across texts, in
    a seeded random order, until the dictionary is full or none remain. Identical texts are
    deduplicated. Rows with a null language or no letters are ignored, and the result is empty if no
    rows remain.
    """
    n_languages = docs.select(F.count_distinct("lang")).first()[0]
    if n_languages * dictionary_chars > MAX_MODEL_CHARS:
        raise ValueError(f"Take smaller dictionaries for {n_languages} languages")
    hashed_docs = docs.select(
        "lang", "text", F.xxhash64(F.lit(seed), "text").alias("lot")
    )
    valid_docs = hashed_docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    distinct_keys = valid_docs.select("lang", "lot").distinct()
    sampled_keys = top_per_key(
        distinct_keys, ["lang"], ["lot"], texts_per_language, "place"
    )
    sample = hashed_docs.join(
        F.broadcast(sampled_keys), ["lang", "lot"], "semi"
    ).distinct()

    def with_sort_key(piece: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(seed), piece), piece.alias("piece"))

    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{piece_chars}}}"), 0)
    shuffled = F.sort_array(F.transform(pieces, with_sort_key))["piece"]
    round_robin_window = Window.partitionBy("lang").orderBy("turn", "lot")
    cumulative_chars = (
        F.sum(F.length("piece") + 1).over(round_robin_window).alias("filled")
    )
    candidates = sample.select(
        "lang", "lot", F.posexplode(shuffled).alias("turn", "piece")
    )
    selected = candidates.select("lang", cumulative_chars, "piece").filter(
        F.col("filled") <= dictionary_chars
    )
    pieces_by_lang = defaultdict(list)
    for lang, _, piece in sorted(selected.collect()):
        pieces_by_lang[lang].append(piece)
    contents = pa.array(
        [" ".join(parts) for parts in pieces_by_lang.values()], pa.string()
    )
    return dict(zip(pieces_by_lang, _normalize_texts(contents), strict=True))


def detect_language(
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> Column:
    """Compress each full text with every dictionary and return the prediction as a struct.

    ``best_language`` has the smallest compressed size, with ties broken by name. ``margin`` is its
    relative size reduction over the runner-up, and ``score`` is its likelihood from 0 to 1.
    ``language`` equals ``best_language``, or ``und`` if the margin is below ``min_margin``.

    Both language fields are ``und``, and score and margin are 0, if the text is null or has no
    letters, or if there are no dictionaries. With a single dictionary, score and margin are 1.
    """
    broadcast_dicts = SparkSession.active().sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    compressors = []

    def detect_batch(texts: pa.Array) -> pa.Array:
        languages = np.array([*broadcast_dicts.value, UNDETERMINED])
        if not compressors:
            compressors.extend(
                _build_compressor(content, level)
                for content in broadcast_dicts.value.values()
            )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        is_scorable = has_letter.to_numpy(False) & bool(compressors)
        best_idx, (score, margin) = np.full(len(texts), -1), np.zeros((2, len(texts)))
        if is_scorable.any():
            normalized = _normalize_texts(texts.filter(is_scorable))
            sizes = np.array(
                [[_compressed_size(doc, c) for doc in normalized] for c in compressors]
            )
            best_idx[is_scorable], score[is_scorable], margin[is_scorable] = (
                _select_best_language(sizes)
            )
        accepted_idx = np.where(margin >= min_margin, best_idx, -1)
        columns = [languages[accepted_idx], languages[best_idx], score, margin]
        return pa.StructArray.from_arrays(columns, type=_DETECTION_TYPE)

    return chunked_text_udf(detect_batch, _DETECTION_TYPE)(text)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and strip digits and punctuation, which carry little language signal."""
    return [
        text.translate(_WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION)
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        level, dict_size=len(content), min_match=_MIN_MATCH_LENGTH
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Return the total compressed size, compressing each piece of the text independently.

    Otherwise a long text would mostly match its own earlier content instead of the dictionary.
    """
    starts = range(0, len(text), _PIECE_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _PIECE_BYTES])) for start in starts
    )


def _select_best_language(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best language index, score and margin per text from a language-by-text matrix."""
    smallest, second_smallest, *_ = (*np.sort(sizes, axis=0), np.inf)
    score = 1 / np.exp((smallest - sizes) / _BYTES_PER_NAT).sum(axis=0)
    return sizes.argmin(axis=0), score, 1 - smallest / second_smallest

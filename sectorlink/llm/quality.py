"""Quality filtering using count-based heuristics and per-language perplexity bounds.

Gibberish has much higher perplexity than typical text in its language, and spam much lower.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.llm.arrays import GOLDEN_RATIO_64, is_run_start, run_sums
from sectorlink.llm.kneser_ney import LanguageModel, compute_perplexities
from sectorlink.llm.tasks import checkpoint, chunked_text_udf
from sectorlink.llm.words import TokenizedTexts, to_utf8_bytes
from sectorlink.operators.groups import join_totals

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_BINS_PER_NAT = 1_000

_STATISTICS_TYPE = pa.struct(
    dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        pa.int64(),
    )
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. All fields are 0 for a null or empty text.

    * ``n_words`` and ``word_chars``: words, and the code points they contain;
    * ``n_symbols``: characters in ``SYMBOLS``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    return chunked_text_udf(_compute_statistics, _STATISTICS_TYPE)(text)


def is_plain_prose(
    texts: pa.Array,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbol_percent: int = 10,
    max_dup_line_percent: int = 30,
) -> np.ndarray:
    """Return a mask of the texts that pass all heuristic filters, for ``train_model`` to train on.

    A model trained on unfiltered text would assign low perplexity to common kinds of junk. Repeated
    words and symbols are measured relative to the word count, and duplicate lines relative to the
    line count.
    """
    stats = dict(
        zip(
            _STATISTICS_TYPE.names,
            map(np.asarray, _compute_statistics(texts).flatten()),
        )
    )
    n_lines = np.array([text.count(b"\n") + 1 for text in to_utf8_bytes(texts)])
    return (
        ~_fails_base_filters(stats, min_words, max_repeat_percent)
        & (100 * stats["n_symbols"] <= max_symbol_percent * stats["n_words"])
        & (100 * stats["n_dup_lines"] <= max_dup_line_percent * n_lines)
    )


def evaluate_quality(
    docs: DataFrame,
    model: LanguageModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
    min_ratio: float = 1.1,
) -> DataFrame:
    """Compute a ``kept`` flag for each row of ``doc_id``, ``lang`` and ``text``.

    ``base_failed`` is set for texts with too few words or too many repeated words. Any other text
    is kept if its ``perplexity`` is between ``lower_perplexity`` and ``upper_perplexity``. On a log
    scale, these bounds lie ``iqr_multiplier`` interquartile ranges beyond the language's quartiles.
    They are always at least a factor of ``min_ratio`` beyond the quartiles, so that a large number
    of near-duplicates cannot collapse the range. Quartiles are computed over the texts that pass
    the base filters, counting duplicates once.

    The result also includes ``doc_id``, ``lang`` and the ``text_statistics`` fields. A null
    language gets its own bounds. Null or empty texts fail, and a language in which every text fails
    has null bounds. All input rows are returned, and duplicate rows get the same result.
    """
    stats = text_statistics("text").alias("counts")
    scored_df = compute_perplexities(docs, model, ["doc_id", "lang", stats])
    base_failed = _fails_base_filters(
        F.col("counts"), min_words, max_repeat_percent
    ).alias("base_failed")
    scored_df = checkpoint(
        scored_df.select("doc_id", "lang", "counts.*", "perplexity", base_failed)
    )
    bounds_df = checkpoint(
        _compute_perplexity_bounds(scored_df, iqr_multiplier, min_ratio)
    )
    in_bounds = F.col("perplexity").between(
        F.col("lower_perplexity"), F.col("upper_perplexity")
    )
    joined_df = join_totals(scored_df, bounds_df, ["lang"], "n_rows").drop("n_rows")
    return joined_df.withColumn("kept", ~F.col("base_failed") & in_bounds)


def _fails_base_filters(
    stats: Column | dict[str, np.ndarray], min_words: int, max_repeat_percent: int
) -> Column | np.ndarray:
    too_repetitive = (
        100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
    )
    return (stats["n_words"] < min_words) | too_repetitive


def _compute_perplexity_bounds(
    scored_df: DataFrame, iqr_multiplier: float, min_ratio: float
) -> DataFrame:
    """Compute bounds from the quartiles of a histogram of at most a few thousand bins per language."""
    valid_perplexity = F.when(~F.col("base_failed"), F.col("perplexity")).alias(
        "perplexity"
    )
    log_bin = (F.round(F.log("perplexity") * _BINS_PER_NAT) / _BINS_PER_NAT).alias(
        "level"
    )
    distinct_df = scored_df.groupBy("lang", valid_perplexity).count()
    histogram_df = distinct_df.groupBy("lang", log_bin).agg(
        F.count("perplexity").alias("n"), F.sum("count").alias("n_rows")
    )
    lang_window = Window.partitionBy("lang")
    cdf = F.try_divide(
        F.sum("n").over(lang_window.orderBy("level")), F.sum("n").over(lang_window)
    )
    q1, q3 = (F.min(F.when(F.col("share") >= q, F.col("level"))) for q in (0.25, 0.75))
    margin = F.greatest((q3 - q1) * iqr_multiplier, F.lit(math.log(min_ratio)))
    by_language = histogram_df.withColumn("share", cdf).groupBy("lang")
    return by_language.agg(
        F.sum("n_rows").alias("n_rows"),
        F.exp(q1 - margin).alias("lower_perplexity"),
        F.exp(q3 + margin).alias("upper_perplexity"),
    )


def _compute_statistics(column: pa.Array) -> pa.Array:
    texts = to_utf8_bytes(column)
    words = TokenizedTexts(texts)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    columns = [
        words.counts,
        [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeat_words(words),
    ]
    return pa.StructArray.from_arrays(columns, type=_STATISTICS_TYPE)


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    hashes += words.owners()[window_starts].astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~is_run_start(hashes[order]))
    repeat_starts = window_starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return run_sums(is_repeated, words.offsets)

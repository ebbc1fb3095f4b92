"""Toxic passage detection, regardless of the length of the passage or the surrounding text.

Each token is scored by its log-odds of coming from a toxic text under a Dirichlet prior (Monroe et
al., "Fightin' words", 2008), minus a small penalty. The maximal scoring segments of a text are its
candidate passages. A passage is significant if its score is unlikely under the extreme value
distribution of clean text. The total surprisal of the significant passages is mapped to the
probability that the text is toxic.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.llm.segments import ExtremeValues, Segment, maximal_segments
from sectorlink.llm.shingles import shingle_sets
from sectorlink.llm.tasks import checkpoint, chunked_text_udf
from sectorlink.llm.words import TokenizedTexts, iter_text_chunks, to_utf8_bytes
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.groups import top_per_key
from sectorlink.workspace import temporary_tables

# Out-of-vocabulary tokens fall back to prefixes of these byte lengths, which covers inflections.
STEM_BYTES = 4, 5, 6

# Per-token penalty, so that a passage ends where toxic tokens become sparse.
TOKEN_COST = 1.5

# E-value threshold: a passage is significant if the expected number of such passages in a clean
# text of the same length is below this value.
MAX_EXPECTED = 0.1

# The lexicon is broadcast, so a sample that produces more entries than this is rejected.
MAX_LEXICON_SIZE = 2_000_000

_PRIOR_DOCUMENTS = 1.0
# Minimum likelihood-ratio statistic for a token to enter the lexicon (about p = 0.0001).
_MIN_STATISTIC = 15.0
_FOLDS = 4
_COUNT_COLUMNS = [
    f"{kind}_{fold}" for fold in range(_FOLDS) for kind in ("clean", "toxic")
]
_FEATURES = [*(f"stem_{n_bytes}" for n_bytes in STEM_BYTES), "token"]
_SHINGLE_SIZE = 5
_TAG_BITS = 16

_NON_ASCII_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
_ASCII_SEPARATOR_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "surprise": pa.float64()}
)
_TOXICITY_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "scores": pa.list_(pa.float64())}
)


class Lexicon(NamedTuple):
    """Sorted hashes of the statistically significant tokens and stems, with their log-odds."""

    hashes: np.ndarray
    log_odds: np.ndarray

    def segments(self, tokens: TokenizedTexts) -> Iterator[list[Segment]]:
        """Return the maximal scoring segments of each text."""
        scores = np.full(len(tokens.starts), -TOKEN_COST)
        # Nearly all tokens are neutral, so prefilter on the low hash bits to skip most searches.
        prefilter = np.zeros(1 << _TAG_BITS, bool)
        prefilter[self.hashes.astype(np.uint16)] = True
        for features in _features(tokens):
            candidates = np.flatnonzero(prefilter[features.astype(np.uint16)])
            indices = np.searchsorted(self.hashes, features[candidates]).clip(
                max=len(self.hashes) - 1
            )
            is_match = self.hashes[indices] == features[candidates]
            scores[candidates[is_match]] = self.log_odds[indices[is_match]] - TOKEN_COST
        return map(maximal_segments, np.split(scores, tokens.offsets[1:-1]))


class ToxicityModel(NamedTuple):
    """A lexicon, the null distribution of its segment scores, and logistic calibration parameters."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float


@temporary_tables()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` of at most ``max_labelled`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null IDs and labels are ignored,
    and an ID with both labels is treated as toxic. Exact duplicates and most near-duplicates are
    removed, since their incidental words would otherwise appear significant. Calibration uses
    out-of-fold scores. The lexicon is empty unless both classes have examples; with no examples at
    all, every score is close to 0.
    """
    sample = checkpoint(_sample_labelled_documents(docs, labels, max_labelled))
    hashes, counts, totals = _compute_document_frequencies(sample)
    out_of_fold_lexicons = [
        _build_lexicon(
            hashes,
            counts.sum(axis=1) - counts[:, fold],
            totals.sum(axis=0) - totals[fold],
        )
        for fold in range(_FOLDS)
    ]

    def scan_texts(texts: pa.Array, folds: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for fold, lexicon in enumerate(out_of_fold_lexicons):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            tokens = _tokenize(texts.take(rows))
            for row, n_tokens, segments in zip(
                rows, tokens.counts, lexicon.segments(tokens)
            ):
                results[row] = n_tokens, [segment.score for segment in segments]
        return pa.array(results, _SCAN_RESULT_TYPE)

    scans = sorted(
        sample.select(
            "toxic", chunked_text_udf(scan_texts, _SCAN_RESULT_TYPE)("text", "fold")
        ).collect()
    )
    clean_scans = [scan for toxic, scan in scans if not toxic]
    null_dist = ExtremeValues.fit(
        [score for scan in clean_scans for score in scan.scores],
        sum(scan.n_tokens for scan in clean_scans),
    )
    raw_scores = [
        _aggregate_surprisal(null_dist.surprise(s, n) for s in scores)
        for _, (n, scores) in scans
    ]
    coefficients = _fit_logistic(
        np.array(raw_scores), np.array([toxic for toxic, _ in scans], bool)
    )
    return ToxicityModel(
        _build_lexicon(hashes, counts.sum(axis=1), totals.sum(axis=0)),
        null_dist,
        *coefficients,
    )


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Scan each text in full and return a struct of its ``score`` (0 to 1) and ``passages``.

    Each significant passage has zero-based ``start`` and ``end`` character offsets and its
    surprisal, ``surprise``. A null or empty text has no passages and the minimum score. The result
    depends only on the text, so duplicates get the same score.
    """
    lexicon_broadcast = SparkSession.active().sparkContext.broadcast(
        tuple(model.lexicon)
    )
    _, null_dist, intercept, slope = model

    def score_texts(texts: pa.Array) -> pa.Array:
        tokens, results = _tokenize(texts), []
        for text_index, segments in enumerate(
            Lexicon(*lexicon_broadcast.value).segments(tokens)
        ):
            passages = list(
                _find_significant_passages(tokens, text_index, segments, null_dist)
            )
            log_odds = intercept + slope * _aggregate_surprisal(
                surprise for *_, surprise in passages
            )
            results.append((_sigmoid(log_odds), passages))
        return pa.array(results, _TOXICITY_RESULT_TYPE)

    return chunked_text_udf(score_texts, _TOXICITY_RESULT_TYPE)(text)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, preserving character positions."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return TokenizedTexts(
        [text.translate(_ASCII_SEPARATOR_TABLE) for text in to_utf8_bytes(normalized)]
    )


def _features(tokens: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield the stem hashes and then the full token hashes, from least to most specific."""
    for level, max_bytes in enumerate([*STEM_BYTES, None]):
        yield tokens.hashes(max_bytes).view(np.int64) ^ level


def _find_significant_passages(
    tokens: TokenizedTexts,
    text_index: int,
    segments: Sequence[Segment],
    null_dist: ExtremeValues,
) -> Iterator[tuple[int, int, float]]:
    first_token = tokens.offsets[text_index]
    byte_offset = tokens.text_starts[text_index]
    char_offset = 0
    for segment in segments:
        surprise = null_dist.surprise(segment.score, tokens.counts[text_index])
        if _is_significant(surprise):
            start = tokens.starts[first_token + segment.start]
            end = tokens.ends[first_token + segment.end - 1]
            start_char = char_offset + len(tokens.buffer[byte_offset:start].decode())
            byte_offset = end
            char_offset = start_char + len(tokens.buffer[start:end].decode())
            yield start_char, char_offset, surprise


def _is_significant(surprise: float) -> bool:
    return surprise > -math.log(MAX_EXPECTED)


def _aggregate_surprisal(surprisals: Iterable[float]) -> float:
    return math.log1p(sum(filter(_is_significant, surprisals)))


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    with_minhash = texts.withColumn(
        "sketch", chunked_text_udf(_compute_minhash, pa.int64())("text")
    )
    deduplicated = top_per_key(
        with_minhash, ["sketch", "toxic"], ["doc_id", "text"], 1, "place"
    )
    return deduplicated.select(
        "text", "toxic", F.pmod("sketch", F.lit(_FOLDS)).alias("fold")
    )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return the minimum shingle hash of each text, which near-duplicates are likely to share."""
    hashes, offsets = shingle_sets(texts, _SHINGLE_SIZE)
    min_hashes = np.append(hashes.view(np.int64), 0)[offsets[:-1]]
    return pa.array(np.where(np.diff(offsets) > 0, min_hashes, 0))


def _count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = _tokenize(chunk["text"])
        features, text_indices = list(_features(tokens)), tokens.owners()
        _, first_in_text = np.unique(features[-1] + text_indices, return_index=True)
        _, unique_indices, inverse_indices = np.unique(
            features[-1][first_in_text], True, True
        )
        column_indices = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy(False)
        bins = (
            column_indices[text_indices[first_in_text]] * len(unique_indices)
            + inverse_indices
        )
        counts = np.bincount(bins, minlength=len(_COUNT_COLUMNS) * len(unique_indices))
        unique_features = [hashes[first_in_text[unique_indices]] for hashes in features]
        yield pa.record_batch(
            [*unique_features, *np.split(counts, len(_COUNT_COLUMNS))],
            [*_FEATURES, *_COUNT_COLUMNS],
        )


def _compute_document_frequencies(
    sample: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the document frequency of each token by fold and class.

    Only features associated with one class are collected, along with the totals over all tokens.
    Stems are the fallback for tokens that are not significant on their own, so a stem's count
    includes only those tokens.
    """
    schema = ", ".join(f"{name} bigint" for name in [*_FEATURES, *_COUNT_COLUMNS])
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    counts = checkpoint(
        sample.mapInArrow(_count_documents, schema).groupBy(*_FEATURES).agg(*sums)
    )
    totals = np.reshape(counts.select(*sums).first(), (_FOLDS, 2))
    class_priors = (totals.sum(axis=0) + 1) / (totals.sum() + 2)
    class_counts = [sum(map(F.col, _COUNT_COLUMNS[toxic::2])) for toxic in range(2)]
    statistic = 2 * sum(
        F.coalesce(n * F.log(n / sum(class_counts) / prior), F.lit(0.0))
        for n, prior in zip(class_counts, class_priors.tolist(), strict=True)
    )
    candidates_by_level = []
    for level, name in reversed(list(enumerate(_FEATURES))):
        # Halve the threshold to keep features that are significant only when a fold is held out.
        level_candidates = counts.filter(statistic >= _MIN_STATISTIC / 2)
        candidates_by_level.append(
            level_candidates.select(F.col(name).alias("hash"), *_COUNT_COLUMNS)
        )
        counts = (
            counts.filter(statistic < _MIN_STATISTIC)
            .groupBy(*_FEATURES[:level])
            .agg(*sums)
        )
    candidates = checkpoint(union_by_name(candidates_by_level))
    if candidates.count() > MAX_LEXICON_SIZE:
        raise ValueError("The lexicon is too large to broadcast; lower max_labelled")
    table = candidates.toArrow().sort_by("hash")
    count_matrix = np.column_stack([table[name].to_numpy() for name in _COUNT_COLUMNS])
    return table["hash"].to_numpy(), count_matrix.reshape(-1, _FOLDS, 2), totals


def _build_lexicon(
    hashes: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Estimate the log-odds of significant features under a prior of equal rates in both classes."""
    class_priors = (totals + 1) / (totals.sum() + 2)
    clean, toxic = ((counts + _PRIOR_DOCUMENTS * class_priors) / class_priors).T
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
    statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    is_significant = statistic >= _MIN_STATISTIC
    return Lexicon(hashes[is_significant], np.log(toxic / clean)[is_significant])


def _fit_logistic(raw_scores: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope with damped Newton steps. A weak prior keeps both finite."""
    design_matrix = np.column_stack([np.ones(len(raw_scores)), raw_scores])
    prior, precision = np.array([-4.0, 2.0]), 0.25
    coefficients = prior
    for _ in range(200):
        fitted = _sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (is_toxic - fitted) - precision * (
            coefficients - prior
        )
        hessian = (
            design_matrix.T * fitted * (1 - fitted)
        ) @ design_matrix + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)

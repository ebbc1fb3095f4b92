"""Test the toxicity job against a brute-force reference model. All insults are synthetic."""

import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sectorlink.llm import jobs
from sectorlink.llm.shingles import shingle_sets
from tests.llm.corpus import TextGenerator, documents, collect_dicts
from tests.support import create_df


def tokenize(text):
    return re.findall("[a-z0-9]+", text.lower())


def extract_features(token):
    """Return the token and its prefix stems, ordered from most to least specific."""
    return [(length, token[:length]) for length in (None, 6, 5, 4)]


def compute_g_statistic(counts, totals):
    priors = (totals + 1) / (totals.sum() + 2)
    return 2 * sum(
        n * math.log(n / counts.sum() / prior) for n, prior in zip(counts, priors) if n
    )


def count_features(examples):
    """Count texts by feature, fold and class. Significant features do not roll up to shorter stems."""
    level_counts = defaultdict(lambda: np.zeros((4, 2)))
    for text, toxic, fold in examples:
        for token in set(tokenize(text)):
            level_counts[token][fold, toxic] += 1
    totals, counts = sum(level_counts.values()), {}
    for length, next_length in [(None, 6), (6, 5), (5, 4), (4, 0)]:
        stem_counts = defaultdict(lambda: np.zeros((4, 2)))
        for feature, feature_counts in level_counts.items():
            statistic = compute_g_statistic(
                feature_counts.sum(axis=0), totals.sum(axis=0)
            )
            if statistic >= 7.5:
                counts[length, feature] = feature_counts
            if statistic < 15:
                stem_counts[feature[:next_length]] += feature_counts
        level_counts = stem_counts
    return counts, totals


def log_odds(counts, totals, folds):
    totals, lexicon = totals[folds].sum(axis=0), {}
    for feature, feature_counts in counts.items():
        if (
            compute_g_statistic(
                feature_counts := feature_counts[folds].sum(axis=0), totals
            )
            >= 15
        ):
            clean, toxic = feature_counts * (totals.sum() + 2) / (totals + 1) + 1
            lexicon[feature] = math.log(toxic / clean)
    return lexicon


def find_max_segment_scores(scores):
    spans = [(a, b) for b in range(len(scores) + 1) for a in range(b) if scores[a] > 0]
    total, start, end = max([(0, 0, 0), *((sum(scores[a:b]), a, b) for a, b in spans)])
    return (
        [
            total,
            *find_max_segment_scores(scores[:start]),
            *find_max_segment_scores(scores[end:]),
        ]
        if total
        else []
    )


def score_text(text, lexicon):
    token_odds = (
        [lexicon[f] for f in extract_features(token) if f in lexicon]
        for token in tokenize(text)
    )
    return find_max_segment_scores([[*odds, 0][0] - 1.5 for odds in token_odds]), len(
        tokenize(text)
    )


def fit_logistic_curve(evidence, labels):
    """Fit the intercept and slope by coordinate ascent, bisecting on each partial derivative."""
    features = np.array([np.ones(len(evidence)), evidence])
    prior = np.array([-4.0, 2.0])
    weights = prior.copy()
    for axis in [0, 1] * 150:
        low, high = -30.0, 30.0
        for _ in range(40):
            weights[axis] = (low + high) / 2
            residuals = np.array(labels) - 1 / (1 + np.exp(-weights @ features))
            is_increasing = features[axis] @ residuals > (weights - prior)[axis] / 4
            low, high = (weights[axis], high) if is_increasing else (low, weights[axis])
    return weights


def test_scores_match_reference_implementation(spark, tmp_path):
    generator = TextGenerator(21)
    texts = []
    labels = [int(n % 4 == 0) for n in range(400)]
    for toxic in labels:
        insults = [
            generator.choice(
                ["grobnak", "fluxwit", f"snargl{generator.randrange(999)}"]
            )
        ] * 3
        words = (
            generator.words(40)
            + insults[: generator.choice([0, 1, 2, 3] if toxic else [0] * 15 + [1])]
        )
        texts.append(" ".join(generator.sample(words, len(words))))
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = create_df(spark, "doc_id bigint, toxic int", list(enumerate(labels)))
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    hashes, offsets = shingle_sets(pa.array(texts), 5)
    all_examples = enumerate(zip(texts, labels, (hashes[offsets[:-1]] % 4).tolist()))
    examples = [
        example for n, example in all_examples if zlib.crc32(str(n).encode()) % 4 != 2
    ]
    feature_stats = count_features(examples)
    out_of_fold_lexicons = [
        log_odds(*feature_stats, [fold for fold in range(4) if fold != held_out])
        for held_out in range(4)
    ]
    scans = [score_text(text, out_of_fold_lexicons[fold]) for text, _, fold in examples]
    clean_scans = [scan for scan, (_, toxic, _) in zip(scans, examples) if not toxic]
    background_scores = [1, *(score for scores, _ in clean_scans for score in scores)]
    rate = len(background_scores) / (1 + sum(n_tokens for _, n_tokens in clean_scans))

    def compute_evidence(scores, n_tokens):
        e_values = [
            rate * n_tokens * math.exp(-score / np.mean(background_scores))
            for score in scores
        ]
        return math.log1p(
            sum(-math.log(e_value) for e_value in e_values if e_value < 0.1)
        )

    intercept, slope = fit_logistic_curve(
        [compute_evidence(*scan) for scan in scans], [row[1] for row in examples]
    )
    lexicon = log_odds(*feature_stats, list(range(4)))
    expected = [
        1
        / (1 + math.exp(-intercept - slope * compute_evidence(*score_text(t, lexicon))))
        for t in texts
    ]
    actual = collect_dicts(
        jobs.document_toxicity(spark, str(tmp_path)).orderBy("doc_id")
    )
    assert len(background_scores) > 5 and len(set(expected)) > 5
    assert [row["score"] for row in actual] == pytest.approx(expected, abs=1e-6)
    assert [row["predicted"] for row in actual] == [
        int(score >= 0.3) for score in expected
    ]

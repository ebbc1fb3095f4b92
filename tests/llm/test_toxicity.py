"""Test maximal-scoring segments and held-out accuracy. All insults are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sectorlink.llm.segments import ExtremeValues, maximal_segments
from sectorlink.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    TextGenerator,
    collect_concurrently,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df

INSULTS = ["grobnak", "Zwerpish", "fluxwit"]

write = TextGenerator(12)


def build_text_with_insults(n_insults):
    words = write.prose(12).split()
    for _ in range(n_insults):
        inflected = f"snargl{write.randrange(10**6)}"
        words.insert(write.randrange(len(words)), write.choice([*INSULTS, inflected]))
    return " ".join(words)


TOXIC_PASSAGES = ["GROBNAK, fluxwit", "zwerpish"]
LONG_TEXT_WITH_INSULTS = f"É {write.prose(3_000)} «{TOXIC_PASSAGES[0]}» {write.prose(3_000)} {TOXIC_PASSAGES[1]}! ka lo"
ROWS = [(n, build_text_with_insults(2 * (n % 5 == 0))) for n in range(500)]
ROWS += [
    (500, LONG_TEXT_WITH_INSULTS),
    (501, None),
    (502, ""),
    (503, "you snargling snarglers"),
]
ROWS += [(None, "x"), ROWS[0]]
LABELS = [(n, int(n % 5 == 0)) for n in range(350)] + [
    (0, 0),
    (501, 0),
    (502, None),
    (None, 1),
]


@pytest.fixture(scope="module")
def result(spark):
    def fit_and_score(rows, labels):
        docs_df = documents(spark, rows)
        labels_df = create_df(spark, "doc_id bigint, toxic int", labels)
        model = fit_toxicity(
            docs_df, with_conflicting_columns(labels_df), max_labelled=300
        )
        return docs_df.select(
            "doc_id", score_toxicity("text", model).alias("v")
        ).select("doc_id", "v.*")

    return collect_concurrently(
        trained=lambda: fit_and_score(ROWS, LABELS),
        unlabelled=lambda: fit_and_score(ROWS[:5], []),
        empty=lambda: fit_and_score([], LABELS),
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    def brute_force(low, high):
        spans = [
            (a, b, sum(scores[a:b]))
            for a in range(low, high)
            for b in range(a + 1, high + 1)
        ]
        a, b, score = max(spans, key=lambda s: (s[2], s[0] - s[1]), default=(0, 0, 0))
        return (
            [*brute_force(low, a), (a, b, score), *brute_force(b, high)]
            if score > 0
            else []
        )

    assert maximal_segments(np.array(scores, float)) == brute_force(0, len(scores))


def test_extreme_value_fit_predicts_high_score_count_in_noise():
    noise = np.random.default_rng(13).exponential(1.0, 200_000) - 4
    scores = [segment.score for segment in maximal_segments(noise)]
    expected = np.exp(-ExtremeValues.fit(scores, len(noise)).surprise(4, len(noise)))
    assert sum(score >= 4 for score in scores) == pytest.approx(expected, rel=0.3)


def test_classifies_held_out_documents(result):
    scores = {row["doc_id"]: row["score"] for row in result("trained")}
    assert len(result("trained")) == len(ROWS)
    assert [n for n in range(350, 500) if scores[n] >= 0.3] == list(range(350, 500, 5))
    assert scores[501] == scores[502] == min(scores.values()) > 0
    assert scores[503] >= 0.3


def test_locates_all_toxic_passages_in_long_text(result):
    (row,) = (row for row in result("trained") if row["doc_id"] == 500)
    assert [
        LONG_TEXT_WITH_INSULTS[span["start"] : span["end"]] for span in row["passages"]
    ] == TOXIC_PASSAGES
    assert row["score"] >= 0.3


def test_flags_nothing_without_labels_or_documents(result):
    assert [row["score"] < 0.05 for row in result("unlabelled")] == [True] * 5
    assert result("empty") == []

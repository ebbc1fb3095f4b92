"""Test the Kneser-Ney model against the textbook recursion, and the quality filter built on it."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from sectorlink.llm.kneser_ney import compute_perplexities, train_model
from sectorlink.llm.quality import is_plain_prose, evaluate_quality
from tests.llm.corpus import TextGenerator, collect_concurrently, documents

NGRAM_ORDER = 4
PAD = b"\xff" * (NGRAM_ORDER - 1)

write = TextGenerator(6)
TRAINING_TEXTS = [write.prose(3, lang) for lang in ["aa", "bb", "cc"] * 8] + [
    "",
    None,
    "Zq 17 €!",
]
UNSEEN_TEXTS = [
    write.prose(3, "bb"),
    "entirely other words, 世界",
    "",
    None,
    TRAINING_TEXTS[0] * 2_000,
]

# Synthetic gibberish and spam.
GIBBERISH = " ".join(
    "".join(write.choices("bcdfghjqwxyz0123456789", k=7)) for _ in range(80)
)
SPAM = " ".join(f"{'pil' * 30}{word}" for word in write.words(80))
METRICS_SAMPLE_TEXT = "a b c a b c\n#x é€\n\n#x é€\n \n \na b c a b c"
CORPUS = [
    *(
        (n, write.prose(40, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 40)
    ),
    (100, GIBBERISH, "aa", "web"),
    (101, SPAM, "aa", "web"),
    (102, METRICS_SAMPLE_TEXT, "xx", None),
    (103, None, "aa", "web"),
    *[(None, write.prose(40, "cc"), None, None)] * 2,
]


def grams_of(text):
    padded = PAD + (text or "").encode() + PAD
    return [padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)]


def fit_reference_model(texts, min_count):
    counts = {NGRAM_ORDER: Counter(ngram for text in texts for ngram in grams_of(text))}
    for order in range(NGRAM_ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    raw_counts = Counter(
        ngram[n:]
        for ngram in counts[NGRAM_ORDER].elements()
        for n in range(NGRAM_ORDER)
    )
    ngrams_by_context = defaultdict(list)
    discounts = {}
    for order, order_counts in counts.items():
        for ngram in order_counts:
            ngrams_by_context[ngram[:-1]].append(ngram)
        count_of_counts, estimates = Counter(order_counts.values()), [0]
        if all(count_of_counts[n] for n in range(1, 5)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                n - (n + 1) * y * count_of_counts[n + 1] / count_of_counts[n]
                for n in (1, 2, 3)
            ]
        discounts[order] = [0, *(estimates if min(estimates) > 0 else [0.5, 1, 1.5])]
    assert discounts[NGRAM_ORDER][1] != 0.5

    def get_discount(ngram):
        n = counts[len(ngram)][ngram]
        return discounts[len(ngram)][min(n, 3)] if raw_counts[ngram] >= min_count else n

    def get_probability(ngram):
        if not ngram:
            return 1 / 256
        context_ngrams = ngrams_by_context[ngram[:-1]]
        order_counts = counts[len(ngram)]
        if not context_ngrams:
            return get_probability(ngram[1:])
        backoff_mass = sum(map(get_discount, context_ngrams)) * get_probability(
            ngram[1:]
        )
        return (order_counts[ngram] - get_discount(ngram) + backoff_mass) / sum(
            map(order_counts.get, context_ngrams)
        )

    return get_probability


@pytest.fixture(scope="module")
def result(spark):
    def train_and_score(training_texts, min_count):
        model = train_model(
            documents(spark, list(enumerate(training_texts))),
            NGRAM_ORDER,
            min_count,
            500,
        )
        docs_df = documents(spark, list(enumerate(TRAINING_TEXTS + UNSEEN_TEXTS)))
        return compute_perplexities(docs_df, model, ["doc_id"], block_bytes=8_000)

    def train_and_evaluate(rows):
        return evaluate_quality(
            documents(spark, rows), train_model(documents(spark, rows))
        )

    return collect_concurrently(
        plain=lambda: train_and_score(TRAINING_TEXTS, 1),
        wary=lambda: train_and_score(TRAINING_TEXTS, 2),
        untrained=lambda: train_and_score([], 2),
        judged=lambda: train_and_evaluate(CORPUS),
        empty=lambda: train_and_evaluate([]),
    )


@pytest.mark.parametrize("name, min_count", [("plain", 1), ("wary", 2)])
def test_perplexity_matches_modified_kneser_ney_on_seen_and_unseen_texts(
    result, name, min_count
):
    get_probability = fit_reference_model(TRAINING_TEXTS, min_count)
    assert sum(
        get_probability(b" ka" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    expected = {}
    for doc_id, ngrams in enumerate(map(grams_of, TRAINING_TEXTS + UNSEEN_TEXTS)):
        log_likelihood = sum(
            n * math.log(get_probability(ngram)) for ngram, n in Counter(ngrams).items()
        )
        expected[doc_id] = math.exp(-log_likelihood / len(ngrams))
    actual = {row["doc_id"]: row["perplexity"] for row in result(name)}
    assert actual == pytest.approx(expected, rel=1e-5)


def test_untrained_model_is_uniform_over_bytes(result):
    assert {round(row["perplexity"], 2) for row in result("untrained")} == {256}


def test_rejects_high_and_low_perplexity_outliers_and_keeps_normal_prose(result):
    rows = {row["doc_id"]: row for row in result("judged")}
    assert len(result("judged")) == len(CORPUS)
    assert {doc_id for doc_id, row in rows.items() if not row["kept"]} == {
        100,
        101,
        102,
        103,
    }
    assert (
        rows[100]["perplexity"] > rows[100]["upper_perplexity"]
        and not rows[100]["base_failed"]
    )
    assert (
        rows[101]["perplexity"] < rows[101]["lower_perplexity"]
        and not rows[101]["base_failed"]
    )
    assert rows[0]["upper_perplexity"] != rows[1]["upper_perplexity"]
    assert (rows[102]["upper_perplexity"], rows[102]["kept"]) == (None, False)


def test_text_metrics_match_hand_computed_values(result):
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics = {
        row["doc_id"]: [row[name] for name in columns] for row in result("judged")
    }
    assert metrics[102] == [16, 20, 2, 2, 12, True]
    assert metrics[103] == [0, 0, 0, 0, 0, True]


def test_empty_input_returns_no_quality_rows(result):
    assert result("empty") == []


def test_each_heuristic_rule_excludes_text_from_training():
    # Synthetic prose, and variants of it that deliberately violate the rules.
    words = TextGenerator(30).words(200)
    prose = " ".join(words)
    invalid_texts = [
        " ".join(words[:49]),
        prose * 2,
        prose + " #" * 25,
        prose + "\nbuy" * 3,
        "",
        None,
    ]
    assert is_plain_prose(pa.array([prose, *invalid_texts])).tolist() == [True] + [
        False
    ] * len(invalid_texts)

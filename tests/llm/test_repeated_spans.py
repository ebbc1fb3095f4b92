"""Test repeated-span removal against a brute-force search over sentence spans of any length."""

import re

import pytest

from sectorlink.llm import jobs
from sectorlink.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    TextGenerator,
    collect_concurrently,
    documents,
    collect_dicts,
    words_of,
)

RULE = SpanRule()
PASSAGE = "The first sentence of it. And here is the second one! Then a third follows?"
CHINESE = "这是第一个句子。这是第二个句子！这是第三个句子？"


def sentences_of(text):
    segments = re.split(r"(?<=[.!?])\s+|(?<=[.!?][\"')\]])\s+|\n", text or "")
    return [tuple(words) for words in map(words_of, segments) if words]


def get_expected_remaining_words(texts):
    seen_spans = set()
    for sentences in map(sentences_of, texts):
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_bytes = sum(
                    len(word.encode()) for sentence in span for word in sentence
                )
                if n_bytes >= (
                    RULE.min_bytes if len(span) >= RULE.sentences else RULE.long_bytes
                ):
                    removed_indices |= (
                        set(range(start, end)) if span in seen_spans else set()
                    )
                    seen_spans.add(span)
        yield [
            word
            for n, words in enumerate(sentences)
            if n not in removed_indices
            for word in words
        ]


def build_texts():
    generator = TextGenerator(4)
    sentence_pool = [
        generator.sentence(lang, generator.choice([2, 8, 40]))
        for lang in ["aa", "bb"] * 30
    ]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(generator.randint(1, 4)):
            start = generator.randrange(len(sentence_pool))
            parts += [
                generator.sentence(),
                *sentence_pool[start : start + generator.randint(0, 6)],
            ]
        texts.append(
            "".join(
                part + generator.choice([" ", "  ", "\n", " \n\n"]) for part in parts
            )
        )
    return [*texts, texts[3], None, "", "Short. Too. Short.", "Short. Too. Short."]


TEXTS = build_texts()
LONG_TEXT = TextGenerator(5).prose(40_000)
EDGE_CASE_ROWS = [
    (None, f"No id. {PASSAGE}"),
    (2, f"  Opening words.\n{PASSAGE}\n\nClosing words."),
    (1, f"{PASSAGE} Between. {PASSAGE}"),
    (3, CHINESE),
    (4, f"开头。{CHINESE}结尾。\n再见"),
    (5, LONG_TEXT),
    (5, LONG_TEXT),
    (6, f"{LONG_TEXT} Only this is new."),
]


@pytest.fixture(scope="module")
def result(spark):
    return collect_concurrently(
        plain=lambda: remove_repeated_spans(
            documents(spark, list(enumerate(TEXTS))), report="cut"
        ),
        odd=lambda: remove_repeated_spans(documents(spark, EDGE_CASE_ROWS)),
        empty=lambda: remove_repeated_spans(documents(spark, [])),
    )


def test_removes_only_later_occurrences_of_repeated_spans(result):
    actual = sorted(result("plain"), key=lambda row: row["doc_id"])
    assert [words_of(row["text"]) for row in actual] == list(
        get_expected_remaining_words(TEXTS)
    )
    unchanged_rows = [row for row in actual if not row["cut"]["n_removed_sentences"]]
    assert 10 < len(unchanged_rows) < len(actual) - 10
    assert all(row["text"] == TEXTS[row["doc_id"]] for row in unchanged_rows)
    assert actual[80]["cut"]["n_removed_chars"] == len(TEXTS[3])


def test_edge_case_rows_preserve_input_columns_and_first_occurrences(result):
    expected = [
        (None, "No id."),
        (2, "  Opening words.\nClosing words."),
        (1, f"{PASSAGE} Between."),
        (3, CHINESE),
        (4, "开头。结尾。\n再见"),
        (5, LONG_TEXT),
        (5, LONG_TEXT),
        (6, "Only this is new."),
    ]
    actual = [(row["doc_id"], row["text"]) for row in result("odd")]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {(row["firsts"], row["document"]) for row in result("odd")} == {
        ("extra", "extra")
    }


def test_empty_input_returns_no_rows(result):
    assert result("empty") == []


def test_passage_deduplication_job_matches_brute_force(spark, tmp_path):
    documents(spark, list(enumerate(TEXTS))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_dicts(
        jobs.deduplicated_passages(spark, str(tmp_path)).orderBy("doc_id")
    )
    assert [words_of(row["text"]) for row in actual] == list(
        get_expected_remaining_words(TEXTS)
    )
    for row, text in zip(actual, TEXTS, strict=True):
        n_removed = len(sentences_of(text)) - len(sentences_of(row["text"]))
        assert row["n_removed_sentences"] == n_removed

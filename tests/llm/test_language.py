"""Test language identification on held-out texts and on inputs it leaves undetermined."""

import re
import string

import pytest
import zstandard

from sectorlink.llm.language import build_dictionaries, detect_language
from tests.llm.corpus import SYLLABLES, TextGenerator, documents, collect_dicts

write = TextGenerator(14)


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, write.prose(20, lang), lang, "web")
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    edge_case_rows = [
        rows[0],
        (None, "ka lo", "aa", None),
        (1, None, "xx", "web"),
        (2, "ka", None, "web"),
    ]
    return build_dictionaries(
        documents(spark, rows + edge_case_rows), 30, 30 * 301, piece_chars=300
    )


def identify_text_languages(spark, texts, dictionaries):
    docs_df = documents(spark, list(enumerate(texts)))
    rows = collect_dicts(
        docs_df.select("doc_id", detect_language("text", dictionaries).alias("verdict"))
    )
    return [row["verdict"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_dictionaries_respect_size_limit_and_skip_invalid_rows(dictionaries):
    assert list(dictionaries) == list(SYLLABLES)
    assert all(len(content.decode()) <= 30 * 301 for content in dictionaries.values())


def test_dictionary_under_size_limit_contains_full_sampled_texts(spark):
    text = "".join(write.words(2_000))
    docs_df = documents(spark, [(1, text), (2, text)])
    chunks = build_dictionaries(docs_df, piece_chars=100)["aa"].decode().split()
    assert sorted(chunks) == sorted(
        text[start : start + 100] for start in range(0, len(text), 100)
    )


def test_predictions_match_compressing_each_text_independently(spark, dictionaries):
    def get_compressed_size(text, dictionary):
        normalized = re.sub(
            f"[0-9{re.escape(string.punctuation)}]", "", text.lower()
        ).encode()
        params = zstandard.ZstdCompressionParameters.from_level(
            5, dict_size=len(dictionary), min_match=4
        )
        total = 0
        for start in range(0, len(normalized), 4096):
            zstd_dict = zstandard.ZstdCompressionDict(
                dictionary, zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=params
            )
            total += len(compressor.compress(normalized[start : start + 4096]))
        return total

    texts = [
        " ".join(write.prose(write.randint(1, n), lang) for lang in SYLLABLES)
        for n in [1, 3, 10, 200] * 10
    ]
    predictions = identify_text_languages(spark, texts, dictionaries)
    for text, prediction in zip(texts, predictions, strict=True):
        (best_size, best_lang), (second_size, _), _ = sorted(
            (get_compressed_size(text, content), lang)
            for lang, content in dictionaries.items()
        )
        margin = 1 - best_size / second_size
        assert (prediction["best_language"], prediction["margin"]) == (
            best_lang,
            pytest.approx(margin),
        )
        assert prediction["language"] == (best_lang if margin >= 0.02 else "und")
    assert {prediction["language"] for prediction in predictions} == {*SYLLABLES, "und"}


def test_tie_is_undetermined_with_alphabetically_first_best_language(spark):
    (prediction,) = identify_text_languages(
        spark, ["ka lo mi"], {"zz": b"ka lo", "aa": b"ka lo"}
    )
    assert prediction == {
        "language": "und",
        "best_language": "aa",
        "score": 0.5,
        "margin": 0,
    }


def test_detects_language_of_held_out_texts_using_full_text(spark, dictionaries):
    languages = [*SYLLABLES] * 20
    texts = [write.prose(6, lang) for lang in languages]
    texts += [
        write.prose(6, "bb").upper(),
        write.prose(300, "aa") + write.prose(20_000, "cc"),
    ]
    predictions = identify_text_languages(spark, texts, dictionaries)
    assert [prediction["language"] for prediction in predictions] == [
        *languages,
        "bb",
        "cc",
    ]
    assert all(0.9 < prediction["score"] <= 1 for prediction in predictions)


def test_low_margin_is_undetermined_but_reports_best_language(spark, dictionaries):
    (prediction,) = identify_text_languages(spark, ["совсем другой язык"], dictionaries)
    assert prediction["language"] == "und" and prediction["best_language"] in SYLLABLES


def test_texts_without_letters_or_without_a_model_are_undetermined(spark, dictionaries):
    undetermined = {"language": "und", "best_language": "und", "score": 0, "margin": 0}
    assert (
        identify_text_languages(spark, [None, "", "12 + 3 €"], dictionaries)
        == [undetermined] * 3
    )
    assert identify_text_languages(
        spark, ["ka lo"], build_dictionaries(documents(spark, []))
    ) == [undetermined]
    assert (
        identify_text_languages(spark, ["ka lo"], {"aa": b"ka"})[0]["language"] == "aa"
    )
    assert identify_text_languages(spark, [], dictionaries) == []

"""Edge case tests for the text and code column functions."""

import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sectorlink.functions import codes, logic, text
from sectorlink.functions.numbers import parse_decimal_comma
from tests.support import create_df, collect_tuples

EXAMPLES = {
    text.trim_whitespace: {"\t10\xa0\n": "10", "　a  b\x85": "a  b", " ": ""},
    text.empty_to_null: {"": None, " ": " "},
    text.clean_cell: {"\xa0": None, "\x1f": "\x1f", "NA": "NA"},
    text.clean_field: {" NA ": None, "na": "na", "007": "007"},
    text.sentence_case: {
        "FABRICAÇÃO DE AÇÚCAR": "Fabricação de açúcar",
        "ÓLEOS. GORDURAS": "Óleos. Gorduras",
        "(ÁB) C. DE": "(Áb) c. De",
        "3D X": "3d x",
        "Ab. cd": "Ab. cd",
        "A!\tB?  C.\xa0D.E": "A!\tB?  c.\xa0d.e",
        "🔧 OFICINA": "🔧 Oficina",
        "--": "--",
        "": "",
    },
    text.strip_accents: {"Ação": "Acao", "Ação": "Acao", "Łǣẞǿ 工坊": "LaeSSo 工坊"},
    text.slugify: {
        "Seção ISIC Rev. 4 (1)": "secao_isic_rev_4_1",
        "_Œuf__nº_": "oeuf_n",
        "工坊": "",
    },
    codes.digits_only: {"01.11-3": "01113", "C": "", "１０1": "1"},
    codes.clean_code: {"n/d": None, " 05 ": "05"},
    codes.is_section: {"A": True, "AB": False, "a": False, "A\n": False, "01": False},
    parse_decimal_comma: {
        "1.234,5": Decimal("1234.50"),
        "-007": Decimal(-7),
        "9.999.999.999.999.999,99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            [
                "12.5",
                "1,234",
                "1" * 17,
                "10.000.000.000.000.000",
                "1.23.456",
                ",5",
                "+1",
            ]
        ),
    },
}


def apply(spark, column_fn, values):
    df = create_df(spark, "value string", [(value,) for value in values])
    return [
        result for (result,) in collect_tuples(df.select(column_fn(F.col("value"))))
    ]


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_matches_examples_and_propagates_null(spark, function):
    examples = {**EXAMPLES[function], None: None}
    assert apply(spark, function, examples) == list(examples.values())


def test_strip_accents_matches_unicode_nfd_decomposition(spark):
    # Use only Unicode 3.2 characters, which both Python and the JVM support.
    supported_chars = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.ucd_3_2_0.category(c)[0] != "C"
    ]
    samples = [
        "".join(supported_chars[start : start + 500])
        for start in range(0, len(supported_chars), 500)
    ]
    expected = [
        "".join(
            text.LETTER_TRANSLITERATIONS.get(char, char)
            for char in unicodedata.normalize("NFD", sample)
            if unicodedata.category(char)[0] != "M"
        )
        for sample in samples
    ]
    assert apply(spark, text.strip_accents, samples) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZ09 ._!çÃß́\xa0\n工", max_size=12), min_size=30, max_size=30))
def test_slugify_and_clean_cell_are_idempotent(spark, values):
    slugs = apply(spark, text.slugify, values)
    assert slugs == [text.slugify_name(value) for value in values]
    assert slugs == [text.slugify_name(slug) for slug in slugs]
    cells = apply(spark, text.clean_cell, values)
    assert cells == apply(spark, text.clean_cell, cells)


def test_sentence_case_handles_long_strings(spark):
    assert apply(spark, text.sentence_case, ["ÁB CD. " * 20_000]) == [
        "Áb cd. " * 20_000
    ]


def test_in_set_compares_as_strings_and_returns_false_for_null(spark):
    results = apply(
        spark, lambda code: logic.in_set(code, [151]), ["151", "0151", "C", None]
    )
    assert results == [True, False, False, False]


def test_if_else_returns_null_for_null_condition(spark):
    results = apply(
        spark, lambda value: logic.if_else(value == "a", "yes", "no"), ["a", "b", None]
    )
    assert results == ["yes", "no", None]

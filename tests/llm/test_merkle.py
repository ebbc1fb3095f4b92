"""Test the Merkle manifest against a reference tree built level by level in plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sectorlink.llm.merkle import (
    LEAF_FIELDS,
    TreeShape,
    audit_copies,
    build_manifest,
    verify_documents,
)
from tests.llm import merkle_model
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df

# With a block size of four, these counts fall below, on and just past block and tier boundaries.
ROW_COUNTS_BY_LANG = {
    None: 3,
    "": 1,
    "Z": 2,
    "a": 4,
    "b": 5,
    "é": 16,
    "￮": 17,
    "😀": 70,
}

ROWS = [
    *(
        (7 * n % 101 - 9, "web", lang, n, f"té {n}")
        for lang in ROW_COUNTS_BY_LANG
        for n in range(ROW_COUNTS_BY_LANG[lang])
    ),
    *[(5, "web", "odd", 2, "same")] * 3,
    (5, "web", "odd", 2, "same id"),
    (None, None, "odd", None, None),
    (None, "-", "odd", -1, ""),
    (6, "1:a", "odd", 2**62, "long " * 200_000),
]


def create_corpus_df(spark, rows):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    conflicting_columns = dict.fromkeys(
        ["node", "position", "proof", "root", "leaf", "levels"], F.lit("extra")
    )
    return with_conflicting_columns(
        create_df(spark, schema, rows).repartition(3)
    ).withColumns(conflicting_columns)


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(2, 2), TreeShape(3, 2)])
def test_manifest_is_independent_of_block_size(spark, shape):
    actual = build_manifest(create_corpus_df(spark, ROWS), shape).collect()
    expected = merkle_model.build_expected_manifest(ROWS, shape.arity)
    assert Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in actual
    ) == Counter((row[0], row[2], *tree_fields) for row, *tree_fields in expected)


def test_single_leaf_is_the_root(spark):
    (row,) = build_manifest(
        create_corpus_df(spark, [(1, None, "en", 2, "é")])
    ).collect()
    assert row.leaf == row.subroot == row.root == merkle_model.digest("1:1-2:en1:22:é")
    assert row.proof == []


def test_empty_input_returns_empty_manifest(spark):
    assert build_manifest(create_corpus_df(spark, [])).collect() == []


def test_audit_detects_tampered_copies(spark):
    tampered_source = F.when(F.col("doc_id") % 2 == 0, "forged").otherwise(
        F.col("source")
    )
    docs_df = create_corpus_df(spark, ROWS).withColumn(
        "copy", F.struct(*LEAF_FIELDS).withField("source", tampered_source)
    )

    def make_copy(row):
        return (
            (row[0], "forged", *row[2:])
            if row[0] is not None and row[0] % 2 == 0
            else row
        )

    actual = audit_copies(docs_df, "copy").collect()
    assert Counter(map(tuple, actual)) == Counter(
        merkle_model.build_expected_audit(ROWS, make_copy)
    )
    assert {row.verified for row in actual} == {True, False}


def test_tampered_row_fails_verification_with_forged_manifest(spark):
    rows = [(n, "web", "en", 1, "a") for n in range(3)]
    tampered_row = (1, "web", "en", 1, "b")
    manifest_df = build_manifest(create_corpus_df(spark, rows))
    forged_df = manifest_df.replace(
        *map(merkle_model.leaf_of, [rows[1], tampered_row]), subset=["leaf"]
    )
    received_df = create_corpus_df(
        spark, [rows[0], tampered_row, rows[2], (3, "web", "en", 1, "added")]
    )
    actual = verify_documents(
        received_df, forged_df, manifest_df.first().root
    ).collect()
    assert {row.doc_id: row.verified for row in actual} == {
        0: True,
        1: False,
        2: True,
        3: False,
    }

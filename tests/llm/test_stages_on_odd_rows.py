"""Test each pipeline stage with nulls, duplicate rows, a very long text and conflicting columns."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    collect_concurrently,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_arrow_table, create_df


def document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, len(text or "")


write = TextGenerator(17)
# Every fifth document contains a synthetic insult.
REGULAR_DOCS = [
    document(n, write.prose(12) + " grobnak" * 2 * (n % 5 == 0)) for n in range(100)
]
DUPLICATE_DOC = document(100, write.prose(12))
NULL_ID_DUPLICATE = document(None, REGULAR_DOCS[1][1])
EMPTY_DOCS = [
    document(101, None),
    document(102, ""),
    document(103, " \n\t"),
    (None,) * 5,
]
ROWS = [
    *REGULAR_DOCS,
    *[DUPLICATE_DOC] * 3,
    NULL_ID_DUPLICATE,
    *EMPTY_DOCS,
    document(2, write.prose(12)),
    document(104, write.prose(12), None, None),
    document(105, write.prose(25_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_df(spark, f"{DOCUMENT_SCHEMA}, n_chars bigint", ROWS).repartition(3)
    )


@pytest.fixture(scope="module")
def result(spark, docs, tmp_path_factory):
    labels_dir = tmp_path_factory.mktemp("labels")
    labels = [
        *((n, int(n % 5 == 0)) for n in range(100)),
        (None, 1),
        (101, None),
        (0, 1),
    ]
    pq.write_table(
        create_arrow_table("doc_id bigint, toxic int", labels),
        labels_dir / "labels.parquet",
    )
    return collect_concurrently(
        **{
            name: lambda stage=stage: stage(spark, docs, str(labels_dir))
            for name, stage in STAGES
        }
    )


def counted(rows):
    return Counter(tuple(row.values())[:5] for row in rows)


@pytest.mark.parametrize("name", [name for name, _ in STAGES[:-1]])
def test_extra_columns_pass_through_unchanged(result, docs, name):
    assert {tuple(row) for row in result(name)} == {tuple(docs.columns)}
    assert {row[column] for row in result(name) for column in docs.columns[5:]} == {
        "extra"
    }


def test_toxicity_filter_drops_only_toxic_rows(result):
    clean_rows = [row for row in ROWS if "grobnak" not in words_of(row[1])]
    assert counted(result("toxicity")) == Counter(clean_rows)


def test_deduplication_keeps_one_copy_and_drops_null_id_duplicate(result):
    assert counted(result("near_duplicates")) == Counter(
        set(ROWS) - {NULL_ID_DUPLICATE}
    )


def test_rows_without_repeated_passages_are_unchanged(result):
    expected = [document(None, "") if row == NULL_ID_DUPLICATE else row for row in ROWS]
    assert counted(result("repeated_passages")) == Counter(expected)


def test_source_mix_samples_non_empty_rows_at_most_twice(result):
    sampled_counts = counted(result("source_mix"))
    assert sampled_counts and sampled_counts <= Counter(
        2 * [row for row in ROWS if row not in EMPTY_DOCS]
    )


def test_packing_preserves_all_documents_and_tokens(result):
    first_chunks = [chunk for chunk in result("packing") if chunk["start"] == 0]
    assert Counter(chunk["doc_id"] for chunk in first_chunks) == Counter(
        row[0] for row in ROWS
    )
    n_packed_tokens = sum(chunk["length"] for chunk in result("packing"))
    assert n_packed_tokens == sum(chunk["doc_tokens"] for chunk in first_chunks)


@pytest.mark.parametrize("name", ["near_duplicates", "source_mix"])
def test_ties_are_broken_by_remaining_columns(spark, name):
    tied_rows = [document(1, DUPLICATE_DOC[1], lang) for lang in "qzamb"]
    df = create_df(spark, f"{DOCUMENT_SCHEMA}, n_chars bigint", tied_rows).repartition(
        3
    )
    assert {row.lang for row in dict(STAGES)[name](spark, df, "").collect()} == {"a"}

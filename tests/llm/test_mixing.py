"""Test source mixing against hand-computed targets and a plain sort by Pareto rank."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sectorlink.llm.mixing import cycling_weights, mix_sources, replicate_documents
from tests.llm.corpus import TextGenerator, collect_concurrently, documents

write = TextGenerator(9)
# Total words per source: "B" has 100, "a" 12,000, "é" 3,000 and the null source 900.
DOC_SIZES_BY_SOURCE = {
    "B": [10] * 10,
    "a": [5, 15, 40] * 200,
    "é": [1, 29] * 100,
    None: [30] * 30,
    "void": [0],
}
SOURCE_SIZE_PAIRS = [
    (source, size) for source, sizes in DOC_SIZES_BY_SOURCE.items() for size in sizes
]
ROWS = [
    (n, " ".join(write.words(size)), "aa", source)
    for n, (source, size) in enumerate(SOURCE_SIZE_PAIRS)
]
EDGE_CASE_ROWS = [
    *[(1, "same row", None, "a")] * 40,
    (None, "w " * 200_000, "aa", "b"),
    (2, None, "aa", "a"),
]


def run_mix_sources(docs_df, **options):
    return mix_sources(
        docs_df, cycling_weights([5, 2, 1]), 1.5, max_copies=2, **options
    )


@pytest.fixture(scope="module")
def result(spark):
    sampling_hash = F.xxhash64(F.lit(0), "doc_id", "text_hash", F.lit(1).cast("long"))
    uniform = (F.pmod(sampling_hash, F.lit(2**52)) + 0.5) / 2**52
    edge_case_df = documents(spark, EDGE_CASE_ROWS)
    return collect_concurrently(
        words=lambda: run_mix_sources(
            documents(spark, ROWS), preference=F.sqrt
        ).withColumn("u", uniform),
        counted=lambda: run_mix_sources(
            documents(spark, ROWS), preference=F.sqrt, count_documents=True
        ),
        odd=lambda: replicate_documents(
            edge_case_df,
            mix_sources(edge_case_df, cycling_weights([1]), 1.0, max_copies=3),
        ),
        empty=lambda: run_mix_sources(documents(spark, [])),
    )


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def test_redistributes_excess_until_no_target_exceeds_its_cap(result):
    # The weights are 5, 2, 1 (void), 5 and 2. Every source except "a" is capped at twice its size.
    targets = {row["source"]: row["target"] for row in result("words")}
    assert targets == pytest.approx(
        {"B": 200, "a": 16_000, "void": 0, "é": 6_000, None: 1_800}
    )
    assert len(result("words")) == len(ROWS)


def test_sampled_size_per_source_is_within_half_a_document_of_target(result):
    for rows in group_by_source(result("words")).values():
        target = rows[0]["target"]
        assert sum(row["size"] * row["expected"] for row in rows) == pytest.approx(
            target
        )
        assert abs(sum(row["size"] * row["copies"] for row in rows) - target) <= 20
        assert all(
            abs(row["copies"] - row["expected"]) < 1 and row["copies"] <= 2
            for row in rows
        )


def test_samples_documents_with_lowest_pareto_rank(result):
    def get_pareto_rank(row):
        probability = row["expected"] % 1
        return row["u"] / (1 - row["u"]) / (probability / (1 - probability))

    rows = sorted(group_by_source(result("words"))["a"], key=get_pareto_rank)
    is_sampled = [row["copies"] > row["expected"] for row in rows]
    assert len({row["expected"] for row in rows}) == 3
    assert is_sampled == sorted(is_sampled, reverse=True) and 0 < sum(is_sampled) < len(
        rows
    )


def test_fixed_size_sample_follows_unequal_inclusion_probabilities(result):
    rows = group_by_source(result("counted"))["a"]
    assert sum(row["copies"] for row in rows) == round(
        sum(row["expected"] for row in rows)
    )
    for size in (5, 15, 40):
        errors = [
            row["copies"] - row["expected"] for row in rows if row["size"] == size
        ]
        assert abs(sum(errors)) < 0.1 * len(errors)


def test_replicating_edge_case_rows_preserves_input_columns(result):
    assert Counter((row["doc_id"], row["copies"]) for row in result("odd")) == {
        (1, "extra"): 120,
        (None, "extra"): 1,
    }


def test_empty_input_returns_empty_mix(result):
    assert result("empty") == []


def test_query_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return spark.createDataFrame(df.toArrow())

    monkeypatch.setattr("sectorlink.llm.mixing.checkpoint", explain_and_materialize)
    run_mix_sources(documents(spark, ROWS[:20])).explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )

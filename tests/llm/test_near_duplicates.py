"""Test PartEnum signatures and near-duplicate groups against an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sectorlink.llm import near_duplicates
from sectorlink.llm.arrays import lengths_to_offsets
from sectorlink.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from sectorlink.llm.partenum import BAND_BITS, PartEnum
from sectorlink.llm.shingles import shingle_sets
from tests.llm.corpus import (
    TextGenerator,
    collect_concurrently,
    documents,
    collect_dicts,
    words_of,
)

WIDTH, PERCENT = 4, 85


def shingles(text):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + WIDTH])
        for i in range(max(len(words) - WIDTH + 1, bool(words)))
    }


def apply_random_edits(generator, words, n_edits):
    words = list(words)
    for index in generator.sample(range(len(words)), n_edits):
        words[index] = f"edit{generator.randrange(10**6)}"
    return words


def build_texts():
    generator = TextGenerator(1)
    texts = [None, "", " \n", "", "One", "ONE", "É", "é", "a b c", "a  b\nC"]
    # Groups of variants on both sides of the similarity threshold, some much larger than a block.
    for length, n_variants in [
        (9, 4),
        (30, 8),
        (90, 40),
        (150, 60),
        (400, 25),
        (30_000, 3),
    ]:
        variants = [generator.words(length)]
        for _ in range(n_variants):
            variants.append(
                apply_random_edits(
                    generator,
                    generator.choice(variants),
                    generator.randint(0, 1 + length // 45),
                )
            )
        texts += [
            " ".join(words[: len(words) - generator.randint(0, 1)])
            for words in variants
        ]
    # A transitive chain whose endpoints do not overlap, and texts that share only boilerplate.
    chain_words = generator.words(420)
    boilerplate = generator.words(70)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 220, 12)]
    texts += [
        " ".join(generator.words(generator.randint(5, 40)) + boilerplate)
        for _ in range(40)
    ]
    generator.shuffle(texts)
    return texts


TEXTS = build_texts()
LONG = TextGenerator(2).prose(30)
OTHER = TextGenerator(3).prose(30)
EDGE_CASE_ROWS = [
    (5, LONG),
    (5, LONG),
    (None, LONG),
    (5, OTHER),
    (None, "alone"),
    (9, None),
    (9, None),
]


@pytest.fixture(scope="module")
def result(spark):
    docs_df = documents(spark, list(enumerate(TEXTS)))
    return collect_concurrently(
        small_blocks=lambda: near_duplicate_groups(
            docs_df, WIDTH, PERCENT, block_sets=6
        ),
        odd=lambda: drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)),
        empty=lambda: near_duplicate_groups(documents(spark, [])),
    )


def cluster_by_brute_force(sets):
    groups = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= PERCENT * (len(left) + len(right) - n_common):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return groups


def test_groups_match_brute_force_across_blocks(result):
    sets = list(map(shingles, TEXTS))
    groups = cluster_by_brute_force(sets)
    assert max(map(groups.count, groups)) > 18 and len(set(groups)) > 50
    columns = ["n_shingles", "component_id", "group_size", "is_first"]
    assert {
        row["doc_id"]: [row[name] for name in columns] for row in result("small_blocks")
    } == {
        n: [len(sets[n]), group, groups.count(group), group == n]
        for n, group in enumerate(groups)
    }


@pytest.mark.parametrize("n_pages", [300, 600])
def test_many_near_misses_need_few_visits_and_lose_no_matches(
    spark, monkeypatch, n_pages
):
    generator = TextGenerator(n_pages)
    template = generator.words(300)
    pages = [
        template + generator.words(generator.randint(28, 34)) for _ in range(n_pages)
    ]
    # Add near-duplicates of some pages, and one page short enough to match a few others.
    pages += [
        *(apply_random_edits(generator, page, 1) for page in pages[::20]),
        template + generator.words(24),
    ]
    texts = [" ".join(page) for page in pages]
    visit_counts = []

    def with_visit_count(plan_fn):
        def wrapper(postings_df):
            visit_counts.append(plan_fn(postings_df).count())
            return plan_fn(postings_df)

        return wrapper

    for name in ("_first_visits", "_all_visits"):
        monkeypatch.setattr(
            near_duplicates, name, with_visit_count(getattr(near_duplicates, name))
        )
    docs_df = documents(spark, list(enumerate(texts)))
    actual = collect_dicts(
        near_duplicate_groups(docs_df, WIDTH, PERCENT, block_sets=16).orderBy("doc_id")
    )
    assert [row["component_id"] for row in actual] == cluster_by_brute_force(
        list(map(shingles, texts))
    )
    assert len(visit_counts) == 2 and sum(visit_counts) < 2.5 * n_pages


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(result):
    actual = [(row["doc_id"], row["text"]) for row in result("odd")]
    assert sorted(actual, key=repr) == sorted(
        [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[3], EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[5]],
        key=repr,
    )
    assert {row["set_id"] for row in result("odd")} == {"extra"}


def test_empty_input_returns_no_groups(result):
    assert result("empty") == []


def test_distinct_words_of_any_length_have_distinct_hashes():
    texts = [
        "x" * n + suffix
        for n in (0, 7, 8, 15, 63, 64, 500)
        for suffix in ("a", "b", "a\0")
    ]
    hashes, _ = shingle_sets(pa.array(texts * 2), WIDTH)
    assert len(set(hashes)) == len(texts)
    assert list(hashes[: len(texts)]) == list(hashes[len(texts) :])


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_sets_at_threshold_share_more_signatures_than_spare_count(percent):
    scheme = PartEnum(percent)
    rng = np.random.default_rng(percent)
    for n_common in [*range(1, 260), 1_000, 20_000]:
        n_different = n_common * (100 - percent) // percent
        hashes = rng.integers(0, 2**64, n_common + n_different, np.uint64)
        for n_left_only in {0, n_different // 2} if n_different else ():
            left = np.sort(hashes[: n_common + n_left_only])
            right = np.sort(hashes[n_left_only:])
            sizes = np.array([len(left), len(right)])
            signatures, set_indices = scheme.signatures(
                np.append(left, right), lengths_to_offsets(sizes)
            )
            shared = np.intersect1d(
                signatures[set_indices == 0], signatures[set_indices == 1]
            )
            counts_by_band = Counter((shared % 2**BAND_BITS).tolist())
            assert any(
                n_shared > scheme.spares[band]
                for band, n_shared in counts_by_band.items()
            )

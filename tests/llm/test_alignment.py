"""Test tokenizer alignment against a token-by-token reference implementation on whole texts."""

import hashlib
import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from sectorlink.llm import jobs, pair_runs
from sectorlink.llm.alignment import align_corpus
from sectorlink.llm.bpe import entry_bytes
from tests.llm.corpus import (
    TextGenerator,
    build_edge_case_texts,
    documents,
    collect_dicts,
)


@pytest.fixture(scope="module")
def files():
    return [
        str(Path(os.environ["TOKENIZER_DIR"], name))
        for name in jobs.ALIGNMENT_TOKENIZER_FILES
    ]


def tokenize(text, tokenizer_a, tokenizer_b):
    """Return (token ID, end byte offset) pairs per tokenizer; both empty if either is lossy."""
    if not text:
        return [], []
    ids_a = tokenizer_a.encode(" " + text, add_special_tokens=False).ids
    ids_b = tokenizer_b.encode(text)
    bytes_a = [entry_bytes(tokenizer_a.id_to_token(token_id)) for token_id in ids_a]
    bytes_b = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, tokenizer_b.id_to_piece(ids_b))
    ]
    if {b"".join(bytes_a), b"".join(bytes_b)} != {f" {text}".encode()}:
        return [], []
    encodings = (ids_a, bytes_a), (ids_b, bytes_b)
    return [
        list(zip(ids, accumulate(map(len, token_bytes))))
        for ids, token_bytes in encodings
    ]


def align_pair(tokens_a, tokens_b):
    links = []
    groups = []
    pos_a = 0
    pos_b = 0
    group_start = (0, 0)
    while pos_a < len(tokens_a):
        (id_a, end_a), (id_b, end_b) = tokens_a[pos_a], tokens_b[pos_b]
        links.append((id_a, id_b))
        pos_a = pos_a + (end_a <= end_b)
        pos_b = pos_b + (end_b <= end_a)
        if end_a == end_b:
            spans = tokens_a[group_start[0] : pos_a], tokens_b[group_start[1] : pos_b]
            groups.append(
                "|".join(
                    ",".join(str(token_id) for token_id, _ in span) for span in spans
                )
            )
            group_start = pos_a, pos_b
    return len(tokens_a), len(tokens_b), groups, links


def align_by_brute_force(rows, tokenizer_paths):
    tokenizer_a = Tokenizer.from_file(tokenizer_paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=tokenizer_paths[1])
    tokenizer_a.encode_special_tokens = True
    alignments = [
        (doc_id, *align_pair(*tokenize(text, tokenizer_a, tokenizer_b)))
        for doc_id, text in rows
    ]
    counts = Counter(link for *_, links in alignments for link in links)
    max_counts = Counter()
    for (_, b), n in counts.items():
        max_counts[b] = max(max_counts[b], n)
    doc_stats = Counter()
    for doc_id, n_a, n_b, groups, links in alignments:
        link_stats = sum(counts[a, b] == max_counts[b] for a, b in links), sum(
            map(counts.get, links)
        )
        doc_stats[
            doc_id, n_a, n_b, len(groups), len(links), *link_stats, ";".join(groups)
        ] += 1
    return doc_stats, Counter(
        (a, b, n, n == max_counts[b]) for (a, b), n in counts.items()
    )


def collect_alignment(alignment):
    return tuple(Counter(map(tuple, df.collect())) for df in alignment)


@pytest.mark.parametrize(
    "shape", [{}, {"radix_bits": 1, "fan_in": 3, "block_bytes": 2000}]
)
def test_edge_cases_match_reference_with_single_or_multi_pass_merge(
    spark, files, shape
):
    duplicates = [(7, TextGenerator(1).prose(3))] * 100
    rows = [*enumerate(build_edge_case_texts()), (None, "no id"), *duplicates]
    alignment = align_corpus(documents(spark, rows), *files, **shape)
    assert collect_alignment(alignment) == align_by_brute_force(rows, files)


def test_lossy_or_empty_text_yields_no_tokens(spark, files):
    docs = documents(spark, [(1, "the mark ▁ reads as a space"), (2, None), (3, "")])
    empty_stats = Counter((doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3))
    assert collect_alignment(align_corpus(docs, *files)) == (empty_stats, Counter())


def test_normalizing_tokenizer_receives_whole_texts(spark, files, tmp_path):
    lowercase_tokenizer = Tokenizer.from_file(files[0])
    lowercase_tokenizer.normalizer = normalizers.Lowercase()
    lowercase_tokenizer.save(str(tmp_path / "lower.json"))
    paths = [str(tmp_path / "lower.json"), files[1]]
    rows = [(1, "all in  lower"), (2, "Not so")]
    assert collect_alignment(
        align_corpus(documents(spark, rows), *paths)
    ) == align_by_brute_force(rows, paths)


def test_empty_input_returns_no_rows(spark, files):
    assert collect_alignment(align_corpus(documents(spark, []), *files)) == (
        Counter(),
        Counter(),
    )


@given(
    st.lists(st.dictionaries(st.integers(0, 2**40), st.integers(1, 2**40)), max_size=6)
)
def test_merge_pair_counts_returns_sums_sorted_by_key(partial_counts):
    arrays = (
        np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T
        for counts in partial_counts
    )
    merged = pair_runs.merge_pair_counts(
        pair_runs.compress_columns(*columns) for columns in arrays
    )
    expected = sum(map(Counter, partial_counts), Counter())
    assert list(zip(*pair_runs.decompress_columns(merged))) == sorted(expected.items())


def test_alignment_job_matches_reference_on_sample_data(spark, data_root, files):
    input_dir = str(data_root / "sf0.001")
    docs = collect_dicts(jobs.read_table(spark, input_dir, "documents"))
    doc_stats, _ = align_by_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in docs], files
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in doc_stats
    ]
    assert sorted(
        map(tuple, jobs.token_alignment(spark, input_dir).collect())
    ) == sorted(expected)

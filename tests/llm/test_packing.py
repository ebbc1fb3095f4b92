"""Test that sequence packing preserves every document's tokens and needs little padding."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sectorlink.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from sectorlink.llm.tokenizer import BatchTokenizer
from tests.llm.corpus import TextGenerator, collect_concurrently, documents

LENGTH, END, PAD = 256, 1, 7
TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

write = TextGenerator(7)
ROWS = [
    *(
        (n, write.prose(write.randint(1, 14), write.choice(["aa", "cc"])))
        for n in range(400)
    ),
    (400, None),
    (401, ""),
    (402, " it's\x0bΣΑΣ é ́x y\x1cz <|endoftext|>2024 😀\r\n"),
    (403, write.prose(3_000)),
    (None, "no id"),
    *[(404, "the same row")] * 3,
]


def get_tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def result(spark):
    def pack(tokenizer_file, rows=ROWS):
        return pack_documents(
            documents(spark, rows),
            get_tokenizer_path(tokenizer_file),
            END,
            LENGTH,
            100_000,
        )

    return collect_concurrently(
        **{name: lambda name=name: pack(name) for name in TOKENIZER_FILES},
        sequences=lambda: assemble_sequences(
            pack(TOKENIZER_FILES[0], ROWS[::-1]), PAD, LENGTH
        ),
        empty=lambda: pack(TOKENIZER_FILES[0], []),
    )


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 20)))) == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pieces_contain_every_token_exactly_once(result, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = dict(ROWS)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(result(name), key=lambda piece: piece["start"]):
        ids = tokens_by_doc[piece["doc_id"], piece["copy"], piece["doc_tokens"]]
        assert piece["start"] == len(ids) and 4 * piece["length"] == len(
            piece["token_ids"]
        )
        ids += np.frombuffer(piece["token_ids"], "<u4").tolist()
    assert len(tokens_by_doc) == len(ROWS)
    for (doc_id, _, doc_tokens), ids in tokens_by_doc.items():
        assert ids == [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            END,
        ]
        assert doc_tokens == len(ids)


@pytest.mark.parametrize("cache_bytes", [0, 20_000, 1 << 30])
def test_token_ids_are_independent_of_cache_state(spark, monkeypatch, cache_bytes):
    monkeypatch.setattr("sectorlink.llm.tokenizer._CACHE_BYTES", cache_bytes)
    tokenizer_json = Path(get_tokenizer_path(TOKENIZER_FILES[0])).read_bytes()
    cached_tokenizer = BatchTokenizer(spark.sparkContext.broadcast(tokenizer_json))
    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)
    texts = [text or "" for _, text in ROWS]
    for batch in (["", " "], texts[:3], texts[:3], texts[::-1], texts):
        encodings = reference_tokenizer.encode_batch(batch, add_special_tokens=False)
        ids, counts = cached_tokenizer.encode(pa.array(batch), END)
        assert ids.tolist() == [
            token for encoding in encodings for token in [*encoding.ids, END]
        ]
        assert counts.tolist() == [len(encoding.ids) + 1 for encoding in encodings]


def test_sequences_are_contiguous_nearly_full_and_independent_of_row_order(result):
    sequences = defaultdict(bytes)
    for piece in sorted(result(TOKENIZER_FILES[0]), key=lambda piece: piece["offset"]):
        assert 4 * piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += piece["token_ids"]
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert max(map(len, sequences.values())) == 4 * LENGTH
    assert sum(map(len, sequences.values())) > 0.98 * 4 * LENGTH * len(sequences)
    padding = PAD.to_bytes(4, "little") * LENGTH
    assert {row["sequence_id"]: row["token_ids"] for row in result("sequences")} == {
        sequence_id: (ids + padding)[: 4 * LENGTH]
        for sequence_id, ids in sequences.items()
    }


def test_empty_input_returns_no_pieces(result):
    assert result("empty") == []

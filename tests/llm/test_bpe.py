"""Test BPE encoding and decoding against a naive merge loop and the tokenizers library."""

import hashlib
import json
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sectorlink.llm import jobs
from sectorlink.llm.bpe import BpeCodec
from sectorlink.llm.prefix_encoder import PrefixEncoder
from tests.llm.corpus import build_edge_case_texts, documents, collect_dicts
from tests.support import create_df

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def apply_merges(word, merges, suffix):
    tokens = [*word[:-1], word[-1] + suffix]
    while candidates := [
        (merges.index(p), pos) for pos, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@settings(max_examples=300, deadline=None)
@given(
    st.integers(), st.sampled_from(["", "</w>"]), st.sampled_from(["a", "ab", "abc"])
)
def test_prefix_encoder_matches_naive_merge_loop(seed, suffix, alphabet):
    rng = random.Random(seed)
    vocab = sorted({*alphabet, *(letter + suffix for letter in alphabet)})
    merges = []
    for _ in range(30):
        left = rng.choice([token for token in vocab if "<" not in token])
        right = rng.choice(vocab)
        if left + right not in vocab:
            merges.append((left, right))
            vocab.append(left + right)
    rng.shuffle(vocab)
    encoder = PrefixEncoder(
        {token: i for i, token in enumerate(vocab)}, merges, alphabet, suffix
    )
    words = ["".join(rng.choices(alphabet, k=length)) for length in range(1, 30)]
    for word in words + [
        token.removesuffix(suffix) for token in vocab if len(token) < 40
    ]:
        assert [vocab[i] for i in encoder.encode(word)] == apply_merges(
            word, merges, suffix
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier"):
        PrefixEncoder({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")], "a")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    rows = [
        *enumerate(build_edge_case_texts()),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    codec = BpeCodec(spark, get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    encoded_df = codec.encode_documents(documents(spark, rows))
    actual = encoded_df.withColumn("text", codec.decode("token_ids")).collect()
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), packed(ids), decoded))
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_matches_reference_on_arbitrary_ids(spark, name):
    rng = random.Random(1)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    sequences = [
        [rng.randrange(id_limit) for _ in range(9)] for id_limit in [300, 60_000] * 100
    ]
    ids_df = create_df(
        spark, "ids binary", [(None,), *((packed(ids),) for ids in sequences)]
    )
    actual = ids_df.select(
        BpeCodec(spark, get_tokenizer_path(name)).decode("ids")
    ).collect()
    expected = [
        "",
        *(reference.decode(ids, skip_special_tokens=False) for ids in sequences),
    ]
    assert sorted(text for (text,) in actual) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        BpeCodec(spark, get_tokenizer_path(TOKENIZER_FILES[0]))
        .encode_documents(documents(spark, []))
        .count()
        == 0
    )


def test_rejects_options_that_change_token_ids(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path(TOKENIZER_FILES[0])).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(spark, str(tmp_path / "dropout.json"))


def test_round_trip_job_digests_match_reference(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    reference = Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER_FILE))
    expected = set()
    for doc in collect_dicts(jobs.read_table(spark, input_dir, "documents")):
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        contents = (
            packed(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(c).hexdigest() for c in contents),
            )
        )
    assert sorted(
        map(tuple, jobs.token_round_trip(spark, input_dir).collect())
    ) == sorted(expected)

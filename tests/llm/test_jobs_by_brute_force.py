"""Test the search, packing, mixing and archiving jobs on the provided tables by brute force."""

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import cycle
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sectorlink.llm import jobs
from tests.llm.corpus import collect_concurrently, collect_dicts, words_of

JOBS = [jobs.nearest_embeddings, jobs.packed_pieces, jobs.source_mix]


@pytest.fixture(scope="module")
def result(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    return collect_concurrently(
        **{job.__name__: lambda job=job: job(spark, data_dir) for job in JOBS}
    )


@pytest.fixture(scope="module")
def table(data_root):
    return lambda name: pq.read_table(
        data_root / "sf0.01" / f"{name}.parquet"
    ).to_pylist()


def test_search_has_90_percent_recall_and_exact_cosine_scores(result, table):
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in table("embeddings")}
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector) for vec_id, vector in vectors.items()
    }
    rows_by_query = defaultdict(list)
    for row in sorted(
        result("nearest_embeddings"), key=lambda row: (-row["score"], row["vec_id"])
    ):
        rows_by_query[row["query_id"]].append(row)
    assert rows_by_query.keys() == {
        vec_id for vec_id in unit_vectors if vec_id % 50 == 0
    }

    n_hits = 0
    for query_id, rows in rows_by_query.items():
        cosines = {
            vec_id: vector @ unit_vectors[query_id]
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        }
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert all(abs(row["score"] - cosines[row["vec_id"]]) < 1e-12 for row in rows)
        nearest_ids = sorted(cosines, key=cosines.get)[-5:]
        n_hits += sum(row["vec_id"] in nearest_ids for row in rows)
    assert n_hits >= 0.9 * 5 * len(rows_by_query) > 0


def test_packs_every_token_once_with_little_padding(result, table):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    tokens_by_doc = {
        doc["doc_id"]: [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for doc in table("documents")
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(result("packed_pieces"), key=itemgetter("start")):
        ids = np.array(tokens_by_doc[piece["doc_id"]], "<u4")
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]].tobytes()
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}

    for piece in sorted(result("packed_pieces"), key=itemgetter("offset")):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= 2048
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_mix_samples_each_source_to_its_redistributed_target(result, table):
    docs = {doc["doc_id"]: doc for doc in table("documents")}
    sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(words_of(doc["text"]))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    low, high = 0.0, 2.0 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            name: min(scale * weights[name], 2 * size) for name, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )

    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in result("source_mix"):
        doc = docs.pop(row["doc_id"])
        source = doc["source"]
        assert (row["size"], row["source_size"]) == (
            len(words_of(doc["text"])),
            sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    assert not docs
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in targets
    )


def test_archives_duplicate_payloads_as_revisit_records(spark, table, tmp_path):
    # The provided pages are all unique, so duplicate some of them with smaller IDs.
    pages = table("pages")
    pages += [page | {"page_id": -n} for n, page in enumerate(2 * pages[::10], 1)]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    first_id_by_payload, expected = {}, []
    for page in sorted(pages, key=itemgetter("page_id")):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    get_columns = itemgetter(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert (
        sorted(
            map(get_columns, collect_dicts(jobs.archived_pages(spark, str(tmp_path))))
        )
        == expected
    )
    assert 0 < len(first_id_by_payload) < len(expected)

"""Test WARC archive round trips and file format compliance. All pages are synthetic."""

import base64
import hashlib
import struct

import pytest
import zstandard

from sectorlink.llm.warc import read_archives, write_archives
from sectorlink.llm.warc_format import serialize_page_record, parse_page, read_records
from tests.llm.corpus import TextGenerator, collect_dicts, with_conflicting_columns
from tests.support import create_df

write = TextGenerator(15)
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *(
        (n, f"http://example.org/{n}", f"<html><p>{write.prose(9)}</p></html>")
        for n in range(200)
    ),
    *((n, f"http://example.org/{n}", "<p>not found</p>") for n in range(299, 199, -1)),
    (300, "http://example.org/a b\r\nWARC-Type: forged", FAKE_WARC_HEADER),
    (301, None, None),
    (302, "http://example.org/empty", ""),
    (303, "http://example.org/long", write.prose(30_000)),
    (None, "http://example.org/no-id", FAKE_WARC_HEADER),
    *[(304, "http://example.org/twice", "twice")] * 2,
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "a crawl"
    manifest = collect_dicts(
        write_archives(pages(spark, PAGES), str(archive_dir), file_bytes=120_000)
    )
    assert sum(entry["n_records"] for entry in manifest) == len(PAGES)
    assert {entry["file"] for entry in manifest} == {
        path.name for path in archive_dir.iterdir()
    }
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, folder):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            n
            for n, _, other_html in PAGES
            if n is not None and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    actual = [
        tuple(row.values())
        for row in collect_dicts(read_archives(spark, folder).select(*columns))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_record_decompresses_at_offset_with_embedded_dictionary(spark, folder):
    (row,) = collect_dicts(read_archives(spark, folder).filter("page_id = 7"))
    content = (folder / row["file"].rpartition("/")[2]).read_bytes()
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + length])
    frame = content[row["offset"] :]
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"</html>\r\n\r\n")
    dict_compressed = zstandard.ZstdCompressor(3, dictionary).compress(record)
    assert len(dict_compressed) < 0.8 * len(zstandard.compress(record))


def test_detects_truncation_and_digest_mismatch(folder):
    # Both inputs are corrupted on purpose.
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(memoryview(next(folder.iterdir()).read_bytes()[:-5])))
    with pytest.raises(ValueError, match="digest"):
        parse_page(
            serialize_page_record(1, None, b"sound", "2024").replace(b"sound", b"found")
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")]
    write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    actual = collect_dicts(read_archives(spark, tmp_path))
    assert {row["page_id"]: row["refers_to"] for row in actual} == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, folder, tmp_path):
    assert collect_dicts(write_archives(pages(spark, []), str(tmp_path / "new"))) == []
    assert collect_dicts(read_archives(spark, tmp_path / "new")) == []
    with pytest.raises(ValueError, match="holds files"):
        write_archives(pages(spark, []), str(folder))

"""Write and read web pages as dictionary-compressed WARC files.

Records are compressed individually to allow random access. They would compress poorly on their own,
so a Zstandard dictionary trained on sample records captures their shared content.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import count

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sectorlink.filesystem import SharedPath
from sectorlink.llm.tasks import checkpoint, split_by_bloom_filter
from sectorlink.llm.warc_format import (
    build_dictionary_frame,
    serialize_info_record,
    serialize_page_record,
    parse_page,
    read_records,
)
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.groups import join_totals
from sectorlink.operators.joins import left_join
from sectorlink.sources.files import read_files
from sectorlink.sources.task_files import write_file_atomically

_DICTIONARY_BYTES = 110 << 10
_MIN_SAMPLES = 64
_BATCH_BYTES = 4 << 20
_PAGE_KEY = ["page_id", "url", "payload_hash"]

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    sample_records: int = 2_000,
    sample_bytes: int = 16 << 20,
    file_bytes: int = 64 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by ID, then URL, is
    written as a response record and the rest as revisit records. The dictionary is trained on at
    most ``sample_records`` complete records, totalling at most ``sample_bytes`` of payload. Each
    task writes files of about ``file_bytes``, and task retries are idempotent. Returns one row per
    ``file`` with its ``n_records`` and ``n_bytes``.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. Null IDs sort last.
    Duplicate rows produce identical records, and empty input produces no files. A large payload is
    never split across records, so its file can exceed the target size by that much.
    """
    spark = pages.sparkSession
    output_dir = SharedPath(spark, folder)
    if output_dir.names():
        raise ValueError(f"{folder} holds files already")
    output_dir.create_folder()
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files,
        folder_uri=output_dir.uri(),
        dictionary=_train_dictionary(rows, sample_records, sample_bytes, date),
        date=date,
        file_bytes=file_bytes,
        level=level,
    )
    revisits = _find_revisits(rows.where(F.length("payload") >= min_revisit_bytes))
    # Join only the candidate revisits, so that most payloads are never shuffled.
    keyed_dfs = (
        df.withColumn("key", F.xxhash64("page_id", "url")) for df in (rows, revisits)
    )
    candidates, non_candidates = split_by_bloom_filter(*keyed_dfs, "key")
    with_original = union_by_name(
        [left_join(_with_payload_hash(candidates), revisits, _PAGE_KEY), non_candidates]
    )
    records = with_original.select(*rows.columns, "original").sortWithinPartitions(
        *rows.columns
    )
    return checkpoint(
        records.mapInArrow(
            write_partition, "file string, n_records bigint, n_bytes bigint"
        )
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = tuple(_RECORD_SCHEMA.names),
) -> DataFrame:
    """Read the pages written by ``write_archives``, one row per record.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's ID, for a
    revisit), ``payload_bytes`` and ``payload_digest`` of the full payload, the ``payload`` itself
    (null for a revisit), ``file`` and ``offset``. The output is pruned to ``columns`` inside the
    Python workers. A corrupt archive raises an error.
    """
    files = read_files(spark, folder, "*.warc.zst").select("path", "payload")
    schema = pa.schema(map(_RECORD_SCHEMA.field, columns))
    return files.mapInArrow(
        partial(_read_files, schema=schema), from_arrow_schema(schema)
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return the pages that duplicate an earlier page's payload, with that page as ``original``."""
    keys = checkpoint(_with_payload_hash(pages).select(*_PAGE_KEY))
    payload_groups = keys.groupBy("payload_hash").agg(
        F.min(_page_sort_key()).alias("original"), F.count("*").alias("n_pages")
    )
    duplicate_groups = checkpoint(payload_groups.where("n_pages > 1"))
    duplicates = join_totals(keys, duplicate_groups, ["payload_hash"], "n_pages")
    revisits = duplicates.where(_page_sort_key() > F.col("original"))
    return checkpoint(revisits.select(*_PAGE_KEY, "original").distinct())


def _with_payload_hash(pages: DataFrame) -> DataFrame:
    # SHA-1 is vulnerable to collision attacks, so compare payloads by SHA-256.
    return pages.withColumn("payload_hash", F.unhex(F.sha2("payload", 256)))


def _page_sort_key() -> Column:
    return F.struct(F.isnull("page_id").alias("has_no_id"), "page_id", "url")


def _train_dictionary(
    pages: DataFrame, sample_records: int, sample_bytes: int, date: str
) -> bytes:
    """Train a Zstandard dictionary on a sample of pages.

    Payload sizes are collected first, so only pages that fit the byte budget are fetched.
    """
    size = F.length("payload")
    hashed = pages.withColumn("lot", F.xxhash64("page_id", "url", size))
    sample_keys, remaining_bytes = [], sample_bytes
    for key, n_bytes in hashed.select("lot", size).orderBy("lot").take(sample_records):
        if n_bytes <= remaining_bytes:
            sample_keys.append(key)
            remaining_bytes -= n_bytes
    grouped = hashed.where(F.col("lot").isin(sample_keys)).groupBy("lot")
    sample = [
        page
        for _, page in sorted(grouped.agg(F.min(F.struct(*pages.columns))).collect())
    ]
    # Training fails with too few samples. Pad with empty records, which still contribute headers.
    padding = [(page_id, None, b"") for page_id in range(len(sample), _MIN_SAMPLES)]
    records = [serialize_page_record(*page, date) for page in [*sample, *padding]]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, k=1024, d=8
    ).as_bytes()


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder_uri: str,
    dictionary: bytes,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True
    ).compress
    pages = (page for batch in batches for page in batch.to_pylist())
    frames = (compress(serialize_page_record(**page, date=date)) for page in pages)
    for file_index, first_frame in zip(count(), frames):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.zst"
        header = build_dictionary_frame(dictionary) + compress(
            serialize_info_record(name, date)
        )
        content = bytearray(header + first_frame)
        n_records = 1
        while len(content) < file_bytes and (frame := next(frames, None)):
            content += frame
            n_records += 1
        write_file_atomically(folder_uri, name, content)
        yield pa.record_batch(
            {"file": [name], "n_records": [n_records], "n_bytes": [len(content)]}
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pages, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["payload"], strict=True
        ):
            for offset, record in read_records(memoryview(content.as_buffer())):
                if page := parse_page(record):
                    pages.append(page | {"file": path, "offset": offset})
                    n_bytes += len(record)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, schema)

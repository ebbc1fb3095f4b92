"""Executor-side functions that read CSV files from a folder, one byte range at a time."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from sectorlink.sources.task_files import open_file

# A field may start with a quoted section containing delimiters, line breaks and doubled quotes.
# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^;\n]*+'
FIELDS_PATTERN = rf"{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+"

_PARSE_RESULT_SCHEMA = (
    "struct<ends_quoted: int, n_records: bigint, first_end: bigint, last_end: bigint>"
)
CHUNK_SCAN_SCHEMA = f"n_quotes bigint, readings array<{_PARSE_RESULT_SCHEMA}>"

_EMPTY_LINES_RE = re.compile(rb"(?:\r?\n)*+")
_NEXT_RECORD_RE = re.compile(_EMPTY_LINES_RE.pattern + FIELDS_PATTERN.encode() + rb"\n")
_READ_AHEAD_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20


def survey_chunk(
    path: str, start: int, end: int, length: int
) -> tuple[int, list[tuple]]:
    """Count quotes and find record boundaries in the lines that start within a byte range.

    Whether the first line starts a record or continues a quoted field depends on earlier chunks,
    so a parse result is returned for each case, in that order.
    """
    with open_file(path) as file:
        lines = bytearray(_read_byte_range(file, start, end))
        if start and file.read_at(1, start - 1) != b"\n":
            del lines[: lines.find(b"\n") + 1 or None]
        start = end - len(lines)
        while lines and not lines.endswith(b"\n") and end < length:
            read_ahead = _read_byte_range(
                file, end, min(end + _READ_AHEAD_BYTES, length)
            )
            lines += read_ahead[: read_ahead.find(b"\n") + 1 or None]
            end = start + len(lines)
    is_last = bool(lines) and end == length
    parse_results = [
        _scan_record_boundaries(prefix + lines, start - len(prefix), is_last)
        for prefix in (b"", b'"')
    ]
    return lines.count(b'"'), parse_results


def _scan_record_boundaries(
    lines: bytes, offset: int, is_last: bool
) -> tuple[int, int, int | None, int | None]:
    record_ends, position = [], 0
    while record := _NEXT_RECORD_RE.match(lines, position):
        record_ends.append(position := record.end())
    is_unterminated = not _EMPTY_LINES_RE.fullmatch(lines, position)
    if is_unterminated and is_last:
        record_ends.append(len(lines))
    first_end, last_end = (
        (offset + record_ends[0], offset + record_ends[-1])
        if record_ends
        else (None, None)
    )
    return int(is_unterminated), len(record_ends), first_end, last_end


def fetch_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each block's byte ``_ranges`` and replace that column with ``_header`` and ``_bytes``."""
    for batch in batches:
        ranges = batch["_ranges"]
        sub_batch_ids = (
            np.cumsum(np.subtract(ranges.field("end"), ranges.field("start")))
            // _BATCH_BYTES
        )
        for row_indexes in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(sub_batch_ids)) + 1
        ):
            blocks = batch.take(row_indexes).drop_columns(["_ranges"])
            fetched = [
                _read_header_and_chunk(**byte_range)
                for byte_range in ranges.take(row_indexes).to_pylist()
            ]
            for index, name in enumerate(["_header", "_bytes"]):
                contents = pa.array([parts[index] for parts in fetched], pa.binary())
                blocks = blocks.append_column(name, contents)
            yield blocks


def _read_header_and_chunk(
    path: str, header_end: int, start: int, end: int
) -> tuple[bytes, bytes]:
    with open_file(path) as file:
        return _read_byte_range(file, 0, header_end), _read_byte_range(file, start, end)


def _read_byte_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    content = file.read_at(end - start, start)
    if len(content) < end - start:
        raise OSError("A file has become shorter since it was listed")
    return content

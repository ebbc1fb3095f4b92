"""Executor-side workbook parsing, one Arrow batch at a time."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from sectorlink.sources import xlsx

_ROWS_PER_BATCH = 10_000
_TEXT_SIZE_PER_BATCH = 8 << 20
_SHEET_ROW_TYPE = pa.struct(
    [
        ("row_no", pa.int64()),
        ("previous_row_no", pa.int64()),
        ("cells", pa.map_(pa.int32(), pa.string())),
    ]
)


def decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``payload`` of each file with the rows of its first sheet."""
    for batch in batches:
        file_metadata = batch.drop_columns(["payload"])
        pending_chunks, fill_ratio = [], 0.0
        for file_index, payload in enumerate(batch["payload"]):
            chunks, last_row_no = _decode_workbook(payload.as_py() or b"")
            for chunk in chunks:
                pending_chunks.append((file_index, last_row_no, chunk))
                fill_ratio += max(
                    len(chunk) / _ROWS_PER_BATCH, chunk.nbytes / _TEXT_SIZE_PER_BATCH
                )
                if fill_ratio >= 1:
                    yield _build_record_batch(file_metadata, pending_chunks)
                    pending_chunks, fill_ratio = [], 0.0
        if pending_chunks:
            yield _build_record_batch(file_metadata, pending_chunks)


def _decode_workbook(payload: bytes) -> tuple[Iterable[pa.Array], int | None]:
    """Parse the whole file in one pass before returning rows, as corruption may surface at the end.

    All chunks but the last are buffered compressed, using about as much memory as the file itself.
    """
    placeholder_chunk = pa.array([(None, None, None)], _SHEET_ROW_TYPE)
    compressed_chunks = []
    try:
        chunks = _iter_row_chunks(payload)
        last_chunk = next(chunks, placeholder_chunk)
        for chunk in chunks:
            compressed_chunks.append(_compress_chunk(last_chunk))
            last_chunk = chunk
    except xlsx.CORRUPT_FILE_ERRORS:
        return [placeholder_chunk], None
    return (
        chain(map(_decompress_chunk, compressed_chunks), [last_chunk]),
        last_chunk[-1]["row_no"].as_py() or 0,
    )


def _compress_chunk(chunk: pa.Array) -> pa.Buffer:
    batch = pa.RecordBatch.from_struct_array(chunk)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue()


def _decompress_chunk(compressed: pa.Buffer) -> pa.Array:
    return pa.ipc.open_stream(compressed).read_next_batch().to_struct_array()


def _iter_row_chunks(payload: bytes) -> Iterator[pa.Array]:
    rows, n_characters, previous_row_no = [], 0, 0
    for row_no, cells in xlsx.read_rows(payload):
        rows.append((row_no, previous_row_no, cells))
        n_characters += sum(len(text) for _, text in cells)
        previous_row_no = row_no
        if len(rows) == _ROWS_PER_BATCH or n_characters >= _TEXT_SIZE_PER_BATCH:
            yield pa.array(rows, _SHEET_ROW_TYPE)
            rows, n_characters = [], 0
    if rows:
        yield pa.array(rows, _SHEET_ROW_TYPE)


def _build_record_batch(
    file_metadata: pa.RecordBatch, pending_chunks: Sequence[tuple]
) -> pa.RecordBatch:
    file_indexes, last_row_nos, chunks = zip(*pending_chunks, strict=True)
    chunk_indexes = np.repeat(np.arange(len(chunks)), [len(chunk) for chunk in chunks])
    passthrough = file_metadata.take(np.take(file_indexes, chunk_indexes))
    last_row_no = pa.array(last_row_nos, pa.int64()).take(chunk_indexes)
    return pa.record_batch(
        [*passthrough.columns, last_row_no, *pa.concat_arrays(chunks).flatten()],
        names=[
            *passthrough.column_names,
            "last_row_no",
            *(field.name for field in _SHEET_ROW_TYPE),
        ],
    )

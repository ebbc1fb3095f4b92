"""Split CSV files of any size into blocks of complete records that can be parsed independently.

A line break only ends a record outside quotes, so valid split points depend on all preceding
content. Files are therefore scanned in fixed-size chunks, and the quote state is propagated from
one chunk to the next. A block contains the records that end in one chunk.

Each block row has its file's columns, plus:

* ``_bytes``: the block's records, and ``_n_before``: the number of preceding records in the file;
* ``_header``: bytes that start with the file's first record;
* ``_n_records``: the file's record count, or null if the file is unreadable, i.e. missing or
  truncated (detected by an odd number of quotes).

An empty or unreadable file produces one block with no records.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.sources import csv_tasks, task_files
from sectorlink.sources.csv_tasks import FIELDS_PATTERN

# Serialize these modules with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_tasks)
cloudpickle.register_pickle_by_value(task_files)

CHUNK_BYTES = 4 << 20
RECORD_PATTERN = rf"(?!\r?\n|\z){FIELDS_PATTERN}"

_CHUNKS_PER_TASK = 16
_COMPLETE_LINES_PATTERN = rf"\A(?:{FIELDS_PATTERN}\n)*+"
_SPLIT_SCHEMA = (
    "struct<start: int, end: int, n_before: bigint, n_after: bigint, n_quotes: bigint>"
)


def split_csv_blocks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split files into blocks, using ``payload`` if present, otherwise ``path`` and ``length``."""
    if chunk_bytes < 1:
        raise ValueError("A chunk has at least one byte")
    return (_split_payloads if "payload" in files.columns else _split_paths)(
        files, chunk_bytes
    )


def _split_payloads(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each payload within its own row. This needs no shuffle and supports streaming."""
    file_size = F.length("payload")

    def slice_payload(start: Column, end: Column) -> Column:
        return F.substr("payload", start + 1, end - start)

    def append_split(splits: Column, chunk_end: Column) -> Column:
        previous = F.element_at(splits, -1)

        def build_split(text: Column) -> Column:
            n_after = previous["n_after"] + F.regexp_count(text, F.lit(RECORD_PATTERN))
            n_quotes = F.octet_length(text) - F.octet_length(
                F.replace(text, F.lit('"'))
            )
            counts = previous["n_after"], n_after, previous["n_quotes"] + n_quotes
            return F.struct(
                previous["end"], previous["end"] + F.length(text), *counts
            ).cast(_SPLIT_SCHEMA)

        # Latin-1 decodes each byte to one character, regardless of the file's actual encoding.
        decoded = F.decode(
            slice_payload(previous["end"], F.least(chunk_end, file_size).cast("int")),
            "ISO-8859-1",
        )
        block_text = F.when(
            chunk_end < file_size, F.regexp_extract(decoded, _COMPLETE_LINES_PATTERN, 0)
        ).otherwise(decoded)
        return F.concat(splits, F.transform(F.array(block_text), build_split))

    step = F.lit(chunk_bytes).cast("long")
    chunk_ends = F.sequence(step, step + F.greatest(file_size - 1, F.lit(0)), step)
    initial_splits = F.expr(
        f"cast(array(struct(0, 0, 0, 0, 0)) as array<{_SPLIT_SCHEMA}>)"
    )
    last_split = F.element_at("_cuts", -1)
    first_split = F.get("_filled", 0)
    current_split = F.col("_cut")
    is_readable = last_split["n_quotes"] % 2 == 0
    non_empty_splits = F.when(
        is_readable,
        F.filter("_cuts", lambda split: split["n_after"] > split["n_before"]),
    )
    return (
        files.withColumn("_cuts", F.aggregate(chunk_ends, initial_splits, append_split))
        .withColumns(
            {
                "_filled": non_empty_splits,
                "_n_records": F.when(is_readable, last_split["n_after"]),
            }
        )
        .withColumn("_cut", F.explode_outer("_filled"))
        .select(
            *files.drop("payload").columns,
            "_n_records",
            current_split["n_before"].alias("_n_before"),
            slice_payload(first_split["start"], first_split["end"]).alias("_header"),
            slice_payload(current_split["start"], current_split["end"]).alias("_bytes"),
        )
    )


def _split_paths(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Scan chunks in parallel, resolve their quote state, then fetch the blocks in parallel.

    Each file is read twice, both times by many tasks. Only a few numbers per chunk are shuffled.
    """
    file_size = F.coalesce("length", F.lit(0)).cast("long")
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(file_size - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    chunks = files.withColumn("_start", F.explode(chunk_starts))
    chunk_end = F.least(F.col("_start") + chunk_bytes, file_size)
    n_chunks, n_bytes = chunks.select(
        F.count("*"), F.sum(chunk_end - F.col("_start"))
    ).first()
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    task_bytes = max(chunk_bytes, CHUNK_BYTES) * _CHUNKS_PER_TASK
    n_tasks = max(min(n_chunks, n_cores), (n_bytes or 0) // task_bytes + 1)

    scan_udf = F.udf(csv_tasks.survey_chunk, csv_tasks.CHUNK_SCAN_SCHEMA, useArrow=True)
    scan_result = scan_udf("path", "_start", chunk_end, file_size).alias("_survey")
    blocks = _locate_blocks(
        _resolve_quote_state(chunks.repartition(n_tasks).select("*", scan_result))
    )
    block_ranges = blocks.select(*files.columns, "_n_records", "_n_before", "_ranges")
    schema = (
        block_ranges.drop("_ranges")
        .schema.add("_header", "binary")
        .add("_bytes", "binary")
    )
    return block_ranges.repartition(n_tasks).mapInArrow(csv_tasks.fetch_blocks, schema)


def _resolve_quote_state(chunks: DataFrame) -> DataFrame:
    """Select each chunk's parse result (``_reading``) based on the previous chunk's quote state.

    A chunk either resets the quote state (both parses end the same way), preserves it, or toggles
    it. The current state is therefore the state after the last reset, flipped once for each toggle
    since then.
    """
    chunk_window = Window.partitionBy("path").orderBy("_start")
    parse_results = F.col("_survey.readings")
    end_if_unquoted = parse_results[0]["ends_quoted"]
    end_if_quoted = parse_results[1]["ends_quoted"]
    n_toggles = F.col("_turns")
    base_state = F.last(
        F.when(end_if_unquoted == end_if_quoted, end_if_unquoted - n_toggles),
        ignorenulls=True,
    )
    return (
        chunks.withColumn(
            "_turns", F.count_if(end_if_unquoted > end_if_quoted).over(chunk_window)
        )
        .withColumn(
            "_quoted",
            F.pmod(F.coalesce(base_state.over(chunk_window), F.lit(0)) + n_toggles, 2),
        )
        .withColumn(
            "_reading",
            F.get(parse_results, F.lag("_quoted", 1, 0).over(chunk_window).cast("int")),
        )
    )


def _locate_blocks(chunks: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_readable = F.sum("_survey.n_quotes").over(file_window) % 2 == 0
    has_records = F.coalesce("_n_records", F.lit(0)) > 0
    offsets = {
        "header_end": F.min("_reading.first_end").over(file_window),
        "start": F.max("_reading.last_end").over(preceding_window),
        "end": F.col("_reading.last_end"),
    }
    ranges = [
        F.coalesce(F.when(has_records, offset), F.lit(0)).alias(name)
        for name, offset in offsets.items()
    ]
    n_records = F.sum("_reading.n_records")
    return (
        chunks.withColumn(
            "_n_records", F.when(is_readable, n_records.over(file_window))
        )
        .withColumn("_n_before", F.coalesce(n_records.over(preceding_window), F.lit(0)))
        .withColumn("_ranges", F.struct("path", *ranges))
        .filter(
            F.when(has_records, F.col("_reading.n_records") > 0).otherwise(
                F.col("_start") == 0
            )
        )
    )

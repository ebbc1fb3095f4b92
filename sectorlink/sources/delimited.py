"""Readers for regional CSV files: Latin-1 encoded, ``;``-delimited, with LF or CRLF line endings.

``read_regional_csv`` configures Spark's CSV source for this format. In multiline mode that source
reads each file in a single task, and it cannot number records, use per-file headers or report
corrupt files. The other readers support all of these by parsing block by block. They take a
DataFrame of files with either the bytes in ``payload`` or the ``path`` and ``length`` from
``read_file_versions``. The latter supports any file size: only a single record must fit in memory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions.text import clean_cell, clean_field
from sectorlink.operators.columns import map_text_columns, rename_with
from sectorlink.sources.csv_blocks import CHUNK_BYTES, RECORD_PATTERN, split_csv_blocks
from sectorlink.sources.csv_tasks import FIELD_PATTERN

ENCODING = "ISO-8859-1"

_QUOTED_FIELD_PATTERN = r'(?s)"((?:[^"]++|"")*+)"?(.*)'


def read_regional_csv(
    spark: SparkSession, path: str, encoding: str = ENCODING
) -> DataFrame:
    """Read files of any size that share a header, as string columns with lowercase names."""
    df = spark.read.csv(
        str(path), sep=";", header=True, encoding=encoding, escape='"', multiLine=True
    )
    return map_text_columns(rename_with(df, str.lower), clean_field)


def parse_csv_rows(
    files: DataFrame, encoding: str = ENCODING, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse a DataFrame of files into sheet rows, one per record. Empty lines are skipped."""
    entries = F.transform(
        _fields(F.col("_record")),
        lambda field, index: F.struct(index + 1, clean_cell(field)),
    )
    record = F.posexplode_outer(_records(encoding)).alias("_index", "_record")
    file_columns = files.drop("payload").columns
    previous_row_no = F.col("_n_before") + F.col("_index")
    return (
        split_csv_blocks(files, chunk_bytes)
        .select("*", record)
        .select(
            *file_columns,
            F.col("_n_records").alias("last_row_no"),
            (previous_row_no + 1).alias("row_no"),
            previous_row_no.alias("previous_row_no"),
            F.map_filter(
                F.map_from_entries(entries), lambda _, text: text.isNotNull()
            ).alias("cells"),
        )
    )


def parse_csv_table(
    files: DataFrame,
    columns: Sequence[str],
    encoding: str = ENCODING,
    accepts: Callable[[Column], Column] = F.isnotnull,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Parse ``columns`` as strings, preceded by the file's columns and a 1-based ``record_no``.

    Columns are matched case-insensitively against each file's header. Fields are trimmed, and
    become null if they are empty, ``NA``, or missing from the record or the file. A file produces
    no rows if it is unreadable or if the ``accepts`` predicate rejects its array of header fields.
    """
    first_record = F.regexp_substr(F.decode("_header", encoding), F.lit(RECORD_PATTERN))
    header_names = F.transform("_names", F.lower)
    indexes = [
        F.array_position(header_names, name.lower()).cast("int") - 1 for name in columns
    ]
    records = F.when(accepts(F.col("_names")), _records(encoding))
    values = [
        clean_field(F.get("_fields", F.col("_indexes")[i])).alias(name)
        for i, name in enumerate(columns)
    ]
    return (
        split_csv_blocks(files, chunk_bytes)
        .withColumn("_names", F.transform(_fields(first_record), clean_cell))
        .withColumn("_indexes", F.array(*indexes))
        .select("*", F.posexplode(records).alias("_index", "_record"))
        .withColumn("record_no", F.col("_n_before") + F.col("_index"))
        .filter("record_no > 0")
        .withColumn("_fields", _fields(F.col("_record")))
        .select(*files.drop("payload").columns, "record_no", *values)
    )


def _records(encoding: str) -> Column:
    return F.regexp_extract_all(F.decode("_bytes", encoding), F.lit(RECORD_PATTERN), 0)


def _fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(f";({FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ";")
    )


def _unquote(field: Column) -> Column:
    """Unquote a field's leading quoted section, leaving any trailing text unchanged."""
    quoted_text, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)

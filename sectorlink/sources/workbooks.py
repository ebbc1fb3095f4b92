"""Distributed reading and writing of large collections of .xlsx workbooks."""

import json
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sectorlink.filesystem import SharedPath
from sectorlink.operators.columns import union_by_name
from sectorlink.sources import staging, task_files, workbook_sink, workbook_tasks, xlsx
from sectorlink.sources.files import (
    SHEET_ROW_SCHEMA,
    find_column_number,
    select_data_rows,
    read_files,
    with_header,
)

# Pickle these modules by value, so that executors do not need this package installed.
for _module in (staging, task_files, workbook_sink, workbook_tasks, xlsx):
    cloudpickle.register_pickle_by_value(_module)


def parse_workbook_rows(files_df: DataFrame) -> DataFrame:
    """Parse a DataFrame of files into the rows of each workbook's first sheet.

    All values are strings, and whole numbers have no decimal part. Corrupt files don't fail the job.
    """
    passthrough_fields = [field for field in files_df.schema if field.name != "payload"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(SHEET_ROW_SCHEMA)])
    return files_df.mapInArrow(workbook_tasks.decode_files, schema)


def parse_workbook_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank cell, with ``row_no``, ``col_no`` and ``cell_text``."""
    passthrough_cols = files_df.drop("payload").columns
    cell = F.explode("cells").alias("col_no", "cell_text")
    return parse_workbook_rows(files_df).select(*passthrough_cols, "row_no", cell)


def parse_workbook_table(
    files_df: DataFrame,
    schema: StructType | str,
    skip_rows: int = 0,
    footer_rows: int = 0,
    by_name_within: str | None = None,
) -> DataFrame:
    """Parse workbook data rows into the file's columns, ``row_no`` and the columns of ``schema``.

    Columns are matched by position, starting at column A. If ``by_name_within`` names the column
    that identifies a file, they are matched by header name instead, ignoring case and order. Types
    are never inferred, and a cell that cannot be cast to its declared type becomes null.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_df = parse_workbook_rows(files_df)
    col_numbers = [F.lit(col_no) for col_no in range(1, len(fields) + 1)]
    if by_name_within is not None:
        rows_df = with_header(rows_df, by_name_within, skip_rows)
        header_names = F.transform(F.map_values("header"), F.lower)
        col_numbers = [
            find_column_number(F.col("header"), header_names, name.lower())
            for name in fields.names
        ]
    typed_cols = [
        F.try_element_at("cells", col_no).try_cast(field.dataType).alias(field.name)
        for col_no, field in zip(col_numbers, fields, strict=True)
    ]
    passthrough_cols = files_df.drop("payload").columns
    return select_data_rows(rows_df, skip_rows, footer_rows).select(
        *passthrough_cols, "row_no", *typed_cols
    )


def write_workbooks(
    df: DataFrame,
    folder: str,
    folder_by: str | None = None,
    superseded: str | None = None,
    max_rows: int = xlsx.MAX_ROWS,
    partial: bool = False,
) -> dict[str, int]:
    """Export a DataFrame of any size without a shuffle: each task writes its own workbooks.

    With ``folder_by``, the output is partitioned into ``column=value`` subdirectories. Files are
    published together once all tasks have finished, and those of an earlier export are then moved
    to ``superseded``. A ``partial`` export overwrites only the subdirectories that it has rows for.
    Returns the row count of each published file.
    """
    spark = df.sparkSession
    register_format(spark)
    layout_options = {"folder_by": folder_by, "max_rows": max_rows}
    options = _build_writer_options(
        spark, folder, superseded, partial=partial, **layout_options
    )
    sorted_df = df.sortWithinPartitions(*filter(None, [folder_by, *df.columns]))
    sorted_df.write.format(workbook_sink.WorkbookDataSource.name()).mode(
        "overwrite"
    ).save(**options)
    return _read_manifest_row_counts(spark, folder)


def write_sheets(
    df: DataFrame,
    folder: str,
    replaces: str | None = None,
    superseded: str | None = None,
    max_rows: int = xlsx.MAX_ROWS,
    partial: bool = False,
) -> dict[str, int]:
    """Write one workbook ``<stem>.xlsx`` per ``stem``, published as in ``write_workbooks``.

    ``cells`` holds the values of a row, and the row with the lowest ``record_no`` is the header. A
    workbook is a single file, so one task streams its rows; any beyond ``max_rows`` roll over to
    ``<stem>.2.xlsx``. Existing workbooks are superseded if their stems match ``replaces``.
    """
    sorted_df = df.repartition("stem").sortWithinPartitions(
        "stem", "record_no", "cells"
    )
    spark = df.sparkSession
    naming_options = {"name_by": "stem", "replaces": replaces}
    options = _build_writer_options(
        spark, folder, superseded, max_rows=max_rows, partial=partial, **naming_options
    )
    workbook_sink.write_from_driver(sorted_df.select("stem", "cells"), options)
    return _read_manifest_row_counts(spark, folder)


def format_as_sheets(
    df: DataFrame,
    stems_df: DataFrame,
    columns: Sequence[str],
    position: Column | int = 0,
) -> DataFrame:
    """Format columns as string cells for ``write_sheets``, ordered by ``position``, then by value.

    Both DataFrames identify workbooks by ``stem``. Every stem in ``stems_df`` gets a header row,
    even if it has no data rows.
    """
    cells = F.array(*(F.col(name).cast("string") for name in columns)).alias("cells")
    data_df = df.select("stem", F.lit(position).cast("long").alias("record_no"), cells)
    return union_by_name(
        [data_df, stems_df.select("stem", F.lit(list(columns)).alias("cells"))]
    )


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains a complete set of published workbooks."""
    return SharedPath(spark, f"{folder}/{staging.MANIFEST_FILE}").exists()


def read_published_workbooks(
    spark: SparkSession, folder: str, stem_pattern: str
) -> DataFrame:
    """Read the ``file`` and ``payload`` of published workbooks whose stems match a regex.

    Raises ``FileNotFoundError`` if publishing was interrupted. Rerunning the write repairs it.
    """
    if not is_published(spark, folder):
        raise FileNotFoundError(
            f"No complete set of workbooks is published in {folder}"
        )
    prefix_length = len(SharedPath(spark, folder).uri()) + len("/")
    relative_path = F.substr("path", F.lit(prefix_length + 1)).alias("file")
    files_df = read_files(spark, folder, "*.xlsx").select(relative_path, "payload")
    return files_df.filter(
        F.col("file").rlike(rf"^(?:{stem_pattern})(?:\.\d+)?\.xlsx$")
    )


def register_format(spark: SparkSession) -> None:
    """Register the ``workbooks`` data source for the calling thread; see ``workbook_sink``."""
    spark.dataSource.register(workbook_sink.WorkbookDataSource)
    # Spark resolves Python data sources through the active session, which a new thread lacks.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def _build_writer_options(
    spark: SparkSession, folder: str, superseded: str | None, **options
) -> dict[str, str]:
    folders = {"path": folder, "superseded": superseded}
    uris = {
        name: SharedPath(spark, path).uri() for name, path in folders.items() if path
    }
    return uris | {
        name: str(value) for name, value in options.items() if value is not None
    }


def _read_manifest_row_counts(spark: SparkSession, folder: str) -> dict[str, int]:
    return json.loads(
        SharedPath(spark, f"{folder}/{staging.MANIFEST_FILE}").read_text()
    )

"""Load files as DataFrames with one row per file and its bytes in ``payload``.

The workbook and CSV readers parse these into *sheet rows*, which have the file's other columns and:

* ``row_no``: the 1-based position of a row with at least one cell;
* ``cells``: a map from column number to the trimmed text of the row's non-blank cells;
* ``previous_row_no``: the position of the file's previous sheet row, or 0 for the first;
* ``last_row_no``: the position of the file's last sheet row, 0 if empty or null if unreadable.

An empty or unreadable file produces one row with a null ``row_no``. Because every row includes the
previous and last row numbers, headers, blank rows and footers can be detected without a shuffle.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlink.filesystem import SharedPath
from sectorlink.workspace import materialize

SHEET_ROW_SCHEMA = (
    "last_row_no bigint, row_no bigint, previous_row_no bigint, cells map<int,string>"
)

_MIN_TASK_BYTES = 100 << 10
_MAX_TASK_BYTES = 16 << 20
_TASK_FILES = 1_000

# Spark scans the largest files first, so coalesced partitions are skewed and each core needs several.
_TASKS_PER_CORE = 4


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files under a folder, returning their metadata and ``payload`` bytes.

    Filters on ``path`` are pushed down, so excluded files are never opened.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return _coalesce_small_files(
        _select_file_columns(reader.load(str(folder), format="binaryFile"))
    )


def read_file_versions(spark: SparkSession, *paths: str) -> DataFrame:
    """List ``path``, ``modified_at`` and ``length`` of files at or under ``paths``, without reading them."""
    files = spark.read.options(recursiveFileLookup=True).load(
        list(paths), format="binaryFile"
    )
    return _select_file_columns(files).drop("payload")


def read_flat_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder, or all folders matching a glob, like ``read_files`` but non-recursively.

    Spark's reader skips zero-byte files, so they are added back from its file listing. That lookup
    is materialized, so it runs once no matter how often the result is read.
    """
    files = _coalesce_small_files(
        _select_file_columns(spark.read.load(str(folder), format="binaryFile"))
    )
    listed_paths = pa.table(
        {"path": pa.array(map(unquote, files.inputFiles()), pa.string())}
    )
    path = F.regexp_replace("path", "^file:/+", "file:/")
    empty_files = (
        spark.createDataFrame(listed_paths)
        .select(path.alias("path"))
        .join(files, "path", "anti")
    )
    return files.unionByName(materialize(empty_files), allowMissingColumns=True)


def _coalesce_small_files(files: DataFrame) -> DataFrame:
    """Coalesce a scan's partitions based on the file count and total size.

    Spark assigns each file an open cost of several megabytes, so every few dozen small files would
    otherwise become a separate task, each with its own startup and driver reporting overhead.
    """
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = (
        files.coalesce(n_cores).select(F.count("*"), F.sum("length")).first()
    )
    n_tasks = max(n_files // _TASK_FILES, (n_bytes or 0) // _MAX_TASK_BYTES) + 1
    return files.coalesce(max(n_tasks, _TASKS_PER_CORE * n_cores))


def _select_file_columns(binary_files: DataFrame) -> DataFrame:
    # Unlike the plain path column, this one lets Spark push filters down to the file listing.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return binary_files.select(
        path.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        F.col("content").alias("payload"),
    )


def repartition_for_decoding(files: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition the files stored at ``path`` across all cores, a few megabytes per task.

    Decoding is on the order of a hundred times slower per byte than shuffling, so the scan's own
    partitioning would produce too few tasks, each running too long.
    """
    spark = files.sparkSession
    _, n_bytes = SharedPath(spark, path).size()
    n_usable_cores = min(
        n_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return files.repartition(max(n_usable_cores, n_bytes // _MAX_TASK_BYTES + 1), key)


def is_header(skip_rows: Column | int) -> Column:
    """Return whether a sheet row is the first in its file after skipping ``skip_rows`` positions."""
    return (F.col("previous_row_no") <= skip_rows) & (F.col("row_no") > skip_rows)


def with_header(
    rows: DataFrame, file_key: str, skip_rows: Column | int = 0
) -> DataFrame:
    """Add a ``header`` column containing the cells of each file's header row.

    Each window partition holds one file, which the workbook format limits to about a million rows.
    """
    return rows.withColumn("header", _get_header_value("cells", file_key, skip_rows))


def _get_header_value(column: str, file_key: str, skip_rows: Column | int) -> Column:
    window = (
        Window.partitionBy(file_key)
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.first(F.when(is_header(skip_rows), F.col(column)), ignorenulls=True).over(
        window
    )


def align_cells_to_header() -> Column:
    """Return an array of the row's value for each ``header`` column, with null for blank cells."""
    return F.transform(
        F.map_keys("header"), lambda col_no: F.try_element_at("cells", col_no)
    )


def align_rows_to_header(
    rows: DataFrame, file_key: str, skip_rows: Column | int = 0
) -> DataFrame:
    """Return each file's header and data rows, with one ``cells`` entry per header column.

    ``record_no`` is 0 for the header and increments for each following row, including blank ones.
    """
    previous_row_no = F.col("previous_row_no")
    row_no = F.col("row_no")
    header_row_no = F.col("_top")
    header_columns = {
        "header": _get_header_value("cells", file_key, skip_rows),
        "_top": _get_header_value("row_no", file_key, skip_rows),
    }
    record_nos = F.sequence(
        F.greatest(previous_row_no + 1, header_row_no) - header_row_no,
        row_no - header_row_no,
    )
    return (
        rows.filter(row_no > skip_rows)
        .withColumns(header_columns)
        .withColumn("record_no", F.explode(record_nos))
        .withColumn(
            "cells",
            F.when(F.col("record_no") == row_no - header_row_no, F.col("cells")),
        )
        .withColumns(
            {"column_names": F.map_values("header"), "cells": align_cells_to_header()}
        )
        .drop(*header_columns, "row_no", "previous_row_no", "last_row_no")
    )


def select_data_rows(
    rows: DataFrame, skip_rows: Column | int = 0, footer_rows: Column | int = 0
) -> DataFrame:
    """Return the rows between the header and the footer, with null ``cells`` for blank rows."""
    previous_row_no = F.col("previous_row_no")
    row_no = F.col("row_no")
    position = F.col("_position")
    return (
        rows.filter(previous_row_no > skip_rows)
        .withColumn("_position", F.explode(F.sequence(previous_row_no + 1, row_no)))
        .filter(position <= F.col("last_row_no") - footer_rows)
        .withColumns(
            {"cells": F.when(position == row_no, F.col("cells")), "row_no": position}
        )
        .drop("_position", "previous_row_no", "last_row_no")
    )


def find_column_number(header: Column, names: Column, name: Column | str) -> Column:
    """Return the first ``header`` column number whose entry in the parallel ``names`` is ``name``."""
    return F.get(F.map_keys(header), (F.array_position(names, name) - 1).cast("int"))

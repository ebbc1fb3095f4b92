"""Build and publish the three output workbooks of each edition from the delivered files.

Workbooks are written to ``workbooks/<edition>/<output>.xlsx`` under a release folder. A rerun
replaces all of them, or none if it fails. A refresh does the same for changed editions only.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.filesystem import SharedPath
from sectorlink.functions.aggregates import total
from sectorlink.functions.logic import any_of
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.joins import equi_join, make_semi_join_filter, left_join
from sectorlink.plans.layouts import REQUIRED_KINDS
from sectorlink.plans.release import LONG_OUTPUT, OUTPUTS, WIDE_OUTPUT, build_outputs
from sectorlink.plans.republication import PublishedEditions
from sectorlink.plans.sheets import CLEANERS, EDITION_KEYS, SHEET_ROW_KEYS
from sectorlink.plans.uploads import (
    ARRIVAL_ORDER,
    STATUS_OK,
    Delivery,
    named_data_rows,
    read_named_files,
)
from sectorlink.sources.files import find_column_number, align_rows_to_header
from sectorlink.sources.store import ROW_RANGE_SIZE, KeyedTable, StoredTable
from sectorlink.sources.workbooks import (
    format_as_sheets,
    is_published,
    read_published_workbooks,
    parse_workbook_rows,
    parse_workbook_table,
    write_sheets,
)
from sectorlink.workspace import materialize

# Sheet kinds that can be published with all their source columns.
OPEN_SCHEMA_KINDS = ["wide", "missions"]

_MISSION_SHEETS_TABLE = "mission_sheets"
_FULL_ROW_COLUMNS = ["record_no", "column_names", "cells"]


def compute_delivery_status(inspected: DataFrame) -> DataFrame:
    """Return each edition's required kinds that lack a valid file, or when it became complete.

    This is a single aggregation with fixed-size state per edition, so it also supports streaming.
    """
    is_valid = F.col("status") == STATUS_OK
    first_arrivals = {
        kind: F.min(
            F.when(is_valid & (F.col("file_kind") == kind), F.col("received_at"))
        )
        for kind in REQUIRED_KINDS
    }
    missing_kinds = F.array(
        *(F.when(arrival.isNull(), kind) for kind, arrival in first_arrivals.items())
    )
    is_incomplete = any_of(arrival.isNull() for arrival in first_arrivals.values())
    return inspected.groupBy(*EDITION_KEYS).agg(
        F.count("*").alias("n_files"),
        F.count_if(~is_valid).alias("n_rejected"),
        F.array_compact(missing_kinds).alias("missing_kinds"),
        F.when(~is_incomplete, F.greatest(*first_arrivals.values())).alias("ready_at"),
    )


class DeliveryReport:
    """Processing outcome of every file in a release, backed by a single stored table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, f"{folder}/delivered_files")

    def record(self, uploads: DataFrame, delivery: Delivery) -> None:
        """Store each file's status, whether it was selected, and its edition's missing kinds."""
        statuses = delivery.inspected.select(
            "upload_id", "status", "n_rows", "column_nos"
        )
        selected = delivery.chosen.select("upload_id", F.lit(True).alias("is_chosen"))
        missing_kinds = compute_delivery_status(delivery.inspected).select(
            *EDITION_KEYS, "missing_kinds"
        )
        files = left_join(
            left_join(left_join(uploads.drop("payload"), statuses), selected),
            missing_kinds,
        )
        defaults = {"is_chosen": F.lit(False), "missing_kinds": F.lit(REQUIRED_KINDS)}
        self.table.replace(
            files.withColumns({n: F.coalesce(n, v) for n, v in defaults.items()})
        )

    def used_files(self) -> DataFrame:
        """Return the selected files of complete editions."""
        return self.table.read().filter("is_chosen and size(missing_kinds) = 0")

    def rejected_files(self) -> DataFrame:
        """Return the files that failed validation, with the ``reason``."""
        return (
            self.table.read()
            .filter(F.col("status") != STATUS_OK)
            .withColumnRenamed("status", "reason")
        )

    def unmatched_files(self) -> DataFrame:
        """Return the files whose name matches no file kind."""
        return self.table.read().filter(F.isnull("file_kind"))

    def incomplete_editions(self) -> DataFrame:
        """Return the editions excluded from the release, with the kinds that lack a valid file."""
        incomplete = self.table.read().filter("size(missing_kinds) > 0")
        return incomplete.groupBy(*EDITION_KEYS, "missing_kinds").agg(
            F.count("status").alias("n_files"),
            F.count_if(F.col("status") != STATUS_OK).alias("n_rejected"),
        )


def release_workbooks(
    uploads: DataFrame,
    folder: str,
    further_columns: bool = False,
    superseded_dir: str | None = None,
    order: Sequence[str] = tuple(ARRIVAL_ORDER),
) -> list[str]:
    """Write three workbooks per complete edition and return the long workbook's header.

    If a kind has several valid files, the last by ``order`` is used. ``DeliveryReport`` records
    which files were used or excluded. With ``further_columns``, the wide workbook and the stored
    mission sheets keep all their source columns. Workbooks from an earlier release are moved to
    ``superseded_dir``, which defaults to ``<folder>_superseded``.

    An edition's rows derive from single workbooks, so each of its outputs fits in one task.
    """
    delivery = Delivery(
        uploads, REQUIRED_KINDS + (OPEN_SCHEMA_KINDS if further_columns else []), order
    )
    report = DeliveryReport(uploads.sparkSession, folder)
    report.record(uploads, delivery)
    files = report.used_files()
    editions = files.filter(F.col("file_kind") == REQUIRED_KINDS[0])

    def load_cleaned_rows(kind: str) -> DataFrame:
        rows = named_data_rows(delivery.rows_of(files, kind), kind)
        return CLEANERS[kind](rows.drop("upload_id"))

    outputs = build_outputs(load_cleaned_rows, split_hot_keys=False)
    sheets = _build_output_sheets(outputs, editions)
    if further_columns:
        sheets[WIDE_OUTPUT] = _build_full_wide_sheets(delivery, files)
        _store_mission_sheets(delivery, files, folder)
    _publish(union_by_name(sheets.values()), OUTPUTS, folder, superseded_dir)
    return outputs[LONG_OUTPUT].drop(*SHEET_ROW_KEYS).columns


def release_flat_folder(
    spark: SparkSession,
    input_folder: str,
    edition: int | Column,
    patterns: Mapping[str, str],
    folder: str,
    further_columns: bool = False,
    superseded_dir: str | None = None,
) -> DataFrame:
    """Release the files in a flat folder, classified as in ``read_named_files``.

    If a kind has several valid files, the last by name is used. Returns the total and classified
    row counts of each written workbook, along with the edition's ``source_files``.
    """
    uploads = read_named_files(spark, input_folder, edition, patterns)
    release_workbooks(
        uploads, folder, further_columns, superseded_dir, order=["file_name"]
    )
    used_files = DeliveryReport(spark, folder).used_files()
    file_names = F.sort_array(F.collect_list("file_name")).alias("source_files")
    sources = (
        used_files.filter(F.col("file_kind").isin(REQUIRED_KINDS))
        .groupBy(*EDITION_KEYS)
        .agg(file_names)
    )
    return count_written_rows(spark, folder).join(sources, EDITION_KEYS)


def refresh_workbooks(
    published: PublishedEditions, folder: str, superseded_dir: str | None = None
) -> DataFrame:
    """Rewrite workbooks that are older than their stored outputs and return the affected editions.

    A checkpoint table tracks which uploads the workbooks reflect. It is updated last, so the next
    run picks up any work left by a failed one. A folder without a complete set of workbooks gets
    a full refresh.
    """
    spark = published.table.spark
    checkpoint = KeyedTable(
        spark, f"{folder}/written_editions", EDITION_KEYS, ROW_RANGE_SIZE
    )
    is_incremental = checkpoint.exists() and is_published(spark, f"{folder}/workbooks")
    versions = published.versions(republished_only=is_incremental)
    if is_incremental:
        versions = equi_join(versions, checkpoint.read(), versions.columns, "anti")
    stale_editions = materialize(versions)
    if not (is_incremental and stale_editions.isEmpty()):
        sheets = _build_output_sheets(
            published.outputs_of(stale_editions), stale_editions
        )
        _publish(
            union_by_name(sheets.values()),
            OUTPUTS,
            folder,
            superseded_dir,
            partial=is_incremental,
        )
        checkpoint.upsert(stale_editions)
    return stale_editions.select(*EDITION_KEYS)


def count_written_rows(
    spark: SparkSession, folder: str, editions: DataFrame | None = None
) -> DataFrame:
    """Count the non-blank rows and the classified rows in each edition's written outputs.

    If ``editions`` is given, only their workbooks are decoded. Non-blank cells are counted for
    every column as they are read, which avoids shuffling rows to join them to their header.
    """
    output_name = F.regexp_extract("file", r"/(\w+)", 1)
    files = _read_outputs(spark, folder, OUTPUTS).withColumn("output_name", output_name)
    if editions is not None:
        files = make_semi_join_filter(editions)(files)
    cells = F.col("cells")
    is_data = F.col("previous_row_no") > 0
    is_non_wide_header = ~is_data & (F.col("output_name") != WIDE_OUTPUT)
    class_no = F.when(
        is_non_wide_header, find_column_number(cells, F.map_values(cells), "ocde_class")
    )
    col_no = F.col("col_no")
    n_filled = F.col("n_filled")
    return (
        parse_workbook_rows(files)
        .withColumn("class_no", class_no)
        # Column 0 is a sentinel used to count the rows themselves.
        .withColumn("col_no", F.explode_outer(F.array_prepend(F.map_keys(cells), 0)))
        .groupBy(*EDITION_KEYS, "output_name", "file", "col_no")
        .agg(F.count_if(is_data).alias("n_filled"), F.max("class_no").alias("class_no"))
        .groupBy(*EDITION_KEYS, "output_name")
        .agg(
            total(F.when(col_no == 0, n_filled)).alias("n_rows"),
            total(F.when(col_no == F.col("class_no"), n_filled)).alias("n_classified"),
        )
    )


def read_long_workbooks(
    spark: SparkSession, folder: str, header: Sequence[str]
) -> DataFrame:
    """Read the non-blank rows of the published long workbooks, with the edition keys first."""
    schema = ", ".join(f"{name} string" for name in header)
    rows = parse_workbook_table(_read_outputs(spark, folder, [LONG_OUTPUT]), schema)
    return rows.select(*EDITION_KEYS, *header).dropna(how="all", subset=header)


def publish_full_sheets(delivery: Delivery, files: DataFrame, folder: str) -> None:
    """Write the wide workbooks and store the mission sheets, keeping all their source columns."""
    _store_mission_sheets(delivery, files, folder)
    _publish(_build_full_wide_sheets(delivery, files), [WIDE_OUTPUT], folder, None)


def read_full_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data rows written by ``publish_full_sheets``, each with its header."""
    sheets = {
        "wide": align_rows_to_header(
            parse_workbook_rows(_read_outputs(spark, folder, [WIDE_OUTPUT])), "file"
        ),
        "missions": StoredTable(spark, f"{folder}/{_MISSION_SHEETS_TABLE}").read(),
    }
    rows = union_by_name(
        sheet.withColumn("file_kind", F.lit(kind)) for kind, sheet in sheets.items()
    )
    return rows.filter("record_no > 0").select(
        *EDITION_KEYS, "file_kind", *_FULL_ROW_COLUMNS
    )


def _build_output_sheets(
    outputs: Mapping[str, DataFrame], editions: DataFrame
) -> dict[str, DataFrame]:
    """Format each output as one sheet per edition, including ``editions`` that have no rows."""

    def format_output(name: str, df: DataFrame) -> DataFrame:
        rows = df.select("*", _file_stem(name))
        stems = editions.select(_file_stem(name))
        position = F.col("row_no") if "row_no" in df.columns else 0
        return format_as_sheets(rows, stems, df.drop(*SHEET_ROW_KEYS).columns, position)

    return {name: format_output(name, df) for name, df in outputs.items()}


def _build_full_wide_sheets(delivery: Delivery, files: DataFrame) -> DataFrame:
    wide = align_rows_to_header(delivery.rows_of(files, "wide"), "upload_id")
    return wide.select(_file_stem(WIDE_OUTPUT), "record_no", "cells")


def _store_mission_sheets(delivery: Delivery, files: DataFrame, folder: str) -> None:
    missions = align_rows_to_header(delivery.rows_of(files, "missions"), "upload_id")
    table = StoredTable(files.sparkSession, f"{folder}/{_MISSION_SHEETS_TABLE}")
    table.replace(missions.select(*EDITION_KEYS, *_FULL_ROW_COLUMNS))


def _publish(
    sheets: DataFrame,
    output_names: Sequence[str],
    folder: str,
    superseded_dir: str | None,
    partial: bool = False,
) -> None:
    archive_dir = (
        superseded_dir or f"{SharedPath(sheets.sparkSession, folder).uri()}_superseded"
    )
    write_sheets(
        sheets,
        f"{folder}/workbooks",
        _file_stem_pattern(output_names),
        archive_dir,
        partial=partial,
    )


def _read_outputs(
    spark: SparkSession, folder: str, output_names: Sequence[str]
) -> DataFrame:
    files = read_published_workbooks(
        spark, f"{folder}/workbooks", _file_stem_pattern(output_names)
    )
    return files.withColumn(
        "edition_id", F.substring_index("file", "/", 1).cast("long")
    )


def _file_stem(output_name: str) -> Column:
    return F.concat_ws("/", "edition_id", F.lit(output_name)).alias("stem")


def _file_stem_pattern(output_names: Sequence[str]) -> str:
    return rf"-?\d+/(?:{'|'.join(output_names)})"

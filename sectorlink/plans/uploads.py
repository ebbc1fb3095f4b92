"""Ingestion of uploaded files: decoding, layout validation and loading into the raw tables."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.filesystem import SharedPath
from sectorlink.functions.logic import case_when
from sectorlink.functions.numbers import parse_decimal_comma
from sectorlink.functions.text import slugify
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.groups import get_latest_per_key
from sectorlink.operators.joins import equi_join
from sectorlink.plans.layouts import (
    CSV_KIND,
    LAYOUTS,
    PRODUCTS_LAYOUT,
    layout_value_by_kind,
    footer_rows,
    skip_rows,
)
from sectorlink.plans.sheets import EDITION_KEYS, SHEET_ROW_KEYS
from sectorlink.sources.delimited import parse_csv_rows, parse_csv_table
from sectorlink.sources.files import (
    align_cells_to_header,
    select_data_rows,
    is_header,
    read_files,
    read_flat_folder,
    repartition_for_decoding,
    with_header,
)
from sectorlink.sources.store import ROW_RANGE_SIZE, KeyedTable
from sectorlink.sources.tables import read_table, get_table_path
from sectorlink.sources.workbooks import parse_workbook_rows
from sectorlink.workspace import materialize, run_concurrently

STATUS_OK = "ok"
SHEET_KEYS = ["edition_id", "file_kind"]
ARRIVAL_ORDER = ["received_at", "upload_id"]

_UPLOAD_METADATA_COLUMNS = [*SHEET_KEYS, "received_at"]
_LOCATION_COLUMNS = ["path", "length"]
_MAX_FILE_LENGTH_CONFIG = "spark.sql.sources.binaryFile.maxLength"
_DELIVERY_PATH_PATTERN = r"/(-?\d+)/([a-z]+)[/.][^/]+$"


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``uploads`` table, falling back to its raw files if there is no such table.

    Raw files are expected at ``<edition>/<kind>.<suffix>`` or ``<edition>/<kind>/<any name>``, and
    their modification time is used as ``received_at``. Files at other paths have no kind and are
    rejected. CSV files can be arbitrarily large, so they have no ``payload`` and are read by
    ``path`` and ``length``.
    """
    table_path = get_table_path(folder, "uploads")
    if SharedPath(spark, table_path).exists():
        return repartition_for_decoding(
            read_table(spark, folder, "uploads"), table_path, "upload_id"
        )
    edition, kind = (
        F.regexp_extract("path", _DELIVERY_PATH_PATTERN, group) for group in (1, 2)
    )
    return _files_to_uploads(
        read_files(spark, folder), edition.try_cast("long"), kind, F.col("path")
    )


def read_named_files(
    spark: SparkSession, folder: str, edition: int | Column, patterns: Mapping[str, str]
) -> DataFrame:
    """Read a flat folder as a table of uploads, inferring each file's kind from its name.

    ``patterns`` maps each kind to a pattern for the full file name, where ``*`` matches any text
    and ``?`` any single character. The first match wins, and unmatched files have no kind. To read
    several editions at once, ``folder`` can be a glob and ``edition`` an expression over ``path``.
    """
    if unknown_kinds := patterns.keys() - LAYOUTS.keys():
        raise ValueError(
            f"The kinds of file are {list(LAYOUTS)}, not {sorted(unknown_kinds)}"
        )
    file_name = F.substring_index("path", "/", -1)
    wildcards = {"*": "%", "?": "_"}
    kind_cases = (
        (
            file_name.like(
                re.sub(r"[*?%_\\]", lambda m: wildcards.get(m[0], f"\\{m[0]}"), pattern)
            ),
            kind,
        )
        for kind, pattern in patterns.items()
    )
    return _files_to_uploads(
        read_flat_folder(spark, folder),
        F.lit(edition),
        case_when(kind_cases),
        file_name,
    )


def _files_to_uploads(
    files: DataFrame, edition: Column, kind: Column, file_name: Column
) -> DataFrame:
    uploads = files.select(
        F.xxhash64("path").alias("upload_id"),
        edition.cast("long").alias("edition_id"),
        kind.alias("file_kind"),
        file_name.alias("file_name"),
        F.col("modified_at").alias("received_at"),
        "payload",
        *_LOCATION_COLUMNS,
    )
    # Treat oversized non-CSV files as unreadable instead of failing the job.
    within_size_limit = F.col("length") <= int(
        files.sparkSession.conf.get(_MAX_FILE_LENGTH_CONFIG)
    )
    should_load_payload = ~F.col("file_kind").eqNullSafe(CSV_KIND) & within_size_limit
    metadata_only = uploads.filter(~should_load_payload.eqNullSafe(True)).drop(
        "payload"
    )
    return union_by_name([uploads.filter(should_load_payload), metadata_only])


def select_workbook_uploads(uploads: DataFrame, *columns: str) -> DataFrame:
    """Select the ID, the given ``columns`` and the payload of uploads expected to be workbooks."""
    return uploads.filter(F.col("file_kind") != CSV_KIND).select(
        "upload_id", *columns, "payload"
    )


def _select_csv_uploads(uploads: DataFrame, *columns: str) -> DataFrame:
    content_cols = (
        _LOCATION_COLUMNS
        if set(_LOCATION_COLUMNS) <= set(uploads.columns)
        else ["payload"]
    )
    return uploads.filter(F.col("file_kind") == CSV_KIND).select(
        "upload_id", *columns, *content_cols
    )


def extract_data_rows(uploads: DataFrame) -> DataFrame:
    """Extract the data rows from each workbook, with one entry in ``cells`` per header cell."""
    rows = parse_workbook_rows(select_workbook_uploads(uploads, "file_kind"))
    n_title_rows = skip_rows()
    data_rows = select_data_rows(
        with_header(rows, "upload_id", n_title_rows), n_title_rows, footer_rows()
    )
    return data_rows.select(
        "upload_id", "file_kind", "row_no", align_cells_to_header().alias("cells")
    )


def name_headers(uploads: DataFrame) -> DataFrame:
    """Normalize each workbook's header cells into column names and flag name collisions."""
    headers = (
        parse_workbook_rows(select_workbook_uploads(uploads, "file_kind"))
        .filter(is_header(skip_rows()))
        .withColumn("names", F.transform(F.map_values("cells"), slugify))
        .select(
            "upload_id",
            "names",
            F.posexplode("cells").alias("index", "col_no", "header_text"),
        )
    )
    column_name = F.get("names", "index")
    is_duplicate = F.size(F.array_remove("names", column_name)) < F.size("names") - 1
    return headers.select(
        "upload_id",
        "col_no",
        "header_text",
        column_name.alias("column_name"),
        is_duplicate.alias("collides"),
    )


def read_product_files(uploads: DataFrame, *metadata_cols: str) -> DataFrame:
    """Read records from valid product files, prefixed with the upload ID and any ``metadata_cols``."""

    def is_valid_header(header: Column) -> Column:
        return PRODUCTS_LAYOUT.accepts(PRODUCTS_LAYOUT.respell(header))

    columns = [*PRODUCTS_LAYOUT.required, "vl_unitario"]
    return parse_csv_table(
        _select_csv_uploads(uploads, *metadata_cols), columns, accepts=is_valid_header
    ).select(
        "upload_id",
        *metadata_cols,
        "record_no",
        F.col("co_ncm").alias("ncm"),
        F.col("no_ncm_por").alias("ncm_descr"),
        F.col("co_isic_classe").alias("isic"),
        parse_decimal_comma("vl_unitario").alias("unit_value"),
    )


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Decode workbook and CSV uploads into sheet rows. Also supports streaming DataFrames."""
    workbook_rows = parse_workbook_rows(
        select_workbook_uploads(uploads, *_UPLOAD_METADATA_COLUMNS)
    )
    return workbook_rows.unionByName(
        parse_csv_rows(_select_csv_uploads(uploads, *_UPLOAD_METADATA_COLUMNS)).drop(
            *_LOCATION_COLUMNS
        )
    )


def inspect_files(rows: DataFrame) -> DataFrame:
    """Validate each decoded file and return its ``status``, data row count and column positions.

    Only one row per file is needed: the header, or the last row if there is no header. This
    avoids a shuffle and keeps streaming queries stateless.
    """
    row_no, last_row_no, n_title_rows, header_names = map(
        F.col, ["row_no", "last_row_no", "skip_rows", "names"]
    )
    status = case_when(
        [
            (last_row_no.isNull(), "unreadable"),
            (last_row_no <= n_title_rows, "no_header"),
            (
                layout_value_by_kind(lambda layout: layout.accepts(header_names)),
                STATUS_OK,
            ),
        ],
        "bad_header",
    )
    n_rows = F.greatest(last_row_no - row_no - footer_rows(), F.lit(0))
    return (
        rows.withColumn("skip_rows", skip_rows())
        .filter(_is_status_row(n_title_rows))
        .withColumn(
            "names",
            layout_value_by_kind(lambda layout: layout.respell(F.map_values("cells"))),
        )
        .withColumn("status", status)
        .select(
            "upload_id",
            *_UPLOAD_METADATA_COLUMNS,
            "status",
            F.when(F.col("status") == STATUS_OK, n_rows).alias("n_rows"),
            layout_value_by_kind(
                lambda layout: layout.locate(F.col("cells"), header_names)
            ).alias("column_nos"),
        )
    )


def _is_status_row(n_title_rows: Column) -> Column:
    row_no = F.col("row_no")
    last_row_no = F.col("last_row_no")
    return (
        row_no.isNull()
        | is_header(n_title_rows)
        | ((row_no == last_row_no) & (last_row_no <= n_title_rows))
    )


def read_by_layout(uploads: DataFrame, kind: str) -> DataFrame:
    """Read the data rows of all workbooks of one kind, resolving columns from each file's header."""
    layout, header = LAYOUTS[kind], F.col("header")
    rows = parse_workbook_rows(
        select_workbook_uploads(uploads.filter(F.col("file_kind") == kind))
    )
    column_positions = layout.locate(header, layout.respell(F.map_values(header)))
    rows_with_positions = with_header(rows, "upload_id", layout.skip_rows).withColumn(
        "column_nos", column_positions
    )
    data_rows = select_data_rows(
        rows_with_positions, layout.skip_rows, layout.footer_rows
    )
    return data_rows.select(
        "upload_id", "row_no", *_cells_to_columns(layout.columns, F.col("column_nos"))
    )


def rejected_files(uploads: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the original uploads that failed validation, with the rejection ``reason``."""
    failed = validation_results.filter(F.col("status") != STATUS_OK)
    return uploads.join(
        failed.select("upload_id", F.col("status").alias("reason")), "upload_id"
    )


class Delivery:
    """A batch of uploads, decoded once, with the latest valid file selected per edition and kind.

    ``order`` determines which file is latest. All files are validated, but data rows are retained
    only for ``kinds``.
    """

    def __init__(
        self,
        uploads: DataFrame,
        kinds: Sequence[str] = tuple(LAYOUTS),
        order: Sequence[str] = tuple(ARRIVAL_ORDER),
    ):
        row_filter = F.col("file_kind").isin(*kinds) | _is_status_row(skip_rows())
        self._rows = materialize(
            decode_uploads(uploads).filter(row_filter), partition_by=["file_kind"]
        )
        self.inspected = materialize(inspect_files(self._rows))
        valid_files = self.inspected.filter(F.col("status") == STATUS_OK)
        if missing_order_cols := [
            name for name in order if name not in valid_files.columns
        ]:
            valid_files = valid_files.join(
                uploads.select("upload_id", *missing_order_cols), "upload_id"
            )
        self.chosen = get_latest_per_key(valid_files, SHEET_KEYS, order)

    def rows_of(self, files: DataFrame, kind: str) -> DataFrame:
        """Return the sheet rows of the validated ``files`` of one kind, with their ``column_nos``."""
        kind_filter = F.col("file_kind") == kind
        column_positions = files.filter(kind_filter).select("upload_id", "column_nos")
        return equi_join(
            self._rows.filter(kind_filter), column_positions, ["upload_id"]
        )


def _cells_to_columns(names: Iterable[str], column_positions: Column) -> list[Column]:
    return [
        F.try_element_at("cells", F.get(column_positions, index)).alias(name)
        for index, name in enumerate(names)
    ]


def named_data_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Select the data rows of valid files of one kind and map their cells to the layout's columns."""
    layout = LAYOUTS[kind]
    data_rows = select_data_rows(rows, layout.skip_rows, layout.footer_rows)
    return data_rows.select(
        *SHEET_ROW_KEYS,
        *_cells_to_columns(layout.columns, F.col("column_nos")),
        "upload_id",
    )


def as_stored_sheet(rows: DataFrame, kind: str) -> DataFrame:
    """Convert the rows of valid files of one kind to the schema of that kind's raw table."""
    layout = LAYOUTS[kind]
    if not layout.stored_whole:
        return named_data_rows(rows, kind)
    cell_cols = _cells_to_columns(layout.stored_columns, F.sort_array("column_nos"))
    return rows.select(*SHEET_ROW_KEYS, *cell_cols, "upload_id")


class SheetStore:
    """Raw sheet tables, one per kind. Each row records its source upload, if any.

    A separate ledger table tracks when each loaded file was received, including files with no
    data rows. ``transform`` converts the file rows of one kind into the rows to store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kinds: Sequence[str] = tuple(LAYOUTS),
        transform: Callable[[DataFrame, str], DataFrame] = as_stored_sheet,
    ):
        self.spark, self._shape = spark, transform
        self.tables = {
            kind: KeyedTable(spark, f"{folder}/raw_{kind}", EDITION_KEYS)
            for kind in kinds
        }
        self.ledger = KeyedTable(
            spark, f"{folder}/landed_files", SHEET_KEYS, ROW_RANGE_SIZE
        )

    def start_from(self, sheets: Mapping[str, DataFrame]) -> None:
        """Seed the tables from existing sheets, skipping tables written by an earlier run."""

        def seed_table(kind: str) -> None:
            if not self.tables[kind].exists():
                null_upload_id = F.lit(None).cast("long")
                self.tables[kind].replace(
                    sheets[kind].withColumn("upload_id", null_upload_id)
                )

        run_concurrently(self.spark, [partial(seed_table, kind) for kind in sheets])

    def land(self, delivery: Delivery) -> DataFrame:
        """Overwrite each edition's sheet with the selected file, unless a newer one is already loaded.

        Return the files that were loaded. The ledger is written first, and a file matching its
        ledger entry is reloaded, so retrying a delivery recovers from an interrupted run.
        """
        files = delivery.chosen.filter(F.col("file_kind").isin(*self.tables))
        if self.ledger.exists():
            arrival_key = F.struct(*ARRIVAL_ORDER)
            ledger_entries = self.ledger.read_matching(files.select(*SHEET_KEYS))
            ledger_entries = ledger_entries.select(
                *SHEET_KEYS, arrival_key.alias("landed")
            )
            files = equi_join(
                files,
                ledger_entries,
                SHEET_KEYS,
                "anti",
                condition=F.col("landed") > arrival_key,
            )
        files = materialize(files)
        self.ledger.upsert(files.select(*SHEET_KEYS, *ARRIVAL_ORDER))

        def upsert_sheets(kind: str) -> None:
            sheets = self._shape(delivery.rows_of(files, kind), kind)
            self.tables[kind].upsert(
                sheets, cleared=files.filter(F.col("file_kind") == kind)
            )

        run_concurrently(
            self.spark, [partial(upsert_sheets, kind) for kind in self.tables]
        )
        return files

    def inventory(self) -> DataFrame:
        """Count the stored rows per edition, kind and source upload."""
        rows = union_by_name(
            table.read().select(
                *EDITION_KEYS, F.lit(kind).alias("file_kind"), "upload_id"
            )
            for kind, table in self.tables.items()
        )
        return rows.groupBy(*SHEET_KEYS, "upload_id").agg(F.count("*").alias("n_rows"))

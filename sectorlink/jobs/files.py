"""Jobs that read uploaded files and write workbooks.

The input directory contains either an ``uploads`` table or individual files; see ``read_uploads``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.jobs.dataset import (
    Dataset,
    output_folder,
    publish,
    resolve_superseded_dir,
)
from sectorlink.plans import export, uploads
from sectorlink.plans.layouts import LAYOUTS, REQUIRED_KINDS
from sectorlink.plans.register import classify_register
from sectorlink.plans.republication import PublishedEditions
from sectorlink.plans.uploads import read_uploads, select_workbook_uploads
from sectorlink.plans.workbook_release import (
    count_written_rows,
    read_long_workbooks,
    refresh_workbooks,
    release_workbooks,
)
from sectorlink.sources.workbooks import parse_workbook_cells, parse_workbook_table
from sectorlink.workspace import run_concurrently, create_working_dir


def release_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_extra_columns: bool = False,
    superseded_dir: str | None = None,
) -> DataFrame:
    """Build the three output workbooks for each edition from its uploaded files.

    Returns the rows written to the long workbooks. A corrupt or incomplete delivery is reported and
    blocks only its own edition. ``keep_extra_columns`` passes through columns not in any layout.
    A rerun replaces all workbooks together and moves the previous ones to ``superseded_dir``.
    """
    folder = output_folder(spark, output_dir, "workbook_release")
    archive_dir = resolve_superseded_dir(
        spark, output_dir, superseded_dir, "workbook_release"
    )
    header = release_workbooks(
        read_uploads(spark, data_dir), folder, keep_extra_columns, archive_dir
    )
    return read_long_workbooks(spark, folder, header)


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each upload against its layout and quarantine rejected files with the reason."""
    files = read_uploads(spark, data_dir)
    validation_results = uploads.inspect_files(uploads.decode_uploads(files))
    report = publish(
        validation_results.drop("received_at", "column_nos"),
        output_dir,
        "upload_status",
    )
    publish(uploads.rejected_files(files, report), output_dir, "upload_quarantine")
    return report


def land_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each edition's stored sheets with its latest valid uploads and return row counts.

    The store at ``<output_dir>/sheets`` can be used as input for any job that only reads sheets.
    """
    data = Dataset(spark, data_dir)
    store = uploads.SheetStore(spark, output_folder(spark, output_dir, "sheets"))
    seed_store = partial(
        store.start_from, {kind: data.table(f"raw_{kind}") for kind in LAYOUTS}
    )
    decode_files = partial(uploads.Delivery, read_uploads(spark, data_dir))
    _, delivery = run_concurrently(spark, [seed_store, decode_files])
    store.land(delivery)
    return store.inventory()


def republish_after_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the outputs of editions added or updated by uploads and return change counts.

    The first run against an output directory publishes all stored editions. Reports of rejected
    files and of editions with missing sheets are written alongside the outputs.
    """
    folder = output_folder(spark, output_dir, "published_editions")
    published = _published_editions(spark, data_dir, folder)
    files = read_uploads(spark, data_dir).filter(
        F.col("file_kind").isin(REQUIRED_KINDS)
    )
    delivery = uploads.Delivery(files)
    editions, _ = run_concurrently(
        spark, [partial(published.take_in, delivery), published.start]
    )
    reports = {
        "rejected_files": uploads.rejected_files(
            files.drop("payload"), delivery.inspected
        ),
        "incomplete_editions": editions.filter("size(missing_kinds) > 0").drop(
            "uploads"
        ),
    }
    write_tasks = [
        partial(publish, report, folder, name) for name, report in reports.items()
    ]
    changes, *_ = run_concurrently(
        spark, [partial(published.republish, editions), *write_tasks]
    )
    return changes


def republish_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    superseded_dir: str | None = None,
) -> DataFrame:
    """Run ``republish_after_uploads`` and rewrite workbooks for the rebuilt editions only.

    The first run against an output directory writes workbooks for all editions. Later runs leave
    other editions' files untouched and move replaced files to ``superseded_dir``. Returns the total
    and classified row counts for each workbook written by this run.
    """
    archive_dir = resolve_superseded_dir(
        spark, output_dir, superseded_dir, "published_editions"
    )
    output_dir = output_dir or create_working_dir(spark, "republication")
    republish_after_uploads(spark, data_dir, output_dir)
    folder = output_folder(spark, output_dir, "published_editions")
    rewritten = refresh_workbooks(
        _published_editions(spark, data_dir, folder), folder, archive_dir
    )
    return count_written_rows(spark, folder, rewritten)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first sheet of each workbook into cells, reading all values as strings."""
    return parse_workbook_cells(select_workbook_uploads(read_uploads(spark, data_dir)))


def scan_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data rows from each workbook, skipping title, header and footer rows."""
    return uploads.extract_data_rows(read_uploads(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each workbook's headers into column names and flag name collisions."""
    return uploads.name_headers(read_uploads(spark, data_dir))


def scan_regional_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid product CSV files (Latin-1, semicolon-delimited, decimal commas)."""
    return uploads.read_product_files(read_uploads(spark, data_dir))


def scan_skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each uploaded bridge sheet, skipping the preamble and mapping columns by position."""
    return uploads.read_by_layout(read_uploads(spark, data_dir), "bridge")


def scan_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each uploaded rating sheet with a string schema so codes are not parsed as numbers."""
    files = select_workbook_uploads(
        read_uploads(spark, data_dir).filter("file_kind = 'classes'")
    )
    return parse_workbook_table(
        files, "isic string, ocde_class string", by_name_within="upload_id"
    )


def scan_trim_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each uploaded mission sheet, trimming cells and converting blanks to null."""
    return uploads.read_by_layout(read_uploads(spark, data_dir), "missions")


def sink_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    superseded_dir: str | None = None,
) -> DataFrame:
    """Export the classified register as workbooks partitioned by year, and read them back.

    A rerun moves all previous workbooks from ``output_dir`` to ``superseded_dir``.
    """
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, "register_workbooks")
    archive_dir = resolve_superseded_dir(
        spark, output_dir, superseded_dir, "register_workbooks"
    )
    export.export_register(
        classify_register(data.register, data.verdicts), folder, archive_dir
    )
    return export.read_exported_register(spark, folder)


def _published_editions(
    spark: SparkSession, data_dir: str, folder: str
) -> PublishedEditions:
    data = Dataset(spark, data_dir)
    return PublishedEditions(spark, folder, lambda kind: data.table(f"raw_{kind}"))

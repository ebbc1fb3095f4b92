"""Export the classified register to Excel workbooks and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.sources.workbooks import (
    read_published_workbooks,
    parse_workbook_table,
    write_workbooks,
)
from sectorlink.sources.xlsx import MAX_ROWS

EXPORT_COLUMN_TYPES = {
    "filing_id": "bigint",
    "establishment_id": "bigint",
    "cnae": "string",
    "ocde_class": "string",
    "alias_1": "string",
    "employees": "int",
}


def export_register(
    classified: DataFrame,
    folder: str,
    archive_folder: str | None = None,
    max_rows: int = MAX_ROWS,
) -> dict[str, int]:
    """Write the register to ``<folder>/ref_year=<year>/`` and return each workbook's row count.

    The previous export stays intact until the new one is complete, then moves to ``archive_folder``.
    Files not written by an export are left untouched.
    """
    # Spreadsheet numbers have only 15 digits of precision, so IDs are written as strings.
    ids = {
        name: F.col(name).cast("string")
        for name, dtype in EXPORT_COLUMN_TYPES.items()
        if dtype == "bigint"
    }
    df = classified.withColumns(ids).select(*EXPORT_COLUMN_TYPES, "ref_year")
    return write_workbooks(df, folder, "ref_year", archive_folder, max_rows)


def read_exported_register(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export, deriving ``ref_year`` from each workbook's partition folder."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in EXPORT_COLUMN_TYPES.items())
    df = parse_workbook_table(
        read_published_workbooks(spark, folder, r"ref_year=[^/]*/part-\d+"), schema
    )
    year = (
        F.regexp_extract("file", "^ref_year=([^/]+)/", 1)
        .try_cast("int")
        .alias("ref_year")
    )
    first_col, *other_cols = EXPORT_COLUMN_TYPES
    return df.select(first_col, year, *other_cols)

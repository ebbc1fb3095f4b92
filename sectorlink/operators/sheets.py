"""Extract data rows from raw spreadsheets that still contain titles, headers and footers.

A table holds many sheets, identified by the ``sheet_keys`` columns, and ``row_no`` is a row's
position in its sheet. Only headers and footer positions are aggregated per sheet; a sheet's data
rows are never collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.logic import any_of
from sectorlink.functions.text import trim_whitespace
from sectorlink.operators.groups import top_per_key
from sectorlink.operators.joins import equi_join


def find_headers(
    rows: DataFrame, sheet_keys: Sequence[str], cell_cols: Sequence[str], skip_rows: int
) -> DataFrame:
    """Find each sheet's first non-blank row after ``skip_rows``: ``header_row_no``, ``header``."""
    is_non_blank = any_of(trim_whitespace(name) != "" for name in cell_cols)
    return (
        rows.filter((F.col("row_no") > skip_rows) & is_non_blank)
        .groupBy(*sheet_keys)
        .agg(
            F.min("row_no").alias("header_row_no"),
            F.min_by(F.array(*cell_cols), "row_no").alias("header"),
        )
    )


def filter_rows_below_header(
    rows: DataFrame, headers: DataFrame, sheet_keys: Sequence[str], attach: bool = False
) -> DataFrame:
    """Keep the rows below each sheet's header. With ``attach``, also add the header's columns."""
    is_below_header = F.col("row_no") > F.col("header_row_no")
    return equi_join(
        rows,
        headers,
        sheet_keys,
        "inner" if attach else "semi",
        condition=is_below_header,
    )


def drop_footer_rows(
    rows: DataFrame, sheet_keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Drop the last ``n_rows`` rows of each sheet."""
    row_keys = [*sheet_keys, "row_no"]
    footers = top_per_key(
        rows.select(*row_keys), sheet_keys, [F.desc("row_no")], n_rows, "_from_end"
    )
    return equi_join(rows, footers, row_keys, "anti")

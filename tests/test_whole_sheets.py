"""Tests for aligning sheet rows to their header."""

from sectorlink.sources.files import align_rows_to_header
from sectorlink.sources.workbooks import parse_workbook_rows
from tests.support import assert_same_rows, create_df, create_workbook


def test_workbook_is_decoded_and_shuffled_once(spark, capsys):
    blank_row = [None, None]
    sheet = [["Title", None], blank_row, ["a", "b"], ["1", "2"], blank_row, [None, "3"]]
    files_df = create_df(
        spark, "file bigint, payload binary", [(1, create_workbook(sheet)), (2, b"")]
    )
    records_df = align_rows_to_header(
        parse_workbook_rows(files_df), "file", skip_rows=1
    )
    records_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("MapInArrow"), plan.count("Exchange")) == (1, 1)
    expected_cells = [("a", "b"), ("1", "2"), (None, None), (None, "3")]
    assert_same_rows(
        records_df.select("file", "record_no", "column_names", "cells"),
        [
            (1, record_no, expected_cells[0], row)
            for record_no, row in enumerate(expected_cells)
        ],
    )

"""Tests for row counts of published workbooks."""

from sectorlink.plans.workbook_release import count_written_rows
from sectorlink.sources.workbooks import write_sheets
from tests.support import assert_same_rows


def test_counts_rows_during_decoding_without_window_functions(spark, tmp_path, capsys):
    sheets = {
        "1/crosswalk_long": [
            ["cnae", "ocde_class"],
            ["10", "Alta"],
            ["11", None],
            [None, "Média"],
        ],
        "1/crosswalk_wide": [["ocde_class"], ["Alta"]],
        "1/intensity_by_group": [
            ["ocde_class", "ocde_class"],
            [None, "Alta"],
            [None, None],
        ],
        "2/crosswalk_long": [["ocde_class", "cnae"]],
    }
    records = [
        (stem, *row) for stem, sheet in sheets.items() for row in enumerate(sheet)
    ]
    sheets_df = spark.createDataFrame(
        records, "stem string, record_no bigint, cells array<string>"
    )
    write_sheets(sheets_df, f"{tmp_path}/workbooks", max_rows=3)
    counts_df = count_written_rows(spark, str(tmp_path))
    counts_df.explain()
    assert "Window" not in capsys.readouterr().out
    expected = [
        (1, "crosswalk_long", 3, 2),
        (1, "crosswalk_wide", 1, 0),
        (1, "intensity_by_group", 1, 0),
        (2, "crosswalk_long", 0, 0),
    ]
    assert_same_rows(counts_df, expected)

"""Test column operations on manually entered spreadsheet headers."""

import pytest
from pyspark.sql import functions as F

from sectorlink.operators import columns
from tests.support import create_df, collect_tuples


@pytest.fixture
def sheet(spark):
    df = create_df(spark, "a string, b string, c int", [(" x ", "", 1)])
    return df.toDF("Ativ. divulg.", "Seção `4`", "n")


def test_normalizes_column_names(sheet):
    assert columns.normalize_column_names(sheet).columns == [
        "ativ_divulg",
        "secao_4",
        "n",
    ]


def test_rejects_colliding_normalized_names(sheet):
    with pytest.raises(ValueError, match="secao"):
        columns.normalize_column_names(sheet.toDF("Seção", "SECAO", "n"))


def test_trim_cells_handles_dots_in_column_names(sheet):
    assert collect_tuples(columns.trim_cells(sheet)) == [("x", None, 1)]


def test_missing_columns_raise_errors(sheet):
    with pytest.raises(ValueError, match="typo"):
        columns.drop_columns(sheet, "typo")
    with pytest.raises(ValueError, match="typo"):
        columns.rename_columns(sheet, {"typo": "x"})
    with pytest.raises(ValueError, match="no column 4"):
        columns.drop_by_position(sheet, 4)


def test_drop_by_position_handles_duplicate_names(sheet):
    assert collect_tuples(columns.drop_by_position(sheet.toDF("a", "a", "n"), 1)) == [
        ("", 1)
    ]


def test_rename_columns_can_swap_names(sheet):
    swapped_df = columns.rename_columns(sheet.toDF("a", "b", "c"), {"a": "b", "b": "a"})
    assert swapped_df.columns == ["b", "a", "c"]


def test_moves_columns_in_both_directions(sheet):
    first, second, third = sheet.columns
    assert columns.move_columns_before(sheet, [third], before=first).columns == [
        third,
        first,
        second,
    ]
    assert columns.move_columns_before(sheet, [first], before=third).columns == [
        second,
        first,
        third,
    ]


def test_derived_columns_use_updated_values(sheet):
    derived_df = columns.derive_columns(sheet, n=F.col("n") + 1, twice=F.col("n") * 2)
    assert collect_tuples(derived_df.select("n", "twice")) == [(2, 4)]

"""Test point-in-time bridge reconstruction and column pruning in the as-of crosswalk."""

import re

from pyspark.sql import DataFrameWriter

from sectorlink.jobs.changes import crosswalk_as_of
from sectorlink.plans import edits
from tests.support import assert_same_rows, at, create_df

BRIDGE_SCHEMA = (
    "edition_id bigint, row_no bigint, cnae string, isic string, isic_divisao string, "
    "isic_grupo string, isic_classe string, isic_descr string, isic_obs string"
)
EDITED_ROWS = [(1, 1, "10", "101", "10", "101", None, "First", None)] * 2
OTHER_ROWS = [
    (1, 2, "11", "101", "10", "101", None, "Second", None),
    (1, 2, "11", "101", "10", "101", None, "Second", None),
    (1, 3, None, "20", "20", None, None, None, None),
    (1, 4, "21", "20", "20", None, None, "Not the first", None),
    (2, 1, "10", "101", "10", "101", None, "Never edited", None),
    (None, 1, "30", "3011", "30", "301", "3011", "Without an edition", None),
]
AS_OF_TIMESTAMP = at("2022-01-01T00:00:00Z")


def run_bridge_as_of(spark, changes):
    edit_log = [
        (edit_id, edition, AS_OF_TIMESTAMP, AS_OF_TIMESTAMP, *rest)
        for edit_id, edition, *rest in changes
    ]
    bridge_df = create_df(spark, BRIDGE_SCHEMA, EDITED_ROWS + OTHER_ROWS)
    return edits.get_bridge_as_of(
        bridge_df, create_df(spark, "bridge_edits", edit_log), AS_OF_TIMESTAMP
    )


def test_preserves_duplicates_and_nulls_and_upserts_with_first_description(spark):
    changes = [
        (1, 1, "delete", "10", "101", None),
        (2, 1, "put", "12", "101", " note "),
        (2, 1, "put", "12", "101", " note "),
        (3, 1, "put", "22", "20", ""),
        (4, 1, "put", "40", "4", None),
        (5, None, "put", "31", "3011", None),
        (6, 1, "delete", None, "20", None),
    ]
    upserted_rows = [
        (1, None, "12", "101", "10", "101", None, "First", "note"),
        (1, None, "22", "20", "20", None, None, None, None),
        (1, None, "40", "4", None, None, None, None, None),
        (None, None, "31", "3011", "30", "301", "3011", "Without an edition", None),
    ]
    assert_same_rows(run_bridge_as_of(spark, changes), OTHER_ROWS + upserted_rows)
    assert_same_rows(run_bridge_as_of(spark, []), EDITED_ROWS + OTHER_ROWS)


def test_joins_only_descriptions_needed_by_upserts(spark, monkeypatch):
    right_dfs = []
    original_left_join = edits.left_join

    def spy_left_join(left, right, on):
        right_dfs.append(right)
        return original_left_join(left, right, on)

    monkeypatch.setattr(edits, "left_join", spy_left_join)
    run_bridge_as_of(
        spark, [(1, 1, "put", "12", "101", None), (2, 1, "delete", "21", "20", None)]
    )
    assert_same_rows(*right_dfs, [(1, "101", "First")])


def test_unused_and_derived_columns_are_not_shuffled(
    spark, odd_dir, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    crosswalk_as_of(spark, odd_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    shuffled_columns = set(re.findall(r"(\w+)#", "".join(exchange_inputs)))
    assert "isic_descr" in shuffled_columns
    # In the raw bridge table, c5 holds the description of the national (CNAE) code.
    assert not shuffled_columns & {"c5", "isic_divisao", "isic_grupo", "isic_classe"}

"""Test mapping inheritance by longest-prefix match in the code hierarchy."""

import pytest

from sectorlink.operators import hierarchy
from sectorlink.plans.crosswalk import ACTIVITY_TARGET, ISIC_TARGET, inherit_mappings
from tests.support import assert_same_rows, create_df

CODES_SCHEMA = "edition_id bigint, cnae string"
ACCOUNTS = [
    (1, "1", "a"),
    (1, "101", "b"),
    (1, "101", "b"),
    (1, "1011", None),
    (1, "", "c"),
]
BRIDGE = [
    (1, "1011", "y"),
    (1, "1011", "x"),
    (2, "10", "z"),
    (None, "10", "n"),
    (1, None, "n"),
]
EXPECTED_MAPPINGS = [
    (1, "1", "1", ["a"], None, []),
    (1, "19", "1", ["a"], None, []),
    (1, "101", "101", ["b"], None, []),
    (1, "1011201", "101", ["b"], "1011", ["x", "y"]),
    (1, "101120100000", "101", ["b"], "1011", ["x", "y"]),
    (1, "20", None, [], None, []),
    (1, "", None, [], None, []),
    (1, None, None, [], None, []),
    (2, "1011201", None, [], "10", ["z"]),
    (None, "101", None, [], None, []),
]


def run_inherit_mappings(
    spark, codes, accounts=ACCOUNTS, bridge=BRIDGE, schema=CODES_SCHEMA
):
    mappings = {
        ACTIVITY_TARGET: create_df(
            spark, f"{CODES_SCHEMA}, scnt_ativ string", accounts
        ),
        ISIC_TARGET: create_df(spark, f"{CODES_SCHEMA}, isic string", bridge),
    }
    return inherit_mappings(create_df(spark, schema, codes), mappings)


def get_partition_sizes(df):
    partition_ids = df.selectExpr("*", "spark_partition_id() as task").toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


@pytest.mark.parametrize("schema", [CODES_SCHEMA, "edition_id int, cnae string"])
def test_null_empty_and_duplicate_codes_return_one_row_each(spark, schema):
    codes = [row[:2] for row in EXPECTED_MAPPINGS] * 2
    assert_same_rows(
        run_inherit_mappings(spark, codes, schema=schema), EXPECTED_MAPPINGS
    )


def test_handles_empty_codes_and_mappings(spark):
    assert_same_rows(run_inherit_mappings(spark, []), [])
    assert_same_rows(run_inherit_mappings(spark, [], [], []), [])
    assert_same_rows(
        run_inherit_mappings(spark, [(1, "10")], [], []),
        [(1, "10", None, [], None, [])],
    )


def test_no_shuffle_after_exploding_prefixes(spark, capsys):
    run_inherit_mappings(spark, [(1, "101"), (2, "101")]).explain()
    downstream_plan, explode_node, _ = capsys.readouterr().out.partition(
        "Generate explode"
    )
    assert explode_node and "SortMergeJoin" in downstream_plan
    assert "Exchange" not in downstream_plan


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(hierarchy, "TASK_ROWS", 20)
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    codes = [(edition_id, "101") for edition_id in range(20 * n_partitions)]
    assert len(get_partition_sizes(run_inherit_mappings(spark, codes))) >= n_partitions


def test_skewed_branch_is_split_across_partitions(spark, monkeypatch, configure):
    monkeypatch.setattr(hierarchy, "TASK_ROWS", 20)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    codes = [(1, f"1011{suffix}") for suffix in range(200)]
    inherited_df = run_inherit_mappings(spark, codes)
    assert_same_rows(
        inherited_df, [(*code, "101", ["b"], "1011", ["x", "y"]) for code in codes]
    )
    assert max(get_partition_sizes(inherited_df)) < len(codes) / 2

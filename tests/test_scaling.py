"""Tests for query plan properties that determine whether a job scales on a large cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sectorlink import workspace
from sectorlink.jobs import discover_jobs
from sectorlink.operators import hierarchy
from sectorlink.operators.groups import add_group_counts, join_totals, with_group_totals
from sectorlink.operators.joins import (
    MAX_PUSHDOWN_VALUES,
    assemble_crosswalk,
    make_semi_join_filter,
    left_join,
    salted_join,
)
from sectorlink.plans.employment import build_mission_prefixes
from sectorlink.plans.intensity import classify_products
from tests.support import assert_same_rows, create_df, run_sql

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    return spark.range(0, 48_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as k", "md5(string(id))"
    )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def get_query_plan(job_name, spark, data_dir, capsys):
    discover_jobs()[job_name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


def test_hot_key_is_split_when_joined_to_its_aggregate(skewed, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    assert (
        get_max_partition_share(skewed.join(skewed.groupBy("k").count(), "k", "left"))
        > 0.33
    )
    assert (
        get_max_partition_share(with_group_totals(skewed, ["k"], n=F.count("*"))) < 0.1
    )


def test_salting_distributes_hot_key_without_aqe(spark, skewed, configure):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": False})
    counts_df = add_group_counts(skewed, {"n": ["k"]}, hot_keys=10, broadcast_bytes=0)
    assert get_max_partition_share(counts_df) < 0.2
    assert_same_rows(counts_df, add_group_counts(skewed, {"n": ["k"]}))
    assert (
        get_max_partition_share(
            salted_join(skewed, spark.range(1).toDF("k"), ["k"], ["id"])
        )
        < 0.2
    )


@pytest.mark.parametrize("n_wanted", [3, MAX_PUSHDOWN_VALUES + 1])
def test_semi_join_filter_uses_join_only_above_pushdown_limit(
    spark, skewed, n_wanted, capsys
):
    filtered_df = make_semi_join_filter(spark.range(n_wanted).toDF("k"))(skewed)
    filtered_df.explain()
    assert ("Join" in capsys.readouterr().out) == (n_wanted > MAX_PUSHDOWN_VALUES)
    assert_same_rows(filtered_df, skewed.filter(F.col("k") < n_wanted))


def test_join_totals_avoids_skew_without_aqe(skewed, configure):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": False})
    assert (
        get_max_partition_share(
            join_totals(skewed, skewed.groupBy("k").count(), ["k"], "count")
        )
        < 0.1
    )


def test_hot_mapping_key_is_split_without_forced_skew_join(spark, skewed, configure):
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": False}
    )
    base_df = spark.range(-5, 50).toDF("k")
    mapping_df = spark.range(3).selectExpr("0L as k", "id as v")
    baseline_df = left_join(left_join(base_df, skewed), mapping_df)
    split_df = assemble_crosswalk(base_df, [skewed, mapping_df], ["k"], task_rows=500)
    assert (
        get_max_partition_share(baseline_df) > 0.9
        and get_max_partition_share(split_df) < 0.2
    )
    assert_same_rows(split_df, baseline_df)


def test_empty_salt_buckets_do_not_add_unmatched_rows(spark):
    sizes = [(30, 4), (8, 5), (60, 3)]
    base_df, *mappings = (
        spark.range(n_rows).selectExpr(
            f"nullif(id * id % {n_keys}, 1) as k", f"id % 4 as v{n_rows}"
        )
        for n_rows, n_keys in sizes
    )
    expected_df = left_join(left_join(base_df, mappings[0]), mappings[1])
    assert_same_rows(
        assemble_crosswalk(base_df, mappings, ["k"], task_rows=2), expected_df
    )


@pytest.fixture
def plans_of(spark, odd_dir, monkeypatch, configure):
    """Return a function that runs a job and returns the text of all its physical plans."""
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    def run_job(job_name, **options):
        workspace.materialize(discover_jobs()[job_name](spark, odd_dir, **options))
        return "".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return run_job


@pytest.fixture
def scans_of(plans_of):
    """Return a function that runs a job and counts scans per input table across all its plans."""
    return lambda job_name: Counter(
        re.findall(r"/(\w+)\.parquet\]", plans_of(job_name))
    )


@pytest.mark.parametrize(
    "name", ["crosswalk_long", "crosswalk_wide", "intensity_by_group"]
)
def test_edition_filter_is_pushed_down_to_every_sheet_scan(plans_of, name):
    plans = plans_of(name, editions=[2, 3])
    pushed_filters = re.findall(r"/raw_\w+\.parquet\].*PushedFilters: (.*)", plans)
    assert pushed_filters and all(
        "In(edition_id, [2,3])" in filters for filters in pushed_filters
    )


def test_long_crosswalk_parses_each_sheet_once(scans_of):
    # Parsing a sheet scans it once for the header and once for the rows; accounts also for the footer.
    expected_scans = {"raw_bridge": 2, "raw_accounts": 3, "raw_wide": 1}
    assert scans_of("crosswalk_long") == {
        **expected_scans,
        "raw_classes": 2,
        "raw_long": 2,
    }


def test_group_counts_are_computed_in_single_pass(scans_of):
    assert scans_of("add_group_count") == {"trade_lines": 2}


def test_harmonize_filings_builds_register_once(spark, odd_dir, monkeypatch, capsys):
    monkeypatch.setattr("sectorlink.jobs.filings.publish", lambda df, *_: df)
    plan = get_query_plan("harmonize_filings", spark, odd_dir, capsys)
    assert plan.count("row_number(), 1, Partial") == 1


def test_missions_are_looked_up_once_per_distinct_code_and_prefix_length(spark):
    schema = "edition_id bigint, cnae string"
    codes_df = create_df(
        spark, schema, [(1, "1011201")] * 50 + [(1, "10"), (2, "1011201")]
    )
    missions_df = create_df(spark, schema, [(1, "101"), (1, "102"), (1, "10112")])
    assert_same_rows(
        build_mission_prefixes(codes_df, missions_df).select("prefix"),
        [("101",), ("10112",)],
    )


def test_ratings_are_looked_up_once_per_distinct_class(spark, monkeypatch):
    prefix_dfs = []
    original_explode = hierarchy.explode_prefixes

    def record_prefixes(*args):
        prefix_dfs.append(original_explode(*args))
        return prefix_dfs[-1]

    monkeypatch.setattr(hierarchy, "explode_prefixes", record_prefixes)
    ratings = [
        (1, "30", "Média"),
        (1, "303", "Alta"),
        (1, "301", "Alta"),
        (1, "301", "Média"),
    ]
    expected = {
        (1, "3030"): ("303", "Alta"),
        (1, "3020"): ("30", "Média"),
        (1, "3011"): ("301", None),
        (1, None): (None, None),
        (2, "3030"): (None, None),
    }
    products = [(*key, f"{i:08}") for i, key in enumerate([*expected] * 40)]
    classified_df = classify_products(
        create_df(spark, "edition_id bigint, isic string, ncm string", products),
        create_df(spark, "edition_id bigint, isic string, ocde_class string", ratings),
    )
    assert_same_rows(classified_df, [(*row, *expected[row[:2]]) for row in products])
    # Four prefixes for each of the four classes, plus one row for the null class.
    assert [df.count() for df in prefix_dfs] == [17]


@pytest.mark.parametrize(
    "name", ["crosswalk_long", "classify_filings", "load_trade_lines"]
)
def test_whole_stage_codegen_produces_same_results(name, spark, odd_dir, configure):
    configure(
        {
            "spark.sql.codegen.wholeStage": True,
            "spark.sql.codegen.factoryMode": "FALLBACK",
        }
    )
    assert_same_rows(discover_jobs()[name](spark, odd_dir), run_sql(name, odd_dir))


def test_register_is_column_pruned_and_partially_deduplicated_before_shuffle(
    spark, odd_dir, capsys
):
    plan = get_query_plan("label_by_rules", spark, odd_dir, capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    read_columns = {column.split(":")[0] for column in read_schema.split(",")}
    assert read_columns == {
        "filing_id",
        "establishment_id",
        "ref_year",
        "filed_at",
        "cnae",
    }
    assert "row_number(), 1, Partial" in plan


def test_line_validity_filters_are_pushed_down_to_scan(spark, odd_dir, capsys):
    plan = get_query_plan("trade_by_mission", spark, odd_dir, capsys)
    assert re.search(
        r"PushedFilters: .*In\(flow.*GreaterThanOrEqual\(value_cents,0\)", plan
    )
    assert plan.count("trade_lines.parquet") == 1


@pytest.mark.parametrize(
    "name", ["label_by_rules", "rule_usage", "sector_specialisation"]
)
def test_code_is_cleaned_once_for_all_rules(name, spark, odd_dir, capsys):
    assert get_query_plan(name, spark, odd_dir, capsys).count("regexp_replace") == 1


def test_as_of_join_deduplicates_lines_once(spark, odd_dir, capsys, configure):
    configure({"spark.sql.adaptive.enabled": False})
    assert (
        get_query_plan("trade_activity_as_of", spark, odd_dir, capsys).count(
            "trade_lines.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalize_descriptions",
        "scan_regional_csv",
        "product_intensity",
        "trade_activity_as_of",
    ],
)
def test_text_prefix_and_range_jobs_avoid_python_udfs_and_nested_loop_joins(
    name, spark, odd_dir, capsys
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        get_query_plan(name, spark, odd_dir, capsys),
    )


def test_intermediate_results_are_written_to_shared_directory(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        workspace.get_shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))

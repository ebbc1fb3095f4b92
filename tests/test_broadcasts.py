"""Test that tables keyed by edition and code are never broadcast, since they grow with the data."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from sectorlink.jobs import discover_jobs
from sectorlink.streaming.monitors import count_edges_by_cardinality
from tests.support import assert_same_rows, create_df

# Matches a BroadcastExchange with both bigint and string join keys, plus its child plan node.
_EDITION_CODE_BROADCAST_PATTERN = re.compile(
    r"BroadcastExchange (?=.*, bigint,)(?=.*, string,).*\n.*"
)


@pytest.fixture
def growing_broadcasts(configure, monkeypatch):
    """Return a function that finds unbounded broadcasts in a result and its intermediate writes.

    Spark estimates every table as small on tiny files, as it does for large, well-compressed tables.
    """
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **options)

    def find_unbounded_broadcasts(result_df):
        with redirect_stdout(StringIO()) as plans:
            for df in [*written_dfs, result_df]:
                df.explain()
        broadcasts = _EDITION_CODE_BROADCAST_PATTERN.findall(plans.getvalue())
        return [node for node in broadcasts if "TakeOrderedAndProject" not in node]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return find_unbounded_broadcasts


@pytest.mark.parametrize(
    "name",
    [
        "employment_by_isic",
        "learn_bridge_links",
        "balance_bridge_flows",
        "crosswalk_as_of",
        "recode_to_latest_edition",
        "intensity_edges",
        "rule_conflicts",
        "approx_wage_quantiles",
        "classify_filings",
        "crosswalk_wide_classified",
        "employment_by_intensity",
        "intensity_transitions",
        "product_vs_exporter_intensity",
        "publish_protected_employment",
        "sink_workbooks",
        "intensity_by_group_strict",
        "intensity_by_group",
        "reverse_crosswalk",
    ],
)
def test_code_tables_are_not_broadcast(spark, odd_dir, growing_broadcasts, name):
    assert growing_broadcasts(discover_jobs()[name](spark, odd_dir)) == []


def test_counts_edges_by_cardinality_without_broadcast(spark, growing_broadcasts):
    schema = "edition_id bigint, isic string, cnae string, last_edit_id bigint"
    edges = [
        (1, "10", "10", None),
        (1, "15", "15", 7),
        (1, "15", "16", None),
        (2, "15", "15", 8),
    ]
    counts_df = count_edges_by_cardinality(create_df(spark, schema, edges))
    assert growing_broadcasts(counts_df) == []
    assert_same_rows(counts_df, [(1, "1:1", 1, 0), (1, "1:n", 2, 1), (2, "1:1", 1, 1)])

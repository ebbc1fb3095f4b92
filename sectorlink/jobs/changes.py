"""Change-tracking jobs for bridge edits and differences between editions."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sectorlink.jobs.dataset import Dataset, output_folder, publish
from sectorlink.plans import editions, edits
from sectorlink.plans.crosswalk import get_distinct_links
from sectorlink.plans.release import build_crosswalk, with_materialized_mappings
from sectorlink.plans.rule_data import NATIONAL_LEVELS
from sectorlink.workspace import materialize


def merge_bridge_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the stored bridge, quarantining invalid edits.

    Handles late-arriving and duplicate edits.
    """
    dataset = Dataset(spark, data_dir)
    stored_bridge = edits.StoredBridge(
        spark, output_folder(spark, output_dir, "bridge")
    )
    stored_bridge.start_from(dataset.sheet("bridge"))
    stored_bridge.merge(dataset.table("bridge_edits"))
    return stored_bridge.read()


def bridge_edge_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the version history of each bridge edge so past crosswalks can be reproduced."""
    dataset = Dataset(spark, data_dir)
    history_df = edits.build_edge_history(
        dataset.sheet("bridge"), dataset.table("bridge_edits")
    )
    return publish(history_df, output_dir, "bridge_history")


def refresh_intensity_after_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored rule evidence from the bridge edits and list the reclassified groups.

    Edits from previous runs with the same output directory remain applied and are still reported.
    """
    dataset = Dataset(spark, data_dir)
    stored_evidence = edits.StoredEvidence(
        spark, partial(output_folder, spark, output_dir)
    )
    stored_evidence.refresh(dataset.sheet, dataset.table("bridge_edits"))
    return stored_evidence.report.read()


def crosswalk_as_of(
    spark: SparkSession, data_dir: str, instant: str = "2023-01-01T00:00:00Z"
) -> DataFrame:
    """Rebuild the long crosswalk, including classes, from a point-in-time snapshot of the bridge.

    ``instant`` is an ISO 8601 timestamp, interpreted as UTC if it has no offset.
    """
    dataset = Dataset(spark, data_dir)
    parsed_ts = datetime.fromisoformat(instant)
    as_of_ts = parsed_ts.replace(tzinfo=parsed_ts.tzinfo or UTC)
    published_df = materialize(
        dataset.sheet("bridge").drop("cnae_descr", *NATIONAL_LEVELS)
    )
    snapshot_df = edits.get_bridge_as_of(
        published_df, dataset.table("bridge_edits"), as_of_ts
    )

    def get_sheet(kind: str) -> DataFrame:
        return snapshot_df if kind == "bridge" else dataset.sheet(kind)

    return build_crosswalk(with_materialized_mappings(get_sheet)).drop("row_no")


def edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes added, removed or reworded in each edition relative to its predecessor."""
    dataset = Dataset(spark, data_dir)
    return editions.find_changed_codes(dataset.sheet("long"), dataset.table("editions"))


def crosswalk_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links added and removed in each edition, to flag breaks in time series."""
    dataset = Dataset(spark, data_dir)
    links_df = get_distinct_links(
        dataset.sheet("long"), dataset.mappings(dataset.unnamed_evidence)
    )
    return editions.find_changed_links(links_df, dataset.table("editions"))


def code_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each code's lineage through earlier editions to find the length of its time series."""
    dataset = Dataset(spark, data_dir)
    return editions.trace_code_lineage(dataset.sheet("long"), dataset.table("editions"))

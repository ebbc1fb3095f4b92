"""Apply edits to individual bridge edges, handling late, duplicate and out-of-order events."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import sorted_set
from sectorlink.functions.codes import clean_code
from sectorlink.functions.logic import case_when, in_set
from sectorlink.functions.text import clean_cell
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.groups import get_latest_per_key
from sectorlink.operators.hierarchy import expand_code_ancestors
from sectorlink.operators.history import build_version_history
from sectorlink.operators.joins import equi_join, left_join, disable_broadcast
from sectorlink.plans.intensity import EDITION_GROUP_KEYS
from sectorlink.plans.release import EVIDENCE_OUTPUT, SheetSource, build_evidence
from sectorlink.plans.rule_data import GROUP, INTERNATIONAL_LEVELS
from sectorlink.plans.sheets import EDITION_KEYS, ISIC_CODE_KEYS
from sectorlink.sources.store import ROW_RANGE_SIZE, KeyedTable
from sectorlink.workspace import materialize, run_concurrently

EDIT_KEYS = ["edition_id", "cnae", "isic"]
EDIT_ORDER = ["edited_at", "edit_id"]


def _rejection_reason() -> Column:
    """Return the reason a raw edit is invalid, or null if it is valid."""
    return case_when(
        [
            (~in_set(F.col("edit_kind"), ["put", "delete"]), "bad_kind"),
            (clean_code("cnae").isNull(), "no_cnae"),
            (clean_cell("isic").isNull(), "no_isic"),
        ]
    )


def get_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the valid edits, cleaned. ``present`` indicates whether the edge exists after the edit."""
    return edits.filter(_rejection_reason().isNull()).select(
        *EDITION_KEYS,
        clean_code("cnae").alias("cnae"),
        clean_cell("isic").alias("isic"),
        clean_cell("isic_obs").alias("isic_obs"),
        (F.col("edit_kind") == "put").alias("present"),
        *EDIT_ORDER,
    )


def get_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct invalid edits as received, with a rejection ``reason``."""
    return (
        edits.withColumn("reason", _rejection_reason())
        .filter(F.isnotnull("reason"))
        .distinct()
    )


def starting_edges(bridge: DataFrame) -> DataFrame:
    """Convert the published edges to puts with a null timestamp, which sort before all real edits."""
    return (
        bridge.filter(F.isnotnull("cnae"))
        .groupBy(*EDIT_KEYS)
        .agg(F.min_by("isic_obs", "row_no").alias("isic_obs"))
        .withColumns(
            {
                "present": F.lit(True),
                "edited_at": F.lit(None).cast("timestamp"),
                "edit_id": F.lit(None).cast("long"),
            }
        )
    )


class StoredBridge:
    """A persisted bridge that merges batches of edits idempotently and in any order.

    A deleted edge is kept as a tombstone with its deletion time, so that an older, late-arriving
    put cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.states = KeyedTable(spark, f"{folder}/edges", EDIT_KEYS)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["edit_id"], ROW_RANGE_SIZE
        )

    def start_from(self, bridge: DataFrame) -> None:
        """Initialize the state table from the published edges, unless it already exists."""
        if not self.states.exists():
            self.states.replace(starting_edges(bridge))

    def merge(self, edits: DataFrame) -> None:
        """Upsert only the edges affected by a batch, and quarantine its invalid edits."""
        batch = get_valid_edits(edits)
        if self.states.exists():
            batch = union_by_name(
                [self.states.read_matching(batch.select(*EDIT_KEYS)), batch]
            )
        merged = get_latest_per_key(batch, EDIT_KEYS, EDIT_ORDER)
        upserts = {self.states: merged, self.quarantine: get_invalid_edits(edits)}
        run_concurrently(
            self.spark, [partial(table.upsert, df) for table, df in upserts.items()]
        )

    def read(self, editions: DataFrame | None = None) -> DataFrame:
        """Read the current edges of all or the given editions, each with its last edit ID, if any."""
        states = (
            self.states.read()
            if editions is None
            else self.states.read_matching(editions)
        )
        last_edit_id = F.col("edit_id").alias("last_edit_id")
        return states.filter("present").select(*EDIT_KEYS, "isic_obs", last_edit_id)


def build_edge_history(bridge: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each edge, with validity intervals from the edit timestamps.

    Most edges are never edited, so they get a single open-ended version and skip the replay.
    """
    published = materialize(starting_edges(bridge))
    edit_log = get_valid_edits(edits).distinct()
    edited_keys = edit_log.select(*EDIT_KEYS).distinct()
    events = union_by_name(
        [equi_join(published, edited_keys, EDIT_KEYS, "semi"), edit_log]
    )
    replayed = build_version_history(
        events, EDIT_KEYS, ["isic_obs"], "present", *EDIT_ORDER
    )
    unedited = equi_join(published, edited_keys, EDIT_KEYS, "anti").select(
        *EDIT_KEYS, "isic_obs"
    )
    return union_by_name([replayed, unedited.withColumn("version_no", F.lit(1))])


def get_edges_as_of(history: DataFrame, instant: Column) -> DataFrame:
    """Return the edge versions valid at ``instant``, including edits made at exactly that time."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= instant)
    return history.filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > instant))
    )


def apply_edits_to_bridge(bridge: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Replace each edited edge's bridge rows with one row for a put, or drop them for a delete."""
    unedited = equi_join(
        bridge, disable_broadcast(latest_edits.select(*EDIT_KEYS)), EDIT_KEYS, "anti"
    )
    return union_by_name(
        [unedited, latest_edits.filter("present").drop("present", *EDIT_ORDER)]
    )


def get_bridge_as_of(
    bridge: DataFrame, edits: DataFrame, instant: datetime
) -> DataFrame:
    """Return the bridge rows with all edits up to ``instant`` applied, regardless of arrival time.

    A row created by a put gets the first description of its international code in the edition.
    That code's ancestor columns are derived last, for all rows, to avoid shuffling them.
    """
    valid_edits = get_valid_edits(edits.filter(F.col("edited_at") <= instant))
    latest_edits = get_latest_per_key(valid_edits, EDIT_KEYS, EDIT_ORDER)
    descriptions = _get_first_descriptions(bridge, valid_edits.filter("present"))
    enriched = materialize(
        left_join(latest_edits, disable_broadcast(descriptions), ISIC_CODE_KEYS)
    )
    return expand_code_ancestors(
        apply_edits_to_bridge(bridge, enriched), "isic", INTERNATIONAL_LEVELS
    )


def _get_first_descriptions(bridge: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the description from the first bridge row, if any, of each international code in ``codes``.

    Other codes are filtered out through the aggregation, since a join would need another shuffle.
    """
    markers = codes.select(*ISIC_CODE_KEYS, F.lit(True).alias("is_wanted"))
    first_descr = F.min_by("isic_descr", "row_no").alias("isic_descr")
    return (
        union_by_name([bridge.select(*ISIC_CODE_KEYS, "row_no", "isic_descr"), markers])
        .groupBy(*ISIC_CODE_KEYS)
        .agg(first_descr, F.bool_or("is_wanted").alias("is_wanted"))
        .filter("is_wanted")
        .drop("is_wanted")
    )


class StoredEvidence:
    """Persisted rule evidence with all received edits applied, and a report of reclassified groups."""

    def __init__(self, spark: SparkSession, folder: Callable[[str], str]):
        self.evidence = KeyedTable(spark, folder(EVIDENCE_OUTPUT), EDITION_KEYS)
        self.report = KeyedTable(spark, folder("reclassified_groups"), EDITION_KEYS)
        self.edits = StoredBridge(spark, folder("applied_edits"))

    def refresh(self, read_sheet: SheetSource, edits: DataFrame) -> None:
        """Process one batch of edits, which may duplicate or predate those in earlier batches.

        An edit also changes the cardinality of adjacent edges, so affected editions are rebuilt in
        full, with and without all their edits. Reprocessing a batch recovers from an interrupted run.
        """
        spark = edits.sparkSession
        editions = materialize(get_valid_edits(edits).select(*EDITION_KEYS).distinct())

        def read_published_sheet(kind: str) -> DataFrame:
            return equi_join(read_sheet(kind), editions, EDITION_KEYS, "semi")

        def read_edited_sheet(kind: str) -> DataFrame:
            if kind != "bridge":
                return read_published_sheet(kind)
            return apply_edits_to_bridge(
                read_published_sheet(kind), self.edits.states.read_matching(editions)
            )

        def build_baseline() -> DataFrame:
            if self.evidence.exists():
                return build_evidence(read_published_sheet)
            return self.evidence.replace(build_evidence(read_sheet)).read_matching(
                editions
            )

        def merge_and_rebuild() -> DataFrame:
            self.edits.merge(edits)
            return materialize(build_evidence(read_edited_sheet))

        before, after = run_concurrently(spark, [build_baseline, merge_and_rebuild])
        self.report.upsert(reclassified_groups(before, after), cleared=editions)
        self.evidence.upsert(after, cleared=editions)


def reclassified_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the groups whose classes differ between two versions of the rule evidence."""
    versions = {"classes_before": before, "classes_after": after}
    return (
        union_by_name(
            df.withColumnRenamed("ocde_class", name) for name, df in versions.items()
        )
        .filter(F.isnotnull(GROUP))
        .groupBy(*EDITION_GROUP_KEYS)
        .agg(*(sorted_set(name).alias(name) for name in versions))
        .filter("classes_before != classes_after")
    )

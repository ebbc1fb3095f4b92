"""Build and publish the three outputs: the long crosswalk, the wide crosswalk and the rule evidence."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.operators.columns import move_columns_before, union_by_name
from sectorlink.operators.hierarchy import expand_code_ancestors
from sectorlink.operators.rules import RuleLists
from sectorlink.plans.crosswalk import build_crosswalk_mappings, link_codes
from sectorlink.plans.intensity import (
    classify_by_edges,
    get_manufacturing_groups,
    rated_edges,
)
from sectorlink.plans.rule_data import (
    ALIAS_RULES,
    INTERNATIONAL_LEVELS,
    NATIONAL_LEVELS,
)
from sectorlink.plans.sheets import EDGE_KEYS, EDITION_KEYS
from sectorlink.sources.store import StoredTable
from sectorlink.workspace import materialize, materialize_concurrently

LONG_OUTPUT = "crosswalk_long"
WIDE_OUTPUT = "crosswalk_wide"
EVIDENCE_OUTPUT = "intensity_by_group"
OUTPUTS = [LONG_OUTPUT, WIDE_OUTPUT, EVIDENCE_OUTPUT]

# Returns the cleaned sheets for a given file kind.
SheetSource = Callable[[str], DataFrame]


def build_evidence(
    load_sheet: SheetSource, aliases: RuleLists = ALIAS_RULES
) -> DataFrame:
    """Classify the manufacturing groups of every edition.

    The rules read the groups and the rated edges several times, so both are materialized first.
    """
    edges = rated_edges(load_sheet("classes"), load_sheet("bridge")).select(
        *EDGE_KEYS, "ocde_class"
    )
    materialized = materialize_concurrently(
        get_manufacturing_groups(load_sheet("wide")), edges
    )
    return classify_by_edges(*materialized, aliases=aliases)


def with_materialized_mappings(load_sheet: SheetSource) -> SheetSource:
    """Wrap a sheet source so the accounts and bridge sheets are trimmed and cleaned only once."""
    bridge = load_sheet("bridge").drop("cnae_descr", *NATIONAL_LEVELS)
    materialized = dict(
        zip(
            ["accounts", "bridge"],
            materialize_concurrently(load_sheet("accounts"), bridge),
        )
    )
    return lambda kind: materialized[kind] if kind in materialized else load_sheet(kind)


def build_crosswalk(
    load_sheet: SheetSource, evidence: DataFrame | None = None
) -> DataFrame:
    """Build the long crosswalk of every edition. ``row_no`` is the code's position in the taxonomy.

    Each mapping's keys are counted before the join, so wrap the source in
    ``with_materialized_mappings`` to avoid recomputation. ISIC ancestor columns are derived
    after the join to keep them out of the shuffle.
    """
    evidence = materialize(build_evidence(load_sheet)) if evidence is None else evidence
    bridge = load_sheet("bridge").drop(*INTERNATIONAL_LEVELS)
    links = link_codes(
        load_sheet("long"),
        build_crosswalk_mappings(load_sheet("accounts"), bridge, evidence),
    )
    expanded = expand_code_ancestors(links, "isic", INTERNATIONAL_LEVELS)
    return move_columns_before(
        expanded, list(INTERNATIONAL_LEVELS), before="isic_descr"
    )


def build_outputs(
    load_sheet: SheetSource, split_hot_keys: bool = True
) -> dict[str, DataFrame]:
    """Build all three outputs, keyed by name, computing shared intermediate results once.

    Splitting hot keys requires counting all keys and materializing two tables. It has no benefit
    when a single task writes all rows of an edition anyway.
    """
    load_sheet = (
        with_materialized_mappings(cache(load_sheet))
        if split_hot_keys
        else cache(load_sheet)
    )
    evidence = materialize(build_evidence(load_sheet))
    mappings = build_crosswalk_mappings(
        load_sheet("accounts"), load_sheet("bridge"), evidence
    )
    links = link_codes(load_sheet("long"), mappings, split_hot_keys)
    return {
        LONG_OUTPUT: links,
        WIDE_OUTPUT: load_sheet("wide"),
        EVIDENCE_OUTPUT: evidence,
    }


class TableRelease:
    """A resumable release that publishes the three outputs as stored tables.

    Each table is built in ``n_parts`` parts, hash-partitioned by edition and committed with the
    release label, so the tables themselves track progress. A new label starts a new release, and
    readers see the old version of a table until all parts of the new one are committed.
    """

    def __init__(self, spark: SparkSession, folder: str, n_parts: int = 2):
        output_names = EVIDENCE_OUTPUT, WIDE_OUTPUT, LONG_OUTPUT
        self.tables = {
            name: StoredTable(spark, f"{folder}/{name}") for name in output_names
        }
        self.n_parts = n_parts

    def pending(self, label: str) -> list[str]:
        """Return the names of the tables not yet committed with this release label."""
        return [
            name for name, table in self.tables.items() if table.last_label() != label
        ]

    def publish(
        self, load_sheet: SheetSource, label: str, max_tables: int | None = None
    ) -> list[str]:
        """Commit the pending tables, up to ``max_tables``, and return the names of those written."""
        pending_names = self.pending(label)[:max_tables]
        for name in pending_names:
            build_part = partial(self._build_part, name, load_sheet)
            self.tables[name].replace_in_parts(build_part, self.n_parts, label)
        return pending_names

    def _build_part(
        self, output_name: str, load_sheet: SheetSource, part_index: int
    ) -> DataFrame:
        in_part = F.pmod(F.hash(*EDITION_KEYS), F.lit(self.n_parts)) == part_index

        def load_sheet_part(kind: str) -> DataFrame:
            return load_sheet(kind).filter(in_part)

        if output_name == LONG_OUTPUT:
            evidence = self.tables[EVIDENCE_OUTPUT].read().filter(in_part)
            return build_crosswalk(
                with_materialized_mappings(load_sheet_part), evidence
            ).drop("row_no")
        return (
            build_evidence(load_sheet_part)
            if output_name == EVIDENCE_OUTPUT
            else load_sheet_part("wide")
        )

    def inventory(self) -> DataFrame:
        """Count total and classified rows per edition and output."""
        all_outputs = union_by_name(
            table.read().withColumn("output_name", F.lit(name))
            for name, table in self.tables.items()
        )
        return all_outputs.groupBy(*EDITION_KEYS, "output_name").agg(
            F.count("*").alias("n_rows"), F.count("ocde_class").alias("n_classified")
        )

"""Incrementally update the three published outputs as corrected sheets and new editions arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.operators.columns import columns_with_prefix, union_by_name
from sectorlink.operators.joins import equi_join, make_semi_join_filter
from sectorlink.plans.intensity import DECISION_RULE_LABELS
from sectorlink.plans.layouts import LAYOUTS, REQUIRED_KINDS
from sectorlink.plans.release import (
    EVIDENCE_OUTPUT,
    LONG_OUTPUT,
    OUTPUTS,
    WIDE_OUTPUT,
    SheetSource,
    build_outputs,
)
from sectorlink.plans.rule_data import ALIAS_RULES, DIVISION, GROUP
from sectorlink.plans.sheets import (
    CLEANERS,
    EDITION_KEYS,
    SHEET_ROW_KEYS,
    clean_stored_sheet,
)
from sectorlink.plans.uploads import (
    ARRIVAL_ORDER,
    Delivery,
    SheetStore,
    named_data_rows,
)
from sectorlink.sources.store import KeyedTable
from sectorlink.workspace import materialize

# Returns the baseline sheets for a file kind: as stored before any upload, untrimmed and uncleaned.
StoredSheetSource = Callable[[str], DataFrame]

# Values of the ``role`` column: a current output row, an output row from before the last
# republication, or a lineage record of the uploads that the edition was built from.
_CURRENT = "current"
_PREVIOUS = "previous"
_ORIGIN = "origin"


class PublishedEditions:
    """The published outputs of all editions, and the sheets delivered for them.

    The outputs share one table keyed by edition, so a single commit atomically replaces all three
    outputs of an edition and stores the data needed to report on the change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, load_baseline: StoredSheetSource
    ):
        self.on_file = load_baseline
        self.table = KeyedTable(spark, f"{folder}/outputs", EDITION_KEYS)
        self.landed = SheetStore(
            spark, f"{folder}/landed", REQUIRED_KINDS, named_data_rows
        )

    def start(self) -> None:
        """Publish every edition from the baseline sheets, unless the output table already exists."""
        if not self.table.exists():
            outputs = _union_sheets(
                lambda kind: clean_stored_sheet(self.on_file(kind), kind)
            )
            self.table.replace(
                outputs.withColumn("uploads", F.lit(None).cast("string"))
            )

    def take_in(self, delivery: Delivery) -> DataFrame:
        """Ingest a delivery and return its editions with their ``uploads`` and ``missing_kinds``.

        Files from earlier deliveries also count, so an edition can be completed incrementally.
        """
        self.landed.land(delivery)
        editions = delivery.inspected.select(*EDITION_KEYS).distinct()
        filter_editions = make_semi_join_filter(editions)
        baseline_kinds = [
            filter_editions(self.on_file(kind))
            .select(*EDITION_KEYS, F.lit(kind).alias("file_kind"))
            .distinct()
            for kind in REQUIRED_KINDS
        ]
        upload_hash = F.when(
            F.isnotnull("upload_id"), F.xxhash64("file_kind", *ARRIVAL_ORDER)
        )
        fingerprint = F.array_join(
            F.sort_array(F.collect_list(F.hex(upload_hash))), " "
        )
        missing_kinds = F.array_except(
            F.lit(REQUIRED_KINDS), F.collect_set("file_kind")
        )
        edition_files = union_by_name(
            [editions, self.landed.ledger.read_matching(editions), *baseline_kinds]
        )
        return materialize(
            edition_files.groupBy(*EDITION_KEYS).agg(
                fingerprint.alias("uploads"), missing_kinds.alias("missing_kinds")
            )
        )

    def republish(self, editions: DataFrame) -> DataFrame:
        """Rebuild the ``editions`` returned by ``take_in`` that are complete and have uploads.

        Editions last built from the same uploads are skipped. Return the ``changes`` of both the
        rebuilt and the skipped editions.
        """
        ready = editions.filter("uploads != '' and size(missing_kinds) = 0").drop(
            "missing_kinds"
        )
        stored = self.table.read_matching(ready.select(*EDITION_KEYS))
        lineage = stored.filter(F.col("role") == _ORIGIN).select(*ready.columns)
        stale = materialize(equi_join(ready, lineage, ready.columns, "anti"))
        if not stale.isEmpty():
            filter_editions = make_semi_join_filter(stale.select(*EDITION_KEYS))
            superseded = filter_editions(stored).filter(F.col("role") == _CURRENT)
            updates = [
                _union_sheets(
                    partial(
                        self._corrected_sheet,
                        stale.select(*EDITION_KEYS),
                        filter_editions,
                    )
                ),
                superseded.withColumn("role", F.lit(_PREVIOUS)),
                stale.withColumn("role", F.lit(_ORIGIN)),
            ]
            self.table.upsert(union_by_name(updates))
        return self.changes(ready.select(*EDITION_KEYS))

    def read(self, name: str) -> DataFrame:
        """Read the current version of one output, with the same columns as its standalone job."""
        rows = self.table.read(role=[_CURRENT], output_name=[name])
        return rows.select(
            *(SHEET_ROW_KEYS if name == WIDE_OUTPUT else EDITION_KEYS),
            *_get_output_columns(rows)[name],
        )

    def outputs_of(self, editions: DataFrame) -> dict[str, DataFrame]:
        """Read the three outputs of the given editions, each with its ``row_no`` sort key."""
        rows = self.table.read_matching(editions.select(*EDITION_KEYS)).filter(
            F.col("role") == _CURRENT
        )
        numbered = rows.fillna({"row_no": 0})
        return {
            name: numbered.filter(F.col("output_name") == name).select(
                *SHEET_ROW_KEYS, *columns
            )
            for name, columns in _get_output_columns(rows).items()
        }

    def versions(self, republished_only: bool = False) -> DataFrame:
        """Return each edition with the ``uploads`` it was last built from, or null if none."""
        rows = self.table.read(
            role=[_ORIGIN] if republished_only else [_ORIGIN, _CURRENT]
        )
        return rows.groupBy(*EDITION_KEYS).agg(F.max("uploads").alias("uploads"))

    def changes(self, editions: DataFrame) -> DataFrame:
        """Count previous, current, added and removed rows for each output of the given editions.

        Rows are compared on all columns except ``row_no``, and duplicates are counted individually.
        """
        stored = self.table.read_matching(editions).drop("row_no", "uploads")
        role = F.col("role")
        n_before = F.col("n_before")
        n_after = F.col("n_after")
        # Explode the lineage record to all three outputs, so that empty outputs are reported too.
        output_names = F.when(role == _ORIGIN, F.lit(OUTPUTS)).otherwise(
            F.array("output_name")
        )
        return (
            stored.withColumn("output_name", F.explode(output_names))
            .groupBy(*stored.drop("role").columns)
            .agg(
                F.count_if(role == _PREVIOUS).alias("n_before"),
                F.count_if(role == _CURRENT).alias("n_after"),
            )
            .groupBy(*EDITION_KEYS, "output_name")
            .agg(
                F.sum(n_before).alias("n_before"),
                F.sum(n_after).alias("n_after"),
                F.sum(F.greatest(n_after - n_before, F.lit(0))).alias("n_added"),
                F.sum(F.greatest(n_before - n_after, F.lit(0))).alias("n_removed"),
            )
        )

    def _corrected_sheet(
        self,
        editions: DataFrame,
        filter_editions: Callable[[DataFrame], DataFrame],
        kind: str,
    ) -> DataFrame:
        """Clean each edition's uploaded sheet of the given kind, falling back to the baseline sheet."""
        uploaded_editions = filter_editions(
            self.landed.ledger.read(file_kind=[kind])
        ).select(*EDITION_KEYS)
        baseline_rows = equi_join(
            filter_editions(self.on_file(kind)), uploaded_editions, EDITION_KEYS, "anti"
        )
        uploaded_rows = (
            self.landed.tables[kind].read_matching(editions).drop("upload_id")
        )
        return union_by_name(
            [clean_stored_sheet(baseline_rows, kind), CLEANERS[kind](uploaded_rows)]
        )


def _get_output_columns(df: DataFrame) -> dict[str, list[str]]:
    mapping_columns = [
        *columns_with_prefix(df, "scnt"),
        *columns_with_prefix(df, "isic"),
    ]
    return {
        LONG_OUTPUT: ["cnae", "cnae_descr", *mapping_columns, "ocde_class"],
        WIDE_OUTPUT: list(LAYOUTS["wide"].columns),
        EVIDENCE_OUTPUT: [
            DIVISION,
            GROUP,
            "cnae_grupo_descr",
            *DECISION_RULE_LABELS,
            "ocde_class",
            *ALIAS_RULES,
        ],
    }


def _union_sheets(load_sheet: SheetSource) -> DataFrame:
    outputs = build_outputs(load_sheet)
    tagged_outputs = (
        df.withColumn("output_name", F.lit(name)) for name, df in outputs.items()
    )
    return union_by_name(tagged_outputs).withColumn("role", F.lit(_CURRENT))

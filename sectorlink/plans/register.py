"""Build and classify the business register: the latest filing per establishment and year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions.codes import ancestor, clean_code, prefix_lengths
from sectorlink.functions.logic import case_when
from sectorlink.functions.numbers import negative_to_null
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.groups import get_latest_per_key, top_per_key
from sectorlink.operators.hierarchy import expand_code_ancestors
from sectorlink.operators.joins import equi_join, left_join, join_lookup
from sectorlink.operators.rules import RuleLists, label_by_rules
from sectorlink.plans.intensity import EDITION_GROUP_KEYS
from sectorlink.plans.rule_data import (
    ALL_RULES,
    GROUP,
    GROUP_WIDTH,
    MAIN_ALIAS_RULES,
    NATIONAL_LEVELS,
)
from sectorlink.plans.sheets import CODE_KEYS, EDITION_KEYS, listed_codes
from sectorlink.sources.store import KeyedTable
from sectorlink.workspace import run_concurrently

ESTABLISHMENT_YEAR_KEYS = ["establishment_id", "ref_year"]
FILING_ORDER = ["filed_at", "filing_id"]

# Filing columns stored in the register, in addition to the key and the timestamp.
REGISTER_COLUMNS = [
    "filing_id",
    "edition_id",
    "cnae",
    "ownership",
    "state_code",
    "employees",
    "payroll_cents",
]


def clean_filings(filings: DataFrame) -> DataFrame:
    """Strip non-digits from the activity code and replace negative amounts with null."""
    return filings.withColumns(
        {
            "cnae": clean_code("cnae"),
            "employees": negative_to_null(F.col("employees")),
            "payroll_cents": negative_to_null(F.col("payroll_cents")),
        }
    )


def get_latest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest filing per establishment and year. The whole row is kept, including nulls.

    Each task keeps only its latest filing per key before the shuffle, and columns that the
    caller does not use are pruned from the scan.
    """
    latest = top_per_key(
        filings,
        ESTABLISHMENT_YEAR_KEYS,
        [F.desc(name) for name in FILING_ORDER],
        1,
        "_place",
    )
    return clean_filings(latest.drop("_place"))


class StoredRegister:
    """A persisted register with idempotent, order-independent merges of filing batches.

    A separate ledger of processed filing IDs is used to detect duplicates in later batches.
    Both tables are partitioned by year, since a batch typically covers only a few years.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        keys = ["ref_year", "establishment_id"]
        self.current = KeyedTable(spark, f"{folder}/current", keys, span=1)
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", [*keys, "filing_id"], span=1
        )

    def merge(self, filings: DataFrame) -> None:
        """Upsert one batch, rewriting only the affected establishments and years.

        Counts are recomputed from the ledger and the batch together, so retrying the batch
        recovers from a run that failed after writing only one of the two tables.
        """
        columns = [*ESTABLISHMENT_YEAR_KEYS, "filed_at", *REGISTER_COLUMNS]
        batch = clean_filings(filings).select(*columns)
        new_ids = batch.select(*ESTABLISHMENT_YEAR_KEYS, "filing_id").distinct()
        affected_keys = batch.select(*ESTABLISHMENT_YEAR_KEYS)
        if self.current.exists():
            batch = union_by_name([batch, self.current.read_matching(affected_keys)])
        if self.ledger.exists():
            existing_ids = self.ledger.read_matching(affected_keys)
            new_ids = equi_join(new_ids, existing_ids, new_ids.columns, "anti")
            # Ledger rows have no timestamp, so they are counted but never selected as the latest.
            batch = union_by_name([batch, existing_ids])
        merged = get_latest_per_key(
            batch.select(*columns),
            ESTABLISHMENT_YEAR_KEYS,
            FILING_ORDER,
            n_filings=F.count_distinct("filing_id"),
        )
        run_concurrently(
            self.spark,
            [lambda: self.current.upsert(merged), lambda: self.ledger.append(new_ids)],
        )

    def read(self) -> DataFrame:
        """Read the register, including the number of distinct filings per establishment and year."""
        return self.current.read().select(
            *ESTABLISHMENT_YEAR_KEYS, *REGISTER_COLUMNS, "n_filings"
        )


def label_records(records: DataFrame, rule_lists: RuleLists = ALL_RULES) -> DataFrame:
    """Label records by applying rules to the ancestors of their cleaned ``cnae``. No sheet is needed."""
    return label_by_rules(
        expand_code_ancestors(records, "cnae", NATIONAL_LEVELS), rule_lists
    )


def classify_records(records: DataFrame, group_classes: DataFrame) -> DataFrame:
    """Add ``ocde_class`` and ``decided_by`` by looking up each record's CNAE group."""
    with_group = records.withColumn(GROUP, ancestor("cnae", GROUP_WIDTH))
    decided_by = F.coalesce(
        "decided_by", F.when(F.isnull(GROUP), "no_code").otherwise("outside")
    )
    classified = join_lookup(with_group, group_classes, EDITION_GROUP_KEYS)
    return classified.select(
        *records.columns, "ocde_class", decided_by.alias("decided_by")
    )


def classify_register(register: DataFrame, group_classes: DataFrame) -> DataFrame:
    """Return each current filing with its intensity class, deciding rule and sector alias."""
    return label_records(
        classify_records(register, group_classes), MAIN_ALIAS_RULES
    ).select(
        *ESTABLISHMENT_YEAR_KEYS,
        "filing_id",
        *CODE_KEYS,
        "employees",
        "ocde_class",
        "decided_by",
        *MAIN_ALIAS_RULES,
    )


def _build_lookup_key(kind: str, edition_column: str, code: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.col(edition_column).alias("within"),
        code.alias("probe"),
    )


def validate_codes(
    records: DataFrame, taxonomy: DataFrame, editions: DataFrame
) -> DataFrame:
    """Add the ``status`` of each record's code in its edition, and the nearest ``usable_cnae``.

    A single join looks up each distinct code in three ways: by its prefixes, with a leading zero,
    and in the predecessor edition.
    """
    cnae = F.col("cnae")
    known_editions = editions.select(
        *EDITION_KEYS, "predecessor_id", F.lit(True).alias("on_file")
    )
    codes = left_join(
        records.select(*CODE_KEYS).distinct(), known_editions, EDITION_KEYS
    )
    lookup_keys = F.concat(
        F.transform(
            prefix_lengths(cnae),
            lambda n: _build_lookup_key("prefix", "edition_id", F.left(cnae, n)),
        ),
        F.array(_build_lookup_key("zero", "edition_id", F.concat(F.lit("0"), cnae))),
        F.array(_build_lookup_key("old", "predecessor_id", cnae)),
    )
    matches = left_join(
        codes.select("*", F.inline_outer(lookup_keys)),
        listed_codes(taxonomy).select(*CODE_KEYS, cnae.alias("found")),
        {"within": "edition_id", "probe": "cnae"},
    )
    prefix_match, zero_padded_match, predecessor_match = (
        F.max(F.when(F.col("kind") == kind, F.col("found")))
        for kind in ("prefix", "zero", "old")
    )
    status = case_when(
        [
            (cnae.isNull(), "no_code"),
            (F.isnull("on_file"), "no_edition"),
            (prefix_match == cnae, "valid"),
            (zero_padded_match.isNotNull(), "lost_zero"),
            (predecessor_match.isNotNull(), "retired"),
        ],
        "unknown",
    )
    usable_code = F.when(status == "lost_zero", zero_padded_match).when(
        F.col("on_file"), prefix_match
    )
    validated_codes = matches.groupBy(*CODE_KEYS, "on_file").agg(
        status.alias("status"), usable_code.alias("usable_cnae")
    )
    return left_join(records, validated_codes.drop("on_file"), CODE_KEYS)

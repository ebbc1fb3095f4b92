"""Validation and loading of customs lines, and their enrichment with trader filings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions.codes import clean_code
from sectorlink.functions.logic import any_of, in_set
from sectorlink.operators.asof import as_of_join
from sectorlink.operators.joins import equi_join, join_lookup
from sectorlink.plans.sheets import PRODUCT_KEYS
from sectorlink.sources.store import StoredTable

FLOWS = ("export", "import")
ACCEPTED = "accepted"

LINE_COLUMNS = [
    "line_id",
    "edition_id",
    "establishment_id",
    "trade_date",
    "flow",
    "ncm",
]
CLASS_COLUMNS = ["isic", "ocde_class"]

_MICROSECONDS_PER_DAY = 86_400_000_000
_AS_OF_SLICE_DAYS = 512


def _has_valid_flow() -> Column:
    return in_set(F.col("flow"), FLOWS)


def _has_valid_value() -> Column:
    return F.col("value_cents") >= 0


def add_derived_line_columns(lines: DataFrame) -> DataFrame:
    """Add the cleaned product code ``ncm``, the ``trade_year`` and the ``trade_month``."""
    return lines.withColumns(
        {
            "ncm": clean_code("co_ncm"),
            "trade_year": F.year("trade_date"),
            "trade_month": F.trunc("trade_date", "month"),
        }
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a valid flow and value, and add derived columns. Does not deduplicate."""
    return add_derived_line_columns(
        lines.filter(_has_valid_flow() & _has_valid_value())
    )


def deduplicate_valid_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid lines, keeping only the line ID, the value and the requested ``columns``.

    Duplicates match on every column, so selecting only a few is safe and keeps the largest
    shuffle narrow and hash-based.
    """
    return (
        filter_valid_lines(lines).select("line_id", "value_cents", *columns).distinct()
    )


def aggregate_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Count and sum the accepted lines per key, so hot product keys do not skew later joins."""
    return (
        deduplicate_valid_lines(lines, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_lines"), F.sum("value_cents").alias("value_cents"))
    )


def aggregate_exports(lines: DataFrame, *keys: str) -> DataFrame:
    """Count and sum the accepted exports per key."""
    return aggregate_lines(lines.filter(F.col("flow") == "export"), *keys)


def classify_lines(lines: DataFrame, product_classes: DataFrame) -> DataFrame:
    """Add the ISIC class and R&D-intensity class of each line's product."""
    return join_lookup(
        lines, product_classes.select(*PRODUCT_KEYS, *CLASS_COLUMNS), PRODUCT_KEYS
    )


class StoredTradeLines:
    """Table of loaded customs lines, partitioned by status and, for accepted lines, by year.

    The rejected partitions serve as the quarantine, so accepted and rejected lines are written
    in a single commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder, partition_by=["status", "trade_year"])

    def load(self, lines: DataFrame, product_classes: DataFrame) -> None:
        """Validate, classify and append the lines that are not already in the table."""
        status = (
            F.when(~_has_valid_flow(), "bad_flow")
            .when(_has_valid_value(), ACCEPTED)
            .otherwise("bad_value")
        )
        partition_cols = {
            "status": status,
            "trade_year": F.when(status == ACCEPTED, F.year("trade_date")),
        }
        new_lines = (
            add_derived_line_columns(lines)
            .select(*LINE_COLUMNS, "value_cents")
            .distinct()
        )
        if self.table.exists():
            existing_ids = self.stored_among(lines.withColumns(partition_cols))
            new_lines = equi_join(new_lines, existing_ids, ["line_id"], "anti")
        classified = classify_lines(new_lines, product_classes).withColumns(
            partition_cols
        )
        self.table.append(classified.hint("rebalance", *partition_cols))

    def stored_among(self, lines: DataFrame) -> DataFrame:
        """Return the IDs of the ``lines`` that are already in the table.

        ``lines`` must include ``status`` and ``trade_year``. Duplicates match on every column, so
        the scan is pruned to the partitions of these lines. Semi-joining the stored IDs to the
        incoming ones lets a small load avoid shuffling the table.
        """
        status, year = map(F.col, self.table.partition_by)
        partitions = lines.select(status, year).distinct().collect()
        predicates = [
            (status == status_value) & year.eqNullSafe(year_value)
            for status_value, year_value in partitions
        ]
        stored_ids = (
            self.table.read()
            .filter(any_of([F.lit(False), *predicates]))
            .select("line_id")
        )
        return equi_join(
            stored_ids, lines.select("line_id").distinct(), ["line_id"], "semi"
        )

    def read(self) -> DataFrame:
        """Read all stored lines with their status."""
        return self.table.read().select(
            *LINE_COLUMNS, *CLASS_COLUMNS, "value_cents", "status"
        )

    def accepted(self) -> DataFrame:
        """Read the accepted lines. Filtering on ``trade_year`` enables partition pruning."""
        return self.table.read().filter(F.col("status") == ACCEPTED)

    def quarantined(self) -> DataFrame:
        """Read the rejected lines, with the rejection reason in ``status``."""
        return self.table.read().filter(F.col("status") != ACCEPTED)


def join_activity_as_of(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Join each line to the trader's latest filing submitted before the trade date (UTC).

    Filings are ordered by reference year first, so a late amendment to an earlier year does not
    supersede a later year's filing.
    """
    line_cols = ["line_id", "establishment_id", "trade_date"]
    filed_micros = F.unix_micros("filed_at")
    day_start_micros = filed_micros - F.pmod(filed_micros, F.lit(_MICROSECONDS_PER_DAY))
    filing = F.struct(
        "ref_year", "filed_at", "filing_id", clean_code("cnae").alias("cnae")
    )
    dated_filings = filings.select(
        "establishment_id",
        (day_start_micros / _MICROSECONDS_PER_DAY).cast("int").alias("day"),
        filing.alias("filing"),
    )
    dated_lines = (
        lines.select(*line_cols).distinct().withColumn("day", F.unix_date("trade_date"))
    )
    joined = as_of_join(
        dated_lines,
        dated_filings,
        ["establishment_id"],
        "day",
        "filing",
        _AS_OF_SLICE_DAYS,
    )
    return joined.select(
        *line_cols, "filing.filing_id", "filing.ref_year", "filing.cnae"
    )

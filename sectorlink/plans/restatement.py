"""Reclassify stored customs lines when their product list or ratings are corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions.logic import any_of
from sectorlink.plans.intensity import classify_products, get_product_industries
from sectorlink.plans.sheets import EDITION_KEYS, clean_stored_sheet
from sectorlink.plans.trade import (
    CLASS_COLUMNS,
    LINE_COLUMNS,
    classify_lines,
    filter_valid_lines,
)
from sectorlink.plans.uploads import SheetStore
from sectorlink.sources.store import KeyedTable

# The sheet kinds that determine a line's classification.
CLASSIFICATION_KINDS = ["products", "classes"]

_ORIGINAL_CLASS_COLUMNS = dict(
    zip(["isic_before", "class_before"], CLASS_COLUMNS, strict=True)
)


class RestatedLines:
    """Valid customs lines keyed by edition, with their current and original classifications."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, EDITION_KEYS)

    def start_from(self, lines: DataFrame, product_classes: DataFrame) -> None:
        """Deduplicate, classify and store the valid lines, unless the table already exists."""
        if not self.table.exists():
            valid_lines = (
                filter_valid_lines(lines)
                .select(*LINE_COLUMNS, "value_cents")
                .distinct()
            )
            original_classes = {
                name: F.col(column) for name, column in _ORIGINAL_CLASS_COLUMNS.items()
            }
            self.table.replace(
                classify_lines(valid_lines, product_classes).withColumns(
                    original_classes
                )
            )

    def restate(self, sheet_store: SheetStore, editions: DataFrame) -> None:
        """Reclassify the lines of the given editions and upsert them in a single commit."""
        products, ratings = (
            clean_stored_sheet(sheet_store.tables[kind].read_matching(editions), kind)
            for kind in CLASSIFICATION_KINDS
        )
        stored_lines = self.table.read_matching(editions)
        corrected_classes = classify_products(get_product_industries(products), ratings)
        restated_lines = classify_lines(
            stored_lines.drop(*CLASS_COLUMNS), corrected_classes
        )
        self.table.upsert(restated_lines.select(*stored_lines.columns))

    def movements(self) -> DataFrame:
        """Aggregate line counts and values by edition, year, flow, original class and current class."""
        is_restated = any_of(
            ~F.equal_null(*pair) for pair in _ORIGINAL_CLASS_COLUMNS.items()
        )
        year = F.year("trade_date").alias("trade_year")
        current_class = F.col("ocde_class")
        grouped = self.table.read().groupBy(
            *EDITION_KEYS,
            year,
            "flow",
            "class_before",
            current_class.alias("class_after")
        )
        return grouped.agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_restated).alias("n_restated"),
            F.sum("value_cents").alias("value_cents"),
        )

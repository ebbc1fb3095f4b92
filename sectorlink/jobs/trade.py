"""Jobs that load customs lines and build trade reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.jobs.dataset import (
    Dataset,
    output_folder,
    publish,
    publish_if_requested,
)
from sectorlink.operators.groups import add_group_counts
from sectorlink.operators.ordering import add_row_numbers
from sectorlink.plans import trade, trade_reports
from sectorlink.plans.employment import compute_bridge_weights
from sectorlink.plans.price_indices import compute_price_volume_index
from sectorlink.plans.restatement import CLASSIFICATION_KINDS, RestatedLines
from sectorlink.plans.sheets import EDITION_KEYS
from sectorlink.plans.uploads import Delivery, SheetStore, read_uploads
from sectorlink.workspace import run_concurrently


def load_trade_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, classify and incrementally load customs lines, storing rejects separately."""
    data = Dataset(spark, data_dir)
    lines_table = trade.StoredTradeLines(
        spark, output_folder(spark, output_dir, "trade_lines")
    )
    lines_table.load(data.lines, data.product_classes)
    return lines_table.read()


def restate_trade_after_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reclassify stored lines using corrected product lists and ratings, and report the changes."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, "restated_trade")
    lines_table = RestatedLines(spark, f"{folder}/lines")
    sheet_store = SheetStore(spark, f"{folder}/sheets", CLASSIFICATION_KINDS)
    corrections = read_uploads(spark, data_dir).filter(
        F.col("file_kind").isin(CLASSIFICATION_KINDS)
    )
    setup_tasks = [
        partial(Delivery, corrections),
        partial(lines_table.start_from, data.lines, data.product_classes),
        partial(
            sheet_store.start_from,
            {kind: data.table(f"raw_{kind}") for kind in CLASSIFICATION_KINDS},
        ),
    ]
    delivery, *_ = run_concurrently(spark, setup_tasks)
    lines_table.restate(sheet_store, sheet_store.land(delivery).select(*EDITION_KEYS))
    return lines_table.movements()


def add_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-product and per-establishment line counts to each customs line."""
    lines = Dataset(spark, data_dir).lines.select(
        "line_id", "co_ncm", "establishment_id"
    )
    group_keys = {
        "n_same_product": ["co_ncm"],
        "n_same_establishment": ["establishment_id"],
    }
    return add_group_counts(lines, group_keys)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic global row numbers, ordering lines lexicographically by product code."""
    lines = Dataset(spark, data_dir).lines.select("co_ncm", "line_id")
    numbered = add_row_numbers(
        lines, [F.asc_nulls_last("co_ncm"), "line_id"], "sort_pos"
    )
    return numbered.select("sort_pos", *lines.columns)


def trade_activity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to the trader's registered activity as of the trade date."""
    data = Dataset(spark, data_dir)
    return trade.join_activity_as_of(data.lines, data.table("filings"))


def trade_balance_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly exports, imports and balance by the R&D intensity of the products."""
    data = Dataset(spark, data_dir)
    return trade_reports.compute_monthly_balance(data.lines, data.product_classes)


def trade_price_volume_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each class's trade growth into chained annual price and volume indices."""
    data = Dataset(spark, data_dir)
    return compute_price_volume_index(data.lines, data.product_classes)


def trade_by_national_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate trade from products to national industries, preserving totals."""
    data = Dataset(spark, data_dir)
    weights = compute_bridge_weights(data.sheet("bridge"), data.register)
    return trade_reports.allocate_by_national_industry(
        data.lines, data.industries, weights
    )


def trade_by_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual trade per mission, matching products by code prefix."""
    data = Dataset(spark, data_dir)
    return trade_reports.aggregate_trade_by_mission(data.lines, data.sheet("missions"))


def exports_by_sector_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exports by the exporter's sector alias, with growth and concentration metrics."""
    data = Dataset(spark, data_dir)
    return trade_reports.aggregate_exports_by_sector(data.lines, data.register)


def product_vs_exporter_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the R&D intensity of exported products against that of their exporters."""
    data = Dataset(spark, data_dir)
    return trade_reports.crosstab_product_exporter_classes(
        data.lines, data.product_classes, data.register, data.verdicts
    )


def top_products_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per year, flow and R&D-intensity class."""
    data = Dataset(spark, data_dir)
    return trade_reports.rank_top_products(data.lines, data.product_classes)


def balance_bridge_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate exports across bridge edges, matching international totals and guided by payroll."""
    data = Dataset(spark, data_dir)
    return trade_reports.allocate_exports(
        data.lines, data.industries, data.register, data.sheet("bridge")
    )


def approx_traders_by_isic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct traders per division, by year and overall, from stored yearly sketches."""
    data = Dataset(spark, data_dir)
    sketches = trade_reports.build_trader_sketches(data.lines, data.industries)
    counts = trade_reports.estimate_distinct_traders(
        publish(sketches, output_dir, "trader_sketches")
    )
    return publish_if_requested(counts, output_dir, "trader_counts")

"""Incrementally updated tables. Each ``update_*`` job processes new files and returns its table.

Rerun a job with the same folder to resume, whether the last run succeeded or failed. Results do
not depend on duplicates, arrival order or batch boundaries, and late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.operators.cardinality import with_cardinality
from sectorlink.operators.groups import get_latest_per_key
from sectorlink.operators.joins import equi_join
from sectorlink.plans.edits import StoredBridge
from sectorlink.plans.register import FILING_ORDER, classify_records, clean_filings
from sectorlink.plans.sheets import CODE_KEYS, EDGE_KEYS, EDITION_KEYS, PRODUCT_KEYS
from sectorlink.plans.trade import filter_valid_lines
from sectorlink.plans.trade_reports import with_division
from sectorlink.plans.uploads import decode_uploads, inspect_files
from sectorlink.plans.workbook_release import compute_delivery_status
from sectorlink.sources.store import ROW_RANGE_SIZE, KeyedTable, StoredTable
from sectorlink.streaming.arrivals import LandingZone, catch_up
from sectorlink.workspace import materialize

_MONTHS_PER_BUCKET = 3


def update_trade_totals(
    spark: SparkSession, inbox: LandingZone, industries: DataFrame, folder: str
) -> DataFrame:
    """Update the monthly totals per trade flow and ISIC division from new customs lines.

    The query is stateless. Processed line IDs are stored by trade month, which a duplicate shares
    with its original, so a batch is deduplicated by reading only its own months. Totals are
    committed before the IDs: a batch retried between the two commits finds its label on the totals
    and only writes the IDs. Lines are pre-aggregated by product before the product list is joined.
    """
    totals_table = StoredTable(spark, f"{folder}/totals")
    processed_ids = KeyedTable(
        spark, f"{folder}/counted", ["month_no", "line_id"], _MONTHS_PER_BUCKET
    )
    industries = materialize(industries.select(*PRODUCT_KEYS, "isic"))
    group_keys = ["trade_month", "flow"]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_lines", "value_cents")]

    def compute_updated_totals(batch_df: DataFrame) -> DataFrame:
        new_lines = batch_df.distinct()
        if processed_ids.exists():
            duplicate_ids = processed_ids.read_matching(
                batch_df.select(*processed_ids.keys), all_versions=True
            )
            new_lines = equi_join(new_lines, duplicate_ids, processed_ids.keys, "anti")
        product_totals = (
            new_lines.withColumn("n_lines", F.lit(1))
            .groupBy(*group_keys, *PRODUCT_KEYS)
            .agg(*sum_exprs)
        )
        totals = with_division(product_totals, industries).drop(*PRODUCT_KEYS)
        if totals_table.exists():
            totals = totals.unionByName(totals_table.read())
        return totals.groupBy(*group_keys, "isic_divisao").agg(*sum_exprs)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if totals_table.last_label() != label:
            totals_table.replace(compute_updated_totals(batch_df), label)
        processed_ids.upsert(batch_df.select(*processed_ids.keys))

    month_no = (F.year("trade_date") * 12 + F.month("trade_date") - 1).alias("month_no")
    columns = month_no, "line_id", *group_keys, *PRODUCT_KEYS, "value_cents"
    catch_up(
        filter_valid_lines(inbox.read(spark)).select(*columns), write_batch, folder
    )
    return totals_table.read()


def update_directory(
    spark: SparkSession, inbox: LandingZone, verdicts: DataFrame, folder: str
) -> DataFrame:
    """Update each establishment's latest activity and R&D-intensity class from new filings.

    The state holds one filing per establishment, and each batch upserts only those it contains.
    """
    directory = KeyedTable(
        spark, f"{folder}/directory", ["establishment_id"], ROW_RANGE_SIZE
    )
    verdicts = materialize(verdicts.drop("n_classes"))
    order_by = ["ref_year", *FILING_ORDER]

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        directory.upsert(classify_records(batch_df, verdicts))

    filings = clean_filings(inbox.read(spark)).select(
        *directory.keys, *order_by, *CODE_KEYS
    )
    latest_filings = get_latest_per_key(filings, directory.keys, order_by).drop(
        "filed_at"
    )
    catch_up(latest_filings, upsert_batch, folder, "update")
    return directory.read()


def count_edges_by_cardinality(edges: DataFrame) -> DataFrame:
    """Count total and edited edges per edition and mapping cardinality."""
    materialized_edges = materialize(edges.select(*EDGE_KEYS, "last_edit_id"))
    return (
        with_cardinality(materialized_edges, "isic", "cnae", EDITION_KEYS)
        .groupBy(*EDITION_KEYS, F.col("cardinality").alias("cardinalidade"))
        .agg(F.count("*").alias("n_edges"), F.count("last_edit_id").alias("n_edited"))
    )


def update_bridge_counts(
    spark: SparkSession, inbox: LandingZone, bridge: DataFrame, folder: str
) -> DataFrame:
    """Update the edge counts per edition and cardinality from new edits.

    Each batch is merged into the stored bridge, and only the affected editions are recounted.
    """
    stored_bridge = StoredBridge(spark, f"{folder}/bridge")
    counts_table = KeyedTable(spark, f"{folder}/counts", EDITION_KEYS)
    stored_bridge.start_from(bridge)

    def merge_and_recount(edits: DataFrame, _: int) -> None:
        stored_bridge.merge(edits)
        editions = edits.select(*EDITION_KEYS).distinct()
        affected_edges = stored_bridge.read(editions if counts_table.exists() else None)
        counts_table.upsert(
            count_edges_by_cardinality(affected_edges), cleared=editions
        )

    catch_up(inbox.read(spark), merge_and_recount, folder)
    if not counts_table.exists():
        counts_table.replace(count_edges_by_cardinality(stored_bridge.read()))
    return counts_table.read()


def update_delivery_status(
    spark: SparkSession, inbox: LandingZone, folder: str
) -> DataFrame:
    """Validate new input files and update each edition's delivery status."""
    status_table = KeyedTable(spark, f"{folder}/status", EDITION_KEYS, ROW_RANGE_SIZE)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        status_table.upsert(batch_df)

    inspected_files = inspect_files(decode_uploads(inbox.read(spark))).drop(
        "column_nos", "n_rows"
    )
    catch_up(
        compute_delivery_status(inspected_files.dropDuplicates(["upload_id"])),
        upsert_batch,
        folder,
        "update",
    )
    return status_table.read()

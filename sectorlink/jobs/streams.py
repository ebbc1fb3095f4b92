"""Jobs that read an input table as a stream. Rerun with the same output directory to resume."""

from pyspark.sql import DataFrame, SparkSession

from sectorlink.jobs.dataset import Dataset, output_folder
from sectorlink.streaming import monitors
from sectorlink.streaming.arrivals import LandingZone


def stream_trade_by_isic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly trade totals per international division as customs lines arrive."""
    folder = output_folder(spark, output_dir, "live_trade")
    landing_zone = LandingZone.replaying(
        spark, data_dir, "trade_lines", "received_at", f"{folder}/inbox"
    )
    return monitors.update_trade_totals(
        spark, landing_zone, Dataset(spark, data_dir).industries, folder
    )


def stream_classify_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a directory of each establishment's latest activity and class as filings arrive."""
    folder = output_folder(spark, output_dir, "live_directory")
    landing_zone = LandingZone.replaying(
        spark, data_dir, "filings", "filed_at", f"{folder}/inbox"
    )
    return monitors.update_directory(
        spark, landing_zone, Dataset(spark, data_dir).verdicts, folder
    )


def stream_bridge_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the cardinality counts of each edition's bridge as corrections arrive."""
    folder = output_folder(spark, output_dir, "live_bridge")
    landing_zone = LandingZone.replaying(
        spark, data_dir, "bridge_edits", "received_at", f"{folder}/inbox"
    )
    bridge = Dataset(spark, data_dir).sheet("bridge")
    return monitors.update_bridge_counts(spark, landing_zone, bridge, folder)


def stream_delivery_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate uploads as they arrive and report when each edition has all its required files."""
    folder = output_folder(spark, output_dir, "live_deliveries")
    landing_zone = LandingZone.replaying(
        spark, data_dir, "uploads", "received_at", f"{folder}/inbox"
    )
    return monitors.update_delivery_status(spark, landing_zone, folder)

"""Jobs that train code prediction models. Each saves its model and holdout accuracy."""

from pyspark.sql import DataFrame, SparkSession

from sectorlink.jobs.dataset import Dataset, output_folder, publish_if_requested
from sectorlink.learning import bridge_links, divisions


def predict_activity_division(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each filing's division from its activity text, to impute or check declared codes."""
    folder = output_folder(spark, output_dir, "activity_model")
    return divisions.fit_predict_activity_divisions(
        Dataset(spark, data_dir).register, folder
    )


def predict_product_industry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each product's international division from its description."""
    folder = output_folder(spark, output_dir, "product_model")
    predictions = divisions.fit_predict_product_divisions(
        Dataset(spark, data_dir).sheet("products"), folder
    )
    return publish_if_requested(predictions, output_dir, "placed_products")


def learn_bridge_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose international codes for national codes that are missing from a bridge."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, "link_model")
    proposals = bridge_links.propose_links(
        data.sheet("long"), data.sheet("bridge"), folder
    )
    return publish_if_requested(proposals, output_dir, "proposed_links")

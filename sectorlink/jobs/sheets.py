"""Jobs that clean the stored input sheets."""

from pyspark.sql import DataFrame, SparkSession

from sectorlink.jobs.dataset import Dataset, publish, publish_if_requested
from sectorlink.plans import sheets
from sectorlink.plans.crosswalk import flatten_taxonomy


def taxonomy_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the long-format taxonomy: digits-only codes and sentence-case descriptions."""
    return Dataset(spark, data_dir).sheet("long")


def taxonomy_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide-format taxonomy (one row per subclass) with its cells trimmed."""
    return Dataset(spark, data_dir).sheet("wide")


def taxonomy_long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hierarchy into a dimension table: a row per subclass, a column per ancestor."""
    return flatten_taxonomy(Dataset(spark, data_dir).table("raw_long"))


def accounts_header_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List editions whose accounts sheet has an invalid header, with the missing column names."""
    return sheets.accounts_header_problems(
        Dataset(spark, data_dir).table("raw_accounts")
    )


def accounts_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the national-accounts sheet into one row per activity and industry code.

    Editions skipped for an invalid header are written to the ``accounts_header_problems`` table.
    """
    publish(
        accounts_header_problems(spark, data_dir),
        output_dir,
        "accounts_header_problems",
    )
    mapping = Dataset(spark, data_dir).sheet("accounts")
    return publish_if_requested(mapping, output_dir, "accounts_mapping")


def industry_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the edges between international and national codes and add ancestors for both."""
    return Dataset(spark, data_dir).sheet("bridge")


def product_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product list: product code, description and international class."""
    return Dataset(spark, data_dir).sheet("products")


def mission_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the industry codes and product prefixes of each industrial-policy mission."""
    return Dataset(spark, data_dir).sheet("missions")

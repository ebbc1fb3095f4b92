"""Employment and payroll reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from sectorlink.jobs.dataset import Dataset, publish
from sectorlink.plans import disclosure, employment
from sectorlink.workspace import materialize


def employment_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate establishments, employment and payroll by year, state and R&D-intensity class."""
    dataset = Dataset(spark, data_dir)
    return employment.aggregate_by_intensity(dataset.register, dataset.verdicts)


def employment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the register to every level of the classification, with descriptions."""
    dataset = Dataset(spark, data_dir)
    return employment.roll_up_by_taxonomy(dataset.register, dataset.sheet("long"))


def employment_by_isic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate employment to international codes without double counting."""
    dataset = Dataset(spark, data_dir)
    return employment.allocate_by_international_code(
        dataset.register, dataset.sheet("bridge")
    )


def payroll_by_accounts_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate employment and payroll by accounts activity, separating public and private units."""
    dataset = Dataset(spark, data_dir)
    return employment.allocate_by_accounts_activity(
        dataset.register, dataset.sheet("accounts")
    )


def employment_by_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments and employment per mission, matching on primary or secondary activity."""
    dataset = Dataset(spark, data_dir)
    activity_codes_df = materialize(employment.explode_activity_codes(dataset.register))
    return employment.aggregate_employment_by_mission(
        activity_codes_df, dataset.sheet("missions")
    )


def sector_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each state's sector specialisation using employment location quotients."""
    return employment.compute_location_quotients(Dataset(spark, data_dir).register)


def intensity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year class transitions, distinguishing code changes from edition changes."""
    dataset = Dataset(spark, data_dir)
    return employment.count_class_transitions(dataset.register, dataset.verdicts)


def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of pay per employee by year and R&D-intensity class."""
    dataset = Dataset(spark, data_dir)
    return employment.estimate_pay_quantiles(dataset.register, dataset.verdicts)


def publish_protected_employment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_filings: int = disclosure.MIN_FILINGS,
) -> DataFrame:
    """Publish annual employment by state and class, with small-cell suppression.

    Nothing is published unless a disclosure check confirms that no cell below ``min_filings`` can
    be derived. The ``sensitive`` flag, which identifies the primary suppressions, is included in
    the returned DataFrame but omitted from the stored table.
    """
    dataset = Dataset(spark, data_dir)
    flagged_df = materialize(
        disclosure.flag_suppressed_cells(
            dataset.register, dataset.verdicts, min_filings
        )
    )
    masked_df = disclosure.mask_suppressed_cells(flagged_df)
    publish(masked_df.drop("sensitive"), output_dir, "protected_employment")
    return masked_df

"""Data quality jobs that audit the mappings for completeness, consistency and ambiguity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import total
from sectorlink.jobs.dataset import Dataset
from sectorlink.operators.hierarchy import expand_code_ancestors
from sectorlink.operators.joins import audit_join_fanout
from sectorlink.operators.rules import RuleLists, count_rule_usage
from sectorlink.plans import quality, trade_reports
from sectorlink.plans.crosswalk import measure_coverage
from sectorlink.plans.intensity import profile_edges
from sectorlink.plans.rule_data import ALL_RULES, NATIONAL_LEVELS
from sectorlink.plans.sheets import PRODUCT_KEYS, distinct_edges
from sectorlink.plans.trade import add_derived_line_columns
from sectorlink.workspace import materialize


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the crosswalk's coverage and row fan-out at each hierarchy level."""
    dataset = Dataset(spark, data_dir)
    return measure_coverage(dataset.sheet("long"), dataset.mappings(dataset.evidence))


def mapping_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct bridge edge as one-to-one or ambiguous."""
    return profile_edges(
        materialize(distinct_edges(Dataset(spark, data_dir).sheet("bridge")))
    )


def bridge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components: the smallest code sets that both classifications cover exactly."""
    return quality.find_bridge_components(Dataset(spark, data_dir).sheet("bridge"))


def bridge_level_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bridge's explicit group and division edges with those implied by class edges."""
    return quality.compare_bridge_levels(Dataset(spark, data_dir).sheet("bridge"))


def taxonomy_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each edition's hierarchy and check that its long and wide formats agree."""
    dataset = Dataset(spark, data_dir)
    return quality.validate_taxonomy(dataset.sheet("long"), dataset.sheet("wide"))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapping codes left unmatched in the crosswalk by outdated numbering or a check digit."""
    dataset = Dataset(spark, data_dir)
    return quality.find_orphans(*map(dataset.sheet, ["long", "accounts", "bridge"]))


def match_orphans_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest renumbered successors for each outdated bridge code by matching descriptions."""
    dataset = Dataset(spark, data_dir)
    return quality.propose_successors(dataset.sheet("long"), dataset.sheet("bridge"))


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups with conflicting classification rules, along with the employment affected."""
    dataset = Dataset(spark, data_dir)
    return quality.find_rule_conflicts(dataset.unnamed_evidence, dataset.register)


def rule_usage(
    spark: SparkSession, data_dir: str, rule_lists: RuleLists = ALL_RULES
) -> DataFrame:
    """Count the filings each rule matches and is applied to, to find unused and shadowed rules."""
    filings_df = expand_code_ancestors(
        Dataset(spark, data_dir).register, "cnae", NATIONAL_LEVELS
    )
    return count_rule_usage(filings_df, rule_lists)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose trade lines would be overcounted by a naive product list join."""
    dataset = Dataset(spark, data_dir)
    lines_df = add_derived_line_columns(dataset.lines)
    products_df = dataset.sheet("products")
    fanout_df = audit_join_fanout(
        lines_df, products_df, PRODUCT_KEYS, value_cents=total("value_cents")
    )
    excess_cents = F.col("value_cents") * (F.col("n_right") - 1)
    return fanout_df.withColumn("excess_cents", excess_cents).drop("value_cents")


def unmapped_trade_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unclassified traded products, with the reason and the trade value affected."""
    dataset = Dataset(spark, data_dir)
    return trade_reports.find_unmapped_products(dataset.lines, dataset.product_classes)


def observed_mapping_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a bridge from exporters and their products, and compare it with the official one."""
    dataset = Dataset(spark, data_dir)
    return trade_reports.find_observed_edges(
        dataset.lines, dataset.industries, dataset.register, dataset.sheet("bridge")
    )

"""Jobs that maintain the business register and recode its filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions.codes import digits_only, level_name, split_code_list
from sectorlink.functions.logic import in_set
from sectorlink.functions.text import clean_cell, sentence_case, slugify, strip_accents
from sectorlink.jobs.dataset import Dataset, output_folder, publish
from sectorlink.operators import hierarchy
from sectorlink.operators.joins import left_join, disable_broadcast
from sectorlink.operators.rules import RuleLists
from sectorlink.plans import register
from sectorlink.plans.crosswalk import harmonize
from sectorlink.plans.editions import map_to_latest_edition
from sectorlink.plans.register import ESTABLISHMENT_YEAR_KEYS
from sectorlink.plans.rule_data import (
    ALL_RULES,
    LEVEL_NAMES,
    NATIONAL_LEVELS,
    OWNERSHIP_SPLIT_DIVISIONS,
)
from sectorlink.plans.sheets import CODE_KEYS
from sectorlink.sources.store import StoredTable


def current_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert filings and amendments into a register with one row per establishment and year.

    Filings are merged in two batches: the first quarter (the filing season), then the rest.
    """
    filings = Dataset(spark, data_dir).table("filings")
    register_table = register.StoredRegister(
        spark, output_folder(spark, output_dir, "register")
    )
    in_filing_season = F.quarter("filed_at") == 1
    for batch_filter in (in_filing_season, ~in_filing_season):
        register_table.merge(filings.filter(batch_filter))
    return register_table.read()


def classify_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the register with each filing's R&D-intensity class and the rule that assigned it."""
    data = Dataset(spark, data_dir)
    classified = register.classify_register(data.register, data.verdicts)
    return publish(classified, output_dir, "classified_register")


def harmonize_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the register mapped to national-accounts activities and international codes."""
    data = Dataset(spark, data_dir)
    recoded = harmonize(
        data.register.select(*ESTABLISHMENT_YEAR_KEYS, *CODE_KEYS),
        data.filed_codes,
        data.mappings(),
    )
    return publish(recoded, output_dir, "harmonized_register")


def recode_to_latest_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the register recoded to each publisher's latest edition for consistent time series."""
    data = Dataset(spark, data_dir)
    code_mapping = map_to_latest_edition(
        data.filed_codes, data.sheet("long"), data.table("editions")
    )
    recoded = left_join(
        data.register.select(*ESTABLISHMENT_YEAR_KEYS, *CODE_KEYS),
        disable_broadcast(code_mapping),
        CODE_KEYS,
    )
    return publish(recoded, output_dir, "recoded_register")


def validate_activity_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each filing's code against its edition, restoring a missing leading zero.

    Filings without a usable code are written to the output table's ``quarantined`` partition.
    """
    data = Dataset(spark, data_dir)
    filings = data.register.select(*ESTABLISHMENT_YEAR_KEYS, *CODE_KEYS)
    validated = register.validate_codes(
        filings, data.sheet("long"), data.table("editions")
    )
    table = StoredTable(
        spark, output_folder(spark, output_dir, "checked_codes"), ["quarantined"]
    )
    table.replace(validated.withColumn("quarantined", F.isnull("usable_cnae")))
    return table.read().drop("edition_id", "quarantined")


def label_by_rules(
    spark: SparkSession, data_dir: str, rule_lists: RuleLists = ALL_RULES
) -> DataFrame:
    """Label each current filing using only ordered rule lists, without reading edition sheets."""
    labelled = register.label_records(Dataset(spark, data_dir).register, rule_lists)
    return labelled.select(*ESTABLISHMENT_YEAR_KEYS, "cnae", *rule_lists)


def expand_code_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each filing's activity code and add its hierarchy level and ancestor codes."""
    filings = Dataset(spark, data_dir).table("filings")
    codes = filings.select("filing_id", digits_only("cnae").alias("cnae"))
    with_level = codes.withColumn("code_level", level_name("cnae", LEVEL_NAMES))
    return hierarchy.expand_code_ancestors(with_level, "cnae", NATIONAL_LEVELS)


def split_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each filing's secondary activities into one row per code, tagged by level."""
    code_lists = (
        Dataset(spark, data_dir).table("filings").select("filing_id", "cnae_secundaria")
    )
    return (
        hierarchy.split_to_rows(
            code_lists.distinct(), split_code_list("cnae_secundaria"), "cnae"
        )
        .drop("cnae_secundaria")
        .transform(hierarchy.tag_code_level, "cnae", NATIONAL_LEVELS)
        .withColumn(
            "split_by_ownership", in_set(F.col("cnae"), OWNERSHIP_SPLIT_DIVISIONS)
        )
    )


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sentence-case, unaccented and slug forms of each filing's activity description."""
    filings = Dataset(spark, data_dir).table("filings")
    descriptions = filings.select(
        "filing_id", clean_cell("activity_text").alias("text")
    ).distinct()
    return descriptions.select(
        "filing_id",
        sentence_case("text").alias("sentence_text"),
        strip_accents("text").alias("plain_text"),
        slugify("text").alias("slug"),
    )

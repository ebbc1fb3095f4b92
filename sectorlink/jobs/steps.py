"""Jobs that each apply a single cleaning or join step to a whole table.

They serve as usage examples and preview a step on real data before it is added to a larger job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions import codes, logic, text
from sectorlink.jobs.dataset import Dataset
from sectorlink.operators import cardinality, columns, hierarchy, joins, rules, sheets
from sectorlink.plans import rule_data
from sectorlink.plans.layouts import ACCOUNTS_LAYOUT, BRIDGE_LAYOUT
from sectorlink.plans.register import ESTABLISHMENT_YEAR_KEYS
from sectorlink.plans.sheets import (
    CODE_KEYS,
    EDITION_KEYS,
    ISIC_CODE_KEYS,
    PRODUCT_KEYS,
    SHEET_ROW_KEYS,
    cut_bridge,
)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product, flow, value and ID of each customs line, pruning all other columns."""
    lines = Dataset(spark, data_dir).table("trade_lines")
    return lines.select("co_ncm", "flow", "value_cents", "line_id")


def select_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product list's two raw code columns, aliased to the crosswalk's column names."""
    return (
        Dataset(spark, data_dir)
        .table("raw_products")
        .select(
            *SHEET_ROW_KEYS,
            F.col("co_ncm").alias("ncm"),
            F.col("co_isic_classe").alias("isic"),
        )
    )


def drop_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text activity description so that the filings can be shared."""
    return columns.drop_columns(
        Dataset(spark, data_dir).table("filings"), "activity_text"
    )


def drop_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the marker column from the raw bridge sheets by position, as it has no fixed name."""
    position = [*SHEET_ROW_KEYS, *BRIDGE_LAYOUT.columns].index("mark") + 1
    return columns.drop_by_position(
        Dataset(spark, data_dir).table("raw_bridge"), position
    )


def select_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ISIC columns of the cleaned bridge by column name prefix."""
    bridge = Dataset(spark, data_dir).sheet("bridge")
    return bridge.select(*SHEET_ROW_KEYS, *columns.columns_with_prefix(bridge, "ISIC"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the mission sheet columns to English."""
    rename_map = {"cnae": "industry_code", "missao": "mission", "hs": "product_prefix"}
    return columns.rename_columns(
        Dataset(spark, data_dir).table("raw_missions"), rename_map
    )


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the columns of the bridge's data rows by position, leaving the values unchanged."""
    return cut_bridge(Dataset(spark, data_dir).table("raw_bridge"))


def rename_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the ``cnae_`` prefix from the wide taxonomy's column names."""
    wide = Dataset(spark, data_dir).table("raw_wide")
    return columns.rename_with(wide, lambda name: name.removeprefix("cnae_"))


def relocate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the wide taxonomy's subclass columns before the section column."""
    wide = Dataset(spark, data_dir).table("raw_wide")
    return columns.move_columns_before(
        wide, columns.columns_with_prefix(wide, "cnae_subclasse"), "cnae_secao"
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each line's product code, and derive its heading and chapter from the cleaned code."""
    return columns.derive_columns(
        Dataset(spark, data_dir).table("trade_lines").select("line_id", "co_ncm"),
        co_ncm=codes.clean_code("co_ncm"),
        heading=codes.ancestor("co_ncm", 4),
        chapter=codes.ancestor("co_ncm", 2),
    )


def map_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every string column of the raw bridge sheets and convert blanks to null."""
    return columns.map_text_columns(
        Dataset(spark, data_dir).table("raw_bridge"), text.clean_cell
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the wide taxonomy to the manufacturing section."""
    wide = Dataset(spark, data_dir).sheet("wide")
    return wide.filter(F.col("cnae_secao") == rule_data.MANUFACTURING_SECTION)


def filter_not_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out section rows and rows without a code from the raw long taxonomy."""
    raw_taxonomy = Dataset(spark, data_dir).table("raw_long")
    return raw_taxonomy.filter(~codes.is_section(text.clean_cell("cnae")))


def _read_declared_codes(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    filings = Dataset(spark, data_dir).table("filings")
    return filings.select(
        "filing_id", codes.clean_code("cnae").alias("cnae"), *extra_columns
    )


def _read_declared_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    division = codes.ancestor("cnae", rule_data.DIVISION_WIDTH).alias(
        rule_data.DIVISION
    )
    return _read_declared_codes(spark, data_dir).select("filing_id", division)


def in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the filings in divisions that national accounts split by ownership."""
    is_split = logic.in_set(
        F.col(rule_data.DIVISION), rule_data.OWNERSHIP_SPLIT_DIVISIONS
    )
    return _read_declared_divisions(spark, data_dir).withColumn(
        "split_by_ownership", is_split
    )


def compare_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag filings with employees but zero payroll; the flag is null when the result is unknown."""
    has_unpaid_staff = (F.col("employees") > 0) & (F.col("payroll_cents") == 0)
    filings = Dataset(spark, data_dir).table("filings")
    return filings.select("filing_id", has_unpaid_staff.alias("unpaid_staff"))


def left_join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customs lines to editions to add each line's publisher."""
    lines = (
        Dataset(spark, data_dir).table("trade_lines").select("line_id", *EDITION_KEYS)
    )
    publishers = (
        Dataset(spark, data_dir).table("editions").select(*EDITION_KEYS, "publisher")
    )
    return joins.left_join(lines, publishers, EDITION_KEYS)


def left_join_mapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join editions to add the release date of each edition's predecessor."""
    editions = Dataset(spark, data_dir).table("editions")
    release_dates = editions.select(
        *EDITION_KEYS, F.col("released_on").alias("predecessor_released_on")
    )
    return joins.left_join(editions, release_dates, {"predecessor_id": "edition_id"})


def left_join_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each filing to all taxonomy descriptions for its edition and code."""
    taxonomy = Dataset(spark, data_dir).sheet("long").drop("row_no")
    return joins.left_join(
        _read_declared_codes(spark, data_dir, *EDITION_KEYS),
        taxonomy,
        nulls_match=False,
    )


def left_join_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each product to every national code that its international class maps to."""
    data = Dataset(spark, data_dir)
    products = data.sheet("products").select(*PRODUCT_KEYS, "isic")
    edges = data.sheet("bridge").select(*ISIC_CODE_KEYS, "cnae")
    return joins.assemble_crosswalk(products, [edges], ISIC_CODE_KEYS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the customs lines."""
    return Dataset(spark, data_dir).table("trade_lines").distinct()


def drop_footer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the footer rows from each edition's raw accounts sheet."""
    raw_accounts = Dataset(spark, data_dir).table("raw_accounts")
    return sheets.drop_footer_rows(
        raw_accounts, EDITION_KEYS, ACCOUNTS_LAYOUT.footer_rows
    )


def remove_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each filing's primary code and asterisks from its secondary codes."""
    return (
        Dataset(spark, data_dir)
        .table("filings")
        .select(
            "filing_id",
            codes.digits_only("cnae").alias("cnae"),
            text.remove_pattern("cnae_secundaria", r"\*").alias("cnae_secundaria"),
        )
    )


def sentence_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the wide taxonomy's subclass descriptions to sentence case."""
    description = text.sentence_case("cnae_subclasse_descr").alias(
        "cnae_subclasse_descr"
    )
    return Dataset(spark, data_dir).sheet("wide").select(*SHEET_ROW_KEYS, description)


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces, tabs, line breaks and non-breaking spaces from each activity description."""
    trimmed = text.trim_whitespace("activity_text").alias("activity_text")
    return Dataset(spark, data_dir).table("filings").select("filing_id", trimmed)


def char_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each activity description in characters, not bytes."""
    filings = Dataset(spark, data_dir).table("filings")
    return filings.select("filing_id", F.length("activity_text").alias("n_chars"))


def substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each subclass code into its class digits, check digit and two subclass digits."""
    wide = Dataset(spark, data_dir).sheet("wide")
    return wide.select(
        *SHEET_ROW_KEYS,
        F.substring("cnae_subclasse", 1, 4).alias("class_digits"),
        F.substring("cnae_subclasse", 5, 1).alias("check_digit"),
        F.substring("cnae_subclasse", 6, 2).alias("subclass_digits"),
    )


def strip_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove accents from each product description."""
    products = Dataset(spark, data_dir).sheet("products")
    return products.select(
        *SHEET_ROW_KEYS, text.strip_accents("ncm_descr").alias("plain_descr")
    )


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product description to a slug that ignores case, accents and punctuation."""
    products = Dataset(spark, data_dir).sheet("products")
    return products.select(*SHEET_ROW_KEYS, text.slugify("ncm_descr").alias("slug"))


def if_else(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each filing ``employer`` or ``no_staff``, or null if its employee count is null."""
    unit_kind = logic.if_else(F.col("employees") > 0, "employer", "no_staff").alias(
        "unit_kind"
    )
    return Dataset(spark, data_dir).table("filings").select("filing_id", unit_kind)


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each filing to the first size band whose minimum employee count it meets."""
    thresholds = {"large": 250, "medium": 50, "small": 10, "micro": 0}
    cases = (
        (F.col("employees") >= min_employees, name)
        for name, min_employees in thresholds.items()
    )
    size_band = logic.case_when(cases, "unknown").alias("size_band")
    return Dataset(spark, data_dir).table("filings").select("filing_id", size_band)


def coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most specific non-null code for each row of the wide taxonomy."""
    most_specific_code = F.coalesce(*reversed(rule_data.LISTED_LEVELS)).alias("cnae")
    return (
        Dataset(spark, data_dir)
        .sheet("wide")
        .select(*SHEET_ROW_KEYS, most_specific_code)
    )


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty activity codes to null, leaving all other codes unchanged."""
    filings = Dataset(spark, data_dir).table("filings")
    return filings.select("filing_id", text.empty_to_null("cnae").alias("cnae"))


def split_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the secondary activities of the current filings into one row per code."""
    secondary_codes = codes.split_code_list("cnae_secundaria")
    exploded = hierarchy.split_to_rows(
        Dataset(spark, data_dir).register, secondary_codes, "cnae_secundaria"
    )
    return exploded.select(*ESTABLISHMENT_YEAR_KEYS, "token_no", "cnae_secundaria")


def tag_code_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place each declared code in the column for its hierarchy level, to show its granularity."""
    declared_codes = _read_declared_codes(spark, data_dir)
    return hierarchy.tag_code_level(declared_codes, "cnae", rule_data.LISTED_LEVELS)


def annotate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the national-accounts note to filings in the education and health divisions."""
    return rules.annotate_codes(
        _read_declared_divisions(spark, data_dir),
        rule_data.DIVISION,
        rule_data.OWNERSHIP_SPLIT_DIVISIONS,
        rule_data.OWNERSHIP_NOTE,
        "scnt_ativ_obs",
    )


def flag_unambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the one-to-one links between products and international classes."""
    links = (
        Dataset(spark, data_dir)
        .sheet("products")
        .select(*PRODUCT_KEYS, "isic")
        .dropna()
        .distinct()
    )
    labels = rule_data.TYPICAL, rule_data.NOT_TYPICAL
    status = cardinality.flag_unambiguous(F.col("cardinality"), *labels)
    return cardinality.with_cardinality(links, "ncm", "isic", EDITION_KEYS).withColumn(
        "status", status
    )


def classify_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product by ISIC group, falling back to division, and return both lookups."""
    data = Dataset(spark, data_dir)
    levels = {
        name: rule_data.INTERNATIONAL_LEVELS[name]
        for name in ("isic_grupo", "isic_divisao")
    }
    products = data.sheet("products").drop("ncm_descr")
    ratings = data.sheet("classes").drop("row_no").dropna().distinct()
    lookups = {
        f"by_{level}": rules.Lookup(
            ratings, {"edition_id": "edition_id", level: "isic"}, "ocde_class"
        )
        for level in levels
    }
    with_ancestors = hierarchy.expand_code_ancestors(products, "isic", levels)
    return rules.classify_with_fallback(with_ancestors, lookups, "ocde_class").drop(
        *levels
    )


def assemble_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mission's codes to accounts activities and international codes by exact match."""
    data = Dataset(spark, data_dir)
    mission_codes = data.sheet("missions").select(
        *SHEET_ROW_KEYS, "missao", codes.clean_code("cnae").alias("cnae")
    )
    mappings = [
        table.select(*CODE_KEYS, target.value)
        for target, table in data.mappings().items()
    ]
    return joins.assemble_crosswalk(mission_codes, mappings, CODE_KEYS)

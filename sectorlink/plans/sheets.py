"""Cleaning transformations for the seven input sheets. Each table holds one sheet per edition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.codes import (
    clean_code,
    digits_only,
    is_section,
    split_code_list,
)
from sectorlink.functions.text import clean_cell, clean_field, sentence_case, slugify
from sectorlink.operators.columns import quoted, trim_cells
from sectorlink.operators.hierarchy import (
    expand_code_ancestors,
    split_to_rows,
    tag_code_level,
)
from sectorlink.operators.rules import annotate_codes
from sectorlink.operators.sheets import (
    filter_rows_below_header,
    drop_footer_rows,
    find_headers,
)
from sectorlink.plans.layouts import ACCOUNTS_LAYOUT, BRIDGE_LAYOUT
from sectorlink.plans.rule_data import (
    INTERNATIONAL_LEVELS,
    NATIONAL_LEVELS,
    OWNERSHIP_NOTE,
    OWNERSHIP_SPLIT_DIVISIONS,
)

# Codes are scoped to an edition, so every join and grouping key includes the edition.
EDITION_KEYS = ["edition_id"]
SHEET_ROW_KEYS = ["edition_id", "row_no"]
CODE_KEYS = ["edition_id", "cnae"]
ISIC_CODE_KEYS = ["edition_id", "isic"]
EDGE_KEYS = ["edition_id", "isic", "cnae"]
PRODUCT_KEYS = ["edition_id", "ncm"]


def clean_taxonomy(raw_long: DataFrame) -> DataFrame:
    """Normalize taxonomy codes to digits only and descriptions to sentence case.

    Section letters become ``""``, which is distinct from a null code.
    """
    cleaned_cols = {
        "cnae": digits_only("cnae"),
        "cnae_descr": sentence_case("descr_cnae"),
    }
    return (
        trim_cells(raw_long)
        .withColumns(cleaned_cols)
        .select(*SHEET_ROW_KEYS, *cleaned_cols)
    )


def listed_codes(rows: DataFrame) -> DataFrame:
    """Return the distinct non-empty codes in a cleaned sheet, each with its first description."""
    first_description = F.min_by("cnae_descr", "row_no").alias("cnae_descr")
    return rows.filter(F.col("cnae") != "").groupBy(*CODE_KEYS).agg(first_description)


def _find_accounts_headers(raw_accounts: DataFrame) -> DataFrame:
    headers = find_headers(
        raw_accounts,
        EDITION_KEYS,
        ACCOUNTS_LAYOUT.stored_columns,
        ACCOUNTS_LAYOUT.skip_rows,
    )
    normalized = headers.withColumn("header", F.transform("header", slugify))
    return normalized.withColumn(
        "missing_names", F.array_except(F.lit(ACCOUNTS_LAYOUT.required), "header")
    )


def accounts_header_problems(raw_accounts: DataFrame) -> DataFrame:
    """Return the editions with an invalid accounts header and their missing required columns."""
    editions = raw_accounts.select(*EDITION_KEYS).distinct()
    missing_names = F.coalesce("missing_names", F.lit(ACCOUNTS_LAYOUT.required)).alias(
        "missing_names"
    )
    return (
        editions.join(_find_accounts_headers(raw_accounts), EDITION_KEYS, "left")
        .select(*EDITION_KEYS, "header_row_no", missing_names)
        .filter(F.size("missing_names") > 0)
    )


def cut_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Extract the data rows from stored accounts sheets, resolving columns by header name.

    Header spelling and order vary. Editions missing a required column produce no rows.
    """
    column_positions = [
        F.array_position("header", name).cast("int") for name in ACCOUNTS_LAYOUT.columns
    ]
    headers = (
        _find_accounts_headers(raw_accounts)
        .filter(F.size("missing_names") == 0)
        .select(
            *EDITION_KEYS, "header_row_no", F.array(*column_positions).alias("places")
        )
    )
    rows = drop_footer_rows(raw_accounts, EDITION_KEYS, ACCOUNTS_LAYOUT.footer_rows)
    value_cols = [
        F.elt(F.col("places")[index], *ACCOUNTS_LAYOUT.stored_columns).alias(name)
        for index, name in enumerate(ACCOUNTS_LAYOUT.columns)
    ]
    return filter_rows_below_header(rows, headers, EDITION_KEYS, attach=True).select(
        *SHEET_ROW_KEYS, *value_cols
    )


def clean_accounts(data_rows: DataFrame) -> DataFrame:
    """Explode each national-accounts activity into one row per listed industry code.

    Columns outside the layout are passed through.
    """
    extra_cols = [
        quoted(name)
        for name in data_rows.drop(*SHEET_ROW_KEYS, *ACCOUNTS_LAYOUT.columns).columns
    ]
    activities = data_rows.select(
        *EDITION_KEYS,
        *extra_cols,
        clean_cell("ativ_divulg").alias("scnt_ativ"),
        clean_cell("descr_ativ_divulgacao").alias("scnt_ativ_descr"),
        clean_cell("resumo_cnae_2_0_ativ_divisao_2dig").alias("code_list"),
    )
    return (
        split_to_rows(activities, split_code_list("code_list"), "cnae")
        .transform(tag_code_level, "cnae", NATIONAL_LEVELS)
        .transform(
            annotate_codes,
            "cnae",
            OWNERSHIP_SPLIT_DIVISIONS,
            OWNERSHIP_NOTE,
            "scnt_ativ_obs",
        )
        .select(
            *CODE_KEYS,
            *NATIONAL_LEVELS,
            "scnt_ativ",
            "scnt_ativ_descr",
            "scnt_ativ_obs",
            *extra_cols,
        )
    )


def cut_bridge(raw_bridge: DataFrame) -> DataFrame:
    """Extract the data rows from stored bridge sheets, resolving columns by position, not name."""
    headers = find_headers(
        raw_bridge, EDITION_KEYS, BRIDGE_LAYOUT.stored_columns, BRIDGE_LAYOUT.skip_rows
    )
    rows = filter_rows_below_header(raw_bridge, headers, EDITION_KEYS)
    return rows.select(*SHEET_ROW_KEYS, *BRIDGE_LAYOUT.stored_columns).toDF(
        *SHEET_ROW_KEYS, *BRIDGE_LAYOUT.columns
    )


def clean_bridge(data_rows: DataFrame) -> DataFrame:
    """Clean the ISIC-to-CNAE edges and add the ancestors of both codes.

    Rows without an ISIC code and section-level rows are dropped.
    """
    description_cols = ["cnae_descr", "isic_descr"]
    cleaned_cols = {
        name: clean_cell(name) for name in ["isic", "isic_obs", *description_cols]
    }
    cnae_cols = ["cnae", *NATIONAL_LEVELS, "cnae_descr"]
    isic_cols = ["isic", *INTERNATIONAL_LEVELS, "isic_descr", "isic_obs"]
    return (
        data_rows.withColumns({**cleaned_cols, "cnae": clean_code("cnae")})
        .filter(~is_section("isic"))
        .withColumns({name: sentence_case(name) for name in description_cols})
        .transform(expand_code_ancestors, "cnae", NATIONAL_LEVELS)
        .transform(expand_code_ancestors, "isic", INTERNATIONAL_LEVELS)
        .select(*SHEET_ROW_KEYS, *cnae_cols, *isic_cols)
    )


def distinct_edges(bridge: DataFrame) -> DataFrame:
    """Return the distinct bridge edges that have a CNAE code, with the row count for each."""
    mapped_rows = bridge.filter(F.isnotnull("cnae"))
    return mapped_rows.groupBy(*EDGE_KEYS).agg(F.count("*").alias("n_rows"))


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Select and clean each product's code, description and ISIC class as strings."""
    return raw_products.select(
        *SHEET_ROW_KEYS,
        clean_field("co_ncm").alias("ncm"),
        clean_field("no_ncm_por").alias("ncm_descr"),
        clean_field("co_isic_classe").alias("isic"),
    )


# Cleaning function for the data rows of each sheet kind.
CLEANERS = {
    "long": clean_taxonomy,
    "wide": trim_cells,
    "accounts": clean_accounts,
    "bridge": clean_bridge,
    "products": clean_products,
    "classes": trim_cells,
    "missions": trim_cells,
}

# Data row extractors for the sheet kinds that are stored with their title and header rows.
TABLE_EXTRACTORS = {"accounts": cut_accounts, "bridge": cut_bridge}


def clean_stored_sheet(raw_sheets: DataFrame, kind: str) -> DataFrame:
    """Clean a table of stored sheets of the given kind."""
    return CLEANERS[kind](
        TABLE_EXTRACTORS[kind](raw_sheets) if kind in TABLE_EXTRACTORS else raw_sheets
    )

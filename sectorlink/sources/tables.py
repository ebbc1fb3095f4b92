"""Input tables and their schemas. All codes are strings, to preserve leading zeros."""

from pyspark.sql import DataFrame, SparkSession

_SHEET_ROW_KEY_SCHEMA = "edition_id bigint, row_no bigint"

SCHEMAS = {
    "editions": "edition_id bigint, publisher string, predecessor_id bigint, released_on date",
    "raw_long": f"{_SHEET_ROW_KEY_SCHEMA}, cnae string, descr_cnae string",
    "raw_wide": (
        f"{_SHEET_ROW_KEY_SCHEMA}, cnae_secao string, cnae_divisao string, cnae_grupo string, "
        "cnae_grupo_descr string, cnae_classe string, cnae_subclasse string, "
        "cnae_subclasse_descr string"
    ),
    "raw_accounts": f"{_SHEET_ROW_KEY_SCHEMA}, c1 string, c2 string, c3 string, c4 string",
    "raw_bridge": f"{_SHEET_ROW_KEY_SCHEMA}, c1 string, c2 string, c3 string, c4 string, c5 string, c6 string",
    "raw_products": (
        f"{_SHEET_ROW_KEY_SCHEMA}, co_ncm string, co_unid string, no_ncm_por string, co_isic_classe string"
    ),
    "raw_classes": f"{_SHEET_ROW_KEY_SCHEMA}, isic string, ocde_class string",
    "raw_missions": f"{_SHEET_ROW_KEY_SCHEMA}, cnae string, missao string, hs string",
    "uploads": (
        "upload_id bigint, edition_id bigint, file_kind string, file_name string, "
        "received_at timestamp, payload binary"
    ),
    "bridge_edits": (
        "edit_id bigint, edition_id bigint, edited_at timestamp, received_at timestamp, "
        "edit_kind string, cnae string, isic string, isic_obs string"
    ),
    "filings": (
        "filing_id bigint, establishment_id bigint, edition_id bigint, ref_year int, "
        "filed_at timestamp, cnae string, cnae_secundaria string, activity_text string, "
        "ownership string, state_code string, employees int, payroll_cents bigint"
    ),
    "trade_lines": (
        "line_id bigint, establishment_id bigint, edition_id bigint, trade_date date, "
        "received_at timestamp, flow string, co_ncm string, country_code string, "
        "value_cents bigint, net_kg bigint"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))

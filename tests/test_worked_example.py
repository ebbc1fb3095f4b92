"""Test the register and trade jobs on a small synthetic dataset against hand-computed results."""

import datetime

import pytest

from tests.support import (
    to_sheet_rows,
    assert_same_rows,
    at,
    run_job,
    run_in_threads,
    write_tables,
)
from tests.test_release import SHEETS, table

LOW = "Média Baixa"
MEDIUM_HIGH = "Média Alta"
HIGH = "Alta"

# Each edition revises the previous one. Edition 8 renumbers code 304 and edition 9 drops 10112.
EDITIONS = [(n, "office", n - 1, datetime.date(2010 + n, 1, 1)) for n in (6, 7, 8, 9)]
OTHER_EDITION_SHEETS = {
    6: "26.2|INFORMÁTICA; 05.0|CARVÃO; 05.0|CARVÃO; 0500-3/01|EXTRAÇÃO",
    8: "10.1|CARNE; 10.11-2|ABATE DE RESES; 30.7|AERONAVES; 30|TRANSPORTE",
    9: "10.1|CARNE; 30.7|AVIÕES; 30|TRANSPORTE",
}

# Establishment ID -> (edition, main code, secondary codes). Establishment n has 10 * n employees.
ESTABLISHMENTS = {
    1: (7, "1011-2/01", None),
    2: (7, "30.4", "10.11-2 + 30.41"),
    3: (7, "305", None),
    4: (7, "193", None),
    5: (7, "310", None),
    6: (7, "85.1", None),
    7: (7, None, "101"),
    8: (7, "262", None),
    9: (6, "50", None),
    10: (None, "101", None),
}
FILINGS = [
    (
        n,
        n,
        edition,
        2020,
        at("2021-06-01"),
        code,
        secondary_codes,
        None,
        "pública",
        "SP",
        10 * n,
        1_000 * n,
    )
    for n, (edition, code, secondary_codes) in ESTABLISHMENTS.items()
]
AMENDED_FILING = (
    99,
    1,
    7,
    2020,
    at("2021-02-01"),
    "305",
    None,
    None,
    None,
    "RJ",
    999,
    999,
)

PRODUCTS = table("1|||1010; 2|||303; 3|||NA; 4|||1010; 4|||2610; 5|||9810; 6|||7010")
# One (edition, flow, product, value) tuple per trade line.
TRADE_VALUES = [
    (7, "export", "1", 100),
    (7, "import", "1", 30),
    (7, "export", "2", 7),
    *((7, "export", product, 1) for product in ("3", "4", "5", "6", "7", "x")),
    (None, "import", "1", 2),
    (7, "transit", "1", 50),
    (7, "export", "1", -5),
]
MARCH = datetime.date(2024, 3, 1)
TRADE_LINES = [
    (n, 1, edition, MARCH, at("2024-04-01"), flow, product, "AR", value, 1)
    for n, (edition, flow, product, value) in enumerate(TRADE_VALUES)
]

# Job name -> (columns to compare, all expected rows).
EXPECTED = {
    "classify_filings": (
        "establishment_id ocde_class decided_by",
        [
            (1, LOW, "division"),
            (2, HIGH, "group"),
            (3, None, "ambiguous"),
            (4, MEDIUM_HIGH, "exception"),
            (5, None, "unclassified"),
            (6, None, "outside"),
            (7, None, "no_code"),
            (8, HIGH, "division"),
            (9, None, "no_code"),
            (10, None, "outside"),
        ],
    ),
    "validate_activity_codes": (
        "establishment_id status usable_cnae",
        [
            (1, "unknown", "10112"),
            (2, "valid", "304"),
            (3, "valid", "305"),
            (4, "valid", "193"),
            (5, "unknown", None),
            (6, "unknown", "85"),
            (7, "no_code", None),
            (8, "retired", None),
            (9, "lost_zero", "050"),
            (10, "no_edition", None),
        ],
    ),
    "harmonize_filings": (
        "establishment_id scnt_codes isic_from isic_codes",
        [
            (1, ("1091",), "10112", ("1010",)),
            (2, ("3000",), "304", ("303",)),
            (3, ("3000",), "305", ("304", "309")),
            (4, ("1992",), "19", ("19", "20")),
            (6, ("8591", "8592"), None, ()),
            (8, (), "26", ("26",)),
            *((n, (), None, ()) for n in (5, 7, 9, 10)),
        ],
    ),
    "recode_to_latest_edition": (
        "establishment_id latest_edition_id latest_cnae n_steps",
        [
            (1, 9, "101", 2),
            (2, 9, "307", 2),
            (3, 9, "30", 2),
            (9, 9, None, 3),
            (10, None, "101", 0),
            *((n, 9, None, 2) for n in range(4, 9)),
        ],
    ),
    "employment_by_intensity": (
        "ocde_class n_establishments employees employee_share",
        [
            (LOW, 1, 10, 10 / 550),
            (HIGH, 2, 100, 100 / 550),
            (MEDIUM_HIGH, 1, 40, 40 / 550),
            (None, 6, 400, 400 / 550),
        ],
    ),
    "employment_by_isic": (
        "isic establishments employees n_split",
        [
            ("1010", 1.0, 10.0, 0),
            ("303", 1.0, 20.0, 0),
            ("304", 0.5, 15.0, 1),
            ("309", 0.5, 15.0, 1),
            ("19", 0.5, 20.0, 1),
            ("20", 0.5, 20.0, 1),
            ("26", 1.0, 80.0, 0),
            (None, 5.0, 370.0, 0),
        ],
    ),
    "payroll_by_accounts_activity": (
        "scnt_ativ payroll_cents",
        [("1091", 1e3), ("3000", 5e3), ("1992", 4e3), ("8591", 6e3), (None, 39e3)],
    ),
    "employment_by_mission": (
        "missao n_main n_secondary employees_main employees_secondary",
        [("food", 1, 2, 10, 90), ("defence", 2, 0, 50, 0)],
    ),
    "load_trade_lines": (
        "status ocde_class",
        [
            ("accepted", LOW),
            ("accepted", LOW),
            ("accepted", HIGH),
            *[("accepted", None)] * 7,
            ("bad_flow", LOW),
            ("bad_value", LOW),
        ],
    ),
    "trade_balance_by_intensity": (
        "ocde_class n_lines export_cents import_cents balance_12m_cents",
        [(LOW, 2, 100, 30, 70), (HIGH, 1, 7, 0, 7), (None, 7, 6, 2, 4)],
    ),
    "trade_by_national_industry": (
        "edition_id flow cnae value_cents",
        [
            (7, "export", "10112", 100.0),
            (7, "import", "10112", 30.0),
            (7, "export", "304", 7.0),
            (7, "export", None, 6.0),
            (None, "import", None, 2.0),
        ],
    ),
    "unmapped_trade_products": (
        "ncm reason",
        table(
            "1|no_edition; |no_code; 7|unlisted; 3|no_isic; 4|several_isic; 5|unrated"
        )
        + table("6|several_classes"),
    ),
    "orphan_codes": (
        "sheet cnae reason nearest_cnae",
        [
            ("accounts", "1011", "check_digit", "10112"),
            *(
                ("bridge", code, "absent", None)
                for code in "15 16 19 20 22 26 32 325".split()
            ),
        ],
    ),
    "taxonomy_integrity": (
        "edition_id cnae issue",
        [
            (6, "050", "repeated_long"),
            (6, "0500301", "only_long"),
            (6, "0500302", "only_wide"),
            (6, "0500302", "repeated_wide"),
            (6, "0500302", "broken_path"),
            *((6, code, "missing_parent") for code in ("262", "050", "0500301")),
            *((7, code, "missing_parent") for code in ("193", "304", "305")),
            (8, "101", "missing_parent"),
            (9, "101", "missing_parent"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {
        f"raw_{sheet_type}": to_sheet_rows(7, sheet)
        for sheet_type, sheet in SHEETS.items()
    }
    for edition, sheet_text in OTHER_EDITION_SHEETS.items():
        tables["raw_long"] += to_sheet_rows(edition, table(sheet_text))
    tables["raw_wide"] += to_sheet_rows(
        6, table("B|05|050||05003|0500302; B|5|050||05003|0500302")
    )
    tables["raw_classes"] += to_sheet_rows(
        7, table("70|Alta; 70|Média"), first_row_no=50
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        **tables,
        editions=EDITIONS,
        raw_products=to_sheet_rows(7, PRODUCTS),
        raw_missions=to_sheet_rows(7, table("10.1|food|; 1011|food|; 30|defence|")),
        filings=[*FILINGS, FILINGS[0], AMENDED_FILING],
        trade_lines=[*TRADE_LINES, TRADE_LINES[0]],
    )
    return run_in_threads(lambda job_name: run_job(spark, job_name, data_dir), EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(name, results):
    columns, expected = EXPECTED[name]
    assert_same_rows(results[name].result().select(columns.split()), expected)

"""Test jobs on three synthetic editions and a small multi-year dataset against hand-computed results."""

import datetime
import math

import pytest

from tests.odd_tables import ACCOUNTS_HEADER
from tests.support import (
    to_sheet_rows,
    assert_same_rows,
    at,
    run_job,
    run_in_threads,
    write_tables,
)
from tests.test_release import table

HIGH = "Alta"
MEDIUM_HIGH = "Média Alta"
MEDIUM = "Média"

EDITIONS = [
    (n, "office", n - 1 or None, datetime.date(2005 + 5 * n, 1, 1)) for n in (1, 2, 3)
]
ACCOUNTS_TOP = [("Quadro",), ("Atividades",), ACCOUNTS_HEADER]
FOOTERS = table("Fonte; Nota")
BRIDGE_HEADER_ROWS = [*[("preâmbulo",)] * 53, tuple("abcdef")]

# Sheets for editions 1, 2 and 3, in order. The bridge mapping for furniture (310) is duplicated.
SHEETS = {
    "raw_long": [
        table("C|INDÚSTRIAS; 26|ELETRÔNICA; 26.1|PEÇAS; 26.10-8|CHIPS; 31.0|MÓVEIS"),
        table("26|ELETRÔNICA; 26.1|COMPONENTES; 26.2|COMPUTADORES"),
        table("26|ELETRÔNICA; 31.0|MÓVEIS"),
    ],
    "raw_wide": [
        table("C|26|261|Peças; C|31|310|Móveis"),
        table("C|26|261|Peças; C|26|262|PCs"),
    ],
    "raw_accounts": [
        ACCOUNTS_TOP
        + table("2600|Eletrônicos|C|26 + 2610; 3100|Móveis|C|310")
        + FOOTERS,
        ACCOUNTS_TOP + table("2600|Eletrônicos|C|26") + FOOTERS,
    ],
    "raw_bridge": [
        BRIDGE_HEADER_ROWS
        + table("26|ELECTRONICS|26; 261|PARTS|26.1; 261|PARTS|26.10-8")
        + table("310|FURNITURE|31.0; 310|CHAIRS|31.0"),
        BRIDGE_HEADER_ROWS
        + table(
            "26|ELECTRONICS|26; 262|PCS|26.1; 262|PCS|26.2; 99|REST|98; 99|REST|99"
        ),
    ],
    "raw_classes": [table("26|Alta; 310|Média"), table("26|Alta; 262|Média Alta")],
}

# The edition, event time and payload of each bridge edit. All of them are late-arriving.
EDITS = [
    (1, "2023-01-01", "put", "31.0", "310", "checked"),
    (1, "2022-06-01", "put", "27", "26", None),
    (2, "2022-06-01", "delete", "26.1", "262", None),
    (2, "2021-06-01", "put", "26.1", "262", "too old"),
    (2, "2023-01-02", "delete", "26.2", "262", "too new"),
]

# One (establishment, edition, year, code, employees) tuple per filing.
FILING_VALUES = [
    (1, 1, 2020, "2610-8/00", 30),
    (1, 2, 2021, "2610800", 40),
    (2, 1, 2020, "26.1", 10),
    (2, 1, 2021, "31.0", 5),
    (3, 1, 2020, None, 7),
    (3, 1, 2022, None, 1),
]

# One (establishment, year, product, country, value, weight) tuple per export.
EXPORT_VALUES = [
    (1, 2020, "1", "AR", 100, 10),
    (2, 2020, "2", "AR", 300, 10),
    (1, 2021, "1", "AR", 150, 5),
    (1, 2021, "1", "CL", 50, 5),
    (1, 2021, "2", None, 200, 20),
    (2, 2021, "3", "AR", 80, None),
    (9, 2023, "1", "AR", 100, 10),
]

# Fisher price index from 2020 to 2021: Laspeyres is 300 / 400 and Paasche is 400 / 700.
CHAIN_LINK_FACTOR = math.sqrt(300 / 400 * 400 / 700)

# Job name -> (columns to compare, all expected rows).
EXPECTED = {
    "crosswalk_as_of": (
        "edition_id cnae isic isic_descr isic_obs ocde_class",
        [
            (1, "", None, None, None, None),
            (1, "26", "26", "Electronics", None, None),
            (1, "261", "261", "Parts", None, None),
            (1, "26108", "261", "Parts", None, None),
            (1, "310", "310", "Furniture", "checked", MEDIUM),
            (2, "26", "26", "Electronics", None, None),
            (2, "261", None, None, None, HIGH),
            (2, "262", "262", "Pcs", None, MEDIUM_HIGH),
            *((3, code, None, None, None, None) for code in ("26", "310")),
        ],
    ),
    "edition_diff": (
        "edition_id cnae change_kind old_descr new_descr",
        [
            (2, "261", "reworded", "Peças", "Componentes"),
            (2, "262", "added", None, "Computadores"),
            (2, "26108", "removed", "Chips", None),
            (2, "310", "removed", "Móveis", None),
            (3, "261", "removed", "Componentes", None),
            (3, "262", "removed", "Computadores", None),
            (3, "310", "added", None, "Móveis"),
        ],
    ),
    "crosswalk_diff": (
        "cnae target_column target_value change_kind",
        table(
            """
            261|isic|261|removed; 261|isic|262|added; 26108|isic|261|removed; 262|isic|262|added
            261|ocde_class|Alta|removed; 261|ocde_class|Média Alta|added
            262|ocde_class|Média Alta|added
            310|isic|310|removed; 310|scnt_ativ|3100|removed; 310|ocde_class|Média|removed"""
        ),
    ),
    "code_lineage": (
        "edition_id cnae since_edition_id n_steps",
        [
            *((1, code, 1, 0) for code in ("26", "261", "26108", "310")),
            *[(2, "26", 1, 1), (2, "261", 1, 1), (2, "262", 2, 0)],
            *[(3, "26", 1, 2), (3, "310", 3, 0)],
        ],
    ),
    "crosswalk_inherited": (
        "edition_id cnae scnt_from isic_from isic_codes ocde_from ocde_classes",
        [
            (1, "26", "26", "26", ("26",), None, ()),
            (1, "261", "26", "261", ("261",), "261", (HIGH,)),
            (1, "26108", "2610", "26108", ("261",), "261", (HIGH,)),
            (1, "310", "310", "310", ("310",), "310", (MEDIUM,)),
            (2, "26", "26", "26", ("26",), None, ()),
            (2, "261", "26", "261", ("262",), "261", (MEDIUM_HIGH,)),
            (2, "262", "26", "262", ("262",), "262", (MEDIUM_HIGH,)),
            *((3, code, None, None, (), None, ()) for code in ("26", "310")),
        ],
    ),
    "reverse_crosswalk": (
        "edition_id isic n_cnae cnae_list scnt_list ocde_list",
        [
            (1, "26", 1, "26", "2600", None),
            (1, "261", 2, "261 + 26108", None, HIGH),
            (1, "310", 1, "310", "3100", MEDIUM),
            (2, "26", 1, "26", "2600", None),
            (2, "262", 2, "261 + 262", None, MEDIUM_HIGH),
        ],
    ),
    "crosswalk_coverage": (
        "edition_id code_length n_rows n_codes n_with_scnt n_with_ocde n_unmapped "
        "max_rows_per_code",
        [
            (1, 0, 1, 1, 0, 0, 1, 1),
            (1, 2, 1, 1, 1, 0, 0, 1),
            (1, 3, 5, 2, 1, 2, 0, 4),
            (1, 5, 1, 1, 0, 0, 0, 1),
            (2, 2, 1, 1, 1, 0, 0, 1),
            (2, 3, 2, 2, 0, 2, 0, 1),
            *((3, length, 1, 1, 0, 0, 1, 1) for length in (2, 3)),
        ],
    ),
    "intensity_by_group_strict": (
        "edition_id cnae_grupo ocde_class decided_by",
        [
            *[(1, "261", HIGH, "division"), (1, "310", MEDIUM, "group")],
            *[(2, "261", HIGH, "division"), (2, "262", HIGH, "division")],
        ],
    ),
    "bridge_weights": (
        "edition_id isic cnae employees weight",
        [
            *[(1, "26", "26", 40, 1.0), (1, "310", "310", 5, 1.0)],
            *[(1, "261", "261", 40, 4 / 7), (1, "261", "26108", 30, 3 / 7)],
            *[
                (2, "26", "26", 40, 1.0),
                (2, "262", "261", 40, 1.0),
                (2, "262", "262", 0, 0.0),
            ],
            *[(2, "99", "98", 0, 0.5), (2, "99", "99", 0, 0.5)],
        ],
    ),
    "employment_rollup": (
        "edition_id ref_year cnae cnae_descr n_establishments employees",
        [
            *[(1, 2020, "", None, 3, 47), (1, 2020, "26", "Eletrônica", 2, 40)],
            *[(1, 2020, "261", "Peças", 2, 40), (1, 2020, "26108", "Chips", 1, 30)],
            *[(1, 2020, "2610800", None, 1, 30), (1, 2021, "", None, 1, 5)],
            *[(1, 2021, "31", None, 1, 5), (1, 2021, "310", "Móveis", 1, 5)],
            *[
                (2, 2021, "26", "Eletrônica", 1, 40),
                (2, 2021, "261", "Componentes", 1, 40),
            ],
            *((2, 2021, code, None, 1, 40) for code in ("", "26108", "2610800")),
            (1, 2022, "", None, 1, 1),
        ],
    ),
    "intensity_transitions": (
        "ref_year from_class to_class code_changed edition_changed employees",
        [
            (2021, HIGH, MEDIUM_HIGH, False, True, 40),
            (2021, HIGH, MEDIUM, True, False, 5),
        ],
    ),
    "exports_by_sector_alias": (
        "trade_year alias_1 n_exporters export_cents concentration growth_factor",
        [
            (2020, "Complexo eletrônico", 2, 400, 0.625, None),
            (2021, "Complexo eletrônico", 1, 400, 1.0, 1.0),
            (
                2021,
                "Fab. prods. madeira, móveis, papel, celulose, impress.",
                1,
                80,
                1.0,
                None,
            ),
            (2023, None, 1, 100, 1.0, None),
        ],
    ),
    "top_products_by_intensity": (
        "trade_year ocde_class product_rank ncm value_cents n_countries value_share",
        [
            *[(2020, HIGH, 1, "2", 300, 1, 0.75), (2020, HIGH, 2, "1", 100, 1, 0.25)],
            *[(2021, HIGH, 1, "1", 200, 2, 0.5), (2021, HIGH, 2, "2", 200, 0, 0.5)],
            *[(2021, MEDIUM, 1, "3", 80, 1, 1.0), (2023, HIGH, 1, "1", 100, 1, 1.0)],
        ],
    ),
    "trade_price_volume_index": (
        "ocde_class trade_year value_cents n_matched price_link price_index volume_index",
        [
            (HIGH, 2020, 400, 0, None, 100.0, 100.0),
            (
                HIGH,
                2021,
                400,
                2,
                CHAIN_LINK_FACTOR,
                100 * CHAIN_LINK_FACTOR,
                100 / CHAIN_LINK_FACTOR,
            ),
            (HIGH, 2023, 100, 1, 0.5, 50 * CHAIN_LINK_FACTOR, 50 / CHAIN_LINK_FACTOR),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    arrival_time = at("2025-01-01")
    data_dir = write_tables(
        tmp_path_factory.mktemp("revisions"),
        **{
            table_name: [
                row
                for edition, sheet in enumerate(sheets, 1)
                for row in to_sheet_rows(edition, sheet)
            ]
            for table_name, sheets in SHEETS.items()
        },
        editions=EDITIONS,
        raw_products=to_sheet_rows(1, table("1|||2610; 2|||2610; 3|||3100")),
        bridge_edits=[
            (n, edition, at(event_time), arrival_time, *edit)
            for n, (edition, event_time, *edit) in enumerate(EDITS)
        ],
        filings=[
            (
                n,
                establishment_id,
                edition,
                year,
                arrival_time,
                code,
                None,
                None,
                "privada",
                "SP",
                employees,
                0,
            )
            for n, (establishment_id, edition, year, code, employees) in enumerate(
                FILING_VALUES
            )
        ],
        trade_lines=[
            (
                n,
                establishment_id,
                1,
                datetime.date(year, 6, 1),
                arrival_time,
                "export",
                *trade_fields,
            )
            for n, (establishment_id, year, *trade_fields) in enumerate(EXPORT_VALUES)
        ],
    )
    return run_in_threads(lambda job_name: run_job(spark, job_name, data_dir), EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(name, results):
    columns, expected = EXPECTED[name]
    assert_same_rows(results[name].result().select(columns.split()), expected)

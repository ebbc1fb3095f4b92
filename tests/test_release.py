"""Test releases end to end, from input files to the three outputs, including failure recovery.

The classification below is synthetic test data. The expected results were computed by hand.
"""

import os

import pytest

from sectorlink import cli
from sectorlink.jobs import crosswalks
from sectorlink.jobs.dataset import Dataset
from sectorlink.plans.layouts import ACCOUNTS_LAYOUT
from sectorlink.plans.release import TableRelease
from sectorlink.plans.sheets import clean_accounts
from sectorlink.plans.workbook_release import DeliveryReport, read_full_sheets
from sectorlink.sources.store import StoredTable
from tests.file_model import parse_workbook_grid
from tests.odd_tables import ACCOUNTS_HEADER, HEADERS
from tests.support import (
    to_sheet_rows,
    assert_same_rows,
    create_df,
    collect_tuples,
    create_workbook,
    write_tables,
)


def table(text):
    """Parse text into tuples, with rows delimited by newlines or ``;`` and cells by ``|``."""
    lines = text.strip().replace(";", "\n").splitlines()
    return [tuple(cell.strip() or None for cell in line.split("|")) for line in lines]


SHEETS = {
    "long": table("""
        C|INDÚSTRIAS; 10|ALIMENTOS; 10.1|CARNE; 10.11-2|ABATE DE RESES; 19.3|BIOCOMBUSTÍVEIS
        30.4|AERONAVES; 30.5|MILITARES; 85|EDUCAÇÃO; |SEM CÓDIGO"""),
    "wide": table(
        """
        B|05|050|Carvão; C|10|101|Carne; C|10|101|Carne; C|15|151|Couro; C|15|154|Calçados
        C|19|193|Álcool; C|20|201|Químicos; C|22|221|Borracha; C|26|262|Informática
        C|30|304|Aeronaves; C|30|305|Militares; C|31|310|Móveis; C|32|325|Instrumentos"""
    ),
    "accounts": [
        *table("Quadro 1; Atividades"),
        ACCOUNTS_HEADER,
        *table(
            """
            1091|Abate|C|101 + 1011; 1992|Álcool|C|193; 3000|Transportes|C|304+305
            8591|Educação pública|P|85*; 8592|Educação privada|P|85*; Fonte; (1) Nota"""
        ),
    ],
    "bridge": [
        *[("preâmbulo",)] * 53,
        *table("""
            a|b|c|d|e|f; C|MANUFACTURING|C; 10|FOOD|10; 101|MEAT|10.1; 1010|MEAT CUTS|10.11-2
            15|LEATHER|15; 15|LEATHER|16; 19|FUELS|19; 20|CHEMICALS|19; 20|CHEMICALS|20
            22|RUBBER|22; 26|ELECTRONICS|26; 303|AIRCRAFT|30.4; 304|TANKS|30.5; 309|OTHER|30.5
            32|OTHER|32; 325|MEDICAL|32.5; 9810|OWN USE|-; |NOTE|99"""),
    ],
    "classes": table("""
        10|Média Baixa; 15|Média Baixa; 19|Média Baixa; 20|Média Alta; 22|Alta; 26|Alta; 32|Média
        303|Alta; 304|Média Alta; 309|Média; 325|Média Alta; 582|Alta"""),
}

# Columns: CNAE group, class from the group, division and exception rules, and the resolved class.
EVIDENCE = table("""
    101||Média Baixa||Média Baixa; 151|||Média Baixa|Média Baixa; 154|||Média|Média
    193|||Média Alta|Média Alta; 201|||Média Alta|Média Alta; 221||Alta|Média|Alta
    262||Alta||Alta; 304|Alta|||Alta; 305|Média|||Média; 305|Média Alta|||Média Alta; 310||||
    325|Média Alta|Média||Média Alta""")
EVIDENCE_COLUMNS = [
    "cnae_grupo",
    "regra_tipica_grupo",
    "regra_tipica_divisao",
    "regra_atipica",
    "ocde_class",
]

CROSSWALK = table("""
    |Indústrias||||; 10|Alimentos||10|Food|; 101|Carne|1091|101|Meat|Média Baixa
    10112|Abate de reses||1010|Meat cuts|; 193|Biocombustíveis|1992|||Média Alta
    304|Aeronaves|3000|303|Aircraft|Alta
    305|Militares|3000|304|Tanks|Média; 305|Militares|3000|304|Tanks|Média Alta
    305|Militares|3000|309|Other|Média; 305|Militares|3000|309|Other|Média Alta
    85|Educação|8591|||; 85|Educação|8592|||; |Sem código||9810|Own use|""")
CROSSWALK_COLUMNS = [
    "cnae",
    "cnae_descr",
    "scnt_ativ",
    "isic",
    "isic_descr",
    "ocde_class",
]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    tables = {f"raw_{kind}": to_sheet_rows(7, sheet) for kind, sheet in SHEETS.items()}
    return write_tables(tmp_path_factory.mktemp("example"), **tables)


def read_columns(path, column_names):
    header, *rows = parse_workbook_grid(path.read_bytes()).values()
    col_no_by_name = {name: col_no for col_no, name in header.items()}
    return [
        tuple(row.get(col_no_by_name[name]) for name in column_names) for row in rows
    ]


def test_edges_have_cardinality_and_sort_lexicographically(spark, example_dir):
    edges_df = crosswalks.intensity_edges(spark, example_dir).orderBy("sort_pos")
    assert collect_tuples(edges_df.select("isic", "cnae", "cardinalidade")) == table("""
        10|10|1:1; 15|15|1:n; 15|16|1:n; 19|19|n:1; 20|19|n:n; 20|20|1:n; 22|22|1:1; 26|26|1:1
        303|304|1:1; 304|305|n:1; 309|305|n:1; 32|32|1:1; 325|325|1:1; 582||1:1""")


def test_cli_releases_workbooks_from_edition_folders(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for edition in ("7", "8"):
        (input_dir / edition).mkdir(parents=True)
        for kind, sheet in SHEETS.items():
            content = create_workbook(
                [HEADERS[kind], *sheet] if kind in HEADERS else sheet
            )
            (input_dir / edition / f"{kind}.xlsx").write_bytes(content)
    (input_dir / "8" / "bridge.xlsx").write_bytes(b"damaged on purpose")
    superseded_file = input_dir / "7" / "long" / "first draft.xlsx"
    superseded_file.parent.mkdir()
    superseded_file.write_bytes(create_workbook([HEADERS["long"], ["99", "DRAFT"]]))
    os.utime(superseded_file, (1, 1))
    edition_dir = output_dir / "workbook_release" / "workbooks" / "7"
    edition_dir.mkdir(parents=True)
    (edition_dir / "crosswalk_long.xlsx").write_bytes(
        create_workbook([["from an earlier run"]])
    )

    cli.main(["run", "release_from_files", str(input_dir), str(output_dir)])

    assert [folder.name for folder in edition_dir.parent.glob("*/")] == ["7"]
    assert (
        read_columns(edition_dir / "crosswalk_long.xlsx", CROSSWALK_COLUMNS)
        == CROSSWALK
    )
    assert (
        read_columns(edition_dir / "crosswalk_wide.xlsx", HEADERS["wide"][:4])
        == SHEETS["wide"]
    )
    assert (
        read_columns(edition_dir / "intensity_by_group.xlsx", EVIDENCE_COLUMNS)
        == EVIDENCE
    )
    aliases = dict(
        read_columns(edition_dir / "intensity_by_group.xlsx", ["cnae_grupo", "alias_1"])
    )
    assert aliases["304"] == "Fabricação de aeronaves"

    report = DeliveryReport(spark, output_dir / "workbook_release")
    assert collect_tuples(report.rejected_files()["edition_id", "reason"]) == [
        (8, "unreadable")
    ]
    assert collect_tuples(report.incomplete_editions()) == [(8, ("bridge",), 5, 1)]

    (input_dir / "8" / "bridge.xlsx").write_bytes(
        (input_dir / "7" / "bridge.xlsx").read_bytes()
    )
    (input_dir / "7" / "bridge.xlsx").write_bytes(b"damaged on purpose")
    (edition_dir / "my notes.xlsx").write_bytes(b"unrelated")
    cli.main(["run", "release_from_files", str(input_dir), str(output_dir)])
    assert [file.name for file in edition_dir.iterdir()] == ["my notes.xlsx"]
    assert len(list(edition_dir.parent.glob("8/*.xlsx"))) == 3
    archive_dirs = tmp_path.glob("output_superseded/workbook_release/*/7")
    assert sorted(len(list(folder.glob("*.xlsx"))) for folder in archive_dirs) == [1, 3]


def test_cli_releases_flat_folder_with_extra_columns(spark, tmp_path, capsys):
    input_dir = tmp_path / "my files"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    sheets = {
        kind: [HEADERS[kind], *s] if kind in HEADERS else s
        for kind, s in SHEETS.items()
    }
    wide_rows = [("Nº", *HEADERS["wide"][:4], "vazia")]
    wide_rows += [(str(index), *row) for index, row in enumerate(SHEETS["wide"])]
    sheets |= {"wide": wide_rows, "missions": table("|hs|Obs.|cnae; |02||101")}
    for kind, sheet in sheets.items():
        (input_dir / f"Tabela 9 ({kind}) 100%.xlsx").write_bytes(create_workbook(sheet))
    (input_dir / "Tabela 10 (long) 100%.xlsx").write_bytes(
        create_workbook([HEADERS["long"], ["99", "DRAFT"]])
    )
    (input_dir / "Tabela 99 (long) 100%.xlsx").write_bytes(b"")
    (input_dir / "Tabela 9 (long) 1000.xlsx").write_bytes(b"fits no pattern")

    pattern_args = [f"--{kind}=Tabela * ({kind}) 100%.xls?" for kind in sheets]
    cli.main(
        [
            "release",
            str(input_dir),
            str(output_dir),
            "--edition=3",
            "--further-columns",
            *pattern_args,
        ]
    )

    edition_dir = output_dir / "workbooks" / "3"
    assert (
        read_columns(edition_dir / "crosswalk_long.xlsx", CROSSWALK_COLUMNS)
        == CROSSWALK
    )
    assert read_columns(edition_dir / "crosswalk_wide.xlsx", wide_rows[0]) == [
        (*r, None) for r in wide_rows[1:]
    ]
    assert collect_tuples(
        read_full_sheets(spark, output_dir).filter("file_kind = 'missions'")
    ) == [(3, "missions", 1, ("hs", "Obs.", "cnae"), ("02", None, "101"))]
    report = DeliveryReport(spark, output_dir)
    assert collect_tuples(report.rejected_files().select("file_name")) == [
        ("Tabela 99 (long) 100%.xlsx",)
    ]
    assert collect_tuples(report.unmatched_files().select("file_name")) == [
        ("Tabela 9 (long) 1000.xlsx",)
    ]
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|3|crosswalk_long|13|7|[Tabela9(accounts)" in stdout
        and "|crosswalk_wide|13|0|" in stdout
    )


def test_cli_lists_jobs_and_writes_result_table(spark, example_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "release_from_files" in capsys.readouterr().out
    cli.main(["run", "taxonomy_long", example_dir, str(tmp_path)])
    assert StoredTable(spark, tmp_path / "taxonomy_long").read().count() == len(
        SHEETS["long"]
    )


def test_clean_accounts_preserves_extra_columns(spark):
    schema = ", ".join(
        [
            "edition_id bigint",
            *(f"{n} string" for n in [*ACCOUNTS_LAYOUT.columns, "obs."]),
        ]
    )
    cleaned_df = clean_accounts(
        create_df(spark, schema, [(7, "1091", "Abate", "C", "101+102", "kept")])
    )
    assert collect_tuples(cleaned_df.select("cnae", "`obs.`")) == [
        ("101", "kept"),
        ("102", "kept"),
    ]


def test_extract_does_not_overwrite_full_crosswalk(spark, odd_dir, tmp_path):
    full_df = crosswalks.crosswalk_long(spark, odd_dir, tmp_path)
    cli.main(["run", "crosswalk_long", odd_dir, str(tmp_path), "--editions", "2", "3"])
    extract_df = StoredTable(spark, tmp_path / "crosswalk_long_extract").read()
    assert (
        0
        < extract_df.count()
        < StoredTable(spark, tmp_path / "crosswalk_long").read().count()
    )
    assert_same_rows(extract_df, full_df.filter("edition_id in (2, 3)"))


def test_release_resumes_after_failed_write(spark, example_dir, tmp_path):
    read_sheet = Dataset(spark, example_dir).sheet

    def read_failing_sheet(kind):
        failing_predicate = "assert_true(row_no < 5, 'disk full') is null"
        return (
            read_sheet(kind).filter(failing_predicate)
            if kind == "long"
            else read_sheet(kind)
        )

    with pytest.raises(Exception, match="disk full"):
        TableRelease(spark, tmp_path).publish(read_failing_sheet, "v1")
    release = TableRelease(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        release.tables["crosswalk_long"].read()

    assert release.publish(read_sheet, "v1") == ["crosswalk_long"]
    assert release.publish(read_sheet, "v1") == []
    assert len(release.pending("v2")) == 3
    assert_same_rows(
        release.inventory().drop("edition_id"),
        [
            ("crosswalk_long", 13, 7),
            ("crosswalk_wide", 13, 0),
            ("intensity_by_group", 12, 11),
        ],
    )

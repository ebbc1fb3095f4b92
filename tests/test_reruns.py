"""Tests for rerunning jobs against the same output directory. All data is synthetic."""

import pytest

from sectorlink.jobs import changes, crosswalks, files, steps, streams, trade
from sectorlink.sources.store import StoredTable
from tests.support import (
    to_sheet_rows,
    assert_same_rows,
    at,
    collect_tuples,
    create_workbook,
    write_tables,
)
from tests.test_release import SHEETS

EXAMPLE_TABLES = {
    f"raw_{kind}": to_sheet_rows(7, sheet) for kind, sheet in SHEETS.items()
}


def make_upload_row(upload_id, received_date, kind, payload, edition=7):
    return upload_id, edition, kind, "file", at(received_date), payload


def line(line_id, product_code, edition=7):
    timestamp = at("2024-03-05")
    return (
        line_id,
        1,
        edition,
        timestamp.date(),
        timestamp.replace(hour=line_id),
        "export",
        product_code,
        "AR",
        100,
        1,
    )


def test_late_arriving_older_upload_does_not_overwrite_newer(spark, tmp_path):
    def ingest(*uploads):
        input_dir = write_tables(tmp_path / "in", uploads=uploads)
        return sorted(collect_tuples(files.land_uploads(spark, input_dir, tmp_path)))

    def make_taxonomy(*codes):
        return create_workbook(
            [["cnae", "descr_cnae"], *([code, "x"] for code in codes)]
        )

    june_upload = make_upload_row(1, "2024-06-01", "long", make_taxonomy("C", "10"))
    assert ingest(
        june_upload,
        make_upload_row(2, "2024-06-01", "long", make_taxonomy(), edition=8),
    ) == [(7, "long", 1, 2)]
    january_uploads = [
        make_upload_row(10 + n, "2024-01-01", "long", make_taxonomy("99"), edition=n)
        for n in (7, 8, 9)
    ]
    assert ingest(*january_uploads) == [(7, "long", 1, 2), (9, "long", 19, 1)]
    codes_df = steps.filter_not_regex(spark, tmp_path / "sheets").select("cnae")
    assert sorted(collect_tuples(codes_df)) == [("10",), ("99",)]


def test_stream_ingests_new_source_rows_incrementally(spark, tmp_path):
    for n_lines in (2, 5, 5):
        input_dir = write_tables(
            tmp_path / "in", trade_lines=[line(n, "1") for n in range(n_lines)]
        )
        totals_df = streams.stream_trade_by_isic(spark, input_dir, tmp_path)
        assert collect_tuples(totals_df.select("n_lines", "value_cents")) == [
            (n_lines, 100 * n_lines)
        ]


def test_edits_persist_across_replayed_and_later_batches(spark, tmp_path):
    def refresh(edit_id, kind, cnae, isic):
        edit = edit_id, 7, at("2024-01-01"), at("2024-01-01"), kind, cnae, isic, None
        input_dir = write_tables(
            tmp_path / f"in{edit_id}", **EXAMPLE_TABLES, bridge_edits=[edit]
        )
        return sorted(
            collect_tuples(
                changes.refresh_intensity_after_edits(spark, input_dir, tmp_path)
            )
        )

    first_change = (7, "304", ("Alta",), ())
    second_change = (7, "310", (), ("Alta",))
    assert (
        refresh(1, "delete", "30.4", "303")
        == refresh(1, "delete", "30.4", "303")
        == [first_change]
    )
    assert refresh(2, "put", "31.0", "582") == [first_change, second_change]
    stored_df = StoredTable(spark, tmp_path / "intensity_by_group").read()
    class_by_group = dict(collect_tuples(stored_df.select("cnae_grupo", "ocde_class")))
    assert (class_by_group["304"], class_by_group["310"]) == (None, "Alta")


def test_restating_edition_from_corrected_sheets_is_idempotent(spark, tmp_path):
    products = [("1", "", "", "1010"), ("2", "", "", "2610"), ("3", "", "", "1020")]
    corrected_csv = (
        b"co_isic_classe;no_ncm_por;co_ncm\n2620;moved;1\n2630;same class;2\n"
    )
    input_dir = write_tables(
        tmp_path / "in",
        raw_products=to_sheet_rows(7, products) + to_sheet_rows(8, products),
        raw_classes=to_sheet_rows(7, SHEETS["classes"])
        + to_sheet_rows(8, SHEETS["classes"]),
        uploads=[
            make_upload_row(1, "2024-01-01", "products", corrected_csv),
            make_upload_row(
                2, "2024-01-01", "classes", b"damaged on purpose", edition=8
            ),
        ],
        trade_lines=[
            *(line(n, str(n)) for n in (1, 1, 2, 3)),
            line(4, "1", 8),
            line(5, "1", None),
        ],
    )
    for _ in range(2):
        report_df = trade.restate_trade_after_uploads(spark, input_dir, tmp_path)
        assert_same_rows(
            report_df.drop("trade_year", "flow"),
            [
                (7, "Média Baixa", "Alta", 1, 1, 100),
                (7, "Alta", "Alta", 1, 1, 100),
                (7, "Média Baixa", None, 1, 1, 100),
                (8, "Média Baixa", "Média Baixa", 1, 0, 100),
                (None, None, None, 1, 0, 100),
            ],
        )


def test_release_is_rebuilt_when_input_changes(spark, tmp_path):
    for n_rows in (13, 4):
        input_dir = write_tables(
            tmp_path / "in", raw_wide=EXAMPLE_TABLES["raw_wide"][:n_rows]
        )
        counts_df = crosswalks.release_with_restart(
            spark, input_dir, tmp_path, n_parts=1
        )
        assert (7, "crosswalk_wide", n_rows, 0) in collect_tuples(counts_df)


def test_replace_in_parts_resumes_at_failed_part_and_commits_atomically(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path).replace(spark.range(1))
    attempted_parts = []

    def build_part(part_index):
        attempted_parts.append(part_index)
        if attempted_parts == [0, 1]:
            raise RuntimeError("stopped")
        return spark.range(10 * part_index, 10 * part_index + 10)

    with pytest.raises(RuntimeError):
        table.replace_in_parts(build_part, 3, "next")
    assert table.read().count() == 1
    assert_same_rows(
        table.replace_in_parts(build_part, 3, "next").read(), spark.range(30)
    )
    assert attempted_parts == [0, 1, 1, 2]


def test_columns_are_resolved_from_header(spark, tmp_path):
    bridge = [*[["title"]] * 53, [None, *"abcdef"], [None, "101", "MEAT", "10.1"]]
    missions = [["hs", "CNAE", "missao"], ["02", "101", " M1 "]]
    sheets_by_kind = {"bridge": bridge, "missions": missions}
    uploads = [
        make_upload_row(len(kind), "2024-01-01", kind, create_workbook(s))
        for kind, s in sheets_by_kind.items()
    ]
    input_dir = write_tables(tmp_path, uploads=uploads)
    assert collect_tuples(
        files.scan_skip_preamble(spark, input_dir).select("isic", "cnae")
    ) == [("101", "10.1")]
    assert collect_tuples(
        files.scan_trim_cells(spark, input_dir).drop("upload_id")
    ) == [(2, "101", "M1", "02")]

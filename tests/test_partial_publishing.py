"""Test that partial publishing overwrites only the affected workbooks."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sectorlink.jobs.files import release_from_files, republish_workbooks
from sectorlink.plans.release import OUTPUTS, WIDE_OUTPUT
from sectorlink.sources.staging import MANIFEST_FILE, StagedWrite
from sectorlink.sources.workbooks import write_workbooks
from tests import file_model
from tests.odd_tables import HEADERS
from tests.support import (
    to_sheet_rows,
    assert_same_rows,
    create_df,
    collect_tuples,
    run_sql,
    create_workbook,
    write_tables,
)
from tests.test_release import SHEETS
from tests.test_reruns import make_upload_row


def get_file_stats(folder):
    files = Path(folder).rglob("*.xlsx")
    return {
        str(f.relative_to(folder)): (f.stat().st_ino, f.stat().st_mtime_ns)
        for f in files
    }


def read_workbook_grids(folder):
    return {
        name: file_model.parse_workbook_grid((folder / name).read_bytes())
        for name in get_file_stats(folder)
    }


def export(spark, folder, years, partial):
    df = create_df(
        spark, "year int, note string", [(year, "a & b") for year in years]
    ).coalesce(1)
    return write_workbooks(df, folder, "year", max_rows=2, partial=partial)


def test_partial_export_overwrites_only_affected_partitions(spark, tmp_path):
    folder = tmp_path / "export"
    export(spark, folder, [1, 2, 2], partial=False)
    (folder / "year=2" / "notes.txt").write_text("kept")
    before = get_file_stats(folder)
    manifest = export(spark, folder, [2, 3], partial=True)
    after = get_file_stats(folder)
    assert manifest == {f"year={year}/part-00000.xlsx": 1 for year in (1, 2, 3)}
    assert after.keys() == manifest.keys()
    assert [name for name in after if after[name] == before.get(name)] == [
        "year=1/part-00000.xlsx"
    ]
    assert (folder / "year=2" / "notes.txt").read_text() == "kept"
    assert len(get_file_stats(tmp_path / "export_superseded")) == 2
    assert (
        export(spark, folder, [], partial=True) == manifest
        and get_file_stats(folder) == after
    )


def test_partial_write_fails_without_a_previous_complete_write(tmp_path):
    staged_write = StagedWrite(
        f"{tmp_path}/out", r".*\.xlsx", f"{tmp_path}/old", partial=True
    )
    with pytest.raises(FileNotFoundError, match="no complete write"):
        staged_write.publish([staged_write.stage("1/a.xlsx", b"", 0)])
    assert (
        not get_file_stats(tmp_path) and not (tmp_path / "out" / MANIFEST_FILE).exists()
    )


def test_republish_covers_stored_sheets_and_new_uploads(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = tmp_path / "out"
    names = [f"raw_{kind}" for kind in SHEETS]
    tables = {
        name: collect_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))
        for name in names
    }
    no_uploads_dir = write_tables(tmp_path / "in", **tables, uploads=[])
    expected = []
    outputs = {name: run_sql(name, data_dir).to_pandas() for name in OUTPUTS}
    for edition in {
        int(edition) for pdf in outputs.values() for edition in pdf.edition_id
    }:
        for name, pdf in outputs.items():
            edition_pdf = pdf[pdf.edition_id == edition]
            non_empty = (
                edition_pdf.drop(
                    columns=["edition_id", "row_no"], errors="ignore"
                ).fillna("")
                != ""
            )
            n_classified = 0 if name == WIDE_OUTPUT else int(non_empty.ocde_class.sum())
            expected.append(
                (edition, name, int(non_empty.any(axis=1).sum()), n_classified)
            )
    assert_same_rows(republish_workbooks(spark, no_uploads_dir, output_dir), expected)

    # An edition with all required files uploaded must match the output of release_from_files.
    republish_workbooks(spark, data_dir, output_dir)
    release_from_files(spark, data_dir, output_dir)
    released = read_workbook_grids(output_dir / "workbook_release" / "workbooks")
    republished = read_workbook_grids(output_dir / "published_editions" / "workbooks")
    assert released and released == {name: republished[name] for name in released}


def test_republish_recovers_from_failed_write_and_missing_manifest(
    spark, tmp_path, monkeypatch
):
    # Two complete synthetic editions.
    raw_tables = {
        f"raw_{kind}": to_sheet_rows(7, rows) + to_sheet_rows(80, rows)
        for kind, rows in SHEETS.items()
    }
    output_dir = tmp_path / "out"
    folder = output_dir / "published_editions" / "workbooks"
    taxonomy_upload = make_upload_row(
        1, "2024-01-01", "long", create_workbook([HEADERS["long"], ["99", "NEW"]]), 7
    )
    no_uploads_dir = write_tables(tmp_path / "quiet", **raw_tables, uploads=[])
    corrected_dir = write_tables(
        tmp_path / "corrected", **raw_tables, uploads=[taxonomy_upload]
    )

    def run_republish(data_dir):
        return {
            row[:2]: row[2]
            for row in collect_tuples(republish_workbooks(spark, data_dir, output_dir))
        }

    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    assert len(run_republish(no_uploads_dir)) == 6
    before = get_file_stats(folder)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr("sectorlink.plans.workbook_release.write_sheets", raise_disk_full)
        run_republish(corrected_dir)
    assert get_file_stats(folder) == before

    # The failed run already persisted the correction, so it is published without a re-upload.
    assert run_republish(no_uploads_dir) == {
        (7, name): n for name, n in zip(OUTPUTS, [1, 13, 12], strict=True)
    }
    after = get_file_stats(folder)
    assert {name for name in after if after[name] == before[name]} == {
        f"80/{name}.xlsx" for name in OUTPUTS
    }
    assert json.loads((folder / MANIFEST_FILE).read_text()).keys() == after.keys()
    assert run_republish(corrected_dir) == {} and get_file_stats(folder) == after

    expected_grids = read_workbook_grids(folder)
    (folder / MANIFEST_FILE).unlink()
    assert (
        len(run_republish(no_uploads_dir)) == 6
        and read_workbook_grids(folder) == expected_grids
    )

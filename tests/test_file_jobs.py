"""Test the file ingestion jobs against a Python reference model, on sample and edge-case files."""

import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import file_model
from tests.file_model import REQUIRED_COLUMNS, get_latest_valid_files, slug
from tests.support import (
    assert_same_rows,
    collect_tuples,
    run_job,
    run_sql,
    run_in_threads,
    write_tables,
)

REQUIRED_KINDS = ["accounts", "bridge", "classes", "long", "wide"]
JOBS = [
    "release_from_files",
    "land_uploads",
    "stream_delivery_status",
    "validate_uploads",
    "scan_workbooks",
    "scan_sheet_rows",
    "normalize_headers",
    "scan_regional_csv",
    "scan_skip_preamble",
    "scan_declared_types",
    "scan_trim_cells",
]


@pytest.fixture(scope="module")
def result(spark, data_dir):
    futures = run_in_threads(lambda name: run_job(spark, name, data_dir), JOBS)
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def files(data_dir):
    return file_model.read_uploaded_files(data_dir)


@pytest.fixture(scope="module")
def workbooks(files):
    return [file for file in files if file.kind != "products"]


def test_reads_all_cells_from_first_sheet(result, workbooks):
    cells = [
        (file.id, row_no, col_no, text)
        for file in workbooks
        for row_no, row in file.grid.items()
        for col_no, text in row.items()
    ]
    assert_same_rows(result("scan_workbooks"), cells)


def test_data_rows_exclude_header_and_footers(result, workbooks):
    expected = [
        (file.id, file.kind, *row) for file in workbooks for row in file.data.items()
    ]
    assert_same_rows(result("scan_sheet_rows"), expected)


def test_normalizes_headers_and_flags_duplicates(result, workbooks):
    expected = []
    for file in workbooks:
        name_counts = Counter(map(slug, file.header.values()))
        for col_no, text in file.header.items():
            expected.append(
                (file.id, col_no, text, slug(text), name_counts[slug(text)] > 1)
            )
    assert_same_rows(result("normalize_headers"), expected)


@pytest.mark.parametrize(
    ("job", "kind", "width"),
    [("scan_skip_preamble", "bridge", 6), ("scan_trim_cells", "missions", 3)],
)
def test_resolves_column_positions_from_header(result, workbooks, job, kind, width):
    expected = []
    mission_columns = ["cnae", "missao", "hs"]
    for file in (file for file in workbooks if file.kind == kind):
        col_no_by_name = {
            text.lower(): col_no for col_no, text in reversed(file.header.items())
        }
        col_nos = [*file.header, *[None] * width][:width]
        if kind == "missions" and col_no_by_name.keys() >= set(mission_columns):
            col_nos = [col_no_by_name[name] for name in mission_columns]
        expected += [
            (file.id, n, *map(file.grid.get(n, {}).get, col_nos)) for n in file.data
        ]
    assert_same_rows(result(job), expected)


def test_selects_declared_columns_by_name(result, workbooks):
    expected = []
    for file in workbooks:
        if file.kind == "classes":
            names = [name.lower() for name in file.names]
            for row_no, row in file.data.items():
                record = dict(zip(names[::-1], row[::-1]))
                expected.append(
                    (file.id, row_no, record.get("isic"), record.get("ocde_class"))
                )
    assert_same_rows(result("scan_declared_types"), expected)


def test_parses_product_csv_records(result, files):
    def parse_decimal(text):
        match = re.fullmatch(r"(-?)(\d+|\d{1,3}(?:\.\d{3})+)(?:,(\d\d?))?", text or "")
        if match and len(integer_part := match[2].replace(".", "")) <= 16:
            return Decimal(f"{match[1]}{integer_part}.{match[3] or 0}")
        return None

    names = [*REQUIRED_COLUMNS["products"].split(), "vl_unitario"]
    expected = [
        (
            file.id,
            record_no,
            *(None if text == "NA" else text for text in texts),
            parse_decimal(value),
        )
        for file in files
        if file.kind == "products" and file.status == "ok"
        for record_no, (*texts, value) in enumerate(file.columns(names), 1)
    ]
    assert_same_rows(result("scan_regional_csv"), expected)


def test_every_upload_gets_a_validation_status(result, files):
    expected = [
        (f.id, f.edition, f.kind, f.status, len(f.data) if f.status == "ok" else None)
        for f in files
    ]
    assert_same_rows(result("validate_uploads"), expected)


def test_latest_valid_file_overwrites_stored_sheet(result, files, data_dir):
    store = {}
    for kind in REQUIRED_COLUMNS:
        editions = pq.read_table(f"{data_dir}/raw_{kind}.parquet")[
            "edition_id"
        ].to_pylist()
        store |= {
            (edition, kind): (None, count)
            for edition, count in Counter(editions).items()
        }
    for sheet_key, file in get_latest_valid_files(files).items():
        store[sheet_key] = file.id, len(
            file.grid if file.kind in ("accounts", "bridge") else file.data
        )
    expected = [
        (*sheet_key, *summary) for sheet_key, summary in store.items() if summary[1]
    ]
    assert_same_rows(result("land_uploads"), expected)


def test_edition_is_ready_once_every_required_kind_has_a_valid_file(result, files):
    expected = []
    for edition in {file.edition for file in files}:
        edition_files = [file for file in files if file.edition == edition]
        valid_files = [file for file in edition_files if file.status == "ok"]
        arrival_times = {
            kind: [f.received_at for f in valid_files if f.kind == kind]
            for kind in REQUIRED_KINDS
        }
        missing_kinds = [kind for kind in REQUIRED_KINDS if not arrival_times[kind]]
        ready_at = None if missing_kinds else max(map(min, arrival_times.values()))
        expected.append(
            (
                edition,
                len(edition_files),
                len(edition_files) - len(valid_files),
                missing_kinds,
                ready_at,
            )
        )
    assert_same_rows(result("stream_delivery_status"), expected)


def test_release_builds_crosswalk_from_latest_valid_files(result, files, tmp_path):
    latest_files = get_latest_valid_files(files)
    tables = {f"raw_{kind}": [] for kind in REQUIRED_KINDS}
    for edition in {edition for edition, _ in latest_files}:
        if all((edition, kind) in latest_files for kind in REQUIRED_KINDS):
            for kind in REQUIRED_KINDS:
                tables[f"raw_{kind}"] += latest_files[edition, kind].as_raw_rows()
    crosswalk = collect_tuples(
        run_sql("crosswalk_long", write_tables(tmp_path, **tables))
    )
    expected = [
        (row[0], *(text or None for text in row[1:]))
        for row in crosswalk
        if any(row[1:])
    ]
    assert expected
    assert_same_rows(result("release_from_files"), expected)

"""Tests for republishing editions after uploads, using a full rebuild and hand-computed cases."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from sectorlink.jobs.files import republish_after_uploads
from sectorlink.plans.layouts import REQUIRED_KINDS
from sectorlink.plans.release import OUTPUTS
from sectorlink.plans.republication import PublishedEditions
from sectorlink.sources.store import KeyedTable, StoredTable
from tests import file_model
from tests.odd_tables import HEADERS
from tests.support import (
    to_sheet_rows,
    assert_same_rows,
    collect_tuples,
    run_sql,
    create_workbook,
    write_tables,
)
from tests.test_release import SHEETS
from tests.test_reruns import make_upload_row


def outputs_of(data_dir):
    tables = {name: run_sql(name, data_dir) for name in OUTPUTS}
    return {
        n: t.select([c for c in t.column_names if c != "row_no"])
        for n, t in tables.items()
    }


def read_published_table(spark, output_dir, name):
    return PublishedEditions(spark, f"{output_dir}/published_editions", None).read(name)


def test_published_tables_and_report_match_full_rebuild(spark, data_dir, tmp_path):
    tables = {
        kind: collect_tuples(pq.read_table(f"{data_dir}/raw_{kind}.parquet"))
        for kind in REQUIRED_KINDS
    }
    files = [
        file
        for file in file_model.read_uploaded_files(data_dir)
        if file.kind in REQUIRED_KINDS
    ]
    latest_files = file_model.get_latest_valid_files(files)
    sheet_keys = {
        (row[0], kind) for kind, table in tables.items() for row in table
    } | latest_files.keys()
    complete_editions = {
        edition
        for edition, _ in latest_files
        if all((edition, k) in sheet_keys for k in REQUIRED_KINDS)
    }
    for (edition, kind), file in latest_files.items():
        if edition in complete_editions:
            tables[kind] = [
                row for row in tables[kind] if row[0] != edition
            ] + file.as_raw_rows()
    corrected_dir = write_tables(
        tmp_path / "in", **{f"raw_{k}": table for k, table in tables.items()}
    )
    before = outputs_of(data_dir)
    after = outputs_of(corrected_dir)
    expected = []
    for name in OUTPUTS:
        versions = collect_tuples(before[name]), collect_tuples(after[name])
        for edition in complete_editions:
            old, new = (
                Counter(row for row in rows if row[0] == edition) for rows in versions
            )
            expected.append(
                (
                    edition,
                    name,
                    *(counter.total() for counter in (old, new, new - old, old - new)),
                )
            )
    assert expected
    assert_same_rows(republish_after_uploads(spark, data_dir, tmp_path), expected)
    for name, table in after.items():
        published_df = read_published_table(spark, tmp_path, name).drop("row_no")
        assert published_df.columns == table.column_names
        assert_same_rows(published_df, table)


def test_sequential_uploads_recover_from_failure_and_are_idempotent(
    spark, tmp_path, monkeypatch
):
    # Synthetic sheets: edition 7 is complete, and edition 80 is missing its ratings.
    raw_tables = {
        f"raw_{kind}": to_sheet_rows(7, rows) + to_sheet_rows(80, rows)
        for kind, rows in SHEETS.items()
    }
    raw_tables["raw_classes"] = to_sheet_rows(7, SHEETS["classes"])
    outputs = StoredTable(spark, tmp_path / "published_editions" / "outputs")

    def republish(*uploads):
        input_dir = write_tables(
            tmp_path / f"in{uploads[0][0]}", **raw_tables, uploads=uploads
        )
        return sorted(
            collect_tuples(republish_after_uploads(spark, input_dir, tmp_path))
        )

    def read_report(name, *columns):
        return collect_tuples(
            StoredTable(spark, tmp_path / "published_editions" / name).read()[columns]
        )

    taxonomy = create_workbook(
        [HEADERS["long"], *[["99", "NEW"]] * 2, [], ["98", "OTHER"]]
    )
    first_batch = [
        make_upload_row(edition, "2024-01-01", "long", taxonomy, edition)
        for edition in (7, 80)
    ]
    first_batch.append(make_upload_row(9, "2024-01-02", "wide", b"damaged on purpose"))
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, new_rows, **options):
        if table.path == outputs.path:
            new_rows = new_rows.filter(
                "assert_true(role != 'previous', 'disk full') is null"
            )
        return original_upsert(table, new_rows, **options)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        republish(*first_batch)
    assert (
        read_published_table(spark, tmp_path, "crosswalk_long")
        .filter("edition_id = 7")
        .count()
        == 13
    )

    expected_changes = [(7, OUTPUTS[0], 13, 4, 4, 13), (7, OUTPUTS[1], 13, 13, 0, 0)]
    expected_changes.append((7, OUTPUTS[2], 12, 12, 0, 0))
    unchanged_files = set(outputs.read(edition_id=[80]).inputFiles())
    assert republish(*first_batch) == expected_changes
    assert set(outputs.read(edition_id=[80]).inputFiles()) == unchanged_files
    assert read_report("rejected_files", "upload_id", "reason") == [(9, "unreadable")]
    assert read_report("incomplete_editions", "edition_id", "missing_kinds") == [
        (80, ("classes",))
    ]

    committed_folders = outputs.current_folders()
    assert (
        republish(*first_batch) == expected_changes
        and outputs.current_folders() == committed_folders
    )

    empty_ratings = make_upload_row(
        10, "2024-02-01", "classes", create_workbook([HEADERS["classes"]]), edition=80
    )
    # Without ratings no group has two classes, so edition 80 starts with fewer rows.
    expected_counts = [(11, 4, 4, 11), (13, 13, 0, 0), (11, 11, 0, 0)]
    assert republish(empty_ratings) == [
        (80, name, *counts) for name, counts in zip(OUTPUTS, expected_counts)
    ]
    assert read_published_table(spark, tmp_path, "crosswalk_long").count() == 8

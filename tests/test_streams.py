"""Tests for restarting streams that fail between writing a batch and committing the checkpoint."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sectorlink.jobs import streams
from sectorlink.jobs.dataset import Dataset
from sectorlink.plans.uploads import decode_uploads, inspect_files
from sectorlink.plans.workbook_release import compute_delivery_status
from sectorlink.sources.store import KeyedTable
from sectorlink.streaming import monitors
from sectorlink.streaming.arrivals import LandingZone, catch_up
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    collect_tuples,
    run_sql,
    create_workbook,
)
from tests.test_reruns import line


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table's last two thirds, crash, then restart with its first half. The overlap arrives twice."""

    def failing_catch_up(stream, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        catch_up(stream, write_then_fail, *args)

    def run(update_fn, table_name, *static_inputs):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        (tmp_path / "inbox").mkdir()
        args = (
            spark,
            LandingZone(tmp_path / "inbox", table_name),
            *static_inputs,
            tmp_path / "output",
        )
        pq.write_table(table[len(table) // 3 :], tmp_path / "inbox" / "first.parquet")
        monkeypatch.setattr(monitors, "catch_up", failing_catch_up)
        with pytest.raises(StreamingQueryException, match="power cut"):
            update_fn(*args)
        monkeypatch.undo()
        pq.write_table(table[: len(table) // 2], tmp_path / "inbox" / "late.parquet")
        return update_fn(*args)

    return run


def test_trade_lines_are_counted_exactly_once(spark, odd_dir, run_with_a_crash):
    industries_df = Dataset(spark, odd_dir).industries
    totals_df = run_with_a_crash(
        monitors.update_trade_totals, "trade_lines", industries_df
    )
    assert_same_rows(totals_df, run_sql("stream_trade_by_isic", odd_dir))


def test_late_filings_do_not_overwrite_newer_ones(spark, odd_dir, run_with_a_crash):
    classifications_df = Dataset(spark, odd_dir).verdicts
    directory_df = run_with_a_crash(
        monitors.update_directory, "filings", classifications_df
    )
    assert_same_rows(directory_df, run_sql("stream_classify_filings", odd_dir))


def test_edge_counts_reflect_late_puts_and_deletes(spark, odd_dir, run_with_a_crash):
    bridge_df = Dataset(spark, odd_dir).sheet("bridge")
    counts_df = run_with_a_crash(
        monitors.update_bridge_counts, "bridge_edits", bridge_df
    )
    assert_same_rows(counts_df, run_sql("stream_bridge_cardinality", odd_dir))


def test_uploads_are_counted_exactly_once(spark, odd_dir, run_with_a_crash):
    expected_df = compute_delivery_status(
        inspect_files(decode_uploads(Dataset(spark, odd_dir).table("uploads")))
    )
    assert_same_rows(
        run_with_a_crash(monitors.update_delivery_status, "uploads"), expected_df
    )


def test_delivery_status_writes_at_most_one_file_per_task(spark, tmp_path):
    # Synthetic uploads: valid, corrupt, empty, null payload and duplicate.
    valid_payload = create_workbook([["isic", "ocde_class"]])
    received_at = at("2020-01-01")
    uploads = [
        (i, i, "classes", "c.xlsx", received_at, valid_payload) for i in range(100)
    ]
    uploads += [
        uploads[0],
        (100, 100, "classes", "c.xlsx", received_at, valid_payload[:-30]),
        (101, 100, "long", "l.xlsx", received_at, b""),
        (102, None, "wide", "w.xlsx", None, None),
    ]
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        create_arrow_table("uploads", uploads), tmp_path / "inbox" / "all.parquet"
    )
    landing_zone = LandingZone(tmp_path / "inbox", "uploads")
    status_df = monitors.update_delivery_status(
        spark, landing_zone, tmp_path / "output"
    )

    missing_kinds = ["accounts", "bridge", "long", "wide"]
    all_kinds = sorted([*missing_kinds, "classes"])
    expected = [(i, 1, 0, missing_kinds, None) for i in range(100)]
    expected += [(100, 2, 2, all_kinds, None), (None, 1, 1, all_kinds, None)]
    assert_same_rows(status_df, expected)
    assert len(status_df.inputFiles()) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_source_directory_is_read_in_place_and_deduplicated(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "trade_lines.parquet"
    output_dir = tmp_path / "output"
    table_dir.mkdir()
    pq.write_table(
        create_arrow_table("raw_products", []), tmp_path / "raw_products.parquet"
    )

    def write_source_files(**line_ids_by_file):
        for name, line_ids in line_ids_by_file.items():
            lines = create_arrow_table(
                "trade_lines", [line(line_id, "1") for line_id in line_ids]
            )
            pq.write_table(lines, table_dir / f"{name}.parquet")

    def run_and_count_lines():
        return collect_tuples(
            streams.stream_trade_by_isic(spark, tmp_path, output_dir).select("n_lines")
        )[0][0]

    def count_staged_rows():
        return sum(
            len(pq.read_table(file))
            for file in output_dir.glob("*/inbox/rows/**/*.parquet")
        )

    def failing_upsert(*_):
        raise RuntimeError("power cut")

    write_source_files(a=[0, 1], b=[1, 2])
    # Fail after the first batch's totals are written but before its IDs are recorded.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        run_and_count_lines()
    assert (run_and_count_lines(), count_staged_rows()) == (3, 0)
    write_source_files(a=[0, 1, 3], years_old=[2, 4])
    os.utime(table_dir / "years_old.parquet", (1e9, 1e9))
    assert (run_and_count_lines(), count_staged_rows()) == (5, 3)

"""Tests for stored tables and merges, which must be idempotent and independent of batching and order."""

import re

import pytest
from pyspark.sql import functions as F

from sectorlink.jobs import changes, files, filings, sheets
from sectorlink.jobs.dataset import Dataset
from sectorlink.operators.groups import get_latest_per_key
from sectorlink.plans import edits
from sectorlink.plans.intensity import classify_groups
from sectorlink.plans.layouts import LAYOUTS
from sectorlink.plans.register import StoredRegister
from sectorlink.plans.trade import StoredTradeLines
from sectorlink.plans.uploads import Delivery, SheetStore
from sectorlink.sources import store
from sectorlink.sources.store import KeyedTable, StoredTable
from tests.odd_tables import ACCOUNTS_HEADER
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_tuples,
    run_sql,
    create_workbook,
)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "a table").replace(spark.range(2))
    snapshot_df = table.read()
    with pytest.raises(RuntimeError), table.new_batch() as batch_dir:
        spark.range(5).write.parquet(batch_dir)
        raise RuntimeError("stopped before the commit")
    assert table.read().count() == 2
    assert table.append(spark.range(1)).read().count() == 3
    assert table.replace(spark.range(7)).read().count() == 7
    assert snapshot_df.count() == 2
    assert len(table.superseded_folders()) == 2


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = create_df(spark, "part string, n int", [])
    assert (
        StoredTable(spark, tmp_path, ["part"]).replace(empty_df).read().dtypes
        == empty_df.dtypes
    )


def test_upserts_replace_all_rows_per_key_and_are_compacted(
    spark, tmp_path, monkeypatch, configure
):
    def make_batch(*records):
        return create_df(spark, "k string, n int", records)

    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    configure({store.NUM_BUCKETS_CONF: 1})
    table = KeyedTable(spark, tmp_path, ["k"])
    table.upsert(make_batch(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(make_batch(("a", 6), (None, 7)), cleared=make_batch(("a",), ("b",)))
    assert_same_rows(table.read(), [("a", 6), ("c", 4), (None, 7)])
    table.upsert(make_batch(("b", 8), ("b", 8))).upsert(
        make_batch(), cleared=make_batch(("a",))
    )
    assert len(table.current_folders()) == 1
    assert_same_rows(table.read(), [("b", 8), ("b", 8), ("c", 4), (None, 7)])


def test_small_batch_reads_and_compacts_only_matching_bucket(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, tmp_path, ["id"]).replace(
        spark.range(200).withColumn("n", F.lit(0))
    )
    key_df = spark.range(1)
    files_before = set(table.read().inputFiles())
    table.read_matching(key_df).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*stored_bucket#\d+ = \d", capsys.readouterr().out
    )
    bucket_files = set(table.read_matching(key_df).inputFiles())
    assert (len(bucket_files), len(files_before)) == (
        1,
        200 // store.DEFAULT_KEY_RANGE_SIZE,
    )

    table.upsert(key_df.withColumn("n", F.lit(1))).upsert(
        key_df.withColumn("n", F.lit(2))
    )
    files_after = set(table.read().inputFiles())
    assert files_before - files_after == bucket_files and len(files_after) == len(
        files_before
    )
    assert_same_rows(
        StoredTable(spark, tmp_path).read(), [(n, 2 * (n == 0)) for n in range(200)]
    )


def test_lookup_of_many_keys_in_few_editions_prunes_files(spark, tmp_path):
    edges_df = spark.range(100_000).selectExpr(
        "id % 200 - 9 as edition_id", "string(id) as cnae"
    )
    table = edits.StoredBridge(spark, tmp_path).states.replace(
        edges_df.withColumn("isic", F.lit("1"))
    )
    batch_df = edges_df.filter("edition_id in (-3, 77)")
    matched_df = table.read_matching(batch_df)
    assert len(matched_df.inputFiles()) <= len(table.read().inputFiles()) / 10
    assert_same_rows(matched_df.drop("isic"), batch_df)
    filtered_df = StoredTable(spark, table.path).read(edition_id=[-3, 77])
    assert (
        set(filtered_df.inputFiles()) == set(matched_df.inputFiles())
        and filtered_df.count() == 1_000
    )


def test_single_year_batch_reads_only_matching_year_and_key_range(
    spark, tmp_path, capsys
):
    establishments_df = spark.range(50_000).selectExpr(
        "int(2015 + id % 10) as ref_year", "id div 10 as unit"
    )
    establishments_df = establishments_df.withColumnRenamed("unit", "establishment_id")
    table = StoredRegister(spark, tmp_path).current.replace(establishments_df)
    batch_df = establishments_df.filter(
        "ref_year = 2020 and establishment_id between 2000 and 2999"
    )
    matched_df = table.read_matching(batch_df)
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 10)
    matched_df.explain("formatted")
    assert "LessThanOrEqual(establishment_id,2999)" in capsys.readouterr().out
    assert_same_rows(matched_df, batch_df)


def test_lookup_matches_null_and_boundary_keys(spark, tmp_path):
    keys = [(None,), (-(2**63),), (-1,), (0,), (2**63 - 1,)]
    table = KeyedTable(spark, tmp_path, ["k"]).replace(
        create_df(spark, "k bigint", keys)
    )
    for lookup_keys in (keys[:1], keys[:2], keys[2:], []):
        assert_same_rows(
            table.read_matching(create_df(spark, "k bigint", lookup_keys)), lookup_keys
        )
    assert_same_rows(table.read(k=[key for (key,) in keys[1:]]), keys[1:])


def test_register_merge_handles_interrupted_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    filings_df = Dataset(spark, odd_dir).table("filings")
    newer_df = filings_df.filter("filed_at > '2021-01-02'")
    older_df = filings_df.filter("filed_at < '2022-01-01'")
    interrupted_register = StoredRegister(spark, tmp_path)
    monkeypatch.setattr(interrupted_register.current, "upsert", lambda _: None)
    interrupted_register.merge(newer_df)

    register = StoredRegister(spark, tmp_path)
    for batch_df in (newer_df, older_df, older_df):
        register.merge(batch_df)
    assert_same_rows(register.read(), run_sql("current_filings", odd_dir))


def test_late_arriving_older_put_does_not_restore_deleted_edge(spark, tmp_path):
    def make_edit(edit_id, edit_date, kind, isic):
        return create_df(
            spark,
            "bridge_edits",
            [(edit_id, 1, at(edit_date), at(edit_date), kind, "10.1", isic, "n")],
        )

    schema = (
        "edition_id bigint, row_no bigint, cnae string, isic string, isic_obs string"
    )
    bridge = edits.StoredBridge(spark, tmp_path)
    bridge.start_from(
        create_df(
            spark, schema, [(1, 1, "101", "101", None), (1, 2, "101", "102", None)]
        )
    )
    invalid_edit_df = make_edit(3, "2024-03-01", "review", "102")
    bridge.merge(make_edit(2, "2024-02-01", "delete", "101").union(invalid_edit_df))
    bridge.merge(make_edit(1, "2024-01-01", "put", "101").union(invalid_edit_df))
    assert collect_tuples(bridge.read()) == [(1, "101", "102", None, None)]
    assert collect_tuples(bridge.quarantine.read().select("edit_id", "reason")) == [
        (3, "bad_kind")
    ]


def test_history_reproduces_bridge_before_and_after_all_edits(spark, odd_dir):
    history_df = changes.bridge_edge_history(spark, odd_dir)
    columns = [*edits.EDIT_KEYS, "isic_obs"]
    for year, reference_query in (
        ("1990", "starting_edges"),
        ("2090", "merge_bridge_edits"),
    ):
        edges_df = edits.get_edges_as_of(history_df, F.lit(year).cast("timestamp"))
        assert_same_rows(
            edges_df.select(columns), run_sql(reference_query, odd_dir).select(columns)
        )


def test_incremental_intensity_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    assert collect_tuples(
        changes.refresh_intensity_after_edits(spark, odd_dir, tmp_path)
    )
    dataset = Dataset(spark, odd_dir)
    valid_edits_df = edits.get_valid_edits(dataset.table("bridge_edits"))
    latest_edits_df = get_latest_per_key(
        valid_edits_df, edits.EDIT_KEYS, edits.EDIT_ORDER
    )
    bridge_df = edits.apply_edits_to_bridge(dataset.sheet("bridge"), latest_edits_df)
    stored_df = StoredTable(spark, tmp_path / "intensity_by_group").read()
    assert_same_rows(
        stored_df,
        classify_groups(dataset.sheet("wide"), dataset.sheet("classes"), bridge_df),
    )


def test_loading_trade_lines_is_idempotent(spark, odd_dir, tmp_path, capsys):
    dataset = Dataset(spark, odd_dir)
    line_store = StoredTradeLines(spark, tmp_path)
    for lines_df in (
        dataset.lines.filter("line_id < 700"),
        dataset.lines,
        dataset.lines,
    ):
        line_store.load(lines_df, dataset.product_classes)
    assert_same_rows(line_store.read(), run_sql("load_trade_lines", odd_dir))
    assert set(collect_tuples(line_store.quarantined().select("status"))) == {
        ("bad_flow",),
        ("bad_value",),
    }
    paths_df = (
        line_store.accepted().filter("trade_year = 2021").select(F.input_file_name())
    )
    assert {
        "/status=accepted/trade_year=2021/" in path
        for (path,) in collect_tuples(paths_df)
    } == {True}
    batch_df = create_df(
        spark, "line_id bigint, status string, trade_year int", [(1, "accepted", 2021)]
    )
    line_store.stored_among(batch_df).explain("formatted")
    assert re.search("PartitionFilters: .*accepted.*2021", capsys.readouterr().out)


def test_landed_sheets_can_be_cleaned_and_landing_is_idempotent(
    spark, odd_dir, tmp_path
):
    accounts = [
        ["title"],
        [],
        ["extra", *ACCOUNTS_HEADER[::-1]],
        ["x", "10+85*", "C", "Abate", "1091"],
    ]
    payloads = {
        "accounts": create_workbook([*accounts, ["source"], ["note"]]),
        "long": create_workbook([["DESCR_CNAE", "CNAE"], ["CARNE", "10.1"]]),
        "missions": create_workbook(
            [["code", "mission", "prefix"], ["101", "M", "02"]]
        ),
        "products": b"co_isic_classe;no_ncm_por;co_ncm\n1010;NA;0201\n",
    }
    uploads = [
        (n, 1, kind, "f", at("2024-01-01"), payloads[kind])
        for n, kind in enumerate(payloads)
    ]
    delivery = Delivery(create_df(spark, "uploads", uploads))
    dataset = Dataset(spark, odd_dir)
    sheet_store = SheetStore(spark, tmp_path)
    sheet_store.start_from({kind: dataset.table(f"raw_{kind}") for kind in LAYOUTS})
    sheet_store.land(delivery)
    sheet_store.land(delivery)

    def read_cleaned_rows(kind, *columns):
        sheet_df = Dataset(spark, tmp_path).sheet(kind)
        return sorted(
            collect_tuples(sheet_df.filter("edition_id = 1").select(*columns))
        )

    assert read_cleaned_rows("accounts", "cnae", "scnt_ativ") == [
        ("10", "1091"),
        ("85", "1091"),
    ]
    assert read_cleaned_rows("long", "row_no", "cnae", "cnae_descr") == [
        (2, "101", "Carne")
    ]
    assert read_cleaned_rows("missions", "cnae", "missao", "hs") == [("101", "M", "02")]
    assert read_cleaned_rows("products", "ncm", "ncm_descr", "isic") == [
        ("0201", None, "1010")
    ]


def test_rejected_files_are_quarantined_with_payload_and_reason(
    spark, odd_dir, tmp_path
):
    rejected_df = files.validate_uploads(spark, odd_dir, tmp_path).filter(
        "status != 'ok'"
    )
    expected_df = rejected_df.join(
        Dataset(spark, odd_dir).table("uploads"), "upload_id"
    )
    quarantine_df = StoredTable(spark, tmp_path / "upload_quarantine").read()
    assert_same_rows(
        quarantine_df.select("reason", "payload"),
        expected_df.select("status", "payload"),
    )


def test_filings_without_usable_code_are_quarantined(spark, odd_dir, tmp_path):
    validated_df = filings.validate_activity_codes(spark, odd_dir, tmp_path)
    quarantine_df = (
        StoredTable(spark, tmp_path / "checked_codes").read().filter("quarantined")
    )
    assert_same_rows(
        quarantine_df.select(validated_df.columns),
        validated_df.filter("usable_cnae is null"),
    )


def test_invalid_accounts_headers_are_reported(spark, odd_dir, tmp_path):
    sheets.accounts_mapping(spark, odd_dir, tmp_path)
    report_df = StoredTable(spark, tmp_path / "accounts_header_problems").read()
    assert_same_rows(report_df, run_sql("accounts_header_problems", odd_dir))

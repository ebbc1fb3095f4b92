"""Tests for the workbook format: parse hand-written XML and verify output with an independent reader."""

import io
import random
import zipfile
from pathlib import Path
from xml.dom import minidom

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from sectorlink.functions.text import WHITE_SPACE
from sectorlink.jobs.files import sink_workbooks
from sectorlink.plans.export import export_register, read_exported_register
from sectorlink.sources import staging, workbook_tasks, workbooks, xlsx
from sectorlink.sources.delimited import parse_csv_table, read_regional_csv
from sectorlink.sources.files import read_files
from tests.file_model import parse_workbook_grid
from tests.support import (
    assert_same_rows,
    create_df,
    collect_tuples,
    create_workbook,
    create_workbook_from_xml,
    write_tables,
)


def test_reads_all_cell_types_as_text():
    shared_strings_xml = (
        '<si><t xml:space="preserve"> 007\xa0</t></si><si><t> </t></si>'
        "<si><r><rPr><b/></rPr><t>M&amp;</t></r><r><t>E</t></r><rPh><t>reading</t></rPh></si>"
    )
    sheet_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2"/>'
        '<c r="AB2" t="s"><v>2</v></c></row><row r="4"><c r="A4" t="s"><v>1</v></c></row>'
        "<row><c><v>10.0</v></c><c><v>1.50</v></c><c><v>1E3</v></c><c><v>9007199254740993</v></c>"
        '<c t="b"><v>1</v></c><c t="str"><f>A1</f><v>01.0</v></c>'
        '<c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>b</t></r></is></c></row>'
    )
    expected_texts = ["10", "1.50", "1000", "9007199254740993", "TRUE", "01.0", "a\rb"]
    assert list(
        xlsx.read_rows(create_workbook_from_xml(sheet_xml, shared_strings_xml))
    ) == [
        (2, [(1, "007"), (28, "M&E")]),
        (5, list(enumerate(expected_texts, 1))),
    ]


def test_corrupt_workbook_raises_only_declared_errors():
    # Fuzz a synthetic workbook by randomly truncating it and overwriting bytes.
    rng = random.Random(5)
    valid_payload = create_workbook([["a", "b"], ["c", None]])
    for _ in range(3_000):
        corrupt_payload = bytearray(
            valid_payload[: rng.choice([None, rng.randrange(1, len(valid_payload))])]
        )
        for _ in range(rng.randrange(4)):
            corrupt_payload[rng.randrange(len(corrupt_payload))] = rng.randrange(256)
        try:
            list(xlsx.read_rows(bytes(corrupt_payload)))
        except xlsx.CORRUPT_FILE_ERRORS:
            continue


def test_reads_valid_workbook_in_full_regardless_of_compression_ratio(spark):
    padded_row = f'<row><c t="inlineStr"><is><t>x{" " * 3_000}</t></is></c></row>'
    valid_payload = create_workbook_from_xml(padded_row * 25_000 + " " * (80 << 20))
    # The XML is deliberately malformed after more than one batch of rows.
    corrupt_payload = create_workbook_from_xml(
        padded_row.replace("  ", "") * 25_000 + "<row>"
    )
    files_df = create_df(
        spark, "id int, payload binary", [(1, valid_payload), (2, corrupt_payload)]
    )
    summary_df = (
        workbooks.parse_workbook_rows(files_df)
        .groupBy("id", "last_row_no")
        .agg({"row_no": "sum"})
    )
    assert 500 * len(valid_payload) < 150 << 20
    assert_same_rows(summary_df, [(1, 25_000, sum(range(25_001))), (2, None, None)])


def test_parses_large_sheet_and_shared_strings_once(monkeypatch):
    indices = random.Random(1).sample(range(35_000), 35_000)
    sheet_xml = "".join(f'<row><c t="s"><v>{index}</v></c></row>' for index in indices)
    payload = create_workbook_from_xml(
        sheet_xml, "".join(f"<si><t>é{n}</t></si>" for n in sorted(indices))
    )
    opened_parts = []
    original_open = zipfile.ZipFile.open

    def spy_open(archive, name, *args):
        opened_parts.append(name)
        return original_open(archive, name, *args)

    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    input_batch = pa.record_batch({"id": [1], "payload": [payload]})
    batches = list(workbook_tasks.decode_files([input_batch]))
    assert len(batches) > 3 and len(opened_parts) == len(set(opened_parts))
    cells = pa.Table.from_batches(batches)["cells"].to_pylist()
    assert cells == [[(1, f"é{index}")] for index in indices]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(["_x0041", "_", "\r", "<&"])).map("".join)
    )
)
def test_arbitrary_text_round_trips(texts):
    content, n_rows = xlsx.build_workbook(
        ["text"], [(text,) for text in texts], xlsx.MAX_ROWS
    )
    trimmed_rows = enumerate((text.strip(WHITE_SPACE) for text in ["text", *texts]), 1)
    assert n_rows == len(texts)
    assert list(xlsx.read_rows(content)) == [
        (n, [(1, text)]) for n, text in trimmed_rows if text
    ]


def test_file_with_corrupt_tail_yields_no_rows_and_does_not_affect_other_files(spark):
    rows_xml = "".join(
        f'<row r="{n}"><c><v>{n}</v></c></row>' for n in range(1, 25_002, 2)
    )
    payloads = [
        create_workbook_from_xml(rows_xml + "<row"),
        create_workbook_from_xml(rows_xml),
        b"<p>error</p>",
        None,
    ]
    files_df = create_df(
        spark, "id int, payload binary", list(enumerate(payloads))
    ).coalesce(1)
    parsed_df = workbooks.parse_workbook_table(
        files_df, "n int", skip_rows=2, footer_rows=1
    )
    assert_same_rows(
        parsed_df, [(1, n, n if n % 2 else None) for n in range(4, 25_001)]
    )


def test_reads_workbooks_and_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "a b.xlsx").write_bytes(create_workbook([[None, "x"]]))
    long_text = "maçã;\n" * 50_000 + "fim"
    (tmp_path / "c.csv").write_bytes(f'B;A\n"{long_text}";01\n'.encode("latin-1"))
    cells_df = workbooks.parse_workbook_cells(read_files(spark, tmp_path, "*.xlsx"))
    assert collect_tuples(cells_df.select("row_no", "col_no", "cell_text")) == [
        (1, 2, "x")
    ]
    csv_df = parse_csv_table(read_files(spark, tmp_path, "*.csv"), ["a", "b", "absent"])
    assert collect_tuples(csv_df.drop("path", "modified_at", "length")) == [
        (1, "01", long_text, None)
    ]
    assert collect_tuples(read_regional_csv(spark, tmp_path / "c.csv")["a", "b"]) == [
        ("01", long_text)
    ]


def test_export_splits_at_row_limit_and_rerun_replaces_previous_files(spark, tmp_path):
    schema = (
        "filing_id bigint, ref_year int, establishment_id bigint, cnae string, ocde_class string, "
        "alias_1 string, employees int"
    )
    register_rows = [
        (2**62 + n, 2020 + n // 7, n, "0111", None, "Fab. M&É", n or None)
        for n in range(10)
    ]
    export_dir = f"{tmp_path}/an export"
    export_register(
        create_df(spark, schema, register_rows).coalesce(1), export_dir, max_rows=4
    )
    assert_same_rows(read_exported_register(spark, export_dir), register_rows)
    grids = [
        parse_workbook_grid(file.read_bytes())
        for file in Path(export_dir).glob("ref_year=2020/*")
    ]
    assert sorted(map(len, grids)) == [2, 4, 4]
    assert all(grid[1][1] == "filing_id" for grid in grids)

    (file,) = Path(export_dir).glob("ref_year=2021/*.xlsx")
    with zipfile.ZipFile(io.BytesIO(file.read_bytes())) as archive:
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    cells = parts["xl/worksheets/sheet1.xml"].getElementsByTagName("row")[1].childNodes
    cell_types = {cell.getAttribute("r"): cell.getAttribute("t") for cell in cells}
    assert cell_types == {
        **dict.fromkeys(["A2", "B2", "C2", "E2"], "inlineStr"),
        "F2": "",
    }

    unrelated_file = Path(export_dir, "notes.txt")
    unrelated_file.write_text("kept")
    failing_df = create_df(spark, schema, register_rows).filter(
        "assert_true(rand() > 1, 'disk full') is null"
    )
    with pytest.raises(Exception, match="disk full"):
        export_register(failing_df.coalesce(1), export_dir)
    assert not list(Path(export_dir).glob("_staging*"))
    assert_same_rows(read_exported_register(spark, export_dir), register_rows)

    export_register(create_df(spark, schema, register_rows[:1]), export_dir)
    assert (
        len(list(Path(export_dir).rglob("*.xlsx"))) == 1
        and unrelated_file.read_text() == "kept"
    )
    assert [partition_dir.name for partition_dir in Path(export_dir).glob("*/")] == [
        "ref_year=2020"
    ]
    assert len(list(Path(f"{export_dir}_superseded").rglob("*.xlsx"))) == 4
    assert_same_rows(read_exported_register(spark, export_dir), register_rows[:1])


def test_job_rerun_leaves_no_stale_workbooks_in_output(spark, odd_dir, tmp_path):
    def list_workbooks(directory):
        return sorted(file.relative_to(directory) for file in directory.rglob("*.xlsx"))

    output_dir = tmp_path / "output"
    exported_rows = collect_tuples(sink_workbooks(spark, odd_dir, output_dir))
    paths = list_workbooks(output_dir)
    assert all(
        path.match("register_workbooks/ref_year=*/part-*.xlsx") for path in paths
    )
    assert_same_rows(sink_workbooks(spark, odd_dir, output_dir), exported_rows)
    assert list_workbooks(output_dir) == paths
    assert len(list_workbooks(tmp_path / "output_superseded")) == len(paths) > 0

    empty_data_dir = write_tables(tmp_path / "empty")
    assert (
        collect_tuples(
            sink_workbooks(
                spark, empty_data_dir, output_dir, superseded_dir=tmp_path / "attic"
            )
        )
        == []
    )
    assert list_workbooks(output_dir) == [] and len(
        list_workbooks(tmp_path / "attic")
    ) == len(paths)


def test_partially_failed_commit_rolls_back_to_previous_files(tmp_path):
    def publish(contents):
        staged_write = staging.StagedWrite(
            f"{tmp_path}/out", r".*\.xlsx", f"{tmp_path}/old"
        )
        staged_write.publish(
            [staged_write.stage(name, content, 1) for name, content in contents.items()]
        )

    def read_published_files():
        names = [staging.MANIFEST_FILE, *(tmp_path / "out").rglob("*.xlsx")]
        return {name: (tmp_path / "out" / name).read_bytes() for name in names}

    publish({"a/1.xlsx": b"old", "b/1.xlsx": b"old"})
    (tmp_path / "out" / "c").write_text("a file where a folder is needed")
    files_before = read_published_files()
    with pytest.raises(OSError):
        publish({"a/1.xlsx": b"new", "a/2.xlsx": b"new", "c/1.xlsx": b"new"})
    assert read_published_files() == files_before
    with pytest.raises(ValueError, match="within the folder"):
        publish({"../1.xlsx": b"new"})


def test_format_works_with_dataframe_writer_api(spark, tmp_path):
    workbooks.register_format(spark)
    df = create_df(spark, "n int, kind string", [(1, "a/b"), (2, None)]).coalesce(1)
    df.write.save(str(tmp_path), "workbooks", "overwrite", folder_by="kind")
    grids_by_partition = {
        f.parent.name: parse_workbook_grid(f.read_bytes())
        for f in tmp_path.glob("*/*.xlsx")
    }
    header = {1: {1: "n"}}
    assert grids_by_partition == {
        "kind=a%2Fb": header | {2: {1: "1"}},
        "kind=null": header | {2: {1: "2"}},
    }
    with pytest.raises(Exception, match="overwrite"):
        df.write.save(str(tmp_path), "workbooks", "append")
    with pytest.raises(FileNotFoundError):
        workbooks.read_published_workbooks(spark, tmp_path / "kind=null", ".*")


def test_named_workbooks_preserve_sort_order_and_split_at_row_limit(spark, tmp_path):
    df = create_df(spark, "stem string, n int", [("long", n) for n in (5, 3, 1, 4, 2)])
    stems_df = create_df(spark, "stem string", [("long",), ("empty",)])
    file_names = workbooks.write_sheets(
        workbooks.format_as_sheets(df, stems_df, ["n"]), tmp_path, max_rows=3
    )
    values_by_file = {
        name: [
            row[1]
            for row in parse_workbook_grid((tmp_path / name).read_bytes()).values()
        ]
        for name in file_names
    }
    assert values_by_file == {
        "empty.xlsx": ["n"],
        "long.xlsx": ["n", "1", "2"],
        "long.2.xlsx": ["n", "3", "4"],
        "long.3.xlsx": ["n", "5"],
    }


def test_failed_write_leaves_existing_named_workbooks_unchanged(spark, tmp_path):
    def write_named_workbooks(*stems):
        df = create_df(
            spark, "stem string, n int", [(stem, len(stems)) for stem in stems]
        )
        workbooks.write_sheets(workbooks.format_as_sheets(df, df, ["n"]), tmp_path)

    write_named_workbooks("a")
    with pytest.raises(Exception, match="within the folder"):
        write_named_workbooks("a", "b", "z/../../outside")
    assert [
        parse_workbook_grid(file.read_bytes())[2] for file in tmp_path.rglob("*.xlsx")
    ] == [{1: "1"}]


def test_task_retry_after_write_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    ids_df = spark.range(0, 100_000, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    workbooks.register_format(spark)
    ids_df.write.save(str(tmp_path), "workbooks", "overwrite", max_rows=5_001)
    assert len(list(tmp_path.iterdir())) == 20 + len([staging.MANIFEST_FILE])
    parsed_df = workbooks.parse_workbook_table(read_files(spark, tmp_path), "id bigint")
    assert sorted(collect_tuples(parsed_df.select("id"))) == collect_tuples(
        spark.range(100_000)
    )


def test_rejects_max_rows_above_xlsx_limit(spark, tmp_path):
    with pytest.raises(Exception, match="1048576"):
        workbooks.write_workbooks(spark.range(1), tmp_path, max_rows=xlsx.MAX_ROWS + 1)

"""Helpers for building small test inputs and comparing results."""

import datetime
import io
import math
import zipfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sectorlink.jobs import discover_jobs
from sectorlink.jobs.expected import expected_sql
from sectorlink.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def create_arrow_table(schema, records):
    """Create an Arrow table from tuples or dicts, filling missing columns with nulls."""
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(", "))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields, row)) for row in records
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema({n: ARROW_TYPES[t] for n, t in fields.items()})
    )


def create_df(spark, schema, records):
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(schema, records))


def write_tables(output_dir, **tables):
    """Write every input table as Parquet. Tables not provided are written empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def to_sheet_rows(edition_id, sheet_rows, first_row_no=1):
    return [
        (edition_id, row_no, *row)
        for row_no, row in enumerate(sheet_rows, first_row_no)
    ]


def at(iso_timestamp):
    return datetime.datetime.fromisoformat(iso_timestamp)


def run_sql(job_name, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(expected_sql(job_name)).to_arrow_table()


def run_job(spark, job_name, data_dir):
    return discover_jobs()[job_name](spark, data_dir).toArrow()


def run_in_threads(func, names):
    """Run ``func(name)`` concurrently and return completed futures by name to isolate failures."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def _to_hashable(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def collect_tuples(source):
    """Collect the rows of a DataFrame, Arrow table or iterable as a list of plain tuples."""
    if hasattr(source, "toArrow"):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        source = zip(*(column.to_pylist() for column in source.columns))
    return [tuple(map(_to_hashable, row)) for row in source]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats to nine digits."""

    def mask_floats(row):
        return tuple("float" if isinstance(value, float) else value for value in row)

    def extract_floats(rows):
        sorted_rows = sorted(
            (repr(mask_floats(row)), [v for v in row if isinstance(v, float)])
            for row in rows
        )
        return [(key, value) for key, values in sorted_rows for value in values]

    actual = collect_tuples(actual)
    expected = collect_tuples(expected)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    surplus = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not surplus and not missing, f"surplus {surplus}, missing {missing}"
    for (key, value), (_, expected_value) in zip(
        extract_floats(actual), extract_floats(expected), strict=True
    ):
        assert math.isclose(value, expected_value, rel_tol=1e-9, abs_tol=1e-12), (
            key,
            value,
            expected_value,
        )


def create_workbook_from_xml(sheet_data, shared_strings=None):
    """Create XLSX bytes from raw XML. The first tab is the second part; ``sheet1.xml`` is a dummy."""

    def build_relationships_xml(*targets):
        entries = (
            f'<Relationship Id="{i}" Type="{RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for i, k, t in targets
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    def build_sheet_xml(content):
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    targets = [
        ("a", "worksheet", "worksheets/sheet1.xml"),
        ("b", "worksheet", "worksheets/data.xml"),
    ]
    parts = {
        "_rels/.rels": build_relationships_xml(
            ("main", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets><sheet name="Z" sheetId="2" '
            'r:id="b"/><sheet name="A" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            '<row r="1"><c r="A1"><v>0</v></c></row>'
        ),
        "xl/worksheets/data.xml": build_sheet_xml(sheet_data),
    }
    if shared_strings is not None:
        targets.append(("c", "sharedStrings", "/xl/sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in {
            **parts,
            "xl/_rels/workbook.xml.rels": build_relationships_xml(*targets),
        }.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def create_workbook(sheet_rows):
    """Create XLSX bytes from rows of strings, omitting cells that are ``None``."""
    xml = ""
    for row_no, row in enumerate(sheet_rows, 1):
        cells = (
            f'<c r="{chr(65 + n)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for n, text in enumerate(row)
            if text is not None
        )
        xml += f'<row r="{row_no}">{"".join(cells)}</row>'
    return create_workbook_from_xml(xml)

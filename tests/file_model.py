"""A slow, simple reference parser for uploaded files that shares no code with the library."""

import csv
import io
import re
import unicodedata
import zipfile
from xml.dom import minidom

import pyarrow.parquet as pq

from tests.odd_tables import HEADERS
from tests.support import to_sheet_rows

SKIP_ROWS = {"accounts": 2, "bridge": 53}
REQUIRED_COLUMNS = {
    "long": "cnae descr_cnae",
    "products": "co_ncm no_ncm_por co_isic_classe",
    "wide": "cnae_secao cnae_divisao cnae_grupo cnae_grupo_descr",
    "classes": "isic ocde_class",
    "accounts": (
        "ativ_divulg descr_ativ_divulgacao secao_isic_rev_4_1 resumo_cnae_2_0_ativ_divisao_2dig"
    ),
    "bridge": "",
    "missions": "",
}


def slug(text):
    base_chars = [
        c
        for c in unicodedata.normalize("NFD", text.lower())
        if not unicodedata.combining(c)
    ]
    transliterations = dict(zip("ßæœøđł", ["ss", "ae", "oe", "o", "d", "l"]))
    return "_".join(
        re.findall("[a-z0-9]+", "".join(transliterations.get(c, c) for c in base_chars))
    )


def parse_workbook_grid(payload):
    """Return the non-blank cells as ``{row_no: {col_no: text}}``, or ``None`` if corrupt."""
    if not zipfile.is_zipfile(io.BytesIO(payload or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(payload))

    def find_elements(part_name, tag):
        if part_name not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part_name)).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data for e in node.getElementsByTagName(tag) for child in e.childNodes
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = [
        e.getAttribute("Target")
        for e in relationships
        if e.getAttribute("Id") == first_sheet_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    grid = {}
    for cell in find_elements(
        target[1:] if target.startswith("/") else f"xl/{target}", "c"
    ):
        address = cell.getAttribute("r")
        raw_value = get_text(cell, "v")
        is_shared = cell.getAttribute("t") == "s"
        text = (
            shared_strings[int(raw_value)]
            if is_shared
            else raw_value.removesuffix(".0") + get_text(cell, "t")
        )
        if text.strip():
            grid.setdefault(int(address[1:]), {})[ord(address[0]) - 64] = text.strip()
    return grid


def parse_csv_grid(payload):
    if payload is None or payload.count(b'"') % 2:
        return None
    records = csv.reader(
        io.StringIO(payload.decode("latin-1"), newline=""), delimiter=";"
    )
    return {
        row_no: {
            col_no: field.strip()
            for col_no, field in enumerate(record, 1)
            if field.strip()
        }
        for row_no, record in enumerate(filter(None, records), 1)
    }


class UploadedFile:
    def __init__(self, upload):
        self.id, self.edition, self.kind, _, self.received_at, payload = upload.values()
        grid = (
            parse_csv_grid(payload)
            if self.kind == "products"
            else parse_workbook_grid(payload)
        )
        self.grid = grid or {}
        row_nos = [
            row_no for row_no in self.grid if row_no > SKIP_ROWS.get(self.kind, 0)
        ]
        self.header, self.data = {}, {}
        if row_nos:
            self.header = self.grid[row_nos[0]]
            end = row_nos[-1] + 1 - (2 if self.kind == "accounts" else 0)
            for row_no in range(row_nos[0] + 1, end):
                self.data[row_no] = [
                    self.grid.get(row_no, {}).get(col) for col in self.header
                ]
        normalize_name = {
            "accounts": slug,
            "long": str.lower,
            "products": str.lower,
        }.get(self.kind, str)
        self.names = [normalize_name(text) for text in self.header.values()]
        if grid is None:
            self.status = "unreadable"
        elif not row_nos:
            self.status = "no_header"
        else:
            self.status = (
                "ok"
                if self.kind in REQUIRED_COLUMNS and self._header_fits()
                else "bad_header"
            )

    def _header_fits(self):
        expected_width = {"bridge": 6, "classes": 2}.get(self.kind, len(self.names))
        counts = [
            self.names.count(name) for name in REQUIRED_COLUMNS[self.kind].split()
        ]
        return expected_width == len(self.names) and set(counts) <= {1}

    def columns(self, names):
        row_dicts = (
            dict(zip(self.names[::-1], row[::-1])) for row in self.data.values()
        )
        return [[row.get(name) for name in names] for row in row_dicts]

    def as_raw_rows(self):
        """Convert the data rows to raw sheet rows that parse back to exactly the same data."""
        if self.kind == "accounts":
            header = REQUIRED_COLUMNS["accounts"].split()
            return to_sheet_rows(
                self.edition, [header, *self.columns(header), [], []], 3
            )
        if self.kind == "bridge":
            return to_sheet_rows(self.edition, [["header"], *self.data.values()], 54)
        return to_sheet_rows(
            self.edition, self.columns([name.lower() for name in HEADERS[self.kind]])
        )


def read_uploaded_files(data_dir):
    return [
        UploadedFile(upload)
        for upload in pq.read_table(f"{data_dir}/uploads.parquet").to_pylist()
    ]


def get_latest_valid_files(files):
    sorted_files = sorted(files, key=lambda file: (file.received_at, file.id))
    return {
        (file.edition, file.kind): file for file in sorted_files if file.status == "ok"
    }

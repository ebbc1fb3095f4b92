"""A minimal .xlsx reader and writer for Spark tasks, supporting one sheet of text and numbers."""

import io
import lzma
import marshal
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from functools import lru_cache
from itertools import batched, chain, islice
from xml.etree import ElementTree

from sectorlink.functions.text import WHITE_SPACE

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Exceptions that the archive, compression and XML layers raise on a corrupt or invalid workbook.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Spreadsheet programs need each part under 2 GiB, so by default a sheet is closed past this size.
MAX_SHEET_BYTES = 1 << 30
_BLOCK_BYTES = 1 << 14
_STRINGS_PER_PAGE = 32
_MAX_CACHED_PAGES = 512

_ESCAPE_SEQUENCE_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[&<>\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4})"
)
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?", re.ASCII)

# The static parts of a single-sheet workbook, as defined by the Office Open XML standard.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{{kind}}" Target="{{target}}"/></Relationships>'
)
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="officeDocument", target="xl/workbook.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="worksheet", target="worksheets/sheet1.xml"
    ),
}


def read_rows(payload: bytes) -> Iterator[tuple[int, list[tuple[int, str]]]]:
    """Yield the row number and the (column number, trimmed text) of each row's non-blank cells.

    Reads the first sheet in tab order. Raises one of ``CORRUPT_FILE_ERRORS`` for a corrupt file.
    """
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        relationships = _read_relationships(archive, workbook_part)
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        attributes = {
            name.rpartition("}")[2]: value for name, value in first_sheet.items()
        }
        namespace = first_sheet.tag.removesuffix("sheet")
        string_items = ()
        if "sharedStrings" in relationships:
            string_items = _iter_child_elements(
                archive, relationships["sharedStrings"], namespace + "sst"
            )
        get_shared_string = _build_shared_string_lookup(
            _join_text_runs(item, namespace) for item in string_items
        )
        row_no = 0
        for row in _iter_child_elements(
            archive, relationships[attributes["id"]], f"*/{namespace}sheetData"
        ):
            row_no = _resolve_position(row_no, int(row.get("r", row_no + 1)), MAX_ROWS)
            col_no, cells = 0, []
            for cell in row.findall(namespace + "c"):
                explicit_col_no = _column_letters_to_number(
                    cell.get("r", "").rstrip("0123456789")
                )
                col_no = _resolve_position(
                    col_no, explicit_col_no or col_no + 1, MAX_COLUMNS
                )
                if text := _get_cell_text(cell, namespace, get_shared_string).strip(
                    WHITE_SPACE
                ):
                    cells.append((col_no, text))
            if cells:
                yield row_no, cells


def build_workbook(
    header: Sequence[str],
    rows: Iterable[Sequence],
    max_rows: int,
    max_bytes: int = MAX_SHEET_BYTES,
) -> tuple[bytes, int]:
    """Consume rows until the sheet is full, and return the file bytes and the data row count.

    Numbers become numeric cells, ``None`` and ``""`` blank cells, and everything else text.
    """
    letters = [
        _column_number_to_letters(number) for number in range(1, len(header) + 1)
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, content in _STATIC_PARTS.items():
            with archive.open(name, "w") as part:
                part.write((_XML_DECLARATION + content).encode())
        with io.BufferedWriter(archive.open("xl/worksheets/sheet1.xml", "w")) as sheet:
            n_bytes = sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
            )
            for row_no, row in enumerate(islice(chain([header], rows), max_rows), 1):
                cells = "".join(
                    _build_cell_xml(f"{letter}{row_no}", value)
                    for letter, value in zip(letters, row, strict=True)
                    if value is not None and value != ""
                )
                n_bytes += sheet.write(f'<row r="{row_no}">{cells}</row>'.encode())
                if n_bytes > max_bytes:
                    break
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue(), row_no - 1


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    targets = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of an element in ``part``, keeping one block of XML in memory at a time."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while block := stream.read(_BLOCK_BYTES):
            parser.feed(block)
            for parent in document.findall(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(parent_path)[0]


def _build_shared_string_lookup(strings: Iterable[str]) -> Callable[[int], str]:
    """Build an index-to-string lookup backed by compressed pages and an LRU page cache."""
    pages = [
        zlib.compress(marshal.dumps(page), 1)
        for page in batched(strings, _STRINGS_PER_PAGE)
    ]
    load_page = lru_cache(_MAX_CACHED_PAGES)(
        lambda page_no: marshal.loads(zlib.decompress(pages[page_no]))
    )
    return lambda index: load_page(index // _STRINGS_PER_PAGE)[
        index % _STRINGS_PER_PAGE
    ]


def _resolve_position(previous: int, position: int, limit: int) -> int:
    if not previous < position <= limit:
        raise ValueError(f"Position {position} cannot follow {previous} in a sheet")
    return position


def _get_cell_text(
    cell: ElementTree.Element, namespace: str, get_shared_string: Callable[[int], str]
) -> str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return "" if item is None else _join_text_runs(item, namespace)
    raw_value = (cell.findtext(namespace + "v") or "").strip()
    if not raw_value:
        return ""
    if cell_type == "s":
        return get_shared_string(int(raw_value))
    if cell_type == "b":
        return "FALSE" if raw_value in ("0", "false") else "TRUE"
    if (
        cell_type == "n"
        and _NUMBER_PATTERN.fullmatch(raw_value)
        and (number := Decimal(raw_value)) == int(number)
    ):
        return str(int(number))
    return _unescape(raw_value)


def _join_text_runs(item: ElementTree.Element, namespace: str) -> str:
    text = item.findtext(namespace + "t", "")
    if len(item) > 1 or not text:
        text += "".join(
            run.findtext(namespace + "t", "") for run in item.findall(namespace + "r")
        )
    return _unescape(text)


def _unescape(text: str) -> str:
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _escape_match(found: re.Match) -> str:
    return _XML_ENTITIES.get(found[0]) or f"_x{ord(found[0]):04X}_"


def _build_cell_xml(address: str, value: object) -> str:
    if type(value) in (int, float, Decimal) and math.isfinite(value):
        return f'<c r="{address}"><v>{value}</v></c>'
    text = str(value)
    # Fast path: these cheap checks let almost every string skip the much slower regex.
    if (
        not text.isprintable()
        or "&" in text
        or "<" in text
        or ">" in text
        or "_x" in text
    ):
        text = _NEEDS_ESCAPE_PATTERN.sub(_escape_match, text)
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


@lru_cache(MAX_COLUMNS)
def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _column_number_to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_number_to_letters(quotient) if quotient else "") + chr(
        ord("A") + remainder
    )

"""Extract ZIP archives and XLSX workbooks stored in a binary column.

Spark has no built-in function for either format, so each file is opened by the task that processes
its row. All processing after extraction runs in the JVM.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SHEET_ROWS, _MAX_SHEET_COLUMNS = 2**20, 2**14

# Exceptions the standard library raises for truncated, corrupt, encrypted or malformed files.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given local name from an XML part, clearing each after use."""
    with workbook.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(name) and _local_name(element.tag) == name:
                yield element
                element.clear()


def _text(element: ElementTree.Element) -> str:
    """Return the value or joined text runs of a cell or string item, ignoring formulas and phonetics."""
    fragments = []
    for child in element:
        name = _local_name(child.tag)
        if name in ("v", "t"):
            fragments.append(child.text or "")
        elif name in ("is", "r"):
            fragments.append(_text(child))
    return "".join(fragments)


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _set_with_padding(
    items: list, position: int, limit: int, item: object, fill_value: object
) -> None:
    """Set ``item`` at a 1-based position, padding any gap with ``fill_value`` to preserve alignment."""
    if not 1 <= position <= limit:
        raise ValueError("position outside the sheet")
    items.extend([fill_value] * (position - len(items)))
    items[position - 1] = item


def _read_sheet_rows(
    payload: bytes, sheet_name: str | None
) -> list[list[str | None]] | None:
    """Return a sheet's rows up to the last non-empty one, or ``None`` if the sheet does not exist."""
    workbook = zipfile.ZipFile(io.BytesIO(payload))
    parts_by_id, shared_strings = {}, []
    for relationship in _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _text(item) for item in _iter_elements(workbook, part, "si")
            ]
    sheets = [
        {_local_name(key): value for key, value in sheet.attrib.items()}
        for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet")
    ]
    sheet = next(
        (sheet for sheet in sheets if sheet_name in (None, sheet["name"])), None
    )
    if sheet is None:
        return None

    rows, row_number = [], 0
    for row in _iter_elements(workbook, parts_by_id[sheet["id"]], "row"):
        row_number = int(row.get("r", row_number + 1))
        values, column_number = [], 0
        for cell in row:
            column_number = _column_number(cell.get("r", "")) or column_number + 1
            value = _text(cell)
            if value and cell.get("t") == "s":
                value = shared_strings[int(value)]
            if value:
                _set_with_padding(
                    values, column_number, _MAX_SHEET_COLUMNS, value, None
                )
        if values:
            _set_with_padding(rows, row_number, _MAX_SHEET_ROWS, values, [])
    return rows


def read_sheet_grid(payload: Column | str, sheet_name: Column) -> Column:
    """Read the named sheet, or the first sheet if the name is null, as ``struct(grid, problem)``."""

    def read_sheet(content: bytes, name: str | None) -> dict:
        try:
            rows = _read_sheet_rows(content, name)
        except _CORRUPT_ARCHIVE_ERRORS:
            return {"problem": "damaged"}
        return {"problem": "missing_sheet"} if rows is None else {"grid": rows}

    @arrow_udf("grid array<array<string>>, problem string")
    def read_sheets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"grid": pa.list_(pa.list_(pa.string())), "problem": pa.string()}
        )
        # Yield one file at a time to keep only one decompressed sheet in memory.
        for payloads, names in batches:
            for content, name in zip(payloads, names):
                yield pa.array([read_sheet(content.as_py(), name.as_py())], result_type)

    return read_sheets(payload, sheet_name)


def extract_first_member(payload: Column | str, suffixes: tuple[str, ...]) -> Column:
    """Extract the first archive member, in name order, with a matching suffix, or return null."""

    def extract_member(content: bytes) -> bytes | None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            return archive.read(
                min(name for name in archive.namelist() if name.endswith(suffixes))
            )
        except _CORRUPT_ARCHIVE_ERRORS:
            return None

    @arrow_udf("binary")
    def unpack_archives(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array([extract_member(content.as_py())], pa.binary())
            for payloads in batches
            for content in payloads
        )

    return unpack_archives(payload)

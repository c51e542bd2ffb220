"""Parse XLSX archives inside a Spark task, the only step with no built-in Spark function.

Cells are returned as raw stored values; type casting is left to Spark. This module is shipped to
the executors with the job, so it imports nothing from this package.
"""

from __future__ import annotations

import io
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from lzma import LZMAError
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# Exceptions raised when parsing a truncated, encrypted or non-XLSX file.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    LZMAError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    zlib.error,
)
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

RawCell = tuple[int, str, str, str]
RawRow = tuple[str, str | None, bool, int, list[RawCell]]


def read_raw_rows(content: bytes | None, sheet_names: Sequence[str]) -> list[RawRow]:
    """Return ``(sheet, problem, date1904, row_no, cells)`` for the rows of the given sheets.

    Each cell is ``(col_no, type, value, number_format)``. Row 1 is always returned for every sheet
    and reports the error in ``problem`` if the sheet is missing or the file is unreadable.
    """
    try:
        with ZipFile(io.BytesIO(content or b"")) as archive:
            return list(_iter_workbook_rows(archive, sheet_names))
    except _CORRUPT_WORKBOOK_ERRORS:
        return [(sheet_name, "unreadable", False, 1, []) for sheet_name in sheet_names]


def _iter_workbook_rows(
    archive: ZipFile, sheet_names: Sequence[str]
) -> Iterator[RawRow]:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    if workbook.tag.rpartition("}")[2] != "workbook":
        raise ValueError("the file is another kind of office document")
    date1904 = any(
        e.get("date1904") in ("1", "true") for e in workbook.iterfind("{*}workbookPr")
    )
    sheet_rel_ids = {
        sheet.get("name"): rel_id
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    shared_strings = [
        _extract_text(item)
        for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
    ]
    formats = _read_number_formats(archive, parts.get("styles"))
    for sheet_name in sheet_names:
        if sheet_name not in sheet_rel_ids:
            yield sheet_name, "missing_sheet", date1904, 1, []
            continue
        rows, row_no = {1: []}, 0
        for row in _iter_elements(archive, parts[sheet_rel_ids[sheet_name]], "row"):
            row_no = _check_bounds(int(row.get("r", row_no + 1)), _MAX_ROWS)
            rows[row_no] = list(_iter_cells(row, shared_strings, formats))
        for row_no, cells in rows.items():
            if cells or row_no == 1:
                yield sheet_name, None, date1904, row_no, cells


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that a part references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(archive: ZipFile, part: str | None, tag: str) -> Iterator[Element]:
    """Yield a part's elements with the given tag, clearing each after use to limit memory."""
    if part is None:
        return
    tag_suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _read_number_formats(archive: ZipFile, part: str | None) -> dict[str, str]:
    """Map each cell style index to its format code, or to ``@<id>`` for a built-in format."""
    if part is None:
        return {}
    styles = fromstring(archive.read(part))
    codes = {
        f.get("numFmtId"): f.get("formatCode") for f in styles.iterfind("{*}numFmts/*")
    }
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index): codes.get(id_, f"@{id_}") for index, id_ in enumerate(format_ids)
    }


def _iter_cells(
    row: Element, shared_strings: list[str], formats: dict[str, str]
) -> Iterator[RawCell]:
    namespace, col_no = row.tag.removesuffix("row"), 0
    for cell in row.findall(namespace + "c"):
        col_no = _check_bounds(
            _parse_column_number(cell.get("r", "")) or col_no + 1, _MAX_COLUMNS
        )
        cell_type = cell.get("t", "n")
        value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        if value:
            yield col_no, cell_type, value, formats.get(cell.get("s", "0"), "")


def _extract_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    return "".join(
        t.text or "" for t in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number


def _check_bounds(position: int, limit: int) -> int:
    if not 1 <= position <= limit:
        raise ValueError(f"position {position} lies outside a sheet")
    return position

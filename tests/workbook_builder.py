"""Helpers for building XLSX test files."""

import io
from datetime import date
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

_SCHEMAS_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMAS_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_SCHEMAS_BASE_URL}/officeDocument/2006/relationships"

BALANCE_HEADER = ["identificacion", "corte_mes", "saldo"]
WITHDRAWAL_HEADER = ["identificacion", "fecha_retiro"]


def _build_cell_xml(value):
    if value is None:
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    if isinstance(value, date):
        return f'<c s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f"<c><v>{value}</v></c>"


def _build_relationships_xml(targets):
    relationships = (
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    namespace = f"{_SCHEMAS_BASE_URL}/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )


def _build_styles_xml(formats):
    format_ids = [f if isinstance(f, int) else 164 + n for n, f in enumerate(formats)]
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    return f"<styleSheet {_MAIN_XMLNS}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>"


def build_workbook(sheets, formats=(0, 14), shared_strings="", date1904=False):
    """Build XLSX bytes from a mapping of sheet names to lists of rows or raw row XML.

    Cell style ``n`` uses ``formats[n]``, either a built-in format ID or a custom format code.
    """
    sheet_entries_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    targets = [("worksheet", f"/book/sheets/{n}.xml") for n in range(len(sheets))]
    targets += [("styles", "styles.xml"), ("sharedStrings", "../book/strings.xml")]
    parts = {
        "_rels/.rels": _build_relationships_xml([("officeDocument", "book/main.xml")]),
        "book/main.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{date1904:d}"/><sheets>{sheet_entries_xml}</sheets></workbook>',
        "book/_rels/main.xml.rels": _build_relationships_xml(targets),
        "book/styles.xml": _build_styles_xml(formats),
        "book/strings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    for n, rows in enumerate(sheets.values()):
        if not isinstance(rows, str):
            rows = "".join(
                f"<row>{''.join(map(_build_cell_xml, row))}</row>" for row in rows
            )
        sheet_xml = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
        parts[f"book/sheets/{n}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_upload_workbook(balances, withdrawals=()):
    """Build a workbook with the balance and withdrawal sheets and their expected headers."""
    return build_workbook(
        {
            "historia": [BALANCE_HEADER, *balances],
            "retiros": [WITHDRAWAL_HEADER, *withdrawals],
        }
    )

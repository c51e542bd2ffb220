"""Pure-Python reference for workbook parsing and monthly streaks, used to verify the Spark job."""

import html
import io
import re
from calendar import monthrange
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime, timedelta
from itertools import groupby
from zipfile import BadZipFile, ZipFile

_DATE_STYLES = ("1", "2", "3")


def _extract_text(xml):
    return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)))


def parse_sheets(content):
    """Parse a sample workbook into ``{sheet: {(row, column): value}}``, or return None if corrupt.

    Only the layout and cell styles used by the sample workbooks are supported.
    """
    try:
        archive = ZipFile(io.BytesIO(content or b""))
    except BadZipFile:
        return None
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )
    shared_strings = [
        _extract_text(item) for item in parts["xl/sharedStrings.xml"].split("<si>")[1:]
    ]
    workbook_xml = parts["xl/workbook.xml"]
    rels_xml = parts["xl/_rels/workbook.xml.rels"]
    rel_targets = dict(re.findall(r'Id="(\w+)"[^>]*Target="([^"]+)"', rels_xml))
    epoch = date(1904, 1, 1) if 'date1904="1"' in workbook_xml else date(1899, 12, 30)

    def parse_cell_value(attributes, body):
        raw_value = html.unescape("".join(re.findall("<v>([^<]*)</v>", body)))
        if "t" not in attributes:
            is_date = attributes.get("s") in _DATE_STYLES
            return (
                epoch + timedelta(int(float(raw_value)))
                if is_date
                else float(raw_value)
            )
        if attributes["t"] == "s":
            return shared_strings[int(raw_value)]
        return (
            raw_value == "1"
            if attributes["t"] == "b"
            else raw_value or _extract_text(body)
        )

    def iter_cells(xml):
        cells = re.findall(r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', xml)
        for column_letter, row, raw_attributes, body in cells:
            value = parse_cell_value(
                dict(re.findall(r'(\w+)="(\w+)"', raw_attributes)), body
            )
            if value != "":
                yield (int(row), ord(column_letter) - ord("@")), value

    sheet_refs = re.findall(r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', workbook_xml)
    return {
        name: dict(iter_cells(parts[f"xl/{rel_targets[rel_id]}"]))
        for name, rel_id in sheet_refs
    }


def parse_text_cell(cell):
    if isinstance(cell, float) and cell and cell.is_integer():
        return str(int(cell))
    return cell.strip() if isinstance(cell, str) else ""


def parse_date_cell(cell):
    if isinstance(cell, date):
        return cell
    text = parse_text_cell(cell)
    if match := re.fullmatch(r"(\d{4})([-/])(\d\d?)\2(\d\d?)", text):
        candidates = [f"{match[1]}-{match[3]:0>2}-{match[4]:0>2}"]
    elif match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text):
        candidates = [
            f"{match[3]}-{match[m]:0>2}-{match[d]:0>2}" for d, m in ((1, 2), (2, 1))
        ]
    else:
        candidates = [text]
    for candidate in candidates:
        with suppress(ValueError):
            return datetime.fromisoformat(candidate).date()
    return None


def parse_amount_cell(cell):
    if isinstance(cell, float):
        return max(round(cell), 0)
    digits = re.sub("[,.]", "", parse_text_cell(cell))
    return (
        int(digits) if re.fullmatch("[0-9]+", digits) and int(digits) < 2**63 else None
    )


def longest_streaks(balance_rows, withdrawal_rows, last_month, min_months):
    """Yield each customer's longest streak of at least ``min_months``, through ``last_month``.

    Inputs are raw cells: ``(id, date, amount)`` for balances and ``(id, date)`` for withdrawals.
    """

    def to_month_index(day):
        return day.year * 12 + day.month - 1

    balances = defaultdict(dict)
    for customer, day, amount in balance_rows:
        if (
            parse_text_cell(customer)
            and parse_date_cell(day)
            and parse_amount_cell(amount) is not None
        ):
            balances[parse_text_cell(customer)][
                to_month_index(parse_date_cell(day))
            ] = parse_amount_cell(amount)
    withdrawal_dates = {
        parse_text_cell(customer): parse_date_cell(day)
        for customer, day in withdrawal_rows
    }
    for customer, amounts in balances.items():
        stop_month = min(
            to_month_index(last_month) + 1,
            to_month_index(withdrawal_dates.get(customer) or date.max),
        )
        levels = {
            month: sum(
                amounts.get(month, 0) >= threshold for threshold in (3e5, 1e6, 3e6, 5e6)
            )
            for month in range(min(amounts), stop_month)
        }
        streaks = [list(months) for _, months in groupby(levels, levels.get)]
        length, end = max(
            ((len(streak), streak[-1]) for streak in streaks), default=(0, 0)
        )
        if length >= min_months:
            year, month = end // 12, end % 12 + 1
            yield customer, length, date(
                year, month, monthrange(year, month)[1]
            ), f"N{levels[end]}"

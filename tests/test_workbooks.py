"""Tests for workbook parsing, validation and the workbook-to-CSV job."""

import re
from datetime import date
from io import BytesIO
from pathlib import Path
from zipfile import ZIP_LZMA, ZIP_STORED, ZipFile

import pytest

from quilate.errors import ConfigurationError, MissingInputError
from quilate.operators.sheets import HEADERS, SHEETS, check_headers, list_cells
from quilate.plans.streak_jobs import StreakStore
from quilate.queries.balances import (
    workbook_cells,
    workbook_header_check,
    workbook_load_stats,
)
from quilate.queries.streaks import streaks_workbooks_to_csv
from quilate.sources.tables import FILES_SCHEMA
from quilate.sources.workbooks import read_workbook_files, scan_sheets
from tests import plain_streaks
from tests.plain_streaks import parse_amount_cell, parse_date_cell, parse_text_cell
from tests.support import to_multiset, read_table_rows, table, collect_tuples
from tests.workbook_builder import (
    BALANCE_HEADER,
    WITHDRAWAL_HEADER,
    build_upload_workbook,
    build_workbook,
)


def to_typed_cell(value):
    if isinstance(value, bool):
        return "boolean", str(value).lower(), None, None
    if isinstance(value, date):
        return "date", None, None, value
    return (
        ("text", value, None, None)
        if isinstance(value, str)
        else ("number", None, value, None)
    )


def assert_cells(spark, content, expected):
    cells_df = list_cells(
        scan_sheets(table(spark, FILES_SCHEMA, [("/w.xlsx", content)]), SHEETS)
    )
    expected_rows = [
        (*position, *to_typed_cell(value)) for position, value in expected.items()
    ]
    assert to_multiset(cells_df.drop("path", "sheet")) == to_multiset(expected_rows)


def test_preserves_cell_types_and_positions(spark):
    rows_xml = """
        <row r="2">
            <c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="b"><v>0</v></c>
            <c r="AB2" t="e"><f>1/0</f><v>#DIV/0!</v></c>
        </row>
        <row>
            <c><f>1+1</f><v>2</v></c><c><f>1+1</f></c><c s="1"/><c t="str"><f>A1</f><v> x </v></c>
            <c t="d"><v>2024-03-05T23:00:00</v></c><c s="1" t="inlineStr"><is><t>45000</t></is></c>
        </row>"""
    strings_xml = "<si><r><t>a </t></r><r><t>&amp; b</t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    content = build_workbook(
        {"other": [[1]], "retiros": rows_xml}, shared_strings=strings_xml
    )
    expected = {
        (2, 2): "a & b",
        (2, 4): False,
        (2, 28): "#DIV/0!",
        (3, 1): 2.0,
        (3, 4): " x ",
    }
    assert_cells(spark, content, expected | {(3, 5): date(2024, 3, 5), (3, 6): "45000"})


def test_only_date_formatted_numbers_are_parsed_as_dates(spark):
    date_formats = [14, 22, "dd/mm/yyyy", "mmm", "[$-409]d\\-mmm;@", "YYYY-MM-DD hh:mm"]
    non_date_formats = [
        0,
        4,
        20,
        46,
        "General",
        "h:mm",
        "[h]:mm",
        "mm:ss",
        '0 "days"',
        "[Red]0",
        "0\\d",
    ]
    formats = date_formats + non_date_formats
    cells_xml = "".join(f'<c s="{n}"><v>45000.75</v></c>' for n in range(len(formats)))
    values = [date(2023, 3, 15)] * len(date_formats) + [45000.75] * len(
        non_date_formats
    )
    content = build_workbook({"historia": f"<row>{cells_xml}</row>"}, formats)
    assert_cells(spark, content, {(1, n): value for n, value in enumerate(values, 1)})


@pytest.mark.parametrize(
    "date1904, days",
    [
        (False, [date(1900, 1, 1), date(1900, 3, 1)]),
        (True, [date(1904, 1, 2), date(1904, 3, 2)]),
    ],
)
def test_date_serials_use_workbook_date_system(spark, date1904, days):
    cells_xml = "".join(f'<c s="1"><v>{serial}</v></c>' for serial in (1, 61, 1e30))
    content = build_workbook({"historia": f"<row>{cells_xml}</row>"}, date1904=date1904)
    assert_cells(spark, content, {(1, 1): days[0], (1, 2): days[1], (1, 3): 1e30})


def test_validates_each_workbook_independently(spark):
    def build_with_balance_sheet(rows, sheet_name="historia"):
        return build_workbook({"retiros": [WITHDRAWAL_HEADER], sheet_name: rows})

    # The corrupt files are synthetic test data.
    uploads = {
        "padded": (
            build_with_balance_sheet([[" Identificacion\n", "CORTE_MES", "saldo", 7]]),
            "ok",
        ),
        "swapped": (
            build_with_balance_sheet([["identificacion", "saldo", "corte_mes"]]),
            "bad_header",
        ),
        "shifted": (build_with_balance_sheet([[None, *BALANCE_HEADER]]), "bad_header"),
        "lowered": (build_with_balance_sheet([[], BALANCE_HEADER]), "bad_header"),
        "short": (build_with_balance_sheet([BALANCE_HEADER[:2]]), "bad_header"),
        "empty": (build_with_balance_sheet([]), "bad_header"),
        "misnamed": (
            build_with_balance_sheet([BALANCE_HEADER], "Historia"),
            "missing_sheet",
        ),
        "broken xml": (build_with_balance_sheet("<row><c>"), "unreadable"),
        "no such string": (
            build_with_balance_sheet('<row><c t="s"><v>9</v></c></row>'),
            "unreadable",
        ),
        "cut off": (build_upload_workbook([])[:-30], "unreadable"),
        "null": (None, "unreadable"),
    }
    files_df = table(
        spark, FILES_SCHEMA, [(path, content) for path, (content, _) in uploads.items()]
    )
    expected = []
    for path, (_, status) in uploads.items():
        withdrawals_status = "unreadable" if status == "unreadable" else "ok"
        expected += [
            (path, s, v, status == "ok")
            for s, v in zip(SHEETS, (status, withdrawals_status))
        ]
    assert to_multiset(check_headers(scan_sheets(files_df, SHEETS))) == to_multiset(
        expected
    )


def test_job_merges_all_workbooks_into_one_history(spark, tmp_path):
    months = [date(2024, 9, 3), "31/10/2024", 20241130]
    balance_rows = [
        [customer, month, 400_000]
        for customer in (7, 'a,"b"', "gone")
        for month in months
    ]
    balance_rows += [
        [0, months[0], 1],
        [7.5, months[0], 1],
        ["x", True, 1],
        ["x", months[0], months[0]],
    ]
    uploads = {
        "a.xlsx": build_upload_workbook(
            balance_rows, [["gone", date(2024, 11, 30)], [7, "2024-01-01"], [None, 1]]
        ),
        "more/b.XLSX": build_upload_workbook(
            [["7", month, -1] for month in months], [[" 7 ", None]]
        ),
        "more/c.xlsx": build_workbook(
            {"historia": [BALANCE_HEADER, ["7", months[1], 9e9]]}
        ),
    }
    (tmp_path / "in/more").mkdir(parents=True)
    for name, content in uploads.items():
        (tmp_path / "in" / name).write_bytes(content)
    files_df = read_workbook_files(spark, [f"{tmp_path}/in", f"{tmp_path}/in/a.xlsx"])

    store = StreakStore(spark, f"{tmp_path}/out")
    report = store.process_workbooks(files_df, "2024-12-15", 3)

    csv_parts = [
        p.read_text().splitlines()
        for p in sorted(Path(report.export.folder).glob("*.csv"))
    ]
    assert {lines[0] for lines in csv_parts} == {"identificacion,racha,fecha_fin,nivel"}
    assert [line for lines in csv_parts for line in lines[1:]] == [
        "7,3,2024-11-30,N0",
        '"a,""b""",3,2024-11-30,N1',
    ]
    assert (report.export.total, report.export.preview[0].identificacion) == (2, "7")
    expected_stats = [("historia", 16, 12, 4, 3, 9), ("retiros", 4, 2, 1, 0, 2)]
    assert to_multiset(report.load_stats) == to_multiset(expected_stats)
    assert collect_tuples(report.rejected.drop("path")) == [
        ("retiros", "missing_sheet")
    ]

    store.process_workbooks(
        table(spark, FILES_SCHEMA, [("/new.xlsx", build_upload_workbook([]))]),
        "2024-12-15",
        3,
    )
    assert store.balances.read().isEmpty() and store.withdrawals.read().isEmpty()


def test_job_fails_on_missing_input_or_malformed_date(spark, tmp_path):
    store = StreakStore(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        read_workbook_files(spark, [f"{tmp_path}/absent.xlsx"])
    with pytest.raises(MissingInputError):
        store.process_workbooks(
            read_workbook_files(spark, [str(tmp_path)]), "2024-12-15", 3
        )
    with pytest.raises(ConfigurationError):
        store.process_workbooks(
            table(spark, FILES_SCHEMA, [("/a.xlsx", build_upload_workbook([]))]),
            "15/12/2024",
            3,
        )
    assert not list(tmp_path.iterdir())


@pytest.fixture(scope="module")
def samples(sample_dir):
    files = sorted(read_table_rows(sample_dir, "workbooks"))
    return {path: plain_streaks.parse_sheets(content) for path, content in files}


def get_sheet_status(sheets, name):
    if sheets is None or name not in sheets:
        return "unreadable" if sheets is None else "missing_sheet"
    columns = range(1, len(HEADERS[name]) + 1)
    header = [str(sheets[name].get((1, column))).strip().lower() for column in columns]
    return "ok" if header == HEADERS[name] else "bad_header"


def is_accepted(sheets):
    return all(get_sheet_status(sheets, name) == "ok" for name in SHEETS)


def test_sample_workbook_cells_match_reference(spark, sample_dir, samples):
    expected = [
        (path, name, *position, *to_typed_cell(value))
        for path, sheets in samples.items()
        for name in SHEETS
        for position, value in (sheets or {}).get(name, {}).items()
    ]
    assert to_multiset(workbook_cells(spark, sample_dir)) == to_multiset(expected)


def test_sample_workbook_header_checks_match_reference(spark, sample_dir, samples):
    expected = [
        (path, name, get_sheet_status(sheets, name), is_accepted(sheets))
        for path, sheets in samples.items()
        for name in SHEETS
    ]
    assert to_multiset(workbook_header_check(spark, sample_dir)) == to_multiset(
        expected
    )


def get_data_rows(sheets, name):
    cells = sheets[name]
    columns = range(1, len(HEADERS[name]) + 1)
    row_numbers = sorted({row for row, _ in cells} - {1})
    return [[cells.get((row, column)) for column in columns] for row in row_numbers]


def test_sample_workbook_streaks_match_reference(spark, sample_dir, samples):
    accepted_workbooks = list(filter(is_accepted, samples.values()))
    rows_per_sheet = (
        [row for sheets in accepted_workbooks for row in get_data_rows(sheets, name)]
        for name in SHEETS
    )
    expected = plain_streaks.longest_streaks(*rows_per_sheet, date(2024, 11, 30), 3)
    assert to_multiset(streaks_workbooks_to_csv(spark, sample_dir)) == to_multiset(
        expected
    )


def test_sample_workbook_load_stats_match_reference(spark, sample_dir, samples):
    expected = []
    for path in (path for path in samples if is_accepted(samples[path])):
        balances, withdrawals = (get_data_rows(samples[path], name) for name in SHEETS)
        valid = [
            (c, d, a)
            for c, d, a in balances
            if parse_text_cell(c) and parse_date_cell(d)
        ]
        valid = [(c, d, a) for c, d, a in valid if parse_amount_cell(a) is not None]
        num_negative = sum(isinstance(a, float) and round(a) < 0 for _, _, a in valid)
        num_customer_months = len(
            {
                (parse_text_cell(c), parse_date_cell(d).replace(day=1))
                for c, d, _ in valid
            }
        )
        num_read = len(balances)
        ids = [parse_text_cell(customer) for customer, _ in withdrawals]
        num_customers = len(set(ids) - {""})
        expected.append(
            (
                path,
                "historia",
                num_read,
                len(valid),
                num_read - len(valid),
                num_negative,
                num_customer_months,
            )
        )
        expected.append(
            (path, "retiros", len(ids), num_customers, ids.count(""), 0, num_customers)
        )
    assert to_multiset(workbook_load_stats(spark, sample_dir)) == to_multiset(expected)


def test_non_xlsx_and_corrupt_archives_are_unreadable_without_affecting_valid_workbook(
    spark,
):
    valid_workbook = build_upload_workbook([["ana", "2024-09-30", 1]])

    def repack(compression, transform=lambda member: member):
        buffer = BytesIO()
        with ZipFile(BytesIO(valid_workbook)) as source, ZipFile(
            buffer, "w", compression
        ) as target:
            for name in source.namelist():
                target.writestr(name, transform(source.read(name)))
        return buffer.getvalue()

    # Both archives are synthetic: a text document, and one with invalid LZMA properties.
    text_document = repack(
        ZIP_STORED, lambda xml: re.sub(rb"(</?)workbook\b", rb"\1document", xml)
    )
    corrupt_archive = repack(ZIP_LZMA).replace(b"\x05\x00\x5d", b"\x05\x00\xff")
    files_df = table(
        spark,
        FILES_SCHEMA,
        [
            ("good", valid_workbook),
            ("letter", text_document),
            ("damaged", corrupt_archive),
        ],
    )
    status_by_path = dict(
        collect_tuples(
            check_headers(scan_sheets(files_df, SHEETS)).select("path", "verdict")
        )
    )
    assert status_by_path == {
        "good": "ok",
        "letter": "unreadable",
        "damaged": "unreadable",
    }

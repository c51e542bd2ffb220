"""Validate uploaded workbooks and parse their sheets into balance and withdrawal rows.

The input is the table of sheet rows returned by :func:`quilate.sources.workbooks.scan_sheets`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    format_string,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    rint,
    transform,
    when,
)

from quilate.core.rows import compute_once
from quilate.functions.text import strip
from quilate.operators.balances import clean_balances, clean_withdrawals

# Required sheets and the column headers that each must start with.
HEADERS = {
    "historia": ["identificacion", "corte_mes", "saldo"],
    "retiros": ["identificacion", "fecha_retiro"],
}
SHEETS = tuple(HEADERS)

# Workbooks are combined into a single history, ordered by path and row number.
SHEET_POSITION = ("path", "row_no")


def list_cells(sheet_rows: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-empty cell."""
    return sheet_rows.select("path", "sheet", "row_no", inline("cells"))


def check_headers(sheet_rows: DataFrame) -> DataFrame:
    """Validate each sheet's headers. A workbook is ``accepted`` if all its sheets pass."""
    headers = transform(
        "cells",
        lambda cell, index: when(
            cell["col_no"] == index + 1, lower(strip(cell["text_value"]))
        ),
    )
    status = when(isnotnull("problem"), col("problem"))
    for sheet, expected in HEADERS.items():
        headers_match = F.slice(headers, 1, len(expected)) == lit(expected)
        status = status.when((col("sheet") == sheet) & headers_match, "ok")
    header_checks = sheet_rows.filter("row_no = 1").select(
        "path", "sheet", status.otherwise("bad_header").alias("verdict")
    )
    all_ok = bool_and(col("verdict") == "ok").over(Window.partitionBy("path"))
    return header_checks.withColumn("accepted", all_ok)


def clean_sheets(
    sheet_rows: DataFrame, header_checks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return cleaned balances and withdrawals, excluding workbooks that failed validation."""
    rejected_paths = header_checks.filter("verdict <> 'ok'").select("path")
    data_rows = sheet_rows.filter("row_no > 1").join(
        rejected_paths, "path", "left_anti"
    )
    cells = compute_once(data_rows, customer=_cell(1), day=_cell(2), amount=_cell(3))
    day, amount = col("day"), col("amount")
    raw = cells.select(
        *SHEET_POSITION,
        "sheet",
        _as_text(col("customer")).alias("identificacion"),
        coalesce(day["date_value"].cast("string"), _as_text(day)).alias("day"),
        amount["number_value"].alias("saldo"),
        when(amount["kind"] == "text", amount["text_value"]).alias("saldo_text"),
    )
    balances = raw.filter("sheet = 'historia'").withColumnRenamed("day", "corte_mes")
    withdrawals = raw.filter("sheet = 'retiros'").withColumnRenamed(
        "day", "fecha_retiro"
    )
    return clean_balances(balances, SHEET_POSITION), clean_withdrawals(
        withdrawals, SHEET_POSITION
    )


def _cell(col_no: int) -> Column:
    return get(F.filter("cells", lambda cell: cell["col_no"] == col_no), 0)


def _as_text(cell: Column) -> Column:
    """Return text cells unchanged, non-zero integers as strings, and null for anything else."""
    number = cell["number_value"]
    is_nonzero_integer = (number == rint(number)) & (number != 0)
    return when(cell["kind"] == "text", cell["text_value"]).when(
        is_nonzero_integer, format_string("%.0f", number)
    )

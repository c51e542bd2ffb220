"""Parse XLSX workbooks into a DataFrame of sheet rows with typed cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    floor,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quilate.core.folders import require_path
from quilate.core.parallel import repartition_if_small
from quilate.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)

_RAW_ROWS_SCHEMA = (
    "path string, sheet string, problem string, date1904 boolean, row_no int, "
    "cells array<struct<col_no: int, type: string, value: string, number_format: string>>"
)
_ROWS_PER_BATCH = 10_000

# IDs of the built-in XLSX date formats, including the East Asian ones.
_BUILT_IN_DATE_FORMATS = (
    *range(14, 18),
    22,
    *range(27, 32),
    *range(34, 37),
    *range(50, 59),
)
_FORMAT_IGNORE_PATTERN = r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].|;.*'


def read_workbook_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``.xlsx`` and ``.xlsm`` file at or below ``paths`` once, as ``(path, content)``."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.[xX][lL][sS][xXmM]"
    )
    files_df = reader.load([require_path(spark, path) for path in paths], "binaryFile")
    return files_df.select("path", "content")


def scan_sheets(workbooks_df: DataFrame, sheet_names: Sequence[str]) -> DataFrame:
    """Return ``(path, sheet, problem, row_no, cells)`` for each non-empty row of the named sheets.

    Row 1 is always emitted, and its ``problem`` reports an ``unreadable`` workbook or a
    ``missing_sheet``; a corrupt file never fails the scan. Each cell has a ``col_no``, a ``kind``
    and one of ``text_value``, ``number_value`` and ``date_value``. Formulas return cached values.
    """
    schema = StructType.fromDDL(_RAW_ROWS_SCHEMA)
    row_type = to_arrow_type(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (path, *row)
            for batch in batches
            for path, content in zip(batch["path"].to_pylist(), batch["content"])
            for row in xlsx.read_raw_rows(content.as_py(), sheet_names)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    raw_df = repartition_if_small(
        workbooks_df.select("path", "content"), "path"
    ).mapInArrow(parse_partition, schema)
    return raw_df.withColumn("cells", transform("cells", _parse_cell)).drop("date1904")


def _parse_cell(cell: Column) -> Column:
    cell_type, value = cell["type"], cell["value"]
    number_value = when(cell_type == "n", value.try_cast("double"))
    date_value = when(cell_type == "d", value.try_cast("date")).when(
        number_value.isNotNull() & _is_date_format(cell["number_format"]),
        _serial_to_date(number_value),
    )
    null = lit(None)

    def build_cell(
        kind: str, text_value: Column, number_value: Column, date_value: Column
    ) -> Column:
        return struct(
            cell["col_no"].alias("col_no"),
            lit(kind).alias("kind"),
            text_value.alias("text_value"),
            number_value.alias("number_value"),
            date_value.alias("date_value"),
        )

    boolean_text = value.isin("1", "true").cast("string")
    return (
        when(date_value.isNotNull(), build_cell("date", null, null, date_value))
        .when(number_value.isNotNull(), build_cell("number", null, number_value, null))
        .when(cell_type == "b", build_cell("boolean", boolean_text, null, null))
        .otherwise(build_cell("text", value, null, null))
    )


def _is_date_format(number_format: Column) -> Column:
    """Check whether a format shows days, months or years; ``m`` with ``h`` or ``s`` is minutes."""
    format_tokens = regexp_replace(number_format, _FORMAT_IGNORE_PATTERN, "")
    is_built_in = number_format.isin(
        [f"@{format_id}" for format_id in _BUILT_IN_DATE_FORMATS]
    )
    return is_built_in | format_tokens.rlike(r"(?i)[dy]|^[^hs]*m[^hs]*\z")


def _serial_to_date(serial: Column) -> Column:
    """Convert an Excel date serial to a date, or to null outside the years 1 to 9999.

    The 1900 date system counts a nonexistent 29 February 1900, so earlier serials are one day off.
    """
    epoch = (
        when(col("date1904"), date(1904, 1, 1))
        .when((serial > 0) & (serial < 60), date(1899, 12, 31))
        .otherwise(date(1899, 12, 30))
    )
    days = floor(serial)
    min_days, max_days = (
        date_diff(lit(bound), epoch) for bound in ("0001-01-01", "9999-12-31")
    )
    return when(days.between(min_days, max_days), date_add(epoch, days.cast("int")))

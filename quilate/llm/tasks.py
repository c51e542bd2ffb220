"""Run Python functions on Arrow batches, converting only a few rows to Python objects at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_SLICE = 512
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_VALUE = 64


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, preserving their order."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in transform(
            row for batch in batches for row in _iter_row_tuples(batch.columns)
        ):
            buffer.append(row)
            size += sum(
                len(v) if isinstance(v, (str, bytes)) else _BYTES_PER_VALUE for v in row
            )
            if size >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)


def build_row_udf(
    func_factory: Callable[[], Callable], return_type: str, *inputs: Column | str
) -> Column:
    """Build a row-wise Arrow UDF column, calling ``func_factory`` once per task for its function."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            parts = (
                batch.slice(i, _ROWS_PER_SLICE)
                for i in range(0, len(batch), _ROWS_PER_SLICE)
            )
            results = (
                list(starmap(func, _iter_row_tuples(part.flatten()))) for part in parts
            )
            yield pa.concat_arrays([pa.array(values, arrow_type) for values in results])

    return arrow_udf(compute, return_type)(struct(*inputs))


def _iter_row_tuples(columns: list[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROWS_PER_SLICE):
        yield from zip(
            *(column.slice(start, _ROWS_PER_SLICE).to_pylist() for column in columns)
        )

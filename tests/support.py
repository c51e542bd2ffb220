"""Test helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quilate.sources.tables import RAW_PHONES_SCHEMA, SCHEMAS

# Disable broadcast joins so that every operator uses its large-table code path.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NON_UTC_CONF = {"spark.sql.session.timeZone": "Asia/Kathmandu"}


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, schema, rows):
    """Create a DataFrame from tuples, padding missing trailing fields with nulls."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def read_table_rows(data_dir, table_name):
    return collect_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    arrow_result = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_result.columns)))


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.11g}"
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows):
    """Convert rows to a multiset for order-insensitive comparison.

    Doubles are rounded so that summation order does not affect equality.
    """
    if isinstance(rows, (DataFrame, pa.Table)):
        rows = collect_tuples(rows)
    return Counter(map(_normalize_value, rows))


def evaluate(spark, column_fn, values, value_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = table(spark, f"position int, value {value_type}", list(enumerate(values)))
    results = dict(
        collect_tuples(df.repartition(1).select("position", column_fn(col("value"))))
    )
    return [results[position] for position in range(len(results))]


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def create_phone_records_df(spark, records):
    """Create raw phone records with sequential IDs from ``(customer, phone, ingested_at, run_id)``."""
    rows = [
        (record_id, customer, phone, "CO", "CRM", ingested_at, run_id)
        for record_id, (customer, phone, ingested_at, run_id) in enumerate(records)
    ]
    return table(spark, RAW_PHONES_SCHEMA, rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)

"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import StructType

from quilate.core.folders import require_path

FILES_SCHEMA = "path string, content binary"
RAW_BALANCES_SCHEMA = (
    "row_no bigint, identificacion string, corte_mes string, saldo double, saldo_text string, "
    "loaded_on date"
)
RAW_WITHDRAWALS_SCHEMA = (
    "row_no bigint, identificacion string, fecha_retiro string, loaded_on date"
)
RAW_PHONES_SCHEMA = (
    "record_id bigint, customer_id string, phone string, country_code string, "
    "source_system string, ingestion_ts timestamp, run_id string"
)
PHONE_RULES_SCHEMA = (
    "rule_id bigint, rule_kind string, match_text string, outcome string"
)
CUSTOMERS_SCHEMA = "customer_id string, country_code string"
GOLD_SCHEMA = (
    "customer_id string, phone_e164 string, country_code string, phone_type string, "
    "is_primary boolean, status string, source_system string, valid_from date, valid_to date, "
    "ingestion_ts timestamp, run_id string"
)
LOOKUPS_SCHEMA = "lookup_id bigint, customer_id string, lookup_date date"
JOB_RUNS_SCHEMA = (
    "run_id string, started_ts timestamp, ended_ts timestamp, succeeded boolean, "
    "error_message string"
)
METRICS_SCHEMA = (
    "run_id string, run_ts timestamp, layer string, metric_name string, metric_value double, "
    "source_system string, notes string"
)
LINEAGE_SCHEMA = "upstream_table string, downstream_table string, transformation_applied string, run_id string"

SCHEMAS = {
    "historia": RAW_BALANCES_SCHEMA,
    "retiros": RAW_WITHDRAWALS_SCHEMA,
    "workbooks": FILES_SCHEMA,
    "site_files": FILES_SCHEMA,
    "phone_raw": RAW_PHONES_SCHEMA,
    "phone_rules": PHONE_RULES_SCHEMA,
    "customer_master": CUSTOMERS_SCHEMA,
    "phone_trusted_prior": GOLD_SCHEMA,
    "phone_lookups": LOOKUPS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "dq_metrics_history": METRICS_SCHEMA,
    "lineage_logs": LINEAGE_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(require_path(spark, path))


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the merged schema of its files, for schema validation."""
    return spark.read.option("mergeSchema", True).parquet(require_path(spark, path))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name])


def read_folders(
    spark: SparkSession,
    schema: str,
    folders: Sequence[str],
    base: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read zero or more folders into a DataFrame with exactly the schema's columns.

    Partition discovery starts at ``base``, or at the folder itself when reading a single folder.
    """
    if not folders:
        return empty_table(spark, schema)
    options = {"basePath": base} if base else {}
    df = spark.read.load(list(folders), file_format, schema, **options)
    return df.select(column_names(schema))


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).fieldNames()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return (
        spark.range(1).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )

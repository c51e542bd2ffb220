"""SparkSession builder with defaults tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs repeat the same plans in each batch or step, so keep generated code cached between them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a table with daily partitions would otherwise launch one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Late data creates many small files; a high open cost packs all the larger ones into one task.
    "spark.sql.files.openCostInBytes": "128k",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quilate", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results don't depend on these settings; any session works."""
    config = {**_DEFAULT_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        _SHUFFLE_PARTITIONS_KEY
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, 2 * sc.defaultParallelism)
    return spark

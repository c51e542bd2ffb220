"""Per-page and per-site reports for an image inlining batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    zeroifnull,
)

from quilate.core.rows import union_all
from quilate.functions.paths import site_of


def inline_report(outcomes: DataFrame) -> DataFrame:
    """List each page's inlined sources in order, and its failed sources with their last reason.

    Pages with no successes or failures are omitted. Failures are ordered by first occurrence.
    """
    per_source = (
        outcomes.filter("status <> 'skipped'")
        .repartition("path")
        .groupBy(
            "path", "status", "src", expr("CASE WHEN status = 'success' THEN pos END")
        )
        .agg(F.min("pos").alias("pos"), max_by("reason", "pos").alias("reason"))
    )
    entries = sort_array(collect_list(struct("pos", "src", "status", "reason")))
    return (
        per_source.groupBy("path")
        .agg(entries.alias("entries"))
        .selectExpr(
            "path",
            "filter(entries, e -> e.status = 'success').src AS success",
            "transform(filter(entries, e -> e.status = 'fail'), e -> struct(e.src, e.reason))"
            " AS fail",
        )
    )


def report_document(report: DataFrame) -> DataFrame:
    """Convert the report to its output format, with failures as a map from source to reason."""
    return report.withColumn("fail", map_from_entries("fail"))


def inline_summary(page_outputs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count pages found, pages written and image outcomes per site and in total (null site).

    A page counts as written if it has an ``output_path`` and no page-level failure, even if some
    of its images failed.
    """
    counters = {
        "pages_found": "count(found)",
        "pages_written": "if(count_if(pos = 0) = 0, count(output_path), 0)",
        "images_inlined": "count_if(status = 'success')",
        "images_failed": "count_if(status = 'fail' AND pos > 0)",
        "images_skipped": "count_if(status = 'skipped')",
    }
    sums = [zeroifnull(F.sum(name)).alias(name) for name in counters]
    per_site = (
        union_all([page_outputs.withColumn("found", lit(True)), outcomes])
        .groupBy("path")
        .agg(*(expr(counter).alias(name) for name, counter in counters.items()))
        .groupBy(site_of("path").alias("site"))
        .agg(*sums)
    )
    return union_all([per_site, per_site.agg(*sums)])

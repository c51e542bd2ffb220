"""Queries that find HTML pages in a file tree, inline their images and report the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quilate.core.scratch import materialize, scratch_path
from quilate.operators import images, page_reports, pages
from quilate.plans import page_jobs
from quilate.sources.tables import read_table

REQUESTS = ("/sites", "/sites/portal", "/archive", "/sites/comun/marca.png", "/missing")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_files")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.find_pages(_files(spark, data_dir))


def html_inline_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full image inlining job, write the pages and report, and return the pages."""
    root = scratch_path(spark, "inlining")
    return page_jobs.inline_pages(
        _files(spark, data_dir),
        f"{root}/site",
        f"{root}/batch",
        report_path=f"{root}/report",
    ).pages


def html_find_files(
    spark: SparkSession, data_dir: str, requests: Sequence[str] = REQUESTS
) -> DataFrame:
    """Return the path and size of each distinct page in the requested files and directories."""
    matched_pages = page_jobs.find_requested_pages(_files(spark, data_dir), requests)
    return matched_pages.selectExpr("path", "bigint(length(content)) AS size_bytes")


def html_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each page as UTF-8, falling back to Latin-1."""
    return pages.decode_pages(_pages(spark, data_dir))


def html_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each page's HTML tags to a canonical form."""
    return pages.normalize_pages(html_decode(spark, data_dir))


def html_output_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page an unused output path in the same directory."""
    return pages.assign_output_paths(_pages(spark, data_dir), _files(spark, data_dir))


def img_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each image tag's source, source type and resolved file path."""
    return images.extract_img_refs(_pages(spark, data_dir)).select(*images.REF_COLUMNS)


def img_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each image tag can be inlined, with the failure reason if not."""
    return images.img_outcomes(_pages(spark, data_dir), _files(spark, data_dir))


def asset_data_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each asset as a base64 data URI."""
    return images.asset_data_uris(_files(spark, data_dir))


def asset_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify assets as used, unused or missing, with the bytes that inlining each would add."""
    return images.asset_usage(img_refs(spark, data_dir), _files(spark, data_dir))


def inline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a JSON report of the inlined and failed images for each page."""
    report = materialize(
        page_reports.inline_report(img_outcomes(spark, data_dir)), "report"
    )
    page_jobs.save_report(report, scratch_path(spark, "report"))
    return report


def inline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pages and image outcomes per site and overall, without rewriting any page."""
    output_paths = html_output_paths(spark, data_dir)
    return page_reports.inline_summary(output_paths, img_outcomes(spark, data_dir))

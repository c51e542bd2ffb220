"""Jobs that inline local images into HTML pages, write self-contained copies and report results."""

from __future__ import annotations

import hashlib
import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, inline, lit

from quilate.core.folders import ReadOnlyPath, NumberedFolders, write_marker
from quilate.core.rows import union_all
from quilate.core.scratch import materialize, get_scratch_root
from quilate.errors import ConfigurationError, MissingInputError
from quilate.operators import images, page_reports
from quilate.operators.pages import files_under, find_pages, find_invalid_requests
from quilate.sources.file_tree import (
    create_files,
    list_entries,
    list_files,
    create_paths_df,
    read_files,
)
from quilate.sources.sinks import write_version
from quilate.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Marker files that record which batch owns a work folder and that all its pages were attempted.
_CLAIM, _FINISHED = "_requests-", "_finished"


@dataclass(frozen=True)
class InliningReport:
    """The results of an inlining run."""

    pages: DataFrame
    outcomes: DataFrame
    found: int
    written: int
    report_folder: str | None


def find_requested_pages(files: DataFrame, requests: Sequence[str] | None) -> DataFrame:
    """Return the pages at or under the requested paths, warning about each invalid request."""
    if requests is not None:
        for request, reason in find_invalid_requests(files, requests).items():
            log.warning("%s %s", request, reason)
    return find_pages(files, requests)


def read_site(
    spark: SparkSession,
    requests: Sequence[str],
    asset_folders: Sequence[str] = (),
    root: str = "/",
) -> DataFrame:
    """Load the files needed to inline images for the requested files and folders.

    A page may embed files under a requested folder, the parent folder of a requested file or one
    of the ``asset_folders``. Any other path is flagged as ``refused`` without being accessed. Only
    the requested pages and their images are read. Sibling files are listed by path only, to
    prevent output name collisions.
    """
    locations = {
        path: ReadOnlyPath(spark, root.rstrip("/") + path) for path in requests
    }
    parents = [
        posixpath.dirname(path)
        for path, location in locations.items()
        if location.is_file()
    ]
    requested = list_files(create_paths_df(spark, requests), root)
    pages = materialize(read_files(find_pages(requested), root), "pages")

    image_paths = (
        images.extract_img_refs(pages)
        .selectExpr("resolved_path AS path")
        .dropna()
        .distinct()
    )
    image_paths = materialize(image_paths, "targets")
    allowed = files_under(image_paths, [*requests, *parents, *asset_folders])
    refused = image_paths.subtract(allowed).withColumn("refused", lit(True))
    entries = list_entries(allowed.union(create_paths_df(spark, parents)), root)
    existing = requested.union(
        entries.filter("NOT is_folder").select("path")
    ).distinct()
    other_files = existing.join(pages, "path", "left_anti")
    assets = materialize(
        read_files(other_files.join(allowed, "path", "left_semi"), root), "assets"
    )
    return union_all(
        [pages, assets, other_files.join(allowed, "path", "left_anti"), refused]
    )


def save_report(report: DataFrame, path: str) -> str:
    """Write the report as UTF-8 JSON, one line per page, and return its folder."""
    return write_version(page_reports.report_document(report), path, "json")


def open_work_dir(
    spark: SparkSession, output_root: str, requests: Sequence[str]
) -> str:
    """Return a shared ``work_dir`` for the requests, reusing their unfinished batch if any."""
    name = f"quilate-inlining-{_batch_id(spark, output_root, requests)}"
    batches = NumberedFolders(spark, f"{get_scratch_root(spark)}/{name}", "batch")
    latest = max(batches.numbers(), default=1)
    is_finished = ReadOnlyPath(spark, f"{batches.folder(latest)}/{_FINISHED}").exists()
    return batches.folder(latest + 1 if is_finished else latest)


def inline_pages(
    files: DataFrame,
    output_root: str,
    work_dir: str,
    requests: Sequence[str] | None = None,
    report_path: str | None = None,
    max_page_bytes: int = images.MAX_PAGE_BYTES,
) -> InliningReport:
    """Run the inlining job on the requested files and folders of a ``(path, content)`` table.

    Each page's copy is written to its output path under ``output_root``. Pages that are too large
    or can't be read or written are reported without failing the job. Malformed markup is passed
    through as text.

    Output paths and contents are checkpointed in ``work_dir`` before any page is written. A restart
    with the same ``work_dir`` resumes that batch instead of treating its earlier outputs as name
    collisions. Reusing it with different requests or another ``output_root`` raises an error.
    """
    spark = files.sparkSession
    checkpoint = VersionedTable(spark, work_dir, images.REWRITTEN_PAGES_SCHEMA)
    batch_marker = f"{_CLAIM}{_batch_id(spark, output_root, requests)}"
    if set(ReadOnlyPath(spark, work_dir).find(f"{_CLAIM}*")) - {batch_marker}:
        raise ConfigurationError(
            f"{work_dir} holds the batch of other requests or outputs"
        )
    if checkpoint.versions():
        log.info("resuming the batch in %s", work_dir)
    else:
        requested_pages = find_requested_pages(files, requests)
        if requested_pages.isEmpty():
            raise MissingInputError("no HTML file was found in the requested paths")
        write_marker(spark, f"{work_dir}/{batch_marker}")
        checkpoint.publish(images.inline_images(requested_pages, files, max_page_bytes))
    pages = checkpoint.read()

    write_results = _write_pages(pages, output_root)
    failure = images.page_failure(
        images.WRITE_KEY, concat(lit(images.WRITE_FAILED_REASON), "error")
    )
    outcomes = pages.select("path", inline("outcomes")).unionByName(
        write_results.filter("error IS NOT NULL").select("path", inline(array(failure)))
    )
    report_folder = None
    if report_path:
        report_folder = save_report(page_reports.inline_report(outcomes), report_path)
    found_count = pages.count()
    written_count = write_results.filter("error IS NULL").count()
    write_marker(spark, f"{work_dir}/{_FINISHED}")
    log.info("wrote %d of %d pages", written_count, found_count)
    return InliningReport(
        pages.drop("outcomes"), outcomes, found_count, written_count, report_folder
    )


def _batch_id(
    spark: SparkSession, output_root: str, requests: Sequence[str] | None
) -> str:
    key_parts = [ReadOnlyPath(spark, output_root).uri, *sorted(set(requests or ["/"]))]
    return hashlib.sha256("\0".join(key_parts).encode()).hexdigest()[:32]


def _write_pages(pages: DataFrame, output_root: str) -> DataFrame:
    """Write the readable pages and return each page's ``path`` and ``error``, if any."""
    output_files = pages.filter("output_path IS NOT NULL").selectExpr(
        "path AS page", "output_path AS path", "binary(html) AS content"
    )
    results = create_files(output_files, output_root).selectExpr(
        "page AS path", "error"
    )
    name_collisions = pages.filter("output_path IS NULL AND html IS NOT NULL")
    return results.union(
        name_collisions.selectExpr("path", "'every output name is taken' AS error")
    )

"""Inline images in HTML pages by joining their ``img`` tags to a table of files.

Tags are validated using only file paths and sizes. Image content is then shuffled (never broadcast)
once per page that embeds it, and encoded after the join. Any file in the table can be embedded;
files outside it cannot. An optional ``refused`` column flags disallowed paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exists,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from quilate.core.parallel import repartition_if_small
from quilate.core.rows import compute_once
from quilate.core.scratch import materialize_if_large, materialize_with_metric
from quilate.core.skew import salted_join, skew_safe_join
from quilate.functions import markup
from quilate.functions.media import base64_length, data_uri, media_type
from quilate.functions.paths import classify_src, is_page, resolve_path, src_path
from quilate.operators.pages import decode_pages, assign_output_paths

# Placeholder report keys for failures with no image source, followed by the failure reasons.
NO_SRC_KEY = "(empty)"
READ_KEY = "(file read)"
WRITE_KEY = "(file write)"
NO_SRC_REASON = "Image tag has no src attribute"
REMOTE_URL_REASON = "Remote URLs cannot be inlined"
NOT_FOUND_REASON = "File not found: "
PATH_NOT_ALLOWED_REASON = "Outside the folders that images may come from: "
UNREADABLE_IMAGE_REASON = "Encoding failed: no content"
UNREADABLE_PAGE_REASON = "Could not read HTML file: no content"
WRITE_FAILED_REASON = "Could not write output: "

# A rewritten page is a single value, and a task holds several copies in memory while building it.
MAX_PAGE_BYTES = 256 << 20

REF_COLUMNS = ("path", "pos", "src", "src_class", "resolved_path")
OUTCOME_FIELDS = ("pos", "src", "status", "reason")
REWRITTEN_PAGES_SCHEMA = (
    "path string, output_path string, html string, inlined bigint, failed bigint, "
    "outcomes array<struct<pos: int, src: string, status: string, reason: string>>"
)


def extract_img_refs(pages: DataFrame) -> DataFrame:
    """Return one row per ``img`` tag: 1-based position, source, class and resolved local path.

    The original ``tag`` and a ``blank_tag`` with its source cleared are included for rewriting.
    """
    tags = decode_pages(repartition_if_small(pages, "path")).select(
        "path", posexplode(markup.img_tags("html")).alias("index", "tag")
    )
    parsed = compute_once(tags, attributes=markup.tag_attributes(col("tag")))
    sources = compute_once(parsed, src=markup.image_source("attributes"))
    src, src_class = col("src"), col("src_class")
    resolved = compute_once(
        sources.withColumns({"pos": col("index") + 1, "src_class": classify_src(src)}),
        resolved_path=when(
            src_class == "local", resolve_path(col("path"), src_path(src))
        ),
    )
    blank_tag = markup.without_source(col("tag"), "attributes")
    return resolved.select(*REF_COLUMNS, "tag", blank_tag.alias("blank_tag"))


def asset_data_uris(files: DataFrame) -> DataFrame:
    """Encode each readable non-page file as a data URI, inferring the MIME type from its name."""
    assets = files.filter(~is_page(col("path")) & isnotnull("content"))
    return assets.withColumn("mime", media_type("path")).select(
        "path",
        "mime",
        length("content").cast("long").alias("size_bytes"),
        data_uri(col("mime"), "content").alias("data_uri"),
    )


def _validate_img_refs(refs: DataFrame, files: DataFrame) -> DataFrame:
    """Add each tag's ``status``, ``reason`` and, if its file is readable, ``size_bytes``."""
    refused_expr = "refused" if "refused" in files.columns else "false AS refused"
    file_metadata = files.selectExpr(
        "path AS resolved_path",
        "content IS NOT NULL AS readable",
        "length(content) AS size_bytes",
        refused_expr,
    )
    joined = skew_safe_join(
        refs, file_metadata, ["resolved_path"], "left", spread_by=["path", "pos"]
    )
    src_class = col("src_class")
    is_readable = col("readable")
    is_empty = src_class == "empty"
    is_data_uri = src_class == "data"
    return joined.withColumns(
        {
            "src": when(is_empty, NO_SRC_KEY).otherwise(col("src")),
            "status": when(is_data_uri, "skipped")
            .when(is_readable, "success")
            .otherwise("fail"),
            "reason": when(is_data_uri | is_readable, None)
            .when(is_empty, NO_SRC_REASON)
            .when(src_class == "remote", REMOTE_URL_REASON)
            .when(col("refused"), concat(lit(PATH_NOT_ALLOWED_REASON), "resolved_path"))
            .when(is_readable.isNull(), concat(lit(NOT_FOUND_REASON), "resolved_path"))
            .otherwise(UNREADABLE_IMAGE_REASON),
        }
    )


def page_failure(key: str, reason: Column) -> Column:
    """Build a page-level failure outcome. Position 0 sorts it before the image outcomes."""
    values = (lit(0), lit(key), lit("fail"), reason)
    return struct(*(value.alias(name) for name, value in zip(OUTCOME_FIELDS, values)))


def img_outcomes(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return each ``img`` tag's inlining status and reason, plus one row per unreadable page."""
    refs = materialize_if_large(extract_img_refs(pages).select(*REF_COLUMNS), "tags")
    read_errors = pages.filter("content IS NULL").select(
        "path", inline(array(page_failure(READ_KEY, lit(UNREADABLE_PAGE_REASON))))
    )
    return (
        _validate_img_refs(refs, files)
        .select("path", *OUTCOME_FIELDS)
        .unionByName(read_errors)
    )


def inline_images(
    pages: DataFrame, files: DataFrame, max_page_bytes: int = MAX_PAGE_BYTES
) -> DataFrame:
    """Embed each page's local images, leaving the rest of the HTML unchanged.

    Returns one row per page: ``path``, an unused ``output_path``, the new ``html``, the ``inlined``
    and ``failed`` counts, and the detailed ``outcomes``. A page that is unreadable, or whose images
    would add more than ``max_page_bytes``, gets a failure outcome and null HTML and output path.
    """
    refs = materialize_if_large(extract_img_refs(pages), "tags")
    return rewrite_pages(
        pages, refs, files, assign_output_paths(pages, files), max_page_bytes
    )


def rewrite_pages(
    pages: DataFrame,
    refs: DataFrame,
    files: DataFrame,
    output_paths: DataFrame,
    max_page_bytes: int = MAX_PAGE_BYTES,
) -> DataFrame:
    """Like :func:`inline_images`, with precomputed :func:`extract_img_refs` and output paths."""
    image_struct = struct(
        struct(*OUTCOME_FIELDS).alias("outcome"),
        expr("if(readable, blank_tag, tag) AS tag"),
        expr("if(readable, resolved_path, NULL) AS file"),
    )
    added_bytes = base64_length(col("size_bytes")) * markup.count_empty_sources(
        "blank_tag"
    )
    validated_refs = _validate_img_refs(refs, files)
    per_page = validated_refs.groupBy("path").agg(
        sort_array(collect_list(image_struct)).alias("images"),
        F.sum(added_bytes).alias("added_bytes"),
    )
    embeds_page = bool_or(exists("images.file", is_page))
    per_page, has_embedded_pages = materialize_with_metric(
        per_page, embeds_page, "images"
    )
    is_too_large = col("added_bytes") > max_page_bytes
    page_files = per_page.filter(~is_too_large).selectExpr(
        "path", "explode(array_distinct(array_compact(images.file))) AS file"
    )
    readable_files = files.filter("content IS NOT NULL").selectExpr(
        "path AS file", "content"
    )
    if not has_embedded_pages:
        readable_files = readable_files.filter(~is_page(col("file")))
    contents = (
        salted_join(page_files, readable_files, ["file"], "inner", spread_by=["path"])
        .groupBy("path")
        .agg(expr("map_from_entries(collect_list(struct(file, content))) AS contents"))
    )

    def render_img_tag(image: Column) -> Column:
        uri = data_uri(
            media_type(image["file"]), try_element_at("contents", image["file"])
        )
        return coalesce(markup.with_source(image["tag"], uri), image["tag"])

    html = col("html")
    size_error = format_string(
        f"{WRITE_FAILED_REASON}its images would add %d bytes", "added_bytes"
    )
    failure = when(
        html.isNull(), array(page_failure(READ_KEY, lit(UNREADABLE_PAGE_REASON)))
    ).when(is_too_large, array(page_failure(WRITE_KEY, size_error)))
    rewritten = markup.replace_img_tags(html, transform("images", render_img_tag))
    return (
        decode_pages(pages)
        .join(per_page.hint("merge"), "path", "left")
        .join(output_paths.hint("merge"), "path", "left")
        .join(contents.hint("merge"), "path", "left")
        .withColumn("outcomes", coalesce(failure, "images.outcome", array()))
        .select(
            "path",
            when(failure.isNull(), col("output_path")).alias("output_path"),
            when(isnotnull("contents"), rewritten)
            .when(failure.isNull(), html)
            .alias("html"),
            count_outcomes("success").alias("inlined"),
            count_outcomes("fail").alias("failed"),
            "outcomes",
        )
    )


def count_outcomes(status: str) -> Column:
    """Count a page's ``outcomes`` with the given status."""
    return size(F.filter("outcomes", lambda outcome: outcome["status"] == status)).cast(
        "long"
    )


def asset_usage(refs: DataFrame, files: DataFrame) -> DataFrame:
    """Return each asset's tag and page counts, state, and the bytes inlining it would add."""
    ref_counts = (
        refs.filter("resolved_path IS NOT NULL")
        .groupBy(col("resolved_path").alias("asset_path"))
        .agg(count("*").alias("tags"), count_distinct("path").alias("pages"))
    )
    file_metadata = files.selectExpr(
        "path AS asset_path", "true AS stored", "bigint(length(content)) AS size_bytes"
    )
    state = (
        when(isnull("stored"), "missing")
        .when(isnull("size_bytes"), "unreadable")
        .when(isnull("tags"), "unused")
        .otherwise("used")
    )
    payload_bytes = col("tags") * base64_length(col("size_bytes"))
    return (
        ref_counts.join(file_metadata, "asset_path", "full")
        .filter(isnotnull("tags") | ~is_page(col("asset_path")))
        .select(
            "asset_path",
            state.alias("state"),
            zeroifnull("tags").alias("tags"),
            zeroifnull("pages").alias("pages"),
            "size_bytes",
            zeroifnull(payload_bytes).alias("payload_bytes"),
        )
    )

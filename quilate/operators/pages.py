"""Find, decode and assign output paths to HTML pages in a ``(path, content)`` file table."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from quilate.functions.markup import normalize_html
from quilate.functions.media import decode_text, text_encoding
from quilate.functions.paths import PAGE_ENDING, is_page

# The output for x.html is x_ok.html or, if that exists, x_ok_2.html and so on up to x_ok_999.html.
OUTPUT_SUFFIX = "_ok"
MAX_OUTPUT_NUMBER = 999

_OUTPUT_NAME_PATTERN = rf"{OUTPUT_SUFFIX}(?:_([2-9]|[1-9]\d+))?({PAGE_ENDING})\z"


def _with_requests(files: DataFrame, requested_paths: Sequence[str]) -> DataFrame:
    """Return the requested files, each with the ``requests`` matching it or a parent directory."""
    names = sorted({requested_path.rstrip("/") for requested_path in requested_paths})
    path = col("path")

    def matches_path(name: Column) -> Column:
        return (path == name) | path.startswith(concat(name, lit("/")))

    # The common-prefix filter can be pushed down and evaluated against Parquet statistics.
    candidates = files.filter(path.startswith(commonprefix(names)))
    matching_requests = F.filter(lit(names).cast("array<string>"), matches_path)
    return candidates.withColumn("requests", matching_requests).filter(
        "size(requests) > 0"
    )


def files_under(files: DataFrame, requested_paths: Sequence[str]) -> DataFrame:
    """Return each file at or below the requested paths once, matching whole path segments only."""
    return _with_requests(files, requested_paths).drop("requests")


def find_pages(
    files: DataFrame, requested_paths: Sequence[str] | None = None
) -> DataFrame:
    """Return each page at or below ``requested_paths`` once, or all pages if it is ``None``."""
    selected = files if requested_paths is None else files_under(files, requested_paths)
    return selected.filter(is_page(col("path")))


def find_invalid_requests(files: DataFrame, paths: Sequence[str]) -> dict[str, str]:
    """Return an error message for each requested path that is missing or is a non-HTML file."""
    selected = _with_requests(files, paths).select(
        "path", explode("requests").alias("name")
    )
    is_non_html_file = expr("path = name") & ~is_page(col("path"))
    non_html_by_path = dict(
        selected.groupBy("name").agg(bool_or(is_non_html_file)).collect()
    )
    errors = {}
    for path in paths:
        if path.rstrip("/") not in non_html_by_path:
            errors[path] = "does not exist"
        elif non_html_by_path[path.rstrip("/")]:
            errors[path] = "is not an HTML file"
    return errors


def decode_pages(pages: DataFrame) -> DataFrame:
    """Decode to ``(path, encoding, html)``, as UTF-8 if the whole file is valid, else Latin-1."""
    content = col("content")
    return pages.select(
        "path",
        text_encoding(content).alias("encoding"),
        decode_text(content).alias("html"),
    )


def normalize_pages(decoded: DataFrame) -> DataFrame:
    """Return ``(path, html)`` with tags in canonical form and the content unchanged."""
    return decoded.select("path", normalize_html("html").alias("html"))


def assign_output_paths(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each page its first unused output path, or null if none is available."""
    return resolve_available_paths(pages, find_used_output_numbers(files))


def find_used_output_numbers(files: DataFrame) -> DataFrame:
    """Collect the suffix numbers of existing outputs into ``taken`` for each source ``path``."""
    number = regexp_extract("path", _OUTPUT_NAME_PATTERN, 1)
    return (
        files.filter(col("path").rlike(_OUTPUT_NAME_PATTERN))
        .select(
            regexp_replace("path", _OUTPUT_NAME_PATTERN, "$2").alias("path"),
            when(number == "", 1).otherwise(number.try_cast("int")).alias("number"),
        )
        .filter(col("number") <= MAX_OUTPUT_NUMBER)
        .groupBy("path")
        .agg(collect_set("number").alias("taken"))
    )


def resolve_available_paths(pages: DataFrame, used_numbers: DataFrame) -> DataFrame:
    """Like :func:`assign_output_paths`, given the result of :func:`find_used_output_numbers`."""
    number = expr(
        "if(taken IS NULL, 1, array_except(sequence(1, size(taken) + 1), taken)[0])"
    )
    suffix = when(number == 1, OUTPUT_SUFFIX).when(
        number <= MAX_OUTPUT_NUMBER, concat(lit(f"{OUTPUT_SUFFIX}_"), number)
    )
    ext_pattern = rf"{PAGE_ENDING}\z"
    output_path = concat(
        regexp_replace("path", ext_pattern, ""),
        suffix,
        regexp_extract("path", ext_pattern, 0),
    )
    with_used_numbers = pages.select("path").join(used_numbers, "path", "left")
    return with_used_numbers.select("path", output_path.alias("output_path"))

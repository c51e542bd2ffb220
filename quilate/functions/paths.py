"""String operations on file paths and image sources, with no file system access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)

PAGE_ENDING = r"\.(?i:html?)"


def is_page(path: Column) -> Column:
    """Check whether the path ends in ``.html`` or ``.htm``, ignoring case."""
    return path.rlike(rf"{PAGE_ENDING}\z")


def site_of(path: Column | str) -> Column:
    """Return the first two segments of an absolute path, such as ``/sites/portal``."""
    return substring_index(path, "/", 3)


def classify_src(src: Column) -> Column:
    """Classify a trimmed image source as ``empty``, ``data``, ``remote`` or ``local``."""
    return (
        when(src == "", "empty")
        .when(src.rlike("^(?i)data:"), "data")
        .when(src.rlike("^(?i)https?://"), "remote")
        .otherwise("local")
    )


def src_path(src: Column) -> Column:
    """Extract the path from a local image source, dropping any ``file://``, query or fragment."""
    return regexp_extract(src, "^(?i:file://)?([^#?]*)", 1)


def resolve_path(page_path: Column, path: Column) -> Column:
    """Resolve ``path`` against the page's directory to an absolute path without ``.`` or ``..``."""
    page_dir = regexp_extract(page_path, "(?s)^.*/", 0)
    absolute_path = when(path.startswith("/"), path).otherwise(concat(page_dir, path))

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
            .otherwise(array_append(acc, segment))
        )

    segments = aggregate(
        split(absolute_path, "/"), array().cast("array<string>"), apply_segment
    )
    return concat(lit("/"), array_join(segments, "/"))

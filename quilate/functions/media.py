"""Converting binary file content to decoded text and base64 data URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    ceil,
    coalesce,
    concat,
    create_map,
    decode,
    is_valid_utf8,
    lit,
    lower,
    regexp_extract,
    replace,
    try_element_at,
    try_validate_utf8,
    when,
)

# Media types of common web image formats, by file extension.
MEDIA_TYPES = {
    "png": "image/png",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "gif": "image/gif",
    "svg": "image/svg+xml",
    "webp": "image/webp",
    "bmp": "image/bmp",
    "ico": "image/vnd.microsoft.icon",
}
UNKNOWN_MEDIA_TYPE = "application/octet-stream"


def text_encoding(content: Column) -> Column:
    """Return ``utf-8`` if the content is strictly valid UTF-8, else ``latin-1``; null for null input."""
    is_utf8 = is_valid_utf8(content.cast("string"))
    return when(is_utf8, "utf-8").when(content.isNotNull(), "latin-1")


def decode_text(content: Column) -> Column:
    """Decode the bytes using the encoding that :func:`text_encoding` detects."""
    return coalesce(
        try_validate_utf8(content.cast("string")), decode(content, "ISO-8859-1")
    )


def media_type(path: Column | str) -> Column:
    """Look up the media type for a file's extension, ignoring case."""
    extension = lower(regexp_extract(path, r"\.([A-Za-z]++)\z", 1))
    media_type_map = create_map(
        *(lit(text) for entry in MEDIA_TYPES.items() for text in entry)
    )
    return coalesce(try_element_at(media_type_map, extension), lit(UNKNOWN_MEDIA_TYPE))


def data_uri(mime: Column, content: Column | str) -> Column:
    """Build ``data:<mime>;base64,<payload>``, without the line breaks that Spark's base64 inserts."""
    payload = replace(base64(content), lit("\r\n"))
    return concat(lit("data:"), mime, lit(";base64,"), payload)


def base64_length(size_bytes: Column) -> Column:
    """Return the padded base64 length for an input of ``size_bytes`` bytes."""
    return ceil(size_bytes / 3) * 4

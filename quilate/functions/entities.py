"""Escaping and unescaping of HTML attribute values."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    decode,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

# The characters that are escaped in attribute values. The ampersand must come first.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

# Spark map lookups are linear scans, so the most common entity names go first.
_COMMON_NAMES = ("amp;", "quot;", "lt;", "gt;", "apos;", "nbsp;")
_NAMED = json.dumps({f"&{name}": html5[name] for name in (*_COMMON_NAMES, *html5)})

# Legacy entities need no semicolon, unless they look like part of a URL query, as in "&copy=1".
_BARE_NAMES = "|".join(name for name in html5 if not name.endswith(";"))
_ENTITY_OR_TEXT = (
    r"[^&]++|&#\d++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}++;"
    rf"|&(?:{_BARE_NAMES})(?![=\p{{Alnum}}])|&"
)

# HTML interprets codes 128 to 159 as Windows-1252 rather than as control characters.
_WINDOWS_1252 = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)


def escape_attribute_value(value: Column) -> Column:
    """Escape text for use in a double-quoted attribute value."""
    for character, entity in ESCAPES.items():
        value = replace(value, lit(character), lit(entity))
    return value


def unescape_value(value: Column) -> Column:
    """Decode the named and numeric entities in an attribute value, as a browser would."""
    entity_map = from_json(lit(_NAMED), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(token.like("&_%"), coalesce(try_element_at(entity_map, token), token))
            .otherwise(token)
        )

    tokens = transform(regexp_extract_all(value, lit(_ENTITY_OR_TEXT), 0), decode_token)
    return when(value.contains("&"), array_join(tokens, "")).otherwise(value)


def _decode_numeric_entity(entity: Column) -> Column:
    parsed_hex = conv(
        regexp_extract(entity, r"^&#[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
    )
    code = coalesce(parsed_hex, regexp_extract(entity, r"^&#(\d+)", 1)).try_cast("int")
    is_valid_code = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    utf32 = unhex(format_string("0000FEFF%08X", code))
    return (
        when(code.between(128, 159), substr(lit(_WINDOWS_1252), code - 127, lit(1)))
        .when(is_valid_code, decode(utf32, "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )

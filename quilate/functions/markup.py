"""Extracting and normalizing HTML tags with Spark's regular expressions.

The patterns tokenize a page from the start, so nothing inside a comment, a script, a style sheet
or an attribute value is mistaken for a tag. A ``<`` that doesn't start a complete tag is treated
as text and parsing resumes at the next character, while an unterminated comment consumes the rest
of the page. Every repetition is possessive, which prevents stack overflows regardless of page
length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from quilate.functions.entities import escape_attribute_value, unescape_value
from quilate.functions.text import strip

_SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_SPACE}/>])"
_TAG_OPENING = rf"</?[A-Za-z][^{_SPACE}/>]*+"

_ATTRIBUTE_NAME = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+"
_EQUALS = rf"[{_SPACE}/]*+=[{_SPACE}]*+"
_VALUE = rf"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^{_SPACE}>]*+)"""
_ATTRIBUTE = rf"{_ATTRIBUTE_NAME}(?:{_EQUALS}{_VALUE}|(?!{_EQUALS}))"
_ATTRIBUTES = rf"(?:[{_SPACE}]++|/(?!>)|{_ATTRIBUTE})*+"

_TEXT = r"[^<]++"
_TAG = rf"{_TAG_OPENING}{_ATTRIBUTES}/?>"
_IMG_TAG = rf"<(?i:img){_NAME_END}{_ATTRIBUTES}/?>"

# A tag that opens among an unterminated tag's valueless attributes parses the same way, so it is also
# unterminated. Skipping those doesn't change the result, but avoids rescanning to the end for each.
_LITERAL_LT = r"<(?![!?/])"
_BARE_NAME = rf"(?:[^{_SPACE}/<>=]|{_LITERAL_LT})++(?![^{_SPACE}/])(?!{_EQUALS})"
_TAGLESS_VALUE = rf"""(?:"[^"<]*+"|'[^'<]*+'|(?!["'])[^{_SPACE}<>]*+(?!<))"""
_UNFINISHED_TAG = (
    rf"</?[A-Za-z][^>]*+\z|</?[A-Za-z](?:[^{_SPACE}/<>]|{_LITERAL_LT})*+"
    rf"(?:[{_SPACE}/]++|{_BARE_NAME}|[^{_SPACE}/<>=]++{_EQUALS}{_TAGLESS_VALUE})*+"
)

_COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)"
_DECLARATION = r"<[!?][^>]*+>?"
_TAG_WITH_RAW_TEXT = "|".join(
    rf"<(?i:{name}){_NAME_END}{_ATTRIBUTES}>(?:{_TEXT}|<(?!/(?i:{name}){_NAME_END}))*+"
    for name in ("script", "style")
)
_TOKEN = f"(?>{_TEXT}|{_TAG_WITH_RAW_TEXT}|{_TAG}|{_UNFINISHED_TAG}|{_COMMENT}|{_DECLARATION}|<)"

_UP_TO_NEXT_IMG = rf"(?s)(?!\z)((?:(?!{_IMG_TAG}){_TOKEN})*+)({_IMG_TAG})?"

# Most tags are already canonical, so they are skipped along with the text instead of being parsed.
_PLAIN_NAME = r"[a-z][a-z0-9-]*+"
_CANONICAL_TAG = (
    rf"</{_PLAIN_NAME}>"
    rf"""|<(?!script|style){_PLAIN_NAME}(?: {_PLAIN_NAME}(?:="[^&<>"']*+")?+)*+(?: /)?>"""
)
_TOKEN_AND_CANONICAL_REST = rf"(?s){_TOKEN}(?:{_TEXT}|{_CANONICAL_TAG})*+"


def img_tags(html: Column | str) -> Column:
    """Extract the page's ``img`` start tags verbatim, in document order."""
    return array_remove(regexp_extract_all(html, lit(_UP_TO_NEXT_IMG), 2), "")


def replace_img_tags(html: Column | str, tags: Column | str) -> Column:
    """Replace the n-th ``img`` tag with the n-th element of ``tags``, which needs one per tag."""
    segments = regexp_extract_all(html, lit(_UP_TO_NEXT_IMG), 1)
    return array_join(
        zip_with(segments, tags, lambda text, tag: concat_ws("", text, tag)), ""
    )


def tag_attributes(tag: Column) -> Column:
    """Parse a start tag's attributes into structs of lower-case ``name`` and decoded ``value``.

    Order and duplicate names are preserved. An attribute without ``=`` has a null value.
    """

    def parse_attribute(attribute: Column) -> Column:
        assignment = f"^{_ATTRIBUTE_NAME}{_EQUALS}"
        value = regexp_extract(attribute, rf"""(?s){assignment}(["']?)(.*)\1\z""", 2)
        return struct(
            lower(regexp_extract(attribute, f"^{_ATTRIBUTE_NAME}", 0)).alias("name"),
            when(attribute.rlike(assignment), unescape_value(value)).alias("value"),
        )

    attribute_text = regexp_replace(tag, f"^{_TAG_OPENING}", "")
    return transform(
        regexp_extract_all(attribute_text, lit(_ATTRIBUTE), 0), parse_attribute
    )


def image_source(attributes: Column | str) -> Column:
    """Return the trimmed value of the last ``src`` attribute; empty if there is none."""
    sources = F.filter(attributes, lambda a: a["name"] == "src")
    return coalesce(strip(try_element_at(sources, lit(-1))["value"]), lit(""))


def without_source(tag: Column, attributes: Column | str) -> Column:
    """Build a canonical ``img`` tag with every ``src`` empty, as a template for :func:`with_source`."""
    template_attributes = transform(
        attributes,
        lambda a: when(a["name"] == "src", a.withField("value", lit(""))).otherwise(a),
    )
    return serialize_tag(tag, template_attributes)


def count_empty_sources(tag_template: Column | str) -> Column:
    """Count the empty ``src`` attributes that :func:`with_source` fills with the URI."""
    return regexp_count(tag_template, lit(' src=""'))


def with_source(tag_template: Column | str, uri: Column | str) -> Column:
    """Fill each empty ``src`` with a URI. The URI is never scanned and must not need escaping."""
    return replace(tag_template, lit(' src=""'), concat(lit(' src="'), uri, lit('"')))


def serialize_tag(tag: Column, attributes: Column) -> Column:
    """Serialize a tag in canonical form, with the given attributes if it is a start tag."""

    def serialize_attribute(attribute: Column) -> Column:
        assignment = concat(
            lit('="'), escape_attribute_value(attribute["value"]), lit('"')
        )
        return concat_ws("", lit(" "), attribute["name"], assignment)

    is_self_closing = tag.rlike(f"^{_TAG_OPENING}{_ATTRIBUTES}/>")
    body = concat_ws(
        "", transform(attributes, serialize_attribute), when(is_self_closing, " /")
    )
    opening = lower(regexp_extract(tag, f"^{_TAG_OPENING}", 0))
    return concat_ws("", opening, when(~tag.startswith("</"), body), lit(">"))


def normalize_html(html: Column | str) -> Column:
    """Rewrite every tag in canonical form, leaving all other characters unchanged.

    Names become lower-case, values are double-quoted and escaped, and a self-closing tag ends in
    `` />``.
    """

    def split_leading_tag(segment: Column) -> Column:
        return struct(
            regexp_extract(segment, f"^{_TAG}", 0).alias("tag"),
            regexp_replace(segment, f"^{_TAG}", "").alias("rest"),
        )

    def normalize_segment(segment: Column) -> Column:
        tag = segment["tag"]
        canonical = when(tag != "", serialize_tag(tag, tag_attributes(tag)))
        return concat_ws("", canonical, segment["rest"])

    segments = regexp_extract_all(html, lit(_TOKEN_AND_CANONICAL_REST), 0)
    return array_join(
        transform(transform(segments, split_leading_tag), normalize_segment), ""
    )

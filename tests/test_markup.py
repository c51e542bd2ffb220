"""Tags, attributes and entities. The broken markup is made up for the tests."""

import html
from html.entities import html5

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from quilate.functions import markup
from quilate.functions.entities import unescape_value
from tests.support import evaluate

_FRAGMENTS = [
    "<",
    ">",
    "</",
    "/>",
    "<IMG ",
    "<p",
    " a",
    "=x",
    '="',
    '"',
    "'",
    " ",
    "\n",
    "&amp;",
]
_FRAGMENTS += ["<!--", "-->", "<script>", "</script>", "é", "\N{GRINNING FACE}"]
scrambled_pages = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join),
    min_size=40,
    max_size=40,
)


def test_normalizes_tags_and_preserves_other_content(spark):
    expected_by_input = {
        "<DIV Class='a'  hidden >x</DIV >": '<div class="a" hidden>x</div>',
        "<br/><a href=x/><a b / ><a b/=c>": '<br /><a href="x/"><a b><a b="c">',
        "<a t='\"&#39;&lt;>&' t=>": '<a t="&quot;&#x27;&lt;&gt;&amp;" t="">',
        "<SCRIPT a=1><B></scripts></SCRIPT><B>": '<script a="1"><B></scripts></script><b>',
        "<script src=a /><B></p junk>": '<script src="a" /><b></p>',
        "<A t='<B>' u=\"x</P><B>": "<A t='<b>' u=\"x</p><b>",
        '<a x="<b c=d>': '<a x="<b c="d">',
        '<A <B </P q=">" r="': '<A <B </P q=">" r="',
        '<A <!-- q="<B> --><B>': '<A <!-- q="<B> --><b>',
        "<!--><B><!-- -- <B> --><B>": "<!--><b><!-- -- <B> --><b>",
    }
    unchanged = ["", None, "&lt;B&gt; 1 < 2 <3\r\n", "<!DOCTYPE HTML><?XML a?>"]
    unchanged += ['<IMG src="x', "<!-- <B>"]
    results = evaluate(spark, markup.normalize_html, [*expected_by_input, *unchanged])
    assert results == [*expected_by_input.values(), *unchanged]


def test_entity_decoding_matches_standard_library(spark):
    named_entities = [f"a&{name} b" for name in html5]
    code_points = (0, 97, 128, 129, 0xD800, 0xFEFF, 0x1F600, 10**30)
    numeric_entities = [f"&#{code};&#x{code:x}" for code in code_points]
    texts = [
        *named_entities,
        *numeric_entities,
        "&",
        "&#;",
        "&#x;",
        "&unknown;",
        "&amp;amp;",
        "&#0000000000097;",
    ]
    assert evaluate(spark, unescape_value, texts) == [
        html.unescape(text) for text in texts
    ]


def test_query_parameters_are_not_decoded_as_entities(spark):
    urls = ["a?x=1&copy=2", "a?x=1&region=2"]
    assert evaluate(spark, unescape_value, urls) == urls


@settings(max_examples=5, deadline=None, derandomize=True)
@given(pages=scrambled_pages)
def test_img_tag_extraction_and_replacement_round_trip(spark, pages):
    assert (
        evaluate(spark, lambda p: markup.replace_img_tags(p, markup.img_tags(p)), pages)
        == pages
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(pages=scrambled_pages)
def test_normalize_html_is_idempotent(spark, pages):
    # Idempotence holds for pages without an unterminated tag, so close any open quotes and tags.
    pages = [f"""{page} '">'">'">""" for page in pages]
    normalized = evaluate(spark, markup.normalize_html, pages)
    assert evaluate(spark, markup.normalize_html, normalized) == normalized


def test_large_and_pathological_pages_are_fully_parsed(spark):
    repeats = 200_000
    prefixes = [
        "<p>x</p>" * repeats,
        "<" * repeats + " ",
        "<a" + " b=c" * repeats + ">",
        "<a " * repeats + ">",
    ]
    prefixes += [
        "<!--" + "-<" * repeats + "-->",
        "<script>" + "<" * repeats + "</script>",
    ]
    prefixes += ['<a b="c" ' * repeats + 'd=">']
    pages = [f"{prefix}<img src=last>" for prefix in prefixes]
    assert evaluate(spark, markup.img_tags, pages) == [["<img src=last>"]] * len(pages)
    counts = evaluate(
        spark,
        lambda p: size(markup.img_tags(p)),
        ["<img>" * repeats, "<img " * repeats],
    )
    assert counts == [repeats, 0]

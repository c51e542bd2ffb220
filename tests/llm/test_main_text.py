"""One article in many page layouts. All pages and reader comments are made up for the test."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quilate.llm import queries
from quilate.llm.main_text import LineBlockExtractor, extract_main_text
from tests.llm.corpora import generate_text
from tests.support import to_multiset, get_physical_plan, read_table_rows, table

extract = LineBlockExtractor().main_text

TITLE = "A short title"
PARAGRAPHS = [
    generate_text(1, 60),
    "Yes.",
    generate_text(2, 45),
    generate_text(3, 30),
    "The end.",
]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])


def format_lines(template, texts):
    return "\n".join(template.format(text) for text in texts)


PAGE_FRAGMENTS = {
    "title": f"<h1>{TITLE}</h1>",
    "text": format_lines("<p>{}</p>", PARAGRAPHS),
    "start": format_lines("<p>{}</p>", PARAGRAPHS[:3]),
    "rest": format_lines("<p>{}</p>", PARAGRAPHS[3:]),
    "divs": format_lines('<div class="k">{}</div>', PARAGRAPHS),
    "breaks": format_lines("{}<br><br>", PARAGRAPHS),
    "menu": "<ul>{}</ul>".format(
        format_lines('<li><a href="/">{}</a>', [generate_text(n, 3) for n in range(6)])
    ),
    "links": format_lines(
        '<a href="/">{}</a> |', [generate_text(n, 1) for n in range(6)]
    ),
    "advert": f'<a href="/buy">{generate_text(4, 14)}</a>',
    "note": generate_text(5, 25),
    "comments": format_lines(
        '<div class="u"><div><a href="/u">someone</a> wrote</div><p>{}</p></div>',
        [generate_text(n, 70) for n in range(10, 14)],
    ),
    "bare_comments": format_lines(
        '<div class="u"><p>{}</p></div>', [generate_text(n, 70) for n in range(10, 14)]
    ),
}
LAYOUTS = {
    "semantic tags": """<header><h1>Site</h1><p>{note}</p></header><nav>{menu}</nav><main><article>
        <header>{title}</header>{start}<aside>{note}</aside>{rest}<footer>{note}</footer></article>
        <section>{comments}</section></main><form><p>{note}</p></form><footer>{note}</footer>""",
    "telling names": """<div id="cookieNotice">{note}</div><div class="page has-sidebar">
        <div class="post">{title}{start}<div class="ad-slot">{note}</div>{rest}</div>
        <div id="comments">{comments}</div><div class="sidebar"><p>{note}</p></div></div>""",
    "meaningless names": """<div class="a">{note}</div><div class="b">{menu}</div><div class="c">
        <div class="d">{title}{start}<div class="e">{advert}</div>{rest}</div>
        <div class="f">{comments}</div><div class="g"><h3>More</h3><p>{note}</p>{menu}</div></div>
        <div class="h"><p>{note}</p>{links}</div>""",
    "no names": "<div>{links}</div><div>{title}{text}</div><div>{bare_comments}</div><div>{note}",
    "flat": "<div>{links}</div><div>{note}</div>{title}{text}<div>{comments}</div><div>{note}",
    "table": """<table><tr><td colspan=3>{links}<tr><td>{menu}<td>{title}{breaks}<td>{note}
        <tr><td colspan=3>{note}</table>""",
    "paragraphs as divs": "<div>{menu}</div><div>{title}{divs}</div><div>{note}</div>",
    "title apart": "<div>{menu}</div><div><div>{title}</div><div>{text}</div></div><div>{note}",
    "two columns": """<div>{title}<div class="c">{start}</div><div>{menu}</div>
        <div class="c">{rest}</div></div><div>{note}</div>""",
    "parts around an advert": """<div>{note}</div><div>{title}<div class="a">{start}</div>
        <div>Buy two and save</div><div class="b">{rest}</div></div><div>{bare_comments}</div>""",
    "title as h2": """<div><h1>Site</h1>{menu}</div><div><h2>A short title</h2>{text}</div>
        <div>{bare_comments}</div>""",
    "comments inside": "<div>{title}{text}<h3>4 Comments</h3><p>{note}</p>{comments}</div>",
    "page in a form": "<form><div>{menu}</div><div>{title}{text}</div><div>{note}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        f'<title>{TITLE} | Site</title><style>p{{}}</style><script>x="</p><p>"</script>'
    )
    assert (
        extract(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout].format(**PAGE_FRAGMENTS)}"
        )
        == ARTICLE
    )


def test_falls_back_to_text_density_without_markup_hints():
    page = "<div>{note}</div>{menu}<div>{text}</div>{menu}<div>{note}</div>".format(
        **PAGE_FRAGMENTS
    )
    assert extract(page) == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\tb&nbsp;&amp;&#233;&#x4E16; &lt;i&gt; &amp;lt; </p>",
            "a b &é世 <i> &lt;",
        ),
        (
            '<P TITLE="a>b">un<b>cut</b> <a href=x>link</a> 1 < 2<!-- <p>no -->',
            "uncut link 1 < 2",
        ),
        (
            "<article><p>one<br>two<ul><li>three<li>four</ul></article>",
            "one\ntwo\nthree\nfour",
        ),
        (
            "<article><p>a</p><p><a href=x>a linked line</a></p></article>",
            "a\na linked line",
        ),
        (
            '<p>seen<span hidden>not</span><i style="display: none">not</i><script>open',
            "seen",
        ),
        ("plain text", "plain text"),
        ("<nav>Home</nav><div><a href=x>About</a></div><footer>Imprint</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(8),
)
def test_parses_html_like_a_browser(html, text):
    assert extract(html) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "div p h1 article td li a nav html body script br section".split()
        ).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"</{tag}>", f"<{tag} href=x class=k>"]
            )
        )
        | st.sampled_from(
            ["word", " ", generate_text(1, 30), "<", '="', "<!--", "&#1;", "Comments"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "<p>word word</p>" * 20_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>&#x1F600;")] * 2,
        (3, "u", nested_html),
    ]
    schema = "page_id long, url string, html string, text int, n_chars string"
    result = extract_main_text(table(spark, schema, rows))
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        *[(2, "u", "\N{GRINNING FACE}", 1)] * 2,
    ]
    assert to_multiset(result) == to_multiset(
        [*expected, (3, "u", "\n".join(["word word"] * 20_000), 199_999)]
    )
    assert not to_multiset(extract_main_text(table(spark, schema, [])))


def test_extracts_article_blocks_from_every_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, html in read_table_rows(sample_dir, "pages"):
        article_html = html[html.index("<article>") : html.index("</article>")]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split(r"<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result = queries.page_texts(spark, sample_dir)
    assert to_multiset(result) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(result)

"""Parse an HTML page into text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's role.
_MODIFIER = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|(?<![^\s_-])(?:has|no|with|without)[-_]\S*"
)

# HTML tags grouped by how they are parsed and rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


class Element:
    """An HTML element with text statistics and name tokens extracted from its attributes."""

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        self.tag = tag
        self.parent = parent
        self.classes = attrs.get("class", "")
        self.names: set[str] = set()
        self.hidden = tag in _NON_TEXT_TAGS or bool(parent and parent.hidden)
        if attrs:
            identifiers = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            self.names = {
                part.lower()
                for part in _NAME_PART.findall(_MODIFIER.sub(" ", identifiers))
            }
            self.hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style", ""))
            )
        self.in_link = (tag == "a" and "href" in attrs) or bool(
            parent and parent.in_link
        )
        self.block = parent.block if parent and tag not in _BLOCK_TAGS else self
        self.chars = self.link_chars = self.blocks = 0
        self.has_title = tag in ("h1", "main")


class Block:
    """Text between two block-level tags, with entities decoded and whitespace normalized."""

    def __init__(self, text: str, fragments: list[tuple[str, Element]]) -> None:
        non_blank = [
            (fragment.strip(), element)
            for fragment, element in fragments
            if not fragment.isspace()
        ]
        link_fragments = [
            (fragment, element) for fragment, element in non_blank if element.in_link
        ]
        self.text = text
        self.links = len({element for _, element in link_fragments})
        self.link_chars = min(
            len(text), sum(len(fragment) + 1 for fragment, _ in link_fragments)
        )
        parents = {element for _, element in non_blank}
        self.element = parents.pop() if len(parents) == 1 else non_blank[0][1].block


def parse_blocks(html: str) -> tuple[str, list[Block], list[Element]]:
    """Return the title, visible blocks and all elements in document order. Accepts invalid HTML."""
    current, title = Element("html", "", None), ""
    elements = [current]
    blocks = []
    fragments = []
    open_tags = Counter()

    def flush_block() -> None:
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            block = Block(text, fragments)
            block.element.chars += len(text) - block.link_chars
            block.element.link_chars += block.link_chars
            block.element.blocks += 1
            blocks.append(block)
        fragments.clear()

    def close_tag(tag: str) -> Element:
        element = current
        while True:
            open_tags[element.tag] -= 1
            if element.tag == tag:
                return element.parent
            element = element.parent

    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while True:
        markup = _MARKUP.search(html, position)
        stop = markup.start() if markup else len(html)
        if (
            stop > position
            and not current.hidden
            and (fragment := _decode_entities(html[position:stop]))
        ):
            fragments.append((fragment, current))
        if not markup:
            break
        position, (closing, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            flush_block()
        if closing:
            current = close_tag(tag) if open_tags[tag] else current
        elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
            end_tag = _RAW_TEXT_ENDS[tag].search(html, position)
            if tag == "title" and not title:
                title = " ".join(
                    _decode_entities(html[position : end_tag.start()]).split()
                )
            position = end_tag.end()
        elif tag:
            while tag in _IMPLICITLY_CLOSED_BY.get(current.block.tag, ()):
                current = close_tag(current.block.tag)
            if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
                current = Element(tag, attributes, current)
                elements.append(current)
                open_tags[tag] += 1
    flush_block()
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.blocks += element.blocks
        element.parent.has_title |= element.has_title
    return title, blocks, elements


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))

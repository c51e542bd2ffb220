"""Extract the main text of an HTML page using its line-block distribution.

After markup is stripped, each text block becomes a line, and markup that separates two containers
becomes blank lines. A line's weight is its number of non-link characters. Summing the weights over
a sliding window gives a text density that rises sharply where an article begins and drops where it
ends. The text between those boundaries is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from quilate.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from quilate.llm.tasks import build_row_udf
from quilate.llm.text import null_to_empty

# Tags, class name tokens and headings that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright
    dialog disqus foot footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_END_OF_CONTENT_HEADING = re.compile(
    r"[\d\s]*(?:(?:reader )?comments?|replies|responses|leave a (?:comment|reply)|comentarios"
    r"|commentaires|kommentare|related (?:articles|posts|stories))[\d\s():]*",
    re.IGNORECASE,
)
# Class name tokens that identify the article itself, its text, and its enclosing container.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_TEXT_NAMES = frozenset("body content text".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
# Elements that can act as layout containers, as opposed to text elements.
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_PAGE_TAGS = ("html", "body")
# Widgets and comment sections start with these tags, while article continuations don't.
_WIDGET_START_TAGS = frozenset("h3 h4 h5 h6 li".split())

# Score multipliers for segments that contain the title, are in an article or are marked as content.
_TITLE_FAVOUR = 8
_ARTICLE_FAVOUR = 4
_CONTENT_FAVOUR = 3
# Link density thresholds at which a line counts as a menu and a container stops counting as prose.
_MENU_LINK_SHARE, _PROSE_LINK_SHARE = 0.7, 0.2


@dataclass(frozen=True)
class ElementContext:
    """An element's container (``area``), enclosing container and single-line wrapper, if any."""

    area: Element
    outer: Element | None = None
    wrapper: str | None = None
    article: Element | None = None
    named_content: bool = False
    in_frame: bool = False


@dataclass
class Line:
    """A text block that is not marked as boilerplate."""

    block: Block
    place: ElementContext
    weight: int = 0
    is_title: bool = False

    @property
    def tag(self) -> str:
        """The tag of the block-level element that contains the text."""
        return self.block.element.block.tag


@dataclass(frozen=True)
class Segment:
    """Weighted lines between two density drops; ``surges`` flags whether any has high density."""

    lines: list[Line]
    surges: bool


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extract main text by density, the sum of line weights over ``window`` lines.

    A segment is dense if its density reaches ``surge``, and ends at a gap where density falls below
    ``dive``.
    """

    window: int = 3
    surge: int = 120
    dive: int = 40

    def main_text(self, html: str) -> str:
        """Return the article's text blocks in document order, one per line."""
        lines = _extract_weighted_lines(html)
        segments = self._stretches(lines)
        # An article below the density threshold can still qualify by its markup or by being alone.
        candidates = [
            s.lines for s in segments if s.surges or _has_article_markup(s.lines)
        ]
        fallbacks = [
            s.lines
            for s in segments
            if len(s.lines) == len(lines) or s.lines[-1].tag == "p"
        ]
        main_lines = max(candidates or fallbacks, key=_score_segment, default=None)
        if not main_lines:
            return ""
        return "\n".join(
            line.block.text
            for line in _trim_before_title(_collect_article_lines(main_lines, segments))
        )

    def _stretches(self, lines: Sequence[Line]) -> list[Segment]:
        weights, positions = [0] * self.window, {}
        for index, line in enumerate(lines):
            weights += [0] * (self._gap(lines[index - 1], line) if index else 0)
            if line.weight:
                positions[index] = len(weights)
            weights.append(line.weight)
        prefix_sums = list(accumulate(weights + [0] * self.window, initial=0))
        densities = [
            end - start for start, end in zip(prefix_sums, prefix_sums[self.window :])
        ]

        def is_boundary(prev_pos: int, pos: int) -> bool:
            # Only windows over blank lines can form a boundary; consecutive short lines cannot.
            gap_densities = densities[
                min(pos - self.window, prev_pos + 1) : prev_pos + 2
            ]
            return pos > prev_pos + 1 and min(gap_densities) < self.dive

        groups: list[list[int]] = []
        for index in positions:
            if not groups or is_boundary(positions[groups[-1][-1]], positions[index]):
                groups.append([])
            groups[-1].append(index)
        return [
            Segment(
                [lines[i] for i in group],
                any(densities[positions[i]] >= self.surge for i in group),
            )
            for group in groups
        ]

    def _gap(self, prev_line: Line, line: Line) -> int:
        """Return the gap in blank lines, which is a full window between unrelated containers."""
        prev_ctx, ctx = prev_line.place, line.place
        if prev_ctx.article:
            return 0 if prev_ctx.article is ctx.article else self.window
        if prev_line.is_title and not line.is_title and prev_ctx.area.tag != "td":
            return 0
        if (prev_ctx.area, prev_ctx.wrapper, None) == (
            ctx.area,
            ctx.wrapper,
            ctx.article,
        ):
            return 0
        if (
            prev_line.tag in HEADINGS
            and prev_ctx.wrapper is None
            and prev_ctx.area in (ctx.area, ctx.outer)
        ):
            return 0 if prev_line.tag not in _WIDGET_START_TAGS else self.window
        is_nested = prev_ctx.outer is ctx.area or ctx.outer is prev_ctx.area
        is_wrapped = prev_ctx.wrapper is not None or ctx.wrapper is not None
        is_separate = (
            is_wrapped
            or ctx.article
            or {prev_ctx.area.tag, ctx.area.tag} & {*_PAGE_TAGS}
        )
        return self.window - 1 if is_nested and not is_separate else self.window


def main_text(
    html: Column | str, extractor: LineBlockExtractor = LineBlockExtractor()
) -> Column:
    """Extract the article from a full page, without menus, ads, forms, comments, scripts or markup.

    HTML entities are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined by newlines. A page that is null, empty or has no article yields an empty string.
    Malformed markup is parsed as a browser would parse it. If segments tie, the first is selected.
    """
    return build_row_udf(
        lambda: extractor.main_text, "string", make_valid_utf8(null_to_empty(html))
    )


def extract_main_text(
    pages: DataFrame, extractor: LineBlockExtractor = LineBlockExtractor()
) -> DataFrame:
    """Replace ``html`` with ``text`` and ``n_chars`` in every row, including duplicates.

    Existing columns with those two names are overwritten and all others are preserved. This does
    not trigger a shuffle.
    """
    extracted = pages.withColumn("text", main_text("html", extractor)).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_weighted_lines(html: str) -> list[Line]:
    title, blocks, (root, *elements) = parse_blocks(html)
    contexts = {root: ElementContext(root)}
    for element in elements:
        contexts[element] = _build_element_context(
            element, contexts[element.parent], root.chars
        )
    lines, closed = [], {root: False}
    for block in blocks:
        ctx = contexts[block.element]
        if (
            lines
            and block.element.block.tag in HEADINGS
            and _END_OF_CONTENT_HEADING.fullmatch(block.text)
        ):
            closed[ctx.area] = True
        if not ctx.in_frame and not _is_in_closed_container(ctx.area, closed):
            lines.append(Line(block, ctx))

    headings = [line for line in lines if line.tag in HEADINGS]
    title_matches = [
        line for line in headings if title and _matches_title(line.block.text, title)
    ]
    longest_match = sorted(title_matches, key=lambda line: -len(line.block.text))[:1]
    for line in longest_match + [line for line in headings if line.tag == "h1"][-1:]:
        line.is_title = True

    menu_flags = [
        line.block.link_chars >= _MENU_LINK_SHARE * len(line.block.text)
        for line in lines
    ]
    for line, prev_is_menu, is_menu, next_is_menu in zip(
        lines, [False, *menu_flags], menu_flags, [*menu_flags[1:], False]
    ):
        in_prose = (
            line.tag == "p" or line.tag in HEADINGS
        ) and line.place.wrapper is None
        is_isolated_link = (
            in_prose and line.block.links == 1 and not prev_is_menu and not next_is_menu
        )
        if not is_menu or is_isolated_link or (line.is_title and line.place.article):
            line.weight = max(1, len(line.block.text) - line.block.link_chars)
    return lines


def _matches_title(heading: str, title: str) -> bool:
    """Check whether a heading matches the title, which may be truncated or include a site name."""
    return heading.startswith(title) or (
        3 * len(heading) > len(title) and heading in title
    )


def _is_in_closed_container(container: Element, closed: dict[Element, bool]) -> bool:
    """Check whether a heading like "Comments" ended the text in this container or an ancestor."""
    path = []
    while container not in closed:
        path.append(container)
        container = container.parent
    closed.update(dict.fromkeys(path, closed[container]))
    return closed[container]


def _build_element_context(
    element: Element, parent_ctx: ElementContext, page_chars: int
) -> ElementContext:
    if parent_ctx.in_frame:
        return parent_ctx
    if _is_boilerplate(element, parent_ctx, page_chars):
        return ElementContext(parent_ctx.area, in_frame=True)
    is_plain_section = element.tag == "section" and not element.names
    is_data_cell = (
        element.tag == "td"
        and element.blocks < 2
        and parent_ctx.area.tag not in _PAGE_TAGS
    )
    if element.tag not in _CONTAINER_TAGS or is_plain_section or is_data_cell:
        return parent_ctx
    named_article = (
        element.names & _ARTICLE_NAMES and element.names <= _ARTICLE_NAMES | _TEXT_NAMES
    )
    is_article = element.tag == "article" or (named_article and not parent_ctx.article)
    article = element if is_article else parent_ctx.article
    named_content = (
        parent_ctx.named_content
        or element.tag == "main"
        or bool(element.names & _CONTENT_NAMES)
    )
    if (
        element.blocks > max(1, parent_ctx.area.blocks - 1)
        and parent_ctx.area.tag not in _PAGE_TAGS
    ):
        return ElementContext(
            parent_ctx.area, parent_ctx.outer, None, article, named_content
        )
    if element.blocks > 1:
        return ElementContext(element, parent_ctx.area, None, article, named_content)
    wrapper = element.classes if parent_ctx.wrapper is None else parent_ctx.wrapper
    return ElementContext(
        parent_ctx.area, parent_ctx.outer, wrapper, article, named_content
    )


def _is_boilerplate(
    element: Element, parent_ctx: ElementContext, page_chars: int
) -> bool:
    markers = (element.names & _BOILERPLATE_NAMES) | ({element.tag} & _BOILERPLATE_TAGS)
    if (
        parent_ctx.article
        or element.names & _ARTICLE_NAMES
        or element.block.tag in HEADINGS
    ):
        markers -= {"header"}
    if (
        element.tag == "article"
        and parent_ctx.article
        and parent_ctx.article.tag == "article"
    ):
        markers |= {"reply"}
    if not markers or element.tag in _PAGE_TAGS or element.block.tag == "pre":
        return False
    # Some sites wrap the whole page in a form, or name the layout container after the sidebar.
    return not (
        element.has_title and element.blocks > 2 and 2 * element.chars > page_chars
    )


def _has_article_markup(lines: Sequence[Line]) -> bool:
    """Check whether a segment is inside an article or is a title followed by text."""
    return bool(lines[-1].place.article) or (lines[0].is_title and len(lines) > 1)


def _is_embedded_widget(lines: Sequence[Line]) -> bool:
    """Check whether a segment is only bare text in wrapper divs, like an ad between paragraphs."""
    return all(line.tag == "div" and line.place.wrapper is not None for line in lines)


def _score_segment(lines: Sequence[Line]) -> int:
    weight = sum(
        line.weight
        * (_ARTICLE_FAVOUR if line.place.article else 1)
        * (_CONTENT_FAVOUR if line.place.named_content else 1)
        for line in lines
    )
    return weight * (_TITLE_FAVOUR if any(line.is_title for line in lines) else 1)


def _find_body_context(lines: Sequence[Line]) -> ElementContext:
    """Return the context with the highest total line weight in a segment."""
    weights = Counter()
    for line in lines:
        weights[line.place] += line.weight
    return max(weights, key=weights.get)


def _collect_article_lines(
    main_lines: Sequence[Line], segments: Sequence[Segment]
) -> list[Line]:
    """Return all lines from the article's first segment to its last, excluding embedded widgets."""
    body_ctx = _find_body_context(main_lines)
    title_container = next(
        (line.place.area for line in main_lines if line.is_title), body_ctx.outer
    )
    article_indices = {
        i
        for i, segment in enumerate(segments)
        if _belongs_to_article(segment, body_ctx, title_container)
    }
    return [
        line
        for i in range(min(article_indices), max(article_indices) + 1)
        if i in article_indices
        or segments[i].surges
        or not _is_embedded_widget(segments[i].lines)
        for line in segments[i].lines
    ]


def _belongs_to_article(
    segment: Segment, body_ctx: ElementContext, title_container: Element | None
) -> bool:
    """Check whether a segment continues the article body or is prose in the title's container."""
    if any(_continues_body(line.place, body_ctx) for line in segment.lines):
        return True
    ctx = _find_body_context(segment.lines)
    in_title_container = (
        title_container
        and title_container.tag not in _PAGE_TAGS
        and ctx.outer is title_container
        and not body_ctx.article
    )
    is_prose = ctx.area.link_chars < _PROSE_LINK_SHARE * ctx.area.chars
    has_similar_markup = (
        ctx.wrapper == body_ctx.wrapper
        and segment.lines[0].tag not in _WIDGET_START_TAGS
    )
    return (
        bool(in_title_container) and is_prose and has_similar_markup and segment.surges
    )


def _continues_body(ctx: ElementContext, body_ctx: ElementContext) -> bool:
    """Check whether a context is in the body's article or container, or in a matching sibling."""

    def is_same_or_matching_sibling(left: Element, right: Element) -> bool:
        siblings_match = (
            left.parent is right.parent and left.classes == right.classes != ""
        )
        return left is right or (siblings_match and left.tag != "article")

    if ctx.article or body_ctx.article:
        return bool(ctx.article and body_ctx.article) and is_same_or_matching_sibling(
            ctx.article, body_ctx.article
        )
    if body_ctx.area.tag in _PAGE_TAGS:
        return (ctx.area, ctx.wrapper) == (body_ctx.area, body_ctx.wrapper)
    return is_same_or_matching_sibling(ctx.area, body_ctx.area) and ctx.wrapper in (
        None,
        body_ctx.wrapper,
    )


def _trim_before_title(lines: Sequence[Line]) -> Sequence[Line]:
    """Drop lines before the title and outside its container if they weigh less than the rest."""
    title_index = next((index for index, line in enumerate(lines) if line.is_title), 0)
    leading_lines = lines[:title_index]
    title_ctx = lines[title_index].place
    if title_ctx.article or any(line.place == title_ctx for line in leading_lines):
        return lines
    should_trim = sum(line.weight for line in leading_lines) < sum(
        line.weight for line in lines[title_index:]
    )
    return lines[title_index:] if should_trim else lines

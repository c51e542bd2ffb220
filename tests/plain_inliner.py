"""Reference image inliner built on ``html.parser``, used to verify the Spark implementation."""

import base64
import posixpath
import re
from html import escape
from html.parser import HTMLParser
from itertools import accumulate

from quilate.functions.media import MEDIA_TYPES, UNKNOWN_MEDIA_TYPE


class _TagFinder(HTMLParser):
    """Collect tags as ``(start, end, name, attributes, closing)``; end tag names start with ``/``."""

    def __init__(self, html):
        super().__init__()
        self.html, self.tags = html, []
        self.line_starts = [0, *accumulate(len(line) + 1 for line in html.split("\n"))]
        self.feed(html)

    def position(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs, closing=">"):
        start = self.position()
        self.tags.append(
            (start, start + len(self.get_starttag_text()), tag, attrs, closing)
        )

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, " />")

    def handle_endtag(self, tag):
        start = self.position()
        self.tags.append((start, self.html.index(">", start) + 1, f"/{tag}", [], ">"))


def _rewrite_tags(html, tags):
    parts, offset = [], 0
    for start, end, name, attributes, closing in tags:
        serialized_attrs = (
            f" {k}" if v is None else f' {k}="{escape(v)}"' for k, v in attributes
        )
        parts += [html[offset:start], f"<{name}", *serialized_attrs, closing]
        offset = end
    return "".join(parts) + html[offset:]


def normalize(html):
    return html and _rewrite_tags(html, _TagFinder(html).tags)


def is_page(path):
    return path.lower().endswith((".html", ".htm"))


def decode(content):
    try:
        return None if content is None else content.decode()
    except UnicodeDecodeError:
        return content.decode("latin-1")


class ReferencePage:
    """Expected ``refs``, ``outcomes``, rewritten ``html`` and ``output_path`` for one page."""

    def __init__(self, path, files):
        self.path = path
        self.files = files
        self.refs = []
        self.outcomes = []
        self.html = self.output_path = None
        if files[path] is None:
            reason = "Could not read HTML file: no content"
            self.outcomes = [(path, 0, "(file read)", "fail", reason)]
            return
        text = decode(files[path])
        img_tags = [tag for tag in _TagFinder(text).tags if tag[2] == "img"]
        self.html = _rewrite_tags(
            text, filter(None, [self._embed(*tag) for tag in img_tags])
        )
        stem, _, extension = path.rpartition(".")
        candidates = (
            f"{stem}_ok{f'_{n}' if n > 1 else ''}.{extension}" for n in range(1, 1000)
        )
        self.output_path = next(
            (name for name in candidates if name not in files), None
        )

    def count(self, status, from_pos=0):
        return sum(
            outcome[3] == status and outcome[1] >= from_pos for outcome in self.outcomes
        )

    def _embed(self, start, end, name, attributes, closing):
        src = (dict(attributes).get("src") or "").strip()
        image_path = None
        if not src:
            kind = "empty"
            outcome = ("(empty)", "fail", "Image tag has no src attribute")
        elif src[:5].lower() == "data:":
            kind, outcome = "data", (src, "skipped", None)
        elif re.match("https?://", src, re.IGNORECASE):
            kind = "remote"
            outcome = (src, "fail", "Remote URLs cannot be inlined")
        else:
            local_path = re.sub("(?i)^file://", "", re.split("[#?]", src)[0])
            joined_path = posixpath.join(posixpath.dirname(self.path), local_path)
            kind = "local"
            image_path = "/" + posixpath.normpath(joined_path).lstrip("/")
            outcome = (src, "success", None)
            if image_path not in self.files:
                outcome = (src, "fail", f"File not found: {image_path}")
            elif self.files[image_path] is None:
                outcome = (src, "fail", "Encoding failed: no content")
        self.refs.append((self.path, len(self.refs) + 1, src, kind, image_path))
        self.outcomes.append((self.path, len(self.refs), *outcome))
        if outcome[1] != "success":
            return None
        mime_type = MEDIA_TYPES.get(
            image_path.rpartition(".")[2].lower(), UNKNOWN_MEDIA_TYPE
        )
        uri = f"data:{mime_type};base64,{base64.b64encode(self.files[image_path]).decode()}"
        return (
            start,
            end,
            name,
            [(k, uri if k == "src" else v) for k, v in attributes],
            closing,
        )

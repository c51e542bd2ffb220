"""A segment tree over pre-tokens for updating token counts incrementally.

A BPE tokenizer splits text into pre-tokens and encodes each independently. Some pre-token
boundaries depend only on the two adjacent characters. Each leaf is a run of pre-tokens between such
boundaries, so the leaf token counts sum to the count for the full text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

# Pre-tokenizer regex for GPT-2-style byte-level BPE vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"
)
# That pattern always splits where whitespace begins, and between a word and punctuation.
_LEAF_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@、。，])")


class TokenTree:
    """Array-backed segment tree of character and token counts; node n has children 2n, 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_text(
        cls, text: str, count: Callable[[str], int], leaf_chars: int
    ) -> TokenTree:
        """Build a tree by encoding the full text in leaves of about ``leaf_chars`` characters."""
        leaves = list(_split_into_leaves(text, leaf_chars))
        return cls(
            _build_sum_tree([len(leaf) for leaf in leaves]),
            _build_sum_tree([count(leaf) for leaf in leaves]),
        )

    @property
    def total(self) -> int:
        """The total token count."""
        return self.tokens[1]

    def recount(
        self,
        new_text: str,
        start: int,
        stop: int,
        count: Callable[[str], int],
        leaf_chars: int,
    ) -> int:
        """Update the tree after ``start:stop`` is replaced; return the re-encoded character count.

        Leaves containing the characters adjacent to the edit are also re-encoded. This keeps the
        region's outer boundaries valid, since the characters on both sides of them are unchanged.
        """
        old_length = self.chars[1]
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(min(stop, old_length - 1))
        region = new_text[
            region_start : last_start + self.chars[last] + len(new_text) - old_length
        ]
        num_slots = last - first + 1
        slot_chars = -(-len(region) // num_slots)
        leaves = list(
            _split_into_leaves(
                region, slot_chars if slot_chars <= 2 * leaf_chars else leaf_chars
            )
        )
        padding = [0] * (num_slots - len(leaves))
        self.chars = _replace_leaves(
            self.chars, first, last, [*map(len, leaves), *padding]
        )
        self.tokens = _replace_leaves(
            self.tokens, first, last, [*map(count, leaves), *padding]
        )
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if self.chars[node + 1] and position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start


def _split_into_leaves(text: str, min_chars: int) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = _LEAF_BOUNDARY.search(text, start + min_chars - 1)
        stop = boundary.end() if boundary else len(text)
        yield text[start:stop]
        start = stop


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + [*leaves] + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def _replace_leaves(
    nodes: list[int], first: int, last: int, leaves: list[int]
) -> list[int]:
    """Replace nodes ``first`` through ``last`` with ``leaves`` and recompute ancestor sums."""
    width = len(nodes) // 2
    nodes[first : last + 1] = leaves
    if len(nodes) > 2 * width:
        return _build_sum_tree([leaf for leaf in nodes[width:] if leaf])
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes

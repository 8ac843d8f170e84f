"""Parse HTML into visible text blocks and their enclosing elements, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: text structure, grouping containers, and elements with no visible text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# A start tag implicitly closes an open element in the first tuple, unless one in the second was opened after it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("tbody", "tfoot"), (("thead", "tbody"), ("table",))),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integers with thousands of digits. Truncating is safe: no code point has eight or more digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block-level element. ``names`` holds its class, id and role tokens; ``parent`` indexes an earlier element."""

    parent: int
    tag: str
    names: frozenset[str]


@dataclass(slots=True)
class Block:
    """A run of text delimited by block-level tags or line breaks. ``linked`` is the fraction of it inside links."""

    element: int
    text: str
    linked: float


class _PageParser(HTMLParser):
    """Collect elements and text blocks in amortized constant time per operation, regardless of nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element(0, "body", frozenset())]
        self.blocks = []
        # Stack of open tags: (tag, index of its own or enclosing block-level element, hidden flag).
        self.open = [("body", 0, False)]
        self.depths = defaultdict(list)
        self.link_depth = 0
        self.pieces = []
        self.linked = 0

    def _innermost(self, tags) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def end_block(self) -> None:
        if self.pieces and (words := "".join(self.pieces).split()):
            text = " ".join(words)
            self.blocks.append(
                Block(
                    self.open[-1][1], text, self.linked / (len(text) - len(words) + 1)
                )
            )
        self.pieces, self.linked = [], 0

    def _close(self, depth: int) -> None:
        while depth and len(self.open) > depth:
            tag, _, is_hidden = self.open[-1]
            if tag in _BLOCK_TAGS and not is_hidden:
                self.end_block()
            self.depths[self.open.pop()[0]].pop()
        if self.link_depth >= len(self.open):
            self.link_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr") and not self.open[-1][2]:
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            for tags_to_close, scope_tags in (
                (("p",), _INVISIBLE_TAGS),
                _IMPLIED_END_TAGS.get(tag, ((), ())),
            ):
                if (
                    depth := self._innermost(tags_to_close)
                ) and depth > self._innermost(scope_tags):
                    self._close(depth)
        attr_map = {name: value or "" for name, value in attrs}
        _, element_index, is_hidden = self.open[-1]
        is_hidden = (
            is_hidden
            or tag in _INVISIBLE_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_block()
            names = _NAME_TOKEN_PATTERN.findall(
                " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
            )
            self.elements.append(
                Element(element_index, tag, frozenset(map(str.lower, names)))
            )
            element_index = len(self.elements) - 1
        if tag == "a":
            self.link_depth = len(self.open) if "href" in attr_map else 0
        self.depths[tag].append(len(self.open))
        self.open.append((tag, element_index, is_hidden))

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag == "a":
            self.link_depth = 0
        if tag in ("p", "br") and not depth and not self.open[-1][2]:
            self.end_block()
        # An inline end tag does not close a block-level element that was opened inside it.
        if tag in _BLOCK_TAGS or self.open[depth][1] == self.open[-1][1]:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.pieces.append(data)
            self.linked += sum(map(len, data.split())) if self.link_depth else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(start, report)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements and text blocks in document order. The first element is the root.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are trimmed.
    """
    parser = _PageParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks

"""Lenient HTML parser that extracts a page's block elements and their text blocks.

Parsing skips only hidden elements and tags that never contain article content. As in a browser,
a misplaced end tag does not prematurely close the open blocks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pairfold.llm.html_names import classify_names

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd figcaption caption address summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe menu nav noembed noframes noscript "
    "object script select style svg template textarea title video".split()
)
_CELL_TAGS = ["td", "th"]
_TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
_PARAGRAPH_SCOPE_TAGS = ["button", "object", "template", "noscript", "svg"]
_LEAD_IN_TAGS = frozenset("a b cite em i small span strong time".split())
# Maps a start tag to (tags it implicitly closes, scope boundary tags). The open element is not
# closed if a scope boundary lies between it and the new tag.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "button": (["button"], []),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element, or an inline element treated as a boilerplate container.

    `names` holds its classes and roles, and `anchor` its id. `first_block` is the number of text
    blocks that precede it in the document.
    """

    tag: str
    parent: Element | None
    first_block: int = 0
    names: str = ""
    anchor: str = ""
    children: list[Element] = field(default_factory=list)


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text uninterrupted by block elements, with its innermost enclosing element.

    `has_lead_in` is true if it starts with a link or emphasis, such as a comment author's name.
    """

    text: str
    link_chars: int
    element: Element
    has_lead_in: bool
    has_time: bool


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        ("hidden" in attributes and attributes["hidden"] != "until-found")
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_link_target(tag: str, attributes: dict[str, str | None]) -> bool:
    return (
        tag == "a"
        and "href" not in attributes
        and ("name" in attributes or "id" in attributes)
    )


class Outline(HTMLParser):
    """Parses a page into `elements` and text `blocks`, both in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", None)]
        self.blocks = []
        self._open: list[tuple[str, Element]] = [("", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._skipping_from: int | None = None
        self._begin_block()
        # Truncate numeric character references: Python rejects integers with thousands of digits,
        # and eight digits are already outside the Unicode range.
        self.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html).replace("<![", "<! ["))
        # Flush the trailing text. Calling close() would also emit a truncated tag as text.
        self.feed(" ")
        self._end_block()

    def _depth(self, tags: list[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _begin_block(self) -> None:
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._link_chars = 0
        self._after_break = self._has_lead_in = self._has_time = False

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            element = self._holder
            self.blocks.append(
                Block(text, link_chars, element, self._has_lead_in, self._has_time)
            )
        self._begin_block()

    def _close(self, tags: list[str], scope_tags: list[str]) -> None:
        depth = self._depth(tags)
        if not depth or depth <= self._depth(scope_tags):
            return
        outer = self._open[depth - 1][1]
        inner = self._open[-1][1]
        if inner is not outer and (
            inner.tag in _BLOCK_TAGS or inner.parent is not outer
        ):
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()
        if self._skipping_from and self._skipping_from >= depth:
            self._skipping_from = None

    def _close_inline(self, tag: str) -> None:
        """Close an inline element. Blocks opened inside a plain inline element stay open."""
        if not (depth := self._depth([tag])):
            return
        element = self._open[depth][1]
        is_plain = element is self._open[depth - 1][1] and self._skipping_from != depth
        if is_plain and self._block_depths[-1] > depth:
            self._open[depth] = "", element
            self._depths[""].append(self._depths[tag].pop())
        else:
            self._close([tag], [])

    def _is_box(self, tag: str, names: str) -> bool:
        """Return whether a boilerplate-named inline element starts a block between paragraphs.

        The element owns that block only if no other text follows it within the block, so words are
        never dropped from a sentence.
        """
        parent_tag = self._open[-1][1].tag
        if (
            self._parts
            or parent_tag in PARAGRAPH_TAGS
            or parent_tag in _CELL_TAGS
            or tag == "html"
        ):
            return False
        return classify_names(names, "").is_beyond_doubt

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close(["p"], _PARAGRAPH_SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        elif tag == "a":
            self._close_inline(tag)
        if not self._skipping_from:
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self.handle_data(" ")
                self._after_break = True
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        element = self._open[-1][1]
        depth = len(self._open)
        is_hidden = (
            attributes
            and tag not in ("html", "body", "main")
            and _is_hidden(attributes)
        )
        if tag in _NON_CONTENT_TAGS or is_hidden:
            self._skipping_from = self._skipping_from or depth
        elif _is_link_target(tag, attributes):
            return
        elif not self._skipping_from:
            names = " ".join(
                filter(None, map(attributes.get, ("class", "role", "itemprop")))
            )
            if tag in _BLOCK_TAGS or self._is_box(tag, names):
                element = Element(
                    tag, element, len(self.blocks), names, attributes.get("id") or ""
                )
                element.parent.children.append(element)
                self.elements.append(element)
        if tag in _BLOCK_TAGS:
            self._block_depths.append(depth)
        self._depths[tag].append(depth)
        self._open.append((tag, element))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._depths[tag]):
            self.handle_startendtag(tag, [])
        elif tag in _NON_CONTENT_TAGS or tag in _TABLE_PARTS:
            self._close([tag], [])
        elif tag not in _BLOCK_TAGS:
            self._close_inline(tag)
        elif tag != "body" or self._block_depths[-1] == self._depth([tag]):
            self._close(
                list(HEADING_TAGS) if tag in HEADING_TAGS else [tag], _CELL_TAGS
            )

    def handle_data(self, data: str) -> None:
        if self._skipping_from or (not self._parts and data.isspace()):
            return
        self._has_lead_in |= not self._parts and self._open[-1][0] in _LEAD_IN_TAGS
        self._has_time |= bool(self._depths["time"])
        self._parts.append(data)
        if data.strip():
            self._holder, self._after_break = self._open[-1][1], False
        if self._depths["a"]:
            self._link_chars += len(data.strip())

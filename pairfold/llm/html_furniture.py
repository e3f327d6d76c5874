"""Compute text statistics for each element of a page and detect boilerplate.

Class, role and id names alone are not decisive. An element is boilerplate if its name-based score
exceeds the structural evidence of content: having text or a heading, being a section, or containing
the article. Reader comments are also detected without names, as a run of similar sibling entries
at the end of the post or after it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pairfold.llm.html_names import THREAD_WORDS, classify_names, tokenize_name
from pairfold.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Block, Element, Outline

MIN_PARAGRAPH_CHARS = 25
LONG_PARAGRAPH_CHARS = 80
LOW_LINK_DENSITY = 0.25

_BYLINE_CHARS = 60
_SENTENCE_ENDS = tuple(".!?。")
_ENTRY_TAGS = frozenset("article blockquote div li".split())
_TABLE_PARTS = frozenset("td th thead tr".split())
_MIN_ENTRIES, _MIN_UNSIGNED_ENTRIES = 3, 5
_DOMINANT_SHARE = 0.75


@dataclass(slots=True)
class ElementStats:
    """Text statistics for a subtree, excluding boilerplate. Blocks are referenced by index."""

    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    n_paragraphs: int = 0
    n_articles: int = 0
    has_headline: bool = False
    has_main: bool = False
    has_time: bool = False
    last_block: int = -1
    last_paragraph: int = -1

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def has_prose(self) -> bool:
        plain_chars = self.chars - self.heading_chars - self.link_chars
        return self.n_paragraphs > 0 and plain_chars >= LONG_PARAGRAPH_CHARS

    def count(self, index: int, block: Block) -> None:
        self.chars += len(block.text)
        self.link_chars += block.link_chars
        self.has_time |= block.has_time
        self.last_block = index
        if block.element.tag in HEADING_TAGS:
            self.heading_chars += len(block.text)
        elif len(block.text) - block.link_chars >= MIN_PARAGRAPH_CHARS:
            self.n_paragraphs += 1
            self.last_paragraph = index

    def add(self, child: ElementStats) -> None:
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.heading_chars += child.heading_chars
        self.n_paragraphs += child.n_paragraphs
        self.n_articles += child.n_articles
        self.has_headline |= child.has_headline
        self.has_main |= child.has_main
        self.has_time |= child.has_time
        self.last_block = max(self.last_block, child.last_block)
        self.last_paragraph = max(self.last_paragraph, child.last_paragraph)


def is_content(element: Element) -> bool:
    """Return whether the element's tag or names mark it as main content."""
    return (
        element.tag in ("article", "main")
        or classify_names(element.names, element.anchor).says_content
    )


def is_header(element: Element) -> bool:
    return (
        element.tag == "header"
        or "header" in classify_names(element.names, element.anchor).words
    )


def _is_prose(block: Block) -> bool:
    is_long = len(block.text) - block.link_chars >= LONG_PARAGRAPH_CHARS
    return block.element.tag not in HEADING_TAGS and (
        is_long or block.text.endswith(_SENTENCE_ENDS)
    )


class Layout:
    """Element statistics and boilerplate classification for a page.

    `tally` maps each element to its statistics, `furniture` is the set of boilerplate elements,
    and `comments` is the subset that are reader comments.
    """

    def __init__(self, outline: Outline):
        self.elements = outline.elements
        self.blocks = outline.blocks
        self.in_article, self.comments = set(), set()
        for element in self.elements:
            if element.parent in self.in_article or element.tag == "article":
                self.in_article.add(element)
        self._weigh()
        if threads := self._threads():
            self.comments.update(threads)
            self._weigh()

    def _weigh(self) -> None:
        self.tally, self.furniture = {
            element: ElementStats() for element in self.elements
        }, set()
        # Block index of each element's last direct paragraph, ignoring nested containers.
        self._last_own_paragraph = {}
        for index, block in enumerate(self.blocks):
            element = block.element
            self.tally[element].count(index, block)
            if self.tally[element].last_paragraph == index:
                self._last_own_paragraph[
                    element.parent if element.tag == "p" else element
                ] = index
        for element in self.elements[:0:-1]:
            stats = self.tally[element]
            stats.n_articles += element.tag == "article"
            stats.has_main |= element.tag == "main"
            stats.has_headline |= element.tag == "h1"
            if element in self.comments or self._is_furniture(element, stats):
                self.furniture.add(element)
                if classify_names(element.names, element.anchor).says_comments:
                    self.comments.add(element)
            else:
                self.tally[element.parent].add(stats)

    def _is_furniture(self, element: Element, stats: ElementStats) -> bool:
        signals = classify_names(element.names, element.anchor)
        if stats.has_main or element.tag == "body" or element.tag in HEADING_TAGS:
            return False
        if element.tag in _TABLE_PARTS and not stats.has_prose and not stats.link_chars:
            return False
        if is_header(element) and not signals.says_content and not stats.n_articles:
            if not self._heads_a_text(element):
                return True
        if stats.has_headline and stats.has_prose and not signals.says_comments:
            return False
        if element.tag == "form":
            return not stats.n_articles
        return bool(signals.suspicion) and signals.suspicion > self._signs_of_prose(
            element, stats
        )

    def _heads_a_text(self, header: Element) -> bool:
        parent = header.parent
        parent_has_content = is_content(parent) or parent in self._last_own_paragraph
        return header in self.in_article or (
            parent_has_content and parent.tag not in ("", "body")
        )

    def _signs_of_prose(self, element: Element, stats: ElementStats) -> int:
        if not stats.chars:
            return 0
        first = self.blocks[element.first_block]
        has_heading = first.element.tag in HEADING_TAGS
        if stats.link_density >= LOW_LINK_DENSITY:
            return int(
                element.tag in PARAGRAPH_TAGS
                or (has_heading and stats.n_paragraphs > 0)
            )
        is_section = (
            has_heading
            and bool(element.anchor)
            and self._is_chapter(element, first.text)
        )
        return (
            1
            + has_heading
            + (element.tag in ("article", "p", "section"))
            + 2 * is_section
        )

    def _is_chapter(self, element: Element, heading: str) -> bool:
        """Return whether the element is an article section, whose id usually matches its heading.

        A comment section's id can match its heading too, but comments come last.
        """
        id_matches_heading = tokenize_name(element.anchor) <= tokenize_name(heading)
        if self.tally[element.parent].last_paragraph > self.tally[element].last_block:
            return id_matches_heading or element.tag == "section"
        return (
            id_matches_heading
            and not classify_names(element.names, element.anchor).says_comments
        )

    def _entries(self, parent: Element) -> list[Element]:
        """Return the largest group of children that share a tag and first class.

        Children with headings count only if they are `article` elements without an `h1`.
        """
        groups = defaultdict(list)
        for child in parent.children:
            stats = self.tally[child]
            if child.tag in _ENTRY_TAGS and stats.chars and child not in self.furniture:
                if not stats.heading_chars or (
                    child.tag == "article" and not stats.has_headline
                ):
                    groups[child.tag, child.names.partition(" ")[0]].append(child)
        return max(groups.values(), key=len, default=[])

    def _has_byline(self, entry: Element) -> bool:
        first = self.blocks[entry.first_block]
        last = self.blocks[self.tally[entry].last_block]
        short_texts = [
            text for text in (first.text, last.text) if len(text) < _BYLINE_CHARS
        ]
        has_body = first is not last and self.tally[entry].n_paragraphs > 0
        return has_body and any(
            not text.endswith(_SENTENCE_ENDS) for text in short_texts
        )

    def _is_thread(
        self, parent: Element, entries: list[Element], post_ends: set[int]
    ) -> bool:
        """Return whether the entries form a comment thread.

        The closer they are to the article, the more evidence is required.
        """

        def most_entries_match(predicate: Callable[[Element], bool]) -> bool:
            return sum(map(predicate, entries)) >= _DOMINANT_SHARE * len(entries)

        start = entries[0].first_block
        end = self.tally[entries[-1]].last_block
        if any(
            self._last_own_paragraph.get(node, -1) > end
            for node in (parent, parent.parent)
        ):
            if parent in self.in_article or start - 1 not in post_ends:
                return False
        previous = self.blocks[start - 1]
        keywords = classify_names(parent.names, parent.anchor).words
        keywords |= (
            tokenize_name(previous.text)
            if previous.element.tag in HEADING_TAGS
            else set()
        )
        has_bylines = most_entries_match(self._has_byline)
        has_authors = has_bylines or most_entries_match(
            lambda entry: self.blocks[entry.first_block].has_lead_in
        )
        is_non_list = entries[0].tag != "li"
        if keywords & THREAD_WORDS and (has_bylines or is_non_list):
            return True
        if has_authors and most_entries_match(lambda entry: self.tally[entry].has_time):
            return has_bylines or parent not in self.in_article
        if parent in self.in_article or is_content(parent):
            return False
        is_long_run = is_non_list and len(entries) >= _MIN_UNSIGNED_ENTRIES
        is_adjacent_thread = start - 1 in post_ends and (has_authors or is_long_run)
        return is_adjacent_thread or (
            has_bylines and not (parent.parent and is_content(parent.parent))
        )

    def _threads(self) -> list[Element]:
        """Return each comment thread's container, or its entries if it also has other content."""
        parents = (node for node in self.elements if len(node.children) >= _MIN_ENTRIES)
        runs = {
            node: run
            for node in parents
            if len(run := self._entries(node)) >= _MIN_ENTRIES
        }
        if not runs:
            return []
        excluded = set()
        post_ends = set()
        thread_elements = []
        for element in self.elements:
            stats = self.tally[element]
            if element in self.furniture or element.parent in excluded:
                excluded.add(element)
            elif 0 < stats.heading_chars < stats.chars and not is_header(element):
                post_ends.add(stats.last_block)
        content_blocks = (
            (i, block)
            for i, block in enumerate(self.blocks)
            if block.element not in excluded
        )
        post_start = next(
            (i for i, block in content_blocks if _is_prose(block)), len(self.blocks)
        )
        for parent, entries in runs.items():
            if post_start < entries[0].first_block and self._is_thread(
                parent, entries, post_ends
            ):
                n_entry_paragraphs = sum(
                    self.tally[entry].n_paragraphs for entry in entries
                )
                has_other_text = self.tally[parent].n_paragraphs > n_entry_paragraphs
                thread_elements += (
                    entries
                    if has_other_text or post_start >= parent.first_block
                    else [parent]
                )
        return thread_elements

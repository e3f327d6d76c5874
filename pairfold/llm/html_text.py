"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count. The score propagates to its ancestors with
decreasing weights, stopping at boilerplate elements. Paragraph scores and container totals are both
discounted by link density. Class, role and id names only raise or lower a container's score. The
top-scoring container is kept, along with any siblings that also look like article content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from pairfold.llm.frames import text_of
from pairfold.llm.html_furniture import (
    LOW_LINK_DENSITY,
    LONG_PARAGRAPH_CHARS,
    MIN_PARAGRAPH_CHARS,
    Layout,
    is_content,
    is_header,
)
from pairfold.llm.html_names import classify_names
from pairfold.llm.html_tree import PARAGRAPH_TAGS, Block, Element, Outline
from pairfold.llm.tasks import apply_arrow_udf

_COMMAS = ",،、，"
_CHARS_PER_POINT = 100
_ANCESTOR_WEIGHTS = 1, 1 / 2, 1 / 6, 1 / 9, 1 / 12
_CONTENT_BONUS = 25
_HEADLINE_BONUS = 10
_LIKELY_BOILERPLATE_WEIGHT = 0.1
_STRONG_BOILERPLATE_WEIGHT = 0.02
_SIBLING_SCORE_RATIO = 0.2
_ALTERNATIVE_SCORE_RATIO = 0.75
_HIGH_LINK_DENSITY = 0.5
# These tags are part of the surrounding text, so their points go to the enclosing container.
_NON_CONTAINER_TAGS = PARAGRAPH_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "header",
    "hgroup",
    "ol",
    "ul",
}


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


class ScoredPage:
    """Scores a page's containers and selects the text blocks of its main content."""

    def __init__(self, outline: Outline):
        self.layout = layout = Layout(outline)
        self._containers, self._weights = {}, {None: 1.0}
        for element in outline.elements:
            is_boilerplate = element in layout.furniture
            parent = element.parent
            is_non_container = element.tag in _NON_CONTAINER_TAGS and not is_boilerplate
            self._containers[element] = (
                self._containers[parent] if is_non_container else element
            )
            weight = self._furniture_weight(element) if is_boilerplate else 1
            self._weights[element] = self._weights[parent] * weight
        headlines = (
            block.element for block in layout.blocks if block.element.tag == "h1"
        )
        self._headlined = set(map(self._containers.get, headlines))
        self.points = self._pass_points()

    def _furniture_weight(self, element: Element) -> float:
        if element in self.layout.comments:
            return 0
        is_strong = (
            is_header(element) or classify_names(element.names, element.anchor).is_sure
        )
        return _STRONG_BOILERPLATE_WEIGHT if is_strong else _LIKELY_BOILERPLATE_WEIGHT

    def _pass_points(self) -> Counter:
        points = Counter()
        for block in self.layout.blocks:
            length = len(block.text)
            block_score = length / _CHARS_PER_POINT
            if length >= MIN_PARAGRAPH_CHARS:
                block_score += 1 + sum(map(block.text.count, _COMMAS))
            block_score *= 1 - block.link_chars / length
            ancestors = _self_and_ancestors(self._containers[block.element])
            for ancestor, weight in zip(ancestors, _ANCESTOR_WEIGHTS):
                points[ancestor] += block_score * weight
                if ancestor in self.layout.furniture:
                    break
        return points

    def merit(self, element: Element, bonus: float = 0) -> float:
        non_link_ratio = 1 - self.layout.tally[element].link_density
        return (self.points[element] + bonus) * non_link_ratio * self._weights[element]

    def score(self, element: Element) -> float:
        stats = self.layout.tally[element]
        has_headline_and_body = (
            element in self._headlined and stats.chars > stats.heading_chars
        )
        bonus = (
            _CONTENT_BONUS
            if is_content(element)
            else _HEADLINE_BONUS * has_headline_and_body
        )
        return self.merit(element, bonus)

    def _candidates(self) -> list[Element]:
        """Return the candidate containers in document order.

        A container within boilerplate needs a heading and prose, plus either a weak boilerplate
        signal or a tag or name that marks it as content.
        """

        def is_candidate(element: Element) -> bool:
            weight = self._weights[element]
            stats = self.layout.tally[element]
            is_ambiguous = weight >= _LIKELY_BOILERPLATE_WEIGHT or (
                weight and is_content(element)
            )
            return weight == 1 or bool(
                is_ambiguous and stats.heading_chars and stats.has_prose
            )

        return [
            node
            for node in self.layout.elements
            if node in self.points and is_candidate(node)
        ]

    def best_container(self) -> Element | None:
        """Return the main content container, or None if there are no candidates.

        The top-scoring candidate is expanded to a nearby enclosing `article`, or otherwise to a
        common ancestor of similar candidates and any wrappers that add no text.
        """
        candidates = self._candidates()
        stats = self.layout.tally
        if not candidates:
            return None
        best = max(candidates, key=self.score)
        ancestors = islice(_self_and_ancestors(best), len(_ANCESTOR_WEIGHTS))
        ancestors = [
            element
            for element in ancestors
            if self._weights[element] == self._weights[best]
        ]
        if article := next(
            (element for element in ancestors if element.tag == "article"), None
        ):
            return article
        level = 0
        min_score = (
            _SIBLING_SCORE_RATIO if best.names else _ALTERNATIVE_SCORE_RATIO
        ) * self.merit(best)
        for other in candidates:
            if (other.tag, other.names) == (best.tag, best.names) and self.merit(
                other
            ) >= min_score:
                common_levels = (
                    i
                    for i, (a, b) in enumerate(
                        zip(ancestors, _self_and_ancestors(other))
                    )
                    if a is b
                )
                level = max(level, next(common_levels, 0))
        best = ancestors[level if level > 1 else 0]
        while best.parent and best.tag != "main" and best not in self.layout.furniture:
            if stats[best.parent].chars != stats[best].chars:
                break
            best = best.parent
        return best

    def _joins(self, sibling: Element, best: Element, min_score: float) -> bool:
        stats = self.layout.tally[sibling]
        if stats.link_density >= LOW_LINK_DENSITY:
            return False
        if sibling.first_block < best.first_block:
            needs_intro = (
                best.tag != "article" and not self.layout.tally[best].has_headline
            )
            is_intro = needs_intro and stats.has_headline and stats.has_prose
            if is_intro or stats.heading_chars == stats.chars:
                return True
        if sibling.names == best.names and sibling.tag == best.tag:
            if best.names or best.tag == "section":
                return True
        return best.tag not in ("article", "main") and self.merit(sibling) >= min_score

    def _is_menu(self, element: Element, best: Element) -> bool:
        """Return whether the element is a navigation menu.

        Links count as article content if they are laid out as text and are part of its flow.
        """
        layout = self.layout
        stats = self.layout.tally[element]
        if element.tag in PARAGRAPH_TAGS or stats.link_density <= _HIGH_LINK_DENSITY:
            return False
        if element.tag == "div" and not element.children:
            return True
        is_nested = layout.tally[element.parent].link_density > _HIGH_LINK_DENSITY
        follows_colon = layout.blocks[element.first_block - 1].text.endswith(":")
        precedes_text = layout.tally[best].last_paragraph > stats.last_block
        is_in_flow = (
            follows_colon or precedes_text or (is_nested and element.parent is not best)
        )
        return not (is_in_flow or element.tag == "ol" or element in layout.in_article)

    def kept_blocks(self) -> list[Block]:
        layout, best = self.layout, self.best_container()
        if not best:
            return []
        min_score = max(_SIBLING_SCORE_RATIO * max(map(self.merit, self.points)), 3)
        selected = {best}
        for element in layout.elements:
            if element is best or element in layout.furniture:
                continue
            if element.parent is best.parent:
                is_selected = self._joins(element, best, min_score)
            else:
                is_selected = element.parent in selected and not self._is_menu(
                    element, best
                )
            if is_selected:
                selected.add(element)
        blocks = [
            b
            for b in layout.blocks
            if b.element in selected or self._is_stray_prose(b, best)
        ]
        return blocks if best in layout.in_article else self._from_the_headline(blocks)

    def _is_stray_prose(self, block: Block, best: Element) -> bool:
        """Return whether the block is a sibling paragraph to include with `best`.

        Always false if `best` is an `article` or `main`, which should contain the whole article.
        """
        container = block.element.parent if block.element.tag == "p" else block.element
        if container is not best.parent or best.tag in ("article", "main"):
            return False
        if block.element in self.layout.furniture:
            return False
        if len(block.text) >= LONG_PARAGRAPH_CHARS:
            return block.link_chars < LOW_LINK_DENSITY * len(block.text)
        return not block.link_chars and block.text.endswith(".")

    def _from_the_headline(self, blocks: list[Block]) -> list[Block]:
        """Drop the blocks before the headline if they are all in leaf `div` elements."""
        for index, block in enumerate(blocks[:-1]):
            if block.element.tag != "div" or block.element.children:
                return blocks[index:] if block.element.tag == "h1" else blocks
        return blocks


def main_text(html: str) -> str:
    """Return the article text of a page, one block per line."""
    return "\n".join(block.text for block in ScoredPage(Outline(html)).kept_blocks())


def _extract(batch: pa.Array) -> list[str]:
    return list(map(main_text, batch.to_pylist()))


def extract_main_text(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column with each page's article text, in a single pass without a shuffle.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, hidden elements and reader
    comments are removed. Character references are decoded, whitespace within a block is collapsed
    to a single space, and blocks are joined with newlines. Ties between containers are broken by
    document order. Null or empty HTML, or a page without an article, produces an empty string.
    Malformed markup is parsed on a best-effort basis, with no limit on nesting depth.
    """
    return pages_df.withColumn(
        "text", apply_arrow_udf(_extract, "string", text_of(html))
    )

"""Score how strongly an element's class, role and id indicate boilerplate."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

# Keyword sets, in order: reader comments, near-certain boilerplate, possible comment threads,
# likely boilerplate, main content, and neutral words.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_STRONG_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies footer gdpr masthead nav navbar newsletter pager pagination popup "
    "promo sidebar signup sponsored subscribe".split()
)
THREAD_WORDS = _COMMENT_WORDS | frozenset(
    "discussion feedback reactions responses talk".split()
)
_LIKELY_BOILERPLATE_WORDS = (
    _STRONG_BOILERPLATE_WORDS
    | THREAD_WORDS
    | frozenset(
        "alert banner dialog menu modal navigation notice related search share sharing social "
        "sponsor toolbar widget".split()
    )
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_NEUTRAL_WORDS = _CONTENT_WORDS | frozenset(
    "area articles bar block bottom box buttons container form icons inline inner item left links "
    "list outer page panel posts primary reader right section site slot stories top unit user wrap "
    "wrapper".split()
)
# Names containing these words describe a state or topic, e.g. "has-sidebar" or "tag-social".
_MODIFIER_WORDS = frozenset("category closed has no open tag with without".split())

_MAX_BOILERPLATE_SCORE = 5
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class NameSignals(NamedTuple):
    """Signals from an element's names. `suspicion` is a boilerplate score from 0 (none) to 5."""

    suspicion: int
    says_content: bool
    words: frozenset[str]

    @property
    def says_comments(self) -> bool:
        return bool(self.words & _COMMENT_WORDS)

    @property
    def is_sure(self) -> bool:
        return bool(self.words & _STRONG_BOILERPLATE_WORDS)

    @property
    def is_beyond_doubt(self) -> bool:
        """Whether a class name unambiguously indicates boilerplate.

        Comment keywords are excluded because "comment" can also mark up source code.
        """
        return self.suspicion == _MAX_BOILERPLATE_SCORE and not self.says_comments


def tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in _WORD.findall(name)}


def _boilerplate_score(words: set[str], is_class: bool) -> int:
    """Return the boilerplate score of one tokenized name.

    Unrelated words lower the score, as in "binary-search". Ids carry less weight than classes.
    """
    if _LIKELY_BOILERPLATE_WORDS.isdisjoint(words):
        return 0
    is_strong = bool(words & _STRONG_BOILERPLATE_WORDS)
    is_unambiguous = words <= _LIKELY_BOILERPLATE_WORDS | _NEUTRAL_WORDS
    return (
        2 + 2 * is_strong + is_class
        if is_unambiguous
        else 1 + is_strong * (1 + is_class)
    )


@lru_cache(maxsize=1_024)
def classify_names(names: str, anchor: str) -> NameSignals:
    max_score = 0
    all_words = set()
    indicates_content = False
    for name, is_class in [(anchor, False), *((name, True) for name in names.split())]:
        words = tokenize_name(name)
        if _MODIFIER_WORDS.isdisjoint(words):
            score = _boilerplate_score(words, is_class)
            indicates_content |= not score and bool(words & _CONTENT_WORDS)
            max_score = max(max_score, score)
            all_words |= words
    return NameSignals(max_score, indicates_content, frozenset(all_words))

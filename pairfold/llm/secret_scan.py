"""Credential detection using regex patterns and sliding-window entropy.

A candidate is a long run of characters that can appear in keys. Within it, each character class
(hex, lower case, base32, base36, base64) has its own window size and entropy threshold, because a
random string's entropy depends on its alphabet. Ordinary words can also reach these thresholds, so
spelling heuristics filter out word-like windows. Sliding windows detect a key even when it is
embedded in a long low-entropy string.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from pairfold.llm.frames import text_of
from pairfold.llm.spans import SPANS_TYPE, Span, extend_spans
from pairfold.llm.tasks import apply_arrow_udf


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of `characters` in which any `window` has at least `min_bits` per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


PATTERN_KINDS = "assign", "access", "hex"
# 95% of random windows reach these thresholds, so a key spanning several windows nearly always
# does. The class with the largest alphabet comes first.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.75),
    CharacterClass("entropy_base36", "a-z0-9", 20, 3.5),
    CharacterClass("entropy_base32", "A-Z2-7", 16, 3.2),
    CharacterClass("entropy_lower", "a-z", 20, 3.35),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
)
# A high-entropy substring is ignored if the path segments it covers fully match one of these.
ALLOWED_VALUES = (
    # Placeholders as separate words: lower case, capitalised or upper case.
    r".*(?<![A-Za-z])(?i:example|sample|placeholder|changeme|dummy)(?!(?!key|token)[a-z]).*",
    r".*(?:Example|Sample|Placeholder|Change[Mm]e|Dummy)(?![a-z]).*",
    r".*(?:EXAMPLE|PLACEHOLDER|CHANGEME|(?i:your[_-]|xxxxxx)).*",
    # Alphabet, digit and keyboard sequences.
    r"(?i:.*(?:abcdefgh|01234567|12345678|qwertyui).*)",
    # UUIDs.
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
)
# Candidates directly after one of these prefixes (inline images and checksums) are also ignored.
ALLOWED_PREFIXES = (
    r";base64,",
    r"(?i:\b(?:sha-?(?:1|256|384|512)|md5|commit|integrity)\W{1,3})",
)

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIN_ASSIGNED_LENGTH = 12
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_MIN_MEAN_WORD_LENGTH = 3.5
_MAX_WORD_LENGTH = 15
_PLAIN_WORD = re.compile(r"(?:[A-Z]*|[a-z]*(?:[A-Z][a-z]{2,})*)[0-9]*")
# Each letter and its common successors in words. About 60% of random bigrams are not listed.
_LETTER_SUCCESSORS = (
    "a:bcdefghiklmnprstuvwxyz b:abeijlorsuy c:acehiklorstuy d:adegilorsuy "
    "e:abcdefghiklmnopqrstuvwxy f:aefilorstuy g:aeghilmnorsuy h:aeilmnortuy i:abcdefgklmnoprstvxz "
    "j:aeiou k:aeilnosu l:adefilostuy m:abeimopsuy n:acdefgiklnostuvyz o:abcdefgiklmnoprstuvwx "
    "p:aehiloprstuy q:u r:abcdefgiklmnorstuvy s:acehiklmopstuwy t:acehilorstuwyz "
    "u:abcdefgiklmnprst v:aeiou w:aehinors x:ceipt y:aeimnopst z:aeiou"
)
_COMMON_BIGRAMS = {
    entry[0] + successor
    for entry in _LETTER_SUCCESSORS.split()
    for successor in entry[2:]
}
_CAPITALISED_PATTERN = re.compile(r"[A-Z][a-z]{2}")
_CONSONANT_RUN_PATTERN = re.compile(r"[b-df-hj-np-tv-xz]{4}")
_RARE_LETTER_PATTERN = re.compile(r"[jqxz]")
_MIN_MEAN_ANOMALY_SCORE = 0.4


def window_entropies(value: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    Entropy is log2(window) - sum(n * log2(n)) / window over the character counts n. Each step
    updates only two counts, so it takes constant time.
    """
    terms = [n * math.log2(max(n, 1)) for n in range(window + 1)]
    deltas = [(after - before) / window for before, after in pairwise(terms)]
    counts, entropy = Counter(), math.log2(window)
    for pos, incoming in enumerate(value):
        if pos >= window:
            outgoing = value[pos - window]
            counts[outgoing] -= 1
            entropy += deltas[counts[outgoing]]
        entropy -= deltas[counts[incoming]]
        counts[incoming] += 1
        if pos >= window - 1:
            yield entropy


def _is_word_like(value: str) -> bool:
    """Return whether `value` resembles a long word, identifier or path.

    These switch between upper case, lower case and digits far less often than keys do.
    """
    tokens = _WORD_OR_NUMBER.findall(value)
    is_upper_with_digits = value.isupper() and value.isalnum() and not value.isalpha()
    return (
        sum(map(len, tokens)) >= _MIN_MEAN_WORD_LENGTH * len(tokens)
        and not is_upper_with_digits
    )


def _flag_unusual_bigrams(value: str) -> Iterator[bool]:
    """Yield whether each character bigram is rare in ordinary words and numbers."""
    for pos, (first, second) in enumerate(pairwise(value), 1):
        bigram = first + second
        if not bigram.isalpha():
            yield bigram.isalnum() and not bigram.isdigit()
        elif first.islower() and second.isupper():
            word = _CAPITALISED_PATTERN.match(value, pos)
            yield not word or word[0][:2].lower() not in _COMMON_BIGRAMS
        else:
            yield bigram.lower() not in _COMMON_BIGRAMS


def _bigram_anomaly_scores(value: str) -> Iterator[int]:
    """Yield an anomaly score for each bigram.

    An unusual bigram scores 2 if it contains a rare letter and 1 otherwise. Any other bigram scores
    1 if it ends a run of four consonants and 0 otherwise.
    """
    for end, is_unusual in enumerate(_flag_unusual_bigrams(value), 2):
        if is_unusual:
            yield 2 if _RARE_LETTER_PATTERN.search(value, end - 2, end) else 1
        else:
            yield 1 if end >= 4 and _CONSONANT_RUN_PATTERN.match(value, end - 4) else 0


def _find_high_entropy_windows(run: str, char_class: CharacterClass) -> list[int]:
    """Return the start offsets of windows that reach the entropy threshold.

    If the run is word-like, a window must also reach the minimum mean bigram anomaly score.
    """
    entropies = window_entropies(run, char_class.window)
    starts = [
        start for start, bits in enumerate(entropies) if bits >= char_class.min_bits
    ]
    if not starts or not _is_word_like(run):
        return starts
    prefix_sums = [0, *accumulate(_bigram_anomaly_scores(run))]
    n_bigrams = char_class.window - 1
    return [
        i
        for i in starts
        if prefix_sums[i + n_bigrams] - prefix_sums[i]
        >= _MIN_MEAN_ANOMALY_SCORE * n_bigrams
    ]


class _PathSegments:
    """A candidate split on slashes, with cached allow-list checks."""

    def __init__(self, candidate: re.Match, allowed_values: Sequence[re.Pattern]):
        self._parts = candidate[0].split("/")
        self._allowed_values = allowed_values
        widths = (len(part) + 1 for part in self._parts[:-1])
        self._starts = list(accumulate(widths, initial=candidate.start()))
        self._verdicts: dict[tuple[int, int], bool] = {}

    def _is_allowed(self, first: int, stop: int) -> bool:
        """Check a segment range against the allow-list, trimming folder names at either end.

        A window that mostly covers a key can also overlap the adjacent folder names.
        """
        if (first, stop) not in self._verdicts:
            non_folders = [
                i for i in range(first, stop) if not _is_folder_name(self._parts[i])
            ]
            text = "/".join(
                self._parts[non_folders[0] : non_folders[-1] + 1]
                if non_folders
                else self._parts[first:stop]
            )
            self._verdicts[first, stop] = any(
                v.fullmatch(text) for v in self._allowed_values
            )
        return self._verdicts[first, stop]

    def allow(self, starts: Iterable[int], width: int) -> bool:
        """Return whether every segment range covered by these windows is on the allow-list."""
        segment_ranges = []
        for start in starts:
            first = bisect_right(self._starts, start) - 1
            if not segment_ranges or first >= segment_ranges[-1][1]:
                segment_ranges.append([first, None])
            segment_ranges[-1][1] = bisect_left(self._starts, start + width)
        return all(self._is_allowed(*segment_range) for segment_range in segment_ranges)


def _is_folder_name(segment: str) -> bool:
    words = re.split("[_-]", segment)
    return all(
        len(word) <= _MAX_WORD_LENGTH and _PLAIN_WORD.fullmatch(word) for word in words
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGN.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())
    yield from (Span("access", *match.span()) for match in _ACCESS.finditer(text))
    yield from (Span("hex", *match.span()) for match in _HEX.finditer(text))


class SecretScanner:
    """Scans individual texts for credentials. Used by `find_secrets`."""

    def __init__(
        self,
        classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allowed_values: Sequence[str] = ALLOWED_VALUES,
        allowed_prefixes: Sequence[str] = ALLOWED_PREFIXES,
    ):
        self._runs = {
            c: re.compile(f"[{c.characters}]{{{c.window},}}") for c in classes
        }
        ascii_chars = "".join(map(chr, range(128)))
        alphabet = "".join(
            re.findall("|".join(f"[{c.characters}]" for c in classes), ascii_chars)
        )
        min_window = min(c.window for c in classes)
        self._candidate = re.compile(f"[{re.escape(alphabet)}]{{{min_window},}}")
        self._allowed_values = [re.compile(pattern) for pattern in allowed_values]
        self._allowed_prefixes = [re.compile(pattern) for pattern in allowed_prefixes]
        self.kinds = *PATTERN_KINDS, *(c.kind for c in classes)

    def _random_runs(self, candidate: re.Match) -> list[Span]:
        """Return each class's high-entropy runs, except those inside an earlier class's span."""
        spans = []
        segments = _PathSegments(candidate, self._allowed_values)
        for char_class, pattern in self._runs.items():
            width = char_class.window
            class_spans = [
                Span(char_class.kind, *run.span())
                for run in pattern.finditer(candidate.string, *candidate.span())
                if not segments.allow(
                    (
                        run.start() + i
                        for i in _find_high_entropy_windows(run[0], char_class)
                    ),
                    width,
                )
            ]
            if class_spans:
                spans = extend_spans(spans, class_spans, self.kinds)
                if class_spans[0][1:] == candidate.span():
                    break
        return spans

    def _unannounced(
        self, text: str, spans_by_start: dict[int, list[Span]]
    ) -> Iterator[Span]:
        """Filter out spans of candidates that start within or directly after an allowed prefix."""
        starts = list(spans_by_start)
        for prefix in self._allowed_prefixes if starts else []:
            for match in prefix.finditer(text):
                first, stop = (bisect_right(starts, pos) for pos in match.span())
                spans_by_start.update(dict.fromkeys(starts[first:stop], []))
        return chain.from_iterable(spans_by_start.values())

    def scan(self, text: str) -> list[Span]:
        candidates = self._candidate.finditer(text)
        spans_by_start = {
            c.start(): spans for c in candidates if (spans := self._random_runs(c))
        }
        return extend_spans(
            find_pattern_spans(text),
            self._unannounced(text, spans_by_start),
            self.kinds,
        )

    def __call__(self, batch: pa.Array) -> list[list[Span]]:
        return list(map(self.scan, batch.to_pylist()))


def find_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, text: str = "text"
) -> DataFrame:
    """Add a `spans` column with each likely credential's `kind`, `start` and `end`, in code points.

    Regex patterns match assignments to names such as `password` (the span includes the name), cloud
    access key ids and long hex strings; these matches are always reported. A high-entropy run is
    also reported unless it lies within a pattern match, its high-entropy windows contain only
    words, or it is on the scanner's allow-lists. Allowed values are matched against the path
    segments of those windows, so a folder named "sample" does not suppress a key. Spans are sorted
    by start and then by kind. Null or empty text produces no spans. Runs in time linear in the text
    length and requires no shuffle.
    """
    return docs.withColumn(
        "spans", apply_arrow_udf(scanner or SecretScanner(), SPANS_TYPE, text_of(text))
    )

"""Labelled text spans. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind string, start int, end int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def extend_spans(
    base: Iterable[Span], extra: Iterable[Span], kinds: Sequence[str]
) -> list[Span]:
    """Return `base` plus the `extra` spans not inside any base span, sorted by start, then kind."""

    def sort_key(span: Span) -> tuple[int, int]:
        return span.start, kinds.index(span.kind)

    base = sorted(base, key=sort_key)
    starts = [span.start for span in base]
    max_ends = [0, *accumulate((span.end for span in base), max)]
    new_spans = [
        span for span in extra if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(base + new_spans, key=sort_key)


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with `[KIND]`, merging overlapping spans. `spans` must be sorted."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build the summary columns for `spans`.

    These are an `n_<kind>` count for each base kind, a SHA-256 digest of the base spans, and all
    spans formatted as `kind:start:end`.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]

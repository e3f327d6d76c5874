"""PII detection and masking using strict regex patterns and a trained tagger.

The patterns match e-mail addresses, IPv4 addresses, card numbers and international phone numbers. A
conditional random field adds entities that can only be detected from token shape and context:
names, street addresses, dates of birth, ID and account numbers, and other contact detail formats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import column
from pairfold.llm.crf import Tagger, train_tagger
from pairfold.llm.frames import text_of
from pairfold.llm.pii_examples import generate_example_table
from pairfold.llm.secret_scan import SecretScanner
from pairfold.llm.spans import SPANS_TYPE, Span, extend_spans, redact_spans
from pairfold.llm.tasks import apply_arrow_udf

PATTERN_KINDS = "email", "ip", "card", "phone"

# _EMAIL and _IP match their leading run even if the optional group fails. This consumes the run in
# one step, whereas retrying from each of its characters would take quadratic time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_OR_AT = re.compile(r"[0-9@]")


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return (len(significant), significant) <= (3, "255")


def _digits(match: re.Match) -> str:
    return "".join(filter(str.isdigit, match[0]))


def _passes_luhn(digits: str) -> bool:
    values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _line_spans(text: str, start: int, end: int) -> Iterator[Span]:
    for match in _EMAIL.finditer(text, start, end):
        if match[1]:
            yield Span("email", *match.span())
    for match in _IP.finditer(text, start, end):
        if match[1] and all(map(_is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text, start, end):
        if 14 <= len(digits := _digits(match)) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text, start, end):
        if 10 <= len(_digits(match)) <= 15:
            yield Span("phone", *match.span())


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield regex matches that pass validation. Only lines with a digit or an @ are scanned."""
    end = 0
    while match := _DIGIT_OR_AT.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) + 1 or len(text)
        yield from _line_spans(text, start, end)


@lru_cache(maxsize=1)
def default_tagger(spark: SparkSession) -> Tagger:
    """Return a tagger trained on built-in synthetic sentences. `save` it to avoid retraining."""
    return train_tagger(generate_example_table(spark))


def _find_batch_spans(tagger: Tagger, batch: pa.Array) -> list[list[Span]]:
    texts = batch.to_pylist()
    kinds = PATTERN_KINDS + tagger.kinds
    tagged = zip(texts, tagger.tag(texts))
    return [
        extend_spans(find_pattern_spans(text), spans, kinds) for text, spans in tagged
    ]


def _mask_batch(
    tagger: Tagger, secrets: SecretScanner | None, batch: pa.Array
) -> list[str | None]:
    batch_spans = _find_batch_spans(tagger, batch)
    if secrets:
        batch_spans = [
            sorted(a + b, key=attrgetter("start"))
            for a, b in zip(batch_spans, secrets(batch))
        ]
    return [
        redact_spans(text.as_py(), spans) if spans else None
        for text, spans in zip(batch, batch_spans)
    ]


def find_pii(
    docs: DataFrame, tagger: Tagger | None = None, text: str = "text"
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` (in code points) of detected PII.

    Spans are sorted by start, then by kind. Regex spans are always kept, even if they overlap;
    a tagger span is added unless a regex span contains it. Ties in the tagger's scores favour
    leaving the text untagged, then the kind that sorts first. A null or empty text has no spans.
    Rows are processed independently, without a shuffle.
    """
    find_spans = partial(_find_batch_spans, tagger or default_tagger(docs.sparkSession))
    return docs.withColumn(
        "spans", apply_arrow_udf(find_spans, SPANS_TYPE, text_of(text))
    )


def mask_pii(
    docs: DataFrame,
    tagger: Tagger | None = None,
    text: str = "text",
    secrets: SecretScanner | None = None,
) -> DataFrame:
    """Replace the spans detected by `find_pii` with placeholders such as `[EMAIL]` and `[NAME]`.

    If a `secrets` scanner is given, its spans are masked in the same pass. Overlapping spans share
    one placeholder. Texts without spans (including nulls) and all other columns are unchanged.
    """
    mask_texts = partial(
        _mask_batch, tagger or default_tagger(docs.sparkSession), secrets
    )
    masked = apply_arrow_udf(mask_texts, "string", text_of(text))
    return docs.withColumn(text, F.coalesce(masked, column(text)))

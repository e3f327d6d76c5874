"""Small synthetic corpora that cover common edge cases."""

import random
import re
from functools import cache

import tiktoken

from pairfold.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary
from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key node digest group label place measures language stream identity pos turn offset "
    "chunk number split serial content original __slot __slice"
).split()

ENGLISH_TEXT = (
    "The harbour was quiet when the first boats came in, and the market had not yet opened. A few "
    "traders were laying out crates of ice, while gulls argued over yesterday's scraps.\nBy seven "
    "o'clock the square would be crowded with cooks, tourists and children on their way to school. "
    "Nobody could remember a summer in which the catch had been so good, or prices so low."
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "word",
    "they're here, it's 12345 o'clock  \n\n  and <|endoftext|> we'll go ",
    "Ünïcode: naïve café, 東京タワー, Привет 👩‍👩‍👧  x  y\x85z\x1c \x00 é",
    "a" * 3_000,
    " " * 2_000 + "end",
]

_SYLLABLES = "ka lo mi ten ur sha bel or an tis ve ru pon el di".split()


def generate_text(n_words, seed=0):
    """Generate `n_words` random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = []
    capitalize = True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        words.append((word.title() if capitalize else word) + separator)
        capitalize = "." in separator
    return "".join(words).strip()


LONG_TEXT = generate_text(60_000, seed=99)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return (id, text) rows covering null, empty and very long texts, and duplicate or null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, ENGLISH_TEXT, LONG_TEXT], start=-2))
    return [
        *rows,
        (50, "twice"),
        (50, "twice"),
        (50, "same id"),
        (None, "no id"),
        (None, None),
    ]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (id, text) or (id, text, language, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return frame(spark, rows_with_length, DOCUMENT_SCHEMA)


def add_conflicting_columns(df, *extra_names):
    """Add columns whose names could collide with an operator's internal columns."""
    exprs = [
        f"'mine' AS `{name}`"
        for name in [*INTERNAL_COLUMN_NAMES, "a.b c", *extra_names]
    ]
    return df.selectExpr("*", *exprs, "map('k', 1) AS tags")


def assert_conflicting_columns_preserved(result_df):
    names = [f"`{name}`" for name in [*INTERNAL_COLUMN_NAMES, "a.b c"]]
    assert {value for row in result_df.select(*names).collect() for value in row} == {
        "mine"
    }


@cache
def load_tiktoken_encoding(file, pattern=SPLIT_PATTERN):
    ranks = parse_ranks(read_vocabulary(file))
    return tiktoken.Encoding(
        file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

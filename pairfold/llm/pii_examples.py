"""Synthetic labelled training data for the PII tagger, for users without their own.

All names, addresses and numbers are fake. Sentences are generated from templates: fields named
after a PII kind are labelled, and all other fields produce unlabelled look-alikes (hard negatives).
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession

from pairfold.llm.name_examples import generate_sentence
from pairfold.llm.spans import SPANS_TYPE, Span
from pairfold.llm.word_shapes import CONTEXT_WORDS, CUES

KINDS = "name", "address", "birth", "identity", "account", "contact"
N_EXAMPLES = 9_000

# Placeholders in field patterns: 9 = digit, A = uppercase letter, w = random word,
# W = capitalised random word, G = given name, M = month, S = street suffix, R = street prefix,
# D = article, P = word that is common in the names of places and things.
_SYMBOLS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "G": CUES["given name"].title().split(),
    "M": CUES["month"].title().split(),
    "S": CUES["street"].title().split(),
    "R": f"{CUES['street first']} {CUES['street first'].title()}".split(),
    "D": f"{CONTEXT_WORDS['article']} {CONTEXT_WORDS['foreign article']}".split(),
    "P": CONTEXT_WORDS["proper"].title().split(),
}
_FIELDS = {
    "name": ["W W", "W W", "G W", "G A. W", "W W-W"],
    "name given": ["G W", "G W", "G A. W", "G W-W", "W A. W"],
    "name last": ["W", "W", "W W", "G W"],
    "address": [
        "9 W S",
        "99 W S",
        "999 W W S",
        "9999 W S",
        "W S 99",
        "99 R W",
        "R W 99",
    ],
    "birth": [
        "99/99/9999",
        "99.99.9999",
        "9999-99-99",
        "9 M 9999",
        "99 M 9999",
        "M 99, 9999",
    ],
    "identity": ["999-99-9999"],
    "identity cued": [
        "999-99-9999",
        "999999999",
        "A99999999",
        "AA9999999",
        "99999999A",
    ],
    "account": [
        "9999999999999999",
        "999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "AA99 9999 9999 9999 9999 99",
    ],
    "account cued": [
        "AA99999999999999999999",
        "9999999999",
        "AA99 AAAA 9999 9999 9999 99",
    ],
    "contact": [
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99 9 99 99 99 99",
        "(999) 999-9999",
        "999-999-9999",
        "w@w.w",
        "w.w@w.w",
        "w.99@w9.w.w",
        "w_w@w-w.w",
        "W.W@w.w",
        "w [at] w [dot] w",
        "w (at) w (dot) w",
    ],
    "contact cued": [
        "999-9999",
        "9999 999999",
        "99 99 99 99 99",
        "999 999 999",
        "9999999999",
    ],
    "word": ["w"],
    "thing": [
        "W",
        "D W W",
        "W W W",
        "AAA",
        "AA W W W",
        "AA AA-AA 9.9",
        "W 9.9",
        "W P, W 9.9",
        "A",
    ],
    "number": [
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "9999999",
        "9.9",
        "9,999.99",
        "99 %",
        "$999",
    ],
    "date": [
        "99/99/9999",
        "99.99.9999",
        "9999-99-99",
        "99 M 9999",
        "M 99, 9999",
        "9999-9999",
    ],
    "code": [
        "99:99",
        "9.99.9",
        "999.999.99.999",
        "99.9.999.99",
        "9999999999",
        "999-9-99-999999-9",
        "w.w",
        "w://w.w.w/w",
        "w(w, 9)",
        "@w",
        "[99]",
        "(9999)",
        'w = "9w9w9w9w9w9w9w9w9w9w"',
        "w_w-w9",
        "AAAAA9AAAAA9AAA9AAAA",
    ],
    "term": [
        "W-W W",
        "W W W-W",
        "W W W W",
        "99-w w 99-w",
        "999-w",
        "w.w-999-w99-w-w.w",
        "w-9.99-w9-w_99.w.w",
        "(w)w",
        "w (w.w w",
        "w-w (w",
        "w+9-w",
        "(w+w).w",
        "9.9999999999999999",
        "AAA-9999",
        "w-w-w.w",
        "w-9999-999.w",
        "w9_w.w9",
        "w://w.w/w-w/w9.w#w-9",
        "W.w.W",
        "w_w.w_w",
        "+9",
        "-9.99",
        "9999-99-99 99:99:99",
        "9.999999 9.999999",
    ],
    "clutter": [
        "W W W W W W",
        "A A A A A A A",
        "A. A. A. A.",
        "A. W w",
        "w. W W of w",
        "w. W W in w",
        "AAAA!! AA,!! AAAAAAA!!",
        "w | W | w. | w",
        "w ## W, w",
        "w. ### W",
        "w -- W / W",
        "* W, W. W",
        "w's w w'w 999",
        "'W w' (w) w-w",
        "w? W! w; w: 99999",
    ],
}
_TEMPLATES = [
    "{title} {name last}",
    "{title}. {name last}",
    "{title}. {name last}",
    "{naming}: {name}",
    "{naming} {copula} {name}",
    "{naming} {name}",
    "{greeting} {name},",
    "{name given}",
    "{word} {name}",
    "{word} {name}",
    "{address}",
    "{address}",
    "{born} {word} {birth}",
    "{born}: {birth}",
    "{born} {birth}",
    "{identity}",
    "{papers} {word} {identity cued}",
    "{papers}: {identity cued}",
    "{account}",
    "{account}",
    "{account} {thing}",
    "{account} {contact}",
    "{contact} {thing}",
    "{bank}: {account cued}",
    "{bank} {account cued}",
    "{contact}",
    "{contact}",
    "{contact}",
    "{phone}: {contact cued}",
    "{phone} {contact cued}",
    "{phone} {word} {at} {contact cued}",
    "{thing}",
    "{thing} {word} {thing}",
    "{number}",
    "{number} {thing}",
    "{thing} {number}",
    "{thing}: {thing}",
    "{date}",
    "{thing}: {date}",
    "{code}",
    "{code}",
    "{code}",
    "{term}",
    "{term}",
    "{term}",
    "{term}",
    "{program}",
    "{program}",
    "{program}",
    "{word}\n{program}\n{program}\n{word}",
    "{word}\n@{program}\n{word}",
    "{rule}",
    "{word}\n{rule}\n{word}",
    "{clutter}",
    "{clutter}",
    "{clutter}",
    "{any cue} {word}",
    "{at} {at} {at} {thing}",
    "{any cue} {word} {thing}",
    "{echo}",
    "{echo}",
    "{long run}",
    "{echo of a cue}",
    "{echo of a cue}",
    "{copula} {thing}",
    "{greeting}. {thing}",
    "{naming}. {thing}",
]
_CUE_FIELDS = {
    "title": CUES["title"].title(),
    "naming": CUES["naming"],
    "greeting": CUES["greeting"],
    "copula": CUES["copula"],
    "born": CUES["birth"],
    "papers": CUES["identity"],
    "bank": CUES["account"],
    "phone": CUES["phone"],
    "at": CUES["at"],
    "any cue": " ".join(CUES.values()),
}
# Grammar for synthetic source code. Each X in a template expands to an operand or another template.
_OPERANDS = "w w w W w_w __w__ w9 AAA 9 99 999 9.9".split()
_CODE_TEMPLATES = (
    "X.X;X(X);X();X(X, X);X[X];X[X:X];[X, X];[X] [X];(X);(X, X);{X: X};<X>;'X';\"X\";*X;-X; @X;"
    "X = X;X=X;X += X;X + X;X - X;X/X;X | X;X -> X;X: X;X X;# X;>>> X"
).split(";")


def _random_word(draw: random.Random) -> str:
    return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(1, 9)))


def _expand_symbol(draw: random.Random, symbol: str) -> str:
    if symbol in "wW":
        return (
            _random_word(draw)
            if symbol == "w"
            else (_random_word(draw) + _random_word(draw)).title()
        )
    return draw.choice(_SYMBOLS.get(symbol, symbol))


def _repeated(draw: random.Random, word: str) -> str:
    """Repeat a word. Without such examples, the tagger mistakes repetition for long spans."""
    return " ".join([word + draw.choice(["", "", ".", ","])] * draw.randint(3, 30))


def _random_repeated_word(draw: random.Random) -> str:
    return _repeated(
        draw,
        draw.choice(
            [
                _random_word(draw),
                _random_word(draw).title(),
                _random_field(draw, "any cue"),
            ]
        ),
    )


def _random_repeated_cue(draw: random.Random) -> str:
    return _repeated(draw, _random_field(draw, "any cue").title())


def _random_separator(draw: random.Random) -> str:
    """Generate an underline or a table border."""
    fill_char, corner = draw.choice("----=_.*#"), draw.choice(
        ["", "", "+", "+", "|", " "]
    )
    cells = [fill_char * draw.randint(1, 12) for _ in range(draw.randint(1, 4))]
    return corner.join(["", *cells, ""]).strip()


def _random_long_run(draw: random.Random) -> str:
    """Generate a non-PII sequence far longer than any span, so the tagger learns span boundaries."""
    if draw.random() < 0.4:
        return (
            draw.choice("+|(9")
            + draw.choice([*"---..=_/@", "- ", ". ", "-+", "(a) "]) * 40
        )
    field_name = draw.choice(["thing", "number", "program", "term"])
    separator = draw.choice("   ,-./")
    return separator.join(_random_field(draw, field_name) for _ in range(15))


def _random_code(draw: random.Random, depth: int = 3) -> str:
    """Generate a code snippet, so its symbols and short words aren't tagged as contact details."""
    if not depth:
        operand = "".join(
            _expand_symbol(draw, symbol) for symbol in draw.choice(_OPERANDS)
        )
        return (
            operand if draw.random() < 0.9 else _random_field(draw, "any cue").lower()
        )
    first, *rest = draw.choice(_CODE_TEMPLATES).split("X")
    return first + "".join(
        _random_code(draw, draw.randrange(depth)) + part for part in rest
    )


def _random_field(draw: random.Random, field_name: str) -> str:
    generators = {
        "echo": _random_repeated_word,
        "echo of a cue": _random_repeated_cue,
        "rule": _random_separator,
        "long run": _random_long_run,
        "program": _random_code,
    }
    if field_name in generators:
        return generators[field_name](draw)
    if field_name in _CUE_FIELDS:
        cue = draw.choice(_CUE_FIELDS[field_name].split())
        return draw.choice([cue, cue, cue.title(), cue.upper()])
    return "".join(
        _expand_symbol(draw, symbol) for symbol in draw.choice(_FIELDS[field_name])
    )


def _random_prose(draw: random.Random) -> Iterator[str]:
    """Yield up to five filler words with realistic punctuation and capitalisation."""
    is_sentence_start = False
    for _ in range(draw.randrange(6)):
        compound_word = _random_word(draw) + draw.choice("'-") + _random_word(draw)
        word = draw.choices(
            [_random_word(draw), compound_word, "at", "is"], [18, 1, 1, 1]
        )[0]
        punctuation = draw.choices(["", ",", "."], [8, 1, 2])[0]
        yield (word.title() if is_sentence_start else word) + punctuation
        is_sentence_start = punctuation == "."


def _generate_example(draw: random.Random, template: str) -> tuple[str, list[Span]]:
    """Render a template inside filler text and return the text with its PII spans.

    Some examples also get a second template, or noise characters between the words.
    """
    templates = [*draw.choices(_TEMPLATES, k=draw.random() < 0.2), template]
    templates[-1] += draw.choices(
        ["", ",", ".", f". {_random_word(draw).title()}"], [6, 1, 1, 1]
    )[0]
    noise = draw.choice("#*!%") * draw.randint(1, 3) if draw.random() < 0.1 else ""
    line = f"{noise} ".join([*_random_prose(draw), *templates, *_random_prose(draw)])
    text, spans = "", []
    for literal, field_name, _, _ in string.Formatter().parse(
        line[0].upper() + line[1:]
    ):
        value = _random_field(draw, field_name) if field_name else ""
        text += literal + value
        if field_name and field_name.split()[0] in KINDS:
            spans.append(Span(field_name.split()[0], len(text) - len(value), len(text)))
    return text, spans


def generate_example_rows(
    n_examples: int = N_EXAMPLES, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate rows: two thirds round-robin from the templates, one third sentences about people."""
    draw = random.Random(seed)
    n_sentences = n_examples // 3
    templates = islice(cycle(_TEMPLATES), n_examples - n_sentences)
    return [_generate_example(draw, template) for template in templates] + [
        generate_sentence(draw) for _ in range(n_sentences)
    ]


def generate_example_table(
    spark: SparkSession, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Return labelled sentences as `text` and `spans`. Union with your own rows to train on both."""
    return spark.createDataFrame(
        generate_example_rows(n_examples, seed), f"text string, spans {SPANS_TYPE}"
    )

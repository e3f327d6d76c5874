"""Synthetic English sentences for training the tagger to recognise person names from context.

All names of people, places and things are random strings, so the tagger cannot memorise them. Some
ordinary words are also randomised, to make the tagger robust to out-of-vocabulary words.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from pairfold.llm.spans import Span
from pairfold.llm.word_shapes import CONTEXT_WORDS, CUES

# A small context-free grammar. A field in braces refers to a rule (such as PERSON), a word class,
# or one of W (a random capitalised word), w (a random word) and A (a capital letter).
_GRAMMAR = {
    "sentence": "{clause}.|{clause}.|{clause} {time}.|{time}, {clause}.|{clause} {link} {clause}.|"
    "{link} {clause}, {clause}.|{request}.|{request} {rest}.|{question}?",
    "clause": "{someone} {predicate}|{someone} {predicate}|{pronoun} {predicate}|"
    "{pronoun} {predicate}|{thing} was {done} by {someone}|{thing} was {done} {with} {someone} "
    "{rest}|{thing} {done} {rest}|{thing} is {w} {rest}|{someone}, a {role}, {predicate}|"
    "{PERSON} {predicate}|{PERSON} {predicate}|{particle} {thing}, {someone} {predicate}|"
    "{particle} {someone}, {pronoun} {predicate}|{PERSON}, who {predicate}, {predicate}|"
    "{PERSON}'s {noun} {done} {rest}|{someone} is {article} {role}|{article} {role} is {PERSON}|"
    '"{thing} is {w}," {saying} {someone}|according to {someone}, {thing} is {w}',
    "predicate": "{done} {thing}|{done} {rest}|{done} {thing} {with} {someone}|{meeting} {someone}|"
    "{meeting} {someone} {rest}|{meeting} {someone} to {w} {thing}|{saying} that {thing} is {w}|"
    "{saying} {thing}|{done} {with} {someone}|{done} {with} {someone} {rest}|"
    "{auxiliary} {w} {thing}|{auxiliary} {done} {rest}|{w}s {rest}|{w}ly {done} {thing}|"
    "{done} {someone} {rest}|{done} {particle} {rest}|{done} {thing} {link} {done} {rest}",
    "request": "please {meeting} {someone}|{meeting} {someone}|{w} {thing} {with} {someone}|"
    "thanks to {someone}|{w} {thing}|{w} {product}|see {product}",
    "question": "{auxiliary} {pronoun} {meeting} {someone}|{auxiliary} {someone} {w} {thing}|"
    "{auxiliary} {pronoun} {w} {rest}",
    "someone": "{PERSON}|{PERSON}|{PERSON}|{PERSON}|{PERSON} and {PERSON}|{article} {role}|"
    "{article} {role} {PERSON}|{article} {role}, {PERSON},|the {body}|{product}",
    "thing": "{article} {noun}|{article} {noun}|{article} {w} {noun}|the {body}|{product}|"
    "the {W} {W}|the {W} {W} {noun}|{article} {W} {noun}",
    "rest": "{place word} {place}|{place word} {place}|{place word} {thing}|{with} {thing}|"
    "{with} {landmark}|{time}|of {thing}|{time} {place word} {thing}|{particle} {w}|"
    "{particle} {thing}|{w} {particle} {w}",
    "place": "{W}|{W} {W}|{W}, {W}|{landmark}|the {body}",
    "landmark": "{Proper} {W}|{W} {Proper}|{W}|{Proper} {Proper}",
    "body": "{W} {Proper}|{Proper} {W}|{W} {W} {Proper}|{Proper} of {W}|{W} {W}|{W} {W} {W}",
    "product": "{W} {Proper}|{W} {Proper}|{Proper} {W}|{W} {W}{ending}|{W}{ending} {W}|"
    "{W} {W} {Proper}|{W}|{A}{A}{A}|{W}{W}|{W}{W} {W}|{W} {W}{W}",
    "noun": "report|meeting|letter|plan|project|results|book|office|work|{w}|{w}|{w}|{w}{ending}",
    "done": "made|took|gave|found|left|led|won|sent|written|taken|given|{w}ed|{w}ed|{w}ed|{w}",
    "with": "with|with|to|to|from|for|by|about",
    "link": "and|but|because|when|while|so|if",
    "time": "yesterday|today|last week|last year|later|again|on {W}|in {Month}|{w}ly",
    "ending": "tion|ment|ity|ing|ics|ware|ence",
    "PERSON": "{W} {W}|{W} {W}|{W} {W}|{W} {W}|{W} {W}|{W} {A}. {W}|{W} {W}-{W}|{W} {A}'{W}",
}
_CLASSES = dict(
    CONTEXT_WORDS, Proper=CONTEXT_WORDS["proper"].title(), Month=CUES["month"].title()
)
_UNKNOWN_SHARE = 0.15


def _random_letters(rng: random.Random, min_length: int) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(min_length, 8)))


def _expand_field(rng: random.Random, field: str) -> Iterator[tuple[str, bool]]:
    """Recursively expand a grammar field, yielding (text, is_person_name) pairs."""
    if field in _GRAMMAR:
        pieces, template = [], rng.choice(_GRAMMAR[field].split("|"))
        for literal, subfield, _, _ in string.Formatter().parse(template):
            pieces += [
                (literal, False),
                *(_expand_field(rng, subfield) if subfield else []),
            ]
        yield from (
            [("".join(text for text, _ in pieces), True)]
            if field == "PERSON"
            else pieces
        )
    elif field in _CLASSES:
        is_unknown = (
            field in ("meeting", "saying", "role") and rng.random() < _UNKNOWN_SHARE
        )
        yield (
            _random_letters(rng, 3)
            if is_unknown
            else rng.choice(_CLASSES[field].split())
        ), False
    else:
        word = _random_letters(rng, 3)
        yield {"w": word, "W": word.title(), "A": word[0].upper()}[field], False


def generate_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for piece, is_name in _expand_field(rng, "sentence"):
        if is_name:
            spans.append(Span("name", len(text), len(text) + len(piece)))
        text += piece
    return text[0].upper() + text[1:], spans

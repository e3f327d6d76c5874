"""Tokenize a batch of texts and extract word-shape features.

A token is an alphanumeric run, any other visible character, or a newline. Its shape encodes its
character classes, its length, whether whitespace precedes it, and its cue-word class. Consecutive
repeats of a word get a dedicated class. Shapes have low cardinality, so a model can score them
with a lookup table.

Each token also has a word id if it is in the given vocabulary, and a suffix id otherwise.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairfold.llm.runs import split_bytes
from pairfold.llm.tasks import lengths_to_offsets

# Cue words that often appear next to PII in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof herr herrn frau monsieur madame mme mlle sr sra señor señora",
    "naming": "name named patient customer employee nom appelle nombre llamo heiße signed",
    "greeting": "dear hello hi hallo liebe lieber bonjour cher chère hola estimado estimada",
    "given name": (
        "alice anna carlos carmen claire daniel david elena emily emma george hannah james javier "
        "jennifer john josé juan julia jürgen klaus laura linda lucía lukas luis maria marie mary "
        "maría michael miguel olivia paul peter pierre robert sarah sophie stefan susan thomas "
        "william"
    ),
    "street": "street road avenue ave lane drive boulevard blvd straße strasse weg platz allee",
    "street first": "rue chemin impasse calle avenida paseo plaza",
    "phone": "phone telephone tel mobile cell fax call telefon handy téléphone teléfono móvil",
    "birth": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida",
    "identity": "ssn passport security ausweis reisepass passeport dni pasaporte",
    "account": "iban account card konto karte compte carte cuenta tarjeta",
    "month": (
        "january february march april may june july august september october november december"
    ),
    "at": "at",
    "dot": "dot",
    "copula": "is ist est es",
}
# Context word classes that distinguish person names from the names of places and things.
CONTEXT_WORDS = {
    "article": "the a an this our my your his her their its",
    "foreign article": "der die das dem den eine le la les du un une el del una",
    "particle": (
        "after also always and as before but never not off often once only out over since so still "
        "than that then too until up when where who"
    ),
    "pronoun": "i we you he she they",
    "auxiliary": "has had have will would can could did does was must should",
    "place word": "in on near into across around inside through",
    "saying": "said says wrote writes added explained replied noted thinks argued spoke agreed",
    "meeting": (
        "met meet ask asked tell told thank thanked contact contacted invite invited saw married "
        "hired interviewed emailed phoned helped know introduced joined"
    ),
    "role": (
        "author colleague friend neighbour neighbor manager director editor teacher student lawyer "
        "doctor nurse engineer actor singer coach chair spokesperson sister brother daughter son"
    ),
    "proper": (
        "new united north south east west san santa los saint great national international "
        "american european british federal royal general public free open world city county state "
        "states kingdom river lake island mount park valley university college school institute "
        "museum library hospital church bank court council committee company group inc ltd "
        "corporation foundation society union party office department centre center house press "
        "times news license licence act award prize software data system systems service server "
        "web network studio manual guide error type version monday tuesday wednesday thursday "
        "friday saturday sunday"
    ),
}
# Common suffixes of English verbs, adverbs and abstract nouns.
SUFFIXES = "ed ly ing ion ent ity nce ics are".split()
# Each of these punctuation marks has its own form id; all others share one.
PUNCTUATION_MARKS = "\n.,:-+@/()[]_#'"
# Inclusive lower bound of each token length bin.
LENGTH_BINS = [1, 2, 3, 4, 5, 6, 7, 9, 10, 13, 15, 17, 20, 35]
# Number of newlines between texts, so that context windows never cross a text boundary.
PADDING = 3

_UPPER, _LOWER, _DIGIT, _MARK = 1, 2, 4, 8
_N_WORD_FORMS = 16
# Spacing categories: after punctuation and a space, no preceding space, after a word and a space.
_N_SPACINGS = 3
_WORD_CLASSES = [*CUES.values(), *CONTEXT_WORDS.values()]
_REPEATED = len(_WORD_CLASSES) + 1
_DIMENSIONS = (
    _N_WORD_FORMS + len(PUNCTUATION_MARKS) + 1,
    len(LENGTH_BINS),
    _N_SPACINGS,
    _REPEATED + 1,
)
_FEATURES_PER_FORM = _N_SPACINGS, 1, len(LENGTH_BINS)
_FEATURE_OFFSETS = lengths_to_offsets(
    [*(_DIMENSIONS[0] * n for n in _FEATURES_PER_FORM), _DIMENSIONS[-1]]
)

N_SPACED_FORMS = int(_FEATURE_OFFSETS[1])
N_SHAPES = math.prod(_DIMENSIONS)
N_SHAPE_FEATURES = int(_FEATURE_OFFSETS[-1])


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of concatenated texts. Text i starts at position `text_offsets[i]`."""

    shapes: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_ends: np.ndarray
    text_offsets: np.ndarray

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and the token count of each non-empty line."""
        lengths = np.diff(self.line_ends) - 1
        return self.line_ends[:-1][lengths > 0] + 1, lengths[lengths > 0]


def shape_features(shapes: np.ndarray) -> np.ndarray:
    """Return four feature indices per shape: form x spacing, form, form x length, and cue."""
    form, length, spacing, cue = np.unravel_index(shapes, _DIMENSIONS)
    form_with_spacing = form * _N_SPACINGS + spacing
    feature_groups = np.column_stack(
        [form_with_spacing, form, form * len(LENGTH_BINS) + length, cue]
    )
    return feature_groups + _FEATURE_OFFSETS[:-1]


def _character_class(char: str) -> int:
    category = unicodedata.category(char)
    if category in ("Lu", "Lt"):
        return _UPPER
    if category[0] in "LM":
        return _LOWER
    return _DIGIT if category == "Nd" else 0 if char.isspace() else _MARK


@cache
def _character_classes() -> np.ndarray:
    return np.fromiter(map(_character_class, map(chr, range(0x110000))), np.uint8)


@lru_cache(maxsize=2)
def _build_word_lookup(vocabulary: tuple[str, ...]) -> tuple[pa.Array, np.ndarray]:
    """Return all known spellings and their cue and word ids. The last ids are for unknown words."""
    cue_ids = {
        word: cue_id
        for cue_id, class_words in enumerate(_WORD_CLASSES, 1)
        for word in class_words.split()
    }
    word_ids = {
        word: word_id for word_id, word in enumerate(vocabulary, len(SUFFIXES) + 1)
    }
    ids_by_spelling = {
        spelling.encode("utf-32-le"): (cue_ids.get(word, 0), word_ids.get(word, 0))
        for word in cue_ids | word_ids
        for spelling in (word, word.title(), word.upper())
    }
    return (
        pa.array(ids_by_spelling, pa.large_binary()),
        np.array([*ids_by_spelling.values(), (0, 0)]).T.copy(),
    )


@cache
def _build_suffix_lookup() -> np.ndarray:
    suffix_ids = np.zeros((128, 128, 128), np.uint8)
    for suffix_id, suffix in enumerate(SUFFIXES, 1):
        suffix_ids[(..., *suffix.encode())] = suffix_id
    return suffix_ids


def _look_up_cue_and_word_ids(
    code_points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    vocabulary: tuple[str, ...],
) -> tuple[np.ndarray, np.ndarray]:
    tokens_and_gaps = split_bytes(
        code_points, np.column_stack([starts, ends]).ravel() * code_points.itemsize
    )
    spellings, id_table = _build_word_lookup(vocabulary)
    match_indices = (
        pc.index_in(tokens_and_gaps, spellings).fill_null(-1).to_numpy()[::2]
    )
    cue_ids, word_ids = id_table.take(match_indices, axis=1)
    suffix_chars = tuple(
        np.minimum(code_points[ends - offset], 127) for offset in (3, 2, 1)
    )
    return cue_ids, np.where(
        (match_indices < 0) & (ends - starts > 4),
        _build_suffix_lookup()[suffix_chars],
        word_ids,
    )


def _matches_adjacent_token(
    code_points: np.ndarray, is_visible: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Flag tokens whose first character and checksum match the previous or next token."""
    checksums = (
        np.add.reduceat(code_points * code_points * is_visible, starts, dtype=np.uint32)
        * code_points[starts]
    )
    matches_next = checksums[1:] == checksums[:-1]
    return np.append(matches_next, False) | np.append(False, matches_next)


def tokenize(texts: Sequence[str], vocabulary: tuple[str, ...] = ()) -> Tokens:
    content = ("\n" * PADDING).join(["", *texts, ""]).encode("utf-32-le")
    code_points = np.frombuffer(content, "<u4")
    char_classes = _character_classes().take(code_points)
    char_classes[code_points == ord("\n")] = _MARK
    is_visible = char_classes != 0
    is_word_char = is_visible & (char_classes != _MARK)
    is_boundary = np.concatenate(
        [[True], ~(is_word_char[:-1] & is_word_char[1:]), [True]]
    )
    starts = np.flatnonzero(is_visible & is_boundary[:-1])
    ends = np.flatnonzero(is_visible & is_boundary[1:]) + 1

    first_classes = char_classes[starts]
    lengths = ends - starts
    class_masks = np.bitwise_or.reduceat(char_classes, starts)
    punct_forms = np.full(128, _N_WORD_FORMS + len(PUNCTUATION_MARKS))
    punct_forms[list(PUNCTUATION_MARKS.encode())] = _N_WORD_FORMS + np.arange(
        len(PUNCTUATION_MARKS)
    )
    is_camel_boundary = np.append(
        False, (char_classes[1:] == _UPPER) & (char_classes[:-1] == _LOWER)
    )
    word_forms = (
        class_masks
        + (
            (first_classes == _UPPER)
            & ~np.logical_or.reduceat(is_camel_boundary, starts)
        )
        * _MARK
    )
    forms = np.where(
        first_classes == _MARK,
        punct_forms.take(code_points[starts], mode="clip"),
        word_forms,
    )
    # For plain words, length is only informative as single-letter versus multi-letter.
    is_plain_word = class_masks & (_LOWER | _DIGIT) == _LOWER
    lengths = np.where(is_plain_word, np.minimum(lengths, 2), lengths)
    length_to_bin = (
        np.searchsorted(LENGTH_BINS, np.arange(LENGTH_BINS[-1] + 1), "right") - 1
    )
    no_space_before = np.concatenate([[True], starts[1:] == ends[:-1]])
    is_line_end = forms == _N_WORD_FORMS
    cue_ids, word_ids = _look_up_cue_and_word_ids(code_points, starts, ends, vocabulary)
    is_repeated = (class_masks & (_DIGIT | _MARK) == 0) & _matches_adjacent_token(
        code_points, is_visible, starts
    )
    cue_ids[is_repeated], word_ids[is_repeated] = _REPEATED, 0
    spacing = np.where(
        no_space_before | is_line_end, 1, 2 * np.roll(first_classes != _MARK, 1)
    )
    shape_components = forms, length_to_bin.take(lengths, mode="clip"), spacing, cue_ids
    text_offsets = PADDING + lengths_to_offsets([len(text) + PADDING for text in texts])
    shapes = np.ravel_multi_index(shape_components, _DIMENSIONS)
    return Tokens(
        shapes, word_ids, starts, ends, np.flatnonzero(is_line_end), text_offsets
    )

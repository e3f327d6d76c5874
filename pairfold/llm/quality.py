"""Text quality filters based on tokenizer fertility.

Prose has characteristic token statistics. Encoded data and random characters yield few characters
per token, corrupt encodings trigger byte fallback, and menus, tables and spam repeat a small set of
tokens. These metrics are computed over every word of a text with each public vocabulary. A text is
rejected if any metric falls outside the threshold band for its language or script.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column
from pairfold.llm.bpe_model import load_bpe_model
from pairfold.llm.frames import packed, text_of, unpack_rows
from pairfold.llm.tasks import apply_arrow_udf, lengths_to_offsets
from pairfold.llm.vocabularies import (
    ID_LIST_TYPE,
    SPLIT_PATTERN,
    EncodingCache,
    read_vocabulary,
)
from pairfold.llm.words import (
    TokenizedTexts,
    offsets_to_segment_ids,
    segment_sums,
    factorize_tuples,
)


@dataclass(frozen=True)
class Band:
    """Thresholds that a text's metrics must satisfy for a vocabulary. Entropies are in bits.

    Collision entropy is based on the probability that two tokens of the text are equal. Unlike
    Shannon entropy it is independent of text length, so its threshold can be close to real prose.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float
    min_collision_entropy: float


# Keyed by language or script: one band for all vocabularies, or one per vocabulary, in order.
Bands = Mapping[str, Band | Sequence[Band]]

OTHER_SCRIPT = "Other"
VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
# Default bands by language or script. Scripts with poor vocabulary coverage get wide bands.
BANDS = {
    "en": Band(1.8, 7.0, 0.10, 4.6, 4.7),
    "de": Band(1.7, 7.0, 0.10, 4.6, 4.7),
    "Latin": Band(1.3, 7.0, 0.25, 4.6, 4.7),
    "Cyrillic": Band(1.2, 6.0, 0.25, 4.4, 4.4),
    "Greek": Band(0.6, 5.0, 0.60, 3.8, 3.2),
    "Arabic": Band(0.6, 5.0, 0.60, 3.6, 3.0),
    "Hebrew": Band(0.6, 5.0, 0.60, 3.6, 3.0),
    "Devanagari": Band(0.4, 5.0, 0.90, 3.4, 2.6),
    "Han": Band(0.3, 4.0, 0.90, 4.0, 3.2),
    "Hiragana": Band(0.3, 4.0, 0.90, 4.0, 3.2),
    "Hangul": Band(0.3, 4.0, 0.90, 4.0, 3.0),
    OTHER_SCRIPT: Band(0.3, 7.0, 1.00, 2.5, 1.8),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SCRIPTS = [
    OTHER_SCRIPT,
    *(name for name in BANDS if name.istitle() and name != OTHER_SCRIPT),
]
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_CACHE_BYTES = 3 << 20
# Minimum distance between a fitted threshold and its quartile, even for a low-variance corpus.
_MIN_MARGINS = Band(0.3, 1.0, 0.05, 0.5, 0.5)

_COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
_FERTILITY_COLUMNS = "chars_per_token", "byte_share", "entropy", "collision_entropy"
_METRICS_TYPE = (
    f"struct<{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, script string, "
    f"{', '.join(f'{name} array<double>' for name in _FERTILITY_COLUMNS)}>"
)


@dataclass(frozen=True)
class _Vocabulary:
    """Encodes words as if preceded by a space. `is_byte` flags tokens with partial characters."""

    words: EncodingCache
    is_byte: np.ndarray


def _load_piece_vocabulary(content: bytes) -> _Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(words: list[str]) -> pa.LargeListArray:
        return pa.array(model.encode(words, num_threads=1), ID_LIST_TYPE)

    is_byte = [model.is_byte(token_id) for token_id in range(model.vocab_size())]
    return _Vocabulary(EncodingCache(encode, _CACHE_BYTES), np.array(is_byte))


def _load_rank_vocabulary(content: bytes) -> _Vocabulary:
    model = load_bpe_model(content)
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode(words: list[str]) -> pa.LargeListArray:
        return model.encode(pretokenize(f" {word}") for word in words)

    tokens = model.tokens.fill_null(b"").to_pylist()
    is_byte = [token.decode(errors="ignore").encode() != token for token in tokens]
    return _Vocabulary(EncodingCache(encode, _CACHE_BYTES), np.array(is_byte))


@lru_cache(maxsize=4)
def _load_vocabulary(file: str, content: bytes) -> _Vocabulary:
    return (
        _load_piece_vocabulary(content)
        if file.endswith(".model")
        else _load_rank_vocabulary(content)
    )


@cache
def _script_table() -> np.ndarray:
    """Map each code point to its script's 1-based index in _SCRIPTS, or to 0 for non-letters."""
    table = np.zeros(0x110000, np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = [
        r"\p{L}",
        *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in _SCRIPTS[1:]),
    ]
    for script_id, char_class in enumerate(char_classes, 1):
        for match in regex.finditer(f"(?V1){char_class}+", all_chars):
            table[match.start() : match.end()] = script_id
    return table


def _detect_scripts(words: TokenizedTexts, word_lengths: np.ndarray) -> pa.Array:
    """Return each text's dominant script, weighted by word length, or Latin if it has no letters."""
    chars = "".join(words.distinct.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4")
    word_scripts = np.maximum.reduceat(
        _script_table()[code_points], lengths_to_offsets(word_lengths)[:-1]
    )
    bins_per_text = len(_SCRIPTS) + 1
    n_texts = len(words.offsets) - 1
    bin_ids = (
        offsets_to_segment_ids(words.offsets) * bins_per_text
        + word_scripts[words.codes]
    )
    char_counts = np.bincount(
        bin_ids, word_lengths[words.codes], n_texts * bins_per_text
    ).reshape(-1, bins_per_text)[:, 1:]
    script_indices = np.where(
        char_counts.any(axis=1), char_counts.argmax(axis=1), _SCRIPTS.index("Latin")
    )
    return pa.array(_SCRIPTS).take(script_indices)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngrams = words.windows(_REPEAT_WINDOW)
    codes = factorize_tuples([offsets_to_segment_ids(ngrams.offsets), *ngrams.places])
    repeat_starts = ngrams.first_words[np.bincount(codes)[codes] > 1]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.offsets)


def _compute_fertility(
    vocabulary: _Vocabulary, words: TokenizedTexts, n_chars: np.ndarray
) -> list[np.ndarray]:
    encoded = vocabulary.words.encode_texts(words.values, words.offsets)
    token_ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    text_token_keys, counts = np.unique(
        offsets_to_segment_ids(offsets) << 32 | token_ids, return_counts=True
    )
    n_tokens = np.maximum(np.diff(offsets), 1)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_token_keys >> 32, values, len(n_tokens))

    n_pairs = n_tokens * (n_tokens - 1.0)
    n_equal_pairs = sum_by_text(counts * (counts - 1.0))
    return [
        n_chars / n_tokens,
        segment_sums(vocabulary.is_byte[token_ids], offsets) / n_tokens,
        np.log2(n_tokens) - sum_by_text(counts * np.log2(counts)) / n_tokens,
        np.log2(np.maximum(n_pairs, 2) / np.maximum(n_equal_pairs, 2)),
    ]


def _compute_metrics(vocabularies: Mapping[str, bytes], texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts)
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    n_words = np.diff(words.offsets)
    word_chars = segment_sums(word_lengths[words.codes], words.offsets)
    counts = [
        n_words,
        word_chars,
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        list(map(_count_duplicate_lines, raw_texts)),
        _count_repeated_words(words),
    ]
    metrics_by_vocabulary = [
        _compute_fertility(_load_vocabulary(file, content), words, word_chars + n_words)
        for file, content in vocabularies.items()
    ]
    offsets = np.arange(len(texts) + 1) * len(vocabularies)
    fertility_metrics = [
        pa.LargeListArray.from_arrays(offsets, np.column_stack(metric).ravel())
        for metric in zip(*metrics_by_vocabulary)
    ]
    fields = [
        *map(pa.array, counts),
        _detect_scripts(words, word_lengths),
        *fertility_metrics,
    ]
    return pa.StructArray.from_arrays(
        fields, [*_COUNT_COLUMNS, "script", *_FERTILITY_COLUMNS]
    )


def _lookup_band(bands: Bands, n_vocabularies: int) -> Column:
    """Look up a row's per-vocabulary thresholds by language, then script, then OTHER_SCRIPT."""
    band_lists = {
        name: [entry] * n_vocabularies if isinstance(entry, Band) else list(entry)
        for name, entry in bands.items()
    }
    if any(len(band_list) != n_vocabularies for band_list in band_lists.values()):
        raise ValueError("give one band for all vocabularies, or one for each")
    band_schema = ", ".join(f"{name} double" for name in asdict(BANDS[OTHER_SCRIPT]))
    bands_json = json.dumps(band_lists, default=asdict)
    band_map = F.from_json(
        F.lit(bands_json), f"map<string, array<struct<{band_schema}>>>"
    )
    return F.coalesce(
        band_map[F.col("language")], band_map[F.col("script")], band_map[OTHER_SCRIPT]
    )


def _violated_limits(band: Column) -> Column:
    """Return the names of the thresholds that are violated for any vocabulary."""
    violations = []
    for limit_name in asdict(BANDS[OTHER_SCRIPT]):
        bound_type, _, metric = limit_name.partition("_")
        deltas = F.zip_with(
            metric, band[limit_name], lambda value, bound: value - bound
        )
        too_low = F.array_min(deltas) < 0
        too_high = F.array_max(deltas) > 0
        violations.append(
            F.when(too_low if bound_type == "min" else too_high, limit_name)
        )
    return F.array_compact(F.array(*violations))


def _with_quality_verdicts(
    docs_df: DataFrame,
    vocabularies: Sequence[str],
    bands: Bands,
    text: str,
    language: str | None,
) -> DataFrame:
    if not vocabularies or not all(
        file.endswith((".model", ".tiktoken")) for file in vocabularies
    ):
        raise ValueError(
            "vocabularies must be SentencePiece .model or .tiktoken rank files"
        )
    compute_metrics = partial(
        _compute_metrics, {file: read_vocabulary(file) for file in vocabularies}
    )
    # Unlike a projection, a generator is never inlined into a later filter, so the UDF runs once.
    metric_columns = F.inline(F.array(F.col("measures")))
    packed_df = packed(
        docs_df,
        measures=apply_arrow_udf(compute_metrics, _METRICS_TYPE, text_of(text)),
        language=(column(language) if language else F.lit(None)).cast("string"),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    checks = {
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        "outside": _violated_limits(
            _lookup_band({**BANDS, **bands}, len(vocabularies))
        ),
    }
    passes_checks = ~F.col("base_failed") & (F.size("outside") == 0)
    return (
        packed_df.select("*", metric_columns)
        .withColumns(checks)
        .withColumn("kept", passes_checks)
    )


def evaluate_quality(
    docs_df: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    bands: Bands = BANDS,
    text: str = "text",
    language: str | None = "lang",
) -> DataFrame:
    """Add quality metrics and check results to each row, in one pass without a shuffle.

    - `n_words`, `word_chars`: word and word character counts, splitting on ASCII whitespace.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any word trigram that occurs more than once.
    - `chars_per_token` (with one space per word), `byte_share`, `entropy`, `collision_entropy`:
      one value per vocabulary.
    - `base_failed`: fewer than 50 words, or more than half of them in repeated trigrams.
    - `outside`: the violated thresholds, from the band for the text's language or else its `script`.
      `bands` extends the defaults or overrides them by name.
    - `kept`: true if `base_failed` is false and `outside` is empty.

    A null or empty text gets 0 for every metric and is rejected. A null or unknown language falls
    back to the script. Ties between scripts resolve to one without a band, or else to the first in
    BANDS. Duplicate rows get identical results.
    """
    evaluated_df = _with_quality_verdicts(docs_df, vocabularies, bands, text, language)
    return unpack_rows(
        evaluated_df,
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *_FERTILITY_COLUMNS,
        "outside",
    )


def filter_by_quality(
    docs_df: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    bands: Bands = BANDS,
    text: str = "text",
    language: str | None = "lang",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving input columns regardless of name."""
    return unpack_rows(
        _with_quality_verdicts(docs_df, vocabularies, bands, text, language).where(
            "kept"
        )
    )


def _tukey_fences(vocabulary_index: int, iqr_multiplier: float) -> Column:
    """Build an aggregate that computes one vocabulary's band thresholds as Tukey's fences."""
    fences = []
    for limit_name, min_margin in asdict(_MIN_MARGINS).items():
        bound_type, _, metric = limit_name.partition("_")
        quartiles = F.percentile_approx(F.col(metric)[vocabulary_index], [0.25, 0.75])
        margin = F.greatest(
            iqr_multiplier * (quartiles[1] - quartiles[0]), F.lit(min_margin)
        )
        fences.append(
            quartiles[0] - margin if bound_type == "min" else quartiles[1] + margin
        )
    return F.array(*fences)


def fit_bands(
    docs_df: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
    max_bands: int = 1_000,
    text: str = "text",
    language: str | None = "lang",
) -> dict[str, list[Band]]:
    """Fit one band per vocabulary for each language and script in a corpus.

    Each threshold is `iqr_multiplier` interquartile ranges beyond its quartile, over all texts that
    pass the word count and repetition checks. This needs no labels and is robust while less than a
    quarter of those texts are low quality. The input is scanned once, and only quantile sketches
    are shuffled, regardless of how many texts a language has.

    Every language and script with at least `min_documents` such texts gets a band; for the rest,
    `evaluate_quality` uses its own fallbacks. More than `max_bands` raises ValueError, as it
    suggests the column holds something other than languages. A text without a language counts only
    towards its script, duplicate rows are each counted, and empty input returns no bands.
    """
    metrics_df = _with_quality_verdicts(
        docs_df, vocabularies, BANDS, text, language
    ).where(~F.col("base_failed"))
    band_names = F.explode(
        F.array_distinct(F.array_compact(F.array("language", "script")))
    )
    fences = [
        _tukey_fences(index, iqr_multiplier) for index in range(len(vocabularies))
    ]
    band_rows = (
        metrics_df.select(band_names.alias("name"), *_FERTILITY_COLUMNS)
        .groupBy("name")
        .agg(F.count("*").alias("n"), *fences)
        .where(F.col("n") >= min_documents)
        .orderBy(F.desc("n"), "name")
        .take(max_bands + 1)
    )
    if len(band_rows) > max_bands:
        raise ValueError(
            f"more than {max_bands} languages and scripts; raise max_bands to fit all"
        )
    return {
        name: [Band(*limits) for limits in limits_by_vocabulary]
        for name, _, *limits_by_vocabulary in band_rows
    }

"""A linear-chain conditional random field (CRF) that tags spans using token shape features.

Each line is one chain with BIO labels: 0 is "outside", and 2k + 1 and 2k + 2 begin and continue a
span of the k-th kind. A token's emission score sums the weights of its own features and those of
its three neighbours on each side. Inference advances one position per step, vectorised over all
lines in a batch and over the blocks of long lines.
"""

from __future__ import annotations

import io
import math
import random
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.llm.runs import expand_ranges
from pairfold.llm.spans import Span
from pairfold.llm.tasks import lengths_to_offsets, chunk_slices
from pairfold.llm.word_shapes import (
    SUFFIXES,
    N_SHAPE_FEATURES,
    N_SHAPES,
    N_SPACED_FORMS,
    PADDING,
    Tokens,
    shape_features,
    tokenize,
)
from pairfold.llm.words import offsets_to_segment_ids
from pairfold.runtime.storage import StoragePath

Examples = Sequence[tuple[str, Sequence[Span]]]

MAX_EXAMPLES = 10_000

_CONTEXT = range(-PADDING, PADDING + 1)
_TOKENS_PER_BATCH = 1 << 16
_BLOCK_TOKENS = 256
_FORBIDDEN_SCORE = -1e4
_LEARNING_RATE = 0.3
_DAMPING = 0.1
_EXAMPLES_PER_BATCH = 300
# Minimum number of examples a word must appear in to get its own feature.
_MIN_WORD_EXAMPLES = 12
_WORD = re.compile(r"\b[^\W\d_]{2,}\b")
# Weights are quantised to multiples of this so that sums over a block are exact in float32.
_WEIGHT_STEP = 1 / 128


class Chains:
    """Lines packed in time-major order: all first tokens, then all second ones, longest line first.

    `tokens` holds the token indices in that order. Each entry of `steps` is a pair of equal-length
    slices into it: the tokens at one position, and their successors.

    If `block` is set, lines longer than it are split into several chains. The tokens at `cut_after`
    are then followed by the chain heads at `resumed`.
    """

    def __init__(
        self, starts: np.ndarray, lengths: np.ndarray, block: int | None = None
    ):
        block = block or lengths.max()
        line, block_idx = expand_ranges(np.zeros_like(starts), -(-lengths // block))
        starts = starts[line] + block_idx * block
        lengths = lengths[line] - block_idx * block
        by_length = np.argsort(-np.minimum(lengths, block), kind="stable")
        widths = len(lengths) - np.cumsum(np.bincount(np.minimum(lengths, block)))[:-1]
        offsets = lengths_to_offsets(widths)
        position = offsets_to_segment_ids(offsets)
        self.tokens = (
            starts[by_length][np.arange(offsets[-1]) - offsets[position]] + position
        )
        bounds = offsets.tolist()
        self.heads = slice(0, bounds[1])
        self.steps = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for prev_start, start, stop in zip(bounds, bounds[1:], bounds[2:])
        ]
        ranks = np.argsort(by_length)
        truncated = np.flatnonzero(lengths > block)
        self.cut_after = bounds[-2] + ranks[truncated]
        self.resumed = ranks[truncated + 1]


def _best_path_scores(
    chains: Chains, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the best path score ending at each (label, token), up to a constant per chain."""
    trans = transitions[:, :, None]
    initial = np.tile(transitions[0][:, None], chains.heads.stop)
    while True:
        best = np.array(scores.T, order="C")
        best[:, chains.heads] += initial
        for prev, curr in chains.steps:
            best[:, curr] += (best[:, None, prev] + trans).max(axis=0)
        end_scores = best[:, chains.cut_after]
        new_initial = ((end_scores - end_scores.max(axis=0))[:, None] + trans).max(
            axis=0
        )
        if np.array_equal(new_initial, initial[:, chains.resumed]):
            return best
        initial[:, chains.resumed] = new_initial


def viterbi(chains: Chains, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely labels for `chains.tokens`. Each line starts from the outside state.

    Ties are broken in favour of the lower label at the last token where the sequences differ.

    Blocks of a line start from estimated boundary values and are recomputed until those converge.
    The result is exact and nearly always takes two passes, as best paths quickly become independent
    of their initial state (Maleki, Musuvathi and Mytkowicz, on rank convergence, 2014).
    """
    best = _best_path_scores(chains, scores, transitions)
    labels = np.zeros(len(scores), np.intp)
    while True:
        totals = best.copy()
        next_labels = labels[chains.resumed]
        totals[:, chains.cut_after] += transitions[:, next_labels]
        for prev, curr in reversed(chains.steps):
            labels[curr] = totals[:, curr].argmax(axis=0)
            totals[:, prev] += transitions[:, labels[curr]]
        labels[chains.heads] = totals[:, chains.heads].argmax(axis=0)
        if np.array_equal(next_labels, labels[chains.resumed]):
            return labels


def marginals(
    chains: Chains, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label probabilities and expected transition counts by forward-backward."""
    forward = np.exp(scores - scores.max(axis=1, keepdims=True))
    potentials = np.exp(transitions)
    messages = np.tile(potentials[0], (len(scores), 1))
    for prev, curr in [(None, chains.heads), *chains.steps]:
        if prev:
            messages[curr] = forward[prev] @ potentials
        forward[curr] *= messages[curr]
        forward[curr] /= forward[curr].sum(axis=1, keepdims=True)
    posteriors = forward.copy()
    counts = np.zeros_like(potentials)
    for prev, curr in reversed(chains.steps):
        ratio = posteriors[curr] / np.maximum(messages[curr], np.finfo(float).tiny)
        counts += potentials * (forward[prev].T @ ratio)
        posteriors[prev] = forward[prev] * (ratio @ potentials.T)
    counts[0] += posteriors[chains.heads].sum(axis=0)
    return posteriors, counts


def _token_types(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (shape, word) pairs. Return each token's type and each type's features."""
    encoded = pa.array(tokens.words * N_SHAPES + tokens.shapes).dictionary_encode()
    words, shapes = np.divmod(encoded.dictionary.to_numpy(), N_SHAPES)
    features = np.column_stack([shape_features(shapes), N_SHAPE_FEATURES + words])
    return encoded.indices.to_numpy().astype(np.intp), features


def _scores(tables: np.ndarray, types: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(tokens), tables.shape[-1]), tables.dtype)
    for table, distance in zip(tables, _CONTEXT):
        scores += table.take(types[tokens + distance], axis=0)
    return scores


def _span_boundaries(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last token of each span."""
    tagged = np.flatnonzero(labels)
    is_start = labels[tagged] % 2 == 1
    return tagged[is_start], tagged[np.roll(is_start, -1)]


@dataclass(frozen=True, eq=False)
class Tagger:
    """A trained CRF with `weights[distance, feature, label]` and `transitions[label, next]`."""

    kinds: tuple[str, ...]
    vocabulary: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file on any file system accessible to Spark."""
        buffer, (directory, _, name) = io.BytesIO(), path.rpartition("/")
        np.savez_compressed(buffer, **vars(self))
        StoragePath(spark, directory or ".").publish_bytes(name, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tagger:
        arrays = np.load(io.BytesIO(StoragePath(spark, path).read_bytes()))
        kinds, vocabulary = (
            tuple(arrays[name].tolist()) for name in ("kinds", "vocabulary")
        )
        return cls(kinds, vocabulary, arrays["weights"], arrays["transitions"])

    def _labels(self, tokens: Tokens) -> np.ndarray:
        types, features = _token_types(tokens)
        tables = self.weights[:, features].sum(axis=2)
        labels = np.zeros(len(types), np.intp)
        starts, lengths = tokens.lines()
        # Single-block lines need only one pass, so batch them separately from longer lines.
        for mask in (lengths <= _BLOCK_TOKENS, lengths > _BLOCK_TOKENS):
            for batch in chunk_slices(lengths[mask], _TOKENS_PER_BATCH):
                chains = Chains(
                    starts[mask][batch], lengths[mask][batch], _BLOCK_TOKENS
                )
                scores = _scores(tables, types, chains.tokens)
                labels[chains.tokens] = viterbi(chains, scores, self.transitions)
        return labels

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text."""
        tokens = tokenize(texts, self.vocabulary)
        labels = self._labels(tokens)
        first_tokens, last_tokens = _span_boundaries(labels)
        text_indices = (
            np.searchsorted(tokens.text_offsets, tokens.starts[first_tokens], "right")
            - 1
        )
        offsets = tokens.text_offsets[text_indices]
        starts = tokens.starts[first_tokens] - offsets
        ends = tokens.ends[last_tokens] - offsets
        span_columns = text_indices, labels[first_tokens] // 2, starts, ends
        spans = [[] for _ in texts]
        for text_idx, kind, start, end in np.column_stack(span_columns).tolist():
            spans[text_idx].append(Span(self.kinds[kind], start, end))
        return spans


def _true_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens.shapes), np.intp)
    for offset, text_spans in zip(tokens.text_offsets, spans):
        for kind, start, end in text_spans:
            first = np.searchsorted(tokens.ends, offset + start, "right")
            labels[first : np.searchsorted(tokens.starts, offset + end)] = (
                2 * kinds.index(kind) + 2
            )
            labels[first] = 2 * kinds.index(kind) + 1
    labels[tokens.line_ends] = 0
    previous = np.roll(labels, 1)
    missing_begin = (
        (labels > 0) & (labels % 2 == 0) & ((previous + 1) // 2 != labels // 2)
    )
    return labels - missing_begin


class _Batch:
    """A mini-batch of examples, preprocessed for computing the negative log-likelihood gradient."""

    def __init__(
        self, examples: Examples, kinds: tuple[str, ...], vocabulary: tuple[str, ...]
    ):
        texts, spans = zip(*examples)
        tokens = tokenize(texts, vocabulary)
        one_hot = np.eye(2 * len(kinds) + 1)
        self._chains = Chains(*tokens.lines())
        labels = _true_labels(tokens, spans, kinds)
        self._types, self._features = _token_types(tokens)
        token_indices = self._chains.tokens
        self._truth = one_hot[labels[token_indices]]
        self._true_counts = one_hot[labels[token_indices - 1]].T @ self._truth
        self.forms_and_labels = (
            self._features[self._types[token_indices], 0],
            labels[token_indices],
        )

    def slopes(self, weights: np.ndarray, transitions: np.ndarray) -> list[np.ndarray]:
        chains, features = self._chains, self._features
        scores = _scores(weights[:, features].sum(axis=2), self._types, chains.tokens)
        posteriors, counts = marginals(chains, scores, transitions)
        errors = posteriors - self._truth
        feature_grads = []
        for distance in _CONTEXT:
            type_grads = _row_sums(
                self._types[chains.tokens + distance], errors, len(features)
            )
            repeated_grads = type_grads.repeat(features.shape[1], axis=0)
            feature_grads.append(
                _row_sums(features.ravel(), repeated_grads, weights.shape[1])
            )
        return [np.array(feature_grads), counts - self._true_counts]


def _row_sums(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    width = rows.shape[1]
    flat_indices = groups[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), rows.ravel(), n_groups * width).reshape(
        -1, width
    )


def _constraint_masks(
    batches: Sequence[_Batch], n_features: int, n_labels: int
) -> list[np.ndarray]:
    """Build additive masks forbidding invalid BIO transitions and unseen (form, span label) pairs."""
    weights = np.zeros((len(_CONTEXT), n_features, n_labels))
    weights[PADDING, :N_SPACED_FORMS, 1:] = _FORBIDDEN_SCORE
    for batch in batches:
        weights[PADDING][batch.forms_and_labels] = 0
    label, next_label = np.indices((n_labels, n_labels))
    is_forbidden = (
        (next_label > 0) & (next_label % 2 == 0) & ((label + 1) // 2 != next_label // 2)
    )
    return [weights, _FORBIDDEN_SCORE * is_forbidden]


def fit_tagger(examples: Examples, penalty: float = 0.1, n_steps: int = 300) -> Tagger:
    """Fit a tagger by L2-regularised maximum likelihood, using mini-batch Adam."""
    examples = [example for example in examples if example[0].strip()]
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    if not kinds:
        raise ValueError("a tagger needs at least one labelled span")
    counts = Counter(
        word for text, _ in examples for word in set(_WORD.findall(text.lower()))
    )
    vocabulary = tuple(
        sorted(word for word in counts if counts[word] >= _MIN_WORD_EXAMPLES)
    )
    shuffled = random.Random(0).sample(sorted(examples), len(examples))
    n_batches = math.ceil(len(examples) / _EXAMPLES_PER_BATCH)
    batches = [
        _Batch(shuffled[i::n_batches], kinds, vocabulary) for i in range(n_batches)
    ]

    n_features = N_SHAPE_FEATURES + 1 + len(SUFFIXES) + len(vocabulary)
    masks = _constraint_masks(batches, n_features, 2 * len(kinds) + 1)
    params = list(map(np.zeros_like, masks))
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step, batch in zip(range(n_steps), cycle(batches)):
        grads = batch.slopes(*map(np.add, params, masks))
        for param, grad, (mean, mean_sq) in zip(params, grads, moments):
            grad += penalty / n_batches * param
            mean += 0.2 * (grad - mean)
            mean_sq += max(0.02, 1 / (step + 1)) * (grad**2 - mean_sq)
            param -= (
                _LEARNING_RATE
                * (1 - step / n_steps)
                * mean
                / (np.sqrt(mean_sq) + _DAMPING)
            )
    rounded = (
        np.round(param / _WEIGHT_STEP) * _WEIGHT_STEP
        for param in map(np.add, params, masks)
    )
    return Tagger(kinds, vocabulary, *(param.astype(np.float32) for param in rounded))


def train_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train on a DataFrame of short texts with columns `text` and `spans` (`kind`, `start`, `end`).

    At most `max_examples` rows are sampled by hash and collected to the driver for fitting. Rows
    with null text are skipped, and null spans are treated as empty.
    """
    df = labelled.select("text", "spans").where(F.col("text").isNotNull())
    sample = df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    return fit_tagger(
        [
            (text, [Span(s.kind, s.start, s.end) for s in spans or []])
            for text, spans in sample
        ]
    )

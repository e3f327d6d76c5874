"""Find word pairs at edit distance 1 by enumerating the paths of a composed transducer.

The transducer is A ∘ T ∘ A. A is the minimised acceptor of the words, with one initial state per
group. T copies a prefix, applies one edit, and copies the suffix:

    BEFORE --a:a--> BEFORE
    BEFORE --a:b--> AFTER        substitute b for a, where b > a
    BEFORE --a:ba--> AFTER       insert b before a (a letter or the end marker), where b != a
    AFTER  --a:a--> AFTER

A deletion is an insertion with the words swapped, so each unordered pair has exactly one path.
State expansion is breadth-first and vectorised over all states at the same depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from pairfold.llm.runs import (
    code_points,
    split_bytes,
    differs_from_previous,
    expand_ranges,
)
from pairfold.llm.tasks import lengths_to_offsets, chunk_slices
from pairfold.llm.words import offsets_to_segment_ids

# Letters are encoded as code point + 1. Every word ends with END, which leads to the FINAL state.
END = FINAL = 0
BEFORE, AFTER = 0, 1

_MAX_EDITS_PER_BATCH = 1 << 19
_LETTER_BITS = 21
_NO_ARC = -1


@dataclass(frozen=True)
class Acceptor:
    """An acyclic deterministic automaton. Arcs of state s start at `offsets[s]`, sorted by letter.

    `skips` counts the words reachable through earlier arcs of the same state, so its sum along a
    path is the word's index within its group.
    """

    initial: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    @classmethod
    def minimal(cls, words: pa.Array, groups: np.ndarray) -> Acceptor:
        """Build the minimal acceptor of sorted, distinct words in groups numbered from 0."""
        trie, heights = cls._trie(words, groups)
        return trie._minimised(heights)

    @classmethod
    def _trie(cls, words: pa.Array, groups: np.ndarray) -> tuple[Acceptor, np.ndarray]:
        """Build one trie per group and compute each state's height (its longest outgoing path)."""
        points, starts = code_points(words)
        symbols = np.insert(points + 1, starts[1:], END)
        lengths = np.diff(starts) + 1
        pos = lengths_to_offsets(lengths)[:-1]
        remaining = lengths
        states = groups + 1
        initial = np.unique(states)
        n_states, levels = len(initial) + 1, []
        while len(pos):
            letters = symbols[pos]
            is_new = differs_from_previous(states, letters)
            arcs = np.flatnonzero(is_new)
            active = letters != END
            targets = np.where(active, n_states + np.cumsum(is_new & active) - 1, FINAL)
            skips = arcs - states.searchsorted(states[arcs])
            heights = np.maximum.reduceat(remaining, arcs)
            levels.append((states[arcs], letters[arcs], targets[arcs], skips, heights))
            n_states += np.count_nonzero(active[arcs])
            pos = pos[active] + 1
            remaining = remaining[active] - 1
            states = targets[active]
        sources, letters, targets, skips, heights = map(np.concatenate, zip(*levels))
        offsets = sources.searchsorted(np.arange(n_states + 1))
        heights = np.append(0, np.maximum.reduceat(heights, offsets[1:-1]))
        return cls(initial, offsets, letters, targets, skips), heights

    def _minimised(self, heights: np.ndarray) -> Acceptor:
        """Merge states with identical arcs, in order of increasing height (Revuz, 1992)."""
        classes = np.zeros(self.n_states, np.int64)
        representatives = [np.array([FINAL])]
        by_height = np.argsort(heights, kind="stable")
        n_classes = 1
        for states in np.split(by_height, np.cumsum(np.bincount(heights))[:-1])[1:]:
            _, arcs = self.arcs_of(states)
            codes = classes[self.targets[arcs]] << _LETTER_BITS | self.letters[arcs]
            signatures = split_bytes(
                codes, lengths_to_offsets(self._degrees[states]) * codes.itemsize
            )
            signature_ids = signatures.dictionary_encode().indices.to_numpy()
            classes[states] = n_classes + signature_ids
            representatives.append(
                states[np.unique(signature_ids, return_index=True)[1]]
            )
            n_classes += len(representatives[-1])
        states = np.concatenate(representatives)
        _, arcs = self.arcs_of(states)
        offsets = lengths_to_offsets(self._degrees[states])
        targets = classes[self.targets[arcs]]
        return Acceptor(
            classes[self.initial],
            offsets,
            self.letters[arcs],
            targets,
            self.skips[arcs],
        )

    @property
    def n_states(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _degrees(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def _arc_keys(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets) << _LETTER_BITS | self.letters

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs as (indices into `states`, arc indices)."""
        return expand_ranges(self.offsets[states], self._degrees[states])

    def arc(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Return the arc index for each (state, letter) pair, or _NO_ARC if there is none."""
        keys = states << _LETTER_BITS | letters
        indices = self._arc_keys.searchsorted(keys)
        return np.where(
            self._arc_keys.take(indices, mode="clip") == keys, indices, _NO_ARC
        )


@dataclass(frozen=True)
class _Layer:
    """The composed transducer's arcs from one depth to the next, with states indexed per depth.

    Each arc has three `weights`. Along a path they sum to the two word indices and the edit position.
    """

    sources: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    accepts: np.ndarray

    def only(self, arcs: np.ndarray) -> _Layer:
        arrays = self.sources, self.targets, self.weights, self.accepts
        return _Layer(*(array[arcs] for array in arrays))


def _expand_states(acceptor: Acceptor, states: np.ndarray) -> tuple[_Layer, np.ndarray]:
    """Return the outgoing arcs and successors of composed states encoding (left, phase, right)."""
    shape = acceptor.n_states, 2, acceptor.n_states
    left, phase, right = np.unravel_index(states, shape)
    source, in_arcs = acceptor.arcs_of(left)
    letter = acceptor.letters[in_arcs]

    match_arcs = acceptor.arc(right[source], letter)
    copies = np.flatnonzero(match_arcs != _NO_ARC)

    unedited = np.flatnonzero(phase[source] == BEFORE)
    unedited_idx, edit_arcs = acceptor.arcs_of(right[source[unedited]])
    edits = unedited[unedited_idx]
    in_letter = letter[edits]
    out_letter = acceptor.letters[edit_arcs]
    is_substitution = (in_letter != END) & (in_letter < out_letter)
    next_arcs = acceptor.arc(acceptor.targets[edit_arcs], in_letter)
    is_insert = (in_letter != out_letter) & (next_arcs != _NO_ARC)

    moves = np.concatenate([copies, edits[is_substitution], edits[is_insert]])
    out_arcs = np.concatenate(
        [match_arcs[copies], edit_arcs[is_substitution], next_arcs[is_insert]]
    )
    phases = np.full(len(moves), AFTER)
    phases[: len(copies)] = phase[source[copies]]
    weights = np.column_stack(
        [acceptor.skips[in_arcs[moves]], acceptor.skips[out_arcs], phases == BEFORE]
    )
    weights[len(moves) - np.count_nonzero(is_insert) :, 1] += acceptor.skips[
        edit_arcs[is_insert]
    ]
    successors = acceptor.targets[in_arcs[moves]], phases, acceptor.targets[out_arcs]
    next_states, targets = np.unique(
        np.ravel_multi_index(successors, shape), return_inverse=True
    )
    accepts = (letter[moves] == END) & (phases == AFTER)
    return (
        _Layer(source[moves], targets, weights.astype(np.int32), accepts),
        next_states,
    )


def _compose_layers(acceptor: Acceptor) -> list[_Layer]:
    """Compose A ∘ T ∘ A, trim it to accepting paths, and sort each layer's arcs by source."""
    shape = acceptor.n_states, 2, acceptor.n_states
    states = np.ravel_multi_index((acceptor.initial, BEFORE, acceptor.initial), shape)
    layers = []
    while len(states):
        layer, states = _expand_states(acceptor, states)
        layers.append(layer)
    trimmed, live_states = [], states
    while layers:
        layer = layers.pop()
        arcs = np.flatnonzero(layer.accepts | np.isin(layer.targets, live_states))
        trimmed.append(layer.only(arcs[np.argsort(layer.sources[arcs], kind="stable")]))
        live_states = trimmed[-1].sources
    return trimmed[::-1]


def one_edit_pairs(words: pa.Array, groups: np.ndarray) -> np.ndarray:
    """Return a (word, other, position) row for each pair at edit distance 1 within a group.

    Takes the same arguments as `Acceptor.minimal` and identifies words by index. `word` is the
    shorter of the two, or the earlier on a tie, and `position` is their common prefix length.
    """
    acceptor = Acceptor.minimal(words, groups)
    group_starts = np.flatnonzero(differs_from_previous(groups))
    states = np.arange(len(group_starts))
    sums = np.outer(group_starts, [1, 1, 0])
    accepted = []
    for layer in _compose_layers(acceptor):
        starts = layer.sources.searchsorted(states)
        path, arcs = expand_ranges(
            starts, layer.sources.searchsorted(states, "right") - starts
        )
        states = layer.targets[arcs]
        sums = sums[path] + layer.weights[arcs]
        accepted.append(sums[layer.accepts[arcs]])
    return np.concatenate(accepted)


def one_edit_pairs_in_batches(
    words: pa.Array, groups: np.ndarray, max_edits: int = _MAX_EDITS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Yield all `one_edit_pairs` in batches of at most roughly `max_edits` candidate edits.

    A state with d arcs has d * d edits, so unbatched memory use grows with word count times
    alphabet size. An oversized group is split into blocks, composed individually and then pairwise.
    """

    def find_pairs(indices: np.ndarray) -> np.ndarray:
        pairs = one_edit_pairs(
            words.take(indices), groups[indices] - groups[indices[0]]
        )
        pairs[:, :2] = indices[pairs[:, :2]]
        return pairs

    sizes = np.bincount(groups)
    max_degree = np.count_nonzero(np.bincount(code_points(words)[0])) + 1
    group_offsets = lengths_to_offsets(sizes)
    edits = sizes * np.minimum(sizes, max_degree)
    for batch in chunk_slices(edits, max_edits):
        indices = np.arange(group_offsets[batch.start], group_offsets[batch.stop])
        step = (
            len(indices)
            if edits[batch.start] <= max_edits
            else math.isqrt(max_edits // 4) or 1
        )
        blocks = np.split(indices, range(step, len(indices), step))
        yield from map(find_pairs, blocks)
        for left_block, right_block in combinations(blocks, 2):
            pairs = find_pairs(np.concatenate([left_block, right_block]))
            yield pairs[
                (pairs[:, 0] < right_block[0]) != (pairs[:, 1] < right_block[0])
            ]

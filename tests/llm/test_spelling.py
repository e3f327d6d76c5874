import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairfold.llm import spelling
from pairfold.llm.automata import Acceptor, one_edit_pairs, one_edit_pairs_in_batches
from tests.llm.corpus import (
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset, frame, override_spark_conf

WORD_SETS = st.sets(st.text("ab\0é𝒳", max_size=5), min_size=1, max_size=25)


def find_edit_position(source, target):
    """Return the position of the single edit from source to an equal-length or longer target, or None."""
    position = len(os.path.commonprefix([source, target]))
    length_diff = len(target) - len(source)
    is_single_edit = (
        source != target
        and length_diff <= 1
        and source[position + 1 - length_diff :] == target[position + 1 :]
    )
    return position if is_single_edit else None


def near_pairs(words):
    sorted_words = sorted(words, key=lambda word: (len(word), word))
    candidates = (
        (*pair, find_edit_position(*pair)) for pair in combinations(sorted_words, 2)
    )
    return [candidate for candidate in candidates if candidate[2] is not None]


def reference_spelling_groups(counts, min_length=7, min_count=2, min_ratio=10):
    words = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = defaultdict(set)
    substitution_buckets = defaultdict(set)
    for word in words:
        for i in range(len(word)):
            substitution_buckets[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in words:
                neighbors[word].add(shorter)
                neighbors[shorter].add(word)
    for bucket in substitution_buckets.values():
        for word in bucket:
            neighbors[word] |= bucket - {word}
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-words[w], w), default=None)
        for word in words
    }
    corrections = {
        w: neighbor
        for w, neighbor in top_neighbor.items()
        if words.get(neighbor, 0) >= min_ratio * words[w]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            words.get(corrections.get(word)),
        )
        for word, n in words.items()
    ]


def extract_letter_runs(text):
    runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [run.encode().lower().decode() for run in runs]


def make_occurrences_df(spark, counts):
    counts_df = frame(spark, counts.items(), "word string, n int")
    return counts_df.select(F.explode(F.array_repeat("word", "n")).alias("word"))


@settings(max_examples=300, deadline=None)
@given(st.lists(WORD_SETS, min_size=1, max_size=3))
def test_one_edit_pairs_returns_each_pair_once_per_group(word_sets):
    groups, words = zip(
        *(
            (i, word)
            for i, word_set in enumerate(word_sets * 2)
            for word in sorted(word_set)
        )
    )
    pairs = one_edit_pairs(pa.array(words), np.array(groups)).tolist()
    assert all(groups[left] == groups[right] for left, right, _ in pairs)
    expected = [
        (i, *pair)
        for i, word_set in enumerate(word_sets * 2)
        for pair in near_pairs(word_set)
    ]
    assert to_multiset(
        (groups[a], words[a], words[b], position) for a, b, position in pairs
    ) == to_multiset(expected)


@settings(max_examples=200, deadline=None)
@given(WORD_SETS)
def test_minimal_acceptor_has_one_state_per_suffix_set(words):
    acceptor = Acceptor.minimal(pa.array(sorted(words)), np.zeros(len(words), int))
    prefixes = {word[:i] for word in words for i in range(len(word) + 1)}
    suffix_sets = {
        frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes
    }
    assert acceptor.n_states == len(suffix_sets) + 1


@pytest.mark.parametrize("part_letters", [spelling.MAX_BLOCK_LETTERS, 12])
def test_block_splitting_does_not_drop_or_duplicate_pairs(spark, part_letters):
    rng = random.Random(1)
    words = {"".join(rng.choices("aab 𝒳", k=rng.randint(1, 7))) for _ in range(900)}
    words_df = frame(spark, [(word, 1) for word in words], "word string, n int")
    with override_spark_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        pairs_df = spelling.find_single_edit_pairs(words_df, part_letters).select(
            "word", "other", "place"
        )
        assert to_multiset(pairs_df) == to_multiset(near_pairs(words))


def test_shared_stem_does_not_create_oversized_blocks(spark):
    words_df = spark.range(1_000, 4_000).selectExpr(
        "concat('counter', id, 'ing') AS word", "1 AS n"
    )
    assignments_df = spelling._assign_blocks(words_df, part_letters=2_000)
    block_sizes = (
        assignments_df.groupBy(spelling._blocking_key())
        .agg(F.expr("sum(high - low)"), F.count("*"))
        .collect()
    )
    assert max(n_letters for _, n_letters, _ in block_sizes) <= 2_000
    assert sum(n_words for _, _, n_words in block_sizes) <= 10 * 3_000


def test_group_spellings_resolves_ties_and_transitive_corrections(spark):
    counts = {
        "separate": 2_000,
        "seperate": 200,
        "seperat": 20,
        "seperet": 2,
        "separates": 201,
    }
    counts |= {
        "battery": 30,
        "buttery": 30,
        "bettery": 3,
        "lottery": 2,
        "latterly": 1,
        "short": 9,
    }
    assert to_multiset(
        spelling.group_spellings(make_occurrences_df(spark, counts | {None: 5, "": 5}))
    ) == to_multiset(
        [
            ("separate", None, "separate", 2_000, 2, None),
            ("separates", None, "separates", 201, 1, None),
            ("seperate", "separate", "separate", 200, 2, 2_000),
            ("seperat", "seperate", "separate", 20, 2, 200),
            ("seperet", "seperat", "separate", 2, 1, 20),
            ("battery", None, "battery", 30, 2, None),
            ("buttery", None, "buttery", 30, 2, None),
            ("bettery", "battery", "battery", 3, 2, 30),
            ("lottery", None, "lottery", 2, 0, None),
        ]
    )
    with pytest.raises(ValueError, match="min_ratio"):
        spelling.group_spellings(make_occurrences_df(spark, counts), min_ratio=1)


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (60, f"{'a' * 2_999} ÀÉÎõü×÷Straße " * 2),
        (61, "a" * 3_000),
    ]
    words_df = spelling.extract_words(
        add_conflicting_columns(make_documents_df(spark, rows), "word", "n")
    )
    expected = [
        (doc_id, word) for doc_id, text in rows for word in extract_letter_runs(text)
    ]
    assert to_multiset(words_df) == to_multiset(expected)
    options = {"min_length": 3, "min_ratio": 2}
    grouped_df = spelling.group_spellings(
        add_conflicting_columns(words_df, "n"), part_letters=9_000, **options
    )
    assert to_multiset(grouped_df) == to_multiset(
        reference_spelling_groups(Counter(word for _, word in expected), **options)
    )
    assert spelling.group_spellings(
        spelling.extract_words(make_documents_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("max_edits", [30, 100, 10_000])
def test_returns_each_pair_once_regardless_of_batch_size(max_edits):
    rng = random.Random(max_edits)
    blocks = [
        sorted({"".join(rng.choices("abc", k=rng.randint(0, 3))) for _ in range(size)})
        for size in (3, 40, 1, 2, 9, 200, 4)
    ]
    words = pa.array([word for block in blocks for word in block])
    groups = np.repeat(np.arange(len(blocks)), list(map(len, blocks)))
    pairs = np.concatenate(list(one_edit_pairs_in_batches(words, groups, max_edits)))
    assert len(pairs) > 100 and to_multiset(pairs.tolist()) == to_multiset(
        one_edit_pairs(words, groups).tolist()
    )


@pytest.mark.parametrize("n_groups, n_letters", [(1_000, 60), (1, 2_500)])
def test_memory_is_bounded_for_dense_blocks_and_large_alphabets(n_groups, n_letters):
    words = pa.array([chr(ord("一") + i) for i in range(n_letters)] * n_groups)
    groups = np.repeat(np.arange(n_groups), n_letters)
    tracemalloc.start()
    try:
        n_pairs = sum(map(len, one_edit_pairs_in_batches(words, groups)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        n_pairs == n_groups * n_letters * (n_letters - 1) // 2 and peak_bytes < 80 << 20
    )

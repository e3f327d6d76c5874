"""Detect spelling variants: rare words at edit distance 1 from a much more frequent word.

The vocabulary is never collected on one machine. It is split into blocks (the `part` column), each
an initial state of the vocabulary's acceptor. Every task composes and enumerates its own blocks.

A block contains words of `length` or `length + 1` letters and owns their edits at positions in
[`low`, `high`). Its words share the prefix and suffix around that range, so the acceptor only needs
their infixes. Oversized blocks are bisected, since an edit in one half of the infix leaves the
other half unchanged. A very common stem therefore causes neither task skew nor missed pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column
from pairfold.llm.automata import one_edit_pairs_in_batches
from pairfold.llm.frames import eager_shuffle_cleanup, text_of
from pairfold.llm.runs import differs_from_previous
from pairfold.llm.tasks import Batches, map_batches, chunk_slices
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.runtime.session import get_shuffle_partitions
from pairfold.runtime.workspace import materialize_as_table

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MAX_BLOCK_LETTERS = 1 << 15

_BLOCKS_PER_ACCEPTOR = 8
_PAIRS_SCHEMA = "word string, n bigint, other string, other_n bigint, place int"


def extract_words(
    docs: DataFrame,
    letters: str = LATIN_LETTERS,
    min_length: int = 1,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` letters.

    `letters` is the body of a regex character class. Only A-Z is lowercased. Null or empty texts
    produce no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_of(text), F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select(
        column(doc_id).alias("doc_id"), F.explode(matches).alias("word")
    )
    return words.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def _infix_end() -> Column:
    return F.col("high") + F.length("word") - F.col("length")


def _blocking_key() -> Column:
    """Build a string key from the length, edit range, prefix and suffix shared by a block."""
    word = F.col("word")
    affixes = F.left(word, F.col("low")), F.substr(word, _infix_end() + 1)
    return F.concat_ws(" ", "length", "low", "high", *affixes)


def _infix() -> Column:
    return F.substr(F.col("word"), F.col("low") + 1, _infix_end() - F.col("low"))


def _bisect_blocks(members: DataFrame) -> DataFrame:
    low, high = F.col("low"), F.col("high")
    mid = F.shiftright(low + high, 1)
    halves = F.array(F.struct(low, mid.alias("high")), F.struct(mid.alias("low"), high))
    return members.select("word", "n", "length", F.inline(halves))


def _assign_blocks(words: DataFrame, part_letters: int) -> DataFrame:
    """Assign each word to all its blocks, bisecting any with over `part_letters` infix letters.

    Blocks that cover a single position are never bisected; the alphabet bounds their size.
    """
    word_length = F.length("word")
    width = F.col("high") - F.col("low")
    by_length = words.select(
        "word", "n", F.explode(F.array(word_length, word_length - 1)).alias("length")
    )
    members = by_length.withColumns({"low": F.lit(0), "high": F.col("length") + 1})
    finalized = []
    while True:
        sizes = (
            members.where(width > 1)
            .groupBy(_blocking_key().alias("part"))
            .agg(F.sum(width).alias("n"))
        )
        oversized = materialize_as_table(
            sizes.where(F.col("n") > part_letters).select("part")
        )
        if not oversized.n_rows:
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(
            apply_lookups(
                members, Lookup(oversized, {"part": _blocking_key()}, "left_anti")
            )
        )
        to_split = apply_lookups(
            members, Lookup(oversized, {"part": _blocking_key()}, "left_semi")
        )
        members = _bisect_blocks(materialize_as_table(to_split).frame)


def _flag_block_starts(rows: pa.RecordBatch) -> np.ndarray:
    return differs_from_previous(rows["part"].dictionary_encode().indices.to_numpy())


def _rebatch_by_block(batches: Batches, part_letters: int) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into bounded-size batches without splitting any block."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if buffered[0]["part"][0] == batch["part"][-1]:
            continue
        rows = pa.concat_batches(buffered)
        block_starts = np.flatnonzero(_flag_block_starts(rows))
        sizes = np.add.reduceat(
            rows["high"].to_numpy() - rows["low"].to_numpy(), block_starts
        )
        for chunk in chunk_slices(sizes[:-1], _BLOCKS_PER_ACCEPTOR * part_letters):
            yield rows[block_starts[chunk.start] : block_starts[chunk.stop]]
        buffered = [rows[block_starts[-1] :]]
    if buffered:
        yield pa.concat_batches(buffered)


def _filter_pairs_owned_by_block(
    rows: pa.RecordBatch, pairs: np.ndarray
) -> pa.RecordBatch:
    """Drop pairs owned by another block: two longer words, or an edit beyond the infix."""
    left, right, position = pairs.T
    position = position + rows["low"].to_numpy()[left]
    is_owned = (rows["extra"].to_numpy()[left] == 0) & (
        position < rows["high"].to_numpy()[left]
    )
    sides = (
        rows.select(["word", "n"]).take(side[is_owned]).columns
        for side in (left, right)
    )
    arrays = [*next(sides), *next(sides), pa.array(position[is_owned], pa.int32())]
    return pa.record_batch(arrays, names=["word", "n", "other", "other_n", "place"])


def _enumerate_pairs(part_letters: int, batches: Batches) -> Batches:
    for rows in _rebatch_by_block(batches, part_letters):
        is_block_start = _flag_block_starts(rows)
        has_candidates = ~(is_block_start & np.append(is_block_start[1:], True))
        if not has_candidates.any():
            continue
        rows = rows.filter(has_candidates)
        block_ids = np.cumsum(is_block_start[has_candidates]) - 1
        for pairs in one_edit_pairs_in_batches(rows["middle"], block_ids):
            yield _filter_pairs_owned_by_block(rows, pairs)


def find_single_edit_pairs(
    words: DataFrame, part_letters: int = MAX_BLOCK_LETTERS
) -> DataFrame:
    """Return all unique word pairs that differ by one inserted, deleted or substituted code point.

    `words` is a materialized table of distinct, non-empty `word` values and their counts `n`. Each
    result row has `word` (the shorter of the two, or the first in sort order), its count `n`,
    `other`, `other_n`, and `place`, the zero-based edit position. `part_letters` bounds memory per
    task and does not affect the result.
    """
    n_partitions = get_shuffle_partitions(words.sparkSession)
    partitioned = _assign_blocks(words, part_letters).repartition(
        n_partitions, _blocking_key()
    )
    members = partitioned.select(
        _blocking_key().alias("part"),
        _infix().alias("middle"),
        (F.length("word") - F.col("length")).alias("extra"),
        "low",
        "high",
        "word",
        F.col("n").cast("bigint"),
    )
    # Blocking keys share prefixes, so sorting by hash first avoids most string comparisons.
    ordered = members.sortWithinPartitions(F.xxhash64("part"), "part", "middle")
    return map_batches(ordered, partial(_enumerate_pairs, part_letters), _PAIRS_SCHEMA)


def _aggregate_neighbours(pairs: DataFrame, min_ratio: int) -> DataFrame:
    """Compute `n_near`, and `form` and `form_n` if any, for each word that has neighbours."""

    def build_directed_pair(word: str, n: str, other: str, other_n: str) -> Column:
        candidate = F.struct(
            (-F.col(other_n)).alias("rarity"), F.col(other).alias("form")
        )
        meets_min_ratio = F.col(other_n) >= F.col(n) * min_ratio
        return F.struct(
            F.col(word).alias("word"), F.when(meets_min_ratio, candidate).alias("rival")
        )

    directions = build_directed_pair(
        "word", "n", "other", "other_n"
    ), build_directed_pair("other", "other_n", "word", "n")
    return (
        pairs.select(F.inline(F.array(*directions)))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("rival").alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.rarity")).alias("form_n"))
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a `form`.

    Counts grow geometrically along a chain, so chains are short. To avoid skew, each iteration
    joins on the form, which only its neighbours share, rather than the root, which any number of
    words may share.
    """
    roots = forms.select("word", "form", F.col("form").alias("root"))
    while True:
        parent_roots = roots.select(
            F.col("word").alias("form"), F.col("root").alias("further")
        )
        joined = roots.join(parent_roots.hint("merge"), "form", "left")
        new_root = F.coalesce("further", "root")
        updated = joined.select(
            "word", "form", new_root.alias("root"), new_root != F.col("root")
        )
        materialized = materialize_as_table(
            updated.toDF(*roots.columns, "moved"), n=F.count_if("moved")
        )
        roots = materialized.frame.drop("moved")
        if not materialized.metrics["n"]:
            return roots.drop("form")


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    part_letters: int = MAX_BLOCK_LETTERS,
    word: str = "word",
) -> DataFrame:
    """Group spelling variants, returning `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    There is one row per word with at least `min_length` code points and a count `n` of at least
    `min_count`. `n_near` counts its neighbours at edit distance 1. The most frequent neighbour, with
    ties broken by code-point order, becomes its `form` if it occurs at least `min_ratio` times as
    often; otherwise `form` and `form_n` are null. The chain of forms ends at `root`, which
    identifies the group.

    Every input row counts as one occurrence, including duplicates. Null and empty values and other
    columns are ignored, and there is no maximum word length. Empty input returns an empty result.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be at least 2")
    all_words = occurrences.select(text_of(word).alias("word"))
    counts = (
        all_words.where(F.length("word") >= max(min_length, 1)).groupBy("word").count()
    )
    with eager_shuffle_cleanup(occurrences.sparkSession):
        words = materialize_as_table(
            counts.toDF("word", "n").where(F.col("n") >= min_count)
        ).frame
        pairs = find_single_edit_pairs(words, part_letters)
        neighbour_stats = materialize_as_table(
            _aggregate_neighbours(pairs, min_ratio)
        ).frame
        roots = _resolve_roots(neighbour_stats.dropna(subset="form"))
    enriched = words.join(neighbour_stats.hint("merge"), "word", "left").join(
        roots.hint("merge"), "word", "left"
    )
    return enriched.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )

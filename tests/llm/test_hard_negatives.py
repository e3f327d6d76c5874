import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairfold.llm.hard_negatives import MiningConfig, mine_hard_negatives
from pairfold.llm.rtree import HIGHEST, LEAF_ROWS, LOWEST, RTree, Search
from tests.llm.corpus import add_conflicting_columns
from tests.support import INF, NAN, to_multiset, frame, physical_plan

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_hard_negatives(rows, is_anchor, config):
    points = {}
    for vec_id, vector, label in rows:
        if (
            None in (vec_id, vector, label)
            or None in vector
            or not all(map(math.isfinite, vector))
        ):
            continue
        point = label, [math.floor(config.scale * x) for x in vector]
        points[vec_id] = min(points.get(vec_id, point), point)
    for anchor in filter(is_anchor, points):
        anchor_label, anchor_vector = points[anchor]
        scores = {
            i: sum(a * b for a, b in zip(anchor_vector, points[i][1]))
            for i in points
            if i != anchor
        }
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        negatives = [i for i in ranked if points[i][0] != anchor_label]
        for positive in [i for i in ranked if points[i][0] == anchor_label][
            : config.n_positives
        ]:
            low, high = (
                scores[positive] * p for p in (config.min_percent, config.max_percent)
            )
            candidates = [i for i in negatives if low <= 100 * scores[i] <= high]
            for rank, negative in enumerate(candidates[: config.n_negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def random_points(n_rows, n_dims, max_abs_value):
    rng = np.random.default_rng(n_dims)
    vectors = rng.integers(-max_abs_value, max_abs_value + 1, (n_rows, n_dims))
    return rng.permutation(n_rows), rng.integers(0, 4, n_rows), vectors


@pytest.mark.parametrize("n_rows", [1, LEAF_ROWS, LEAF_ROWS + 1, 40_000])
def test_every_node_has_minimum_bounding_box(n_rows):
    tree = RTree.from_bytes(RTree.pack(*random_points(n_rows, 3, 128)).to_bytes())

    def check_subtree(node):
        entries = range(*tree.spans[node])
        rows = (
            entries
            if node < tree.n_leaves
            else np.concatenate(list(map(check_subtree, entries)))
        )
        assert (tree.low[node] == tree.vectors[rows].min(axis=0)).all()
        assert (tree.high[node] == tree.vectors[rows].max(axis=0)).all()
        assert tuple(tree.label_ranges[node]) == (
            tree.labels[rows].min(),
            tree.labels[rows].max(),
        )
        return rows

    assert sorted(tree.ids[check_subtree(len(tree.spans) - 1)]) == list(range(n_rows))


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    "width, largest", [(2, 3), (3, 128), (64, 50), (4, 10**6), (4, 10**9)]
)
def test_search_matches_brute_force(width, largest, same_label):
    ids, labels, vectors = random_points(6_000, width, largest)
    bounds = [(LOWEST, HIGHEST), (0, largest**2 // 3), (-largest, -1), (5, 4)]
    search = Search(
        ids[:20], labels[:20], vectors[:20], np.array([bounds] * 20), 7, same_label
    )
    for partition in slice(0, 5_000), slice(5_000, None):
        search.visit(RTree.pack(ids[partition], labels[partition], vectors[partition]))
    expected = []
    for query in range(20):
        scores = vectors @ vectors[query]
        is_candidate = ((labels == labels[query]) == same_label) & (ids != ids[query])
        for window, (low, high) in enumerate(bounds):
            rows = np.flatnonzero(is_candidate & (low <= scores) & (scores <= high))
            top_rows = rows[np.lexsort((ids[rows], -scores[rows]))][:7]
            expected += [
                (ids[query], window, ids[row], scores[row]) for row in top_rows
            ]
    assert list(zip(*search.results())) == expected


@pytest.mark.parametrize("window", [(LOWEST, HIGHEST), (-50_000, 50_000)])
def test_search_prunes_most_nodes_in_low_dimensions(window):
    ids, labels, vectors = random_points(100_000, 2, 1_000)
    search = Search(
        ids[:1], labels[:1], vectors[:1], np.array([[window]]), 10, same_label=False
    )
    search.visit(RTree.pack(ids, labels, vectors))
    assert len(search.results()[0]) == 10 and search.n_scored < 8_000


def test_raises_when_scores_may_overflow():
    points = random_points(10, 4, 2**40)
    with pytest.raises(OverflowError):
        Search(*points, np.zeros((10, 1, 2), int), 1, True).visit(RTree.pack(*points))


@pytest.mark.parametrize("sizes", [{}, {"tree_values": 1_500, "block_values": 1_500}])
def test_matches_brute_force_with_skewed_labels_and_duplicate_vectors(spark, sizes):
    rng = random.Random(3)
    config = MiningConfig(**sizes)
    vectors = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(1_500)]
    rows = [
        (i, vectors[i if i % 3 else 0], max(rng.randint(-3, 5), 0))
        for i in range(-99, 1_400)
    ]
    result = mine_hard_negatives(
        frame(spark, rows, EMBEDDING_SCHEMA), F.col("vec_id") % 25 == 0, config
    )
    assert not any(
        keyword in physical_plan(result) for keyword in ("Broadcast", "Cartesian")
    )
    expected = to_multiset(
        reference_hard_negatives(rows, lambda i: i % 25 == 0, config)
    )
    assert len(expected) > 2_000 and to_multiset(result) == expected


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 1),
        (1, [100.0], 1),
        *((x, [float(x)], 2) for x in (29, 30, 90, 91)),
    ]
    df = frame(spark, rows, EMBEDDING_SCHEMA)
    result = mine_hard_negatives(df, F.col("vec_id") == 0, MiningConfig(scale=1))
    assert to_multiset(result) == to_multiset(
        [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)]
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(i % 5)], i % 3) for i in range(60)]
    rows += [(None, [1.0], 0), (70, None, 0), (71, [1.0], None), (72, [0.5] * 3_000, 1)]
    rows += [
        (73, [1.0, None], 0),
        (74, [NAN], 1),
        (75, [-INF, 1.0], 2),
        (76, [0.3], 99),
    ]
    rows += [rows[7], rows[7], (8, [0.9, 0.9], 0), (9, None, 0)]
    df = frame(spark, rows, EMBEDDING_SCHEMA).withColumnRenamed("label", "the.class")
    df = add_conflicting_columns(df, "id", "vector", "rank", "is_anchor")
    config = MiningConfig(n_positives=30, n_negatives=3)
    result = mine_hard_negatives(df, F.lit(True), config, label="the.class")
    assert to_multiset(result) == to_multiset(
        reference_hard_negatives(rows, lambda _: True, config)
    )
    assert mine_hard_negatives(
        df, F.lit(None).cast("boolean"), label="the.class"
    ).isEmpty()
    empty_result = mine_hard_negatives(frame(spark, [], EMBEDDING_SCHEMA), F.lit(True))
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
    for invalid_settings in {"n_negatives": 0}, {"min_percent": 95}:
        with pytest.raises(ValueError):
            replace(config, **invalid_settings)

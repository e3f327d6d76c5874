import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pairfold.llm import tiles
from pairfold.llm.minhash import MinHash
from pairfold.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pairfold.llm.prefix_filter import refine_groups
from pairfold.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from pairfold.llm.star_components import connected_components
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    to_multiset,
    connect_duckdb,
    frame,
    capture_shuffle_metrics,
    physical_plan,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def compare_all_pairs(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    for i, component in find_connected_components(range(len(rows)), edges).items():
        min_id = min(
            (rows[j][0] for j in component), key=lambda doc_id: (doc_id is None, doc_id)
        )
        yield rows[i][0], len(shingle_sets[i]), min_id, rows[i][0] == min_id


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_adversarial_rows():
    """Build a near-threshold cluster, a chain, a shared passage, duplicates and borderline pairs."""
    base = generate_text(150, 1)
    passage = generate_text(70, 2)
    chain = [f"w{i}" for i in range(900)]
    texts = [
        *(apply_random_edits(base, 1 + seed % 5, seed) for seed in range(90)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 800, 8)),
        *(f"{passage} {generate_text(5 + seed, 100 + seed)}" for seed in range(40)),
        *[generate_text(40, 3)] * 100,
        *(" ".join(f"x{i}" for i in range(n_words)) for n_words in (84, 104)),
        *(" ".join(f"y{i}" for i in range(n_words)) for n_words in (83, 103)),
    ]
    return list(zip(random.Random(4).sample(range(-500, 500), len(texts)), texts))


def test_groups_match_brute_force(spark):
    rows = make_adversarial_rows()
    assert to_multiset(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == to_multiset(compare_all_pairs(rows))


def test_groups_spanning_many_blocks_match_brute_force(spark, monkeypatch):
    rows = make_adversarial_rows()
    across_blocks = tiles._across_blocks
    plan_counts = []

    def spy_across_blocks(members, plans, scheme):
        plan_counts.append(plans.count())
        return across_blocks(members, plans, scheme)

    monkeypatch.setattr(tiles, "_across_blocks", spy_across_blocks)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), block_shingles=200
    )
    assert to_multiset(groups_df) == to_multiset(compare_all_pairs(rows))
    # Tiling runs on unrefined groups, prefix-filtered groups and the LSH buckets of sparse groups.
    assert len(plan_counts) == 3 and all(plan_counts)


def make_templated_rows(n_texts, suffix_length_fn):
    template = " ".join(f"common{i}" for i in range(320))
    suffixes = (
        " ".join(f"w{n}x{i}" for i in range(suffix_length_fn(n)))
        for n in range(n_texts)
    )
    return [(n, f"{template} {suffix}") for n, suffix in enumerate(suffixes)]


@pytest.mark.parametrize("n_own", [80, 45])
def test_shuffle_size_scales_linearly_for_templated_documents(spark, n_own):
    def measure_shuffle_bytes(n_texts):
        docs_df = make_documents_df(
            spark, make_templated_rows(n_texts, lambda _: n_own)
        )
        with capture_shuffle_metrics(spark) as metrics:
            assert (
                near_duplicate_groups(docs_df, block_shingles=4_000)
                .where("NOT kept")
                .isEmpty()
            )
        return metrics["shuffled_bytes"]

    assert measure_shuffle_bytes(600) < 2.3 * measure_shuffle_bytes(300)


def test_prefix_filter_groups_near_duplicates_and_drops_non_candidates(spark):
    pages = make_templated_rows(120, lambda n: 10 + n)
    edited_pages = [
        (1_000 + n, apply_random_edits(text, 2, n)) for n, text in pages[100:]
    ]
    rows = [
        *pages,
        *edited_pages,
        *((2_000 + doc_id, text) for doc_id, text in make_adversarial_rows()),
    ]
    members_df = frame(spark, rows, "node bigint, text string")
    groups = dict(
        refine_groups(members_df, MinHash()).select("node", "group").collect()
    )
    for doc_id, _, canonical_id, is_canonical in compare_all_pairs(rows):
        assert is_canonical or groups[doc_id] == groups[canonical_id]
    assert not groups.keys() & set(range(65, 100))
    assert len({groups[n] for n in range(100, 120)}) == 20


def test_only_candidate_texts_are_shuffled(spark):
    rows = [(i, generate_text(3_000, i)) for i in range(200)]
    docs_df = make_documents_df(
        spark, [*rows, (200, apply_random_edits(rows[0][1], 3, 0))]
    )
    with capture_shuffle_metrics(spark) as metrics:
        assert near_duplicate_groups(docs_df).where("NOT kept").count() == 1
    assert metrics["shuffled_bytes"] < sum(len(text) for _, text in rows) / 4


def test_edge_case_rows_are_deduplicated_by_text(spark):
    rows = [
        *make_edge_case_rows(),
        (60, apply_random_edits(LONG_TEXT, 500, 1)),
        (61, LONG_TEXT[: len(LONG_TEXT) * 3 // 4]),
        (62, "SAME\tId"),
        (63, "no id"),
        (64, "É"),
        (65, "é"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "kept", "component_id"
    )
    expected = list(compare_all_pairs(rows))
    assert to_multiset(near_duplicate_groups(docs_df)) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df).cache()
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {r for r, e in zip(rows, expected) if e[3]}
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_joining_deduplication_results_does_not_reshuffle_documents(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(1, "a b"), (2, "A  B")])
    )
    assert "hashpartitioning(cast(" not in physical_plan(deduplicated_df)
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset([(1,)])


def test_band_collisions_follow_binomial_distribution():
    scheme = MinHash()
    texts = [
        " ".join(f"{s}-{i}" for i in range(n)) for s in range(300) for n in (84, 104)
    ]
    buckets = np.array(scheme.sketch(pa.array(texts)).field("buckets").to_pylist())
    shared_bands = (buckets[::2] == buckets[1::2]).sum(axis=1)
    collision_prob = 0.8**scheme.band_size
    assert shared_bands.mean() == pytest.approx(
        scheme.n_bands * collision_prob, rel=0.03
    )
    assert shared_bands.var() == pytest.approx(
        scheme.n_bands * collision_prob * (1 - collision_prob), rel=0.25
    )
    assert shared_bands.min() >= scheme.min_shared_bands > 1


def test_rejects_band_settings_with_low_recall():
    with pytest.raises(ValueError, match="more bands"):
        MinHash(n_bands=8, band_size=16)


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    nodes = random.Random(6).sample(range(1_000), 200)
    chain = nodes[:24]
    hub = nodes[24:180]
    cycle = nodes[180:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(hub), node) for node in hub),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(cycle[1:], cycle),
    ]
    roots_df = connected_components(
        frame(spark, [*edges, (1, None)], "a bigint, b bigint")
    )
    components = find_connected_components(nodes, edges)
    assert to_multiset(roots_df) == to_multiset(
        (n, min(members)) for n, members in components.items() if n != min(members)
    )


def test_query_matches_reference_sql(spark, medium_data):
    actual = near_duplicates(spark, medium_data)
    expected = connect_duckdb(medium_data).sql(NEAR_DUPLICATES_SQL)
    assert actual.columns == expected.columns and to_multiset(actual) == to_multiset(
        expected.fetchall()
    )

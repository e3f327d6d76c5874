import struct
from statistics import fmean

import pytest
import xxhash
from pyspark.sql import functions as F

from pairfold.llm.fingerprints import OnePermutationMinHash, add_fingerprints, as_hex
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import frame, physical_plan

SCHEME = OnePermutationMinHash()


def jaccard(one, other):
    sets = [
        set(zip(*(split_words(text.lower())[i:] for i in range(5))))
        for text in (one, other)
    ]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def chained_xxhash(*parts):
    """Return Spark's xxhash64 of the byte-encoded values as a signed integer."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def chained_murmur(*integers):
    """Return Spark's MurmurHash3 of 32-bit integers, seeding each hash with the previous one."""

    def rotate_left(value, n_bits):
        return (value % 2**32 << n_bits | value % 2**32 >> 32 - n_bits) % 2**32

    value = 42
    for integer in integers:
        value ^= rotate_left(integer * 0xCC9E2D51, 15) * 0x1B873593
        value = (rotate_left(value, 13) * 5 + 0xE6546B64) % 2**32 ^ 4
        for shift, factor in (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1):
            value = (value ^ value >> shift) * factor % 2**32
    return value


def reference_fingerprint(text):
    """Compute the default scheme's fingerprint bin by bin and return it as 256 hex digits."""
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    word_hashes = [
        pack_long(chained_xxhash(word.encode()))
        for word in split_words((text or "").lower())
    ]
    minima = {}
    for start in range(max(len(word_hashes) - 4, 1)):
        value = (
            chained_xxhash(pack_int(0), *word_hashes[start : start + 5]) % 2**64 >> 2
        )
        minima[value >> 54] = min(value, minima.get(value >> 54, value))

    def find_donor_bin(empty_bin):
        for attempt in range(8):
            if (probed_bin := chained_murmur(empty_bin, attempt) % 256) in minima:
                return probed_bin
        return min(
            minima,
            key=lambda bin_id: chained_xxhash(pack_int(empty_bin), pack_long(bin_id)),
        )

    values = (
        (
            minima[i]
            if i in minima
            else chained_xxhash(pack_int(i), pack_long(minima[find_donor_bin(i)]))
        )
        for i in range(256)
    )
    return "".join(f"{value % 16:X}" for value in values)


def reference_similarity(one, other):
    return max((fmean(a == b for a, b in zip(one, other)) - 1 / 16) / (15 / 16), 0)


def compute_similarities(spark, pairs, scheme=SCHEME):
    pairs_df = frame(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(scheme.fingerprint(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            scheme.likeness(*map(F.col, pairs_df.columns))
        ).collect()
    ]


def make_overlapping_texts(n_words, overlap_ratio, seed):
    words = generate_text(n_words, seed).split()
    n_shared = round(n_words * overlap_ratio)
    return " ".join(words), " ".join(
        words[:n_shared] + generate_text(n_words - n_shared, 10_000 + seed).split()
    )


@pytest.mark.parametrize("n_words", [12, 100, 2_000])
def test_similarity_approximates_jaccard_for_sparse_and_dense_texts(spark, n_words):
    pairs = [make_overlapping_texts(n_words, i / 40, i) for i in range(41)]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(compute_similarities(spark, pairs), pairs)
    ]
    assert max(map(abs, errors)) < 0.15 and abs(fmean(errors)) < 0.02


@pytest.mark.parametrize("bits", [1, 2, 32])
def test_collision_correction_removes_b_bit_bias(spark, bits):
    pairs = [make_overlapping_texts(300, 0.5, seed) for seed in range(60)]
    estimates = compute_similarities(spark, pairs, OnePermutationMinHash(bits=bits))
    assert fmean(estimates) == pytest.approx(
        fmean(jaccard(*pair) for pair in pairs), abs=0.025
    )


def test_intermediate_steps_match_python_reference(spark):
    scheme = OnePermutationMinHash(n_bins=32)
    steps_df = (
        frame(spark, [(generate_text(30),)], "text string")
        .select(scheme.shingle_hashes(F.col("text")).alias("hashes"))
        .withColumn("minima", scheme.bin_minima(F.col("hashes")))
        .withColumn("dense", scheme.densified(F.col("minima")))
        .withColumn("text", as_hex(scheme.packed(F.col("dense"))))
    )
    hashes, minima, dense, hex_digits = steps_df.first()
    assert len(hashes) == 26 and None in minima and None not in dense
    assert minima == [
        min((h for h in hashes if h >> 57 == i), default=None) for i in range(32)
    ]
    assert all(minimum in (None, value) for minimum, value in zip(minima, dense))
    assert hex_digits == "".join(f"{value % 16:X}" for value in dense)


def test_densified_fingerprints_and_similarities_match_python_reference(spark):
    texts = [text for _, text in make_edge_case_rows()]
    texts += [
        text
        for n_words in (6, 12, 40, 300, 3_000)
        for text in make_overlapping_texts(n_words, 0.7, 1)
    ]
    fingerprints_df = add_fingerprints(
        make_documents_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    expected = list(map(reference_fingerprint, texts))
    assert [
        row[0] for row in fingerprints_df.select(as_hex(F.col("fingerprint"))).collect()
    ] == expected
    expected_similarities = list(map(reference_similarity, expected, expected[1:]))
    assert compute_similarities(spark, list(zip(texts, texts[1:]))) == pytest.approx(
        expected_similarities
    )


def test_empty_short_and_very_long_texts(spark):
    half = LONG_TEXT[: len(LONG_TEXT) // 2]
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("Two  WORDS", "two words"),
        (LONG_TEXT, LONG_TEXT),
    ]
    different_pairs = [
        (None, "word"),
        *((f"word {i}", f"other {i}") for i in range(40)),
    ]
    *similarities, half_similarity = compute_similarities(
        spark, [*equivalent_pairs, *different_pairs, (LONG_TEXT, half)]
    )
    assert similarities[: len(equivalent_pairs)] == [1.0] * len(equivalent_pairs)
    assert all(
        0 <= similarity < 0.1 for similarity in similarities[len(equivalent_pairs) :]
    )
    assert half_similarity == pytest.approx(0.5, abs=0.1)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    fingerprints_df = add_fingerprints(
        add_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "fingerprint"
        )
    )
    rows = fingerprints_df.select("text", "fingerprint").collect()
    assert [len(row.fingerprint) for row in rows] == [16] * len(make_edge_case_rows())
    assert len({tuple(row.fingerprint) for row in rows if row.text == "twice"}) == 1
    assert_conflicting_columns_preserved(fingerprints_df)
    assert add_fingerprints(make_documents_df(spark, [])).isEmpty()


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark, small_data):
    plan = physical_plan(
        add_fingerprints(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count("split(") == 1


@pytest.mark.parametrize("wrong", [{"n_bins": 100}, {"bits": 3}, {"n_bins": 8}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        OnePermutationMinHash(**wrong)

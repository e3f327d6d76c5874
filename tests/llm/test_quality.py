import base64
import math
import random
from collections import Counter
from dataclasses import replace

import duckdb
import pytest
import sentencepiece

from pairfold.llm.quality import (
    BANDS,
    VOCABULARIES,
    fit_bands,
    evaluate_quality,
    filter_by_quality,
)
from pairfold.llm.queries import WORD_COUNTS_SQL, fertility_verdicts
from pairfold.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    ENGLISH_TEXT,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_tiktoken_encoding,
    split_words,
)
from tests.support import to_multiset, connect_duckdb, physical_plan

RUSSIAN_TEXT = (
    "Утром в гавани было тихо, и рынок ещё не открылся. Несколько торговцев раскладывали ящики со "
    "льдом, а чайки спорили из-за вчерашних остатков. К семи часам площадь заполнят повара, "
    "туристы и дети, идущие в школу. Никто не помнил лета, когда улов был бы таким хорошим, а цены "
    "такими низкими, как в этом году на всём побережье."
)
REPETITIVE_ROWS = [
    (
        60,
        "a b c d a b c x\n\nsame line\n \nsame line\n \nsame line\r\n#1 <b> & 5% | $*",
    ),
    (61, "go go go go"),
    (62, "go go"),
    (63, "go go"),
]


def collect_quality_results(spark, rows, **options):
    return {
        row.doc_id: row
        for row in evaluate_quality(make_documents_df(spark, rows), **options).collect()
    }


def test_word_counts_match_reference_sql_on_edge_cases(spark):
    docs_df = make_documents_df(
        spark,
        [
            (i, text)
            for i, (_, text) in enumerate(make_edge_case_rows() + REPETITIVE_ROWS)
        ],
    )
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    expected = connection.sql(WORD_COUNTS_SQL)
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(30)):
        assert to_multiset(
            evaluate_quality(partitioned_df).select(*expected.columns)
        ) == to_multiset(expected.fetchall())


def test_fertility_metrics_match_per_word_tokenization(spark):
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(VOCABULARIES[0])
    )
    bpe_encoding = load_tiktoken_encoding(VOCABULARIES[1])
    text = f"{ENGLISH_TEXT} 🦑 ᚠᚢᚦ"
    words = split_words(text)
    tokenizations = [
        [
            (i, sp_processor.is_byte(i))
            for word in words
            for i in sp_processor.encode(word)
        ],
        [
            (i, "�" in bpe_encoding.decode([i]))
            for word in words
            for i in bpe_encoding.encode(f" {word}")
        ],
    ]
    row = collect_quality_results(spark, [(1, text)])[1]
    for vocab_index, tokens in enumerate(tokenizations):
        n, counts = len(tokens), Counter(tokens).values()
        assert row.chars_per_token[vocab_index] == pytest.approx(
            (len(" ".join(words)) + 1) / n
        )
        assert (
            0
            < row.byte_share[vocab_index]
            == pytest.approx(sum(is_byte for _, is_byte in tokens) / n)
        )
        assert row.entropy[vocab_index] == pytest.approx(
            -sum(c / n * math.log2(c / n) for c in counts)
        )
        collision_probability = sum(math.comb(c, 2) for c in counts) / math.comb(n, 2)
        assert row.collision_entropy[vocab_index] == pytest.approx(
            -math.log2(collision_probability)
        )


def test_keeps_prose_and_rejects_each_threshold_violation(spark):
    # All low-quality samples are synthetic, including the deliberately corrupted text.
    rng = random.Random(1)
    words = ENGLISH_TEXT.split()
    samples_by_threshold = {
        "min_chars_per_token": [
            base64.b64encode(rng.randbytes(30)).decode() for _ in words
        ],
        "max_byte_share": [word + chr(rng.randrange(0xE000, 0xF000)) for word in words],
        "min_collision_entropy": [f"{word} |" for word in words],
        "min_entropy": rng.choices("a the of to in is it on at by as or".split(), k=80),
    }
    low_quality_rows = [
        (i, " ".join(sample)) for i, sample in enumerate(samples_by_threshold.values())
    ]
    clean_rows = [
        (10, ENGLISH_TEXT),
        (11, ENGLISH_TEXT, None, None),
        (12, RUSSIAN_TEXT, "ru", None),
    ]
    results = collect_quality_results(spark, low_quality_rows + clean_rows)
    for i, threshold in enumerate(samples_by_threshold):
        assert (
            threshold in results[i].outside
            and not results[i].base_failed
            and not results[i].kept
        )
    assert [(results[i].kept, results[i].script) for i in (10, 11, 12)] == [
        (True, "Latin"),
        (True, "Latin"),
        (True, "Cyrillic"),
    ]


def test_language_band_overrides_script_band(spark):
    strict_bands = {"xx": replace(BANDS["Latin"], min_chars_per_token=6.0)}
    results = collect_quality_results(
        spark,
        [(1, ENGLISH_TEXT, "xx", None), (2, ENGLISH_TEXT, "yy", None)],
        bands=strict_bands,
    )
    assert (results[1].outside, results[2].outside) == (["min_chars_per_token"], [])


def test_fitted_bands_reject_corrupted_rare_script_text_missed_by_defaults(spark):
    # Synthetic data: prose mapped to Armenian letters, plus deliberately corrupted copies.
    to_armenian = {ord("a") + i: ord("ա") + i for i in range(26)}
    texts = [
        generate_text(80 + 3 * i, seed=i).lower().translate(to_armenian)
        for i in range(110)
    ]
    corrupted_texts = [text.replace("ա", "ա" * 7) for text in texts[100:]]
    rows = [
        (i, text, "hy", None) for i, text in enumerate(texts[:100] + corrupted_texts)
    ]
    docs_df = make_documents_df(
        spark, [*rows, (200, ENGLISH_TEXT, None, None), (201, None), (202, "")]
    )
    bands = fit_bands(add_conflicting_columns(docs_df, "name", "n"))
    assert set(bands) == {"hy", "Other"}
    assert {row.doc_id for row in filter_by_quality(docs_df).collect()} == {
        *range(110),
        200,
    }
    filtered_df = filter_by_quality(docs_df, bands=bands)
    assert {row.doc_id for row in filtered_df.collect()} == {*range(100), 200}
    assert fit_bands(make_documents_df(spark, [])) == {}


def test_null_and_blank_texts_score_zero_and_are_rejected(spark):
    for row in collect_quality_results(
        spark, [(1, None), (2, ""), (3, " \n")]
    ).values():
        assert row.chars_per_token == row.entropy == row.collision_entropy == [0.0, 0.0]
        assert row.base_failed and not row.kept


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(1, ENGLISH_TEXT), (1, ENGLISH_TEXT), (2, "short")]),
        "KEPT",
        "script",
    )
    quality_df = evaluate_quality(docs_df)
    filtered_df = filter_by_quality(docs_df)
    assert_conflicting_columns_preserved(quality_df)
    assert to_multiset(quality_df.select("doc_id", "kept")) == to_multiset(
        [(1, True), (1, True), (2, False)]
    )
    assert filtered_df.collect() == docs_df.where("doc_id = 1").collect()
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(filtered_df)
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, medium_data):
    quality_df = fertility_verdicts(spark, medium_data)
    expected = connect_duckdb(medium_data).sql(WORD_COUNTS_SQL)
    assert quality_df.columns[:8] == [*expected.columns, "kept"]
    rows = quality_df.collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected.fetchall())
    labels = dict(
        connect_duckdb(medium_data).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if row.n_words >= 50
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_script_tie_resolves_to_first_band_regardless_of_word_order(spark):
    docs_df = make_documents_df(
        spark, [(1, "word мира", None, None), (2, "мира word", None, None)]
    )
    expected_script = next(name for name in BANDS if name in ("Latin", "Cyrillic"))
    assert to_multiset(evaluate_quality(docs_df).select("script")) == {
        (expected_script,): 2
    }


def test_fit_bands_raises_when_max_bands_is_exceeded(spark):
    docs_df = make_documents_df(
        spark, [(i, generate_text(80, i), f"language {i}", "web") for i in range(3)]
    )
    with pytest.raises(ValueError, match="max_bands"):
        fit_bands(docs_df, min_documents=1, max_bands=3)

"""All PII in these tests is synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairfold.llm import crf
from pairfold.llm.pii import (
    PATTERN_KINDS,
    default_tagger,
    find_pii,
    mask_pii,
    find_pattern_spans,
)
from pairfold.llm.pii_examples import generate_example_rows
from pairfold.llm.queries import personal_data_spans
from pairfold.llm.spans import SPANS_TYPE
from tests.llm.corpus import (
    ENGLISH_TEXT,
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, connect_duckdb

FRAGMENTS = [
    *"+ .-()@\na0",
    "255",
    "256",
    "007",
    "1.2.3",
    "x.y",
    "4111111111111111",
    "4111 1111",
    "+1 (555) 010",
]
PERSON_NAMES = (
    "Priya Raman,Wei Zhang,Kevin Doyle,Rachel Goldberg,Oluwaseun Adeyemi,Fatima Haddad,"
    "Hiroshi Tanaka,Ingrid Svensson,Dmitri Volkov,Aisha Khan"
).split(",")
SENTENCE_TEMPLATES = [
    "The photographs in chapter four were supplied by {} free of charge.",
    "{} resigned from the board in protest.",
    "Nobody had seen {} since the storm.",
    "I had lunch with {} and we talked for hours.",
    "Forward the invoice to {} before noon.",
    "After a long pause, {} admitted the mistake.",
    "The prize went to {}, who was not present.",
    "Police are looking for {} in connection with the fire.",
    "Our new accountant, {}, starts next month.",
    "It was {} who first noticed the leak.",
    "Why did {} leave so early?",
    "A parcel arrived for {} this morning.",
    "{} grew up on a farm and still keeps bees.",
    "The jury believed {} rather than the landlord.",
]


def reference_spans(text):
    """Find PII spans using unoptimized versions of the four patterns and their validators."""

    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def is_luhn_valid(digits):
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0

    rules = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda _: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda v: max(map(int, v.split(".")))
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda v: 14 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda v: 10 <= len(extract_digits(v)) <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert to_multiset(find_pattern_spans(text)) == to_multiset(reference_spans(text))


def test_patterns_take_linear_time_on_long_runs():
    text = "a" * 500_000 + "@ " + "1" * 500_000 + " " + "0" * 9_000 + "1.2.3.4"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(3)
    lengths = np.array([2, 5, 1, 5, 3])
    n_labels = 3
    starts = np.cumsum(lengths) - lengths
    scores = rng.normal(size=(lengths.sum(), n_labels))
    transitions = rng.normal(size=(3, 3))
    chains = crf.Chains(starts, lengths)
    text_order = np.argsort(chains.tokens)
    labels = crf.viterbi(chains, scores[chains.tokens], transitions)[text_order]
    marginals, counts = crf.marginals(chains, scores[chains.tokens], transitions)
    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros_like(transitions)
    for start, length in zip(starts, lengths):
        tokens, paths = np.arange(start, start + length), list(
            product(range(3), repeat=length)
        )
        path_scores = [
            scores[tokens, path].sum() + transitions[(0, *path[:-1]), path].sum()
            for path in paths
        ]
        assert tuple(labels[tokens]) == paths[np.argmax(path_scores)]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            expected_marginals[tokens, path] += probability
            np.add.at(expected_counts, ((0, *path[:-1]), path), probability)
    assert marginals[text_order] == pytest.approx(expected_marginals)
    assert counts == pytest.approx(expected_counts)


def test_tagger_is_accurate_on_held_out_examples(spark):
    texts, ground_truth = zip(*generate_example_rows(1_000, seed=7))
    predictions = default_tagger(spark).tag(texts)
    actual = {(i, span) for i, spans in enumerate(predictions) for span in spans}
    expected = {(i, span) for i, spans in enumerate(ground_truth) for span in spans}
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_masks_pii_in_unseen_sentence_structures(spark):
    cases = {
        "Please ask Dr. Okonkwo about the results.": "Please ask Dr. [NAME] about the results.",
        "We met Sarah Lindqvist after the talk.": "We met [NAME] after the talk.",
        "She moved to 42 Juniper Road last year.": "She moved to [ADDRESS] last year.",
        "He was born on 14/03/1987 in the north.": "He was born on [BIRTH] in the north.",
        "The form lists 078-05-1120 as well.": "The form lists [IDENTITY] as well.",
        "You can try (212) 555-0142 tomorrow.": "You can try [CONTACT] tomorrow.",
        "Écrivez à zoé@example.fr demain 🙂": "Écrivez à [CONTACT] demain 🙂",
        "🙂 a@example.com, 10.0.0.1, 4111-1111-1111-1111": "🙂 [EMAIL], [IP], [CARD]",
        "Ring +44 20 7946 0958 or pay 4111111111111112 now.": "Ring [PHONE] or pay [ACCOUNT] now.",
    }
    clean_texts = [
        ENGLISH_TEXT,
        "Licensed under the Apache License, Version 2.0.",
        "The United Nations met in New York on 12/05/2019, at 10:30, and spent $1,250.",
    ]
    docs_df = make_documents_df(spark, list(enumerate([*cases, *clean_texts])))
    masked_texts = [row.text for row in mask_pii(docs_df).orderBy("doc_id").collect()]
    assert masked_texts == [*cases.values(), *clean_texts]


def test_repeated_words_are_not_tagged_as_pii(spark):
    texts = [
        f"{word} " * 300
        for word in ("Home.", "home.", "Buy", "now,", "cher", "Sale,", "est")
    ]
    assert not any(default_tagger(spark).tag(texts))


def test_span_length_is_bounded_on_long_lines(spark):
    prefixes = (
        "Call (212) 555-0142",
        "We met Sarah Lindqvist",
        "It is at 42 Juniper Road",
    )
    fillers = (
        " on",
        "-",
        " -",
        ".",
        "_",
        " =",
        " 7",
        " 1.5",
        " Home",
        " (x)",
        " a.b",
        " | Shop",
    )
    texts = [f"{prefix} {filler * 2_000}" for prefix in prefixes for filler in fillers]
    lengths = [
        end - start
        for spans in default_tagger(spark).tag(texts)
        for _, start, end in spans
    ]
    assert len(lengths) >= len(fillers) and max(lengths) < 60


def test_detects_unseen_names_in_unseen_sentences(spark):
    cases = [
        (template.format(name), template.index("{"), name)
        for template in SENTENCE_TEMPLATES
        for name in PERSON_NAMES
    ]
    predictions = default_tagger(spark).tag([text for text, _, _ in cases])
    detected = [
        ("name", start, start + len(name)) in spans
        for (_, start, name), spans in zip(cases, predictions)
    ]
    assert sum(detected) >= 0.8 * len(cases)


@pytest.mark.parametrize("block", [1, 2, 7, 64])
@pytest.mark.parametrize("stickiness", [0, 3, 1_000])
def test_blockwise_viterbi_matches_full_chain_including_ties(block, stickiness):
    rng = np.random.default_rng(block)
    lengths = np.array([300, 1, 64, 65, 128])
    starts = np.cumsum(lengths) - lengths
    scores = rng.integers(-2, 3, (lengths.sum(), 4)).astype(np.float32)
    transitions = (rng.integers(-2, 3, (4, 4)) + stickiness * np.eye(4)).astype(
        np.float32
    )
    full_labels, blockwise_labels = (
        crf.viterbi(chains, scores[chains.tokens], transitions)[
            np.argsort(chains.tokens)
        ]
        for chains in (crf.Chains(starts, lengths), crf.Chains(starts, lengths, block))
    )
    assert blockwise_labels.tolist() == full_labels.tolist()
    assert not crf.viterbi(
        crf.Chains(starts, lengths, block), 0 * scores, 0 * transitions
    ).any()


def test_reloaded_tagger_predicts_same_spans(spark, tmp_path):
    texts = [text for text, _ in generate_example_rows(100, seed=9)]
    path = str(tmp_path / "tagger.npz")
    default_tagger(spark).save(spark, path)
    assert crf.Tagger.load(spark, path).tag(texts) == default_tagger(spark).tag(texts)


def test_tables_and_source_code_are_not_tagged_as_pii(spark):
    technical_texts = [
        "+" + "-" * 60 + "+" + "-" * 25 + "+\n| Option | Meaning |\n" + "=" * 87,
        "Installation\n------------------",
        "@cached(size)\ndef total(rows):\n    count += 1\n    return f1(rows[0])(g2(rows[1:]))",
        "It runs on 32-bit and 64-bit systems; see https://example.org/notes/fix-2011-003.html",
    ]
    assert default_tagger(spark).tag(technical_texts) == [[]] * len(technical_texts)


def test_tagger_learns_custom_entity_types(spark):
    def make_example(i):
        prefix, badge = f"{generate_text(4, i)} ".replace("\n", " "), f"ZX#{1000 + i}"
        return f"{prefix}{badge} and {2000 + i}", [
            ("badge", len(prefix), len(prefix + badge))
        ]

    rows = [*map(make_example, range(40)), (None, None), ("nothing here", None)]
    tagger = crf.train_tagger(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}"), 30
    )
    spans_df = find_pii(make_documents_df(spark, [(1, "wear QK#7731 at 1200")]), tagger)
    assert to_multiset(spans_df.first().spans) == to_multiset([("badge", 5, 12)])


def test_preserves_edge_case_rows_and_fully_scans_long_texts(spark):
    long_line = LONG_TEXT.replace("\n", " ") + " mail a@example.com"
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (99, long_line)]), "spans"
    )
    spans_df = find_pii(docs_df).select("doc_id", "spans")
    expected_long_row = 99, [("email", len(long_line) - 13, len(long_line))]
    assert to_multiset(spans_df) == to_multiset(
        [*((doc_id, []) for doc_id, _ in make_edge_case_rows()), expected_long_row]
    )
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(masked_df)
    expected = [*make_edge_case_rows(), (99, long_line[:-13] + "[EMAIL]")]
    assert to_multiset(masked_df.select("doc_id", "text")) == to_multiset(expected)
    assert find_pii(make_documents_df(spark, [])).isEmpty()


def test_query_reports_pattern_spans_without_flagging_clean_documents(
    spark, medium_data
):
    texts = dict(
        connect_duckdb(medium_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    rows = personal_data_spans(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            spans or re.search(r"\b[0-9]{16}\b", texts[row.doc_id])
        )

"""All credentials in these tests are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairfold.llm import secret_scan
from pairfold.llm.queries import secret_spans
from pairfold.llm.secret_scan import (
    ALLOWED_VALUES,
    PATTERN_KINDS,
    SecretScanner,
    find_secrets,
    find_pattern_spans,
    window_entropies,
)
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset, connect_duckdb

FAKE_SECRET = "q7Zr2LmX9vB4tKe8WcY1nHs6JdP0gUf3"
FRAGMENTS = [
    *" =:\"'\n.ſK",
    "ToKen",
    "passwd",
    "api_key",
    "ecret",
    "AKIA",
    "0a1b2c3d",
    "QWE12RT",
]
PATH_FRAGMENTS = [
    *"///_ ",
    *"sample re hooks ;base64, qzkxwjvbfgmh 9F0E8D1C".split(),
    FAKE_SECRET,
    FAKE_SECRET[:9],
]


def reference_spans(text):
    rules = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            2,
            12,
        ),
        (r"AKIA[A-Z0-9]+", 0, 18),
        (r"[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert to_multiset(find_pattern_spans(text)) == to_multiset(reference_spans(text))


@given(st.text("abcde", max_size=60), st.integers(1, 12))
def test_sliding_window_entropies_match_brute_force(value, width):
    windows = [
        Counter(value[start : start + width]) for start in range(len(value) - width + 1)
    ]
    expected = [
        -sum(n / width * math.log2(n / width) for n in w.values()) for w in windows
    ]
    assert list(window_entropies(value, width)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.digits + "ABCDEF",
    ],
)
def test_detects_full_span_of_random_keys_in_each_character_class(alphabet):
    rng, scanner = random.Random(2), SecretScanner()
    results = [
        scanner.scan(f"use {''.join(rng.choices(alphabet, k=32))} here")
        for _ in range(300)
    ]
    assert sum((4, 36) in [span[1:] for span in spans] for spans in results) >= 294


def test_sliding_window_detects_key_in_long_low_entropy_run():
    text = "z9" * 200 + FAKE_SECRET + "z9" * 200
    assert SecretScanner().scan(text) == [("entropy_base64", 0, len(text))]
    assert SecretScanner().scan("z9" * 400) == []


@pytest.mark.parametrize("length", [24, 32])
@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_lowercase,
    ],
)
@pytest.mark.parametrize(
    "before, after",
    [
        ("use ", " here"),
        (
            "https://example.com/services/integrations/notifications/incoming/webhooks/",
            "",
        ),
        ("https://example.com/account/password/reset/confirm/", "/continue"),
        ("https://example.com/api/resample/", ""),
        ("https://example.com/sample/webhooks/", ""),
        ("https://example.com/v2/sample/", "/dummy-events"),
        ("resample_", "_examples"),
        ("production_database_connection_", "_readonly_replica"),
        ("defaultNotificationServiceCredential", "ConfigurationProvider"),
    ],
)
def test_detects_keys_in_urls_and_long_identifiers(before, after, alphabet, length):
    # The keys and URLs are synthetic.
    rng, scanner = random.Random(3), SecretScanner()
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
    results = [scanner.scan(before + key + after) for key in keys]
    start, end = len(before), len(before) + length
    assert (
        sum(any(s.start <= start and end <= s.end for s in spans) for spans in results)
        >= 285
    )


def test_detects_keys_of_different_character_classes_in_same_path():
    # Both keys are synthetic and have too few distinct characters to be flagged as base64.
    text = "qzkxwjvbfgmhqzkxwjvb" + "/" * 20 + "9F0E8D1C9B0A8F1E9D0C"
    assert SecretScanner().scan(text) == [
        ("entropy_base36", 0, 20),
        ("entropy_hex", 40, 60),
    ]


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/python3/site-packages/widget_factory",
        "MAXIMUM_NUMBER_OF_QUICK_RETRIES",
        "https://example.com/services/integrations/notifications/incoming/webhooks/",
        "thequickbrownfoxjumpsoverthelazydog",
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        string.ascii_uppercase + string.digits,
        f"https://example.com/hooks/sample_{FAKE_SECRET}",
        f"{FAKE_SECRET}DummyValue",
        "https://example.com/users/3F2504E0-4F89-41D3-9A0C-0305E82C3301/profile",
        f"data:image/png;base64,{FAKE_SECRET}",
        f'integrity="sha384-{FAKE_SECRET}"',
    ],
)
def test_ignores_words_and_allowlisted_values(harmless):
    assert SecretScanner().scan(f"see {harmless} now") == []


def test_custom_allowlist_suppresses_entropy_spans_but_not_pattern_spans():
    scanner = SecretScanner(allowed_values=[*ALLOWED_VALUES, "q7Zr.*"])
    assert (
        len(SecretScanner().scan(FAKE_SECRET)) == 1 and scanner.scan(FAKE_SECRET) == []
    )
    assert scanner.scan(f"Token: {FAKE_SECRET}") == [("assign", 0, 39)]


def test_allowed_prefix_has_no_length_limit():
    prefix = "This public identifier is printed on every invoice, and so anybody may know it: "
    assert SecretScanner(allowed_prefixes=[prefix]).scan(
        f"{prefix}{FAKE_SECRET} {FAKE_SECRET}"
    ) == [("entropy_base64", len(prefix) + 33, len(prefix) + 65)]


def brute_force_spans(text):
    """Find secret spans by scoring the window at every offset independently."""

    def is_key(run, start, char_class):
        counts = Counter(run[start : start + char_class.window]).values()
        entropy = -sum(
            n / char_class.window * math.log2(n / char_class.window) for n in counts
        )
        anomaly_score = fmean(
            list(secret_scan._bigram_anomaly_scores(run))[
                start : start + char_class.window - 1
            ]
        )
        return entropy >= char_class.min_bits and (
            anomaly_score >= 0.4 or not secret_scan._is_word_like(run)
        )

    def is_allowed(segments):
        for end in 0, -1:
            while not all(map(secret_scan._is_folder_name, segments)):
                if not secret_scan._is_folder_name(segments[end]):
                    break
                del segments[end]
        return any(
            re.fullmatch(pattern, "/".join(segments)) for pattern in ALLOWED_VALUES
        )

    spans = reference_spans(text)
    for candidate in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
        if text[: candidate.start()].endswith(";base64,"):
            continue
        for char_class in secret_scan.CHARACTER_CLASSES:
            for run in re.finditer(f"[{char_class.characters}]+", candidate[0]):
                segment_groups = []
                for start in range(len(run[0]) - char_class.window + 1):
                    if is_key(run[0], start, char_class):
                        offsets = range(
                            run.start() + start, run.start() + start + char_class.window
                        )
                        segment_indices = {
                            candidate[0].count("/", 0, offset) for offset in offsets
                        }
                        overlaps = (
                            segment_groups and segment_indices & segment_groups[-1]
                        )
                        segment_groups.append(
                            segment_indices
                            | (segment_groups.pop() if overlaps else set())
                        )
                path_segments = candidate[0].split("/")
                if not all(
                    is_allowed(path_segments[min(group) : max(group) + 1])
                    for group in segment_groups
                ):
                    start, end = (candidate.start() + offset for offset in run.span())
                    if not any(
                        span_start <= start and end <= span_end
                        for _, span_start, span_end in spans
                    ):
                        spans.append((char_class.kind, start, end))
    return spans


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(PATH_FRAGMENTS), max_size=9).map("".join))
def test_scanner_matches_brute_force(text):
    assert to_multiset(SecretScanner().scan(text)) == to_multiset(
        brute_force_spans(text)
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    long_text = f"🙂 {LONG_TEXT} {FAKE_SECRET}"
    spans_df = find_secrets(
        add_conflicting_columns(
            make_documents_df(spark, [*make_edge_case_rows(), (99, long_text)]), "SPANS"
        )
    )
    expected = [
        (doc_id, reference_spans(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    expected_long_row = 99, [
        ("entropy_base64", len(long_text) - len(FAKE_SECRET), len(long_text))
    ]
    assert to_multiset(spans_df.select("doc_id", "spans")) == to_multiset(
        [*expected, expected_long_row]
    )
    assert_conflicting_columns_preserved(spans_df)
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_query_reports_pattern_spans_without_flagging_prose(spark, medium_data):
    expected = []
    for doc_id, text in (
        connect_duckdb(medium_data).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        spans = reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_multiset(secret_spans(spark, medium_data)) == to_multiset(expected)

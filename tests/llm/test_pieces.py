import hashlib
import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from pairfold.llm import piece_model, pieces
from pairfold.llm.piece_file import PieceFile
from pairfold.llm.piece_text import Normaliser
from pairfold.llm.queries import PIECE_FILE, piece_round_trips
from pairfold.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset, connect_duckdb, frame, physical_plan


@cache
def model():
    return read_vocabulary(PIECE_FILE)


@cache
def load_reference_processor():
    return SentencePieceProcessor(model_proto=model())


def encode_texts(texts, model_proto=None):
    encoder, _ = piece_model.load_piece_codec(model_proto or model())
    return encoder.encode(pa.array(texts, pa.string())).to_pylist()


def field(number, payload):
    size, header = len(payload), [number << 3 | 2]
    while size > 0x7F:
        header.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*header, size]) + payload


def make_normaliser_spec(rule_name, add_dummy_prefix, remove_extra_whitespaces):
    """Build a serialised NormalizerSpec from one of SentencePiece's built-in rule sets."""
    base_spec = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    return base_spec + bytes(
        [0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces, 0x28, True]
    )


def make_bpe_model(scores, normaliser=b"\x20\x00", user_defined=(), byte_fallback=True):
    """Build a serialised BPE model from the scored pieces and the `user_defined` symbols."""
    byte_pieces = ((f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback))
    special_pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        *((piece, 0, 4) for piece in user_defined),
        *byte_pieces,
    ]
    piece_fields = (
        field(
            1,
            field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in [
            *special_pieces,
            *((*entry, 1) for entry in scores.items()),
        ]
    )
    trainer_spec = b"\x18\x02\x98\x02" + bytes([byte_fallback])
    return b"".join(piece_fields) + field(2, trainer_spec) + field(3, normaliser)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("ab ▁\n.-=the"), max_size=4))
def test_encoding_arbitrary_text_matches_sentencepiece(texts):
    assert encode_texts(texts) == [
        load_reference_processor().encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12), max_size=4
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    _, decoder = piece_model.load_piece_codec(model())
    id_lists = [*id_lists, [198, 172], [198, 1, 172]][
        : len(id_lists) + len(id_lists) % 3
    ]
    texts = decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert texts == [
        load_reference_processor().decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("n_rounds", [0, 3, 10_000])
@pytest.mark.parametrize("seed", range(8))
def test_handles_tied_scores_and_pieces_scored_above_their_subpieces(
    monkeypatch, seed, n_rounds
):
    monkeypatch.setattr(piece_model, "_ROUNDS", n_rounds)
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(rng.choices("aabc▁", k=rng.randint(2, 4))) for _ in range(60)
    ]
    n_scores = 4 + 20 * seed
    model_proto = make_bpe_model(
        {piece: -rng.randint(1, n_scores) for piece in [*"ab▁", *multichar_pieces]}
    )
    texts = ["".join(rng.choices("aaabc d", k=rng.randint(0, 80))) for _ in range(200)]
    assert encode_texts(texts, model_proto) == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("squeezes", [False, True])
@pytest.mark.parametrize("leading_space", [False, True])
@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc", "nfkc_cf"])
def test_matches_sentencepiece_across_model_settings(
    rules, leading_space, squeezes, byte_fallback
):
    rng = random.Random(f"{rules} {leading_space} {squeezes} {byte_fallback}")
    user_defined = ["<x>", "<x>a", "x>", "b▁b", "▁▁▁", "Ａa", "\u0301b", "\n"]
    multichar_pieces = [
        "".join(rng.choices("aabá▁", k=rng.randint(2, 3))) for _ in range(40)
    ]
    scores = {
        piece: -rng.randint(1, 50)
        for piece in [*"abáf▁", *multichar_pieces]
        if piece not in user_defined
    }
    normaliser = make_normaliser_spec(rules, leading_space, squeezes)
    model_proto = make_bpe_model(scores, normaliser, user_defined, byte_fallback)
    reference = SentencePieceProcessor(model_proto=model_proto)

    fragments = [
        *"aabbA   ▁\t\0\1\u0301\u200b\u3000Ａﬁ¨㍿ｶﾞ\u1100\u1161東",
        *user_defined,
        "<s>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 3, 30])))
        for _ in range(1_500)
    ]
    assert encode_texts(texts, model_proto) == reference.encode(texts)
    assert encode_texts([], model_proto) == [] and encode_texts([""], model_proto) == [
        []
    ]

    ids = [*range(reference.vocab_size()), *[0, 1, reference.piece_to_id("▁")] * 60]
    id_lists = [rng.choices(ids, k=rng.randint(1, 5)) for _ in range(1_500)]
    _, decoder = piece_model.load_piece_codec(model_proto)
    assert decoder.decode(pa.array(id_lists)).to_pylist() == reference.decode(id_lists)


def test_normaliser_matches_sentencepiece_on_single_characters_and_long_texts():
    model_proto = make_bpe_model(
        {"a": -1}, make_normaliser_spec("nmt_nfkc_cf", True, True)
    )
    characters = [
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [*characters, "".join(characters), "e\u0323\u0302" * 100_000]
    normalised = Normaliser(PieceFile.parse(model_proto))(pa.array(texts)).to_pylist()
    expected = SentencePieceProcessor(model_proto=model_proto).normalize(texts)
    assert [
        i for i, text in enumerate(expected) if text.replace("▁", " ") != normalised[i]
    ] == []


def test_model_with_default_trainer_settings_runs_on_spark(spark, tmp_path):
    scores = {
        piece: -rank for rank, piece in enumerate([*"▁etaonh", "th", "the", "▁the"])
    }
    model_proto = make_bpe_model(
        scores, make_normaliser_spec("nmt_nfkc", True, True), byte_fallback=False
    )
    (tmp_path / "usual.model").write_bytes(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    rows = [*make_edge_case_rows(), (0, " ｔhe\t 東京 ")]
    encoded_rows = [(i, reference.encode(text or "")) for i, text in rows]
    result = pieces.round_trip(
        make_documents_df(spark, rows), str(tmp_path / "usual.model")
    )
    expected = ((i, ids, reference.decode(ids) or "") for i, ids in encoded_rows)
    assert to_multiset(result.select("doc_id", "ids", "decoded")) == to_multiset(
        expected
    )


def test_very_long_words():
    letters = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    texts = [
        "a" * 100_001,
        " " * 50_000,
        "-=" * 20_000,
        letters,
        "東京" * 9_000,
        LONG_TEXT,
    ]
    assert encode_texts(texts) == load_reference_processor().encode(texts)


def test_merge_rounds_encode_ordinary_words_and_repeated_letters_without_fallback(
    monkeypatch,
):
    monkeypatch.delattr(piece_model.PieceEncoder, "_finish")
    texts = [LONG_TEXT, "a" * 100_001]
    assert encode_texts(texts) == load_reference_processor().encode(texts)


def test_rejects_unsupported_model(spark, tmp_path):
    (tmp_path / "other.model").write_bytes(
        make_bpe_model({"a": -1}, normaliser=b"\x28\x00")
    )
    with pytest.raises(ValueError, match="does not mark spaces"):
        pieces.encode(make_documents_df(spark, []), str(tmp_path / "other.model"))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "ids", "decoded", "both"
    )
    result = pieces.round_trip(docs_df, PIECE_FILE)
    expected = [
        (i, load_reference_processor().encode(text or ""), text or "")
        for i, text in make_edge_case_rows()
    ]
    assert to_multiset(result.select("doc_id", "ids", "decoded")) == to_multiset(
        expected
    )
    assert_conflicting_columns_preserved(result)
    encoded_df = pieces.encode(docs_df, PIECE_FILE)
    assert to_multiset(encoded_df.select("doc_id", "ids")) == to_multiset(
        row[:2] for row in expected
    )
    assert pieces.round_trip(make_documents_df(spark, []), PIECE_FILE).isEmpty()


def test_decoding_invalid_ids_returns_null(spark):
    id_lists = [
        None,
        [],
        [1, *load_reference_processor().encode("Hi there"), 2],
        [32_000],
        [-1],
        [5, None],
    ]
    ids_df = frame(spark, list(enumerate(id_lists)), "i int, ids array<int>").coalesce(
        1
    )
    decoded_df = ids_df.select("i", pieces.decode_ids(F.col("ids"), PIECE_FILE))
    assert to_multiset(decoded_df) == to_multiset(
        enumerate([None, "", "Hi there", None, None, None])
    )


def test_query_matches_sentencepiece_without_shuffle(spark, medium_data):
    def make_expected_row(doc_id, text):
        ids = load_reference_processor().encode(text or "")
        hash_inputs = (
            ",".join(map(str, ids)),
            load_reference_processor().decode(ids) or "",
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    result = piece_round_trips(spark, medium_data)
    assert "Exchange" not in physical_plan(result)
    rows = (
        connect_duckdb(medium_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert to_multiset(result) == to_multiset(make_expected_row(*row) for row in rows)

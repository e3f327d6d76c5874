import io
import struct
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from pairfold.llm.queries import TOKENIZER_FILE, stored_token_ids
from pairfold.llm.text_encoder import get_text_encoder
from pairfold.llm.token_store import read_tokens, write_tokens
from pairfold.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, connect_duckdb, frame

ROWS = make_edge_case_rows() + [
    (1_000 - 3 * i, generate_text(40, i)) for i in range(120)
]


@cache
def tokenizer(file):
    hf_tokenizer = Tokenizer.from_buffer(read_vocabulary(file))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_token_ids(text, file=TOKENIZER_FILE):
    return tokenizer(file).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "new folder"
    docs_df = add_conflicting_columns(make_documents_df(spark, ROWS), "ids", "start")
    write_tokens(
        docs_df, str(path), TOKENIZER_FILE, end_id=2, n_ranges=3, max_file_bytes=4_000
    )
    return path


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text("  \n\t'srea1é¿東.\xa0\x85 \x1c") | st.text(), min_size=1, max_size=4
    )
)
def test_cached_piecewise_encoding_matches_reference(texts):
    encoded = get_text_encoder(read_vocabulary(TOKENIZER_FILE)).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(reference_token_ids, texts))


def test_all_rows_round_trip_in_doc_id_order(spark, store):
    stored_rows = read_tokens(spark, store).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        (doc_id, [*reference_token_ids(text), 2]) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_files_follow_zstd_seekable_format(spark, store):
    files = sorted(store.glob("*.zst"))
    token_bytes = b""
    assert len(files) > 6 and not list(store.glob(".*.open"))
    for file in files:
        content = file.read_bytes()
        n_frames, flags, magic = struct.unpack("<IBI", content[-9:])
        seek_table = content[-9 - 12 * n_frames - 8 : -9]
        assert (flags, magic) == (0x80, 0x8F92EAB1)
        assert struct.unpack("<II", seek_table[:8]) == (0x184D2A5E, 12 * n_frames + 9)
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        frames = io.BytesIO(decompressed)
        for _, size, checksum in struct.iter_unpack("<III", seek_table[8:]):
            assert xxhash.xxh64_intdigest(frames.read(size)) % 2**32 == checksum
        token_bytes += decompressed
    stored_rows = read_tokens(spark, store).orderBy("start").collect()
    assert np.frombuffer(token_bytes, "<u2").tolist() == [
        i for row in stored_rows for i in row.ids
    ]


def test_looks_up_requested_documents_across_files(spark, store):
    requested_ids = [-2, 50, 50, 700, 1_000, 701, None, -(2**63), 2**63 - 1]
    result_df = read_tokens(
        spark, store, frame(spark, [(i,) for i in requested_ids], "wanted bigint")
    )
    assert to_multiset(result_df) == to_multiset(
        read_tokens(spark, store).where("doc_id IN (-2, 50, 700, 1000)")
    )
    assert result_df.count() == 6


def test_reads_only_requested_frames_and_detects_corruption(spark, tmp_path):
    docs_df = make_documents_df(spark, [(i, generate_text(200, i)) for i in range(3)])
    write_tokens(docs_df, str(tmp_path), TOKENIZER_FILE, end_id=2, n_ranges=1)
    (file,) = tmp_path.glob("*.zst")
    # Deliberately corrupt one byte in the first frame.
    content = bytearray(file.read_bytes())
    content[100] ^= 1
    file.write_bytes(content)
    assert read_tokens(spark, tmp_path, spark.range(1, 3)).count() == 2
    with pytest.raises(PythonException, match="damaged in frame 0"):
        read_tokens(spark, tmp_path).collect()


def test_supports_other_tokenizers_and_ids_above_uint16(spark, tmp_path):
    file, text = "word_bpe_49k.json", "Two  Words, 3"
    write_tokens(
        make_documents_df(spark, [(1, text)]), str(tmp_path), file, end_id=70_000
    )
    assert read_tokens(spark, tmp_path).first().ids == [
        *reference_token_ids(text, file),
        70_000,
    ]


def test_empty_input_creates_empty_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, tmp_path)
    write_tokens(make_documents_df(spark, []), str(tmp_path), TOKENIZER_FILE, end_id=2)
    assert read_tokens(spark, tmp_path).isEmpty()
    assert read_tokens(spark, tmp_path, spark.range(2)).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(
            make_documents_df(spark, []), str(tmp_path), TOKENIZER_FILE, end_id=2
        )


def test_query_reports_offsets_and_checksums(spark, small_data):
    rows = (
        connect_duckdb(small_data)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(stored_token_ids(spark, small_data)) == to_multiset(expected)

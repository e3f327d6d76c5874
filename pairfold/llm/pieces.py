"""SentencePiece encoding and decoding of whole texts within each partition, without a shuffle.

Results match the sentencepiece library for BPE models, with or without normalisation rules,
whitespace collapsing, user-defined pieces and byte fallback. Other model types, and the rare
settings listed in `PieceFile.parse`, are rejected before any job starts.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.llm.frames import ROW, packed, text_of, unpack_rows
from pairfold.llm.piece_file import PieceFile
from pairfold.llm.piece_model import load_piece_codec
from pairfold.llm.tasks import apply_arrow_udf
from pairfold.llm.vocabularies import read_vocabulary


def _load_validated_model(model_file: str) -> bytes:
    content = read_vocabulary(model_file)
    PieceFile.parse(content)
    return content


def _encode(model: bytes, texts: pa.Array) -> pa.Array:
    encoder, _ = load_piece_codec(model)
    return encoder.encode(texts)


def _decode(model: bytes, ids: pa.Array) -> pa.Array:
    _, decoder = load_piece_codec(model)
    return decoder.decode(ids)


def _round_trip(model: bytes, texts: pa.Array) -> pa.Array:
    ids = _encode(model, texts)
    return pa.StructArray.from_arrays([ids, _decode(model, ids)], ["ids", "decoded"])


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add an `ids` column with the piece ids of each text, without BOS or EOS ids.

    Pairs with equal scores are merged leftmost first. An out-of-vocabulary character is encoded as
    byte ids; without byte fallback, a run of such characters becomes one unknown id. A null or
    empty text yields no ids. Rows need no id column and may be duplicated. An existing `ids`
    column is replaced, and an empty DataFrame stays empty.
    """
    ids = apply_arrow_udf(
        partial(_encode, _load_validated_model(model_file)), "array<int>", text_of(text)
    )
    return unpack_rows(packed(docs, ids=ids), "ids")


def round_trip(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Like `encode`, but also decode the ids into a `decoded` column in the same Python worker.

    `decoded` holds the normalised text, with the space marker (U+2581) replaced by a space.
    """
    round_trip_fn = partial(_round_trip, _load_validated_model(model_file))
    result = apply_arrow_udf(
        round_trip_fn, "struct<ids array<int>, decoded string>", text_of(text)
    )
    return unpack_rows(
        packed(docs, both=result).select(ROW, "both.*"), "ids", "decoded"
    )


def decode_ids(ids: Column, model_file: str) -> Column:
    """Decode piece ids to text, returning null if `ids` is null or contains an invalid id.

    Control ids produce no output, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    non_null_ids = F.coalesce(ids.cast("array<int>"), F.array().cast("array<int>"))
    text = apply_arrow_udf(
        partial(_decode, _load_validated_model(model_file)), "string", non_null_ids
    )
    return F.when(ids.isNotNull(), text)

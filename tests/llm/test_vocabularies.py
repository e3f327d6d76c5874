import numpy as np
import pyarrow as pa

from pairfold.llm.vocabularies import ID_LIST_TYPE, EncodingCache


def test_cache_eviction_retains_frequent_pieces_and_preserves_output():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return pa.array([list(piece.encode()) for piece in pieces], ID_LIST_TYPE)

    cache = EncodingCache(encode, max_bytes=100)
    for batch in [*range(30), 5, 5]:
        words = ["the", *(f"w{batch}-{i}" for i in range(5)), "the"]
        pieces = pa.array(words).dictionary_encode()
        (ids,) = cache.encode_texts(pieces, np.array([0, len(words)])).to_pylist()
        assert bytes(ids) == "".join(words).encode()
    assert cache_misses.count("the") == 1 and cache_misses.count("w5-0") > 1

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings

from stratolake.llm import bpe
from stratolake.llm.batches import to_ragged_bytes
from stratolake.llm.memo import WordCache
from stratolake.llm.pieces import SPLIT_PATTERN, pretokenize
from stratolake.llm.queries import get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    EDGE_CASE_TEXTS,
    documents,
)
from tests.support import assert_same_rows, make_df, get_plan


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(get_vocabulary_path("tiktoken"))


def encode_with_tiktoken(rows: list[tuple], ranks: dict[bytes, int]) -> list[tuple]:
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return [
        (doc_id, encoding.encode_ordinary(text), text.encode(), True)
        for doc_id, text in texts
    ]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(EDGE_CASE_TEXTS)
def test_pretokenize_matches_split_pattern(texts):
    pieces, offsets = pretokenize(to_ragged_bytes(pa.array(texts)))
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [bytes(piece).decode() for piece in pieces.rows()] == sum(expected, [])
    assert np.diff(offsets).tolist() == [len(matches) for matches in expected]


def test_edge_case_rows_match_tiktoken_and_round_trip(odd_docs, no_docs, ranks):
    encoded_df = bpe.encode(odd_docs, ranks, verify=True)
    assert_same_rows(encoded_df, encode_with_tiktoken(EDGE_CASE_ROWS, ranks))
    assert "Exchange" not in get_plan(encoded_df)
    assert bpe.encode(no_docs, ranks).isEmpty()


def test_encode_handles_special_characters_and_varied_word_lengths(spark, ranks):
    rng = random.Random(0)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=60)) for _ in range(300)]
    texts += ["".join(rng.choices("theaé", k=length)) for length in range(1, 400, 7)]
    texts += [char * length for char in "a -" for length in (2, 3, 255, 256, 257, 5000)]
    rows = list(enumerate(texts))
    encoded_df = bpe.encode(documents(spark, rows), ranks, verify=True)
    assert_same_rows(encoded_df, encode_with_tiktoken(rows, ranks))


def test_encode_matches_tiktoken_with_shuffled_ranks(spark):
    rng = random.Random(1)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(30)}
    )
    rng.shuffle(tokens)
    vocabulary = [
        *(token.encode() for token in tokens),
        *(bytes([value]) for value in range(256)),
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    rows = [(length, "".join(rng.choices("ab", k=length))) for length in range(300)]
    encoded_df = bpe.encode(documents(spark, rows), ranks, verify=True)
    assert_same_rows(encoded_df, encode_with_tiktoken(rows, ranks))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, rows), {b"a": 0})


def test_decode_restores_bytes_and_skips_unknown_ids(spark, ranks):
    hello = ranks[b"Hello"]
    world = ranks[b" world"]
    lead_byte = ranks[b"\xc3"]
    rows = [
        (1, [hello, world]),
        (2, None),
        (3, []),
        (None, [-5, hello, None, 10**6, lead_byte]),
    ]
    decoded_df = bpe.decode(
        make_df(spark, rows, "doc_id long, ids array<int>").coalesce(1), ranks
    )
    assert_same_rows(
        decoded_df, [(1, b"Hello world"), (2, b""), (3, b""), (None, b"Hello\xc3")]
    )


def test_word_cache_avoids_recomputation_and_stays_correct_after_eviction():
    cache_misses = []

    def encode_words(words: pa.Array):
        cache_misses.extend(words.to_pylist())
        return to_ragged_bytes(words)

    cache = WordCache(encode_words, np.uint8, max_words=29)
    for start in range(0, 200, 10):
        words = ["the", *map(str, range(start, start + 20)), "the"]
        encoded = cache.translate(
            to_ragged_bytes(pa.array(words)), np.array([0, len(words)])
        )
        assert bytes(encoded.values).decode() == "".join(words)
        assert cache.count < 30
    assert cache_misses.count(b"the") == 1

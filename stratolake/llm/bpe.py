"""Byte-level BPE encoding and decoding, using recursive SQL within each partition.

No shuffle is needed. Each task pre-tokenizes its texts, and pre-tokens missing from the worker's
cache are merged by the queries in ``bpe_sql``.
"""

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.batches import (
    Ragged,
    sizes_to_offsets,
    to_ragged_bytes,
    cache_per_worker,
    iter_chunks_releasing_memory,
    sanitize_text,
)
from stratolake.llm.bpe_sql import MergeDatabase
from stratolake.llm.memo import CACHE_CHUNK_BYTES, WordCache
from stratolake.llm.pieces import pretokenize
from stratolake.llm.words import is_alphanumeric

MAX_CACHED_WORDS = 600_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file. The file is only needed on the driver."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, ranks: dict[bytes, int], verify: bool = False) -> DataFrame:
    """Tokenize each document's full text, without special tokens, returning ``doc_id`` and ``ids``.

    With ``verify``, the ids are decoded in the same pass: ``decoded`` holds the bytes, and
    ``round_trip`` indicates whether they match the text. Null or empty text produces no ids. Rows
    with a null or duplicate ``doc_id`` are encoded normally, and empty input gives empty output.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks_releasing_memory(
                pc.binary_length(batch["text"]), CACHE_CHUNK_BYTES
            ):
                texts = to_ragged_bytes(batch["text"][chunk])
                ids = get_codec().encode(texts)
                columns = {"doc_id": batch["doc_id"][chunk], "ids": ids.to_lists()}
                if verify:
                    decoded = get_codec().decode(ids).to_binary()
                    columns["decoded"] = decoded.cast(pa.binary())
                    columns["round_trip"] = pc.equal(decoded, texts.to_binary())
                yield pa.record_batch(columns)

    schema = (
        "doc_id long, ids array<int>" + verify * ", decoded binary, round_trip boolean"
    )
    text_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return text_df.mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's ``ids`` to bytes, returning ``doc_id`` and ``decoded``.

    Null arrays, null ids and out-of-vocabulary ids all decode to empty bytes.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for chunk in iter_chunks_releasing_memory(
                4 * sizes.astype(np.int64), CACHE_CHUNK_BYTES
            ):
                ids = batch["ids"][chunk].flatten().fill_null(-1).to_numpy()
                decoded = (
                    get_codec()
                    .decode(Ragged(ids, sizes_to_offsets(sizes[chunk])))
                    .to_binary()
                )
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "decoded": decoded.cast(pa.binary()),
                }
                yield pa.record_batch(columns)

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


class _Codec:
    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        database = MergeDatabase(vocabulary, merges)
        self.encoded = WordCache(database.encode_words, np.int32, MAX_CACHED_WORDS)
        self.decoded = WordCache(database.decode_words, np.uint8, MAX_CACHED_WORDS)
        token_bytes = to_ragged_bytes(vocabulary["bytes"].combine_chunks())
        ids = vocabulary["id"].to_numpy()
        self.opens_word = np.ones(ids.max() + 1, bool)
        self.opens_word[ids] = ~is_alphanumeric(
            token_bytes.values[token_bytes.bounds[:-1]]
        )

    def encode(self, texts: Ragged) -> Ragged:
        return self.encoded.translate(*pretokenize(texts))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode ids word by word. Any split gives the same bytes, but words get more cache hits."""
        is_word_start = np.append(self.opens_word.take(ids.values, mode="clip"), True)
        is_word_start[ids.bounds] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = Ragged(ids.values.view(np.uint8), 4 * word_offsets)
        return self.decoded.translate(words, np.searchsorted(word_offsets, ids.bounds))


def _broadcast_codec(
    spark: SparkSession, ranks: dict[bytes, int]
) -> Callable[[], _Codec]:
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    ranks = {token: rank for token, rank in ranks.items() if token}
    vocabulary = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks, pa.large_binary()),
        }
    )
    merge_rules = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = list(np.array(merge_rules, np.int32).reshape(-1, 3).T)
    merges = pa.table(columns, names=["left_id", "right_id", "rank"])
    return cache_per_worker(spark, _Codec, vocabulary, merges)

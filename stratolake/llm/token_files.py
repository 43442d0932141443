"""Store a corpus as one stream of bit-packed token ids, in files that a training loader can seek in.

The output directory contains:

``ids/*.bin``
    Consecutive blocks of whole documents, packed as in ``bit_packing``.
``index/``
    Parquet, one row per block: its ``file`` and ``byte_offset``, the ``bits`` per id, its
    ``n_tokens``, its ``start`` in the stream, and its documents' ``doc_ids`` and ``lengths``.

Every task attempt writes its own file, and Spark commits the index last. Files not referenced by
the index are orphans from failed attempts and are ignored by readers.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from stratolake.llm.batches import (
    Ragged,
    sizes_to_offsets,
    to_ragged_bytes,
    cache_per_worker,
    iter_chunks_releasing_memory,
    sanitize_text,
)
from stratolake.llm.bit_packing import LANES, get_bit_width, pack, packed_size, unpack
from stratolake.llm.memo import CACHE_CHUNK_BYTES, WordCache
from stratolake.llm.pieces import pretokenize
from stratolake.operators.sizing import shuffle_partitions
from stratolake.operators.totals import add_partition_offsets
from stratolake.sources.locations import Location
from stratolake.sources.scratch import materialize

PIECES_PER_CALL = 256
BLOCK_INDEX_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "bits": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write all ids in ascending ``doc_id`` order.

    ``tokenizer_file`` is a JSON file from the tokenizers library and is only needed on the driver.
    Special token strings are encoded as ordinary text. ``output_dir`` must not exist yet, and must
    be on a file system accessible to both Spark and PyArrow.

    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort first. Rows with the
    same ``doc_id`` are all written, ordered by text hash. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    target = Location(spark, output_dir)
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    bits = get_bit_width(max_token_id + 1)
    get_encoder = cache_per_worker(spark, _CachingEncoder, tokenizer_json)
    ids_dir = (target / "ids").make_folder().uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        start = 0
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.bin"
        fs, path = FileSystem.from_uri(ids_dir)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            for batch in chain([first_batch], batches):
                for rows in iter_chunks_releasing_memory(
                    pc.binary_length(batch["text"]), CACHE_CHUNK_BYTES
                ):
                    encoded = get_encoder().encode(batch["text"][rows])
                    ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
                    block = {
                        "part": partition_id,
                        "file": file_name,
                        "byte_offset": stream.tell(),
                        "bits": bits,
                        "start": start,
                        "n_tokens": len(ids),
                        "doc_ids": batch["doc_id"][rows].to_pylist(),
                        "lengths": encoded.sizes + 1,
                    }
                    stream.write(pack(ids, bits))
                    start += len(ids)
                    yield pa.RecordBatch.from_pylist([block], BLOCK_INDEX_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = materialize(
        sorted_texts.mapInArrow(write_partition, from_arrow_schema(BLOCK_INDEX_SCHEMA)),
        "blocks",
    )
    index_df = add_partition_offsets(blocks, blocks, "part", {"start": "n_tokens"})
    index_df.drop("part").write.parquet(str(target / "index"))


def read_documents(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    The checksum is computed over the unpacked ids as little-endian 32-bit integers. An ``ids``
    column is appended unless ``with_ids`` is false.
    """
    ids_dir = (Location(spark, input_dir) / "ids").uri()

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids = read_token_ids(ids_dir, block, 0, block["n_tokens"]).astype(
                "<i4", copy=False
            )
            documents = Ragged(ids, sizes_to_offsets(np.array(block["lengths"])))
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + documents.bounds[:-1],
                "n_tokens": documents.sizes,
                "ids_crc32": [zlib.crc32(document) for document in documents.rows()],
            }
            if with_ids:
                columns["ids"] = documents.to_lists()
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return _repartition_blocks(_read_index(spark, input_dir)).mapInArrow(
        read_blocks, schema + with_ids * ", ids array<int>"
    )


def read_token_range(
    spark: SparkSession, input_dir: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)``, as ``start`` and ``ids`` per overlapping block.

    Only the bytes covering that range are read.
    """
    ids_dir = (Location(spark, input_dir) / "ids").uri()

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            offset = max(start - block["start"], 0)
            ids = read_token_ids(
                ids_dir, block, offset, min(stop - block["start"], block["n_tokens"])
            )
            tokens = Ragged(ids.astype(np.int32), np.array([0, len(ids)]))
            yield pa.record_batch(
                {"start": [block["start"] + offset], "ids": tokens.to_lists()}
            )

    blocks = _read_index(spark, input_dir).drop("doc_ids", "lengths")
    overlapping = blocks.where(
        (blocks.start < stop) & (blocks.start + blocks.n_tokens > start)
    )
    return _repartition_blocks(overlapping).mapInArrow(
        read_blocks, "start long, ids array<int>"
    )


def read_token_ids(ids_dir: str, block: dict, start: int, stop: int) -> np.ndarray:
    """Read the token ids at positions ``[start, stop)`` of the block described by an index row."""
    bits = block["bits"]
    skipped_groups = start // LANES
    count = max(stop - start, 0)
    fs, path = FileSystem.from_uri(ids_dir)
    with fs.open_input_file(f"{path}/{block['file']}") as file:
        size = packed_size(start % LANES + count, bits)
        packed = file.read_at(size, block["byte_offset"] + skipped_groups * bits)
    if len(packed) < size:
        raise OSError(f"{block['file']} is shorter than its index says")
    return unpack(packed, bits)[start % LANES :][:count]


def _read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(str(Location(spark, input_dir) / "index"))


def _repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition index rows, which are costly to process but too small to split by input size."""
    return blocks.repartition(shuffle_partitions(blocks.sparkSession))


class _CachingEncoder:
    """Tokenizer wrapper that caches the ids of each distinct piece for plain byte-level BPE."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = None
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            vocabulary = self.tokenizer.get_vocab()
            self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]
            self.memo = WordCache(self._encode_pieces, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        if self.memo:
            return self.memo.translate(*pretokenize(to_ragged_bytes(texts)))
        ids = [self._ids(text, is_pretokenized=False) for text in texts.to_pylist()]
        return Ragged(
            np.concatenate(ids), sizes_to_offsets(np.array([len(row) for row in ids]))
        )

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        chunks = (
            texts[i : i + PIECES_PER_CALL]
            for i in range(0, len(texts), PIECES_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids(chunk, is_pretokenized=True) for chunk in chunks]
        )
        token_starts = sizes_to_offsets(self.token_bytes[ids])
        return Ragged(
            ids, np.searchsorted(token_starts, to_ragged_bytes(pieces).bounds)
        )

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        encoded = self.tokenizer.encode(
            text, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return np.array(encoded.ids, np.int32)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in pre_tokenizers.ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", ()))
    )

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratolake.llm.bit_packing import get_bit_width, pack, unpack
from stratolake.llm.queries import get_vocabulary_path
from stratolake.llm.token_files import (
    read_documents,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_FRAGMENTS, documents
from tests.support import assert_same_rows, collect_rows, settings, collect_values


def encode_with_reference_tokenizer(
    vocab_path: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocab_path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=36), (1 << bits) - 1
    )
    packed = pack(ids, bits)
    expected_int = sum(
        int(value) << position * bits for position, value in enumerate(ids)
    )
    assert packed == expected_int.to_bytes(5 * bits, "little")
    assert unpack(packed, bits).tolist() == [*ids, 0, 0, 0]
    assert len(unpack(pack(ids[:0], bits), bits)) == 0
    with pytest.raises(ValueError, match="don't fit"):
        pack(ids + 1, bits)


def test_bit_width_is_minimal():
    assert [get_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_docs, tmp_path):
    output_dir = str(tmp_path / "with space")
    write_token_files(odd_docs, output_dir, get_vocabulary_path("json"), end_id=2)
    rows = collect_rows(read_documents(spark, output_dir).orderBy("start"))

    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = zip(
        doc_ids, encode_with_reference_tokenizer(get_vocabulary_path("json"), texts, 2)
    )
    assert_same_rows([(row["doc_id"], row["ids"]) for row in rows], expected)
    assert [row["doc_id"] for row in rows] == [None] * 3 + sorted(filter(None, doc_ids))
    offset = 0
    for row in rows:
        assert (row["start"], row["n_tokens"]) == (offset, len(row["ids"]))
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4"))
        offset += len(row["ids"])
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, get_vocabulary_path("json"), end_id=2)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_reads_token_ranges_across_multiple_files(spark, tmp_path, vocabulary):
    rng = random.Random(0)
    output_dir = str(tmp_path / "tokens")
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=50)) for _ in range(200)]
    docs = documents(spark, rng.sample(list(enumerate(texts)), len(texts)))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": 3}):
        write_token_files(docs, output_dir, vocab_path, end_id=70_000)
    expected_ids = sum(encode_with_reference_tokenizer(vocab_path, texts, 70_000), [])

    sizes = [path.stat().st_size for path in (tmp_path / "tokens" / "ids").iterdir()]
    assert len(sizes) == 3
    assert 0 <= sum(sizes) - len(expected_ids) * 17 / 8 < 3 * 17
    (tmp_path / "tokens" / "ids" / "part-000001-lost.bin").write_text(
        "left by a lost task"
    )
    for start, stop in [
        (0, len(expected_ids) + 9),
        (1001, 1004),
        (13, len(expected_ids) - 5),
    ]:
        chunks = collect_values(
            read_token_range(spark, output_dir, start, stop), "start", "ids"
        )
        assert sum((ids for _, ids in sorted(chunks)), []) == expected_ids[start:stop]


def test_empty_input_writes_empty_token_stream(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, str(tmp_path / "tokens"), get_vocabulary_path("json"), end_id=2
    )
    assert read_documents(spark, str(tmp_path / "tokens")).isEmpty()

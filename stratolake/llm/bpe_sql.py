"""DuckDB queries that run inside a task to apply BPE merges and decode token ids to bytes."""

import heapq

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratolake.llm.batches import (
    Ragged,
    sizes_to_offsets,
    to_ragged_bytes,
    offsets_to_row_indices,
    ranges,
    iter_chunks,
)

# The recursive query runs one iteration per merge and each iteration scans all of a word's tokens,
# so its cost is quadratic in word length. Longer words use an equivalent heap-based algorithm.
MAX_RECURSIVE_BYTES = 256
MAX_STATEMENT_SIZE = 4 << 20

# Each token row covers bytes [start, stop) of its word and stores the next token's id. An iteration
# finds each word's lowest-ranked pair, leftmost on ties, and merges the left token into the right.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, done) AS (
    SELECT word, start, start + 1, id, next_id, false FROM symbols
    UNION ALL
    SELECT word,
           if(token.start = pair.middle, pair.start, token.start),
           token.stop,
           if(token.start = pair.middle, pair.rank, token.id),
           if(token.stop = pair.start, pair.rank, token.next_id),
           pair.rank IS NULL
    FROM tokens AS token
    LEFT JOIN (
        SELECT word,
               (packed >> 32)::INTEGER AS rank,
               (packed >> 16 & 65535)::INTEGER AS start,
               (packed & 65535)::INTEGER AS middle
        FROM (
            SELECT word, min((rank::BIGINT * 65536 + start) * 65536 + stop) AS packed
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            GROUP BY word
        )
    ) AS pair USING (word)
    WHERE NOT token.done AND token.start IS DISTINCT FROM pair.start
)
SELECT word, id FROM tokens WHERE done ORDER BY word, start
"""

DECODE_WORDS_SQL = """
SELECT list(coalesce(bytes, ''::BLOB) ORDER BY position) AS parts
FROM tokens LEFT JOIN vocabulary USING (id)
GROUP BY word
ORDER BY word
"""


class MergeDatabase:
    """A per-worker, in-process DuckDB database holding the ``vocabulary`` and ``merges`` tables."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self.vocabulary = vocabulary
        self.merges = merges
        self.pair_ranks: dict[tuple[int, int], int] = {}
        self.byte_ids = self._ids_of(pa.array([bytes([value]) for value in range(256)]))
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(vocabulary).create("vocabulary")
        self.database.from_arrow(merges).create("merges")

    def encode_words(self, words: pa.Array) -> Ragged:
        """Encode each word to token ids. A word in the vocabulary maps directly to its own id."""
        word_bytes = to_ragged_bytes(words)
        vocab_ids = self._ids_of(words)
        short_indices = np.flatnonzero(
            (vocab_ids < 0) & (word_bytes.sizes <= MAX_RECURSIVE_BYTES)
        )
        results = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]
        for chunk in iter_chunks(word_bytes.sizes[short_indices], MAX_STATEMENT_SIZE):
            tokens = self._contract(word_bytes.take(short_indices[chunk]))
            results.append(
                (
                    short_indices[chunk][tokens["word"].to_numpy()],
                    tokens["id"].to_numpy(),
                )
            )
        for word_index in np.flatnonzero(
            (vocab_ids < 0) & (word_bytes.sizes > MAX_RECURSIVE_BYTES)
        ):
            ids = self._contract_long(words[word_index].as_py())
            results.append((np.full(len(ids), word_index), np.array(ids, np.int32)))

        word_indices, ids = map(np.concatenate, zip(*results))
        sizes = np.bincount(word_indices, minlength=len(words))
        return Ragged(
            ids[np.argsort(word_indices, kind="stable")], sizes_to_offsets(sizes)
        )

    def decode_words(self, words: pa.Array) -> Ragged:
        """Decode each word, given as packed 32-bit ids, to bytes. Unknown ids produce no bytes."""
        packed = to_ragged_bytes(words)
        ids = Ragged(packed.values.view(np.int32), packed.bounds // 4)
        word_indices = np.arange(len(words))
        decoded_chunks = [
            self._spell(ids.take(word_indices[chunk]))
            for chunk in iter_chunks(ids.sizes, MAX_STATEMENT_SIZE)
        ]
        token_bytes = to_ragged_bytes(pa.concat_arrays(decoded_chunks))
        return Ragged(token_bytes.values, token_bytes.bounds[ids.bounds])

    def _spell(self, words: Ragged) -> pa.Array:
        ids, offsets = words
        tokens = pa.table(
            {
                "word": offsets_to_row_indices(offsets),
                "position": np.arange(len(ids)),
                "id": ids,
            }
        )
        return (
            self._run(DECODE_WORDS_SQL, "tokens", tokens)["parts"]
            .combine_chunks()
            .flatten()
        )

    def _ids_of(self, words: pa.Array) -> np.ndarray:
        """Look up the token id of each word, returning -1 for words not in the vocabulary."""
        row_indices = pc.index_in(
            words.cast(pa.large_binary()), value_set=self.vocabulary["bytes"]
        )
        return self.vocabulary["id"].take(row_indices).fill_null(-1).to_numpy()

    def _run(self, query: str, view_name: str, table: pa.Table) -> pa.Table:
        self.database.register(view_name, table)
        try:
            return self.database.sql(query).to_arrow_table()
        finally:
            self.database.unregister(view_name)

    def _contract(self, words: Ragged) -> pa.Table:
        ids = self.byte_ids[words.values]
        next_ids = np.roll(ids, -1)
        next_ids[words.bounds[1:] - 1] = -1
        symbols = {
            "word": offsets_to_row_indices(words.bounds).astype(np.int32),
            "start": ranges(0, words.sizes).astype(np.int32),
            "id": ids,
            "next_id": next_ids,
        }
        return self._run(MERGE_PAIRS_SQL, "symbols", pa.table(symbols))

    def _contract_long(self, word: bytes) -> list[int]:
        if not self.pair_ranks:
            left, right, rank = (column.to_pylist() for column in self.merges.columns)
            self.pair_ranks = dict(zip(zip(left, right), rank))
        ids = [None, *self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(start: int) -> int | None:
            return self.pair_ranks.get((ids[start], ids[next_pos[start]]))

        heap = [
            (rank, pos)
            for pos in range(1, len(word))
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, start = heapq.heappop(heap)
            if get_pair_rank(start) != rank:
                continue
            right_pos = next_pos[start]
            ids[start], ids[right_pos] = rank, None
            next_pos[start], prev_pos[next_pos[right_pos]] = next_pos[right_pos], start
            for affected_pos in (prev_pos[start], start):
                if (new_rank := get_pair_rank(affected_pos)) is not None:
                    heapq.heappush(heap, (new_rank, affected_pos))
        return [token for token in ids if token is not None]

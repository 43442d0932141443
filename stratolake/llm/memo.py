"""Batched memoisation, so a worker runs an expensive computation once per distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratolake.llm.batches import Ragged, sizes_to_offsets, to_ragged_bytes

# Every chunk is compared against all cached words, so use larger chunks than usual.
CACHE_CHUNK_BYTES = 2 << 20
VALUES_PER_ROW = 20


class WordCache:
    """Caches the row of values that ``compute`` returns for each word (a byte string).

    Capacity is fixed at ``max_words`` words of typical length. When the cache is full, the newer
    half is evicted, because frequent words tend to be seen early. Eviction never changes results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], Ragged], dtype: type, max_words: int = 2**20
    ):
        self.compute = compute
        self.count = 0
        self.words = _RowBuffer(np.uint8, max_words)
        self.rows = _RowBuffer(dtype, max_words)

    def translate(self, words: Ragged, text_offsets: np.ndarray) -> Ragged:
        """Look up the row for each of ``words`` and concatenate the rows per text."""
        encoded = words.to_binary().dictionary_encode()
        distinct_rows = self._rows_of(encoded.dictionary)
        rows = distinct_rows.take(encoded.indices.to_numpy().astype(np.int64))
        return Ragged(rows.values, rows.bounds[text_offsets])

    def _rows_of(self, distinct_words: pa.Array) -> Ragged:
        positions = pc.index_in(
            self.words.first(self.count).to_binary(), value_set=distinct_words
        )
        hits = positions.drop_null().to_numpy()
        rows = self.rows.first(self.count).take(np.flatnonzero(positions.is_valid()))
        misses = np.delete(np.arange(len(distinct_words)), hits)
        if len(misses):
            new_words = distinct_words.take(misses)
            new_rows = self.compute(new_words)
            self._remember(to_ragged_bytes(new_words), new_rows)
            sizes = np.append(rows.sizes, new_rows.sizes)
            rows = Ragged(
                np.append(rows.values, new_rows.values), sizes_to_offsets(sizes)
            )
        return rows.take(np.argsort(np.append(hits, misses)))

    def _remember(self, words: Ragged, rows: Ragged) -> None:
        for index in (self.count, self.count // 2):
            if self.words.has_room(index, words) and self.rows.has_room(index, rows):
                self.words.put(index, words)
                self.rows.put(index, rows)
                self.count = index + len(words.sizes)
                return


class _RowBuffer:
    """A preallocated buffer of ragged rows. Growing an array for every chunk would waste memory."""

    def __init__(self, dtype: type, rows: int):
        self.values = np.empty(VALUES_PER_ROW * rows, dtype)
        self.bounds = np.zeros(rows + 1, np.int64)

    def first(self, count: int) -> Ragged:
        return Ragged(self.values[: self.bounds[count]], self.bounds[: count + 1])

    def has_room(self, index: int, rows: Ragged) -> bool:
        values_fit = self.bounds[index] + len(rows.values) <= len(self.values)
        return values_fit and index + len(rows.bounds) <= len(self.bounds)

    def put(self, index: int, rows: Ragged) -> None:
        start = self.bounds[index]
        self.values[start : start + len(rows.values)] = rows.values
        self.bounds[index : index + len(rows.bounds)] = start + rows.bounds

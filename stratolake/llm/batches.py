"""Utilities for processing Arrow batches within a task in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
ROW_OVERHEAD = 256
CHUNKS_PER_RELEASE = 4

Built = TypeVar("Built")


class Ragged(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.bounds[row_indices]
        sizes = self.bounds[1:][row_indices] - starts
        return Ragged(self.values[ranges(starts, sizes)], sizes_to_offsets(sizes))

    def keep(self, positions: np.ndarray) -> "Ragged":
        """Keep only the values at the given ascending positions, preserving every row."""
        return Ragged(self.values[positions], np.searchsorted(positions, self.bounds))

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert rows of bytes to an Arrow binary array without copying."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def count_by_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flags that are set in each row."""
    return np.array(
        [np.count_nonzero(row) for row in Ragged(flags, offsets).rows()], np.int64
    )


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Convert a string or binary array to rows of bytes. The array must not contain nulls."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(
    sizes: pa.Array | np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    chunk_ids = (
        sizes_to_offsets(np.asarray(sizes, np.int64) + ROW_OVERHEAD)[:-1] // limit
    )
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)]))


def iter_chunks_releasing_memory(
    sizes: pa.Array | np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Like ``iter_chunks``, but release unused memory to the operating system every few chunks.

    Allocators otherwise retain freed memory, and workers are reused across operators.
    """
    for chunk_index, chunk in enumerate(iter_chunks(sizes, limit)):
        if chunk_index % CHUNKS_PER_RELEASE == 0:
            _release_memory()
        yield chunk
    _release_memory()


def _release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for tasks: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to chunks of text as an Arrow UDF. Only the text column is sent to Python."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts)
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunks_releasing_memory(sizes)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(sanitize_text(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that lazily creates ``factory(*args)``.

    Each Python worker creates the object in its first task and reuses it for the job's later tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create

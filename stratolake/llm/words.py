"""Vectorised word splitting and hashing, directly on the UTF-8 bytes of a batch of texts.

A word is a run of characters other than the space and U+0009 to U+000D. Hashes are 64-bit and
deterministic across tasks.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from stratolake.llm.batches import Ragged, sizes_to_offsets, ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a chunk of texts. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes that separate words."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all bytes of non-ASCII characters."""
    return between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | between(data, "A", "Z").view(np.uint8) * np.uint8(0x20)


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask``, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all the bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_blocks)
    offsets = 8 * ranges(1, extra_blocks)
    np.add.at(
        hashes,
        span_indices,
        hash_block(starts[span_indices] + offsets, lengths[span_indices] - offsets),
    )
    return hashes


def hash_runs(texts: Ragged, mask: np.ndarray) -> Ragged:
    """Hash each run of bytes selected by ``mask``, grouped by text."""
    spans = find_runs(mask, texts.bounds)
    return Ragged(hash_spans(texts.values, spans.starts, spans.ends), spans.bounds)


def hash_stems(
    data: np.ndarray, words: Spans, lengths: Iterable[int]
) -> Iterator[Ragged]:
    """Yield each text's word prefix hashes per length in characters, skipping shorter words."""
    char_offsets = np.append(np.flatnonzero(~is_continuation(data)), len(data))
    char_starts = np.searchsorted(char_offsets, words.starts)
    char_ends = np.searchsorted(char_offsets, words.ends)
    for length in lengths:
        long_words = np.flatnonzero(char_ends - char_starts >= length)
        hashes = hash_spans(
            data,
            words.starts[long_words],
            char_offsets[char_starts[long_words] + length],
        )
        yield Ragged(hashes, np.searchsorted(long_words, words.bounds))


def hash_ngrams(word_hashes: Ragged, offsets: tuple[int, ...]) -> Ragged:
    """Hash the words at ``offsets`` from each position where all of them lie within the text.

    ``(0, 1, 2)`` gives trigrams and ``(0, 2)`` gives skip-grams that skip one word.
    """
    max_offset = offsets[-1]
    padded = np.concatenate([word_hashes.values, np.zeros(max_offset, np.uint64)])
    ngrams = np.full(len(word_hashes.values), max_offset, np.uint64)
    for offset in offsets:
        ngrams *= GOLDEN_RATIO_64
        ngrams += padded[offset : offset + len(ngrams)]
    sizes = np.maximum(word_hashes.sizes - max_offset, 0)
    return Ragged(
        ngrams[ranges(word_hashes.bounds[:-1], sizes)], sizes_to_offsets(sizes)
    )


def drop_consecutive_duplicates(rows: Ragged) -> Ragged:
    """Drop values that equal the preceding value in the same row."""
    keep_mask = np.ones(len(rows.values) + 1, bool)
    np.not_equal(rows.values[1:], rows.values[:-1], out=keep_mask[1:-1])
    keep_mask[rows.bounds] = True
    return rows.keep(np.flatnonzero(keep_mask[:-1]))


def distinct_by_row(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    sorted_rows = Ragged(rows.values.copy(), rows.bounds)
    for row in sorted_rows.rows():
        row.sort()
    return drop_consecutive_duplicates(sorted_rows)

"""Text metrics used by the quality rules, computed in a single pass over each text's bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from stratolake.llm import words
from stratolake.llm.batches import (
    Ragged,
    to_ragged_bytes,
    count_by_row,
    apply_text_udf,
    offsets_to_row_indices,
    ranges,
)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in eight-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_letters": "letters a-z in either case",
    "n_capitals": "letters A-Z",
    "n_lettered_words": "words with such a letter or with a character beyond ASCII",
    "n_stutters": "words that equal the word before them",
    "n_controls": "ASCII control characters other than white space",
}


def text_metrics_column(text: Column | str = "text") -> Column:
    """Return a struct of ``TEXT_METRICS`` for the full text, all zero for null and empty texts."""
    return apply_text_udf(
        measure, ", ".join(f"{name} long" for name in TEXT_METRICS), text
    )


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute ``TEXT_METRICS`` for a batch of texts, comparing words and n-grams by 64-bit hash."""
    data, bounds = to_ragged_bytes(texts)
    in_word = ~words.is_space(data)
    spans = words.find_runs(in_word, bounds)
    word_hashes = Ragged(words.hash_spans(data, spans.starts, spans.ends), spans.bounds)
    is_letter = words.between(data | 0x20, "a", "z")
    has_letter = np.logical_or.reduceat(is_letter | (data >= 0x80), spans.starts)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    line_counts, distinct_line_counts = _count_lines(texts)
    counts = {
        "n_words": word_hashes.sizes,
        "word_chars": count_by_row(in_word & ~words.is_continuation(data), bounds),
        "n_symbols": count_by_row(is_symbol, bounds),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(word_hashes),
        "n_lines": line_counts,
        "n_letters": count_by_row(is_letter, bounds),
        "n_capitals": count_by_row(words.between(data, "A", "Z"), bounds),
        "n_lettered_words": count_by_row(has_letter, spans.bounds),
        "n_stutters": word_hashes.sizes
        - words.drop_consecutive_duplicates(word_hashes).sizes,
        "n_controls": count_by_row(in_word & ((data < 0x20) | (data == 0x7F)), bounds),
    }
    columns = [pa.array(counts[name], pa.int64()) for name in TEXT_METRICS]
    return pa.StructArray.from_arrays(columns, list(TEXT_METRICS))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.match_substring_regex(lines, words.WORD_PATTERN)
    row_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    encoded_lines = Ragged(
        codes, np.searchsorted(row_indices, np.arange(len(texts) + 1))
    )
    return encoded_lines.sizes, words.distinct_by_row(encoded_lines).sizes


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    ngrams = words.hash_ngrams(word_hashes, tuple(range(WINDOW_WORDS)))
    keys = ngrams.values + words.mix64(offsets_to_row_indices(ngrams.bounds))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    ngram_starts = ranges(word_hashes.bounds[:-1], ngrams.sizes)[is_repeated]
    is_covered = np.zeros(len(word_hashes.values), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[ngram_starts + offset] = True
    return count_by_row(is_covered, word_hashes.bounds)

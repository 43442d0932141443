"""Shingle sets and SuperMinHash signatures (Ertl, 2017), vectorized over a batch of texts.

Each shingle seeds its own permutation of the signature slots and gives its ``j``-th slot a candidate
value of ``j`` plus a random fraction. Each slot keeps the minimum. As with MinHash, two sets match
in a slot with probability equal to their Jaccard similarity, but a shingle that is the minimum in
one slot is less likely to be the minimum in another, which reduces variance. Candidates of rank
``j + 1`` exceed all those of rank ``j``, so a signature is final once all its slots are filled.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stratolake.llm import words
from stratolake.llm.batches import (
    Ragged,
    sizes_to_offsets,
    to_ragged_bytes,
    apply_text_udf,
    offsets_to_row_indices,
    ranges,
)

EMPTY_SLOT = np.iinfo(np.uint64).max
FRACTION_BITS = 48


def shingles_column(width: int) -> Column:
    """Return an array column that applies ``compute_shingle_sets`` to the ``text`` column."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, width)
        return Ragged(
            shingle_sets.values.view(np.int64), shingle_sets.bounds
        ).to_lists()

    return apply_text_udf(shingle_batch, "array<long>")


def minhash_sketch_column(width: int, num_bands: int, rows_per_band: int) -> Column:
    """Return a struct of ``n_shingles``, shingle set ``digest`` and LSH ``band_keys`` for ``text``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, width)
        digests = [
            hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets.rows()
        ]
        salted_signatures = compute_signatures(
            shingle_sets, num_bands * rows_per_band
        ) + words.mix64(np.arange(num_bands * rows_per_band))
        band_hashes = (
            words.mix64(salted_signatures)
            .reshape(-1, rows_per_band)
            .sum(axis=1, dtype=np.uint64)
        )
        band_keys = Ragged(
            band_hashes.view(np.int64), num_bands * np.arange(len(texts) + 1)
        )
        columns = [
            pa.array(shingle_sets.sizes),
            pa.array(digests),
            band_keys.to_lists(),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "band_keys"]
        )

    return apply_text_udf(
        sketch_batch, "n_shingles long, digest binary, band_keys array<long>"
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, lowercasing A-Z.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    data, bounds = to_ragged_bytes(texts)
    word_hashes = words.hash_runs(
        Ragged(words.lower_ascii(data), bounds), ~words.is_space(data)
    )
    word_counts = word_hashes.sizes
    padded_bounds = sizes_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[ranges(padded_bounds[:-1], word_counts)] = word_hashes.values
    shingles = words.hash_ngrams(Ragged(padded, padded_bounds), tuple(range(width)))
    return words.distinct_by_row(shingles)


def compute_signatures(shingle_sets: Ragged, num_slots: int) -> np.ndarray:
    """Return ``num_slots`` values per set, with the rank in the high bits and fraction in the low."""
    signatures = np.full((len(shingle_sets.sizes), num_slots), EMPTY_SLOT)
    seeds = shingle_sets.values
    row_indices = offsets_to_row_indices(shingle_sets.bounds)
    swap_history = np.zeros((0, len(seeds)), np.uint16)
    for rank in range(num_slots):
        if not len(seeds):
            break
        seeds = seeds + words.GOLDEN_RATIO_64
        random_bits = words.mix64(seeds)
        swap_index = (rank + ((random_bits >> 32) * (num_slots - rank) >> 32)).astype(
            np.uint16
        )

        # One Fisher-Yates step: undo the earlier swaps to find the slot now at this position.
        slot = swap_index.copy()
        for prev_rank in reversed(range(rank)):
            slot[slot == swap_history[prev_rank]] = prev_rank
        candidates = (
            np.uint64(rank << FRACTION_BITS) | random_bits & (1 << FRACTION_BITS) - 1
        )
        np.minimum.at(
            signatures.reshape(-1), row_indices * num_slots + slot, candidates
        )

        is_active = (signatures == EMPTY_SLOT).any(axis=1)[row_indices]
        swap_history = np.vstack([swap_history, swap_index])[:, is_active]
        seeds = seeds[is_active]
        row_indices = row_indices[is_active]
    return signatures

"""A toxicity classifier over hashed word n-grams, skip-grams and word stems.

Shards of the labelled rows are trained in parallel with FTRL-proximal and their weights averaged.
The L1 penalty keeps the model sparse enough to broadcast, so scoring is one pass without a shuffle.
Scores depend only on the text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.llm import words
from stratolake.llm.batches import (
    Ragged,
    to_ragged_bytes,
    cache_per_worker,
    apply_text_udf,
    offsets_to_row_indices,
    iter_chunks,
    sanitize_text,
)
from stratolake.llm.frames import sample_training_rows
from stratolake.llm.ftrl import Ftrl, sigmoid
from stratolake.operators.joins import broadcast_if_small
from stratolake.operators.sizing import spread
from stratolake.sources.scratch import materialize_with_metrics

# Maps the word offsets of each feature type to its feature value. Word pairs have lower values than
# unigrams, so that they only gain weight for what the unigrams don't explain.
NGRAM_WEIGHTS = {(0,): 1.0, (0, 1): 0.5, (0, 2): 0.4, (0, 3): 0.3}
# Maps each stem (prefix) length to its feature value. Stems match other forms of a toxic word.
STEM_WEIGHTS = {4: 0.8, 5: 0.8, 6: 0.8, 7: 0.8}
FEATURE_VALUES = np.array([*NGRAM_WEIGHTS.values(), *STEM_WEIGHTS.values()])
FEATURE_TYPE_BITS = (len(FEATURE_VALUES) - 1).bit_length()

# The stems of a word co-occur, so their noise would compound. A stem is only selected if its
# positive or negative association with the label is at least this many standard errors.
STEM_MIN_Z_SCORE = 3.0

INTERCEPT_FEATURE_ID = -1
FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with an ``intercept`` and a weight for each of the sorted 32-bit ``features``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _may_have_weight(self) -> np.ndarray:
        table = np.zeros(1 << FILTER_BITS, bool)
        table[self.features >> 32 - FILTER_BITS] = True
        return table

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text."""
        margins = np.full(len(texts), self.intercept)
        for hashes in _hash_features(texts):
            candidates = np.flatnonzero(
                self._may_have_weight[hashes.values >> 32 - FILTER_BITS]
            )
            distinct_hashes = words.distinct_by_row(hashes.keep(candidates))
            indices = _lookup_feature_indices(self.features, distinct_hashes)
            margins += np.bincount(
                offsets_to_row_indices(indices.bounds),
                self.weights[indices.values],
                len(texts),
            )
        return sigmoid(margins)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    learner: Ftrl = Ftrl(),
    shard_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model for ``labels.toxic`` on the full text of up to ``max_rows`` labelled documents.

    The documents with the lowest ``doc_id`` hashes are sampled. Labels with a null id or value are
    ignored. Identical texts are deduplicated into one example with their mean label, so duplicates
    carry no extra weight. With no training examples, the model scores everything 0.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("double")).dropna()
    sample = sample_training_rows(valid_labels, max_rows)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    labelled = texts.join(broadcast_if_small(sample, 16 * max_rows), "doc_id")
    examples, metrics = materialize_with_metrics(
        labelled.groupBy("text").agg(F.avg("toxic").alias("toxic")),
        "examples",
        bytes=F.zeroifnull(F.sum(F.octet_length("text"))),
    )

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(shard.sort_by("text"), learner)

    shard_id = F.pmod(
        F.xxhash64("text"), max(1, math.ceil(metrics["bytes"] / shard_bytes))
    )
    weight_sums = (
        spread(examples.withColumn("shard", shard_id), ["shard"])
        .groupBy("shard")
        .applyInArrow(fit, "feature long, weight double")
        .groupBy("feature")
        .agg(
            F.expr("double(sum(cast(weight as decimal(18, 9)))) as total"), F.count("*")
        )
        .toArrow()
        .sort_by("feature")
    )
    if not len(weight_sums):
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -math.inf)
    features, totals, shard_counts = (
        column.to_numpy() for column in weight_sums.columns
    )
    mean_weights = totals / shard_counts[0]
    return ToxicityModel(
        features[1:].astype(np.uint32), mean_weights[1:], float(mean_weights[0])
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for the full text of each row.

    A feature counts once however often it occurs. Null and empty texts get the intercept-only
    score. Null and duplicate ids are scored like any other, and empty input gives empty output.
    """
    get_model = cache_per_worker(
        docs.sparkSession, ToxicityModel, model.features, model.weights, model.intercept
    )
    probability = apply_text_udf(
        lambda texts: pa.array(get_model().probabilities(texts)), "double"
    )
    return docs.select("doc_id", probability.alias("score"))


def _hash_features(texts: pa.Array) -> Iterator[Ragged]:
    """Yield each text's hashes per feature type, with the type encoded in the lowest bits."""
    lowercased = to_ragged_bytes(pc.utf8_lower(_normalize_punctuation(texts)))
    spans = words.find_runs(words.is_alphanumeric(lowercased.values), lowercased.bounds)
    word_hashes = Ragged(
        words.hash_spans(lowercased.values, spans.starts, spans.ends), spans.bounds
    )
    ngrams = (words.hash_ngrams(word_hashes, offsets) for offsets in NGRAM_WEIGHTS)
    for feature_type, hashes in enumerate(
        chain(ngrams, words.hash_stems(lowercased.values, spans, STEM_WEIGHTS))
    ):
        truncated = (
            hashes.values * words.GOLDEN_RATIO_64 >> 32 + FEATURE_TYPE_BITS
        ).astype(np.uint32)
        yield Ragged(truncated << FEATURE_TYPE_BITS | feature_type, hashes.bounds)


def _normalize_punctuation(texts: pa.Array) -> pa.Array:
    """Replace curly quotes, emoji, etc. with spaces so they split words like ASCII punctuation."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")


def _lookup_feature_indices(features: np.ndarray, rows: Ragged) -> Ragged:
    """Map each row's values to their indices in the sorted ``features``, dropping unknown values."""
    positions = np.searchsorted(features, rows.values)
    in_bounds = np.flatnonzero(positions < len(features))
    matched = in_bounds[features[positions[in_bounds]] == rows.values[in_bounds]]
    return Ragged(positions.astype(np.int32), rows.bounds).keep(matched)


def _select_features(
    chunks: Sequence[Ragged], labels: np.ndarray, min_z_score: float
) -> np.ndarray:
    """Select features whose mean label is at least ``min_z_score`` standard errors from the overall mean.

    Features that occur in only one example are always excluded, as they could only memorise it.
    """
    hashes = np.concatenate([chunk.values for chunk in chunks])
    features, feature_indices, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    residuals = np.repeat(
        labels - labels.mean(), np.concatenate([chunk.sizes for chunk in chunks])
    )
    residual_sums = np.bincount(feature_indices, residuals, len(features))
    return features[
        (counts > 1) & (residual_sums**2 >= min_z_score**2 * counts * labels.var())
    ]


def _fit_shard(shard: pa.Table, learner: Ftrl) -> pa.Table:
    texts = shard["text"].combine_chunks()
    labels = shard["toxic"].to_numpy()
    hashes_by_chunk = [
        [words.distinct_by_row(hashes) for hashes in _hash_features(texts[rows])]
        for rows in iter_chunks(pc.binary_length(texts))
    ]
    selected = [
        _select_features(
            chunks,
            labels,
            STEM_MIN_Z_SCORE if feature_type >= len(NGRAM_WEIGHTS) else 0,
        )
        for feature_type, chunks in enumerate(zip(*hashes_by_chunk))
    ]
    features = np.sort(np.concatenate(selected))
    values = FEATURE_VALUES[features & (1 << FEATURE_TYPE_BITS) - 1].astype(np.float32)

    examples = []
    for hashes_by_type in hashes_by_chunk:
        for indices_by_type in zip(
            *(
                _lookup_feature_indices(features, hashes).rows()
                for hashes in hashes_by_type
            )
        ):
            indices = np.concatenate(indices_by_type)
            examples.append((indices, values[indices]))
    weights, intercept = learner.fit(examples, labels, len(features))
    nonzero = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": np.append(INTERCEPT_FEATURE_ID, features[nonzero]),
            "weight": np.append(intercept, weights[nonzero] * values[nonzero]),
        }
    )

"""Tests for the toxicity classifier. The toxic words used here are made up."""

import numpy as np
import pyarrow as pa
import pytest

from stratolake.llm import toxicity
from stratolake.llm.ftrl import Ftrl, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_plan, collect_values

LABELS_SCHEMA = "doc_id long, toxic int"


def test_ftrl_converges_to_l1_regularised_optimum():
    rng = np.random.default_rng(0)
    matrix = (rng.random((400, 30)) < 0.3).astype(float)
    labels = (
        rng.random(400) < sigmoid(3 * matrix[:, 0] - 2 * matrix[:, 1] - 0.5)
    ).astype(float)
    examples = [(np.flatnonzero(row), row[row > 0]) for row in matrix]
    weights, intercept = Ftrl(alpha=0.5, l1=12, passes=40).fit(examples, labels, 30)
    gradient = (sigmoid(matrix @ weights + intercept) - labels) @ matrix
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-12, 12], abs=2)


def test_learns_words_and_word_pairs_across_shards(spark):
    def make_text(doc_id: int) -> str:
        filler = generate_text(-doc_id, 1)
        phrases = [
            "“Snargle”",
            f"you {filler} turnip",
            f"turnip {filler} you",
            "turnip",
            "you",
        ]
        return f"{generate_text(doc_id, 20)} {phrases[doc_id % 5]} {generate_text(doc_id + 10_000, 20)}"

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000)])
    labels = make_df(
        spark, [(doc_id, int(doc_id % 5 < 2)) for doc_id in range(800)], LABELS_SCHEMA
    )
    model = toxicity.train(docs, labels, shard_bytes=100_000)
    scored = toxicity.score(docs.filter("doc_id >= 800"), model)
    assert all(
        (n % 5 < 2) == (score >= 0.3)
        for n, score in collect_values(scored, "doc_id", "score")
    )
    assert len(model.features) < 100
    assert "Exchange" not in get_plan(scored)
    assert model.probabilities(pa.array([f"{'la ' * 500_000} SNARGLE!"]))[0] > 0.5

    retrained = toxicity.train(
        docs.repartition(5), labels.repartition(3), shard_bytes=100_000
    )
    assert retrained.weights.tolist() == model.weights.tolist()


@pytest.mark.parametrize("stem", ["snarg", "снарг"])
def test_detects_unseen_variants_of_toxic_word(spark, stem):
    def make_text(doc_id: int) -> str:
        return f"{generate_text(doc_id, 20)} {stem if doc_id % 5 == 0 else stem[:3]}{doc_id}"

    labels = make_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    model = toxicity.train(
        documents(spark, [(n, make_text(n)) for n in range(300)]), labels
    )
    scores = model.probabilities(
        pa.array([make_text(doc_id) for doc_id in range(300, 400)])
    )
    assert np.flatnonzero(scores >= 0.3).tolist() == list(range(0, 100, 5))


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (6, 0),
        (9, 0),
        (99, 1),
    ]
    model = toxicity.train(
        odd_docs, with_conflicting_columns(make_df(spark, rows, LABELS_SCHEMA))
    )
    scores = collect_values(toxicity.score(odd_docs, model), "doc_id", "score")
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[3] == dict(scores)[4] == pytest.approx(sigmoid(model.intercept))


def test_empty_training_set_yields_zero_scores(spark, no_docs):
    model = toxicity.train(no_docs, make_df(spark, [], LABELS_SCHEMA))
    assert collect_values(
        toxicity.score(documents(spark, [(1, "snargle")]), model), "score"
    ) == [0.0]
    assert toxicity.score(no_docs, model).isEmpty()

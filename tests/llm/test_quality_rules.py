import re
from collections import Counter
from itertools import pairwise

from hypothesis import given, settings
from pyarrow import array

from stratolake.llm import quality_rules as rules
from stratolake.llm.text_measures import measure
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, get_plan, collect_values


def compute_reference_metrics(text: str | None) -> tuple:
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
        len(lines),
        len(re.findall("[A-Za-z]", text)),
        len(re.findall("[A-Z]", text)),
        sum(bool(re.search("[A-Za-z]|[^\0-\x7f]", word)) for word in words),
        sum(previous == word for previous, word in pairwise(words)),
        len(re.findall("[\0-\x08\x0e-\x1f\x7f]", text)),
    )


@settings(deadline=None, derandomize=True)
@given(EDGE_CASE_TEXTS)
def test_metrics_match_reference_implementation(texts):
    texts = [*texts, " ".join(texts * 2), *texts]
    actual = [tuple(row.values()) for row in measure(array(texts)[1:]).to_pylist()]
    assert actual == [compute_reference_metrics(text) for text in texts[1:]]


def test_computes_metrics_for_every_edge_case_row(odd_docs, no_docs):
    expected = [(row[0], *compute_reference_metrics(row[1])) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        rules.compute_quality_metrics(odd_docs).drop("failed_bits"), expected
    )
    assert rules.run_rule_ablation(rules.compute_quality_metrics(no_docs)).isEmpty()


def test_filter_matches_policy_and_computes_metrics_once(odd_docs):
    accepted_df = rules.filter_accepted(odd_docs)
    decisions_df = rules.apply_policy(rules.compute_quality_metrics(odd_docs))
    assert_same_rows(
        accepted_df.select("doc_id"), decisions_df.filter("kept").select("doc_id")
    )
    assert_preserves_columns(accepted_df, odd_docs)
    assert get_plan(accepted_df).count("by_slab(") == 1
    assert "Exchange" not in get_plan(accepted_df)


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    repeated_text = " ".join(split_words(generate_text(0, 15)) * 2)
    texts = [
        generate_text(1, 20),
        generate_text(2, 19),
        f"{repeated_text} {generate_text(3, 70)}",
        f"{repeated_text} {generate_text(4, 69)}",
        generate_text(5, 30).upper(),
        generate_text(6, 40).upper().replace(" ", "## "),
        " ".join(word for word in split_words(generate_text(7, 12)) for _ in range(3)),
    ]
    rules.compute_quality_metrics(documents(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    def get_accepted_ids(version: int) -> list[int]:
        decisions_df = rules.apply_policy(metrics_df, rules.POLICIES[version])
        return sorted(collect_values(decisions_df.filter("kept"), "doc_id"))

    assert get_accepted_ids(1) == [0, 2, 4, 5, 6]
    assert get_accepted_ids(2) == [0, 2]
    assert_same_rows(
        rules.run_rule_ablation(metrics_df),
        [
            ("too_few_words", True, 1, 1, 19, 0),
            ("repeated_windows", True, 1, 1, 99, 0),
            ("capitals", True, 2, 1, 30, 0),
            ("symbols", True, 1, 0, 0, rules.RULE_BITS["capitals"]),
            ("stutter", True, 1, 1, 36, 0),
        ],
    )
    ablation_df = rules.run_rule_ablation(metrics_df, rules.MINIMAL_POLICY).filter(
        "rule = 'capitals'"
    )
    assert collect_values(ablation_df, "in_policy", "n_decided") == [(False, 2)]

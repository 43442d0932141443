"""Tests for the named queries and the corpus pipeline, run against the sample tables."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from stratolake.llm import bpe, queries, sql
from stratolake.llm.chat_layouts import normalize_turns
from stratolake.llm.chat_template import format_conversations
from stratolake.llm.pieces import SPLIT_PATTERN
from tests.llm.corpus import assert_preserves_columns, documents
from tests.support import (
    DataFolder,
    assert_same_rows,
    get_plan,
    collect_rows,
    collect_values,
)

SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    ranks = bpe.read_ranks(queries.get_vocabulary_path("tiktoken"))
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in sample.rows("FROM documents ORDER BY 1")
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "quality_ledger", "duplicate_groups"]
)
def test_query_matches_sql(spark, sample, name):
    result_df = getattr(queries, name)(spark, sample.path)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_plan(result_df)
    )
    actual = result_df.toArrow()
    expected = sample.table(getattr(sql, name.upper()))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_secret_spans_match_regex_reference_without_false_positives(
    spark, sample, texts
):
    detectors = {
        "assign": (SECRET_ASSIGNMENT_PATTERN, 6),
        "access": ("AKIA[A-Z0-9]+", 20),
        "hex": ("[0-9a-f]+", 24),
    }
    expected = []
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in detectors.items()
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex or 0]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = Counter(kind for kind, _, _ in spans)
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in detectors),
                digest(serialized),
                serialized,
            )
        )
    assert_same_rows(queries.secret_spans(spark, sample.path), expected)


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These secrets are fake test values.
    text = f"\U0001f600 passwd=abcde Token = '{'0123456789ab' * 2}'"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans_df = queries.secret_spans(spark, str(tmp_path))
    assert collect_values(spans_df, "n_assign", "base_sha256") == [
        (1, digest("assign:15:48,hex:24:48"))
    ]


def test_held_out_toxic_documents_score_higher_than_clean_documents(spark, sample):
    scores_df = queries.toxicity_scores(spark, sample.path).where("held_out")
    labeled_pdf = scores_df.join(
        queries.read_table(spark, sample.path, "labels"), "doc_id"
    ).toPandas()
    toxic_pdf, clean_pdf = (labeled_pdf[labeled_pdf.toxic == label] for label in (1, 0))
    assert np.greater.outer(toxic_pdf.score.values, clean_pdf.score.values).mean() > 0.8
    assert toxic_pdf.predicted.mean() > 0.3
    assert clean_pdf.predicted.mean() < 0.03


def test_tokenization_queries_match_tiktoken(spark, sample, texts, library):
    ids = {doc_id: library.encode_ordinary(text) for doc_id, text in texts.items()}
    assert_same_rows(
        queries.bpe_round_trip(spark, sample.path),
        [
            (n, len(ids[n]), digest(" ".join(map(str, ids[n]))), digest(texts[n]))
            for n in ids
        ],
    )
    lengths = [len(token_ids) + 1 for token_ids in ids.values()]
    expected = zip(ids, np.cumsum([0, *lengths]).tolist(), lengths)
    assert_same_rows(
        queries.packed_tokens(spark, sample.path).drop("ids_crc32"), expected
    )


def test_conversation_digests_match_source_rows(spark, sample):
    turns_df = normalize_turns(queries.read_table(spark, sample.path, "conversations"))
    expected = sample.rows(
        """SELECT conv_id, n_turns, sha256(turns), length(loss), sha256(loss) FROM (
            SELECT conv_id, count(*) AS n_turns,
                string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn) AS turns,
                string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn) AS loss
            FROM conversations GROUP BY conv_id)"""
    )
    digests_df = queries.digest_conversations(format_conversations(turns_df))
    assert_same_rows(digests_df.drop("formatted_chars"), expected)


def test_pipeline_applies_every_stage(spark, sample, library, tmp_path):
    sample.database.execute(
        f"""COPY (FROM documents SEMI JOIN (FROM ({sql.QUALITY_LEDGER}) WHERE kept) USING (doc_id))
        TO '{tmp_path}/documents.parquet'"""
    )
    dedup_query = (
        f"FROM documents JOIN ({sql.DUPLICATE_GROUPS}) USING (doc_id) WHERE kept"
    )
    retained_texts = {
        row["doc_id"]: row["text"] for row in DataFolder(tmp_path).rows(dedup_query)
    }

    rows = collect_rows(corpus_pipeline.run(spark, sample.path))
    decoded = [library.decode(row["ids"]) for row in rows]
    for row, text in zip(rows, decoded):
        original = retained_texts[row["doc_id"]]
        assert text == re.sub(
            SECRET_ASSIGNMENT_PATTERN,
            lambda m: m[0].replace(m[2], "[REDACTED]"),
            original,
        )
        assert row["round_trip"]
    assert any("[REDACTED]" in text for text in decoded)
    assert set(Counter(row["doc_id"] for row in rows).values()) == {1, 2}
    word_counts = [
        sum(len(text.split()) for text in corpus)
        for corpus in (decoded, retained_texts.values())
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.02)


def test_every_stage_handles_edge_case_rows(spark, odd_docs, tmp_path):
    docs_df, (*upstream_stages, (_, final_stage)) = odd_docs, corpus_pipeline.STAGES
    for name, stage in upstream_stages:
        stage(spark, docs_df, "unused").write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert_preserves_columns(docs_df, odd_docs)
    assert (
        collect_values(final_stage(spark, docs_df, "unused"), "round_trip")
        == [True] * docs_df.count()
    )
    assert set(collect_values(docs_df, "doc_id")) == {None, 1, 6, 8, 9}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, no_docs, stage):
    assert stage(spark, no_docs, "unused").isEmpty()

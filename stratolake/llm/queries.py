"""Queries that run the corpus operators with production parameters on a data directory's tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Large outputs,
such as token ids, are summarized by count and digest.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm import (
    bpe,
    mixing,
    near_duplicates,
    quality_rules,
    secret_scan,
    sharding,
    token_files,
    top_k,
    toxicity,
)
from stratolake.llm.chat_template import extract_loss_text, parse_turns
from stratolake.sources.scratch import create_scratch_folder

QUERY_EVERY = 50
NEIGHBOURS = 5
SHARDS = 16
TOXIC_FROM = 0.3
END_OF_DOCUMENT = 2
RECIPE = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(suffix: str, folder: str | None = None) -> str:
    """Return the path of the production vocabulary file, by default under ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{suffix}")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, excluding itself."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a digest of those matches and all secret spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return secret_scan.scan_secrets(
        docs, secret_scan.train_tagger(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(serialize_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards, clustered by language, source and size."""
    docs = read_table(spark, data_dir, "documents")
    dimensions = ["lang", "source", sharding.text_size_bytes()]
    return sharding.assign_shards(docs, SHARDS, dimensions, balance="bytes").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "curve",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation under the production mix config."""
    return mixing.allocate_copies(read_table(spark, data_dir, "documents"), RECIPE)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and minimal and standard policy results."""
    metrics = quality_rules.compute_quality_metrics(
        read_table(spark, data_dir, "documents")
    )
    return quality_rules.apply_policy(metrics, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL_POLICY.accepts(F.col("failed_bits"))).alias(
            "base_failed"
        ),
        "kept",
        "failed_bits",
        "policy_version",
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read back a summary of each document."""
    output_dir = str(create_scratch_folder(spark, "tokens") / "corpus")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, get_vocabulary_path("json"), END_OF_DOCUMENT
    )
    return token_files.read_documents(spark, output_dir, with_ids=False)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_vocabulary_path("tiktoken"))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), ranks, verify=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ' '), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and digests of their turns and loss text."""
    parsed = formatted.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) as n_turns",
        r"sha2(concat_ws('', transform(turns, t -> t.role || '\n' || t.text || '\n')), 256)"
        " as turns_sha256",
        "bigint(length(loss)) as loss_chars",
        "sha2(loss, 256) as loss_sha256",
        "formatted_chars",
    )

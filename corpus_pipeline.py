"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See each operator's docstring for edge case handling.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm import bpe, mixing, near_duplicates, quality_rules, secret_scan
from stratolake.llm.headroom import configure_for_python_udfs
from stratolake.llm.queries import RECIPE, read_table, get_vocabulary_path
from stratolake.session import build_session
from stratolake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the standard quality policy rejects."""
    configure_for_python_udfs(spark)
    return quality_rules.filter_accepted(docs, quality_rules.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_duplicates.deduplicate_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for redacted documents. No rows are dropped."""
    configure_for_python_udfs(spark)
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return secret_scan.redact(
        docs, secret_scan.train_tagger(docs), length_column=length_column
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return mixing.mix(docs, RECIPE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens``, ``ids`` and a round-trip check flag."""
    configure_for_python_udfs(spark)
    encoded_df = bpe.encode(
        docs, bpe.read_ranks(get_vocabulary_path("tiktoken")), verify=True
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", "round_trip")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)

"""Compression and encoding settings for the lake's Parquet files."""

from pyspark.sql import DataFrame, DataFrameWriter


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression and the Parquet v2 encodings.

    Zstandard halves the size of hex keys, and v2 delta-encodes ids and timestamps.
    """
    return df.write.option("compression", "zstd").option(
        "parquet.writer.version", "PARQUET_2_0"
    )

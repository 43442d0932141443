"""Deduplication by id across micro-batches."""

from pyspark.sql import DataFrame

from stratolake.sources.days import Days
from stratolake.sources.table import Table


def deduplicate_against_ledger(df: DataFrame, ledger: Table, days: Days) -> DataFrame:
    """Return one row for each id that is not already in ``ledger``.

    Duplicates share a timestamp, so only the ledger partitions for the input's ``days`` are read.
    """
    deduplicated = df.dropDuplicates(["id"])
    if not ledger.exists():
        return deduplicated
    return deduplicated.join(ledger.read(days).select("id"), "id", "left_anti")

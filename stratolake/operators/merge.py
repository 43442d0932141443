"""Upserts and scoped replacements that work on plain Parquet.

Every upsert returns the rows of the stored table after merging a source into it on a key:

* A source row overwrites all columns of each stored row with its key; the number of stored
  duplicates is preserved.
* Source rows with a new or null key are appended, including duplicates.
* No rows are deleted.
* A stored key that appears more than once in the source is a conflict. Its stored rows are left
  unchanged, and its source rows are returned with ``SET_ASIDE_COLUMN`` set to true.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratolake.operators.joins import skew_aware_join, salted_join
from stratolake.sources.schemas import SET_ASIDE_COLUMN, require_same_columns

# Expressions that derive the scope columns missing from a table, keyed by column name.
Grain = dict[str, Column]


class MergeConflictError(ValueError):
    """Raised when the source of a strict merge contains a stored key more than once."""


def upsert(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert using a join. Suits a source that is small relative to the table; tolerates hot keys.

    Only the source is aggregated by key. The stored rows are joined to that aggregate once, with no
    fan-out and with support for skew splitting. Apart from that, only their key column is read.
    """
    require_same_columns(stored.schema, source.schema)
    row_struct = F.struct(*stored.columns)
    source_by_key = (
        source.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("_offers"), F.first(row_struct).alias("_offer"))
    )
    updated = (
        salted_join(stored, source_by_key.filter("_offers = 1"), [key], "left")
        .select(F.coalesce("_offer", row_struct).alias("_row"))
        .select("_row.*", F.lit(False).alias(SET_ASIDE_COLUMN))
    )
    matched_keys = source_by_key.drop("_offer").join(stored.select(key).distinct(), key)
    new_or_conflicting = salted_join(source, matched_keys, [key], "left").filter(
        "_offers is distinct from 1"
    )
    return updated.union(
        new_or_conflicting.select(*stored.columns, F.isnotnull("_offers"))
    )


def upsert_in_one_pass(
    stored: DataFrame,
    source: DataFrame,
    key: str,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert using a window, which reads and shuffles each side only once.

    All rows of a key go to one task, so use this for tables whose grain allows only a few rows per
    key. Rows with a null key may be numerous; they are distributed by a hash of their content.

    ``gather`` optionally customizes the shuffle. It repartitions the rows by columns that it adds,
    which must depend only on the key.
    """
    combined = _union_sides(stored, source)
    partitioned = gather(combined) if gather else combined
    null_key_salt = F.when(F.isnull(key), F.xxhash64(*stored.columns))
    key_window = Window.partitionBy(
        *partitioned.drop(*combined.columns).columns, key, null_key_salt
    )
    counts = {
        name: count.over(key_window)
        for name, count in _side_count_aggregates(key).items()
    }
    return _resolve_merge(partitioned.withColumns(counts), stored.columns)


def upsert_within_partitions(
    stored: DataFrame,
    source: DataFrame,
    key: str,
    partitioner: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert within the partitions from ``partitioner``, even if Spark can't track their layout.

    ``partitioner`` must co-locate all rows of a key, and each partition must fit in memory.
    """

    def add_key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (nonempty_batches := list(filter(len, batches))):
            return
        table = pa.Table.from_batches(nonempty_batches)
        key_codes = (
            table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )
        has_key = table[key].is_valid().to_numpy()
        is_stored = table["_is_stored"].to_numpy()
        for name, side_mask in (
            ("stored_rows", is_stored),
            ("source_rows", ~is_stored),
        ):
            key_counts = np.bincount(
                key_codes[side_mask & has_key], minlength=len(table)
            )
            table = table.append_column(name, pa.array(key_counts[key_codes]))
        yield from table.to_batches()

    partitioned = partitioner(_union_sides(stored, source))
    schema = (
        StructType(list(partitioned.schema))
        .add("stored_rows", "long")
        .add("source_rows", "long")
    )
    return _resolve_merge(
        partitioned.mapInArrow(add_key_counts, schema), stored.columns
    )


def conflicts(
    stored: DataFrame, source: DataFrame, key: str, *label_cols: str
) -> DataFrame:
    """Return the conflicting keys with ``source_rows``, ``stored_rows`` and ``source_versions``.

    ``source_versions`` counts a key's distinct source rows, so 1 means they are exact duplicates.
    ``label_cols`` must depend only on the key and appear after it in the output.
    """
    count = F.count("*")
    duplicate_keys = (
        source.filter(F.isnotnull(key))
        .groupBy(*source.columns)
        .agg(count.alias("_copies"))
        .groupBy(key, *label_cols)
        .agg(F.sum("_copies").alias("source_rows"), count.alias("source_versions"))
        .filter("source_rows > 1")
    )
    stored_counts = stored.groupBy(key).agg(count.alias("stored_rows"))
    return duplicate_keys.join(stored_counts, key).select(
        key, *label_cols, "source_rows", "stored_rows", "source_versions"
    )


def require_no_conflicts(stored: DataFrame, source: DataFrame, key: str) -> None:
    """Raise ``MergeConflictError`` if ``source`` contains any stored key more than once."""
    conflicting = _find_matched_keys(_union_sides(stored, source), key).filter(
        "source_rows > 1"
    )
    if examples := [row[key] for row in conflicting.take(3)]:
        raise MergeConflictError(f"the source repeats stored keys, such as {examples}")


def filter_to_scope(
    df: DataFrame, scope: DataFrame, grain: Grain | None = None
) -> DataFrame:
    """Return the rows that match ``scope`` on all of its columns, using null-safe equality."""
    return _join_scope(df, scope, grain, "left_semi")


def replace_scope(
    stored: DataFrame, source: DataFrame, scope: DataFrame, grain: Grain | None = None
) -> DataFrame:
    """Remove the stored rows in ``scope`` and append ``source``. Unlike an upsert, this deletes."""
    require_same_columns(stored.schema, source.schema)
    return _join_scope(stored, scope, grain, "left_anti").unionByName(source)


def _union_sides(stored: DataFrame, source: DataFrame) -> DataFrame:
    require_same_columns(stored.schema, source.schema)
    return stored.withColumn("_is_stored", F.lit(True)).unionByName(
        source.withColumn("_is_stored", F.lit(False))
    )


def _side_count_aggregates(key: str) -> dict[str, Column]:
    """Build per-side row counts over ``_union_sides``. Null keys are skipped, so never match."""
    return {
        "stored_rows": F.expr(f"count(if(_is_stored, `{key}`, null))"),
        "source_rows": F.expr(f"count(if(_is_stored, null, `{key}`))"),
    }


def _resolve_merge(counted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the merge result from ``_union_sides`` output with per-key counts for each side."""
    num_copies = (
        "case when source_rows != 1 then 1 when _is_stored then 0 else stored_rows end"
    )
    return (
        counted_df.withColumn(
            "_copies", F.expr(f"if(stored_rows = 0, 1, {num_copies})").cast("int")
        )
        .withColumn("_copy", F.expr("explode(array_repeat(0, _copies))"))
        .select(
            *columns,
            F.expr("not _is_stored and stored_rows > 0 and source_rows > 1").alias(
                SET_ASIDE_COLUMN
            ),
        )
    )


def _find_matched_keys(combined: DataFrame, key: str) -> DataFrame:
    """Return the keys present on both sides with their row counts, using map-side aggregation."""
    counts = [count.alias(name) for name, count in _side_count_aggregates(key).items()]
    return (
        combined.groupBy(key).agg(*counts).filter("stored_rows > 0 and source_rows > 0")
    )


def _join_scope(
    df: DataFrame, scope: DataFrame, grain: Grain | None, how: str
) -> DataFrame:
    joined = skew_aware_join(df.withColumns(grain or {}), scope, scope.columns, how)
    return joined.select(*df.columns)

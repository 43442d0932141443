"""Repartitioning that packs many small rows into compressed Parquet blobs for the shuffle.

In Spark's row-based shuffle format, measurements take several times the space they take in a file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

# Smaller groups don't justify the Parquet metadata overhead, so they are shuffled unpacked.
MIN_PARCEL_ROWS = 200

_PACKING_BYTES = 64 << 20
_PARCEL = "_parcel"


def repartition_packed(rows: DataFrame, tasks: int, key: str) -> DataFrame:
    """Repartition like ``rows.repartition(tasks, key)``, for a non-null integer ``key``.

    Spark doesn't track the output partitioning, so this suits a write but not a window.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain_rows = batch.drop_columns(_PARCEL)
            yield plain_rows
            for blob in batch[_PARCEL].drop_null():
                unpacked = pq.ParquetFile(blob.as_buffer()).read(use_threads=False)
                yield from unpacked.cast(plain_rows.schema).to_batches()

    return (
        pack_rows_by_key(rows, key)
        .repartition(tasks, key)
        .mapInArrow(unpack_batches, rows.schema)
    )


def pack_rows_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Pack each large ``key`` group within a partition into fewer rows.

    The group's first row is kept, and the rest are serialized into a new binary column on that row.
    """

    def serialize(table: pa.Table) -> bytes:
        timestamp_cols = [
            field.name for field in table.schema if pa.types.is_timestamp(field.type)
        ]
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=[
                name for name in table.column_names if name not in timestamp_cols
            ],
            column_encoding=dict.fromkeys(timestamp_cols, "DELTA_BINARY_PACKED"),
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()

    def pack_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).sort_by(key)
        _, starts, sizes = np.unique(
            table[key].to_numpy(), return_index=True, return_counts=True
        )
        keep_mask = np.ones(len(table), bool)
        blobs = np.full(len(table), None)
        is_large = sizes >= MIN_PARCEL_ROWS
        for start, size in zip(starts[is_large], sizes[is_large]):
            blobs[start] = serialize(table.slice(start + 1, size - 1))
            keep_mask[start + 1 : start + size] = False
        blob_array = pa.array(blobs[keep_mask], pa.binary())
        return table.filter(keep_mask).append_column(_PARCEL, blob_array).to_batches()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _PACKING_BYTES:
                yield from pack_buffer(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from pack_buffer(buffer)

    return rows.mapInArrow(
        pack_batches, StructType(list(rows.schema)).add(_PARCEL, BinaryType())
    )

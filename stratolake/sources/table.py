"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place exposes a partially written table to readers and destroys
the input of a merge that has to be retried. Instead, every write goes to a new directory, and a
numbered manifest, published last, lists the directories that make up the new version. Stored
files are never modified or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratolake.sources.days import Days, is_on_days
from stratolake.sources.files import compact_writer
from stratolake.sources.locations import Location
from stratolake.sources.partitioning import Partitioning
from stratolake.sources.schemas import (
    IN_PLACE_COLUMN,
    SET_ASIDE_COLUMN,
    require_same_columns,
)

# A write also compacts any partition that is spread over at least this many directories.
MAX_FOLDERS_PER_PARTITION = 32

_PARTITION = "table_partition"
_WHOLE_TABLE = "all"
_ASIDE = "set_aside"

Tags = Mapping[str, str | int]
# Merges a table's existing rows with the incoming rows and returns the rows to write.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version: its schema, write ids per partition and free-form tags."""

    number: int = 0
    schema: dict | None = None
    partitioning: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    set_aside: list[str] = field(default_factory=list)
    tags: dict[str, str | int] = field(default_factory=dict)

    def labels(self, days: Days | None) -> set[str]:
        """Return the labels of the partitions that may contain ``days``, or all labels for None."""
        if days is None or self.partitioning is None:
            return set(self.partitions)
        return Partitioning(**self.partitioning).holding(days, self.partitions)

    def fragmented_labels(self) -> set[str]:
        """Return the labels of the partitions that are due for compaction."""
        limit = MAX_FOLDERS_PER_PARTITION
        return {
            label
            for label, write_ids in self.partitions.items()
            if len(write_ids) >= limit
        }


@dataclass(frozen=True)
class WriteCounts:
    """Row counts observed during a single write."""

    rows_written: int
    rows_set_aside: int = 0


class Table:
    """A versioned table. ``partitioning`` applies on creation; an existing table keeps its own."""

    def __init__(self, location: Location, partitioning: Partitioning | None = None):
        self.location = location
        self.partitioning = partitioning
        self._latest = TableVersion()

    def version(self) -> TableVersion:
        """Return the latest version; its number is 0 until the first write."""
        # Version numbers are contiguous, so an exponential search finds the latest one without
        # listing the many versions that a stream creates.
        number, step = self._latest.number, 1
        while step:
            if (self.location / "versions" / str(number + step)).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._latest.number:
            self._latest = self.past_version(number)
        return self._latest

    def past_version(self, number: int) -> TableVersion:
        """Load the manifest for the given version number."""
        return TableVersion(
            **json.loads((self.location / "versions" / str(number)).read_text())
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the latest version. A partitioned table is pruned and filtered to ``days``, if given.

        The returned DataFrame is a snapshot that later writes don't affect.
        """
        version = self.version()
        df = self._read_partitions(version, version.labels(days))
        if days is None or version.partitioning is None:
            return df
        return df.filter(is_on_days(version.partitioning["column"], days))

    def read_from(self, day: int) -> DataFrame:
        """Read the partitions that cover ``day`` or any later day."""
        version = self.version()
        labels = Partitioning(**version.partitioning).reaching(day, version.partitions)
        return self._read_partitions(version, labels)

    def read_set_aside(self) -> DataFrame:
        """Read the rows quarantined since the table was last overwritten."""
        version = self.version()
        return self._scan(
            version, [self._folder(write_id, _ASIDE) for write_id in version.set_aside]
        )

    def overwrite(
        self,
        rows: DataFrame,
        tags: Tags | None = None,
        allow_schema_change: bool = False,
    ) -> WriteCounts:
        """Replace the table's contents with ``rows``, creating the table if needed."""
        base = self.version()
        schema = None if allow_schema_change else base.schema
        return self._commit(
            TableVersion(base.number, schema, base.partitioning), rows, set(), tags
        )

    def append(self, rows: DataFrame, tags: Tags | None = None) -> WriteCounts:
        """Append ``rows``, creating the table if needed."""
        return self._commit(self.version(), rows, set(), tags)

    def update(
        self,
        rows: DataFrame,
        combine: CombineFn,
        days: Days | None = None,
        tags: Tags | None = None,
    ) -> WriteCounts:
        """Create the table from ``rows``, or replace its contents with ``combine(existing, rows)``.

        With ``days``, only the partitions that cover them are read and replaced; rows that belong
        to other partitions are appended to those partitions.
        """
        base = self.version()
        labels = base.labels(days)
        if base.number > 0:
            rows = combine(self._read_partitions(base, labels), rows)
        return self._commit(base, rows, labels, tags)

    def obsolete_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes, for the storage retention policy."""
        version = self.version()
        active_writes = {**version.partitions, _ASIDE: version.set_aside}
        return [
            self._folder(write_id, label)
            for write_id in (self.location / "data").names()
            for label in self._labels_in(write_id)
            if write_id not in active_writes.get(label, ())
        ]

    def _folder(self, write_id: str, label: str) -> str:
        return f"{self.location}/data/{write_id}/{_PARTITION}={label}"

    def _labels_in(self, write_id: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in (self.location / "data" / write_id).names()
        ]

    def _read_partitions(
        self, version: TableVersion, labels: Iterable[str]
    ) -> DataFrame:
        paths = [
            self._folder(write_id, label)
            for label in sorted(labels)
            for write_id in version.partitions[label]
        ]
        return self._scan(version, paths)

    def _scan(self, version: TableVersion, paths: list[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.location}")
        schema = StructType.fromJson(version.schema)
        if not paths:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.location.spark.range(0).select(null_columns).limit(0)
        return self.location.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self,
        base: TableVersion,
        rows: DataFrame,
        replaced_labels: set[str],
        tags: Tags | None,
    ) -> WriteCounts:
        """Write ``rows``, then publish a version with them and the retained partitions of ``base``."""
        schema = rows.drop(SET_ASIDE_COLUMN, IN_PLACE_COLUMN).schema
        if base.schema is not None:
            require_same_columns(StructType.fromJson(base.schema), schema)
        partitioning = self.partitioning
        if base.number > 0:
            partitioning = base.partitioning and Partitioning(**base.partitioning)

        if labels_to_compact := base.fragmented_labels() - replaced_labels:
            fragmented_df = self._read_partitions(base, labels_to_compact)
            rows = rows.unionByName(fragmented_df, allowMissingColumns=True)
            replaced_labels = replaced_labels | labels_to_compact

        write_id = f"{base.number + 1}-{uuid.uuid4().hex}"
        counts = _write_files(rows, self.location / "data" / write_id, partitioning)

        written_labels = set(self._labels_in(write_id))
        partitions = {
            label: base.partitions[label]
            for label in base.partitions.keys() - replaced_labels
        }
        for label in written_labels - {_ASIDE}:
            partitions[label] = [*partitions.get(label, ()), write_id]
        version = TableVersion(
            number=base.number + 1,
            schema=base.schema or schema.jsonValue(),
            partitioning=partitioning and asdict(partitioning),
            partitions=partitions,
            set_aside=base.set_aside + ([write_id] if _ASIDE in written_labels else []),
            tags=dict(tags or {}),
        )
        self._publish(version)
        return counts

    def _publish(self, version: TableVersion) -> None:
        (self.location / "versions").publish_text(
            str(version.number), json.dumps(asdict(version))
        )
        self._latest = version


def mark_prepartitioned(rows: DataFrame) -> DataFrame:
    """Flag rows as already partitioned by day, so that writing them needs no shuffle."""
    return rows.withColumn(IN_PLACE_COLUMN, F.lit(True))


def _write_files(
    rows: DataFrame, output_dir: Location, partitioning: Partitioning | None
) -> WriteCounts:
    """Write one subdirectory per partition, and one for quarantined rows, in a single pass."""
    observation = Observation()
    if partitioning is None and SET_ASIDE_COLUMN not in rows.columns:
        observed_df = rows.drop(IN_PLACE_COLUMN).observe(
            observation, F.count("*").alias("rows_written")
        )
        compact_writer(observed_df).parquet(f"{output_dir}/{_PARTITION}={_WHOLE_TABLE}")
    else:
        is_quarantined = F.col(_PARTITION) == _ASIDE
        observed_df = _repartition_for_write(rows, partitioning).observe(
            observation,
            F.count_if(~is_quarantined).alias("rows_written"),
            F.count_if(is_quarantined).alias("rows_set_aside"),
        )
        compact_writer(observed_df).partitionBy(_PARTITION).parquet(str(output_dir))
    return WriteCounts(**observation.get)


def _repartition_for_write(
    rows: DataFrame, partitioning: Partitioning | None
) -> DataFrame:
    """Add the partition label column and rebalance where needed to avoid many small files."""
    label = partitioning.label() if partitioning else F.lit(_WHOLE_TABLE)
    if SET_ASIDE_COLUMN in rows.columns:
        label = F.when(F.col(SET_ASIDE_COLUMN), _ASIDE).otherwise(label)
    labelled_df = rows.withColumn(_PARTITION, label).drop(SET_ASIDE_COLUMN)
    if partitioning is None:
        return labelled_df.drop(IN_PLACE_COLUMN)
    if IN_PLACE_COLUMN not in rows.columns:
        return _rebalance_with_salt(labelled_df, partitioning)
    is_prepartitioned = F.col(IN_PLACE_COLUMN).eqNullSafe(True)
    return (
        labelled_df.filter(is_prepartitioned)
        .union(
            _rebalance_with_salt(labelled_df.filter(~is_prepartitioned), partitioning)
        )
        .drop(IN_PLACE_COLUMN)
    )


def _rebalance_with_salt(
    labelled_df: DataFrame, partitioning: Partitioning
) -> DataFrame:
    # Adaptive query execution splits large partitions and coalesces small ones, evening out file sizes.
    salted_df = labelled_df.withColumn(
        "_writer", F.spark_partition_id() % partitioning.writers
    )
    return salted_df.hint("rebalance", _PARTITION, "_writer").drop("_writer")

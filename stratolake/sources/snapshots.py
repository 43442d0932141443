"""The landing zone: one Parquet directory per export, named ``yyyy-MM-dd``."""

import re
import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratolake.sources.files import compact_writer
from stratolake.sources.locations import Location

SNAPSHOT_KEY = ("export", "run_date")

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


class MissingSnapshotError(FileNotFoundError):
    """Raised when no snapshot exists for a run date."""


class SnapshotStore:
    """Dated snapshot directories under one root. Each may hold any number of files, at any depth."""

    def __init__(self, root: Location):
        self.root = root

    def dates(self) -> list[date]:
        """List the run dates that have a snapshot directory, in ascending order."""
        return [
            date.fromisoformat(name)
            for name in self.root.names()
            if re.fullmatch(_DATE_PATTERN, name)
        ]

    def read(self, run_date: date) -> DataFrame:
        """Read one snapshot, inferring the schema from its files and adding ``source_file``."""
        snapshot_dir = self.root / run_date.isoformat()
        if not snapshot_dir.names():
            raise MissingSnapshotError(f"no snapshot for {run_date} in {self.root}")
        return with_source_file(self._reader().parquet(str(snapshot_dir)))

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all snapshots with ``schema``, adding ``source_file`` and ``run_date``."""
        paths = [str(self.root / run_date.isoformat()) for run_date in self.dates()]
        df = with_source_file(self._reader().schema(schema).parquet(*paths))
        # Skip any date segments in the root path, which precede the snapshot's own date.
        root_date_count = sum(
            bool(re.fullmatch(_DATE_PATTERN, name))
            for name in self.root.absolute().split("/")
        )
        dates_in_path = F.regexp_extract_all(
            "source_file", F.lit(f"/({_DATE_PATTERN})(?=/)")
        )
        return df.withColumn("run_date", dates_in_path[root_date_count].cast("date"))

    def publish(self, df: DataFrame, run_date: date) -> None:
        """Write ``df`` as the snapshot for ``run_date``, which must not have one yet."""
        staging_dir = self._draft()
        compact_writer(df).parquet(str(staging_dir))
        staging_dir.rename_to(self.root / run_date.isoformat())

    def publish_by_date(self, df: DataFrame) -> None:
        """Write one snapshot per distinct ``run_date`` value, in a single pass."""
        staging_dir = self._draft()
        compact_writer(df).partitionBy("run_date").parquet(str(staging_dir))
        for name in staging_dir.names():
            (staging_dir / name).rename_to(self.root / name.partition("=")[2])

    def _draft(self) -> Location:
        return self.root / f"_draft-{uuid.uuid4().hex}"

    def _reader(self) -> DataFrameReader:
        return self.root.spark.read.option("recursiveFileLookup", True)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's input file path as ``source_file``. Requires a file-based DataFrame."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def union_exports(*exports: DataFrame) -> DataFrame:
    """Union exports that have a ``run_date``, adding each one's argument index as ``export``.

    Together, the two ``SNAPSHOT_KEY`` columns identify a snapshot and define snapshot order.
    """
    indexed_dfs = [
        df.withColumn("export", F.lit(index)) for index, df in enumerate(exports)
    ]
    return reduce(DataFrame.unionByName, indexed_dfs)

"""Storage layout and table lineage of the lake."""

from collections.abc import Iterator, Mapping
from datetime import date
from itertools import groupby, islice

from pyspark.sql import SparkSession

from stratolake.layers.closing import OpenDays
from stratolake.sources.locations import Location
from stratolake.sources.partitioning import Partitioning
from stratolake.sources.scratch import create_scratch_folder
from stratolake.sources.snapshots import SnapshotStore
from stratolake.sources.table import Table, Tags

UPSTREAM_TABLES = {
    "bronze": "staging",
    "quarantine": "staging",
    "refused": "staging",
    "silver": "bronze",
    "gold": "silver",
    "bi": "gold",
    "city_summary": "gold",
    "weekly_rollup": "gold",
}
KEYED_LAYERS = ("bronze", "silver", "gold", "bi")
REPORTS = ("city_summary", "weekly_rollup")
LAYERS = ("staging", *KEYED_LAYERS, *REPORTS)
TABLES = (*LAYERS, "quarantine", "refused", "closings", "staged_files", "file_counts")
FOLDERS = ("raw", *TABLES)


class Lake:
    """The snapshot folders and tables of one deployment.

    Each of ``FOLDERS`` is located under ``root`` unless overridden in ``paths``. New bronze, silver
    and gold tables are partitioned by ``period``, which defaults to the session configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str | None = None,
        paths: Mapping[str, str] | None = None,
    ):
        paths = paths or {}
        if unknown_folders := paths.keys() - set(FOLDERS):
            raise ValueError(
                f"unknown folders {sorted(unknown_folders)}; choose from {FOLDERS}"
            )
        locations = {
            name: Location(spark, paths.get(name, f"{root}/{name}")) for name in FOLDERS
        }
        partitioning = (
            Partitioning("timestamp", period)
            if period
            else Partitioning.for_readings(spark)
        )

        self.spark = spark
        self.snapshots = SnapshotStore(locations["raw"])
        self.file_counts = Table(locations["file_counts"])
        self.staging = Table(locations["staging"])
        self.staged_files = Table(locations["staged_files"])
        self.quarantine = Table(locations["quarantine"])
        self.refused = Table(locations["refused"])
        self.closings = Table(locations["closings"])
        self.bronze = Table(locations["bronze"], partitioning.for_copies())
        self.silver = Table(locations["silver"], partitioning)
        self.gold = Table(locations["gold"], partitioning.for_daily_rows())
        # Every run rewrites all BI rows, so daily partitions would only produce more files.
        self.bi = Table(locations["bi"], Partitioning("reporting_day", "year"))
        self.city_summary = Table(locations["city_summary"])
        self.weekly_rollup = Table(locations["weekly_rollup"])

    def table(self, name: str) -> Table:
        """Look up a table by name."""
        return getattr(self, name)

    def past_tags(self, name: str) -> Iterator[Tags]:
        """Iterate over the tags of each version of table ``name``, newest first."""
        table = self.table(name)
        return (
            table.past_version(number).tags
            for number in range(table.version().number, 0, -1)
        )

    def run_dates(self, name: str, limit: int) -> list[date]:
        """Return the last ``limit`` snapshot dates loaded into staging or bronze, in load order."""
        dates = (
            tags["run_date"] for tags in self.past_tags(name) if "run_date" in tags
        )
        return [date.fromisoformat(day) for day, _ in islice(groupby(dates), limit)][
            ::-1
        ]

    def open_days(self) -> OpenDays:
        """Return the reporting days that are still open to updates."""
        first_open_day = self.closings.version().tags.get("first_open_day")
        return OpenDays(date.fromisoformat(first_open_day) if first_open_day else None)

    def revision(self, name: str) -> int:
        """Return the latest version of table ``name`` that affects its downstream tables."""
        version = self.table(name).version()
        return version.tags.get("revision", version.number)

    def lineage(self, name: str, snapshot_only: bool = False) -> Tags:
        """Return lineage tags for a write that syncs table ``name`` with its upstream table.

        ``snapshot_only`` records that the write changes only data affected by the staged snapshot.
        """
        tags = {"input_version": self.revision(UPSTREAM_TABLES[name])}
        if not snapshot_only:
            return tags
        staging_version = self.staging.version()
        scope_tags = {
            "scope": staging_version.number,
            "run_date": staging_version.tags["run_date"],
        }
        return tags | scope_tags | {"follows": self.revision(name)}

    def present_lineage(self, name: str) -> Tags:
        """Return lineage tags for a write that leaves table ``name`` at its current input version."""
        return {
            "input_version": self.table(name).version().tags.get("input_version", 0)
        }

    def is_behind(self, name: str) -> bool:
        """Return whether the upstream table has changed since table ``name`` was last synced."""
        return self.lineage(name) != self.present_lineage(name)

    def lacks_only_the_snapshot(self, name: str) -> bool:
        """Return whether the staged snapshot covers all changes not yet applied to table ``name``.

        This is false on an initial load or after an abandoned run.
        """
        upstream_tags = self.table(UPSTREAM_TABLES[name]).version().tags
        return (
            self.table(name).exists()
            and upstream_tags.get("scope") == self.staging.version().number
            and upstream_tags.get("follows")
            == self.present_lineage(name)["input_version"]
        )


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake for trial runs, scoped to the Spark application's lifetime."""
    return Lake(spark, create_scratch_folder(spark, "lake").path)

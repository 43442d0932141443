import json
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from stratolake.quality.inventory import build_inventory
from stratolake.sources import table as table_module
from stratolake.sources.days import collect_distinct_days, is_on_days
from stratolake.sources.partitioning import Partitioning
from stratolake.sources.schemas import (
    DATED_READINGS_SCHEMA,
    SET_ASIDE_COLUMN,
    SchemaMismatchError,
)
from stratolake.sources.scratch import create_scratch_folder
from stratolake.sources.snapshots import MissingSnapshotError, SnapshotStore
from stratolake.sources.table import Table, WriteCounts
from tests.support import (
    assert_same_rows,
    make_df,
    make_reading,
    settings,
    collect_values,
)

JANUARY = date(2024, 1, 31)
MARCH = date(2024, 3, 1)


@pytest.fixture
def days(spark):
    return lambda *rows: make_df(spark, rows, "day date, value int")


@pytest.fixture
def table(folder, days) -> Table:
    monthly_table = Table(folder / "table", Partitioning("day", "month"))
    monthly_table.overwrite(days((JANUARY, 1), (MARCH, 2), (None, 3)))
    return monthly_table


def read_stored_values(table: Table) -> list[int]:
    return sorted(collect_values(Table(table.location).read(), "value"))


def test_reading_missing_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        Table(folder / "nothing").read()


def test_resolves_latest_version(folder, tmp_path):
    (tmp_path / "versions").mkdir()
    for version in range(1, 40):
        (tmp_path / "versions" / str(version)).write_text(
            json.dumps({"number": version})
        )
        assert Table(folder).version().number == version


def test_empty_table_preserves_schema(folder, days):
    table = Table(folder / "empty", Partitioning("day"))
    assert table.overwrite(days()) == WriteCounts(0, 0)
    assert table.read().dtypes == days().dtypes
    assert table.read().count() == 0


def test_update_rewrites_only_affected_partitions(table, days):
    files_before = set(table.read().inputFiles())
    new_df = days((date(2024, 3, 20), 4), (None, 5))
    counts = table.update(
        new_df,
        lambda target, source: target.union(source),
        collect_distinct_days(new_df, "day"),
    )
    assert counts.rows_written == 4
    assert read_stored_values(table) == [1, 2, 3, 4, 5]
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "2024-01-01" in unchanged_file


@pytest.mark.parametrize("period", ["day", "month", "year"])
def test_partition_pruning_handles_extreme_dates(folder, days, period):
    table = Table(folder / "table", Partitioning("day", period))
    table.overwrite(
        days((date.min, 1), (date(1969, 12, 31), 2), (date.max, 3), (MARCH, 4))
    )
    selected_days = collect_distinct_days(table.read().filter("value < 4"), "day")
    assert sorted(collect_values(table.read(selected_days), "value")) == [1, 2, 3]
    assert sorted(collect_values(table.read_from(-1), "value")) == [2, 3, 4]


@pytest.mark.parametrize(
    "wanted", [set(), {None}, {-1, 0, 5, None}, set(range(-50, 50, 2))]
)
def test_day_filter_has_microsecond_precision(spark, wanted):
    boundaries = (timedelta(0), timedelta(days=1, microseconds=-1))
    epoch = datetime(1970, 1, 1)
    rows = [
        (day, epoch + timedelta(days=day) + offset)
        for day in range(-9, 9)
        for offset in boundaries
    ]
    timestamps_df = make_df(
        spark, [*rows, (None, None)], "day int, moment timestamp_ntz"
    )
    for day, is_selected in collect_values(
        timestamps_df, "day", is_on_days("moment", wanted)
    ):
        assert is_selected is (day in wanted)


def test_duplicate_rows_are_distributed_across_writers(spark, folder):
    duplicates_df = spark.range(0, 16_000, numPartitions=16).select(
        F.lit(MARCH).alias("day")
    )
    table = Table(folder / "flooded", Partitioning("day", writers=16))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert table.overwrite(duplicates_df) == WriteCounts(16_000, 0)
    assert len(table.read().inputFiles()) >= 4


def test_reads_have_snapshot_isolation(table, days):
    snapshot_df = table.read()
    Table(table.location).overwrite(days((MARCH, 9)))
    assert sorted(collect_values(snapshot_df, "value")) == [1, 2, 3]
    assert collect_values(table.read(), "value") == [9]


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(F.col("value") < 3, F.col("value")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(table.read().withColumn("value", failing_expr))
    assert read_stored_values(table) == [1, 2, 3]


def test_update_fails_on_concurrent_commit(table, days):
    def merge_with_concurrent_write(target, source):
        Table(table.location).overwrite(days((MARCH, 7)))
        return source

    with pytest.raises(FileExistsError):
        table.update(days((MARCH, 8)), merge_with_concurrent_write)
    assert read_stored_values(table) == [7]


def test_schema_changes_only_when_allowed(table):
    cast_df = table.read().withColumn("value", F.col("value").cast("string"))
    for df in (
        cast_df,
        table.read().withColumn("extra", F.lit(1)),
        table.read().drop("value"),
    ):
        with pytest.raises(SchemaMismatchError):
            table.overwrite(df)
    table.overwrite(cast_df, allow_schema_change=True)
    assert read_stored_values(table) == ["1", "2", "3"]


def test_quarantined_rows_accumulate_separately_from_table_data(table, days):
    for value in (10, 20):
        df = days((MARCH, value), (MARCH, -value)).withColumn(
            SET_ASIDE_COLUMN, F.col("value") < 0
        )
        assert table.append(df) == WriteCounts(1, 1)
    assert read_stored_values(table) == [1, 2, 3, 10, 20]
    assert sorted(collect_values(table.read_set_aside(), "value")) == [-20, -10]


def test_append_compacts_fragmented_partition(table, days, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PARTITION", 3)
    for value in (4, 5, 6):
        table.append(days((MARCH, value)))
    assert read_stored_values(table) == [1, 2, 3, 4, 5, 6]
    assert len(table.read().inputFiles()) == 3
    obsolete = table.obsolete_folders()
    assert len(obsolete) == 3
    assert all(path.endswith("2024-03-01") and Path(path).exists() for path in obsolete)


def test_inventory_counts_files_and_finds_missing_dates(spark, folder):
    snapshots = SnapshotStore(folder / "2020-02-02" / "raw")
    first_rows = [
        make_reading(1, "Perth", "2025-01-07 10:00"),
        make_reading(2, None, None),
    ]
    snapshots.publish(
        make_df(spark, first_rows * 2).repartitionByRange(2, "id"), date(2025, 1, 8)
    )
    later_rows = [make_reading(3, "Perth", None, run_date=date(2025, 1, 10))]
    snapshots.publish_by_date(make_df(spark, later_rows, DATED_READINGS_SCHEMA))
    (snapshots.root / "notes").make_folder()

    file_counts = Table(folder / "files")
    timestamp = first_rows[0]["timestamp"]
    assert_same_rows(
        build_inventory(snapshots, file_counts),
        [
            (date(2025, 1, 8), False, 4, 2, 2, timestamp, timestamp),
            (date(2025, 1, 9), True, 0, 0, 0, None, None),
            (date(2025, 1, 10), False, 1, 1, 1, None, None),
        ],
    )
    assert sorted(collect_values(file_counts.read(), "row_count")) == [1, 2, 2]
    with pytest.raises(MissingSnapshotError):
        snapshots.read(date(2025, 1, 9))
    with pytest.raises(FileExistsError):
        snapshots.publish(make_df(spark, first_rows), date(2025, 1, 8))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")

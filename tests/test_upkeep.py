"""Tests for lake maintenance: exports, restatement previews, repairs and closing days."""

from dataclasses import replace
from datetime import date
from unicodedata import normalize

import pyarrow.parquet as pq
import pytest

from stratolake.layers import sql as layers_sql
from stratolake.plans import queries
from stratolake.plans.daily import run_daily_job
from stratolake.plans.drill import simulate_crash_during_write
from stratolake.plans.export import EXPORTED_TABLES, export_dashboard, export_path
from stratolake.plans.lake import LAYERS, Lake
from stratolake.plans.preview import Preview
from stratolake.plans.repair import repair_lake
from stratolake.plans.retention import close_days_before
from stratolake.plans.run import Run
from stratolake.plans.sql import BRONZE_MERGE
from stratolake.sources.schemas import READINGS_SCHEMA
from tests.support import (
    DataFolder,
    make_arrow_table,
    assert_same_rows,
    list_files_by_partition,
    make_df,
    grouped,
    make_reading,
)

FIRST, SECOND, THIRD = (Run(date(2025, 1, day)).pinned() for day in (6, 7, 8))


def load(lake: Lake, config: Run, *rows: dict, **options) -> list:
    lake.snapshots.publish(make_df(lake.spark, rows), config.run_date)
    return run_daily_job(lake, config, **options)


def test_external_parquet_reader_sees_only_latest_export_for_date(lake, tmp_path):
    root = str(tmp_path / "exports")
    load(lake, FIRST, make_reading(1, "Perth", "2025-01-04 03:00"), export_root=root)
    lake.bi.overwrite(lake.bi.read().limit(0))
    export_dashboard(lake, root, FIRST.run_date)
    for name in EXPORTED_TABLES:
        exported = pq.read_table(export_path(root, FIRST.run_date, name))
        assert exported.schema.names == lake.table(name).read().columns
        assert_same_rows(exported.to_pylist(), lake.table(name).read())


def test_restatements_are_computed_against_published_gold(spark, lake):
    load(lake, FIRST, make_reading(1, "Perth", "2025-01-04 03:30", temperature=10.0))
    load(lake, SECOND, make_reading(2, "Perth", "2025-01-04 03:10", temperature=20.0))
    incoming_rows = [make_reading(3, "Perth", "2025-01-04 05:00", temperature=30.0)]
    lake.snapshots.publish(make_df(spark, incoming_rows), THIRD.run_date)
    assert_same_rows(
        Preview.of_snapshot(lake, THIRD).restatements(),
        [("Perth", "AU", date(2025, 1, 4), "changed", 15.0, 20.0, 2, 3)],
    )
    run_daily_job(lake, replace(THIRD, incremental=True))
    assert_same_rows(
        lake.gold.read().select("avg_temperature", "total_readings"), [(20.0, 3)]
    )


def test_city_name_repair_reapplies_time_zone_and_hourly_deduplication(lake):
    load(
        lake,
        FIRST,
        make_reading(1, "Perth", "2025-01-01 03:00"),
        make_reading(2, "Perth", "2025-01-03 21:30"),
        make_reading(3, " PERTH", "2025-01-03 21:10", temperature=30.0),
        make_reading(4, " ", "2025-01-02 03:00"),
    )
    files_before = list_files_by_partition(lake.bronze)
    assert repair_lake(lake, THIRD)[0].details == {"rows_respelt": 1}
    assert [
        day
        for day, files in list_files_by_partition(lake.bronze).items()
        if files != files_before[day]
    ] == ["2025-01-03"]
    expected = [("Perth", 1, 20.0), (" ", 2, 20.0), ("Perth", 3, 30.0)]
    rebuilt_df = lake.bi.read().selectExpr(
        "city", "day(reporting_day)", "avg_temperature"
    )
    assert_same_rows(rebuilt_df, expected)

    repaired_dfs = [lake.table(name).read() for name in LAYERS]
    assert repair_lake(lake, THIRD)[0].details == {"rows_respelt": 0}
    for name, df in zip(LAYERS, repaired_dfs):
        assert_same_rows(lake.table(name).read(), df)


def test_repaired_lake_matches_initial_load_with_canonical_city_names(
    spark, awkward, tmp_path
):
    def normalise_city_name(row: dict) -> str:
        return " ".join(normalize("NFKC", row["city"] or "").lower().split())

    bronze = awkward.rows(BRONZE_MERGE)
    for name, rows in grouped(bronze, normalise_city_name).items():
        spellings = [row["city"] for row in rows]
        canonical = name and max(sorted(set(spellings)), key=spellings.count)
        for row in rows:
            row["city"] = canonical or row["city"]
    pq.write_table(
        make_arrow_table(bronze, READINGS_SCHEMA), tmp_path / "raw_readings.parquet"
    )
    expected = DataFolder(tmp_path).rows(
        layers_sql.gold(layers_sql.INITIAL_SILVER, "2025-01-08")
    )
    assert_same_rows(queries.lake_repair(spark, awkward.path), expected)


def test_closing_days_fails_when_last_run_is_incomplete(spark, lake):
    lake.snapshots.publish(
        make_df(spark, [make_reading(1, "Perth", "2024-01-01")]), FIRST.run_date
    )
    simulate_crash_during_write(lake, FIRST, "silver")
    with pytest.raises(RuntimeError, match="finish the last run"):
        close_days_before(lake, date(2024, 7, 1))

from dataclasses import replace
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratolake.layers.bronze import to_bronze
from stratolake.layers.conform import conform_schema
from stratolake.layers.gold import to_gold
from stratolake.layers.silver import to_silver
from stratolake.operators.merge import MergeConflictError
from stratolake.plans import queries
from stratolake.plans.adoption import import_layer
from stratolake.plans.backfill import backfill
from stratolake.plans.daily import run_daily_job
from stratolake.plans.drill import simulate_crash_during_write
from stratolake.plans.lake import KEYED_LAYERS, LAYERS, Lake
from stratolake.plans.run import Run, today_in_utc
from stratolake.plans.sql import build_run_ctes
from stratolake.plans.stages import (
    run_bi,
    run_bronze,
    run_gold,
    run_silver,
    run_staging,
)
from stratolake.sources.schemas import (
    READING_COLUMNS,
    READINGS_SCHEMA,
    SchemaMismatchError,
)
from stratolake.sources.snapshots import MissingSnapshotError
from tests.support import (
    DataFolder,
    make_arrow_table,
    assert_same_rows,
    list_files_by_partition,
    make_df,
    make_reading,
    collect_values,
)

FIRST, SECOND, THIRD = (Run(date(2025, 1, day)).pinned() for day in (6, 7, 9))

EXPORTS = {
    FIRST.run_date: [
        make_reading(1, "Sydney", "2025-01-04 01:30"),
        make_reading(2, "Adelaide", "2024-07-31 20:45"),
        make_reading(3, "Perth", "2025-01-04 03:00"),
        make_reading(4, None, "2025-01-04 03:00"),
        make_reading(5, "Brisbane", "2025-01-02 03:00"),
        make_reading(6, "Melbourne", "2024-03-15 03:00"),
    ],
    SECOND.run_date: [
        make_reading(7, "Sydney", "2025-01-04 01:10", temperature=30.0),
        make_reading(8, "Adelaide", "2024-07-31 20:15", country="NZ"),
        make_reading(3, "Perth", "2025-01-04 03:00", temperature=21.0),
        make_reading(9, "Perth", "2025-01-04 03:00", temperature=22.0),
        make_reading(5, "Brisbane", "2025-01-02 03:00", temperature=-999.0),
        make_reading(10, "Sydney", None),
    ],
    THIRD.run_date: [make_reading(11, "Sydney", "2025-01-08 01:00")],
}


def write_exports(lake: Lake) -> Lake:
    for run_date, rows in EXPORTS.items():
        lake.snapshots.publish(make_df(lake.spark, rows).coalesce(1), run_date)
    return lake


def get_stage_names(reports) -> list[str]:
    return [report.stage for report in reports]


def versions(lake: Lake) -> list[int]:
    return [lake.table(name).version().number for name in LAYERS]


@pytest.fixture
def loaded(lake) -> Lake:
    run_daily_job(write_exports(lake), FIRST)
    return lake


def test_run_config_defaults_to_current_date_and_time():
    assert Run().run_date == today_in_utc()
    assert datetime.now(timezone.utc).replace(tzinfo=None) <= Run(FIRST.run_date).clock
    assert FIRST.clock == datetime(2025, 1, 6)


def test_each_stage_reports_row_counts(lake):
    reports = run_daily_job(write_exports(lake), FIRST)
    assert [(report.stage, report.rows_written) for report in reports] == [
        (n, 6) for n in LAYERS
    ]
    assert reports[0].details == {"rows_read": 6, "files": 1}
    ((source_file, row_count),) = collect_values(
        lake.staged_files.read(), "source_file", "row_count"
    )
    assert "/2025-01-06/" in source_file
    assert row_count == 6


def test_staging_records_row_count_per_file_for_many_files(lake, tmp_path):
    folder = tmp_path / "lake" / "raw" / "2025-01-06"
    folder.mkdir(parents=True)
    row_counts = {f"export-{i}.parquet": 1 + i % 3 for i in range(500)}
    for file_name, row_count in row_counts.items():
        pq.write_table(
            make_arrow_table(
                [make_reading(1, "Perth", None)] * row_count, READINGS_SCHEMA
            ),
            folder / file_name,
        )
    assert run_staging(lake, FIRST).details == {
        "rows_read": sum(row_counts.values()),
        "files": 500,
    }
    file_name = F.substring_index("source_file", "/", -1)
    assert (
        dict(collect_values(lake.staged_files.read(), file_name, "row_count"))
        == row_counts
    )


def test_rerun_and_missing_snapshot_leave_tables_unchanged(loaded):
    assert run_daily_job(loaded, FIRST) == []
    with pytest.raises(MissingSnapshotError):
        run_daily_job(loaded, Run(date(2025, 1, 8)))
    assert versions(loaded) == [1] * 7


def test_merge_conflict_raises_in_strict_mode_and_is_otherwise_set_aside(loaded):
    with pytest.raises(MergeConflictError):
        run_daily_job(loaded, replace(SECOND, strict=True))
    assert versions(loaded) == [2, 1, 1, 1, 1, 1, 1]

    assert run_daily_job(loaded, SECOND)[0].rows_set_aside == 2
    assert collect_values(
        loaded.bronze.read().filter("city = 'Perth'"), "temperature"
    ) == [20.0]
    assert sorted(collect_values(loaded.bronze.read_set_aside(), "temperature")) == [
        21.0,
        22.0,
    ]


def test_strict_gold_and_bi_stages_raise_on_conflict_without_committing(spark, lake):
    same_city_name_rows = [
        make_reading(1, "Perth", "2025-01-04 03:00"),
        make_reading(2, "Perth", "2025-01-04 04:00", country="GB"),
    ]
    run_bronze(lake, FIRST, make_df(spark, same_city_name_rows))
    run_silver(lake, FIRST)
    for stage, table in ((run_gold, lake.gold), (run_bi, lake.bi)):
        assert stage(lake, replace(FIRST, strict=True)).rows_written == 2
        with pytest.raises(MergeConflictError):
            stage(lake, replace(SECOND, strict=True))
        assert table.version().number == 1
        assert stage(lake, SECOND).rows_set_aside == 2
        assert collect_values(table.read(), "aggregated_at") == [FIRST.clock] * 2


def test_restart_after_crash_matches_uninterrupted_run(spark, tmp_path, loaded):
    run_daily_job(loaded, SECOND)

    root = str(tmp_path / "stopped")
    crashed_lake = write_exports(Lake(spark, root))
    run_daily_job(crashed_lake, FIRST)
    simulate_crash_during_write(crashed_lake, SECOND, "gold")
    assert versions(crashed_lake) == [2, 2, 2, 1, 1, 1, 1]
    assert crashed_lake.gold.obsolete_folders()
    assert set(collect_values(crashed_lake.gold.read(), "aggregated_at")) == {
        FIRST.clock
    }

    simulate_crash_during_write(Lake(spark, root), SECOND, "bi")
    assert versions(crashed_lake) == [2, 2, 2, 2, 1, 2, 2]
    assert get_stage_names(run_daily_job(Lake(spark, root), SECOND)) == ["bi"]
    for name in LAYERS[1:]:
        assert_same_rows(crashed_lake.table(name).read(), loaded.table(name).read())


def test_imported_layers_match_source_lake_after_next_run(spark, tmp_path, loaded):
    target_lake = write_exports(Lake(spark, str(tmp_path / "adopting")))
    with pytest.raises(SchemaMismatchError):
        import_layer(target_lake, "bronze", loaded.silver.read())
    for name in KEYED_LAYERS:
        df = loaded.table(name).read()
        ntz_columns = [
            column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        tz_aware_columns = {
            column: F.expr(f"timestamp({column} || 'Z')") for column in ntz_columns
        }
        import_layer(
            target_lake,
            name,
            df.withColumns(tz_aware_columns).select(sorted(df.columns)),
        )
    with pytest.raises(FileExistsError):
        import_layer(target_lake, "gold", loaded.gold.read())

    for lake in (target_lake, loaded):
        run_daily_job(lake, SECOND)
    for name in LAYERS[1:]:
        assert_same_rows(target_lake.table(name).read(), loaded.table(name).read())


def assert_matches_full_rebuild(lake: Lake) -> None:
    silver_df = to_silver(lake.bronze.read(), FIRST.clock)
    gold_df = to_gold(silver_df, FIRST.clock).drop("aggregated_at")
    assert_same_rows(
        lake.silver.read().drop("processed_at"), silver_df.drop("processed_at")
    )
    assert_same_rows(lake.gold.read().drop("aggregated_at"), gold_df)
    assert_same_rows(lake.bi.read().select(gold_df.columns), gold_df)


def test_incremental_run_does_not_rewrite_unaffected_partitions(loaded):
    files_before = {
        name: set(loaded.table(name).read().inputFiles()) for name in LAYERS[1:4]
    }
    run_daily_job(loaded, replace(SECOND, incremental=True))
    assert_matches_full_rebuild(loaded)
    for name, files in files_before.items():
        (unchanged_file,) = files & set(loaded.table(name).read().inputFiles())
        assert "=2024-03-" in unchanged_file


def test_late_arriving_reading_rewrites_only_its_partition(spark, lake):
    initial_rows = [
        make_reading(day, "Perth", f"2025-01-0{day} 03:30") for day in range(1, 6)
    ]
    late_rows = [make_reading(9, "Perth", "2025-01-03 03:10", temperature=30.0)]
    file_listings = []
    for run, rows in ((FIRST, initial_rows), (SECOND, late_rows)):
        lake.snapshots.publish(make_df(spark, rows), run.run_date)
        run_daily_job(lake, replace(run, incremental=True))
        file_listings.append(
            [
                list_files_by_partition(lake.table(name))
                for name in ("bronze", "silver", "gold")
            ]
        )
    for before, after in zip(*file_listings):
        assert len(before) == 5
        assert [day for day in after if after[day] != before[day]] == ["2025-01-03"]


def test_incremental_run_catches_up_after_crashed_run(loaded):
    simulate_crash_during_write(loaded, replace(SECOND, incremental=True), "silver")
    run_daily_job(loaded, replace(THIRD, incremental=True))
    assert_matches_full_rebuild(loaded)


def test_backfill_skips_and_reports_missing_dates(loaded):
    result = backfill(loaded, SECOND.run_date, date(2025, 1, 10))
    assert result.loaded_dates == [SECOND.run_date, THIRD.run_date]
    assert result.missing_dates == [date(2025, 1, 8), date(2025, 1, 10)]
    assert versions(loaded) == [3, 3, 3, 3, 3, 2, 2]
    assert set(collect_values(loaded.weekly_rollup.read(), "generated_at")) == {
        THIRD.clock
    }
    with pytest.raises(ValueError, match="lies after"):
        backfill(loaded, THIRD.run_date, SECOND.run_date)


def test_backfill_loads_staged_date_missing_from_bronze(loaded):
    simulate_crash_during_write(loaded, SECOND, "bronze")
    run_daily_job(loaded, THIRD)
    result = backfill(loaded, SECOND.run_date, THIRD.run_date)
    assert result.loaded_dates == [SECOND.run_date, THIRD.run_date]
    assert 30.0 in collect_values(loaded.gold.read(), "max_temperature")


def test_resumed_backfill_skips_already_loaded_dates(loaded):
    simulate_crash_during_write(loaded, SECOND, "bronze")
    assert backfill(loaded, FIRST.run_date, SECOND.run_date).loaded_dates == [
        SECOND.run_date
    ]
    assert versions(loaded) == [2] * 7


def test_backfill_matches_daily_runs_for_stored_and_conflicting_rows(spark, tmp_path):
    rows_by_run_date = {
        FIRST.run_date: [
            *EXPORTS[FIRST.run_date],
            make_reading(20, "Melbourne", "2024-03-15 04:00", country="US"),
            make_reading(21, None, "2024-05-05 05:00"),
            make_reading(22, "Perth", "2024-09-30 23:00"),
        ],
        date(2025, 1, 7): EXPORTS[SECOND.run_date],
        date(2025, 1, 8): [make_reading(23, "Sydney", "2025-01-07 03:30")],
        date(2025, 1, 9): [
            make_reading(24, "Perth", "2024-10-01 02:00", country="GB"),
            make_reading(25, "Adelaide", "2024-07-31 20:05"),
        ],
    }
    lake = Lake(spark, str(tmp_path / "lake"))
    for run_date, rows in rows_by_run_date.items():
        lake.snapshots.publish(make_df(spark, rows).coalesce(1), run_date)
        pq.write_table(
            make_arrow_table(rows, READINGS_SCHEMA),
            tmp_path / f"day_{run_date.day}.parquet",
        )

    backfill(lake, min(rows_by_run_date), max(rows_by_run_date))
    run_ctes = build_run_ctes(
        [(f"day_{day.day}", str(day)) for day in rows_by_run_date]
    )
    for name in KEYED_LAYERS:
        expected = DataFolder(tmp_path).rows(f"{run_ctes} FROM {name}_4")
        assert_same_rows(lake.table(name).read(), expected)
        conflicts_sql = " UNION ALL ".join(
            f"""(FROM {name}_source_{run} SEMI JOIN {name}_{run - 1} USING (surrogate_key)
            QUALIFY count(*) OVER (PARTITION BY surrogate_key) > 1)"""
            for run in (2, 3, 4)
        )
        expected_conflicts = DataFolder(tmp_path).rows(f"{run_ctes} {conflicts_sql}")
        assert_same_rows(lake.table(name).read_set_aside(), expected_conflicts)
    assert backfill(lake, min(rows_by_run_date), max(rows_by_run_date)).stages == []


def test_backfill_query_matches_sequential_daily_runs(spark, awkward):
    run_dates = {row["run_date"] for row in awkward.rows("FROM backlog_readings")}
    runs = [("raw_readings", "2025-01-06")]
    runs += [
        (f"(FROM backlog_readings WHERE run_date = '{day}')", day)
        for day in sorted(run_dates)
    ]
    expected = awkward.rows(f"{build_run_ctes(runs)} FROM gold_{len(runs)}")
    assert_same_rows(queries.backfill_run_dates(spark, awkward.path), expected)


@pytest.mark.parametrize(
    ("query", "run_date", "source"),
    [
        (
            queries.staging_load,
            "2025-01-11",
            "SELECT * EXCLUDE (run_date) FROM backlog_readings WHERE run_date = '2025-01-11'",
        ),
        (queries.staging_schema_change, "2025-01-13", "FROM reshaped_readings"),
    ],
)
def test_staging_contains_only_latest_snapshot(spark, awkward, query, run_date, source):
    staged_df = query(spark, awkward.path)
    expected = awkward.table(source)
    audit_columns = ["loaded_at", "source_file", "run_date", "load_status"]
    assert staged_df.columns == expected.schema.names + audit_columns
    assert (
        staged_df.drop(*audit_columns).toArrow().schema.types == expected.schema.types
    )
    assert_same_rows(staged_df.drop(*audit_columns), expected.to_pylist())
    audit_df = staged_df.withColumn(
        "source_file", F.col("source_file").contains(f"/{run_date}/")
    )
    loaded_at = datetime.fromisoformat(run_date)
    assert set(collect_values(audit_df, *audit_columns)) == {
        (loaded_at, True, run_date, "loaded")
    }


def test_snapshot_scan_reads_all_rows_from_dated_folders(spark, awkward):
    backlog_rows = awkward.rows("FROM backlog_readings")
    assert_same_rows(
        queries.snapshot_scan(spark, awkward.path).drop("source_file"), backlog_rows
    )
    file_counts_df = queries.source_file_breakdown(spark, awkward.path)
    assert sum(collect_values(file_counts_df, "row_count")) == len(backlog_rows)
    for source_file, row_count in collect_values(
        file_counts_df, "source_file", "row_count"
    ):
        assert pq.read_metadata(source_file.removeprefix("file:")).num_rows == row_count


def test_bronze_quarantines_uncastable_rows_exactly_once(spark, lake):
    df = make_df(
        spark,
        [
            make_reading(1, "Perth", "2025-01-05"),
            make_reading(2, "Perth", "2025-01-06"),
        ],
    )
    drifted_df = df.withColumns(
        {
            "pressure": F.expr("if(id = 1, ' +1013.5 ', '1013 hPa')"),
            "wind.gust": F.lit(9.0),
        }
    )
    lake.snapshots.publish(drifted_df, FIRST.run_date)
    run_staging(lake, FIRST)
    assert run_bronze(lake, FIRST).details == {
        "added_columns": ["wind.gust"],
        "retyped_columns": {"pressure": "string"},
        "rows_quarantined": 1,
    }
    run_bronze(lake, FIRST)
    assert collect_values(lake.bronze.read(), "pressure") == [1013.5]
    ((reason, source_row),) = collect_values(
        lake.quarantine.read(), "quarantine_reason", "source_row"
    )
    assert reason == "pressure is not a number"
    assert '"pressure":"1013 hPa"' in source_row


def test_conform_schema_rejects_missing_and_incompatible_columns(spark):
    df = make_df(spark, [])
    for snapshot_df in (df.drop("humidity"), df.withColumn("timestamp", F.lit("noon"))):
        with pytest.raises(SchemaMismatchError):
            conform_schema(snapshot_df)


def test_tz_aware_and_ntz_timestamps_produce_same_bronze_row(spark):
    ntz_df = make_df(
        spark, [make_reading(1, "Perth", "2024-04-06 15:30:00.25")]
    ).select(*READING_COLUMNS)
    tz_aware_df = ntz_df.withColumn(
        "timestamp", F.lit("2024-04-06T15:30:00.25Z").cast("timestamp")
    )
    assert_same_rows(
        to_bronze(conform_schema(tz_aware_df).readings, FIRST.clock),
        to_bronze(ntz_df, FIRST.clock),
    )

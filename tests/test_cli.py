import re
from datetime import date, datetime

from stratolake.catalog import get_named_queries
from stratolake.cli import main
from stratolake.plans.lake import LAYERS, Lake
from stratolake.plans.run import Run, today_in_utc
from stratolake.sources.table import Table
from tests.support import make_df, make_reading, collect_values


def test_stage_pipeline_and_maintenance_commands(spark, tmp_path, capsys):
    root = str(tmp_path / "lake")
    landing = str(tmp_path / "landing")
    lake = Lake(spark, root, paths={"raw": landing})
    df = make_df(
        spark,
        [
            make_reading(1, "Perth", "2025-01-04 03:00"),
            make_reading(2, "Nowhere", None),
        ],
    )
    df.write.parquet(f"{landing}/{today_in_utc()}/export.parquet")
    lake.snapshots.publish(df, date(2025, 1, 7))
    path_args = ["--path", "raw", landing]

    for stage in ("staging", "bronze", "silver", "gold", "bi", "reports"):
        main([stage, root, *path_args])
    assert [lake.table(name).read().count() for name in LAYERS] == [2] * 7

    main(["daily", root, "2025-01-07", "--incremental", *path_args])
    main(["backfill", root, "2025-01-07", "2025-01-08", *path_args])
    assert [lake.table(name).version().number for name in LAYERS] == [2] * 7

    main(["audit", root])
    failures = capsys.readouterr().out
    assert "Nowhere" in failures
    assert "Perth" not in failures
    main(["obsolete", root])
    assert all("/data/1-" in line for line in capsys.readouterr().out.split("\n")[:-1])


def test_load_times_export_close_and_repair_commands(spark, lake, tmp_path):
    root = str(tmp_path / "lake")
    export_dir = str(tmp_path / "exports")
    rows = [make_reading(n, "Perth", f"2025-01-0{n} 03:00") for n in (1, 2, 3)]
    rows.append(make_reading(4, "perth", "2025-01-04 03:00"))
    lake.snapshots.publish(make_df(spark, rows), date(2025, 1, 6))

    started_at = Run().clock
    main(["daily", root, "2025-01-06", "--export-to", export_dir])
    main(["load-times", root, "--output", str(tmp_path / "times")])
    load_times_df = spark.read.parquet(str(tmp_path / "times"))
    loaded_at = dict(
        collect_values(
            load_times_df.filter("run_date = '2025-01-06'"), "layer", "stamped_at"
        )
    )
    assert (
        started_at
        <= loaded_at["staging"]
        < loaded_at["gold"]
        < loaded_at["bi"]
        <= Run().clock
    )

    main(["close", root, "2025-01-02"])
    main(["repair", root, "--respell", "--clock", "2025-02-01T12:00"])
    main(["export", root, export_dir, "2025-02-01"])
    assert collect_values(lake.bronze.read(), "city") == ["Perth"] * 3
    old_df, new_df = (
        spark.read.parquet(f"{export_dir}/{day}/bi")
        for day in ("2025-01-06", "2025-02-01")
    )
    assert sorted(collect_values(old_df, "city")) == ["Perth"] * 3 + ["perth"]
    assert (
        collect_values(new_df, "city", "created_at")
        == [("Perth", datetime(2025, 2, 1, 12))] * 4
    )


def test_previews_predict_quarantined_rows_and_drift(spark, tmp_path):
    root = str(tmp_path / "lake")
    first_rows = [
        make_reading(1, "Perth", "2025-01-04 03:00"),
        make_reading(2, "Sydney", "2025-01-04 03:00"),
    ]
    second_rows = [
        first_rows[0],
        first_rows[0],
        {**first_rows[1], "temperature": -999.0},
    ]
    for day, rows in ((6, first_rows), (8, second_rows)):
        Lake(spark, root).snapshots.publish(make_df(spark, rows), date(2025, 1, day))

    def run_command(command: str, *args: str):
        main([command, root, *args, "--output", str(tmp_path / command)])
        return spark.read.parquet(str(tmp_path / command))

    assert collect_values(
        run_command("inventory").orderBy("run_date"), "row_count"
    ) == [2, 0, 3]
    main(["daily", root, "2025-01-06"])
    assert collect_values(run_command("conflicts", "2025-01-08"), "layer", "city") == [
        ("bronze", "Perth")
    ]
    expected_removals = [("Sydney", "removed")]
    assert (
        collect_values(run_command("restatements", "2025-01-08"), "city", "change_type")
        == expected_removals
    )

    main(["daily", root, "2025-01-08"])
    assert collect_values(run_command("table", "bronze", "--set-aside"), "city") == [
        "Perth",
        "Perth",
    ]
    assert (
        collect_values(run_command("drift"), "city", "change_type") == expected_removals
    )


def test_stream_processes_only_new_files_on_restart(spark, folder):
    input_dir = folder / "inbox"
    archive = str(folder / "archive")
    root = folder / "alerts"
    key_columns = "city string, country string, reporting_day date"
    temperature_columns = "max_temperature double, min_temperature double"
    archive_rows = [("Perth", "AU", date(2023, 1, 9), 40.0, 10.0)]
    make_df(spark, archive_rows, f"{key_columns}, {temperature_columns}").write.parquet(
        archive
    )

    for i, temperature in enumerate([41.0, 9.0]):
        rows = [make_reading(i, "Perth", "2025-01-04 03:00", temperature=temperature)]
        make_df(spark, rows).write.parquet(str(input_dir / str(i)))
        main(["stream", "record_alerts", str(input_dir), str(root), archive])
    alerts = Table(root / "record_alerts").read().orderBy("id")
    assert collect_values(alerts, "record_type") == ["high", "low"]


def test_obsolete_lists_only_superseded_table_writes(spark, folder, capsys):
    sessions = Table(folder / "sessions")
    for _ in range(2):
        sessions.overwrite(spark.range(1))
    (folder / "notes/data/2024/kind=draft").make_folder()
    main(["obsolete", str(folder)])
    (obsolete_path,) = capsys.readouterr().out.splitlines()
    assert obsolete_path.startswith(f"{sessions.location}/data/1-")


def test_queries_can_be_listed_and_run(spark, awkward, tmp_path, capsys):
    main(["queries"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(get_named_queries())

    output = str(tmp_path / "result")
    main(["query", "wind_rose", awkward.path, "--output", output])
    assert spark.read.parquet(output).count() > 0

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stratolake.sources.partitioning import Partitioning
from stratolake.sources.schemas import DATED_READINGS_SCHEMA, READINGS_SCHEMA
from stratolake.sources.table import Table
from stratolake.streaming import jobs
from stratolake.streaming.alerts import QualityAlerts, RecordAlerts
from stratolake.streaming.inbox import MicroBatch, FileStreamSource
from stratolake.streaming.layers import DailyGold, HourlySilver, LatestBronze
from stratolake.streaming.sessions import ReportingSessions
from tests.support import (
    assert_same_rows,
    list_files_by_partition,
    make_df,
    make_reading,
    collect_values,
)

at = datetime.fromisoformat


@pytest.fixture
def table(folder):
    return lambda name, column="timestamp": Table(
        folder / name, Partitioning(column, "day")
    )


@pytest.fixture
def deliver_twice(spark):
    """Send a batch to a sink twice, simulating a replay after a crash before the checkpoint commit."""

    def deliver(sink, batch_id: str, *rows: dict) -> None:
        for _ in range(2):
            sink(MicroBatch(make_df(spark, rows), batch_id))

    return deliver


def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, folder, table
):
    source = FileStreamSource(
        folder / "inbox", folder / "checkpoint", DATED_READINGS_SCHEMA
    )
    sink = LatestBronze(table("bronze"))

    def write_input(day: int, temperature: float) -> None:
        values = {"temperature": temperature, "run_date": date(2025, 1, day)}
        rows = [
            make_reading(1, "Perth", "2025-01-04", **values),
            make_reading(day, None, None, **values),
        ]
        make_df(spark, rows, DATED_READINGS_SCHEMA).write.parquet(
            str(source.folder / str(day))
        )

    def crash_after_writing(batch: MicroBatch) -> None:
        sink(batch)
        raise ConnectionError

    write_input(9, 25.0)
    with pytest.raises(StreamingQueryException):
        source.drain(crash_after_writing)
    write_input(8, 15.0)
    source.drain(LatestBronze(table("bronze")))
    assert collect_values(sink.bronze.read(), "temperature") == [25.0]
    assert sorted(collect_values(sink.bronze.read_set_aside(), "id")) == [8, 9]


def test_running_stream_processes_new_files(spark, folder, table):
    source = FileStreamSource(
        (folder / "inbox").make_folder(), folder / "checkpoint", READINGS_SCHEMA
    )
    sink = HourlySilver(table("silver"))
    stream = source.follow(sink, every="100 milliseconds")
    try:
        for i, timestamp in enumerate(["2025-01-04 01:30", "2025-01-04 01:10"]):
            make_df(spark, [make_reading(i, "Perth", timestamp)]).write.parquet(
                str(folder / "draft")
            )
            (folder / "draft").rename_to(source.folder / str(i))
            stream.processAllAvailable()
            assert collect_values(sink.silver.read(), "timestamp") == [at(timestamp)]
    finally:
        stream.stop()


def test_late_superseding_reading_moves_or_removes_gold_row(table, deliver_twice):
    sink = DailyGold(table("silver"), table("gold", "reporting_day"))
    columns = ("country", "reporting_day", "max_temperature", "total_readings")

    deliver_twice(
        sink, "a", make_reading(1, "Adelaide", "2024-07-01 20:45", temperature=30.0)
    )
    assert collect_values(sink.gold.read(), *columns) == [
        ("AU", date(2024, 7, 2), 30.0, 1)
    ]
    deliver_twice(
        sink, "b", make_reading(2, "Adelaide", "2024-07-01 20:15", country=None)
    )
    assert collect_values(sink.gold.read(), *columns) == [
        (None, date(2024, 7, 1), 20.0, 1)
    ]
    deliver_twice(
        sink, "c", make_reading(3, "Adelaide", "2024-07-01 20:00", humidity=101.0)
    )
    assert sink.gold.read().count() == 0


def test_batch_rewrites_only_partitions_with_superseded_rows(spark, folder):
    bronze_sink = jobs.bronze(folder / "latest")
    gold_sink = jobs.gold(folder / "daily")
    tables = (bronze_sink.bronze, gold_sink.silver, gold_sink.gold)

    def process_batch(batch_id: str, *rows: dict) -> list[dict]:
        batch_df = make_df(
            spark,
            [row | {"run_date": date(2025, 1, 8)} for row in rows],
            DATED_READINGS_SCHEMA,
        )
        for sink in (bronze_sink, gold_sink):
            sink(MicroBatch(batch_df, batch_id))
        return [list_files_by_partition(table) for table in tables]

    files_before = process_batch(
        "a", *(make_reading(10 + n, "Perth", f"2025-01-0{n} 03:30") for n in (1, 2, 3))
    )
    files_after = process_batch(
        "b",
        make_reading(1, "Perth", "2025-01-01 03:30", temperature=25.0),
        make_reading(22, "Perth", "2025-01-02 03:30", temperature=15.0),
        make_reading(23, "Perth", "2025-01-03 05:00"),
    )
    for old, new in zip(files_before, files_after):
        assert new["2025-01-01"] == old["2025-01-01"]
        assert not new["2025-01-02"] & old["2025-01-02"]
    for old, new in zip(files_before[:2], files_after[:2]):
        assert new["2025-01-03"] > old["2025-01-03"]
    gold_df = gold_sink.gold.read().orderBy("reporting_day")
    assert collect_values(gold_df, "avg_temperature", "total_readings") == [
        (20.0, 1),
        (15.0, 1),
        (20.0, 2),
    ]


def test_gold_recovers_from_crash_between_silver_and_gold_writes(spark, table):
    batches = [
        MicroBatch(make_df(spark, [make_reading(n, "Perth", f"2025-01-01 0{n}:00")]), n)
        for n in (1, 2)
    ]
    sink = DailyGold(table("silver"), table("gold", "reporting_day"))
    sink(batches[0])
    HourlySilver(sink.silver)(batches[1])
    sink(batches[1])
    assert collect_values(sink.gold.read(), "total_readings") == [2]


def test_old_session_partitions_are_pruned(spark, folder):
    sink = jobs.sessions(folder)
    rows = [
        make_reading(1, "Perth", "2024-06-01"),
        make_reading(2, "Perth", "2024-12-31 22:00"),
    ]
    sink(MicroBatch(make_df(spark, rows), "a"))
    # Corrupt the old file so that the next batch fails if it reads it.
    (old_file,) = list_files_by_partition(sink.sessions)["2024-06-01"]
    Path(old_file.removeprefix("file://")).write_text("not Parquet")

    sink(
        MicroBatch(make_df(spark, [make_reading(3, "Perth", "2025-01-01 02:00")]), "b")
    )
    recent_df = sink.sessions.read_from((date(2024, 7, 1) - date(1970, 1, 1)).days)
    assert_same_rows(
        recent_df, [("Perth", "AU", at("2024-12-31 22:00"), at("2025-01-01 02:00"), 2)]
    )


def test_late_valid_readings_retract_alerts_across_midnight(table, deliver_twice):
    sink = QualityAlerts(table("ledger"), table("alerts", "window_start"))
    wind_speeds = [-1.0, -1.0, 2.0, 2.0]
    rows = [
        make_reading(n, "Perth", "2025-01-01 01:00", wind_speed=speed)
        for n, speed in enumerate(wind_speeds)
    ]

    deliver_twice(sink, "a", *rows)
    assert (
        collect_values(sink.alerts.read(), "readings", "bad_readings") == [(4, 2)] * 6
    )
    deliver_twice(sink, "b", rows[0], make_reading(9, "Perth", "2025-01-01 03:59"))
    window_starts = sorted(collect_values(sink.alerts.read(), "window_start"))
    assert window_starts == [at("2024-12-31 20:00"), at("2024-12-31 21:00")]


def test_late_reading_merges_into_multi_day_session(table, deliver_twice):
    sink = ReportingSessions(table("ledger"), table("sessions", "session_end"))
    timestamps = [
        f"2025-01-0{day} {hour:02}:00" for day in (1, 2, 3) for hour in range(0, 24, 4)
    ]
    rows = [
        make_reading(n, "Perth", timestamp, country=None)
        for n, timestamp in enumerate(timestamps)
    ]

    deliver_twice(sink, "a", *rows[:15], *rows[16:])
    assert sorted(collect_values(sink.sessions.read(), "readings")) == [2, 15]
    deliver_twice(sink, "b", rows[15], rows[16])
    assert_same_rows(
        sink.sessions.read(),
        [("Perth", None, at(timestamps[0]), at(timestamps[-1]), 18)],
    )


@pytest.mark.parametrize(
    ("ledger", "sessions"), [("lost", "sessions"), ("ledger", "lost")]
)
def test_sessions_recover_when_either_table_write_is_lost(
    spark, table, ledger, sessions
):
    batch = MicroBatch(make_df(spark, [make_reading(1, "Perth", "2025-01-01")]), "a")
    ReportingSessions(table(ledger), table(sessions, "session_end"))(batch)
    restarted_sink = ReportingSessions(
        table("ledger"), table("sessions", "session_end")
    )
    restarted_sink(batch)
    assert collect_values(restarted_sink.sessions.read(), "readings") == [1]
    assert collect_values(restarted_sink.ledger.read(), "id") == [1]


def test_sessions_count_each_reading_once_after_checkpoint_loss(spark, folder, table):
    source = FileStreamSource(folder / "inbox", folder / "checkpoint", READINGS_SCHEMA)
    sink = ReportingSessions(table("ledger"), table("sessions", "session_end"))
    for i in range(2):
        df = make_df(spark, [make_reading(i, "Perth", f"2025-01-01 0{i}:00")])
        df.write.parquet(str(source.folder / str(i)))
        source.drain(sink)
        source.checkpoint.rename_to(folder / f"lost-{i}")
    assert collect_values(sink.sessions.read(), "readings") == [2]


def test_record_alerts_are_deduplicated(spark, table, deliver_twice):
    key_schema = "city string, country string, calendar_month int"
    schema = f"{key_schema}, record_high double, record_low double"
    sink = RecordAlerts(
        make_df(spark, [("Perth", "AU", 1, 40.0, None)], schema), table("alerts")
    )
    rows = [
        make_reading(n, "Perth", "2025-01-04", temperature=value)
        for n, value in enumerate([41.0, 40.0, -5.0])
    ]
    deliver_twice(sink, "a", *rows, rows[0])
    deliver_twice(sink, "b", rows[0])
    alerts = collect_values(sink.alerts.read(), "id", "record_type", "archive_record")
    assert alerts == [(0, "high", 40.0)]

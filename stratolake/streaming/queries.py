"""Named queries that replay a source table through a streaming job and return its output."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from stratolake.sources.datasets import backlog_readings, daily_archive, raw_readings
from stratolake.sources.locations import Location
from stratolake.sources.scratch import create_scratch_folder
from stratolake.streaming import jobs
from stratolake.streaming.inbox import Sink, replay

_Sink = TypeVar("_Sink", bound=Sink)


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after upserting the backlog snapshots in arbitrary arrival order."""
    return _replay_through_job(
        backlog_readings(spark, data_dir), jobs.bronze
    ).bronze.read()


def stream_silver_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reading per city and hour with its quality flag, built from a stream."""
    sink = _replay_through_job(raw_readings(spark, data_dir), jobs.silver)
    return sink.silver.read().drop("ingested_at", "processed_at")


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily aggregates, built incrementally from a stream."""
    return (
        _replay_through_job(raw_readings(spark, data_dir), jobs.gold)
        .gold.read()
        .drop("aggregated_at")
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hour windows in which at least half of a city's readings fail validation."""
    return _replay_through_job(
        raw_readings(spark, data_dir), jobs.quality_alerts
    ).alerts.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's reporting sessions, split at gaps of more than four hours."""
    return _replay_through_job(
        raw_readings(spark, data_dir), jobs.sessions
    ).sessions.read()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that break their place's archived monthly record."""
    sink_factory = partial(jobs.record_alerts, archive=daily_archive(spark, data_dir))
    return _replay_through_job(
        raw_readings(spark, data_dir), sink_factory
    ).alerts.read()


def _replay_through_job(
    df: DataFrame, sink_factory: Callable[[Location], _Sink]
) -> _Sink:
    workspace = create_scratch_folder(df.sparkSession, "stream")
    sink = sink_factory(workspace)
    replay(df, sink, workspace)
    return sink

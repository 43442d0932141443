"""Streaming job factories. Each builds a sink with its tables under one root folder."""

from pyspark.sql import DataFrame

from stratolake.climate.extremes import compute_monthly_records
from stratolake.sources.locations import Location
from stratolake.sources.partitioning import Partitioning
from stratolake.sources.scratch import materialize
from stratolake.sources.table import Table
from stratolake.streaming.alerts import QualityAlerts, RecordAlerts
from stratolake.streaming.layers import DailyGold, HourlySilver, LatestBronze
from stratolake.streaming.sessions import ReportingSessions


def bronze(root: Location) -> LatestBronze:
    """Build a sink that upserts the latest version of each reading. Input needs a ``run_date``."""
    return LatestBronze(
        Table(root / "bronze", Partitioning.for_readings(root.spark).for_copies())
    )


def silver(root: Location) -> HourlySilver:
    """Build a sink that keeps the first reading per city and hour, with its quality flag."""
    return HourlySilver(_date_partitioned_table(root / "silver"))


def gold(root: Location) -> DailyGold:
    """Build a sink that maintains the hourly readings and the daily aggregates."""
    silver_table = _date_partitioned_table(root / "silver")
    return DailyGold(
        silver_table, Table(root / "gold", silver_table.partitioning.for_daily_rows())
    )


def quality_alerts(root: Location) -> QualityAlerts:
    """Build a sink that alerts on six-hour windows with at least half a city's readings invalid."""
    alerts_table = _date_partitioned_table(root / "quality_alerts", "window_start")
    return QualityAlerts(_date_partitioned_table(root / "quality_ledger"), alerts_table)


def sessions(root: Location) -> ReportingSessions:
    """Build a sink that maintains each place's sessions of continuous reporting."""
    sessions_table = _date_partitioned_table(root / "sessions", "session_end")
    return ReportingSessions(
        _date_partitioned_table(root / "session_ledger"), sessions_table
    )


def record_alerts(root: Location, archive: DataFrame) -> RecordAlerts:
    """Build a sink that alerts on readings that break their place's archived monthly record."""
    records = materialize(compute_monthly_records(archive), "records")
    return RecordAlerts(records, _date_partitioned_table(root / "record_alerts"))


def _date_partitioned_table(
    location: Location, time_column: str = "timestamp"
) -> Table:
    return Table(location, Partitioning.for_readings(location.spark, time_column))

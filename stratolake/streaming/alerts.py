"""Streaming sinks that generate alerts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.local_days import DEFAULT_CALENDAR, ReportingCalendar
from stratolake.functions.rules import is_valid
from stratolake.functions.timestamps import to_epoch_hours, from_epoch_hours
from stratolake.operators.joins import salted_join
from stratolake.sources.days import expand_days, is_on_days
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.selections import (
    filter_keyed_readings,
    select_trusted_temperatures,
)
from stratolake.sources.table import Table
from stratolake.streaming.inbox import MicroBatch
from stratolake.streaming.ledger import deduplicate_against_ledger


@dataclass(frozen=True)
class QualityAlerts:
    """Sink that alerts on sliding windows in which at least half of a city's readings are invalid.

    Windows slide by one hour. ``ledger`` stores the validation result for each id. Windows on the
    days a batch affects are recomputed from it, which also retracts alerts that no longer apply
    after late valid readings arrive.
    """

    ledger: Table
    alerts: Table
    window_hours: int = 6
    min_readings: int = 4

    def __call__(self, batch: MicroBatch) -> None:
        flagged_readings = filter_keyed_readings(batch.rows).select(
            "id", "city", "timestamp", (~is_valid()).alias("is_bad")
        )
        self.ledger.append(
            deduplicate_against_ledger(flagged_readings, self.ledger, batch.days)
        )

        padding_days = self.window_hours // 24 + 1
        affected_days = expand_days(batch.days, padding_days)
        is_affected = is_on_days("window_start", affected_days)
        alerts = self._failing_windows(
            self.ledger.read(expand_days(affected_days, padding_days))
        ).filter(is_affected)
        self.alerts.update(
            alerts,
            lambda existing, new: existing.filter(~is_affected).unionByName(new),
            affected_days,
        )

    def _failing_windows(self, flagged_readings: DataFrame) -> DataFrame:
        """Return the windows that meet the alert threshold.

        Pre-aggregates by hour so that hourly counts, not readings, are exploded into windows.
        """
        hour = F.col("hour")
        first_hour = F.col("first_hour")
        return (
            flagged_readings.groupBy(
                "city", to_epoch_hours(F.col("timestamp")).alias("hour")
            )
            .agg(F.count("*").alias("total"), F.count_if("is_bad").alias("bad"))
            .withColumn("step", F.explode(F.lit(list(range(self.window_hours)))))
            .groupBy("city", (hour - F.col("step")).alias("first_hour"))
            .agg(F.sum("total").alias("readings"), F.sum("bad").alias("bad_readings"))
            .filter(f"readings >= {self.min_readings} and 2 * bad_readings >= readings")
            .select(
                "city",
                from_epoch_hours(first_hour).alias("window_start"),
                from_epoch_hours(first_hour + self.window_hours).alias("window_end"),
                "readings",
                "bad_readings",
            )
        )


@dataclass(frozen=True)
class RecordAlerts:
    """Sink that alerts exactly once on each reading that breaks its place's monthly record.

    ``records`` is the output of ``compute_monthly_records``.
    """

    records: DataFrame
    alerts: Table
    calendar: ReportingCalendar = DEFAULT_CALENDAR

    def __call__(self, batch: MicroBatch) -> None:
        readings = select_trusted_temperatures(batch.rows).filter("country is not null")
        month = F.month(self.calendar.day_in_city(F.col("timestamp"), F.col("city")))
        readings_with_month = readings.withColumn("calendar_month", month)
        alerts = (
            salted_join(
                readings_with_month, self.records, [*PLACE_KEY, "calendar_month"]
            )
            .filter("temperature > record_high or temperature < record_low")
            .selectExpr(
                *readings.columns,
                "calendar_month",
                "if(temperature > record_high, 'high', 'low') as record_type",
                "if(temperature > record_high, record_high, record_low) as archive_record",
            )
        )
        self.alerts.append(deduplicate_against_ledger(alerts, self.alerts, batch.days))

"""Column expressions for local time, reporting days and week labels."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratolake.functions.timestamps import (
    HOUR,
    SECOND,
    to_epoch_hours,
    to_epoch_seconds,
    from_epoch_hours,
)

# Time zone per city, the fallback zone for unlisted cities, and the local time at which
# a reporting day starts.
CITY_ZONES = {
    "Brisbane": "Australia/Brisbane",
    "Sydney": "Australia/Sydney",
    "Melbourne": "Australia/Melbourne",
    "Perth": "Australia/Perth",
    "Adelaide": "Australia/Adelaide",
}
DEFAULT_ZONE = "Australia/Sydney"
DAY_START_OFFSET = timedelta(hours=6)

# Maximum difference between a reporting day and the UTC dates of its readings, in any time zone.
MAX_DAYS_FROM_UTC = 2


def to_local_time(timestamp: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), zone, timestamp)


@dataclass(frozen=True)
class ReportingCalendar:
    """The time zone of each city and the local start time of a reporting day."""

    city_zones: Mapping[str, str] = field(default_factory=CITY_ZONES.copy)
    default_zone: str = DEFAULT_ZONE
    day_starts_at: timedelta = DAY_START_OFFSET

    def zone(self, city: Column) -> Column:
        """Look up a city's time zone by exact name; unknown and null cities get the default."""
        entries = [F.lit(item) for entry in self.city_zones.items() for item in entry]
        zone_map = F.create_map(*entries).cast("map<string,string>")
        return F.coalesce(F.try_element_at(zone_map, city), F.lit(self.default_zone))

    def time_in_city(self, timestamp: Column, city: Column) -> Column:
        """Convert a UTC timestamp to local time in ``city``, like ``to_local_time``.

        Spark re-parses a column-valued time zone for every row, so each zone is passed as a literal.
        """
        epoch_seconds = to_epoch_seconds(timestamp)
        to_zone = partial(F.from_utc_timestamp, F.timestamp_seconds(epoch_seconds))
        city_cases = [
            F.when(city == name, to_zone(zone))
            for name, zone in self.city_zones.items()
        ]
        offset = (
            F.unix_seconds(F.coalesce(*city_cases, to_zone(self.default_zone)))
            - epoch_seconds
        )
        return timestamp + offset * F.lit(SECOND)

    def day_of(self, local_time: Column) -> Column:
        """Return the reporting day of a local timestamp.

        The offset is applied in local time, so days last 23 or 25 hours at DST transitions.
        """
        return (local_time - F.lit(self.day_starts_at)).cast("date")

    def day_in_city(self, timestamp: Column, city: Column) -> Column:
        """Return the reporting day of a UTC timestamp in the time zone of ``city``."""
        return self.day_of(self.time_in_city(timestamp, city))

    def days_of_hour(self, timestamp: Column, city: Column) -> Column:
        """Return the reporting days at the start and end of a UTC hour.

        The two can differ in time zones with a half-hour offset.
        """
        hour_start = from_epoch_hours(to_epoch_hours(timestamp))
        bounds = (hour_start, hour_start + F.lit(HOUR - SECOND))
        return F.array(*(self.day_in_city(bound, city) for bound in bounds))

    def day_start(self, day: Column, city: Column) -> Column:
        """Return the UTC timestamp at which a reporting day starts in ``city``."""
        local_time = day.cast("timestamp_ntz") + F.lit(self.day_starts_at)
        return F.convert_timezone(self.zone(city), F.lit("UTC"), local_time)


DEFAULT_CALENDAR = ReportingCalendar()


def year_week(day: Column, iso: bool = False) -> Column:
    """Format a date as a week label such as ``2024-W07``.

    The week is always the ISO week number. By default the year is the calendar year, matching the
    published weekly report, so 2024-01-01 and 2024-12-30 both map to ``2024-W01``. With ``iso``,
    the ISO week-numbering year is used and a label never covers more than seven days.
    """
    year = F.extract(F.lit("YEAROFWEEK"), day) if iso else F.year(day)
    week = F.weekofyear(day).cast("string")
    return F.concat(year.cast("string"), F.lit("-W"), F.lpad(week, 2, "0"))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.trunc(day, "week")

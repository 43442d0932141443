import hashlib
import math
import random
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from stratolake.functions.bands import HUMIDITY_BANDS, TEMPERATURE_BANDS
from stratolake.functions.keys import daily_key, reading_key
from stratolake.functions.local_days import (
    DEFAULT_CALENDAR,
    ReportingCalendar,
    year_week,
)
from stratolake.functions.numeric import rounded_mean
from stratolake.functions.rules import quality_columns, rules_broken
from stratolake.functions.text import clean_category
from stratolake.functions.timestamps import (
    to_epoch_hours,
    from_epoch_hours,
    utc_literal,
)
from tests.support import INF, NAN, assert_same_rows, make_df, collect_values

at = datetime.fromisoformat


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_surrogate_keys_match_md5_of_python_formatted_values(spark):
    rows = [
        ("Sydney", at("2024-03-01 10:00:00")),
        ("Sydney", at("2024-03-01 10:00:00.5")),
        ("Kérbo|Bay", at("2024-03-01 10:00:00.000120")),
        ("", at("1969-12-31 23:59:59.123456")),
        ("Perth", at("2024-10-06 02:30:00")),
    ]
    city = F.col("city")
    timestamp = F.col("timestamp")
    null_key_rows = [(None, at("2024-03-01")), ("Sydney", None)]
    readings_df = make_df(
        spark, rows + null_key_rows, "city string, timestamp timestamp_ntz"
    )
    day = timestamp.cast("date")
    keys = collect_values(
        readings_df, reading_key(city, timestamp), daily_key(city, day)
    )
    expected = [
        (md5(f"{name}|{time}"), md5(f"{name}|{time.date()}")) for name, time in rows
    ]
    assert keys == expected + [(None, None)] * 2


def test_epoch_hours_ignore_dst_gap_in_session_time_zone(spark):
    times = [at("2024-10-06 02:59:59.999999"), at("1969-12-31 23:30:00")]
    df = make_df(spark, [(time,) for time in times], "timestamp timestamp_ntz")
    hours = collect_values(df, from_epoch_hours(to_epoch_hours(F.col("timestamp"))))
    assert hours == [at("2024-10-06 02:00:00"), at("1969-12-31 23:00:00")]


def test_utc_literal_converts_tz_aware_datetime_to_utc(spark):
    tz_aware_time = datetime(2025, 1, 6, 10, tzinfo=timezone(timedelta(hours=10)))
    assert collect_values(spark.range(1), utc_literal(tz_aware_time)) == [
        at("2025-01-06 00:00:00")
    ]


def test_reporting_day_starts_at_6am_local_time(spark):
    cases = [
        ("Sydney", "2024-10-05 18:59:59.999999", date(2024, 10, 5)),
        ("Sydney", "2024-10-05 19:00:00", date(2024, 10, 6)),
        ("Melbourne", "2024-04-06 19:59:59", date(2024, 4, 6)),
        ("Melbourne", "2024-04-06 20:00:00", date(2024, 4, 7)),
        ("Adelaide", "2024-07-01 20:29:59", date(2024, 7, 1)),
        ("Adelaide", "2024-07-01 20:30:00", date(2024, 7, 2)),
        ("Brisbane", "2024-01-01 19:30:00", date(2024, 1, 1)),
        ("Perth", "2024-07-01 21:59:59", date(2024, 7, 1)),
        ("perth", "2024-07-01 21:59:59", date(2024, 7, 2)),
        (None, "2024-01-01 19:30:00", date(2024, 1, 2)),
    ]
    df = make_df(
        spark,
        [(city, at(time)) for city, time, _ in cases],
        "c string, t timestamp_ntz",
    )
    days = collect_values(df, DEFAULT_CALENDAR.day_in_city(F.col("t"), F.col("c")))
    assert days == [day for *_, day in cases]

    utc_day_col = ReportingCalendar({}, "UTC", timedelta(0)).day_in_city(
        F.col("t"), F.col("c")
    )
    assert collect_values(df, utc_day_col) == [at(time).date() for _, time, _ in cases]


def test_local_time_is_exact_at_dst_transitions_before_and_after_epoch(spark):
    transitions = [
        at("1943-10-02 16:00"),
        at("2024-04-06 16:00"),
        at("2024-10-05 16:00"),
    ]
    times = [
        transition - timedelta(microseconds=offset)
        for transition in transitions
        for offset in (0, 1)
    ]
    df = make_df(
        spark, [("Sydney", time) for time in times], "c string, t timestamp_ntz"
    )
    zone = ZoneInfo("Australia/Sydney")
    expected = [
        zone.fromutc(time.replace(tzinfo=zone)).replace(tzinfo=None) for time in times
    ]
    assert (
        collect_values(df, DEFAULT_CALENDAR.time_in_city(F.col("t"), F.col("c")))
        == expected
    )


def test_week_labels_around_new_year(spark):
    labels = {
        date(2024, 1, 1): ("2024-W01", "2024-W01"),
        date(2024, 12, 30): ("2024-W01", "2025-W01"),
        date(2023, 1, 1): ("2023-W52", "2022-W52"),
        date(2021, 1, 3): ("2021-W53", "2020-W53"),
        None: (None, None),
    }
    df = make_df(spark, [(day,) for day in labels], "day date")
    day = F.col("day")
    assert collect_values(df, year_week(day), year_week(day, iso=True)) == list(
        labels.values()
    )


def test_first_failed_rule_determines_quality_status(spark):
    invalid_temperature = ("invalid", "Temperature out of physical range")
    suspect_temperature = ("suspect", "Temperature suspect for Australian conditions")
    invalid_humidity = ("invalid", "Humidity out of range")
    invalid_wind = ("invalid", "Negative wind speed")
    cases = {
        (-50.01, 50.0, 0.0): (*invalid_temperature, 2),
        (-50.0, 50.0, 0.0): (*suspect_temperature, 1),
        (-20.01, 50.0, 0.0): (*suspect_temperature, 1),
        (-20.0, 0.0, 0.0): ("valid", None, 0),
        (50.0, 100.0, NAN): ("valid", None, 0),
        (60.0, 50.0, 0.0): (*suspect_temperature, 1),
        (61.0, 101.0, -1.0): (*invalid_temperature, 4),
        (55.0, 50.0, -0.01): (*invalid_wind, 2),
        (20.0, -0.01, 0.0): (*invalid_humidity, 1),
        (20.0, NAN, 0.0): (*invalid_humidity, 1),
        (NAN, 50.0, 0.0): (*invalid_temperature, 2),
        (None, None, None): ("valid", None, 0),
    }
    df = make_df(spark, cases, "temperature double, humidity double, wind_speed double")
    assert collect_values(df, *quality_columns().values(), rules_broken()) == list(
        cases.values()
    )
    assert set(collect_values(df, *quality_columns([]).values())) == {("valid", None)}


def test_band_lower_bounds_are_inclusive(spark):
    cases = {
        (9.99, 29.99): ("cold", "dry"),
        (10.0, 30.0): ("mild", "comfortable"),
        (20.0, 60.0): ("warm", "humid"),
        (28.0, 80.0): ("hot", "very_humid"),
        (None, NAN): ("hot", "very_humid"),
    }
    df = make_df(spark, cases, "avg_temperature double, avg_humidity double")
    assert collect_values(df, TEMPERATURE_BANDS.label(), HUMIDITY_BANDS.label()) == [
        *cases.values()
    ]


def test_clean_category_lowercases_and_trims_only_outer_whitespace(spark):
    cases = {" RAIN\n": "rain", " Dust  Storm ": "dust  storm", "\t ": None, None: None}
    df = make_df(spark, [(text,) for text in cases], "text string")
    assert collect_values(df, clean_category(F.col("text"))) == list(cases.values())


def compute_group_means(spark, groups):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = make_df(spark, rows, "number int, value double").repartition(5)
    return df.groupBy("number").agg(rounded_mean("value"))


def test_rounded_mean_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [1.005],
        [2.675],
        [-0.125],
        [0.01, -1e-19],
        [0.1 + 0.2, 0.31],
        [9999999999.99, 0.0],
    ]
    groups += [[1e17, 10000000000.5, -1e17], [-9e19, 0.015, 9e19], [12345678901.005]]
    groups += [
        [
            round(rng.uniform(-60, 60), rng.choice(digits))
            for _ in range(rng.choice([2, 4]))
        ]
        for digits in [(2,), (1, 2, 3), (3, 17)] * 500
    ]

    def compute_expected_mean(values: list[float]) -> float:
        mean = sum(Fraction(repr(value)) for value in values) / len(values)
        return math.copysign(math.floor(abs(mean) * 100 + Fraction(1, 2)) / 100, mean)

    assert_same_rows(
        compute_group_means(spark, groups),
        enumerate(map(compute_expected_mean, groups)),
        tolerance=0,
    )


def test_rounded_mean_skips_nulls_and_propagates_non_finite_values(spark):
    cases = [
        ([None, None], None),
        ([None, 1.0, 2.0], 1.5),
        ([1.0, NAN], NAN),
        ([1.0, INF], INF),
        ([-INF, 1.0], -INF),
        ([INF, -INF], NAN),
        ([1e300, 3e300], 2e300),
        ([1e300, 3.0, -1e300], 1.0),
        ([2e10, 1.0], 10000000000.5),
    ]
    means_df = compute_group_means(spark, [values for values, _ in cases])
    assert_same_rows(means_df, enumerate(mean for _, mean in cases), tolerance=1e-15)

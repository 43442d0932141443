"""Test the series, climate and history queries against small, hand-calculated examples."""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from stratolake.climate import queries as climate
from stratolake.history import queries as history
from stratolake.series import queries as series
from stratolake.sources.schemas import (
    DAILY_ARCHIVE_SCHEMA,
    DATED_READINGS_SCHEMA,
    PLACE_KEY,
    READINGS_SCHEMA,
)
from tests.support import NAN, make_arrow_table, assert_same_rows, make_reading

at = datetime.fromisoformat
on = date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the input rows to Parquet tables and runs a query on them."""

    def run_query(query, raw=(), following=(), backlog=(), archive=()):
        tables = {
            "raw_readings": make_arrow_table(raw, READINGS_SCHEMA),
            "next_readings": make_arrow_table(following, READINGS_SCHEMA),
            "backlog_readings": make_arrow_table(backlog, DATED_READINGS_SCHEMA),
            "daily_archive": make_arrow_table(archive, DAILY_ARCHIVE_SCHEMA),
        }
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def readings(column: str, *rows: tuple, city: str = "Perth") -> list[dict]:
    """Build readings from (timestamp, value) pairs, with sequential ids starting at 1."""
    return [
        make_reading(n, city, time, **{column: value})
        for n, (time, value) in enumerate(rows, 1)
    ]


def day(
    reporting_day: date | str,
    avg_temp: float | None = None,
    city: str = "Perth",
    **metrics,
) -> dict:
    key_fields = {
        "city": city,
        "country": "AU",
        "reporting_day": on(str(reporting_day)),
    }
    return key_fields | {"avg_temperature": avg_temp} | metrics


def test_reporting_gaps_excludes_gap_of_exactly_six_hours(run):
    times = ["00:00", "06:00", "12:30", "18:00"]
    raw = [
        make_reading(n, "Perth", f"2025-01-05 {time}") for n, time in enumerate(times)
    ]
    assert_same_rows(
        run(
            series.reporting_gaps, [*raw, make_reading(9, "Sydney", "2025-01-05 17:45")]
        ),
        [
            ("Perth", "AU", at("2025-01-05 06:00"), at("2025-01-05 12:30"), 6.5, False),
            (
                "Sydney",
                "AU",
                at("2025-01-05 17:45"),
                at("2025-01-06 00:00"),
                6.25,
                True,
            ),
        ],
    )


def test_daily_coverage_handles_23_and_25_hour_dst_days(run):
    dst_start_times = [
        "2024-10-04 20:00",
        "2024-10-04 20:59",
        "2024-10-05 18:59",
        "2024-10-06 19:00",
    ]
    raw = [make_reading(n, "Sydney", time) for n, time in enumerate(dst_start_times)]
    raw += [
        make_reading(8, "Hobart", "2024-04-05 19:00"),
        make_reading(9, "Hobart", "2024-04-06 19:59"),
    ]
    assert_same_rows(
        run(series.daily_coverage, raw),
        [
            ("Sydney", on("2024-10-05"), 23, 2, 2 / 23),
            ("Sydney", on("2024-10-06"), 24, 0, 0.0),
            ("Sydney", on("2024-10-07"), 24, 1, 1 / 24),
            ("Hobart", on("2024-04-06"), 25, 2, 2 / 25),
        ],
    )


def test_gap_fill_interpolates_at_most_six_missing_hours(run):
    raw = readings(
        "temperature",
        ("2025-01-01 00:10", 10),
        ("2025-01-01 07:00", 17),
        ("2025-01-01 15:00", 0),
    )
    filled_df = run(series.hourly_gap_fill, raw)
    hourly_df = filled_df.selectExpr("hour(hour_start)", "temperature", "is_filled")
    interpolated_rows = [(hour, 10.0 + hour, True) for hour in range(1, 7)]
    assert_same_rows(
        hourly_df,
        [(0, 10.0, False), *interpolated_rows, (7, 17.0, False), (15, 0.0, False)],
    )


def test_time_weighted_mean_caps_duration_at_three_hours_and_splits_at_day_boundary(
    run,
):
    raw = readings(
        "temperature",
        ("2025-01-01 20:00", 40),
        ("2025-01-01 20:00", 10),
        ("2025-01-01 23:00", 20),
        ("2025-01-02 04:00", 30),
    )
    assert_same_rows(
        run(series.time_weighted_daily_mean, raw).drop(*PLACE_KEY),
        [
            (on("2025-01-01"), 7200.0, 10.0),
            (on("2025-01-02"), 25200.0, (10 + 60 + 90) / 7),
        ],
    )


def test_trailing_window_excludes_reading_exactly_24_hours_old(run):
    raw = readings(
        "temperature",
        ("2025-01-01 12:00", 30),
        ("2025-01-02 11:59:59.999999", 10),
        ("2025-01-02 12:00", 20),
        ("2025-01-02 12:00", 12),
    )
    assert_same_rows(
        run(series.trailing_day_extremes, raw * 2).drop(
            *PLACE_KEY, "timestamp", "temperature"
        ),
        [
            (1, 1, 30.0, 30.0, 30.0),
            (2, 2, 10.0, 30.0, 20.0),
            (3, 3, 10.0, 20.0, 14.0),
            (4, 3, 10.0, 20.0, 14.0),
        ],
    )


def test_pressure_tendency_matches_reading_three_to_four_hours_earlier(run):
    raw = readings(
        "pressure",
        ("2025-01-01 22:00", 1000),
        ("2025-01-01 22:00", 1001),
        ("2025-01-02 00:59:59", 1002),
        ("2025-01-02 01:00", 1003.5),
        ("2025-01-02 02:00", 999),
        ("2025-01-02 02:00:01", 998),
    )
    changes_df = run(series.pressure_tendency, raw).select(
        "id", "earlier_id", "pressure_change"
    )
    unmatched_rows = [(row_id, None, None) for row_id in (1, 2, 3, 6)]
    assert_same_rows(changes_df, [*unmatched_rows, (4, 2, 2.5), (5, 2, -2.0)])


def test_diurnal_profile_groups_repeated_dst_hour_into_one_local_hour(run):
    raw = readings(
        "temperature", ("2024-04-06 15:30", 12), ("2024-04-06 16:30", 11), city="Sydney"
    )
    expected = [("Sydney", "AU", 4, 2, 2, 11.5, 11.0, 12.0, 50.0)]
    assert_same_rows(run(series.diurnal_profile, raw), expected)


def test_wind_sector_lower_bounds_are_inclusive(run):
    winds = [(337.5, 2), (360, 4), (22.5, 0.5), (None, 0.49), (361, 9)]
    raw = [
        make_reading(n, "Perth", None, wind_direction=direction, wind_speed=speed)
        for n, (direction, speed) in enumerate(winds)
    ]
    assert_same_rows(
        run(series.wind_rose, raw).drop(*PLACE_KEY),
        [
            ("N", 2, 0.5, 3.0, 4.0),
            ("NE", 1, 0.25, 0.5, 0.5),
            ("calm", 1, 0.25, 0.49, 0.49),
        ],
    )


def test_dominant_weather_breaks_ties_by_first_occurrence(run):
    categories = ["Rain", "Clear", "clear ", "Fog", "RAIN", " "]
    raw = readings(
        "weather_category",
        *((f"2025-01-01 0{n}:00", cat) for n, cat in enumerate(categories)),
    )
    dominant_df = run(series.daily_dominant_weather, raw).drop(*PLACE_KEY)
    assert_same_rows(dominant_df, [(on("2025-01-01"), "rain", 2, 5, 3)])


def test_weather_episode_continues_across_gap_of_exactly_four_hours(run):
    raw = readings(
        "weather_category",
        ("2025-01-01 22:00", "Rain"),
        ("2025-01-02 02:00", "rain"),
        ("2025-01-02 06:00", "Fog"),
        ("2025-01-02 10:00:01", "Fog"),
    )
    episodes_df = run(series.weather_episodes, raw).drop(
        *PLACE_KEY, "episode_start", "episode_end"
    )
    assert_same_rows(
        episodes_df, [(1, "rain", 2, "fog"), (3, "fog", 1, None), (4, "fog", 1, None)]
    )


def test_rollup_weights_days_by_reading_count(run):
    archive = [
        day("2020-12-31", 10, total_readings=3),
        day("2021-01-01", 30, total_readings=1),
        day("2021-01-02", 99, total_readings=0),
    ]
    rollup_df = run(climate.period_rollup_weighted, archive=archive)
    total_rows = [(level, 4, 15.0) for level in ("place", "country", "all")]
    period_rows = [
        (level, *row) for level in ("month", "year") for row in ((3, 10.0), (1, 30.0))
    ]
    means_df = rollup_df.select("rollup_level", "readings", "mean_temperature")
    assert_same_rows(means_df, total_rows + period_rows)


def test_band_lower_bounds_are_inclusive_and_missing_values_fall_in_last_band(run):
    values = [(9.99, 29.99), (10, 30), (20, 60), (28, 80), (None, NAN)]
    archive = [
        day(f"2020-02-2{n}", t, avg_humidity=h) for n, (t, h) in enumerate(values, 5)
    ]
    counts_df = run(climate.band_days_by_month, archive=archive).drop(*PLACE_KEY)
    assert_same_rows(counts_df, [(on("2020-02-01"), 5, 1, 1, 1, 2, 1, 1, 1, 2, 1)])


def test_year_over_year_leaves_leap_day_unmatched(run):
    means = {"2023-02-28": 10, "2023-03-01": 50, "2024-02-28": 13, "2024-02-29": 40}
    means["2025-02-28"] = 14
    assert_same_rows(
        run(
            climate.year_over_year, archive=[day(*pair) for pair in means.items()]
        ).drop(*PLACE_KEY),
        [
            (on("2023-02-01"), 1, 0, None, None, None),
            (on("2023-03-01"), 1, 0, None, None, None),
            (on("2024-02-01"), 2, 1, 13.0, 10.0, 3.0),
            (on("2025-02-01"), 1, 1, 14.0, 13.0, 1.0),
        ],
    )


def test_rolling_windows_count_calendar_days_across_leap_day(run):
    means = {"2024-02-23": 10, "2024-02-29": 20, "2024-03-01": 30.5, "2024-03-24": 0}
    rolling_df = run(
        climate.rolling_temperature, archive=[day(*pair) for pair in means.items()]
    )
    assert_same_rows(
        rolling_df.drop(*PLACE_KEY, "reporting_day"),
        [
            (10.0, 1, 10.0, 1, 10.0, None),
            (20.0, 2, 15.0, 2, 15.0, None),
            (30.5, 2, 25.25, 3, 60.5 / 3, 10.5),
            (0.0, 1, 0.0, 3, 50.5 / 3, None),
        ],
    )


def test_exponential_smoothing_applies_extra_decay_for_missing_day(run):
    archive = [day("2020-02-27", 10), day("2020-02-28", 20), day("2020-03-01", 37)]
    smoothed_df = run(climate.smoothed_temperature, archive=archive).drop(
        *PLACE_KEY, "reporting_day"
    )
    assert_same_rows(smoothed_df, [(10.0, 10.0), (20.0, 12.0), (37.0, 21.0)])


def test_monthly_normals_interpolate_percentiles(run):
    means = {"2020-01-01": 10, "2020-01-02": 20, "2021-01-01": 60, "2020-02-29": 5}
    assert_same_rows(
        run(
            climate.monthly_normals, archive=[day(*pair) for pair in means.items()]
        ).drop(*PLACE_KEY),
        [
            (1, 3, 2, 30.0, math.sqrt(700), 12.0, 20.0, 52.0),
            (2, 1, 1, 5.0, None, 5.0, 5.0, 5.0),
        ],
    )


def test_anomaly_baseline_for_march_1_includes_leap_day(run):
    archive = [
        day(on("2020-03-01") + timedelta(offset), 20 + offset)
        for offset in range(-7, 8)
    ]
    archive += [day("2020-02-22", 45), day("2020-03-09", 45), day("2023-03-01", 25)]
    anomalies_df = run(climate.daily_anomalies, archive=archive).filter(
        "day(reporting_day) = 1"
    )
    assert_same_rows(
        anomalies_df.drop(*PLACE_KEY, "reporting_day"),
        [(25.0, 15, 20.0, 5.0, 5 / math.sqrt(20)), (20.0, 1, None, None, None)],
    )


def test_hot_spell_ends_at_missing_day_and_reports_earliest_peak(run):
    highs = {1: 35, 2: 36, 3: 36, 5: 35, 6: 35, 8: 35}
    days = [day_of_month for day_of_month in range(1, 32) if day_of_month != 7]
    archive = [day(date(2020, 1, n), max_temperature=highs.get(n, 20)) for n in days]
    assert_same_rows(
        run(climate.hot_spells, archive=archive).drop(*PLACE_KEY),
        [(on("2020-01-01"), on("2020-01-03"), 3, 35.0, 36.0, on("2020-01-02"))],
    )


def test_record_days_requires_30_prior_days_and_excludes_ties(run):
    extremes = [(30, 10)] * 29 + [(31, 10), (31, 10), (32, 9)]
    archive = [
        day(
            on("2020-01-01") + timedelta(offset),
            max_temperature=high,
            min_temperature=low,
        )
        for offset, (high, low) in enumerate(extremes)
    ]
    assert_same_rows(
        run(climate.record_days, archive=archive).drop(*PLACE_KEY),
        [
            (on("2020-02-01"), "high", 32.0, 31.0, on("2020-01-30")),
            (on("2020-02-01"), "low", 9.0, 10.0, on("2020-01-01")),
        ],
    )


def test_hottest_places_breaks_ties_by_city_in_code_point_order(run):
    highs = {"a": 30, "B": 30, "C": 30, "D": 30, "E": 30, "z": 31, "Unmeasured": NAN}
    archive = [
        day("2020-01-01", city=city, max_temperature=high)
        for city, high in highs.items()
    ]
    ranked_df = run(climate.hottest_places, archive=archive)
    expected = [(rank, city, 6) for rank, city in enumerate("zBCDE", 1)]
    assert_same_rows(
        ranked_df.select("heat_rank", "city", "cities_reporting"), expected
    )


ORIGINAL = make_reading(1, "Perth", "2025-01-05 23:59", wind_speed=NAN)
CORRECTED = ORIGINAL | {"temperature": 21.0, "humidity": None}
DELIVERIES = {
    "raw": [ORIGINAL] * 2,
    "following": [CORRECTED, make_reading(2, "Sydney", None)],
    "backlog": [
        CORRECTED | {"run_date": on("2025-01-08")},
        ORIGINAL | {"run_date": on("2025-01-11")},
        make_reading(
            0, "Perth", "2025-01-05 23:59", temperature=5.0, run_date=on("2025-01-11")
        ),
    ],
}


def test_reverting_to_earlier_values_creates_new_version(run):
    versions_df = run(history.reading_versions, **DELIVERIES).filter("id = 1")
    assert_same_rows(
        versions_df.select(
            "version_number", "temperature", "valid_from", "valid_to", "is_current"
        ),
        [
            (1, 20.0, on("2025-01-06"), on("2025-01-07"), False),
            (2, 21.0, on("2025-01-07"), on("2025-01-11"), False),
            (3, 20.0, on("2025-01-11"), None, True),
        ],
    )


def test_latest_readings_deduplicates_by_latest_snapshot_then_highest_id(run):
    latest_df = run(history.latest_readings, **DELIVERIES)
    expected = [(1, 20.0, on("2025-01-11"), 4)]
    assert_same_rows(
        latest_df.select("id", "temperature", "run_date", "snapshot_count"), expected
    )


def test_snapshot_changes_lists_changed_columns_and_treats_nans_as_equal(run):
    assert_same_rows(
        run(history.snapshot_changes, **DELIVERIES).drop("city", "timestamp"),
        [
            (1, "update", "temperature,humidity", 20.0, 21.0),
            (2, "insert", None, None, 20.0),
        ],
    )


def test_late_arrivals_are_compared_with_most_recent_prior_occurrence(run):
    assert_same_rows(
        run(history.late_arrival_profile, **DELIVERIES),
        [
            (on("2025-01-07"), "corrected", 2, 1, 1),
            (on("2025-01-07"), "new", None, 1, 1),
            (on("2025-01-08"), "resent", 3, 1, 1),
            (on("2025-01-11"), "corrected", 6, 1, 1),
            (on("2025-01-11"), "new", 6, 1, 1),
        ],
    )


def test_current_conditions_are_stale_when_age_exceeds_180_whole_minutes(run):
    raw = [
        make_reading(1, "Perth", "2025-01-06 20:59:01"),
        make_reading(2, "Perth", "2025-01-07 00:00:01"),
        make_reading(3, "Sydney", "2025-01-06 20:59"),
        make_reading(4, "Sydney", "2025-01-06 23:00"),
    ]
    current_df = run(
        history.current_conditions, raw, following=[raw[3] | {"humidity": 101.0}]
    )
    ages_df = current_df.select("id", "age_minutes", "is_stale")
    assert_same_rows(ages_df, [(1, 180, False), (3, 181, True)])

"""DuckDB SQL equivalents of the time-series queries, using full-series windows and self-joins."""

from stratolake.functions.sql import (
    PLACE_TIME_WINDOW,
    CATEGORY_EXPR,
    KEYED_READINGS,
    day_start,
    round_half_up,
    reporting_day,
    place_join_condition,
    wall_time,
)
from stratolake.layers.sql import INITIAL_SILVER

_VALID_HOURS = f"""(
    FROM {INITIAL_SILVER}
    WHERE data_quality_flag = 'valid' AND city IS NOT NULL AND timestamp IS NOT NULL)"""

REPORTING_GAPS = f"""
    SELECT city, country, timestamp AS gap_start,
        lead(timestamp, 1, TIMESTAMP '2025-01-06') OVER series AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours,
        lead(id) OVER series IS NULL AS is_open
    FROM {KEYED_READINGS}
    WINDOW series AS ({PLACE_TIME_WINDOW})
    QUALIFY gap_end > gap_start + INTERVAL 6 HOUR"""

DAILY_COVERAGE = f"""
    WITH dated AS (SELECT *, {reporting_day()} AS reporting_day FROM {KEYED_READINGS}),
    calendar AS (
        SELECT city, unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS reporting_day
        FROM (
            SELECT city, min(reporting_day) AS since, max(reporting_day) AS until
            FROM dated GROUP BY city)),
    bounded AS (
        SELECT *, epoch_us({day_start("reporting_day")}) AS opens,
            epoch_us({day_start("reporting_day + 1")}) AS closes
        FROM calendar)
    SELECT city, reporting_day, ((closes - opens) // 3600000000)::INTEGER AS expected_hours,
        count(DISTINCT (epoch_us(timestamp) - opens) // 3600000000)::INTEGER AS covered_hours,
        covered_hours / expected_hours AS coverage
    FROM bounded LEFT JOIN dated USING (city, reporting_day)
    GROUP BY city, reporting_day, opens, closes"""

HOURLY_GAP_FILL = f"""
    WITH hours AS (
        SELECT city, date_trunc('hour', timestamp) AS hour_start, temperature,
            date_diff('hour', hour_start, lead(hour_start) OVER series) AS distance,
            lead(temperature) OVER series - temperature AS rise
        FROM {_VALID_HOURS} WHERE temperature IS NOT NULL
        WINDOW series AS (PARTITION BY city ORDER BY timestamp))
    SELECT city, hour_start, temperature, false AS is_filled FROM hours
    UNION ALL
    SELECT city, hour_start + to_hours(step),
        {round_half_up("temperature + rise * step / distance", 4)}, true
    FROM (SELECT *, unnest(range(1, distance)) AS step FROM hours WHERE distance <= 7)"""

TIME_WEIGHTED_DAILY_MEAN = f"""
    WITH instants AS (
        SELECT city, country, timestamp, arg_max(temperature, id) AS temperature
        FROM {KEYED_READINGS} WHERE temperature BETWEEN -20 AND 50 GROUP BY ALL),
    held AS (
        SELECT *, {reporting_day()} AS first_day,
            least(timestamp + INTERVAL 3 HOUR,
                lead(timestamp) OVER (PARTITION BY city, country ORDER BY timestamp)) AS until
        FROM instants),
    shares AS (
        SELECT *, epoch_us(least(until, {day_start("reporting_day + 1")}))
            - epoch_us(greatest(timestamp, {day_start("reporting_day")})) AS microseconds
        FROM (SELECT *, unnest([first_day, first_day + 1]) AS reporting_day FROM held))
    SELECT city, country, reporting_day, sum(microseconds) / 1e6 AS covered_seconds,
        sum(temperature * microseconds) / sum(microseconds) AS mean_temperature
    FROM shares WHERE microseconds > 0 GROUP BY ALL"""

TRAILING_DAY_EXTREMES = f"""
    WITH used AS (FROM {KEYED_READINGS} WHERE temperature BETWEEN -20 AND 50)
    SELECT a.id, a.city, a.country, a.timestamp, a.temperature, count(*) AS readings_24h,
        min(b.temperature) AS min_24h, max(b.temperature) AS max_24h, avg(b.temperature) AS mean_24h
    FROM used a JOIN used b ON {place_join_condition("a", "b")}
        AND b.timestamp > a.timestamp - INTERVAL 24 HOUR AND b.timestamp <= a.timestamp
    GROUP BY ALL"""

PRESSURE_TENDENCY = f"""
    WITH used AS (FROM {KEYED_READINGS} WHERE pressure BETWEEN 850 AND 1090)
    SELECT a.id, a.city, a.country, a.timestamp, a.pressure, b.id AS earlier_id,
        {round_half_up("a.pressure - b.pressure")} AS pressure_change
    FROM used a LEFT JOIN used b ON {place_join_condition("a", "b")}
        AND b.timestamp BETWEEN a.timestamp - INTERVAL 4 HOUR AND a.timestamp - INTERVAL 3 HOUR
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.timestamp DESC, b.id DESC) = 1"""

DIURNAL_PROFILE = f"""
    SELECT city, country, month({wall_time()})::INTEGER AS local_month,
        hour({wall_time()})::INTEGER AS local_hour, count(*) AS readings,
        avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
        max(temperature) AS max_temperature, avg(humidity) AS mean_humidity
    FROM {_VALID_HOURS} GROUP BY ALL"""

WIND_ROSE = """
    WITH winds AS (
        SELECT DISTINCT id, city, country, wind_speed,
            CASE WHEN wind_speed < 0.5 THEN 'calm'
                WHEN wind_direction BETWEEN 0 AND 360
                THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][
                    1 + (floor(wind_direction * 2)::INTEGER + 45) // 90]
            END AS sector
        FROM raw_readings WHERE city IS NOT NULL AND isfinite(wind_speed) AND wind_speed >= 0)
    SELECT city, country, sector, count(*) AS readings,
        count(*) / sum(count(*)) OVER (PARTITION BY city, country) AS share,
        avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed
    FROM winds WHERE sector IS NOT NULL GROUP BY city, country, sector"""

DAILY_DOMINANT_WEATHER = f"""
    WITH categories AS (
        SELECT city, country, {reporting_day()} AS reporting_day, {CATEGORY_EXPR} AS category,
            count(*) AS seen, min(timestamp) AS first_seen
        FROM {_VALID_HOURS} WHERE category IS NOT NULL GROUP BY ALL)
    SELECT city, country, reporting_day,
        first(category ORDER BY seen DESC, first_seen) AS dominant_category,
        max(seen) AS dominant_hours, sum(seen)::BIGINT AS observed_hours, count(*) AS category_count
    FROM categories GROUP BY ALL"""

WEATHER_EPISODES = f"""
    WITH linked AS (
        SELECT *,
            (category = lag(category) OVER series
                AND timestamp <= lag(timestamp) OVER series + INTERVAL 4 HOUR) IS TRUE AS goes_on,
            CASE WHEN lead(timestamp) OVER series <= timestamp + INTERVAL 4 HOUR
                THEN lead(category) OVER series END AS following
        FROM (SELECT *, {CATEGORY_EXPR} AS category FROM {KEYED_READINGS}) WHERE category IS NOT NULL
        WINDOW series AS ({PLACE_TIME_WINDOW})),
    numbered AS (
        SELECT *, count(*) FILTER (NOT goes_on) OVER ({PLACE_TIME_WINDOW}) AS episode FROM linked)
    SELECT first(id ORDER BY timestamp, id) AS first_id, city, country, category,
        min(timestamp) AS episode_start, max(timestamp) AS episode_end, count(*) AS readings,
        last(following ORDER BY timestamp, id) AS next_category
    FROM numbered GROUP BY city, country, category, episode"""

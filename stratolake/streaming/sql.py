"""DuckDB SQL batch queries that define the expected final output of the streaming jobs."""

from stratolake.functions.sql import (
    PLACE_TIME_WINDOW,
    QUALITY_FLAG_EXPR,
    KEYED_READINGS,
    READING_KEY_EXPR,
    reporting_day,
)
from stratolake.layers.sql import INITIAL_SILVER, GOLD_DAILY

STREAM_BRONZE_UPSERT = f"""
    SELECT {READING_KEY_EXPR} AS surrogate_key, * EXCLUDE (id, run_date),
        'weather_api_sql' AS source_system, id, run_date
    FROM backlog_readings WHERE city IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY run_date DESC, id DESC) = 1"""

STREAM_SILVER_HOURLY = (
    f"SELECT * EXCLUDE (ingested_at, processed_at) FROM {INITIAL_SILVER}"
)

STREAM_GOLD_DAILY = f"SELECT * EXCLUDE (aggregated_at) FROM ({GOLD_DAILY})"

STREAM_QUALITY_ALERTS = f"""
    SELECT city, window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS readings,
        count(*) FILTER ({QUALITY_FLAG_EXPR} <> 'valid') AS bad_readings
    FROM (
        SELECT *, date_trunc('hour', timestamp) - to_hours(unnest(range(6))) AS window_start
        FROM {KEYED_READINGS})
    GROUP BY city, window_start HAVING readings >= 4 AND bad_readings >= readings / 2"""

STREAM_REPORTING_SESSIONS = f"""
    WITH marked AS (
        SELECT *, timestamp > lag(timestamp) OVER ({PLACE_TIME_WINDOW}) + INTERVAL 4 HOUR AS resumes
        FROM {KEYED_READINGS}),
    numbered AS (
        SELECT *, count(*) FILTER (resumes) OVER ({PLACE_TIME_WINDOW}) AS session FROM marked)
    SELECT city, country, min(timestamp) AS session_start, max(timestamp) AS session_end,
        count(*) AS readings
    FROM numbered GROUP BY city, country, session"""

STREAM_RECORD_ALERTS = f"""
    WITH records AS (
        SELECT city, country, month(reporting_day)::INTEGER AS calendar_month,
            max(max_temperature) FILTER (isfinite(max_temperature)) AS high,
            min(min_temperature) FILTER (isfinite(min_temperature)) AS low
        FROM daily_archive GROUP BY ALL),
    used AS (
        SELECT *, month({reporting_day()})::INTEGER AS calendar_month
        FROM {KEYED_READINGS} WHERE temperature BETWEEN -20 AND 50)
    SELECT id, city, country, timestamp, temperature, calendar_month,
        CASE WHEN temperature > high THEN 'high' WHEN temperature < low THEN 'low' END
            AS record_type,
        CASE record_type WHEN 'high' THEN high ELSE low END AS archive_record
    FROM used JOIN records USING (city, country, calendar_month) WHERE record_type IS NOT NULL"""

"""DuckDB SQL equivalents of the data quality queries."""

from stratolake.functions.sql import (
    PLACE_TIME_WINDOW,
    QUALITY_FLAG_EXPR,
    QUALITY_NOTE_EXPR,
    KEYED_READINGS,
    round_half_up,
)
from stratolake.history.sql import DELIVERIES
from stratolake.layers.sql import INITIAL_SILVER

_MEASURES = "temperature, feels_like, humidity, wind_speed, wind_direction, pressure, visibility"

QUALITY_QUARANTINE = f"""
    SELECT *, {QUALITY_FLAG_EXPR} AS data_quality_flag, {QUALITY_NOTE_EXPR} AS data_quality_notes,
        (temperature NOT BETWEEN -50 AND 60 IS TRUE)::INTEGER
        + (humidity NOT BETWEEN 0 AND 100 IS TRUE)::INTEGER
        + (wind_speed < 0 IS TRUE)::INTEGER
        + (temperature NOT BETWEEN -20 AND 50 IS TRUE)::INTEGER AS rules_broken
    FROM raw_readings WHERE rules_broken > 0"""

QUALITY_BY_RULE_TABLE = f"""
    WITH measured AS (
        FROM (SELECT DISTINCT id, country, {_MEASURES} FROM raw_readings)
        UNPIVOT (value FOR measure IN ({_MEASURES}))),
    broken AS (
        SELECT id, min(rule_id) AS rule_id, count(*) AS rules_broken
        FROM measured m JOIN quality_limits l USING (measure)
        WHERE (l.country IS NULL OR l.country = m.country)
            AND (value < lower_limit OR value > upper_limit)
        GROUP BY id)
    SELECT id, city, r.country, timestamp, rule_id, coalesce(flag, 'valid') AS data_quality_flag,
        note AS data_quality_notes, coalesce(rules_broken, 0)::INTEGER AS rules_broken
    FROM raw_readings r LEFT JOIN broken USING (id) LEFT JOIN quality_limits USING (rule_id)"""

QUALITY_SCORECARD = f"""
    WITH delivered AS (
        SELECT city, date_trunc('month', timestamp)::DATE AS month_start, count(*) AS readings
        FROM raw_readings GROUP BY ALL)
    SELECT d.city, month_start, readings, readings - count(*) AS dropped_in_hour,
        count(*) FILTER (data_quality_notes LIKE 'Temperature out%') AS invalid_temperature,
        count(*) FILTER (data_quality_notes LIKE 'Humidity%') AS invalid_humidity,
        count(*) FILTER (data_quality_notes LIKE 'Negative%') AS invalid_wind,
        count(*) FILTER (data_quality_flag = 'suspect') AS suspect_readings,
        count(*) FILTER (data_quality_flag = 'valid') AS valid_readings,
        valid_readings / count(*) AS valid_share
    FROM delivered d JOIN {INITIAL_SILVER} s ON d.city IS NOT DISTINCT FROM s.city
        AND month_start IS NOT DISTINCT FROM date_trunc('month', timestamp)::DATE
    GROUP BY d.city, month_start, readings"""

LOST_VALID_HOURS = f"""
    SELECT w.city, date_trunc('hour', w.timestamp) AS hour_start, w.timestamp AS winner_timestamp,
        w.data_quality_flag AS winner_flag, count(*) AS valid_readings,
        min(v.timestamp) AS first_valid_timestamp
    FROM {INITIAL_SILVER} w JOIN (FROM {KEYED_READINGS} WHERE {QUALITY_FLAG_EXPR} = 'valid') v
        ON w.city = v.city AND date_trunc('hour', w.timestamp) = date_trunc('hour', v.timestamp)
    WHERE w.data_quality_flag <> 'valid'
    GROUP BY ALL"""

QUALITY_REVIEW_SAMPLE = f"""
    SELECT *, row_number() OVER (stratum ORDER BY md5(id::VARCHAR), id)::INTEGER AS sample_rank,
        count(*) OVER stratum AS stratum_size
    FROM (
        SELECT DISTINCT id, city, timestamp, temperature, humidity, wind_speed,
            {QUALITY_FLAG_EXPR} AS data_quality_flag
        FROM raw_readings)
    WINDOW stratum AS (PARTITION BY city, data_quality_flag)
    QUALIFY sample_rank <= 20"""

SNAPSHOT_PROFILE = f"""
    SELECT run_date, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(value) - count(finite) AS non_finite_count, count(DISTINCT finite) AS distinct_values,
        min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
        stddev_samp(finite) AS stddev_value
    FROM (
        SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
        FROM {DELIVERIES} UNPIVOT INCLUDE NULLS (value FOR measure IN ({_MEASURES})))
    GROUP BY run_date, measure"""

FREQUENT_DESCRIPTIONS = """
    SELECT description, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM raw_readings WHERE replace(description, ' ', '') <> ''
    GROUP BY description
    QUALIFY estimated_rows * 100 >= total_rows"""

STUCK_SENSOR_RUNS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER ({PLACE_TIME_WINDOW})
            - row_number() OVER (PARTITION BY city, country, temperature ORDER BY timestamp, id)
            AS run
        FROM {KEYED_READINGS} WHERE isfinite(temperature))
    SELECT first(id ORDER BY timestamp, id) AS first_id, city, country,
        min(timestamp) AS run_start, max(timestamp) AS run_end, temperature, count(*) AS readings
    FROM numbered GROUP BY city, country, temperature, run
    HAVING readings >= 6 AND run_end >= run_start + INTERVAL 3 HOUR"""

TEMPERATURE_SPIKES = f"""
    SELECT id, city, country, timestamp, temperature,
        {round_half_up("temperature - lag(temperature) OVER series")} AS diff_previous,
        {round_half_up("temperature - lead(temperature) OVER series")} AS diff_next
    FROM {KEYED_READINGS} WHERE temperature BETWEEN -50 AND 60
    WINDOW series AS ({PLACE_TIME_WINDOW})
    QUALIFY lag(timestamp) OVER series >= timestamp - INTERVAL 2 HOUR
        AND lead(timestamp) OVER series <= timestamp + INTERVAL 2 HOUR
        AND (diff_previous > 8 AND diff_next > 8 OR diff_previous < -8 AND diff_next < -8)"""

UNIT_REPAIRS = " UNION ALL ".join(
    f"""
    SELECT DISTINCT id, city, country, timestamp, '{measure}' AS measure, {measure} AS sent_value,
        '{unit}' AS sent_unit, {round_half_up(f"{measure} {conversion}")} AS repaired_value
    FROM raw_readings WHERE {measure} {conversion} BETWEEN {plausible_range}"""
    for measure, unit, conversion, plausible_range in (
        ("temperature", "K", "- 273.15", "-50 AND 60"),
        ("feels_like", "K", "- 273.15", "-60 AND 65"),
        ("pressure", "Pa", "* 0.01", "850 AND 1090"),
        ("pressure", "kPa", "* 10", "850 AND 1090"),
        ("pressure", "inHg", "* 33.8639", "850 AND 1090"),
    )
)

READINGS_STAMPED_AHEAD = """
    WITH stamps AS (
        SELECT DISTINCT id, city, country, timestamp, floor(epoch(timestamp)) AS stamped
        FROM raw_readings WHERE timestamp IS NOT NULL)
    SELECT id, city, country, timestamp,
        (stamped - median(stamped) OVER around) / 3600 AS hours_ahead
    FROM stamps
    WINDOW around AS (ORDER BY id ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING),
        later AS (ORDER BY id ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
    QUALIFY hours_ahead > 4 AND coalesce(stamped > median(stamped) OVER later, true)"""

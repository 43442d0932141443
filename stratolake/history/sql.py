"""DuckDB reference SQL for the history queries."""

from stratolake.functions.sql import QUALITY_FLAG_EXPR, READING_KEY_EXPR

_COLUMNS = """city, country, temperature, feels_like, humidity, description, wind_speed,
    wind_direction, pressure, visibility, weather_category, timestamp"""

DELIVERIES = """(
    SELECT *, DATE '2025-01-06' AS run_date, 0 AS export FROM raw_readings
    UNION ALL SELECT *, DATE '2025-01-07', 1 FROM next_readings
    UNION ALL SELECT *, 2 FROM backlog_readings)"""

_CLASSIFIED_DELIVERIES = f"""(
    SELECT *, CASE WHEN row_number() OVER appearances = 1 THEN 'new'
        WHEN lag(row({_COLUMNS})) OVER appearances IS DISTINCT FROM row({_COLUMNS})
        THEN 'corrected' ELSE 'resent' END AS kind
    FROM (SELECT DISTINCT * FROM {DELIVERIES})
    WINDOW appearances AS (PARTITION BY id ORDER BY export, run_date))"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in _COLUMNS.replace(",", " ").split()
)

LATEST_READINGS = f"""
    SELECT {READING_KEY_EXPR} AS surrogate_key, id, {_COLUMNS}, run_date,
        count(DISTINCT (export, run_date)) OVER pair AS snapshot_count
    FROM {DELIVERIES} WHERE city IS NOT NULL AND timestamp IS NOT NULL
    WINDOW pair AS (PARTITION BY city, timestamp)
    QUALIFY row_number() OVER (pair ORDER BY export DESC, run_date DESC, id DESC) = 1"""

SNAPSHOT_CHANGES = f"""
    SELECT DISTINCT n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
        n.city, n.timestamp,
        CASE WHEN o.id IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
        o.temperature AS old_temperature, n.temperature AS new_temperature
    FROM next_readings n LEFT JOIN raw_readings o ON n.id = o.id
    WHERE changed_columns IS DISTINCT FROM ''"""

READING_VERSIONS = f"""
    SELECT id, row_number() OVER versions::INTEGER AS version_number, {_COLUMNS},
        run_date AS valid_from, lead(run_date) OVER versions AS valid_to,
        valid_to IS NULL AS is_current
    FROM {_CLASSIFIED_DELIVERIES} WHERE kind <> 'resent'
    WINDOW versions AS (PARTITION BY id ORDER BY export, run_date)"""

LATE_ARRIVAL_PROFILE = f"""
    SELECT run_date, kind, (run_date - timestamp::DATE)::INTEGER AS days_back,
        count(*) AS readings, count(DISTINCT city) AS cities
    FROM {_CLASSIFIED_DELIVERIES} WHERE export > 0 GROUP BY ALL"""

CURRENT_CONDITIONS = f"""
    SELECT *, (epoch_us(TIMESTAMP '2025-01-07') - epoch_us(timestamp)) // 60000000 AS age_minutes,
        age_minutes > 180 AS is_stale
    FROM (FROM raw_readings ANTI JOIN next_readings USING (id) UNION ALL FROM next_readings)
    WHERE {QUALITY_FLAG_EXPR} = 'valid' AND city IS NOT NULL AND timestamp <= TIMESTAMP '2025-01-07'
    QUALIFY row_number() OVER (PARTITION BY city, country ORDER BY timestamp DESC, id DESC) = 1"""

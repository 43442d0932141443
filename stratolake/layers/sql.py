"""Layer transformations in DuckDB SQL. Each function takes the name of its upstream table."""

from stratolake.functions.sql import (
    CITY_ZONE_EXPR,
    QUALITY_FLAG_EXPR,
    DAILY_KEY_EXPR,
    READING_KEY_EXPR,
    QUALITY_NOTE_EXPR,
    exact_mean,
    round_half_up,
    reporting_day,
    wall_time,
)

_YEAR_WEEK = "year(reporting_day) || strftime(reporting_day, '-W%V')"

_WEEKLY_METRICS = f"""
    {exact_mean("avg_temperature")} AS weekly_avg_temp,
    max(max_temperature) AS weekly_max_temp,
    min(min_temperature) AS weekly_min_temp,
    {exact_mean("avg_humidity")} AS weekly_avg_humidity,
    sum(total_readings)::BIGINT AS weekly_readings,
    count(*) AS days_in_week"""

DAILY_COLUMNS = f"""
    {DAILY_KEY_EXPR} AS surrogate_key, city, country, reporting_day,
    {exact_mean("temperature")} AS avg_temperature,
    {round_half_up("max(temperature)")} AS max_temperature,
    {round_half_up("min(temperature)")} AS min_temperature,
    {exact_mean("feels_like")} AS avg_feels_like,
    {exact_mean("humidity")} AS avg_humidity,
    {exact_mean("wind_speed")} AS avg_wind_speed,
    {exact_mean("pressure")} AS avg_pressure,
    count(*) AS total_readings,
    count(*) AS valid_readings"""


def bronze(readings: str, run_date: str) -> str:
    """Return the query that adds a surrogate key and ingestion metadata to raw readings."""
    return f"""
        SELECT {READING_KEY_EXPR} AS surrogate_key, city, country, temperature, feels_like, humidity,
            description, wind_speed, wind_direction, pressure, visibility, weather_category,
            timestamp, TIMESTAMP '{run_date}' AS ingested_at, 'weather_api_sql' AS source_system
        FROM {readings}"""


def first_per_hour(readings: str, last_tie_breaker: str) -> str:
    """Return the FROM and QUALIFY clauses that keep the earliest reading per city and hour."""
    return f"""
        FROM {readings}
        QUALIFY row_number() OVER (
            PARTITION BY city, date_trunc('hour', timestamp)
            ORDER BY timestamp, country, temperature, feels_like, humidity, description,
                wind_speed, wind_direction, pressure, visibility, weather_category,
                {last_tie_breaker}) = 1"""


def silver(bronze_rows: str, run_date: str) -> str:
    """Return the query that deduplicates bronze by city and hour and flags data quality."""
    return f"""
        SELECT *, TIMESTAMP '{run_date}' AS processed_at,
            {QUALITY_FLAG_EXPR} AS data_quality_flag, {QUALITY_NOTE_EXPR} AS data_quality_notes
        {first_per_hour(bronze_rows, "ingested_at")}"""


def gold(silver_rows: str, run_date: str) -> str:
    """Return the query that aggregates valid silver rows into daily metrics."""
    return f"""
        SELECT {DAILY_COLUMNS}, TIMESTAMP '{run_date}' AS aggregated_at
        FROM (SELECT *, {reporting_day()} AS reporting_day FROM {silver_rows})
        WHERE data_quality_flag = 'valid'
        GROUP BY city, country, reporting_day"""


def bi(gold_rows: str, run_date: str) -> str:
    """Return the query that adds derived dashboard columns to gold."""
    return f"""
        SELECT *, {round_half_up("max_temperature - min_temperature")} AS temperature_range,
            CASE WHEN avg_temperature < 10 THEN 'cold' WHEN avg_temperature < 20 THEN 'mild'
                WHEN avg_temperature < 28 THEN 'warm' ELSE 'hot' END AS temperature_band,
            CASE WHEN avg_humidity < 30 THEN 'dry' WHEN avg_humidity < 60 THEN 'comfortable'
                WHEN avg_humidity < 80 THEN 'humid' ELSE 'very_humid' END AS humidity_band,
            (DATE '{run_date}' - reporting_day)::INTEGER AS data_freshness_days,
            TIMESTAMP '{run_date}' AS created_at
        FROM {gold_rows}"""


def city_summary(gold_rows: str, run_date: str) -> str:
    """Return the report query that aggregates gold by city and country."""
    return f"""
        SELECT city, country,
            {exact_mean("avg_temperature")} AS overall_avg_temp,
            max(max_temperature) AS period_max_temp, min(min_temperature) AS period_min_temp,
            {exact_mean("avg_humidity")} AS overall_avg_humidity,
            {exact_mean("avg_wind_speed")} AS overall_avg_wind,
            sum(total_readings)::BIGINT AS total_readings,
            min(reporting_day) AS period_start, max(reporting_day) AS period_end,
            count(*) AS days_of_data,
            'city_summary' AS report_type, TIMESTAMP '{run_date}' AS generated_at
        FROM {gold_rows} GROUP BY city, country"""


def weekly_rollup(gold_rows: str, run_date: str) -> str:
    """Return the report query that aggregates gold by city, country and week label."""
    return f"""
        SELECT city, country, {_YEAR_WEEK} AS year_week, {_WEEKLY_METRICS},
            'weekly_rollup' AS report_type, TIMESTAMP '{run_date}' AS generated_at
        FROM {gold_rows} GROUP BY city, country, year_week"""


_INITIAL_BRONZE = f"({bronze('raw_readings', '2025-01-06')})"
INITIAL_SILVER = f"({silver(_INITIAL_BRONZE, '2025-01-06')})"

READING_KEY = (
    f"SELECT id, city, timestamp, {READING_KEY_EXPR} AS surrogate_key FROM raw_readings"
)

DAILY_KEY = f"SELECT {DAILY_KEY_EXPR} AS surrogate_key, city, country, reporting_day FROM daily_archive"

QUALITY_FLAG = f"""
    SELECT id, city, timestamp, temperature, humidity, wind_speed,
        {QUALITY_FLAG_EXPR} AS data_quality_flag, {QUALITY_NOTE_EXPR} AS data_quality_notes
    FROM raw_readings"""

HOURLY_FIRST = f"SELECT * EXCLUDE (id) {first_per_hour('raw_readings', 'id')}"

LOCAL_REPORTING_DAY = f"""
    SELECT id, city, timestamp, {CITY_ZONE_EXPR} AS city_tz, {wall_time()} AS local_ts,
        {reporting_day()} AS reporting_day, {_YEAR_WEEK} AS year_week
    FROM raw_readings"""

GOLD_DAILY = gold(INITIAL_SILVER, "2025-01-06")

BI_FEATURES = bi(f"({GOLD_DAILY})", "2025-01-06")

WEEKLY_ROLLUP_ISO = f"""
    SELECT city, country, isoyear(reporting_day) || strftime(reporting_day, '-W%V') AS year_week,
        date_trunc('week', reporting_day)::DATE AS week_start, {_WEEKLY_METRICS}
    FROM daily_archive GROUP BY city, country, year_week, week_start"""

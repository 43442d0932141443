"""Shared DuckDB expressions for the reference queries in each package's ``sql`` module.

The reference SQL favours readability over speed and shares no code or constants with the Spark
implementation. The tests compare the results of the two.
"""

QUALITY_FLAG_EXPR = """CASE
    WHEN temperature < -50 OR temperature > 60 OR humidity < 0 OR humidity > 100 OR wind_speed < 0
        THEN 'invalid'
    WHEN temperature < -20 OR temperature > 50 THEN 'suspect'
    ELSE 'valid' END"""

QUALITY_NOTE_EXPR = """CASE
    WHEN temperature < -50 OR temperature > 60 THEN 'Temperature out of physical range'
    WHEN humidity < 0 OR humidity > 100 THEN 'Humidity out of range'
    WHEN wind_speed < 0 THEN 'Negative wind speed'
    WHEN temperature < -20 OR temperature > 50 THEN 'Temperature suspect for Australian conditions'
    END"""

CITY_ZONE_EXPR = """CASE WHEN city IN ('Brisbane', 'Sydney', 'Melbourne', 'Perth', 'Adelaide')
    THEN 'Australia/' || city ELSE 'Australia/Sydney' END"""

READING_KEY_EXPR = """md5(city || '|'
    || replace(strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''))"""

DAILY_KEY_EXPR = "md5(city || '|' || strftime(reporting_day, '%Y-%m-%d'))"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
CATEGORY_EXPR = f"nullif(lower(regexp_replace(weather_category, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')), '')"

KEYED_READINGS = """(
    SELECT DISTINCT * FROM raw_readings WHERE city IS NOT NULL AND timestamp IS NOT NULL)"""

PLACE_TIME_WINDOW = "PARTITION BY city, country ORDER BY timestamp, id"


def archive_days(*measures: str) -> str:
    """Build a subquery for archive rows with a non-null city and day and finite ``measures``."""
    finite_filters = "".join(f" AND isfinite({measure})" for measure in measures)
    return f"(FROM daily_archive WHERE city IS NOT NULL AND reporting_day IS NOT NULL{finite_filters})"


def place_join_condition(left: str, right: str) -> str:
    """Build a join condition on city and country, with null-safe equality on country."""
    return f"{left}.city = {right}.city AND {left}.country IS NOT DISTINCT FROM {right}.country"


def wall_time(zone: str = CITY_ZONE_EXPR) -> str:
    """Build an expression that converts ``timestamp`` to local time."""
    return f"timezone({zone}, timezone('UTC', timestamp))"


def reporting_day(zone: str = CITY_ZONE_EXPR) -> str:
    """Build an expression for the reporting day of ``timestamp``."""
    return f"({wall_time(zone)} - INTERVAL 6 HOUR)::DATE"


def day_start(day: str) -> str:
    """Build an expression for the UTC start time of a reporting day in ``city``."""
    return f"timezone('UTC', timezone({CITY_ZONE_EXPR}, ({day})::TIMESTAMP + INTERVAL 6 HOUR))"


def round_half_up(value: str, decimals: int = 2) -> str:
    """Build an expression that rounds a double's shortest decimal form, ties away from zero."""
    rounded = f"round(TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 20)), {decimals})"
    return f"coalesce({rounded}::VARCHAR::DOUBLE, {value})"


def exact_mean(value: str) -> str:
    """Build an expression for the mean to two decimals, computed in integer units of 1e-20."""
    decimal_value = f"TRY_CAST({value}::VARCHAR AS DECIMAL(30, 20))"
    scaled_sum = f"replace(sum({decimal_value})::VARCHAR, '.', '')::HUGEINT"
    divisor = f"(count({value})::HUGEINT * 1000000000000000000)"
    decimal_mean = f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})) / 100"
    float_mean = round_half_up(f"avg({value})")
    return f"CASE WHEN count({decimal_value}) = count({value}) THEN {decimal_mean} ELSE {float_mean} END"

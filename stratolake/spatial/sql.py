"""DuckDB SQL equivalents of the spatial queries, using brute-force pairwise distances."""

from stratolake.functions.sql import archive_days, reporting_day
from stratolake.layers.sql import DAILY_COLUMNS, INITIAL_SILVER

_DEDUPLICATED_REGISTER = """(
    FROM city_register QUALIFY city_id = min(city_id) OVER (PARTITION BY city, country))"""

_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

_HAVERSINE_KM = """2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

NEAREST_PLACES = f"""
    WITH places AS MATERIALIZED (FROM city_register WHERE {_VALID_COORDINATES}),
    pairs AS (
        SELECT a.city_id, b.city_id AS neighbour_id, round({_HAVERSINE_KM}, 3) AS distance_km
        FROM places a JOIN places b ON a.city_id <> b.city_id)
    SELECT city_id,
        row_number() OVER (PARTITION BY city_id ORDER BY distance_km, neighbour_id)::INTEGER
            AS neighbour_rank,
        neighbour_id, distance_km
    FROM pairs WHERE distance_km <= 500 QUALIFY neighbour_rank <= 5"""

GOLD_BY_ZONE_TABLE = f"""
    WITH zones AS (
        SELECT city, country, time_zone AS registered FROM {_DEDUPLICATED_REGISTER}
        WHERE time_zone IN (SELECT name FROM pg_timezone_names())
            AND time_zone LIKE '%/%' AND time_zone NOT LIKE 'SystemV/%'),
    zoned AS MATERIALIZED (
        SELECT *, coalesce(registered, 'Australia/Sydney') AS time_zone,
            CASE WHEN registered IS NULL THEN 'default' ELSE 'register' END AS zone_source
        FROM {INITIAL_SILVER} LEFT JOIN zones USING (city, country)
        WHERE data_quality_flag = 'valid')
    SELECT {DAILY_COLUMNS}, time_zone, zone_source
    FROM (SELECT *, {reporting_day("time_zone")} AS reporting_day FROM zoned)
    GROUP BY city, country, reporting_day, time_zone, zone_source"""

NEIGHBOUR_CHECK = f"""
    WITH anomalies AS MATERIALIZED (
        SELECT *, avg_temperature
            - avg(avg_temperature) OVER (PARTITION BY city_id, month(reporting_day)) AS anomaly
        FROM {archive_days("avg_temperature")} JOIN {_DEDUPLICATED_REGISTER} USING (city, country)
        WHERE {_VALID_COORDINATES}),
    places AS (SELECT DISTINCT city_id, latitude, longitude FROM anomalies),
    links AS (
        SELECT a.city_id, b.city_id AS neighbour_id, {_HAVERSINE_KM} AS distance
        FROM places a JOIN places b ON a.city_id <> b.city_id WHERE distance <= 1000
        QUALIFY row_number() OVER (PARTITION BY a.city_id ORDER BY distance, neighbour_id) <= 5)
    SELECT own.city, own.country, own.reporting_day, own.anomaly,
        median(other.anomaly) AS neighbour_anomaly, count(*) AS neighbour_count
    FROM anomalies own JOIN links USING (city_id)
    JOIN anomalies other ON other.city_id = neighbour_id AND other.reporting_day = own.reporting_day
    GROUP BY own.city, own.country, own.reporting_day, own.anomaly
    HAVING neighbour_count >= 2 AND abs(own.anomaly - neighbour_anomaly) > 5"""

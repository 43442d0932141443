"""DuckDB SQL equivalents of the climate queries."""

from stratolake.functions.sql import archive_days, round_half_up, place_join_condition

_AVG_TEMPERATURE_DAYS = archive_days("avg_temperature")
_MAX_TEMPERATURE_DAYS = archive_days("max_temperature")

PERIOD_ROLLUP_WEIGHTED = f"""
    SELECT CASE grouping(country, city, calendar_year, calendar_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'place' WHEN 7 THEN 'country'
            ELSE 'all' END AS rollup_level,
        country, city, calendar_year, calendar_month,
        count(*) AS day_count, sum(total_readings)::BIGINT AS readings,
        sum(avg_temperature * total_readings) / sum(total_readings) AS mean_temperature,
        max(max_temperature) FILTER (isfinite(max_temperature)) AS max_temperature,
        min(min_temperature) FILTER (isfinite(min_temperature)) AS min_temperature
    FROM (
        SELECT *, year(reporting_day)::INTEGER AS calendar_year,
            month(reporting_day)::INTEGER AS calendar_month
        FROM {_AVG_TEMPERATURE_DAYS} WHERE total_readings > 0)
    GROUP BY ROLLUP (country, city, calendar_year, calendar_month)
    HAVING count(*) > 0"""

BAND_DAYS_BY_MONTH = f"""
    SELECT city, country, date_trunc('month', reporting_day)::DATE AS month_start,
        count(*) AS day_count,
        count(*) FILTER (avg_temperature < 10) AS cold_days,
        count(*) FILTER (avg_temperature >= 10 AND avg_temperature < 20) AS mild_days,
        count(*) FILTER (avg_temperature >= 20 AND avg_temperature < 28) AS warm_days,
        day_count - cold_days - mild_days - warm_days AS hot_days,
        count(*) FILTER (avg_humidity < 30) AS dry_days,
        count(*) FILTER (avg_humidity >= 30 AND avg_humidity < 60) AS comfortable_days,
        count(*) FILTER (avg_humidity >= 60 AND avg_humidity < 80) AS humid_days,
        day_count - dry_days - comfortable_days - humid_days AS very_humid_days,
        count(*) FILTER ((isnan(avg_temperature) OR isnan(avg_humidity)) IS NOT FALSE)
            AS unmeasured_days
    FROM {archive_days()} GROUP BY city, country, month_start"""

YEAR_OVER_YEAR = f"""
    SELECT a.city, a.country, date_trunc('month', a.reporting_day)::DATE AS month_start,
        count(*) AS day_count, count(b.city) AS matched_days,
        avg(a.avg_temperature) FILTER (b.city IS NOT NULL) AS mean_this_year,
        avg(b.avg_temperature) AS mean_last_year, mean_this_year - mean_last_year AS mean_change
    FROM {_AVG_TEMPERATURE_DAYS} a LEFT JOIN {_AVG_TEMPERATURE_DAYS} b ON {place_join_condition("a", "b")}
        AND year(b.reporting_day) = year(a.reporting_day) - 1
        AND strftime(b.reporting_day, '%m-%d') = strftime(a.reporting_day, '%m-%d')
    GROUP BY a.city, a.country, month_start"""

ROLLING_TEMPERATURE = f"""
    SELECT a.city, a.country, a.reporting_day, a.avg_temperature,
        count(*) FILTER (b.reporting_day > a.reporting_day - 7) AS days_7,
        avg(b.avg_temperature) FILTER (b.reporting_day > a.reporting_day - 7) AS mean_7,
        count(*) AS days_30, avg(b.avg_temperature) AS mean_30,
        max({round_half_up("a.avg_temperature - b.avg_temperature")})
            FILTER (b.reporting_day = a.reporting_day - 1) AS day_change
    FROM {_AVG_TEMPERATURE_DAYS} a JOIN {_AVG_TEMPERATURE_DAYS} b ON {place_join_condition("a", "b")}
        AND b.reporting_day BETWEEN a.reporting_day - 29 AND a.reporting_day
    GROUP BY a.city, a.country, a.reporting_day, a.avg_temperature"""

SMOOTHED_TEMPERATURE = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT city, country, reporting_day, avg_temperature,
            row_number() OVER (PARTITION BY city, country ORDER BY reporting_day) AS position
        FROM {_AVG_TEMPERATURE_DAYS}),
    steps AS (
        SELECT *, avg_temperature AS smoothed FROM numbered WHERE position = 1
        UNION ALL
        SELECT n.*, pow(0.8, n.reporting_day - s.reporting_day) * s.smoothed
            + (1 - pow(0.8, n.reporting_day - s.reporting_day)) * n.avg_temperature
        FROM steps s JOIN numbered n ON {place_join_condition("s", "n")} AND n.position = s.position + 1)
    SELECT * EXCLUDE (position) FROM steps"""

MONTHLY_NORMALS = f"""
    SELECT city, country, month(reporting_day)::INTEGER AS calendar_month, count(*) AS day_count,
        count(DISTINCT year(reporting_day)) AS year_count, avg(avg_temperature) AS mean_temperature,
        stddev_samp(avg_temperature) AS stddev_temperature,
        quantile_cont(avg_temperature, 0.1) AS p10, quantile_cont(avg_temperature, 0.5) AS p50,
        quantile_cont(avg_temperature, 0.9) AS p90
    FROM {_AVG_TEMPERATURE_DAYS} GROUP BY ALL"""

DAILY_ANOMALIES = f"""
    WITH numbered AS (
        SELECT *, dayofyear(make_date(2000, month(reporting_day), day(reporting_day))) AS position
        FROM {_AVG_TEMPERATURE_DAYS})
    SELECT a.city, a.country, a.reporting_day, a.avg_temperature, count(b.city) AS baseline_days,
        CASE WHEN baseline_days >= 10 THEN avg(b.avg_temperature) END AS baseline_mean,
        a.avg_temperature - baseline_mean AS anomaly,
        CASE WHEN min(b.avg_temperature) < max(b.avg_temperature)
            THEN anomaly / stddev_samp(b.avg_temperature) END AS z_score
    FROM (SELECT *, (position + 366 + unnest(range(-7, 8))) % 366 AS near FROM numbered) a
    LEFT JOIN numbered b ON {place_join_condition("a", "b")} AND a.near = b.position % 366
        AND abs(a.reporting_day - b.reporting_day) > 30
    GROUP BY a.city, a.country, a.reporting_day, a.avg_temperature"""

HOT_SPELLS = f"""
    WITH thresholds AS (
        SELECT city, country,
            list_sort(list(max_temperature))[(9 * count(*) + 9) // 10] AS threshold
        FROM {_MAX_TEMPERATURE_DAYS} GROUP BY city, country),
    hot AS (
        SELECT d.*, threshold, reporting_day - row_number()
            OVER (PARTITION BY d.city, d.country ORDER BY reporting_day)::INTEGER AS spell
        FROM {_MAX_TEMPERATURE_DAYS} d JOIN thresholds t ON {place_join_condition("d", "t")}
        WHERE max_temperature >= threshold)
    SELECT city, country, min(reporting_day) AS first_day, max(reporting_day) AS last_day,
        count(*) AS day_count, threshold, max(max_temperature) AS peak_temperature,
        first(reporting_day ORDER BY max_temperature DESC, reporting_day) AS peak_day
    FROM hot GROUP BY city, country, threshold, spell HAVING day_count >= 3"""

RECORD_DAYS = " UNION ALL ".join(
    f"""
    SELECT r.*, min(d.reporting_day) AS previous_day
    FROM (
        SELECT city, country, reporting_day, '{record_type}' AS record_type, {column} AS temperature,
            {agg_function}({column}) OVER earlier AS previous_record
        FROM {archive_days(column)}
        WINDOW earlier AS (PARTITION BY city, country ORDER BY reporting_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER earlier >= 30 AND temperature {comparison_op} previous_record) r
    JOIN daily_archive d ON {place_join_condition("r", "d")} AND d.{column} = previous_record
    GROUP BY ALL"""
    for record_type, column, agg_function, comparison_op in (
        ("high", "max_temperature", "max", ">"),
        ("low", "min_temperature", "min", "<"),
    )
)

HOTTEST_PLACES = f"""
    SELECT country, reporting_day,
        row_number() OVER (league ORDER BY max_temperature DESC, city)::INTEGER AS heat_rank,
        city, max_temperature, count(*) OVER league AS cities_reporting
    FROM {_MAX_TEMPERATURE_DAYS}
    WINDOW league AS (PARTITION BY country, reporting_day)
    QUALIFY heat_rank <= 5"""

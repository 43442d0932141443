"""DuckDB reference queries for the expected table contents after each run."""

from collections.abc import Sequence

from stratolake.functions.sql import DAILY_KEY_EXPR, day_start, reporting_day
from stratolake.layers import sql as layers

_KEYED_LAYER_BUILDERS = {
    "bronze": layers.bronze,
    "silver": layers.silver,
    "gold": layers.gold,
    "bi": layers.bi,
}


def _merged(stored: str, source: str) -> str:
    match_count = (
        f"(SELECT count(*) FROM {source} s WHERE s.surrogate_key = t.surrogate_key)"
    )
    return f"""
        SELECT t.* FROM {stored} t WHERE {match_count} <> 1
        UNION ALL
        SELECT u.* FROM {stored} t JOIN {source} u ON u.surrogate_key = t.surrogate_key
        WHERE {match_count} = 1
        UNION ALL
        SELECT * FROM {source} ANTI JOIN {stored} USING (surrogate_key)"""


def build_run_ctes(runs: Sequence[tuple[str, str]]) -> str:
    """Build a WITH clause for a sequence of (readings table, run date) pairs.

    For each run n and keyed layer, it defines the merge source ``<layer>_source_n`` and the
    resulting table ``<layer>_n``.
    """
    ctes = []
    for run_number, (upstream, run_date) in enumerate(runs, start=1):
        for layer, build_sql in _KEYED_LAYER_BUILDERS.items():
            source = f"{layer}_source_{run_number}"
            stored = (
                _merged(f"{layer}_{run_number - 1}", source)
                if run_number > 1
                else f"FROM {source}"
            )
            ctes.append(f"{source} AS MATERIALIZED ({build_sql(upstream, run_date)})")
            ctes.append(f"{layer}_{run_number} AS MATERIALIZED ({stored})")
            upstream = f"{layer}_{run_number}"
    return "WITH " + ",\n".join(ctes)


_FIRST = ("raw_readings", "2025-01-06")
_SECOND = ("next_readings", "2025-01-07")
_ONE_RUN_CTES = build_run_ctes([_FIRST])
_TWO_RUN_CTES = build_run_ctes([_FIRST, _SECOND])

BRONZE_LOAD = f"{_ONE_RUN_CTES} FROM bronze_1"
SILVER_LOAD = f"{_ONE_RUN_CTES} FROM silver_1"
GOLD_LOAD = f"{_ONE_RUN_CTES} FROM gold_1"
BI_LOAD = layers.bi(
    f"(SELECT {DAILY_KEY_EXPR} AS surrogate_key, * FROM daily_archive)", "2025-01-06"
)

BRONZE_MERGE = f"{_TWO_RUN_CTES} FROM bronze_2"
SILVER_MERGE = f"{_TWO_RUN_CTES} FROM silver_2"
GOLD_MERGE = f"{_TWO_RUN_CTES} FROM gold_2"
BI_MERGE = f"{_TWO_RUN_CTES} FROM bi_2"

REPORT_CITY_SUMMARY = layers.city_summary("daily_archive", "2025-01-06")
REPORT_WEEKLY_ROLLUP = layers.weekly_rollup("daily_archive", "2025-01-06")

DAILY_RUN = f"{_TWO_RUN_CTES} {layers.weekly_rollup('gold_2', '2025-01-07')}"
DAILY_RUN_RESTART = f"{_TWO_RUN_CTES} {layers.city_summary('gold_2', '2025-01-07')}"

DASHBOARD_EXPORT = f"""
    {_TWO_RUN_CTES}
    SELECT DATE '2025-01-06' AS run_date, * FROM bi_1
    UNION ALL SELECT DATE '2025-01-07', * FROM bi_2"""

_IS_EXPIRED = f"""coalesce(
    date_trunc('hour', timestamp) + INTERVAL 1 HOUR <= {day_start("DATE '2024-10-06'")}, false)"""

READING_RETENTION = f"""
    {_TWO_RUN_CTES},
    readings AS (
        SELECT 'bronze' AS layer, city, timestamp FROM bronze_2 WHERE NOT {_IS_EXPIRED}
        UNION ALL SELECT 'silver', city, timestamp FROM silver_2 WHERE NOT {_IS_EXPIRED}
        UNION ALL SELECT 'refused', city, timestamp FROM next_readings WHERE {_IS_EXPIRED}),
    days AS (
        FROM gold_1 WHERE reporting_day < '2024-10-06'
        UNION ALL FROM gold_2 WHERE coalesce(reporting_day >= '2024-10-06', true))
    SELECT city, reporting_day,
        count(*) FILTER (layer = 'bronze') AS bronze_rows,
        count(*) FILTER (layer = 'silver') AS silver_rows,
        count(total_readings) AS gold_rows,
        count(*) FILTER (layer = 'refused') AS refused_rows,
        coalesce(sum(total_readings), 0)::BIGINT AS gold_readings,
        max(aggregated_at) AS last_aggregated_at
    FROM (
        SELECT layer, city, {reporting_day()} AS reporting_day FROM readings
        UNION ALL BY NAME FROM days)
    GROUP BY city, reporting_day"""


def _row_counts_sql(run_number: int, readings: str, run_date: str) -> str:
    unkeyed_tables = {
        "staging": readings,
        "city_summary": f"({layers.city_summary(f'gold_{run_number}', run_date)})",
        "weekly_rollup": f"({layers.weekly_rollup(f'gold_{run_number}', run_date)})",
    }
    tables = [(name, "NULL::BIGINT", table) for name, table in unkeyed_tables.items()]
    tables += [
        (name, "count(*) - count(surrogate_key)", f"{name}_{run_number}")
        for name in _KEYED_LAYER_BUILDERS
    ]
    return " UNION ALL ".join(
        f"""SELECT {run_number} AS run_number, '{name}' AS layer, count(*) AS row_count,
            {null_key_count} AS null_key_rows FROM {table}"""
        for name, null_key_count, table in tables
    )


DAILY_RUN_ROW_COUNTS = f"""
    {build_run_ctes([_FIRST, _SECOND, _SECOND])}
    {_row_counts_sql(1, *_FIRST)}
    UNION ALL {_row_counts_sql(2, *_SECOND)}
    UNION ALL {_row_counts_sql(3, *_SECOND)}"""

SILVER_REPLACE_HOURS = f"""
    {_TWO_RUN_CTES}
    SELECT * REPLACE (
        CASE WHEN EXISTS (
            FROM next_readings n
            WHERE n.city IS NOT DISTINCT FROM s.city
                AND date_trunc('hour', n.timestamp)
                    IS NOT DISTINCT FROM date_trunc('hour', s.timestamp))
        THEN processed_at ELSE TIMESTAMP '2025-01-06' END AS processed_at)
    FROM silver_source_2 s"""

_REBUILT_GOLD = layers.gold("silver_source_2", "2025-01-07")

GOLD_INCREMENTAL = (
    f"{_TWO_RUN_CTES} SELECT * EXCLUDE (aggregated_at) FROM ({_REBUILT_GOLD})"
)


def _rebuild_diff_sql(gold: str) -> str:
    metrics_template = """[{0}.total_readings, {0}.avg_temperature, {0}.max_temperature,
        {0}.min_temperature, {0}.avg_feels_like, {0}.avg_humidity, {0}.avg_wind_speed,
        {0}.avg_pressure]"""
    return f"""
        {_TWO_RUN_CTES}
        SELECT coalesce(o.city, n.city) AS city, coalesce(o.country, n.country) AS country,
            coalesce(o.reporting_day, n.reporting_day) AS reporting_day,
            CASE WHEN o.total_readings IS NULL THEN 'added'
                WHEN n.total_readings IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
            o.avg_temperature AS old_avg_temperature, n.avg_temperature AS new_avg_temperature,
            o.total_readings AS old_readings, n.total_readings AS new_readings
        FROM {gold} o FULL JOIN ({_REBUILT_GOLD}) n
            ON o.city IS NOT DISTINCT FROM n.city AND o.country IS NOT DISTINCT FROM n.country
            AND o.reporting_day IS NOT DISTINCT FROM n.reporting_day
        WHERE {metrics_template.format("o")} IS DISTINCT FROM {metrics_template.format("n")}"""


GOLD_RESTATEMENTS = _rebuild_diff_sql("gold_1")
GOLD_DRIFT = _rebuild_diff_sql("gold_2")

MERGE_CONFLICTS = _TWO_RUN_CTES + " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, surrogate_key, city, sum(copies)::BIGINT AS source_rows, stored_rows,
        count(*) AS source_versions
    FROM (SELECT *, count(*) AS copies FROM {layer}_source_2 GROUP BY ALL)
    JOIN (SELECT surrogate_key, count(*) AS stored_rows FROM {layer}_1 GROUP BY ALL)
        USING (surrogate_key)
    GROUP BY surrogate_key, city, stored_rows HAVING source_rows > 1"""
    for layer in ("bronze", "gold")
)

LAYER_GRAIN_AUDIT = _TWO_RUN_CTES + " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, city, count(*) AS row_count,
        count(*) - count(surrogate_key) AS null_key_rows,
        count(DISTINCT surrogate_key) FILTER (copies > 1) AS repeated_keys,
        count(*) - count(DISTINCT row({grain})) AS surplus_rows,
        null_key_rows = 0 AND repeated_keys = 0 AND surplus_rows = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY surrogate_key) AS copies FROM {layer}_2)
    GROUP BY city"""
    for layer, grain in (
        ("bronze", "timestamp"),
        ("silver", "date_trunc('hour', timestamp)"),
        ("gold", "country, reporting_day"),
        ("bi", "country, reporting_day"),
    )
)

_CONVERTIBLE = r"""(
    SELECT * REPLACE (humidity::DOUBLE AS humidity, wind_direction::DOUBLE AS wind_direction,
        visibility::DOUBLE AS visibility, TRY_CAST(pressure AS DOUBLE) AS pressure)
    FROM reshaped_readings
    WHERE regexp_full_match(coalesce(pressure, ''), ' *([+-]?[0-9]+(\.[0-9]+)?)? *'))"""

BRONZE_CONFORM_RESHAPED = layers.bronze(_CONVERTIBLE, "2025-01-13")

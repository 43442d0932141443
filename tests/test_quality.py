import os
import statistics
import unicodedata
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stratolake.history.cardinality import (
    estimate_cardinalities,
    build_snapshot_sketches,
)
from stratolake.history.queries import approx_distinct_readings
from stratolake.history.sql import DELIVERIES
from stratolake.operators.sizing import DEFAULT_GROUP_ROWS, GROUP_ROWS_SETTING
from stratolake.quality import queries
from stratolake.quality.collectors import find_unit_mismatches, find_future_timestamps
from stratolake.quality.profiles import QUANTILES
from stratolake.quality.screening import flag_by_limits, split_by_quality
from stratolake.sources import datasets
from stratolake.sources.schemas import QUALITY_LIMITS_SCHEMA
from stratolake.sources.table import Table
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    grouped,
    place_of,
    make_reading,
    collect_rows,
    settings,
    collect_values,
)


def test_each_reading_is_either_accepted_or_quarantined(spark, awkward, folder):
    readings = datasets.raw_readings(spark, awkward.path)
    accepted = Table(folder / "accepted")
    quarantine = Table(folder / "quarantine")
    counts = split_by_quality(readings, accepted, quarantine)
    assert counts == (accepted.read().count(), quarantine.read().count())
    assert_same_rows(
        accepted.read().union(quarantine.read().select(readings.columns)), readings
    )


def test_large_rule_set_evaluates_rows_with_the_same_id_independently(spark):
    rules = [
        (150 - n, None, "humidity", None, n, "suspect", f"over {n}") for n in range(150)
    ]
    rows = [
        make_reading(1, "Perth", None, humidity=value) for value in (0.0, 2.5, 149.5)
    ]
    flagged_df = flag_by_limits(
        make_df(spark, rows), make_df(spark, rules, QUALITY_LIMITS_SCHEMA)
    )
    assert_same_rows(
        flagged_df.select("humidity", "rule_id", "data_quality_notes", "rules_broken"),
        [(0.0, None, None, 0), (2.5, 148, "over 2", 3), (149.5, 1, "over 149", 150)],
    )


def test_snapshot_inventory_summarises_backlog(spark, awkward):
    inventory = queries.snapshot_inventory(spark, awkward.path)
    expected = awkward.rows(
        """SELECT run_date, count(*), count(DISTINCT id), min(timestamp), max(timestamp)
        FROM backlog_readings GROUP BY run_date"""
    )
    assert_same_rows(
        inventory.filter("not is_missing").drop("is_missing", "file_count"), expected
    )
    assert inventory.filter("is_missing").count() == 2


def test_city_name_variants_match_python_reference(spark, data):
    spellings = data.rows(
        "SELECT city, count(DISTINCT id) AS n FROM raw_readings WHERE city IS NOT NULL GROUP BY 1"
    )

    def normalise_city_name(row: dict) -> str:
        return " ".join(unicodedata.normalize("NFKC", row["city"]).lower().split())

    expected = []
    for name, variants in grouped(spellings, normalise_city_name).items():
        _, canonical = min((-row["n"], row["city"]) for row in variants)
        if name and len(variants) > 1:
            expected += [
                (v["city"], name, v["n"], canonical, v["city"] == canonical)
                for v in variants
            ]
    assert expected
    assert_same_rows(queries.city_name_variants(spark, data.path), expected)


@pytest.mark.parametrize("group_rows", [DEFAULT_GROUP_ROWS, 60])
def test_clipped_baseline_matches_per_group_sigma_clipping(spark, data, group_rows):
    readings = data.rows(
        """SELECT DISTINCT id, city, country, month(timestamp) AS month, temperature
        FROM raw_readings WHERE city IS NOT NULL AND month IS NOT NULL AND isfinite(temperature)"""
    )
    expected = []
    for group_key, rows in grouped(
        readings, lambda row: (*place_of(row), row["month"])
    ).items():
        values, iterations = [row["temperature"] for row in rows], 0
        while len(rows) >= 20:
            mean, stddev = statistics.mean(values), statistics.stdev(values)
            inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
            if inliers == values:
                limits = (mean - 3 * stddev, mean + 3 * stddev)
                expected.append(
                    (
                        *group_key,
                        len(rows),
                        len(inliers),
                        iterations,
                        mean,
                        stddev,
                        *limits,
                    )
                )
                break
            values, iterations = inliers, iterations + 1
    assert max(row[5] for row in expected) > 1
    with settings(spark, {GROUP_ROWS_SETTING: group_rows}):
        assert_same_rows(queries.clipped_baseline(spark, data.path), expected)


def test_unit_mismatches_are_repaired_only_when_converted_value_is_plausible(spark):
    rows = [
        make_reading(
            1, "Perth", None, temperature=293.15, feels_like=290.0, pressure=29.92
        ),
        make_reading(2, None, None, temperature=99.0, pressure=101.3),
        make_reading(3, "Perth", None, temperature=NAN, feels_like=None, pressure=0.0),
    ]
    repairs = find_unit_mismatches(make_df(spark, rows * 2)).select(
        "id", "sent_unit", "repaired_value"
    )
    expected = [
        (1, "K", 20.0),
        (1, "K", 16.85),
        (1, "inHg", 1013.21),
        (2, "kPa", 1013.0),
    ]
    assert_same_rows(repairs, expected)


def test_future_timestamps_are_detected_despite_late_data_duplicates_and_gaps(spark):
    def make_timestamp(row_id: int) -> str:
        offset_hours = {-3: 10, 700: 10}.get(row_id, -200 if row_id % 10 == 1 else 0)
        gap = timedelta(days=90 if row_id > 400 else 0)
        return str(
            datetime(2024, 1, 1)
            + gap
            + timedelta(hours=offset_hours, seconds=10 * row_id)
        )

    rows = [
        make_reading(row_id, "Perth", make_timestamp(row_id))
        for row_id in [*range(-200, 1000), *[11] * 999]
    ]
    detected_df = find_future_timestamps(
        make_df(spark, [*rows, make_reading(1000, None, None)])
    )
    assert sorted(collect_values(detected_df, "id")) == [-3, 700]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_injected_future_timestamps_are_detected_at_each_scale_factor(spark, scale):
    readings = datasets.raw_readings(spark, f"{os.environ['TEST_DATA_DIR']}/{scale}")
    readings = readings.filter("timestamp is not null")
    max_id, row_count = readings.select(F.max("id"), F.count("*")).first()
    # The reading with the highest id may have arrived days late, so first set it to the export time.
    sent_at = f"if(id = {max_id}, timestamp_ntz'{datasets.RAW_DATE}', timestamp)"
    is_injected = (F.xxhash64("id") % 100 == 0) | (F.col("id") == max_id)
    future_timestamp = F.when(is_injected, F.expr(f"{sent_at} + interval 10 hours"))
    shifted_df = readings.withColumn(
        "timestamp", F.coalesce(future_timestamp, "timestamp")
    )

    injected_ids = set(collect_values(readings.filter(is_injected), "id"))
    detected_ids = set(collect_values(find_future_timestamps(shifted_df), "id"))
    assert len(detected_ids & injected_ids) >= 0.9 * len(injected_ids)
    assert len(detected_ids - injected_ids) <= 0.003 * row_count
    assert max_id in detected_ids
    sparse_id_result = find_future_timestamps(
        shifted_df.withColumn("id", F.col("id") * 20)
    )
    assert set(collect_values(sparse_id_result, "id")) == {
        20 * row_id for row_id in detected_ids
    }


def test_approx_percentiles_are_within_rank_tolerance(spark, data):
    values = data.rows("""SELECT city, measure, value
        FROM raw_readings
        UNPIVOT (value FOR measure IN (temperature, humidity, wind_speed, pressure))
        WHERE city IS NOT NULL AND isfinite(value) ORDER BY value""")
    groups = grouped(values, lambda row: ("city", row["city"], row["measure"]))
    groups |= grouped(values, lambda row: ("all", None, row["measure"]))
    actual = collect_rows(queries.approx_measure_percentiles(spark, data.path))
    assert len(actual) == len(groups)
    for row in actual:
        sorted_values = [
            entry["value"]
            for entry in groups[row["scope"], row["city"], row["measure"]]
        ]
        assert row["readings"] == len(sorted_values)
        tolerance = 0.002 * len(sorted_values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    exact = data.rows(
        f"""SELECT coalesce(month, 'all') AS month_label, count(*) AS delivered_rows,
            count(DISTINCT (city, timestamp)) AS distinct_readings,
            count(DISTINCT (city, date_trunc('hour', timestamp))) AS distinct_city_hours
        FROM (SELECT *, strftime(timestamp, '%Y-%m') AS month FROM {DELIVERIES})
        WHERE city IS NOT NULL AND timestamp IS NOT NULL GROUP BY ROLLUP (month) ORDER BY 1"""
    )
    estimated = collect_rows(
        approx_distinct_readings(spark, data.path).orderBy("month_label")
    )
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual["month_label"] == expected["month_label"]
        assert actual["delivered_rows"] == expected["delivered_rows"]
        for name in ("distinct_readings", "distinct_city_hours"):
            assert abs(actual[name] - expected[name]) <= max(2, 0.03 * expected[name])


def test_redelivered_snapshot_increases_row_count_but_not_distinct_count(
    spark, awkward, folder
):
    sketches = Table(folder / "summaries")
    totals = []
    for run_date in (datasets.RAW_DATE, datasets.NEXT_DATE):
        snapshot = datasets.next_readings(spark, awkward.path)
        sketches.append(
            build_snapshot_sketches(snapshot.withColumn("run_date", F.lit(run_date)))
        )
        totals.append(
            estimate_cardinalities(sketches.read())
            .filter("month_label = 'all'")
            .first()
        )
    assert totals[1]["delivered_rows"] == 2 * totals[0]["delivered_rows"]
    assert totals[1]["distinct_readings"] == totals[0]["distinct_readings"]

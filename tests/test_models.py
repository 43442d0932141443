import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratolake.functions.sql import CATEGORY_EXPR, archive_days, place_join_condition
from stratolake.models import queries
from stratolake.models.climates import (
    ANOMALY_FEATURES,
    cluster_climates,
    detect_anomalous_days,
)
from stratolake.models.forecast import evaluate_forecasts, forecast_next_day
from stratolake.models.imputation import (
    evaluate_category_accuracy,
    impute_categories,
    impute_feels_like,
)
from stratolake.sources.datasets import daily_archive
from tests.support import (
    assert_same_rows,
    make_df,
    grouped,
    place_of,
    make_reading,
    collect_rows,
    settings,
    collect_values,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_seasonal_trends_match_numpy_least_squares_per_place(spark, data):
    expected = []
    for place, rows in grouped(
        data.rows(archive_days("avg_temperature")), place_of
    ).items():
        days = [row["reporting_day"] for row in rows]
        years = {day.year for day in days}
        months = {day.month for day in days}
        if len(days) >= 100 and len(years) >= 2 and len(months) >= 4:
            elapsed_years = np.array(
                [(day - date(2020, 1, 1)).days / 365.25 for day in days]
            )
            angle = math.tau * elapsed_years
            design_matrix = np.column_stack(
                [elapsed_years**0, elapsed_years, np.cos(angle), np.sin(angle)]
            )
            weights, (rss,), *_ = np.linalg.lstsq(
                design_matrix, [r["avg_temperature"] for r in rows]
            )
            amplitude = math.hypot(*weights[2:])
            rmse = math.sqrt(rss / len(days))
            expected.append((*place, len(days), *weights[:2], amplitude, rmse))
    assert expected
    assert_same_rows(
        queries.seasonal_trend_fit(spark, data.path), expected, tolerance=1e-7
    )


def test_anomaly_scores_match_squared_mahalanobis_distance_per_place(spark, data):
    expected = []
    for place, rows in grouped(
        data.rows(archive_days(*ANOMALY_FEATURES)), place_of
    ).items():
        features = np.array([[row[name] for name in ANOMALY_FEATURES] for row in rows])
        if len(rows) < 60 or not np.ptp(features, axis=0).all():
            continue
        centred = features - features.mean(axis=0)
        scores = (centred @ np.linalg.inv(np.cov(features.T)) * centred).sum(axis=1)
        expected += [
            (*place, row["reporting_day"], score, len(rows))
            for row, score in zip(rows, scores)
            if score > 13.28
        ]
    assert expected
    assert_same_rows(queries.unusual_days(spark, data.path), expected)


def test_imputed_feels_like_matches_numpy_least_squares(spark, data):
    valid_rows = data.rows(
        """SELECT DISTINCT * FROM raw_readings WHERE temperature BETWEEN -20 AND 50
            AND humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 60"""
    )

    def build_features(row: dict) -> list[float]:
        temperature = row["temperature"]
        humidity = row["humidity"]
        return [1, temperature, humidity, row["wind_speed"], temperature * humidity]

    labelled_rows = [row for row in valid_rows if row["feels_like"] is not None]
    train_rows = [row for row in labelled_rows if -60 <= row["feels_like"] <= 65]
    weights, *_ = np.linalg.lstsq(
        [build_features(row) for row in train_rows],
        [row["feels_like"] for row in train_rows],
    )
    expected = [
        (
            row["id"],
            row["city"],
            row["timestamp"],
            weights @ build_features(row),
            len(train_rows),
        )
        for row in valid_rows
        if row["feels_like"] is None
    ]
    assert expected
    assert_same_rows(
        queries.feels_like_fill(spark, data.path), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("size", [0, 30])
def test_imputed_feels_like_is_null_without_unique_fit(spark, size):
    rows = [
        make_reading(n, "Perth", None, temperature=n / 2, humidity=n * 7 % 90.0)
        for n in range(size)
    ]
    imputed_df = impute_feels_like(
        make_df(spark, [*rows, make_reading(99, None, None, feels_like=None)])
    )
    assert_same_rows(imputed_df, [(99, None, None, None, size)])


@pytest.mark.parametrize("wind", [0.1, 0.7, 3.1, 5.3, 9.9, 17.3])
def test_imputed_feels_like_is_null_for_constant_wind_across_partitions(spark, wind):
    rng = np.random.default_rng(0)
    rows = [
        make_reading(
            n,
            "Perth",
            None,
            temperature=t,
            humidity=h,
            feels_like=feels_like,
            wind_speed=wind,
        )
        for n, (t, h, feels_like) in enumerate(rng.uniform(0, 40, (200, 3)))
    ]
    readings_df = make_df(
        spark, [*rows, make_reading(200, None, None, feels_like=None)]
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(impute_feels_like(readings_df), [(200, None, None, None, 200)])


def test_anomaly_detection_skips_places_with_constant_feature_across_files(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    rows = [
        (
            f"Town {town}",
            "AU",
            date(2020, 1, 1) + timedelta(day),
            *values,
            990.27 + town * 0.71,
        )
        for town in range(60)
        for day, values in enumerate(rng.standard_t(3, (150 + town, 3)))
    ]
    feature_schema = ", ".join(f"{name} double" for name in ANOMALY_FEATURES)
    daily_df = make_df(
        spark,
        rows,
        f"city string, country string, reporting_day date, {feature_schema}",
    )
    daily_df.repartition(7).write.parquet(str(tmp_path / "days"))
    with settings(spark, NO_COALESCE_CONF):
        assert detect_anomalous_days(
            spark.read.parquet(str(tmp_path / "days"))
        ).isEmpty()


def test_forecasts_cover_test_year_and_beat_persistence_baseline(spark, data):
    forecasts_df = queries.next_day_forecast(spark, data.path)
    days_sql = archive_days("avg_temperature")
    expected = data.rows(
        f"""SELECT a.city, a.country, a.reporting_day, a.avg_temperature,
            b.avg_temperature AS before
        FROM {days_sql} a JOIN {days_sql} b
            ON {place_join_condition("a", "b")} AND b.reporting_day = a.reporting_day - 1
        WHERE a.reporting_day >= '2023-01-01'"""
    )
    assert_same_rows(forecasts_df.drop("predicted_temperature"), expected)
    assert np.isfinite(collect_values(forecasts_df, "predicted_temperature")).all()
    metrics = evaluate_forecasts(forecasts_df)
    assert metrics["rmse"] <= 0.95 * metrics["persistence_rmse"]


def test_forecast_has_no_leakage_from_target_or_future_days(spark, awkward):
    archive_df = daily_archive(spark, awkward.path)
    cutoff = "date'2023-02-10'"
    perturbed_temperature = F.expr(
        f"avg_temperature + if(reporting_day >= {cutoff}, 9, 0)"
    )
    baseline_df, perturbed_df = (
        forecast_next_day(df, date(2023, 1, 1)).filter(f"reporting_day <= {cutoff}")
        for df in (
            archive_df,
            archive_df.withColumn("avg_temperature", perturbed_temperature),
        )
    )
    assert_same_rows(
        baseline_df.drop("actual_temperature"), perturbed_df.drop("actual_temperature")
    )


def test_every_reading_outside_training_set_gets_known_category(spark, awkward):
    readings_sql = f"""(
        SELECT DISTINCT id, {CATEGORY_EXPR} AS category,
            category IS NOT NULL AND timestamp < '2024-10-01' AS trains
        FROM raw_readings WHERE timestamp IS NOT NULL)"""
    predictions_df = queries.weather_category_fill(spark, awkward.path)
    expected = awkward.rows(f"SELECT id, category FROM {readings_sql} WHERE NOT trains")
    assert_same_rows(predictions_df.drop("predicted_category"), expected)
    train_categories = {
        row["category"] for row in awkward.rows(f"FROM {readings_sql} WHERE trains")
    }
    assert set(collect_values(predictions_df, "predicted_category")) <= train_categories


def test_category_accuracy_beats_majority_class_baseline_on_holdout(spark, sample):
    predictions_df = queries.weather_category_fill(spark, sample.path)
    class_counts = Counter(collect_values(predictions_df.dropna(), "actual_category"))
    assert (
        evaluate_category_accuracy(predictions_df)
        >= max(class_counts.values()) / class_counts.total() + 0.10
    )


def test_each_of_many_categories_can_be_predicted(spark):
    samples = [(label, "2024-01-01") for label in range(40) for _ in range(10 + label)]
    samples += [(label, "2025-06-01") for label in range(40)]
    rows = [
        make_reading(
            n, "Perth", time, temperature=float(label), weather_category=f"kind {label}"
        )
        for n, (label, time) in enumerate(samples)
    ]
    predictions_df = impute_categories(make_df(spark, rows), datetime(2025, 1, 1))
    pairs = collect_values(predictions_df, "actual_category", "predicted_category")
    assert sorted(pairs) == sorted((f"kind {label}",) * 2 for label in range(40))


def test_single_training_category_is_always_predicted(spark):
    rows = [
        make_reading(1, "Perth", "2024-01-01"),
        make_reading(2, None, "2024-01-02", weather_category=" "),
    ]
    predictions_df = impute_categories(make_df(spark, rows), datetime(2025, 1, 1))
    assert_same_rows(predictions_df, [(2, None, "clear")])


def test_climate_clusters_converge_with_low_inertia(spark, data):
    clusters_df = queries.climate_clusters(spark, data.path)
    expected_features = data.rows(
        f"""SELECT city, country, avg(avg_temperature), stddev(avg_temperature), avg(avg_humidity)
        FROM {archive_days("avg_temperature", "avg_humidity")} GROUP BY ALL HAVING count(*) >= 30"""
    )
    assert_same_rows(clusters_df.drop("cluster_id"), expected_features)

    values = np.array(collect_values(clusters_df, *clusters_df.columns[2:]))
    points, labels = values[:, :3], values[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct_points):
    rows = [
        (f"Town {town}", None, date(2020, 1, day), 0.1 + town % distinct_points, 55.5)
        for town in range(15)
        for day in range(1, 31)
    ]
    schema = "city string, country string, reporting_day date"
    daily_df = make_df(
        spark, rows, f"{schema}, avg_temperature double, avg_humidity double"
    )
    places = collect_rows(cluster_climates(daily_df))
    assignments = {(row["mean_temperature"] // 1, row["cluster_id"]) for row in places}
    assert (
        len(assignments)
        == len({cluster_id for _, cluster_id in assignments})
        == distinct_points
    )

import math
import zoneinfo
from datetime import date, timedelta
from itertools import count, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratolake.climate.normals import compute_monthly_anomalies
from stratolake.functions.sql import archive_days
from stratolake.sources import datasets
from stratolake.sources.schemas import CITY_REGISTER_SCHEMA, PLACE_DAY_KEY
from stratolake.spatial import queries
from stratolake.spatial.comparison import estimate_missing_days
from stratolake.spatial.homogenisation import (
    ShiftDetectionConfig,
    homogenise,
    detect_level_shifts,
    compute_neighbour_differences,
)
from stratolake.spatial.sql import NEAREST_PLACES
from stratolake.spatial.upkeep import find_register_faults
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    grouped,
    place_of,
    make_reading,
    collect_rows,
    collect_values,
)

DAILY_SCHEMA = "city string, country string, reporting_day date, avg_temperature double"


def test_time_zone_propagation_matches_python_reference(spark, data):
    register = {row["city_id"]: row for row in data.rows("FROM city_register")}
    edges = data.rows(f"FROM ({NEAREST_PLACES}) ORDER BY neighbour_rank DESC")
    valid_zones = {name for name in zoneinfo.available_timezones() if "/" in name}
    zones = {
        key: (row["time_zone"], 0, None)
        for key, row in register.items()
        if row["time_zone"] in valid_zones
    }
    for iteration in count(1):
        filled = {}
        for city_id, neighbour_id in (
            (edge["city_id"], edge["neighbour_id"]) for edge in edges
        ):
            country = register[city_id]["country"]
            same_country = (
                country is not None and country == register[neighbour_id]["country"]
            )
            if same_country and neighbour_id in zones and city_id not in zones:
                filled[city_id] = (zones[neighbour_id][0], iteration, neighbour_id)
        if not filled:
            break
        zones |= filled
    expected = [
        (key, row["city"], row["country"], *zones.get(key, (None, None, None)))
        for key, row in register.items()
    ]
    assert iteration > 1
    assert_same_rows(queries.zone_fill_from_neighbours(spark, data.path), expected)


def test_heat_events_match_flood_fill_reference(spark, data):
    hot_days = data.rows("""FROM daily_archive JOIN (
            FROM city_register QUALIFY city_id = min(city_id) OVER (PARTITION BY city, country))
            USING (city, country)
        WHERE reporting_day IS NOT NULL AND isfinite(max_temperature) AND max_temperature >= 35
            AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180""")

    def get_cell_day_key(row: dict) -> tuple[int, int, int]:
        lat_cell = math.floor(row["latitude"])
        lon_cell = math.floor(row["longitude"]) % 360
        return lat_cell, lon_cell, row["reporting_day"].toordinal()

    unvisited = dict(grouped(hot_days, get_cell_day_key))
    expected = []
    while unvisited:
        _, members = unvisited.popitem()
        for lat_cell, lon_cell, day in map(get_cell_day_key, members):
            for d_lat, d_lon, d_day in product((-1, 0, 1), repeat=3):
                members += unvisited.pop(
                    (lat_cell + d_lat, (lon_cell + d_lon) % 360, day + d_day), []
                )
        day_city_pairs = [(row["reporting_day"], row["city_id"]) for row in members]
        place_count = len({row["city_id"] for row in members})
        peak = max(row["max_temperature"] for row in members)
        expected.append(
            (
                *min(day_city_pairs),
                max(day_city_pairs)[0],
                place_count,
                len(members),
                peak,
            )
        )
    assert max(event[3] for event in expected) > 1
    assert_same_rows(queries.regional_heat_events(spark, data.path), expected)


def test_register_validation_reports_each_fault(spark):
    entries = [
        (1, "Perth", "AU", "Australia/Perth", -31.9, 115.9),
        (2, "Perth", "AU", "Australia/Eucla", 115.9, -31.9),
        (3, "Perth", "GB", "europe/london", NAN, -3.4),
        (4, "Adrift", None, "Pacific/Fiji", None, 180.0),
    ]
    rows = [make_reading(1, "Perth", None)] * 2 + [
        make_reading(2, "Sydney", None),
        make_reading(3, None, None),
    ]
    assert_same_rows(
        find_register_faults(
            make_df(spark, entries, CITY_REGISTER_SCHEMA), make_df(spark, rows)
        ),
        [
            (2, "Perth", "AU", "swapped_coordinates", 2),
            (2, "Perth", "AU", "repeated_entry", 2),
            (2, "Perth", "AU", "conflicting_zone", 2),
            (3, "Perth", "GB", "unusable_zone", 0),
            (3, "Perth", "GB", "unusable_coordinates", 0),
            (4, "Adrift", None, "no_country", 0),
            (4, "Adrift", None, "unusable_coordinates", 0),
            (None, "Sydney", "AU", "not_registered", 1),
        ],
    )


def test_imputation_outperforms_monthly_mean_on_holdout_days(spark, sample):
    archive = datasets.daily_archive(spark, sample.path)
    is_holdout = F.xxhash64(*PLACE_DAY_KEY) % 10 == 0
    register = datasets.city_register(spark, sample.path)
    estimates = estimate_missing_days(archive.where(~is_holdout), register).dropna()
    joined_df = estimates.join(compute_monthly_anomalies(archive), list(PLACE_DAY_KEY))
    error_expr = F.expr("estimated_temperature - avg_temperature")
    holdout_flags, errors, anomalies = np.array(
        collect_values(joined_df, is_holdout, error_expr, "anomaly")
    ).T
    assert holdout_flags.all()
    assert len(errors) > 500
    assert np.abs(errors).mean() < 0.8 * np.abs(anomalies).mean()


def test_estimates_list_every_missing_day_in_each_place_date_range(spark, awkward):
    observed_by_place = grouped(awkward.rows(archive_days("avg_temperature")), place_of)
    estimates = collect_rows(queries.missing_day_estimates(spark, awkward.path))
    estimates_by_place = grouped(estimates, place_of)
    for place, rows in observed_by_place.items():
        observed_days = {row["reporting_day"].toordinal() for row in rows}
        missing_days = sorted(
            set(range(min(observed_days), max(observed_days))) - observed_days
        )
        assert (
            sorted(
                row["reporting_day"].toordinal() for row in estimates_by_place[place]
            )
            == missing_days
        )

    imputed = [row for row in estimates if row["estimated_temperature"] is not None]
    assert 0 < len(imputed) < len(estimates)
    assert all(math.isfinite(row["estimated_temperature"]) for row in imputed)
    assert all(row["neighbour_count"] >= 2 for row in imputed)


def test_injected_level_shifts_are_detected_and_corrected(spark):
    rng = np.random.default_rng(5)
    offsets = np.arange(1461)
    days = [date(2020, 1, 1) + timedelta(days=int(offset)) for offset in offsets]
    regional = (
        18
        + 6 * np.cos(offsets / 365.25 * math.tau)
        + offsets / 1000
        + rng.normal(0, 3, 1461)
    )
    ground_truth = {f"Town {n}": regional + rng.normal(0, 0.6, 1461) for n in range(8)}
    ground_truth["Unregistered"] = regional + 3 * (offsets > 700)
    injected_shifts = [
        ("Town 0", 500, 1.5),
        ("Town 1", 300, -2.0),
        ("Town 1", 1100, 1.2),
    ]
    measured = {city: values.copy() for city, values in ground_truth.items()}
    for city, offset, shift in injected_shifts:
        measured[city][:offset] -= shift
    for series in (ground_truth, measured):
        series["Town 2"][[10, 600]] += 25

    rows = [
        (city, "AU", *pair) for city in measured for pair in zip(days, measured[city])
    ]
    rows += [(None, "AU", days[0], 1.0), ("Town 3", "AU", None, 1.0)]
    rows += [("Town 3", None, days[0], NAN)]
    archive = make_df(spark, rows, DAILY_SCHEMA)
    entries = [(n, f"Town {n}", "AU", None, -30 + n / 5, 140.0) for n in range(8)]
    differences = compute_neighbour_differences(
        archive, make_df(spark, entries, CITY_REGISTER_SCHEMA)
    )
    shifts = detect_level_shifts(differences).orderBy(*PLACE_DAY_KEY)

    for detected, (city, offset, shift) in zip(
        collect_rows(shifts), injected_shifts, strict=True
    ):
        assert detected["city"] == city
        assert abs((detected["reporting_day"] - days[offset]).days) <= 5
        assert detected["shift"] == pytest.approx(shift, abs=0.25)
    adjusted = homogenise(archive, differences).orderBy("reporting_day").toPandas()
    assert len(adjusted) == len(ground_truth) * len(days)
    for city, series in adjusted.groupby("city"):
        assert (
            np.abs(series["homogenised_temperature"] - ground_truth[city]).mean() < 0.15
        )
        assert series["adjustment"].iloc[-1] == 0
        assert set(series["is_examined"]) == {city != "Unregistered"}


def test_level_shift_position_and_magnitude_are_accurate_across_seeds():
    days = np.arange(1461)
    injected_shifts = {300: -2.0, 1100: 1.2}
    position_errors = []
    for seed in range(50):
        noise = np.random.default_rng(seed).normal(0, 0.65, len(days))
        series = noise + sum(
            shift * (days >= day) for day, shift in injected_shifts.items()
        )
        detected = (
            ShiftDetectionConfig()
            .steps(series, days * 12 // 365 % 12)
            .sort_values("position")
        )
        assert detected["shift"].tolist() == pytest.approx(
            list(injected_shifts.values()), abs=0.25
        )
        position_errors += np.abs(detected["position"] - list(injected_shifts)).tolist()
    assert np.mean(position_errors) < 1.5
    assert np.quantile(position_errors, 0.95) <= 5


@pytest.mark.parametrize("length", [1, 5, 400])
def test_constant_series_has_no_level_shifts(length):
    assert (
        ShiftDetectionConfig()
        .steps(np.full(length, 0.1), np.arange(length) // 31 % 12)
        .empty
    )


def test_homogenisation_preserves_all_days_and_applies_reported_shifts(spark, sample):
    adjusted = queries.homogenised_series(spark, sample.path)
    measured = sample.rows(
        """SELECT city, country, reporting_day, avg_temperature FROM daily_archive
        WHERE city IS NOT NULL AND reporting_day IS NOT NULL AND isfinite(avg_temperature)"""
    )
    assert_same_rows(adjusted.select(*measured[0]), measured)
    shifts = queries.station_shifts(spark, sample.path).drop("t_value")
    assert shifts.count() > 0
    assert_same_rows(adjusted.where("shift is not null").select(shifts.columns), shifts)


def test_temperature_patterns_match_dense_svd(spark, data):
    anomalies = data.table(
        """SELECT concat(city, '/', country) AS place, reporting_day, avg_temperature
            - avg(avg_temperature) OVER (PARTITION BY city, country, month(reporting_day)) AS value
        FROM daily_archive
        WHERE city IS NOT NULL AND reporting_day IS NOT NULL AND isfinite(avg_temperature)"""
    ).to_pandas()
    matrix = anomalies.pivot(
        index="place", columns="reporting_day", values="value"
    ).fillna(0)
    u, s, vt = np.linalg.svd(matrix.to_numpy(), full_matrices=False)

    patterns = queries.temperature_patterns(spark, data.path)
    actual = patterns.selectExpr(
        "*", "concat(city, '/', coalesce(country, '')) as place"
    ).toPandas()
    loadings, scores = (
        actual[actual["kind"] == kind]
        .pivot(index=index, columns="pattern", values="value")
        .values
        for kind, index in (("loading", "place"), ("strength", "reporting_day"))
    )
    assert loadings == pytest.approx(u[:, :4] * np.sign(u[:, :4].sum(axis=0)), abs=1e-4)
    assert loadings @ scores.T == pytest.approx(u[:, :4] * s[:4] @ vt[:4], abs=1e-3)
    variance_ratios = (
        patterns.select("pattern", "explained_share").distinct().orderBy("pattern")
    )
    expected_ratios = s[:4] ** 2 / (s**2).sum()
    assert collect_values(variance_ratios, "explained_share") == pytest.approx(
        expected_ratios
    )
    assert actual["latitude"].notna().any()

"""Sunrise and sunset against published times, drives against a search cell by cell."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from gridcast.plans import daylight, jobs

UTC = dt.timezone.utc


def times(spark, latitude, longitude, zone, first, last=None):
    """Sun times of one place, by local day."""
    sites = spark.createDataFrame([("r", 0.0, 0, latitude, longitude)], "route_id string, distance_km double, seq long, latitude double, longitude double")
    resolved = spark.createDataFrame([("r", zone, f"{first} 12:00", f"{last or first} 12:00")], "route_id string, zone_id string, a string, b string").select(
        "route_id", "zone_id", F.to_timestamp("a").alias("start_utc"), F.to_timestamp("b").alias("end_utc"))
    rows = daylight.site_sun_times(sites, resolved).orderBy("local_day").collect()
    return {str(r.local_day): (r.sunrise, r.sunset) for r in rows}


@pytest.mark.parametrize("place,day,sunrise,sunset", [
    # Times of the almanac offices, in UTC, to the minute.
    ((51.4779, 0.0, "Europe/London"), "2024-06-20", "03:43", "20:21"),
    ((51.4779, 0.0, "Europe/London"), "2024-12-21", "08:04", "15:53"),
    ((40.7128, -74.0060, "America/New_York"), "2024-03-20", "10:59", "23:08"),
])
def test_published_times(spark, place, day, sunrise, sunset):
    found = times(spark, *place, day)[day]
    for at, text in zip(found, (sunrise, sunset)):
        expected = dt.datetime.fromisoformat(f"{day} {text}")
        assert abs((at - expected).total_seconds()) <= 90


def test_days_without_sunrise(spark):
    assert times(spark, 78.2, 15.6, "Arctic/Longyearbyen", "2024-06-21")["2024-06-21"] == (None, None)
    assert times(spark, 78.2, 15.6, "Arctic/Longyearbyen", "2024-12-21")["2024-12-21"] == (None, None)


def test_days_on_which_the_clocks_change(spark):
    """Midnight moves by an hour, the sun doesn't; every day has one of each."""
    found = times(spark, 52.5, 13.4, "Europe/Berlin", "2024-10-25", "2024-10-29")
    rises = [a for a, _ in found.values()]
    assert len(found) == 5
    assert all(90 < (b - a).total_seconds() - 86400 < 120 for a, b in zip(rises, rises[1:]))


def test_local_day_west_of_greenwich(spark):
    """On the west coast, the sun sets on the next day in UTC."""
    rise, sets = times(spark, 37.8, -122.4, "America/Los_Angeles", "2024-07-01")["2024-07-01"]
    assert rise.day == 1 and sets.day == 2 and sets > rise


def test_exposure_of_a_hand_computed_drive(spark):
    """60 km/h over 25 km in steps of 10 minutes: places 0, 10 and 20 km."""
    rows, start = [], dt.datetime(2024, 6, 1)
    for i in range(6):
        for km, dni in ((0.0, 100.0 + i), (10.0, 200.0 + i), (25.0, None if i == 4 else 500.0 + i)):
            rows.append(("r", km, start + dt.timedelta(minutes=10 * i), dni))
    grid = spark.createDataFrame(rows, "route_id string, distance_km double, valid_time timestamp, dni double")
    steps = spark.createDataFrame([("r", 10)], "route_id string, step_minutes int")
    found = {r.departure_time: r for r in daylight.sun_exposure(grid, steps).collect()}
    assert sorted(found) == [start + dt.timedelta(minutes=10 * i) for i in range(3)]  # arrivals by tick 5
    at20 = lambda i: (200 + i) / 3 + (500 + i) * 2 / 3
    for i in range(2):
        r = found[start + dt.timedelta(minutes=10 * i)]
        assert r.n_ticks == 3 and r.arrival_time - r.departure_time == dt.timedelta(minutes=25)
        assert math.isclose(r.energy_wh_m2, (100 + i + 201 + i + at20(i + 2)) / 6)
    assert found[start + dt.timedelta(minutes=20)].energy_wh_m2 is None


def test_exposure_follows_the_weather_grid(spark):
    folder = data_dir("sf0.001")
    grid = {}
    for r in jobs.weather_grid_job(spark, folder).select("route_id", "distance_km", "valid_time", "dni").collect():
        grid.setdefault(r.route_id, {})[r.valid_time, r.distance_km] = r.dni
    steps = {r.route_id: r.step_minutes for r in jobs.resolve_grid_requests_job(spark, folder).collect()}
    found = {(r.route_id, r.departure_time): r for r in daylight.departure_sun_exposure_job(spark, folder).collect()}
    expected = 0
    for route, cells in grid.items():
        ticks, sites = sorted({t for t, _ in cells}), sorted({d for _, d in cells})
        for leaves in ticks:
            arrives = leaves + dt.timedelta(hours=sites[-1] / 60)
            if arrives > ticks[-1]:
                continue
            expected += 1
            total, n = 0.0, 0
            for t in (t for t in ticks if leaves <= t < arrives):
                km = (t - leaves).total_seconds() / 60
                low, high = max(d for d in sites if d <= km), min(d for d in sites if d >= km)
                a, b = cells[t, low], cells[t, high]
                n += 1
                if total is not None:
                    total = None if a is None or b is None else total + (a if low == high else a + (b - a) * (km - low) / (high - low)) * steps[route] / 60
            r = found[route, leaves]
            assert r.n_ticks == n and (r.energy_wh_m2 is None) == (total is None)
            assert total is None or math.isclose(r.energy_wh_m2, total, rel_tol=1e-9, abs_tol=1e-9)
    assert len(found) == expected > 0


def test_no_sun_at_night(spark):
    folder = data_dir("sf0.001")
    key = ["route_id", "distance_km", "valid_time"]
    plain = jobs.weather_grid_job(spark, folder)
    lit = daylight.weather_grid_daylight_job(spark, folder)
    both = plain.select(*key, F.col("dni").alias("old"), "air_temp_c").join(
        lit.select(*key, "dni", "sun_elevation_deg", F.col("air_temp_c").alias("same")), key).cache()
    assert lit.columns == plain.columns and both.count() == plain.count() == lit.count()
    night = both.where("sun_elevation_deg < -0.8333")
    assert night.where("dni <> 0").isEmpty() and not night.where("old > 0").isEmpty()
    assert both.where("NOT (same <=> air_temp_c)").isEmpty()
    assert both.where("sun_elevation_deg > 20 AND dni > 0").count() > 0


def test_night_knots_of_one_station(spark):
    """Two values at noon, a day apart, with a night between them."""
    noon = 1_717_243_200_000_000  # 2024-06-01 12:00 UTC
    knots = spark.createDataFrame([("r", 0.0, noon + i * 86_400_000_000, *[600.0] * 6, 9.0) for i in range(2)],
                                  "route_id string, distance_km double, _t long, " + ", ".join(f"{m} double" for m in daylight.IRRADIANCE) + ", air_temp_c double")
    stations = spark.createDataFrame([("r", 0.0, 51.4779, 0.0)], "route_id string, distance_km double, latitude double, longitude double")
    rows = sorted(daylight.add_night_knots(knots, stations).collect(), key=lambda r: r["_t"])
    assert [r.dni for r in rows] == [600, 0, 0, 600] and [r.air_temp_c for r in rows] == [9, None, None, 9]
    assert [round((r["_t"] - noon) / 3.6e9, 1) for r in rows[1:3]] == [8.1, 15.8]

"""Station reports and day summaries against searches cell by cell."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from compare import data_dir
from gridcast.operators.components import components
from gridcast.plans import jobs, stations, summaries
from gridcast.session import cut_lineage

START = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def current(spark):
    return cut_lineage(jobs.current_solar_forecast_job(spark, data_dir("odd")))


def test_components_of_chains_and_stars(spark):
    random.seed(2)
    names = random.sample(range(1000), 120)
    edges = [(a, b) for part in (names[:60], names[60:70]) for a, b in zip(part, part[1:])]
    edges += [(names[70], n) for n in names[70:100]] + [(names[101], names[101])]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    expected = {n: min(part) for part in (names[:60], names[60:70], names[70:100]) for n in part}
    assert found == expected


def test_holes_are_found_once(spark, current):
    """Every stretch equals one found by walking from cell to cell."""
    values = {(r.route_id, r.distance_km, r.period_end): r for r in current.collect()}
    places, ticks = defaultdict(set), defaultdict(set)
    for route, km, t in values:
        places[route].add(km)
        ticks[route].add(t)
    expected = []
    for route in places:
        kms, times = sorted(places[route]), sorted(ticks[route])
        for m in stations.HOLE_MEASURES:
            open_ = {(i, j) for i, km in enumerate(kms) for j, t in enumerate(times)
                     if (route, km, t) not in values or values[route, km, t][m] is None}
            while open_:
                hole, todo = [], [open_.pop()]
                while todo:
                    i, j = todo.pop()
                    hole.append((i, j))
                    for near in ((i - 1, j), (i + 1, j), (i, j - 1), (i, j + 1)):
                        if near in open_:
                            open_.remove(near)
                            todo.append(near)
                rows, columns = zip(*hole)
                expected.append((route, m, kms[min(rows)], kms[max(rows)], times[min(columns)], times[max(columns)], len(hole)))
    found = [tuple(r) for r in stations.missing_stretches(current).collect()]
    assert expected and sorted(found) == sorted(expected)


def test_stations_from_their_neighbours(spark):
    rows = [("r", km, START, v, v and -v, None, None, None) for km, v in ((0.0, 100.0), (10.0, 160.0), (20.0, None), (40.0, 300.0))]
    rows += [("r", 0.0, START + dt.timedelta(hours=1), 5.0, None, None, None, None)]  # alone at its time
    table = spark.createDataFrame(rows, "route_id string, distance_km double, period_end timestamp, "
                                  + ", ".join(f"{m} double" for m in stations.LINEAR_MEASURES))
    found = {(r.measure, r.distance_km): (r.n_times, r.mae, r.bias, r.max_error) for r in stations.interpolation_error(table).collect()}
    assert found == {(m, km): (1, abs(e), s * e, abs(e)) for m, s in (("dni", 1), ("dhi", -1)) for km, e in ((0.0, 60.0), (10.0, -10.0), (40.0, -140.0))}


def test_age_of_a_station_on_an_old_run(spark):
    rows = [("r", km, START, START - dt.timedelta(minutes=m)) for km, m in ((0.0, 30), (10.0, 90), (20.0, -6))]
    table = spark.createDataFrame(rows, "route_id string, distance_km double, period_end timestamp, prediction_date timestamp")
    found = {r.distance_km: (r.feed, r.age_minutes, r.behind_minutes) for r in stations.forecast_age(table, "met").collect()}
    assert found == {0.0: ("met", 30, 36), 10.0: ("met", 90, 96), 20.0: ("met", -6, 0)}


def test_ranges_of_days(spark):
    folder = data_dir("sf0.01")
    rows = [(r.prediction_date.date(), (r.route_id, r.latitude, r.longitude), None if r.is_live else r.dni)
            for r in jobs.solar(spark, folder).select("prediction_date", "route_id", "latitude", "longitude", "is_live", "dni").collect()]
    days = sorted({r[0] for r in rows})
    found = {(r.from_day, r.to_day): r for r in summaries.archive_range_summaries_job(spark, folder).collect()}
    assert len(found) == len(days) * (len(days) + 1) // 2
    for (first, last), r in found.items():
        inside = [x for x in rows if first <= x[0] <= last]
        spots, dni = len({x[1] for x in inside}), sorted(x[2] for x in inside if x[2] is not None)
        assert r.n_rows == len(inside) and abs(r.approx_spots - spots) <= 0.05 * spots
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(v < value for v in dni), sum(v <= value for v in dni)
            assert upto >= math.floor((q - 0.01) * len(dni)) and below <= math.ceil((q + 0.01) * len(dni)) and upto > below

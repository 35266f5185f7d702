"""The blended weather grid, cell by cell, from its knots."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from compare import data_dir
from gridcast.functions import columns as fc
from gridcast.plans import jobs
from gridcast.sources.tables import require_columns


def test_blended_grid_follows_from_its_knots(spark):
    folder = data_dir("sf0.001")
    knots = defaultdict(lambda: defaultdict(list))  # route and measure, station: (time, value)
    current = jobs.current_solar_forecast_job(spark, folder).withColumn("valid_time", fc.centre_time("period_end", "period"))
    factor = math.log(1 / 0.03) / math.log(10 / 0.03)
    for rows, names in ((jobs.blend_solar_met_job(spark, folder), {"dni": 1, "air_temp_c": 1, "pressure_hpa": 100, "wind_10m_ms": factor}), (current, {"dni90": 1})):
        for r in rows.collect():
            for m, scale in names.items():
                if r[m] is not None:
                    knots[r.route_id, m][r.distance_km].append((r.valid_time.timestamp(), r[m] * scale))
    grid = jobs.weather_grid_blended_job(spark, folder).where("abs(hash(valid_time)) % 5 = 0").collect()
    plain = jobs.weather_grid_job(spark, folder)
    assert jobs.weather_grid_blended_job(spark, folder).columns == plain.columns
    sites = {}
    for r in grid:  # copies at a route's ends keep the coordinates of the outermost site
        sites.setdefault((r.route_id, r.latitude, r.longitude), set()).add(r.distance_km)
    checked = 0
    for r in grid:
        if len(sites[r.route_id, r.latitude, r.longitude]) > 1:
            continue
        for m, name in (("dni", "dni"), ("dni90", "dni90"), ("air_temp_c", "air_temp_c"), ("pressure_hpa", "pressure_pa"), ("wind_10m_ms", "wind_ms")):
            stations = sorted(knots[r.route_id, m].items())
            if not stations:
                assert r[name] is None
                continue
            at = [np.interp(r.valid_time.timestamp(), *zip(*sorted(values))) for _, values in stations]
            assert math.isclose(r[name], np.interp(r.distance_km, [d for d, _ in stations], at), rel_tol=1e-6, abs_tol=1e-6)
            checked += 1
    assert checked > 1000


def test_a_missing_input_column_is_named(spark):
    with pytest.raises(KeyError, match="wind_dir_deg"):
        require_columns(spark.range(1).withColumnRenamed("id", "route_id"), ["route_id", "wind_dir_deg"])

"""Grid skill and learnt blending against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from compare import data_dir
from gridcast.plans import jobs, skill, versions


def test_skill_of_published_grids(spark):
    folder = data_dir("odd")
    grids = defaultdict(dict)
    for r in versions.versions(spark, folder).collect():
        grids[r.route_id, r.generated_at][r.distance_km, r.valid_time] = r
    observed = skill.observations(jobs.solar(spark, folder), jobs.routes(spark, folder))
    errors = defaultdict(list)
    for o in observed.collect():
        for (route, made), cells in grids.items():
            if route != o.route_id or made > o.valid_time:
                continue
            kms, times = {d for d, _ in cells}, {t for _, t in cells}
            if not (min(kms) <= o.distance_km <= max(kms) and min(times) <= o.valid_time <= max(times)):
                continue
            d0, d1 = max(d for d in kms if d <= o.distance_km), min(d for d in kms if d >= o.distance_km)
            t0, t1 = max(t for t in times if t <= o.valid_time), min(t for t in times if t >= o.valid_time)
            x = (o.distance_km - d0) / (d1 - d0) if d1 > d0 else 0
            y = (o.valid_time - t0) / (t1 - t0) if t1 > t0 else 0
            for m in skill.OBSERVED:
                corner = lambda d, t: cells[d, t][m] if (d, t) in cells and cells[d, t][m] is not None else math.nan
                along = lambda d: corner(d, t0) if t0 == t1 else corner(d, t0) * (1 - y) + corner(d, t1) * y
                value = along(d0) if d0 == d1 else along(d0) * (1 - x) + along(d1) * x
                if o[m] is not None and not math.isnan(value):
                    errors[route, m, int((o.valid_time - made).total_seconds() // 3600)].append(value - o[m])
    found = {(r.route_id, r.measure, r.lead_hours): r for r in skill.published_grid_skill_job(spark, folder).collect()}
    assert errors and found.keys() == errors.keys()
    for key, values in errors.items():
        r = found[key]
        assert r.n_pairs == len(values)
        assert math.isclose(r.bias, sum(values) / len(values), abs_tol=1e-6)
        assert math.isclose(r.mae, sum(map(abs, values)) / len(values), abs_tol=1e-6)


def test_weights_learnt_from_the_past_hold_later(spark):
    folder, cutoff = data_dir("sf0.01"), dt.datetime(2026, 10, 5)
    blended = skill.blend_by_past_errors_job(spark, folder).cache()
    live = jobs.solar(spark, folder).where("is_live").unpivot(
        ["route_id", "latitude", "longitude", "period_end", "prediction_date", "ingest_seq"], skill.SHARED, "measure", "v").where("v IS NOT NULL")
    truth = live.groupBy("route_id", "latitude", "longitude", "period_end", "measure").agg(
        F.max_by("v", F.struct("prediction_date", "ingest_seq")).alias("truth"))
    spots = jobs.solar(spark, folder).dropDuplicates(["ingest_seq"]).select("ingest_seq", "latitude", "longitude", "prediction_date")
    cases = blended.join(spots, "ingest_seq").join(truth, ["route_id", "latitude", "longitude", "period_end", "measure"])
    error = lambda c: F.avg((F.col(c) - F.col("truth")) ** 2)
    rows = cases.groupBy("measure").agg(F.count("*").alias("n"), error("value").alias("blend"), error("solar_value").alias("solar")).collect()
    assert rows and all(r.blend <= r.solar * (1 + 1e-9) for r in rows if r.n >= 250)
    assert cases.where(F.col("prediction_date") < F.lit(cutoff)).isEmpty()
    assert blended.where("solar_weight < 0 OR solar_weight > 1").isEmpty()
    assert blended.count() == blended.select("ingest_seq", "measure").distinct().count()


def test_made_up_provider_that_is_always_right(spark):
    """The met value is what happens, the solar value is 2 too high."""
    hour = lambda n: dt.datetime(2024, 6, 1) + dt.timedelta(hours=n)
    solar, met = [], []
    for i in range(40):
        spot = ("r", hour(i + 3), 1.0, 2.0)
        solar += [(*spot, hour(i), 2.0 + i, False, 3 * i), (*spot, hour(i + 3), 0.0 + i, True, 3 * i + 1)]
        met += [(*spot, hour(i - 1), 0.0 + i, 2 * i), (*spot, hour(i + 1), 99.0, 2 * i + 1)]  # the second comes too late
    key = "route_id string, period_end timestamp, latitude double, longitude double, prediction_date timestamp, air_temp_c double"
    empty = {m: F.lit(None).cast("double") for m in skill.SHARED[1:]}
    rows = skill.blend_by_past_errors(
        spark.createDataFrame(solar, f"{key}, is_live boolean, ingest_seq long").withColumns(empty),
        spark.createDataFrame(met, f"{key}, ingest_seq long").withColumns(empty), hour(20)).collect()
    assert len(rows) == 20 and all(r.solar_weight == 0 and r.value == r.met_value == r.solar_value - 2 and r.lead_hours == 3 for r in rows)

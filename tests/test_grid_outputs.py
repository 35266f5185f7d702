"""What the combine job leaves behind agrees with itself: text, manifest,
versions and latest copies of one grid."""

from __future__ import annotations

import os
import re
from glob import glob

from pyspark.sql import functions as F

from compare import data_dir
from gridcast.plans import jobs


def test_combine_job_outputs(spark, scratch):
    folder = data_dir("sf0.001")
    out = jobs.combine_weather_grid(spark, folder, scratch)
    latest = jobs.read_published_latest(spark, out["published"])
    sizes = {r.route_id: (r.n, r.nj) for r in latest.groupBy("route_id").agg(
        F.count("*").alias("n"), F.count_distinct("distance_km").alias("nj")).collect()}
    manifest = {r.route_id: r for r in spark.read.parquet(out["manifest"]).collect()}
    assert sizes and {k: (m.ni * m.nj, m.nj) for k, m in manifest.items()} == sizes
    assert spark.read.parquet(f"{out['published']}/history").count() == sum(n for n, _ in sizes.values())
    for route, m in manifest.items():
        files = sorted(glob(os.path.join(out["text"], f"route_id={route}", "part-*")))
        lines = [line for f in files for line in open(f).read().splitlines()]
        assert lines[0] == f'TITLE = "{m.title}"' and lines[1].startswith("VARIABLES = ")
        assert re.search(rf"I={m.ni}, J={m.nj}\b", lines[2]) and len(lines) == 3 + m.ni * m.nj


def test_replayed_publication_leaves_one_copy(spark, scratch):
    grid = jobs.publish_grid_versions_job(spark, data_dir("sf0.001"), out_root=scratch)
    assert grid.count() == grid.dropDuplicates(["route_id", "distance_km", "valid_time"]).count() > 0
    assert spark.read.parquet(f"{scratch}/history").count() == grid.count()


def test_matrix_holds_every_station_at_every_time(spark):
    folder = data_dir("sf0.001")
    matrix = jobs.measure_matrix_job(spark, folder)
    current = jobs.current_solar_forecast_job(spark, folder)
    cells = matrix.select("route_id", "period_end", F.explode("dni").alias("distance_km", "dni"))
    stations = current.groupBy("route_id").agg(F.count_distinct("distance_km").alias("n"))
    assert matrix.join(stations, "route_id").where(F.size("dni") != F.col("n")).isEmpty()
    assert cells.where("dni IS NOT NULL").exceptAll(
        current.where("dni IS NOT NULL").select("route_id", "period_end", "distance_km", "dni")).isEmpty()


def test_long_forecast_keeps_missing_values(spark):
    long = jobs.forecast_measure_rows_job(spark, data_dir("odd"))
    current = jobs.current_solar_forecast_job(spark, data_dir("odd"))
    assert long.where("value is null").count() > 0
    assert long.count() == current.count() * long.select("measure").distinct().count()

"""Parsing of raw inputs (route files, collector responses) on made-up rows,
approximate aggregates against exact ones, and plan shape checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir
from gridcast import schemas
from gridcast.plans import jobs, reports
from gridcast.sources.route_files import parse_route_files
from gridcast.sources.tables import read_solar_archive

T0 = dt.datetime(2026, 1, 1)


def test_route_file_lines(spark):
    # Made-up route file text with the kinds of dirt uploads carry.
    content = (
        'TITLE = "made-up route"\r\n'
        'VARIABLES = "Distance (km)" "Latitude" "Longitude"\r\n'
        'ZONE T="x", I=5, F=POINT\n'
        "# comment line\n"
        "\n"
        "0.0 -12.5 130.75\r\n"
        "\t1.5e1\t-1.26e1\t1.3076e2  \n"
        "20.0 nan 130.8\n"
        "30.0 -12.7 130.9 99\n"
        "0.0 -12.5 130.75\n"
    )
    files = spark.createDataFrame(
        [(1, "r", "old.dat", T0, "0 0 0\n"), (2, "r", "new.dat", T0 + dt.timedelta(days=1), content)],
        schemas.ROUTE_FILES)
    got = [(r.seq, r.distance_km, r.latitude, r.longitude, r.file_id)
           for r in parse_route_files(files).orderBy("seq").collect()]
    assert got == [(0, 0.0, -12.5, 130.75, 2), (1, 15.0, -12.6, 130.76, 2),
                   (2, 0.0, -12.5, 130.75, 2)]


def _payload_rows(spark, rows):
    return spark.createDataFrame(
        [(i, "r", "s", 0.0, 0.0, ep, T0, st, 1, body) for i, (ep, st, body) in enumerate(rows)],
        schemas.FETCH_PAYLOADS)


def test_approx_distinct_spots_within_five_percent(spark):
    folder = data_dir("sf0.01")
    solar = read_solar_archive(spark, f"{folder}/solar_feed.parquet")
    approx = {r.issue_day: r.approx_spots for r in
              reports.approx_distinct_spots_per_day(solar, "solar").collect()}
    exact = {r.d: r.n for r in solar.groupBy(F.to_date("prediction_date").alias("d")).agg(
        F.count_distinct("route_id", "latitude", "longitude").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_approx_quantile_ranks(spark):
    folder = data_dir("sf0.01")
    solar = read_solar_archive(spark, f"{folder}/solar_feed.parquet")
    got = reports.approx_dni_quantiles_by_hour(solar).collect()
    rows = solar.where(~F.col("is_live") & F.col("dni").isNotNull()).select(
        "route_id", F.hour("period_end").alias("h"), "dni").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.route_id, r.h), []).append(r.dni)
    for r in got:
        values = sorted(groups[(r.route_id, r.utc_hour)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo_rank = sum(1 for x in values if x < v) + 1
            hi_rank = sum(1 for x in values if x <= v)
            assert lo_rank <= (q + 0.01) * n + 1 and hi_rank >= (q - 0.01) * n - 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grid_plan_stays_in_the_jvm_without_pair_joins(spark):
    df = jobs.weather_grid_job(spark, data_dir("sf0.001"))
    plan = _plan(df)
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan


def test_scan_reads_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    df = read_solar_archive(spark, f"{folder}/solar_feed.parquet").select("route_id", "dni")
    plan = _plan(df.where(F.col("route_id") == "r"))
    assert "ReadSchema: struct<route_id:string,dni:double>" in plan
    assert "PushedFilters: [IsNotNull(route_id), EqualTo(route_id,r)]" in plan


def test_matrix_round_trip(spark):
    from gridcast.plans.jobs import from_matrix, route_matrix

    cur = spark.createDataFrame(
        [("r", 1.0, T0, 5.0), ("r", 2.0, T0, None), ("r", 1.0, T0 + dt.timedelta(hours=1), 7.0)],
        "route_id string, distance_km double, period_end timestamp, dni double")
    wide = route_matrix(cur, "r")
    back = {(r.period_end, r.distance_km): r.dni for r in from_matrix(wide).collect()}
    assert back == {(T0, 1.0): 5.0, (T0, 2.0): None,
                    (T0 + dt.timedelta(hours=1), 1.0): 7.0, (T0 + dt.timedelta(hours=1), 2.0): None}

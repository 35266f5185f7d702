"""Hand-computed cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions import columns as fc
from gridcast.operators.latest import latest_by
from gridcast.operators.snap import nearest_by_distance
from gridcast.plans import current as cur
from gridcast.plans import grid
from gridcast.plans import reports
from gridcast.plans.jobs import missing_value_audit
from gridcast.sources.tables import recent_runs

BASE = dt.datetime(2024, 1, 1, 12, 0)


def _current(spark, rows):
    """Current-forecast rows from (distance_km, minutes, {measure: value}),
    with a 2-minute period so the centred time is period_end - 1 minute."""
    out = []
    for d, minutes, values in rows:
        rec = {c: None for c in schemas.CURRENT_SOLAR_COLUMNS}
        rec.update(route_id="r", distance_km=float(d), period="PT2M",
                   period_end=BASE + dt.timedelta(minutes=minutes + 1),
                   prediction_date=BASE, latitude=0.0, longitude=0.0,
                   is_live=False, ingest_seq=1)
        rec.update({k: float(v) for k, v in values.items()})
        out.append(tuple(rec[c] for c in schemas.CURRENT_SOLAR_COLUMNS))
    return spark.createDataFrame(out, schemas.CURRENT_SOLAR)


def _params(spark, start_minutes, step, n_ticks):
    start = BASE + dt.timedelta(minutes=start_minutes)
    return spark.createDataFrame(
        [("r", "UTC", start, start, step, n_ticks)],
        "route_id string, zone_id string, start_local timestamp_ntz, start_utc timestamp, "
        "step_minutes int, n_ticks long",
    )


def _scaffold(spark, cells):
    return spark.createDataFrame(
        [("r", float(d), BASE + dt.timedelta(minutes=m), 0.0, 0.0, 1, 0) for d, m in cells],
        "route_id string, distance_km double, valid_time timestamp, latitude double, "
        "longitude double, day int, time_hhmm int",
    )


def _regrid_dni(spark, knots, cells, complete=True):
    cur_df = _current(spark, [(d, m, {"dni": v}) for d, m, v in knots])
    out = grid.regrid(cur_df, _scaffold(spark, cells), _params(spark, -50, 25, 5),
                      measures={"dni": ("dni", F.col("dni"))}, use_complete_slices=complete)
    return {(r.distance_km, int((r.valid_time - BASE).total_seconds() // 60)): r.dni
            for r in out.collect()}


KNOTS = [(100, 0, 100), (100, 100, 300), (200, 0, 200), (200, 100, 600)]


def test_regrid_inside_and_on_knots(spark):
    got = _regrid_dni(spark, KNOTS, [(150, 50), (125, 25), (100, 0)])
    assert got[(150.0, 50)] == pytest.approx(300)
    assert got[(125.0, 25)] == pytest.approx(187.5)
    assert got[(100.0, 0)] == pytest.approx(100)


@pytest.mark.parametrize("complete", [True, False])
def test_cells_are_made_from_their_ticks(spark, complete):
    sites = spark.createDataFrame([("r", d, 0.0, 0.0) for d in (50.0, 150.0, 150.0, 200.0)],
                                  "route_id string, distance_km double, latitude double, longitude double")
    current, params = _current(spark, [(d, m, {"dni": v}) for d, m, v in KNOTS]), _params(spark, -50, 25, 5)
    scaffold = grid.grid_scaffold(sites, params)
    made, joined = (grid.regrid(current, scaffold, params, {"dni": ("dni", F.col("dni"))}, complete, sites=s)
                    for s in (sites, None))
    assert made.columns == joined.columns
    assert sorted(made.collect()) == sorted(joined.collect()) and made.count() == 15
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode(_places")]  # no shuffle of the cells


def test_regrid_holds_edges(spark):
    got = _regrid_dni(spark, KNOTS, [(50, 50), (250, 50), (150, -50)])
    assert got[(50.0, 50)] == pytest.approx(200)
    assert got[(250.0, 50)] == pytest.approx(400)
    assert got[(150.0, -50)] == pytest.approx(150)


def test_incomplete_time_is_dropped_only_with_complete_slices(spark):
    knots = KNOTS + [(100, 50, 999)]
    assert _regrid_dni(spark, knots, [(100, 50)])[(100.0, 50)] == pytest.approx(200)
    assert _regrid_dni(spark, knots, [(100, 50)], complete=False)[(100.0, 50)] == pytest.approx(999)


def test_one_knot_is_constant_and_no_knot_is_null(spark):
    assert _regrid_dni(spark, [(100, 0, 7)], [(300, 50)])[(300.0, 50)] == pytest.approx(7)
    cur_df = _current(spark, [(100, 0, {"dhi": 1})])
    out = grid.regrid(cur_df, _scaffold(spark, [(100, 0)]), _params(spark, -50, 25, 5),
                      measures={"dni": ("dni", F.col("dni"))}).collect()
    assert out[0].dni is None


def test_wind_direction_meets_at_north(spark):
    cur_df = _current(spark, [(100, 0, {"wind_dir_deg": 350}), (200, 0, {"wind_dir_deg": 10})])
    measures = {k: v for k, v in grid._grid_measure_exprs().items() if k in ("wind_x", "wind_y")}
    out = grid.with_wind_direction(grid.regrid(
        cur_df, _scaffold(spark, [(150, 0)]), _params(spark, -50, 25, 5), measures=measures))
    d = out.collect()[0].wind_dir_deg
    assert min(d, 360 - d) == pytest.approx(0, abs=1e-9)


def test_nearest_target_ties_go_to_smaller_seq(spark):
    verts = spark.createDataFrame(
        [("r", i, float(d), 0.0, float(d)) for i, d in enumerate([0, 10, 20, 30])],
        "route_id string, seq long, distance_km double, latitude double, longitude double")
    targets = spark.createDataFrame([("r", 0, 0.0), ("r", 1, 15.0), ("r", 2, 30.0)],
                                    "route_id string, target_index int, target_km double")
    got = {r.target_index: r.distance_km for r in nearest_by_distance(targets, verts).collect()}
    assert got == {0: 0.0, 1: 10.0, 2: 30.0}


def test_coarse_route_maps_targets_to_one_vertex_once_per_grid(spark):
    verts = spark.createDataFrame([("r", 0, 0.0, 0.0, 0.0), ("r", 1, 30.0, 0.0, 1.0)],
                                  "route_id string, seq long, distance_km double, latitude double, longitude double")
    requests = spark.createDataFrame(
        [(1, "r", "UTC", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1), 15, 4,
          dt.datetime(2024, 1, 1))], schemas.GRID_REQUESTS)
    sites = grid.sample_route_sites(verts, requests)
    assert sites.count() == 4
    assert sites.select("distance_km").distinct().count() == 2


def test_snap_threshold_and_both_coordinates(spark):
    verts = spark.createDataFrame([("r", 0, 0.0, 0.0, 0.0)],
                                  "route_id string, seq long, distance_km double, latitude double, longitude double")
    spots = spark.createDataFrame([("r", 0.0, 0.05), ("r", 0.0, 0.1), ("r", 0.0, 5.0)],
                                  "route_id string, latitude double, longitude double")
    snapped = cur.snap_spots(spots, verts)
    got = {r.longitude: r.on_route for r in snapped.collect()}
    assert got == {0.05: True, 0.1: False, 5.0: False}
    far = [r for r in snapped.collect() if r.longitude == 5.0][0]
    assert far.offset_deg == pytest.approx(5.0)


def test_spot_of_route_without_geometry_gets_nulls(spark):
    verts = spark.createDataFrame([("r", 0, 0.0, 0.0, 0.0)],
                                  "route_id string, seq long, distance_km double, latitude double, longitude double")
    spots = spark.createDataFrame([("other", 0.0, 0.0)], "route_id string, latitude double, longitude double")
    row = cur.snap_spots(spots, verts).collect()[0]
    assert row.seq is None and row.offset_deg is None and row.on_route is False


def _solar_rows(spark, rows):
    """Archive rows from dicts; unspecified columns are NULL."""
    out = []
    for r in rows:
        rec = {c: None for c in schemas.SOLAR_FEED.fieldNames()}
        rec.update(route_id="r", latitude=0.0, longitude=0.0, site_name="s", period="PT5M",
                   period_end=BASE, is_live=False)
        rec.update(r)
        out.append(tuple(rec[c] for c in schemas.SOLAR_FEED.fieldNames()))
    return spark.createDataFrame(out, schemas.SOLAR_FEED)


def test_newest_issue_keeps_its_nulls_and_live_wins_ties(spark):
    verts = spark.createDataFrame([("r", 0, 0.0, 0.0, 0.0)],
                                  "route_id string, seq long, distance_km double, latitude double, longitude double")
    rows = _solar_rows(spark, [
        dict(prediction_date=BASE.replace(hour=1), dni10=5.0, ingest_seq=1),
        dict(prediction_date=BASE.replace(hour=2), dni10=None, ingest_seq=2),
    ])
    assert cur.current_solar_forecast(rows, verts).collect()[0].dni10 is None
    tie = _solar_rows(spark, [
        dict(prediction_date=BASE, is_live=False, dni=1.0, ingest_seq=5),
        dict(prediction_date=BASE, is_live=True, dni=2.0, ingest_seq=3),
    ])
    assert cur.current_solar_forecast(tie, verts).collect()[0].is_live is True


def test_recent_runs_is_strictly_after_the_lookback(spark):
    rows = _solar_rows(spark, [dict(prediction_date=dt.datetime(2024, 1, 1, 10, 0), ingest_seq=1),
                               dict(prediction_date=dt.datetime(2024, 1, 1, 10, 1), ingest_seq=2)])
    kept = recent_runs(rows, dt.datetime(2024, 1, 1, 12, 0)).collect()
    assert [r.ingest_seq for r in kept] == [2]


def test_centre_time_and_period_parsing(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 5), "PT5M"), (dt.datetime(2024, 1, 1, 2), "PT1H"),
         (dt.datetime(2024, 1, 1), "pt5m"), (dt.datetime(2024, 1, 1), "PT0M")],
        "period_end timestamp, period string")
    got = [r[0] for r in df.select(fc.centre_time("period_end", "period")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 2, 30), dt.datetime(2024, 1, 1, 1, 30), None, None]


def test_spine_is_clamped_to_last_forecast_time(spark):
    resolved = spark.createDataFrame(
        [("r", 1, "UTC", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 2), 15, 300,
          dt.datetime(2024, 1, 1))],
        "route_id string, request_id long, zone_id string, start_utc timestamp, end_utc timestamp, "
        "step_minutes int, n_sites int, start_local timestamp_ntz")
    coverage = spark.createDataFrame([("r", dt.datetime(2024, 1, 1, 0, 57, 30))],
                                     "route_id string, last_valid_time timestamp")
    spine = grid.grid_time_spine(grid.spine_params(resolved, coverage)).orderBy("tick_index")
    assert [r.valid_time.strftime("%H:%M") for r in spine.collect()] == ["00:00", "00:15", "00:30", "00:45"]


def test_seven_days_at_fifteen_minutes_is_673_ticks(spark):
    resolved = spark.createDataFrame(
        [("r", 1, "Australia/Darwin", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8), 15, 300,
          dt.datetime(2024, 1, 1, 9, 30))],
        "route_id string, request_id long, zone_id string, start_utc timestamp, end_utc timestamp, "
        "step_minutes int, n_sites int, start_local timestamp_ntz")
    coverage = spark.createDataFrame([("r", dt.datetime(2024, 2, 1))],
                                     "route_id string, last_valid_time timestamp")
    spine = grid.grid_time_spine(grid.spine_params(resolved, coverage))
    assert spine.count() == 673
    first = spine.orderBy("tick_index").first()
    assert (first.day, first.time_hhmm) == (1, 930)


def test_blend_fills_met_gaps_by_elapsed_time(spark):
    solar = _current(spark, [(100, m, {"dni": 1}) for m in (0, 5, 20)])
    met = spark.createDataFrame(
        [("r", 100.0, BASE + dt.timedelta(minutes=m), BASE, 0.0, 0.0, v, None, None, None, 1)
         for m, v in ((0, 10.0), (20, 30.0))], ", ".join(
            f"{c} {t}" for c, t in zip(schemas.CURRENT_MET_COLUMNS,
                                       ["string", "double", "timestamp", "timestamp", "double",
                                        "double", "double", "double", "double", "double", "long"])))
    out = {int((r.valid_time - BASE).total_seconds() // 60): r
           for r in reports.blend_solar_met(solar, met).collect()}
    assert out[5].air_temp_c == pytest.approx(15)
    assert out[0].source == "both" and out[5].source == "solar"


def test_padding_copies_outer_series_to_route_ends(spark):
    rows = spark.createDataFrame([("r", 5.0, 1.0), ("r", 3025.0, 2.0)],
                                 "route_id string, distance_km double, v double")
    verts = spark.createDataFrame([("r", 0, 0.0, 0.0, 0.0), ("r", 1, 3030.0, 0.0, 1.0)],
                                  "route_id string, seq long, distance_km double, latitude double, longitude double")
    got = {(r.distance_km, r.padded): r.v for r in
           grid.pad_route_ends(rows, verts, track_source=True).collect()}
    assert got == {(5.0, False): 1.0, (3025.0, False): 2.0, (0.0, True): 1.0, (3030.0, True): 2.0}


def test_units_and_wind_height(spark):
    r = spark.range(1).select(fc.wind_at_height(F.lit(10.0)).alias("w"),
                              fc.hpa_to_pa(F.lit(1013.25)).alias("p")).first()
    assert r.w == pytest.approx(6.036274, abs=1e-6)
    assert r.p == pytest.approx(101325.0)


def test_signed_azimuth(spark):
    got = [r[0] for r in spark.createDataFrame([(179.0,), (180.0,), (270.0,)], "a double")
           .select(fc.signed_azimuth("a")).collect()]
    assert got == [179.0, -180.0, -90.0]


def test_signed_hours_text(spark):
    got = [r[0] for r in spark.createDataFrame([(9.5,), (-5.0,), (0.0,), (5.75,)], "h double")
           .select(fc.signed_hours_text("h")).collect()]
    assert got == ["+9.5", "-5.0", "+0.0", "+5.75"]


def test_missing_value_audit_names_columns_in_order(spark):
    df = spark.createDataFrame(
        [("r", 1.0, BASE, None, 1.0, 1.0, 1.0, 1.0, None, 1.0, 1.0, 1.0, 1.0),
         ("r", 2.0, BASE, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "route_id string, distance_km double, valid_time timestamp, dni double, dhi double, "
        "air_temp_c double, pressure_pa double, wind_ms double, wind_dir_deg double, "
        "dni10 double, dni90 double, dhi10 double, dhi90 double")
    rows = missing_value_audit(df).collect()
    assert len(rows) == 1
    assert rows[0].n_missing == 2 and rows[0].missing_columns == ["dni", "wind_dir_deg"]


def test_latest_by_picks_greatest_order(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("k", 2, "c")], "k string, o int, v string")
    assert latest_by(df, ["k"], ["o"]).first().v == "b"


def test_latest_by_ships_each_column_once(spark):
    df = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 4, "y"), ("a", 2, 3, "z")], "k string, o int, p int, v string")
    newest = latest_by(df, ["k"], ["o", -F.col("p")])
    assert newest.collect() == [("a", 2, 3, "z")]
    assert latest_by(df, ["k"], ["o", "p", "v"]).collect() == [("a", 2, 4, "y")]
    assert latest_by(df, ["k"], ["o", "p"], columns=["v"]).collect() == [("a", "y")]
    assert "_row, struct(p, p#" in newest._jdf.queryExecution().optimizedPlan().toString()



def test_blended_grid_fills_solar_gaps_from_met(spark):
    solar = _current(spark, [(100, 0, {"dni": 1, "air_temp_c": 10}),
                             (100, 100, {"dni": 3})])
    met = spark.createDataFrame(
        [("r", 100.0, BASE + dt.timedelta(minutes=100), BASE, 0.0, 0.0, 30.0, None, None, None, 1)],
        ", ".join(f"{c} {t}" for c, t in zip(
            schemas.CURRENT_MET_COLUMNS,
            ["string", "double", "timestamp", "timestamp", "double", "double", "double",
             "double", "double", "double", "long"])))
    verts = spark.createDataFrame([("r", 0, 100.0, 0.0, 0.0)],
                                  "route_id string, seq long, distance_km double, latitude double, longitude double")
    out = grid.weather_grid(solar, _scaffold(spark, [(100, 50)]), _params(spark, -50, 25, 5),
                            verts, blend_with=met).collect()
    assert out[0].air_temp_c == pytest.approx(20)
    assert out[0].dni == pytest.approx(2)


def test_knots_outside_the_ticks_still_bracket_the_edges(spark):
    knots = [(100, -500, 0), (100, 0, 100), (100, 100, 300), (100, 900, 9999)]
    got = _regrid_dni(spark, knots, [(100, -50), (100, 25)])
    assert got[(100.0, -50)] == pytest.approx(90)
    assert got[(100.0, 25)] == pytest.approx(150)


def test_regridding_uses_adjusted_knots(spark):
    current = _current(spark, [(100, 0, {"dni": 100}), (100, 100, {"dni": 300})])
    middle = lambda knots: knots.unionByName(knots.where("dni = 100").withColumns({
        "_t": F.col("_t") + 50 * 60_000_000, "dni": F.lit(0.0)}))
    out = grid.regrid(current, _scaffold(spark, [(100, 25), (100, 50)]), _params(spark, 0, 25, 5),
                      measures={"dni": ("dni", F.col("dni"))}, adjust_knots=middle)
    assert sorted(r.dni for r in out.collect()) == [0, 50]


def test_periods_of_two_lengths_count_stations_once(spark):
    # Station 100 has two rows centred on minute 50, station 200 none: incomplete.
    rows = _current(spark, [(100, 0, {"dni": 1}), (200, 0, {"dni": 2}), (100, 50, {"dni": 3})])
    twice = rows.unionByName(rows.where(F.col("dni") == 3).withColumns({
        "period": F.lit("PT4M"), "period_end": F.col("period_end") + F.expr("INTERVAL 1 minute")}))
    got = grid.complete_slices(twice).where("measure = 'dni'").collect()
    assert [r.valid_time for r in got] == [BASE]


def test_written_shape_needs_a_rectangle(spark):
    cells = _scaffold(spark, [(0, 0), (0, 15), (5, 0), (5, 15), (9, 0), (9, 15)])
    row = grid.written_shape(cells).first()
    assert (row.ni, row.nj) == (2, 3)
    with pytest.raises(Exception, match="isn't rectangular"):
        grid.written_shape(cells.where("distance_km < 9 OR valid_time > '2024-01-01 12:00:00'")).collect()


def test_planned_shape_counts_padded_ends(spark):
    points = spark.createDataFrame([("r", 0.0), ("r", 50.0)], "route_id string, distance_km double")
    sites = spark.createDataFrame([("r", 10.0), ("r", 20.0), ("r", 20.0)], "route_id string, distance_km double")
    row = grid.planned_shape(sites, _params(spark, 0, 15, 7), points).first()
    assert (row.ni, row.nj) == (7, 4)

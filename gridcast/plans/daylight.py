"""Sunrise, sunset and direct sun along routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import session
from gridcast.functions import columns as fc
from gridcast.functions.sun import SUNRISE_ELEVATION_DEG, with_sun_crossings
from gridcast.operators.interpolate import bracket_shares, with_brackets
from gridcast.plans import grid as gp
from gridcast.plans import jobs

IRRADIANCE = ["dni", "dhi", "dni10", "dni90", "dhi10", "dhi90"]


def site_sun_times(sites: DataFrame, resolved: DataFrame) -> DataFrame:
    """First sunrise and first sunset of each grid site and local day.

    Days are those of the route's request, from midnight to midnight in its
    zone, so they last 23 to 25 hours where the clocks change. Either time is
    null on a day without it.
    """
    first, last = (F.to_date(fc.local_wall_clock(c, "zone_id")) for c in ("start_utc", "end_utc"))
    midnight = lambda day: fc.utc_from_wall_clock(day.cast("timestamp_ntz"), "zone_id")
    places = sites.groupBy("route_id", "distance_km").agg(
        F.min_by(F.struct("latitude", "longitude"), "seq").alias("at")).select("route_id", "distance_km", "at.*")
    days = gp.spread(places.join(resolved, "route_id"), ["route_id", "distance_km"]).withColumn(
        "local_day", F.explode(F.sequence(first, last)))
    bounded = days.withColumns({"_from": midnight(F.col("local_day")), "_to": midnight(F.date_add("local_day", 1))})
    key = ["route_id", "distance_km", "local_day", "latitude", "longitude"]
    crossings = with_sun_crossings(bounded.select(*key, "_from", "_to"), "_from", "_to")
    return crossings.groupBy(*key).agg(
        F.min(F.when(F.col("rises"), F.col("crosses_at"))).alias("sunrise"),
        F.min(F.when(~F.col("rises"), F.col("crosses_at"))).alias("sunset"),
    )


def site_sun_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    wanted = jobs.requests(spark, data_dir)
    resolved, _ = gp.resolve_grid_requests(wanted, gp.known_zones(spark))
    return site_sun_times(gp.sample_route_sites(jobs.routes(spark, data_dir), wanted), resolved)


def drive_weights(grid: DataFrame, drives: DataFrame) -> DataFrame:
    """What each grid distance counts for at each tick of a drive.

    ``drives`` has one row per route: route_id, step_minutes, speed_kmh and
    n_ticks. Returns route_id, distance_km, nth (tick of the drive) and weight;
    the weights of a tick add up to 1 and belong to the distances around the vehicle.
    """
    ticks = drives.where("n_ticks > 0").withColumn("nth", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_ticks") - 1)))
    vehicle = ticks.select("route_id", "nth", (F.col("speed_kmh") * F.col("nth") * F.col("step_minutes") / 60).alias("distance_km"))
    around = with_brackets(vehicle, grid, ["route_id"], "distance_km")
    return around.select("route_id", "nth", F.explode(bracket_shares(F.col("distance_km"))).alias("part")).select(
        "route_id", F.col("part.at").alias("distance_km"), "nth", F.col("part.share").alias("weight"))


def sun_exposure(grid: DataFrame, steps: DataFrame, speed_kmh: float = 60.0) -> DataFrame:
    """Direct sun that a vehicle meets on its way, for every departure tick.

    ``grid`` has route_id, distance_km, valid_time and dni; ``steps`` the
    route's step_minutes. A vehicle leaves distance 0 at a tick and must arrive
    by the route's last one. All drives of a route pass the same places at the
    same tick of the drive, so each grid cell is read once and adds its share
    to the few drives that pass it. A missing value on the way leaves the energy null.
    """
    step_us = F.col("step_minutes").cast("long") * 60_000_000
    hours = F.col("length_km") / F.col("speed_kmh")
    drives = session.cut_lineage(grid.groupBy("route_id").agg(
        F.max("distance_km").alias("length_km"), F.min("valid_time").alias("first"), F.max("valid_time").alias("last"),
    ).join(steps.select("route_id", "step_minutes"), "route_id").withColumn("speed_kmh", F.lit(float(speed_kmh))).select(
        "*", F.ceil(F.col("length_km") * 60 / (F.col("speed_kmh") * F.col("step_minutes"))).alias("n_ticks"),
        F.round(hours * 3_600_000_000).cast("long").alias("lasts_us")), "drives")
    weights = session.cut_lineage(drive_weights(grid, drives), "drive-weights")
    departure = F.timestamp_micros(F.unix_micros("valid_time") - F.col("nth") * step_us)
    met = grid.join(weights, ["route_id", "distance_km"]).join(drives.select("route_id", "step_minutes"), "route_id")
    sums = met.groupBy("route_id", departure.alias("departure_time")).agg(
        F.sum(F.col("dni") * F.col("weight") * F.col("step_minutes") / 60).alias("energy"),
        F.count_if(F.col("dni").isNull()).alias("n_missing"))
    start_us, spare_us = F.unix_micros("first"), F.unix_micros("last") - F.unix_micros("first") - F.col("lasts_us")
    departures = drives.where(spare_us >= 0).withColumn(
        "nth", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(spare_us / step_us)))).withColumn(
        "departure_time", F.timestamp_micros(start_us + F.col("nth") * step_us))
    energy = F.when(F.col("n_ticks") == 0, 0.0).when(F.col("n_missing") == 0, F.col("energy"))
    return departures.join(sums, ["route_id", "departure_time"], "left").select(
        "route_id", "departure_time",
        F.timestamp_micros(F.unix_micros("departure_time") + F.col("lasts_us")).alias("arrival_time"),
        "n_ticks", energy.alias("energy_wh_m2"))


def departure_sun_exposure_job(spark: SparkSession, data_dir: str, speed_kmh: float = 60.0) -> DataFrame:
    session.prepare(spark)
    g = jobs.GridInputs(spark, data_dir)
    dni = gp.regrid(g.current, g.scaffold, g.params, sites=g.sites, measures={"dni": ("dni", F.col("dni"))}).select(*gp.GRID_KEY, "dni")
    grid = gp.pad_route_ends(dni, g.route_points, bounds=gp.route_bounds(g.scaffold, g.route_points))
    return sun_exposure(session.cut_lineage(grid, "direct-sun"), g.params, speed_kmh)


def add_night_knots(knots: DataFrame, stations: DataFrame) -> DataFrame:
    """Knots of zero irradiance at each station's sunrises and sunsets.

    ``stations`` has each station's coordinates. A measure only gets them
    between its own first and last knot, and there they replace a value of the same instant.
    """
    knots = session.cut_lineage(knots, "knots")
    t = F.col("_t")
    spans = knots.groupBy("route_id").agg(
        *[pick(F.when(F.col(m).isNotNull(), t)).alias(f"{end}_{m}") for m in IRRADIANCE for end, pick in (("from", F.min), ("to", F.max))])
    first = F.timestamp_micros(F.least(*[f"from_{m}" for m in IRRADIANCE]))
    last = F.timestamp_micros(F.greatest(*[f"to_{m}" for m in IRRADIANCE]) + 1)
    bounded = stations.join(spans, "route_id").withColumns({"_from": first, "_to": last}).where("_from IS NOT NULL")
    crossings = with_sun_crossings(gp.spread(bounded, ["route_id", "distance_km"]), "_from", "_to").where("crosses_at IS NOT NULL")
    at = F.unix_micros("crosses_at")
    zeros = session.cut_lineage(crossings.select(
        "route_id", "distance_km", at.alias("_t"),
        *[F.when(at.between(F.col(f"from_{m}"), F.col(f"to_{m}")), 0.0).alias(m) for m in IRRADIANCE]), "night-knots")
    key = ["route_id", "distance_km", "_t"]
    same = zeros.select(*key, *[F.col(m).alias(f"zero_{m}") for m in IRRADIANCE])
    kept = knots.join(same, key, "left").select(
        *key, *[F.when(F.col(f"zero_{m}").isNull(), F.col(m)).alias(m) if m in IRRADIANCE else m
                for m in knots.columns if m not in key])
    return kept.unionByName(zeros, allowMissingColumns=True)


def weather_grid_daylight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather grid with irradiance that starts at sunrise and ends at sunset."""
    session.prepare(spark)
    g = jobs.GridInputs(spark, data_dir)
    vertices = g.route_points.groupBy("route_id", "distance_km").agg(
        F.min_by(F.struct("latitude", "longitude"), "seq").alias("at")).select("route_id", "distance_km", "at.*")
    stations = session.cut_lineage(
        g.current.select("route_id", "distance_km").distinct().join(vertices, ["route_id", "distance_km"]), "stations")
    grid = gp.weather_grid(g.current, g.scaffold, g.params, g.route_points, sites=g.sites,
                           adjust_knots=lambda knots: add_night_knots(knots, stations))
    # Refraction only lifts a sun that is above this elevation.
    night = F.col("sun_elevation_deg") < SUNRISE_ELEVATION_DEG
    return grid.withColumns({m: F.when(night & F.col(m).isNotNull(), 0.0).otherwise(F.col(m)) for m in IRRADIANCE})

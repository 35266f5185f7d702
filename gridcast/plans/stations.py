"""Reports on the stations of a current forecast: age, holes and redundancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import session
from gridcast.operators.components import components
from gridcast.operators.interpolate import lerp
from gridcast.plans import current as cur
from gridcast.plans import jobs

HOLE_MEASURES = ["dni", "dhi", "air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg"]
LINEAR_MEASURES = ["dni", "dhi", "air_temp_c", "pressure_hpa", "wind_10m_ms"]


def forecast_age(current: DataFrame, feed: str) -> DataFrame:
    """How long before its valid time each current row was issued, and how far
    it lies behind the newest run in use on the route at that time."""
    minutes = lambda later, earlier: (F.unix_micros(later) - F.unix_micros(earlier)) / 60_000_000.0
    newest = F.max("prediction_date").over(Window.partitionBy("route_id", "period_end"))
    return current.select("route_id", "distance_km", "period_end", "prediction_date").withColumn("_newest", newest).select(
        F.lit(feed).alias("feed"), "route_id", "distance_km", "period_end", "prediction_date",
        minutes("period_end", "prediction_date").alias("age_minutes"),
        minutes("_newest", "prediction_date").alias("behind_minutes"))


def station_forecast_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    routes = jobs.routes(spark, data_dir)
    return forecast_age(cur.current_solar_forecast(jobs.solar(spark, data_dir), routes), "solar").unionByName(
        forecast_age(cur.current_met_forecast(jobs.met(spark, data_dir), routes), "met"))


def interpolation_error(current: DataFrame, measures: list[str] = LINEAR_MEASURES) -> DataFrame:
    """How well each station's values follow from those of its neighbours.

    At each time, a station is estimated on the straight line between the
    nearest stations with a value on either side, or by the nearest one if it
    lies at an end. Stations without error can be spared; those with a large
    one need more sites around them.
    """
    rows = current.unpivot(["route_id", "distance_km", "period_end"], measures, "measure", "value").where("value IS NOT NULL")
    along = Window.partitionBy("route_id", "measure", "period_end").orderBy("distance_km")
    here, before, after = F.struct("distance_km", "value"), F.lag(F.struct("distance_km", "value")).over(along), F.lead(F.struct("distance_km", "value")).over(along)
    placed = rows.withColumns({"here": here, "before": before, "after": after})
    estimate = lerp(F.col("before.distance_km"), F.col("before.value"), F.col("after.distance_km"), F.col("after.value"), F.col("distance_km"))
    error = placed.withColumn("error", estimate - F.col("value")).where("error IS NOT NULL")
    return error.groupBy("route_id", "distance_km", "measure").agg(
        F.count(F.lit(1)).alias("n_times"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"),
        F.max(F.abs("error")).alias("max_error"))


def station_interpolation_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return interpolation_error(cur.current_solar_forecast(jobs.solar(spark, data_dir), jobs.routes(spark, data_dir)))


def missing_stretches(current: DataFrame, measures: list[str] = HOLE_MEASURES) -> DataFrame:
    """Connected holes of each measure in a route's station-by-time table.

    Missing cells that follow each other at a station first become one
    interval, so only intervals are linked: two are, if their stations are
    neighbours and a time is missing in both.
    """
    cell = ["route_id", "distance_km", "period_end"]
    grid = jobs.station_time_cells(current)
    nth_station = grid.select("route_id", "distance_km").distinct().withColumn(
        "station", F.row_number().over(Window.partitionBy("route_id").orderBy("distance_km")))
    nth_time = grid.select("route_id", "period_end").distinct().withColumn(
        "tick", F.row_number().over(Window.partitionBy("route_id").orderBy("period_end")))
    values = grid.join(current.select(*cell, *measures), cell, "left")
    missing = values.unpivot(cell, measures, "measure", "value").where("value IS NULL").drop("value").join(
        nth_station, ["route_id", "distance_km"]).join(nth_time, ["route_id", "period_end"])
    at_station = Window.partitionBy("route_id", "measure", "station").orderBy("tick")
    island = F.col("tick") - F.row_number().over(at_station)
    node = F.struct("route_id", "measure", "station", island.alias("island"))
    marked = session.cut_lineage(missing.withColumn("node", node), "missing-cells")
    beside = marked.select("route_id", "measure", (F.col("station") + 1).alias("station"), "tick", F.col("node").alias("a"))
    edges = marked.select("route_id", "measure", "station", "tick", F.col("node").alias("b")).join(
        beside, ["route_id", "measure", "station", "tick"]).select("a", "b")
    return marked.join(components(edges), "node", "left").groupBy(
        "route_id", "measure", F.coalesce("component", "node").alias("stretch")).agg(
        F.min("distance_km").alias("from_km"), F.max("distance_km").alias("to_km"),
        F.min("period_end").alias("from_time"), F.max("period_end").alias("to_time"), F.count(F.lit(1)).alias("n_cells")).drop("stretch")


def missing_forecast_stretches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    current = cur.current_solar_forecast(jobs.solar(spark, data_dir), jobs.routes(spark, data_dir))
    return missing_stretches(session.cut_lineage(current, "current"))

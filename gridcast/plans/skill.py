"""Learning from past errors: how good published grids were, and how much each
provider's forecast is worth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import session
from gridcast.functions import columns as fc
from gridcast.operators.interpolate import bracket_shares, with_brackets
from gridcast.plans import current as cur
from gridcast.plans import jobs, versions

OBSERVED = ["dni", "dhi", "air_temp_c", "pressure_pa", "wind_ms"]
SHARED = ["air_temp_c", "pressure_hpa", "wind_10m_ms"]
# A blend has to lower the past squared error by this share, or solar stands alone.
LEAST_GAIN = 0.02
# Past cases that count for as much as the measure's overall weight does.
PRIOR_CASES = 100.0


def observations(solar: DataFrame, route_points: DataFrame) -> DataFrame:
    """What was measured at each station, at the centre of its period, in the grid's units."""
    live = cur.current_solar_forecast(solar.where("is_live"), route_points)
    return live.select(
        "route_id", "distance_km", fc.centre_time("period_end", "period").alias("valid_time"), "dni", "dhi", "air_temp_c",
        fc.hpa_to_pa("pressure_hpa").alias("pressure_pa"), fc.wind_at_height("wind_10m_ms").alias("wind_ms"))


def grid_skill(stored: DataFrame, observed: DataFrame) -> DataFrame:
    """Errors of published versions against later observations, by lead time.

    Every observation meets each version of its route that was made before it
    and covers it. The version's value there follows from up to four cells; if
    one of them is missing, the pair doesn't count.
    """
    cells = session.cut_lineage(versions.cells(stored), "cells")
    observed = session.cut_lineage(observed.withColumn("id", F.monotonically_increasing_id()), "observed")
    made = cells.select("route_id", "generated_at").distinct()
    when = observed.select("route_id", "valid_time").distinct().join(made, "route_id").where("generated_at <= valid_time")
    where = observed.select("route_id", "distance_km").distinct().join(made, "route_id")
    micros = lambda rows: rows.withColumn("valid_time", F.unix_micros("valid_time"))
    around_time = with_brackets(micros(when), micros(cells), versions.VERSION, "valid_time").dropna(subset=["low", "high"]).select(
        *versions.VERSION, F.timestamp_micros("valid_time").alias("valid_time"), bracket_shares(F.col("valid_time")).alias("times"))
    around_place = with_brackets(where, cells, versions.VERSION, "distance_km").dropna(subset=["low", "high"]).select(
        *versions.VERSION, "distance_km", bracket_shares(F.col("distance_km")).alias("places"))
    pairs = observed.select("id", "route_id", "distance_km", "valid_time").join(around_time, ["route_id", "valid_time"]).join(
        around_place, [*versions.VERSION, "distance_km"])
    corners = pairs.select("id", *versions.VERSION, "places", (F.size("times") * F.size("places")).alias("n_corners"),
                           F.explode("times").alias("t")).withColumn("p", F.explode("places")).select(
        "id", *versions.VERSION, "n_corners", F.col("p.at").alias("distance_km"), F.timestamp_micros("t.at").alias("valid_time"),
        (F.col("t.share") * F.col("p.share")).alias("share"))
    found = corners.join(cells, [*versions.VERSION, "distance_km", "valid_time"]).groupBy("id", "generated_at", "n_corners").agg(
        *[F.when(F.count(m) == F.col("n_corners"), F.sum(F.col(m) * F.col("share"))).alias(f"grid_{m}") for m in OBSERVED])
    lead = F.floor((F.unix_micros("valid_time") - F.unix_micros("generated_at")) / 3_600_000_000).cast("int")
    errors = found.join(observed, "id").select("route_id", lead.alias("lead_hours"), *[(F.col(f"grid_{m}") - F.col(m)).alias(m) for m in OBSERVED])
    return errors.unpivot(["route_id", "lead_hours"], OBSERVED, "measure", "error").where("error IS NOT NULL").groupBy(
        "route_id", "measure", "lead_hours").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"))


def published_grid_skill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return grid_skill(versions.versions(spark, data_dir), observations(jobs.solar(spark, data_dir), jobs.routes(spark, data_dir)))


def forecast_pairs(solar: DataFrame, met: DataFrame) -> DataFrame:
    """Each solar forecast value with the newest met value for the same spot
    and time that was issued no later: ingest_seq, measure, solar_value, met_value."""
    spot_time = ["route_id", "latitude", "longitude", "period_end"]
    wanted = solar.where("NOT is_live AND period_end >= prediction_date").dropDuplicates(["ingest_seq"])
    rows = wanted.select(*spot_time, "prediction_date", "ingest_seq", F.lit(True).alias("is_solar"), *SHARED).unionByName(
        met.select(*spot_time, "prediction_date", "ingest_seq", F.lit(False).alias("is_solar"), *SHARED))
    so_far = Window.partitionBy(*spot_time).orderBy("prediction_date", "is_solar", "ingest_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    newest = rows.withColumns({f"met_{m}": F.last(F.when(~F.col("is_solar"), F.col(m)), True).over(so_far) for m in SHARED})
    both = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("solar_value"), F.col(f"met_{m}").alias("met_value")) for m in SHARED]))
    hours = F.floor((F.unix_micros("period_end") - F.unix_micros("prediction_date")) / 3_600_000_000).cast("int")
    return newest.where("is_solar").select(*spot_time, "prediction_date", "ingest_seq", hours.alias("lead_hours"), both.alias("v")).select(
        "*", "v.*").drop("v").where("solar_value IS NOT NULL AND met_value IS NOT NULL")


def learn_weights(pairs: DataFrame, observed: DataFrame) -> DataFrame:
    """The solar forecast's weight per measure and lead time: measure, lead_hours, solar_weight.

    It is the one with the least squared error over all past cases, drawn
    towards the measure's overall weight where cases are few, and within 0 and
    1. Where blending hardly lowered the error, the solar forecast stands alone.
    """
    known = pairs.join(observed, ["route_id", "latitude", "longitude", "period_end", "measure"])
    apart, off = F.col("solar_value") - F.col("met_value"), F.col("observed") - F.col("met_value")
    sums = known.groupBy("measure", "lead_hours").agg(
        F.count(F.lit(1)).alias("n"), F.sum(apart * off).alias("xy"), F.sum(apart * apart).alias("xx"), F.sum(off * off).alias("yy"))
    total = {c: F.sum(c).over(Window.partitionBy("measure")) for c in ("n", "xy", "xx", "yy")}
    within = lambda w: F.greatest(F.lit(0.0), F.least(F.lit(1.0), w))
    error = lambda w, xx, xy, yy: w * w * xx - w * xy * 2 + yy
    overall = F.coalesce(within(F.try_divide(total["xy"], total["xx"])), F.lit(1.0))
    staged = sums.withColumns({"overall": overall, "spread": F.coalesce(F.try_divide(total["xx"], total["n"]), F.lit(0.0)) * PRIOR_CASES})
    own = F.coalesce(within(F.try_divide(F.col("xy") + F.col("overall") * F.col("spread"), F.col("xx") + F.col("spread"))), F.lit(1.0))
    staged = staged.withColumn("own", own).withColumns({
        "blended": F.sum(error(F.col("own"), F.col("xx"), F.col("xy"), F.col("yy"))).over(Window.partitionBy("measure")),
        "alone": F.sum(error(F.lit(1.0), F.col("xx"), F.col("xy"), F.col("yy"))).over(Window.partitionBy("measure"))})
    gains = F.col("blended") <= F.col("alone") * (1 - LEAST_GAIN)
    return staged.select("measure", "lead_hours", F.when(gains, F.col("own")).otherwise(1.0).alias("solar_weight"))


def blend_by_past_errors(solar: DataFrame, met: DataFrame, cutoff) -> DataFrame:
    """Forecasts issued from ``cutoff`` on, blended with weights learnt before it.

    A lead time without past cases leaves the solar forecast alone."""
    limit = F.lit(cutoff).cast("timestamp")
    pairs = session.cut_lineage(forecast_pairs(solar, met), "pairs")
    live = solar.where(F.col("is_live") & (F.col("prediction_date") < limit)).unpivot(
        ["route_id", "latitude", "longitude", "period_end", "prediction_date", "ingest_seq"], SHARED, "measure", "value").where("value IS NOT NULL")
    observed = live.groupBy("route_id", "latitude", "longitude", "period_end", "measure").agg(
        F.max_by("value", F.struct("prediction_date", "ingest_seq")).alias("observed"))
    weights = session.cut_lineage(learn_weights(pairs.where(F.col("prediction_date") < limit), observed), "weights")
    weight = F.coalesce("solar_weight", F.lit(1.0))
    return pairs.where(F.col("prediction_date") >= limit).join(weights, ["measure", "lead_hours"], "left").select(
        "ingest_seq", "measure", "route_id", "period_end", "lead_hours", "solar_value", "met_value", weight.alias("solar_weight"),
        (weight * F.col("solar_value") + (1 - weight) * F.col("met_value")).alias("value"))


def blend_by_past_errors_job(spark: SparkSession, data_dir: str, cutoff=dt.datetime(2026, 10, 5)) -> DataFrame:
    session.prepare(spark)
    return blend_by_past_errors(jobs.solar(spark, data_dir), jobs.met(spark, data_dir), cutoff)

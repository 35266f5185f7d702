"""Operational and forecast-quality reports over the archives.

Each report is one lazy plan over whole tables. Aggregations combine partially
before shuffling; windows are partitioned by fine keys (route and station, or
spot and valid time) except where a route's own geometry or run list is the
whole input of the window, which stays small whatever the archive size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions import columns as fc
from gridcast.operators.interpolate import fill_linear
from gridcast.operators.latest import latest_by
from gridcast.plans.current import SPOT, on_route_rows

RUN = ["route_id", "prediction_date"]
PERCENTILES = ["dni10", "dni90", "dhi10", "dhi90"]


# -- runs ------------------------------------------------------------------------

def sites_per_run(solar_rows: DataFrame) -> DataFrame:
    return solar_rows.groupBy(*RUN).agg(
        F.count_distinct("latitude", "longitude").alias("n_spots"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_live"), 1)).alias("n_live_rows"),
        F.min("period_end").alias("first_period_end"),
        F.max("period_end").alias("last_period_end"),
    )


def run_completeness(solar_rows: DataFrame) -> DataFrame:
    """Spots each run failed to deliver, against every spot the route's runs
    ever delivered. Spot sets are per route (bounded by its sites), so each run
    is compared with one array rather than paired with every spot."""
    spot = F.struct("latitude", "longitude")
    run_spots = solar_rows.select(*RUN, "latitude", "longitude").distinct()
    present = run_spots.groupBy(*RUN).agg(F.collect_set(spot).alias("_present"))
    expected = run_spots.select("route_id", "latitude", "longitude").distinct().groupBy(
        "route_id").agg(F.collect_set(spot).alias("_expected"))
    joined = present.join(expected, "route_id")
    missing = F.array_sort(F.array_except("_expected", "_present"))
    return joined.select(
        *RUN,
        F.size("_expected").cast("long").alias("expected_spots"),
        F.size("_present").cast("long").alias("present_spots"),
        missing.alias("missing_spots"),
    ).withColumn("complete", F.size("missing_spots") == 0)


def late_arrivals(solar_rows: DataFrame) -> DataFrame:
    """Runs that arrived after a newer run of the same route.

    ``first_seq`` is a run's first arrival. A run is late when the newest issue
    among runs that arrived before it is newer than its own issue (a running
    max over the route's runs in arrival order). The newer runs are then
    counted only inside the issue-day buckets between the run's issue and that
    newest earlier issue, so the count costs as much as the lateness, not the
    route's whole run history.
    """
    runs = solar_rows.groupBy(*RUN).agg(F.min("ingest_seq").alias("first_seq"))
    arrival = Window.partitionBy("route_id").orderBy("first_seq", "prediction_date").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = runs.withColumn("_newest_before", F.max("prediction_date").over(arrival))
    late = flagged.where(F.col("_newest_before") > F.col("prediction_date"))
    buckets = late.withColumn(
        "_day", F.explode(F.sequence(F.to_date("prediction_date"), F.to_date("_newest_before")))
    )
    others = runs.select(
        "route_id", F.col("prediction_date").alias("_pd"), F.col("first_seq").alias("_seq"),
        F.to_date("prediction_date").alias("_day"),
    )
    pairs = buckets.join(others, ["route_id", "_day"]).where(
        (F.col("_pd") > F.col("prediction_date")) & (F.col("_seq") < F.col("first_seq"))
    )
    return pairs.groupBy(*RUN, "first_seq").agg(F.count(F.lit(1)).alias("newer_before"))


def duplicate_rows_report(rows: DataFrame, feed: str) -> DataFrame:
    """Per run: stored rows, exact copies and content repeated under a new
    arrival number. ``rows`` are as stored (NaN kept; NaN equals NaN).

    Equal ``ingest_seq`` means an exact copy, so distinct rows are distinct
    arrival numbers; distinct content needs one grouping by the content."""
    content = [c for c in rows.columns if c != "ingest_seq"]
    per_run = rows.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ingest_seq").alias("_distinct_rows"),
    )
    distinct_content = rows.groupBy(*content).agg(F.lit(1).alias("_one")).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("_distinct_content"))
    return per_run.join(distinct_content, RUN).select(
        F.lit(feed).alias("feed"), *RUN, "n_rows",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("exact_copies"),
        (F.col("n_rows") - F.col("_distinct_content")).alias("content_copies"),
    )


def _is_nan(c: str) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def _lt_zero(c: str) -> Column:
    return F.coalesce((F.col(c) < 0) & ~F.isnan(c), F.lit(False))


def validate_archive_rows(raw_solar: DataFrame) -> DataFrame:
    """Rows breaking format or physical rules, with every reason in order.

    Comparisons follow IEEE rules: NaN is neither below zero nor greater than
    another value, and it is not inside [0, 360]. NaN itself is its own reason.
    """
    doubles = [f.name for f in schemas.SOLAR_FEED.fields if f.dataType.typeName() == "double"]
    direction = F.col("wind_dir_deg")
    reasons = F.array_compact(F.array(
        F.when(fc.period_minutes("period").isNull(), F.lit("period")),
        F.when(F.greatest(*[_is_nan(c) for c in doubles]), F.lit("nan")),
        F.when(F.greatest(*[_lt_zero(c) for c in ["dni", "dhi", *PERCENTILES]]),
               F.lit("negative_irradiance")),
        F.when(
            F.coalesce((F.col("dni10") > F.col("dni90")) & ~_is_nan("dni10") & ~_is_nan("dni90"),
                       F.lit(False))
            | F.coalesce((F.col("dhi10") > F.col("dhi90")) & ~_is_nan("dhi10") & ~_is_nan("dhi90"),
                         F.lit(False)),
            F.lit("percentile_order")),
        F.when(direction.isNotNull() & (_is_nan("wind_dir_deg") | (direction < 0) | (direction > 360)),
               F.lit("direction")),
        F.when(F.col("is_live") & F.greatest(*[F.col(c).isNotNull() for c in PERCENTILES]),
               F.lit("live_percentile")),
    ))
    return raw_solar.withColumn("reasons", reasons)


# -- forecast history -------------------------------------------------------------

def forecast_revision_spread(solar: DataFrame, route_points: DataFrame) -> DataFrame:
    rows = on_route_rows(solar.where(~F.col("is_live")), route_points)
    return rows.groupBy("route_id", "distance_km", "period_end").agg(
        F.count_distinct("prediction_date").alias("n_issues"),
        F.min("prediction_date").alias("first_issue"),
        F.max("prediction_date").alias("last_issue"),
        F.min("dni").alias("min_dni"),
        F.max("dni").alias("max_dni"),
    ).withColumn("dni_range", F.col("max_dni") - F.col("min_dni"))


def latest_two_issues_change(solar: DataFrame, route_points: DataFrame) -> DataFrame:
    key = ["route_id", "distance_km", "period_end"]
    rows = on_route_rows(solar.where(~F.col("is_live")), route_points)
    per_issue = latest_by(rows, [*key, "prediction_date"], ["ingest_seq"], columns=["dni"])
    newest_first = Window.partitionBy(*key).orderBy(F.col("prediction_date").desc())
    ranked = per_issue.withColumns({
        "_rank": F.row_number().over(newest_first),
        "_n": F.count(F.lit(1)).over(Window.partitionBy(*key)),
    })
    top = ranked.where((F.col("_rank") <= 2) & (F.col("_n") >= 2))
    return top.groupBy(*key).agg(
        F.first("_n").alias("n_issues"),
        F.max(F.when(F.col("_rank") == 1, F.col("prediction_date"))).alias("newest_issue"),
        F.max(F.when(F.col("_rank") == 2, F.col("prediction_date"))).alias("second_issue"),
        F.max(F.when(F.col("_rank") == 1, F.col("dni"))).alias("_dni1"),
        F.max(F.when(F.col("_rank") == 2, F.col("dni"))).alias("_dni2"),
    ).select(*key, F.col("n_issues").cast("long"), "newest_issue", "second_issue",
             (F.col("_dni1") - F.col("_dni2")).alias("dni_change"))


def forecast_observation_pairs(solar: DataFrame) -> DataFrame:
    """Distinct forecast rows with non-null dni paired with the newest live
    observation of the same spot and valid time; negative leads dropped."""
    observed = latest_by(
        solar.where(F.col("is_live") & F.col("dni").isNotNull()),
        [*SPOT, "period_end"], ["prediction_date", "ingest_seq"], columns=["dni"],
    ).withColumnRenamed("dni", "observed")
    forecasts = solar.where(~F.col("is_live") & F.col("dni").isNotNull()).dropDuplicates(
        ["ingest_seq"])
    pairs = forecasts.join(observed, [*SPOT, "period_end"])
    lead = F.floor(
        (F.unix_micros("period_end") - F.unix_micros("prediction_date")) / F.lit(3_600_000_000)
    ).cast("int")
    return pairs.withColumn("lead_hours", lead).where(F.col("lead_hours") >= 0)


def lead_time_error(pairs: DataFrame) -> DataFrame:
    err = F.col("dni") - F.col("observed")
    return pairs.groupBy("route_id", "lead_hours").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )


def percentile_band_coverage(pairs: DataFrame) -> DataFrame:
    banded = pairs.where(F.col("dni10").isNotNull() & F.col("dni90").isNotNull())
    inside = (F.col("dni10") <= F.col("observed")) & (F.col("observed") <= F.col("dni90"))
    return banded.groupBy("route_id", "lead_hours").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(inside.cast("double")).alias("coverage"),
    )


def dni_bias_correction(pairs: DataFrame) -> DataFrame:
    """Per-route least-squares line observed = intercept + slope * forecast."""
    x, y = F.col("dni"), F.col("observed")
    fit = pairs.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope(y, x).alias("slope"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    return fit.select(
        "route_id", "n_pairs",
        F.when(F.col("slope").isNull(), F.col("_my"))
        .otherwise(F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
        "slope",
    )


# -- current-forecast summaries -----------------------------------------------------

def valid_time_gaps(current_solar: DataFrame) -> DataFrame:
    w = Window.partitionBy("route_id", "distance_km").orderBy("period_end")
    minutes = fc.period_minutes("period")
    stepped = current_solar.select(
        "route_id", "distance_km", "period_end", minutes.alias("_minutes"),
        F.lead("period_end").over(w).alias("_next"),
    )
    diff_us = F.unix_micros("_next") - F.unix_micros("period_end")
    period_us = F.col("_minutes") * 60_000_000
    return stepped.where(F.col("_next").isNotNull() & (diff_us > period_us)).select(
        "route_id", "distance_km",
        F.col("period_end").alias("gap_after"), F.col("_next").alias("gap_before"),
        (F.floor(diff_us / period_us) - 1).cast("long").alias("missing_periods"),
    )


def irradiance_daily_energy(current_solar: DataFrame) -> DataFrame:
    hours = fc.period_minutes("period") / F.lit(60.0)
    rows = current_solar.where(F.col("dni").isNotNull()).select(
        "route_id", "distance_km",
        F.to_date(fc.centre_time("period_end", "period")).alias("day"),
        (F.col("dni") * hours).alias("_wh"),
    )
    return rows.groupBy("route_id", "distance_km", "day").agg(
        F.sum("_wh").alias("energy_wh_m2"), F.count(F.lit(1)).alias("n_periods"),
    )


def route_daily_wind_summary(current_solar: DataFrame) -> DataFrame:
    d = F.col("wind_dir_deg")
    agg = current_solar.groupBy("route_id", F.to_date("period_end").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("wind_10m_ms").alias("mean_speed_ms"),
        F.avg(fc.direction_x(d)).alias("_x"),
        F.avg(fc.direction_y(d)).alias("_y"),
    )
    length = F.sqrt(F.col("_x") * F.col("_x") + F.col("_y") * F.col("_y"))
    return agg.select(
        "route_id", "day", "n_rows", "mean_speed_ms",
        F.when(length >= 1e-9, fc.direction_deg("_x", "_y")).alias("mean_dir_deg"),
    )


def met_solar_agreement(current_solar: DataFrame, current_met: DataFrame) -> DataFrame:
    key = ["route_id", "distance_km", "period_end"]
    measures = ["air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg"]
    s = current_solar.select(*key, *[F.col(m).alias(f"s_{m}") for m in measures])
    m = current_met.select(*key, *[F.col(x).alias(f"m_{x}") for x in measures])
    pairs = s.join(m, key)
    return pairs.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(F.col("s_air_temp_c") - F.col("m_air_temp_c"))).alias("mean_abs_temp_diff"),
        F.avg(F.abs(F.col("s_pressure_hpa") - F.col("m_pressure_hpa"))).alias("mean_abs_pressure_diff"),
        F.avg(F.abs(F.col("s_wind_10m_ms") - F.col("m_wind_10m_ms"))).alias("mean_abs_wind_diff"),
        F.avg(fc.angle_between("s_wind_dir_deg", "m_wind_dir_deg")).alias("mean_abs_dir_diff"),
    )


def blend_solar_met(current_solar: DataFrame, current_met: DataFrame,
                    carry: list[str] | None = None) -> DataFrame:
    """Outer pairing of both providers on (route, station, valid time), shared
    measures taken from solar first, then met-only gaps filled linearly in
    time per station (edges held). Wind direction is never filled.
    ``carry`` names further solar columns to pass through (NULL on met-only
    rows), such as the irradiance percentiles a grid needs."""
    carry = carry or []
    key = ["route_id", "distance_km", "valid_time"]
    filled = ["air_temp_c", "pressure_hpa", "wind_10m_ms"]
    s = current_solar.select(
        "route_id", "distance_km", fc.centre_time("period_end", "period").alias("valid_time"),
        F.lit(True).alias("_s"), "dni", "dhi", *carry,
        *[F.col(c).alias(f"s_{c}") for c in [*filled, "wind_dir_deg"]],
    )
    m = current_met.select(
        "route_id", "distance_km", F.col("period_end").alias("valid_time"), F.lit(True).alias("_m"),
        *[F.col(c).alias(f"m_{c}") for c in [*filled, "wind_dir_deg"]],
    )
    both = s.join(m, key, "full")
    source = (F.when(F.col("_s") & F.col("_m"), F.lit("both"))
              .when(F.col("_s"), F.lit("solar")).otherwise(F.lit("met")))
    merged = both.select(
        *key, source.alias("source"), "dni", "dhi", *carry,
        *[F.coalesce(f"s_{c}", f"m_{c}").alias(c) for c in [*filled, "wind_dir_deg"]],
        F.unix_micros("valid_time").alias("_t"),
    )
    out = fill_linear(merged, ["route_id", "distance_km"], "_t", filled)
    return out.select(*key, "source", "dni", "dhi", *filled, "wind_dir_deg", *carry)


# -- geometry and archive structure ---------------------------------------------------

def route_quality_report(route_points: DataFrame) -> DataFrame:
    w = Window.partitionBy("route_id").orderBy("seq")
    prev = {c: F.lag(c).over(w) for c in ["distance_km", "latitude", "longitude"]}
    stepped = route_points.select(
        "route_id", "seq", "distance_km",
        *[p.alias(f"_p_{c}") for c, p in prev.items()],
        ((F.col("distance_km") == prev["distance_km"]) & (F.col("latitude") == prev["latitude"])
         & (F.col("longitude") == prev["longitude"])).alias("_repeat"),
    )
    return stepped.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.max("distance_km").alias("length_km"),
        F.min(F.struct("seq", "distance_km"))["distance_km"].alias("first_km"),
        F.count(F.when(F.col("_repeat"), 1)).alias("n_repeated"),
        F.count(F.when(F.col("distance_km") < F.col("_p_distance_km"), 1)).alias("n_decreasing"),
        F.max(F.col("distance_km") - F.col("_p_distance_km")).alias("max_step_km"),
    )


def archive_partition_stats(rows: DataFrame, feed: str) -> DataFrame:
    return rows.groupBy("prediction_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("route_id").alias("n_routes"),
        F.count_distinct("route_id", "latitude", "longitude").alias("n_spots"),
        F.min("period_end").alias("first_period_end"),
        F.max("period_end").alias("last_period_end"),
    ).select(F.lit(feed).alias("feed"), "prediction_date", "n_rows", "n_routes", "n_spots",
             "first_period_end", "last_period_end")


def approx_distinct_spots_per_day(rows: DataFrame, feed: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct spots per issue day (relative
    standard deviation ``rsd``); one small sketch per day, merged across
    partitions."""
    spot_hash = F.xxhash64("route_id", "latitude", "longitude")
    return rows.groupBy(F.to_date("prediction_date").alias("issue_day")).agg(
        F.approx_count_distinct(spot_hash, rsd).alias("approx_spots")
    ).select(F.lit(feed).alias("feed"), "issue_day", "approx_spots")


def approx_dni_quantiles_by_hour(solar: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = solar.where(~F.col("is_live") & F.col("dni").isNotNull())
    q = F.percentile_approx("dni", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("route_id", F.hour("period_end").alias("utc_hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"),
    ).select("route_id", "utc_hour", "n", F.col("_q")[0].alias("p10"),
             F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def harmonise_feeds(solar: DataFrame, met: DataFrame) -> DataFrame:
    """Both archives in one schema: pressure in Pa, wind speed at 1 m."""
    def shape(df: DataFrame, feed: str, has_solar: bool) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"), "route_id", "period_end", "prediction_date",
            "latitude", "longitude",
            (F.col("dni") if has_solar else F.lit(None).cast("double")).alias("dni"),
            (F.col("dhi") if has_solar else F.lit(None).cast("double")).alias("dhi"),
            "air_temp_c",
            fc.hpa_to_pa("pressure_hpa").alias("pressure_pa"),
            fc.wind_at_height("wind_10m_ms").alias("wind_ms"),
            "wind_dir_deg",
            (F.col("is_live") if has_solar else F.lit(None).cast("boolean")).alias("is_live"),
            "ingest_seq",
        )
    return shape(solar, "solar", True).unionByName(shape(met, "met", False))

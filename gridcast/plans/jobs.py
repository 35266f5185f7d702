"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

Every job reads whole tables with declared schemas and returns a lazy
DataFrame; nothing is collected to the driver except, where a job needs a
reference instant and none is given, one aggregate value derived from the
data (for example the newest issue time in the archive).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import session
from gridcast.plans import current as cur
from gridcast.sources.tables import read_met_archive, read_solar_archive, read_table, table_path


# -- inputs -----------------------------------------------------------------

def solar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_solar_archive(spark, table_path(data_dir, "solar_feed"))


def met(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_met_archive(spark, table_path(data_dir, "met_feed"))


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_points")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_requests")


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_payloads")


def endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_endpoints")


def _scalar(df: DataFrame):
    """One aggregate value (a single-row, single-column DataFrame)."""
    return df.first()[0]


def newest_issue(spark: SparkSession, data_dir: str, feeds=("solar",)) -> dt.datetime:
    """Greatest ``prediction_date`` among the given feeds: the default "now"
    of jobs that compare against a reference instant."""
    frames = []
    if "solar" in feeds:
        frames.append(solar(spark, data_dir).select("prediction_date"))
    if "met" in feeds:
        frames.append(met(spark, data_dir).select("prediction_date"))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return _scalar(union.agg(F.max("prediction_date")))


def issue_midpoint(spark: SparkSession, data_dir: str) -> dt.datetime:
    """Instant halfway between the first and the newest solar issue: the
    default cutoff of the time-travel jobs."""
    return _scalar(solar(spark, data_dir).agg(
        F.timestamp_micros(F.floor(
            (F.unix_micros(F.min("prediction_date")) + F.unix_micros(F.max("prediction_date"))) / 2
        ).cast("long"))
    ))


# -- archive scans ----------------------------------------------------------

def read_solar_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return solar(spark, data_dir)


def read_met_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return met(spark, data_dir)


def recent_runs_job(spark: SparkSession, data_dir: str, now=None,
                    lookback: str = "2 hours") -> DataFrame:
    from gridcast.sources.tables import recent_runs

    session.prepare(spark)
    now = now or newest_issue(spark, data_dir)
    return recent_runs(solar(spark, data_dir), now, lookback)


# -- current forecasts -------------------------------------------------------

def current_solar_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return cur.current_solar_forecast(solar(spark, data_dir), routes(spark, data_dir))


def current_met_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return cur.current_met_forecast(met(spark, data_dir), routes(spark, data_dir))


def as_of_current_forecast_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    session.prepare(spark)
    as_of = as_of or issue_midpoint(spark, data_dir)
    return cur.as_of_current_forecast(solar(spark, data_dir), routes(spark, data_dir), as_of)


def forecast_update_diff_job(spark: SparkSession, data_dir: str, t1=None, t2=None) -> DataFrame:
    session.prepare(spark)
    t1 = t1 or issue_midpoint(spark, data_dir)
    t2 = t2 or newest_issue(spark, data_dir)
    return cur.forecast_update_diff(solar(spark, data_dir), routes(spark, data_dir), t1, t2)


def _both_feeds_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    r = routes(spark, data_dir)
    frames = []
    for feed, rows in (("solar", solar(spark, data_dir)), ("met", met(spark, data_dir))):
        counts = rows.groupBy(*cur.SPOT).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("prediction_date").alias("first_issue"),
            F.max("prediction_date").alias("last_issue"),
        )
        snapped = cur.snap_spots(rows, r).join(counts, cur.SPOT)
        frames.append(snapped.withColumn("feed", F.lit(feed)))
    return frames[0].unionByName(frames[1])


def snap_spots_to_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return _both_feeds_spots(spark, data_dir).select(
        "feed", *cur.SPOT, "seq", "distance_km", "offset_deg", "on_route", "n_rows"
    )


def off_route_spots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return _both_feeds_spots(spark, data_dir).where(~F.col("on_route")).select(
        "feed", *cur.SPOT, "offset_deg", "n_rows", "first_issue", "last_issue"
    )


def latest_issue_per_feed(solar_df: DataFrame, met_df: DataFrame,
                          route_points: DataFrame, solar_spots: DataFrame | None = None,
                          met_spots: DataFrame | None = None) -> DataFrame:
    """Newest issue and issue count per route and feed over usable spots.
    ``solar_spots`` / ``met_spots`` are the feeds' snapped spots if known."""
    frames = []
    for feed, rows, spots in (("solar", solar_df, solar_spots), ("met", met_df, met_spots)):
        spots = spots if spots is not None else cur.snap_spots(rows, route_points)
        # Reduce rows to distinct (spot, issue) before joining the spot flags.
        issues = rows.select(*cur.SPOT, "prediction_date").distinct()
        usable = issues.join(
            spots.where("on_route").select(*cur.SPOT), cur.SPOT
        )
        frames.append(usable.groupBy("route_id").agg(
            F.max("prediction_date").alias("latest_issue"),
            F.count_distinct("prediction_date").alias("n_issues"),
        ).withColumn("feed", F.lit(feed)))
    return frames[0].unionByName(frames[1]).select("route_id", "feed", "latest_issue", "n_issues")


def latest_issue_per_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return latest_issue_per_feed(solar(spark, data_dir), met(spark, data_dir),
                                 routes(spark, data_dir))


# -- grid ----------------------------------------------------------------------

class GridInputs:
    """The shared stages of the grid jobs, built once per job as lazy plans.

    The current solar forecast feeds several stages (knots, stations,
    completeness, coverage); identical sub-plans share their shuffle output
    (Spark reuses the exchange), so the archive is aggregated once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, only_routes: list | DataFrame | None = None,
                 now=None, lookback: str = "2 hours"):
        from gridcast.plans import grid
        from gridcast.sources.tables import recent_runs

        def keep(df: DataFrame) -> DataFrame:
            if isinstance(only_routes, DataFrame):
                return df.join(only_routes, "route_id", "left_semi")
            return df if only_routes is None else df.where(F.col("route_id").isin(only_routes))

        self.spark = spark
        self.route_points = keep(routes(spark, data_dir))
        self.requests = keep(requests(spark, data_dir))
        self.solar = keep(solar(spark, data_dir))
        self.met = keep(met(spark, data_dir))
        if now is not None:
            self.solar = recent_runs(self.solar, now, lookback)
            self.met = recent_runs(self.met, now, lookback)
        # Every grid stage reads the current forecast; it is materialised once
        # in the shared checkpoint folder. So are the small per-route tables.
        self.solar_spots = cur.snap_spots(self.solar, self.route_points)
        self._met_spots = None
        self.current = session.cut_lineage(
            cur.current_solar_forecast(self.solar, self.route_points, snapped=self.solar_spots))
        self.resolved, self.quarantine = grid.resolve_grid_requests(
            self.requests, grid.known_zones(spark))
        self.resolved = session.cut_lineage(self.resolved)
        self.coverage = grid.coverage_extent(self.current, self.route_points)
        self.params = session.cut_lineage(grid.spine_params(self.resolved, self.coverage))
        self.sites = session.cut_lineage(grid.sample_route_sites(self.route_points, self.requests))
        self.scaffold = grid.grid_scaffold(self.sites, self.params)


    @property
    def met_spots(self) -> DataFrame:
        """Snapped met spots, computed on first use."""
        if self._met_spots is None:
            self._met_spots = cur.snap_spots(self.met, self.route_points)
        return self._met_spots


def _side_table(rows: DataFrame, name: str, path: str | None) -> DataFrame:
    """Write ``rows`` to ``path`` (under the shared checkpoint folder unless
    given) and return them as written."""
    from gridcast.sources.sinks import write_table
    from gridcast.sources.tables import read_declared

    path = path or session.scratch_path(rows.sparkSession, name)
    write_table(rows, path)
    return read_declared(rows.sparkSession, path, rows.schema)


def resolve_grid_requests_job(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Usable newest requests; unusable ones go to the ``quarantine`` table
    with their reason."""
    from gridcast.plans import grid

    session.prepare(spark)
    resolved, unusable = grid.resolve_grid_requests(requests(spark, data_dir), grid.known_zones(spark))
    _side_table(unusable, "request-quarantine", quarantine)
    return resolved.drop("start_local")


def grid_request_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    _, quarantine = grid.resolve_grid_requests(requests(spark, data_dir), grid.known_zones(spark))
    return quarantine


def sample_route_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    return grid.sample_route_sites(routes(spark, data_dir), requests(spark, data_dir))


def coverage_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    r = routes(spark, data_dir)
    return grid.coverage_extent(cur.current_solar_forecast(solar(spark, data_dir), r), r)


def grid_time_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    return grid.grid_time_spine(GridInputs(spark, data_dir).params)


def grid_scaffold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return GridInputs(spark, data_dir).scaffold


def complete_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    r = routes(spark, data_dir)
    return grid.complete_slices(cur.current_solar_forecast(solar(spark, data_dir), r))


def regrid_direct_irradiance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    g = GridInputs(spark, data_dir)
    out = grid.regrid(g.current, g.scaffold, g.params, sites=g.sites, measures={"dni": ("dni", F.col("dni"))})
    return out.select(*grid.GRID_KEY, "dni")


def regrid_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    g = GridInputs(spark, data_dir)
    measures = {k: v for k, v in grid._grid_measure_exprs().items() if k in grid.SCALAR_MEASURES}
    out = grid.regrid(g.current, g.scaffold, g.params, sites=g.sites, measures=measures)
    return out.select(*grid.GRID_KEY, *grid.SCALAR_MEASURES)


def regrid_wind_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    g = GridInputs(spark, data_dir)
    measures = {k: v for k, v in grid._grid_measure_exprs().items() if k in ("wind_x", "wind_y")}
    out = grid.with_wind_direction(grid.regrid(g.current, g.scaffold, g.params, sites=g.sites, measures=measures))
    return out.select(*grid.GRID_KEY, "wind_dir_deg")


def sun_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    return grid.sun_position(GridInputs(spark, data_dir).scaffold)


def weather_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    g = GridInputs(spark, data_dir)
    return grid.weather_grid(g.current, g.scaffold, g.params, g.route_points, sites=g.sites)


def weather_grid_blended_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather grid from both providers' forecasts blended. An input that
    lacks a column is an error here, since its measure would silently be empty."""
    from gridcast import schemas
    from gridcast.plans import grid
    from gridcast.sources.tables import require_columns

    session.prepare(spark)
    for name in ("solar_feed", "met_feed", "route_points", "grid_requests"):
        require_columns(spark.read.parquet(table_path(data_dir, name)), schemas.TABLES[name].fieldNames())
    g = GridInputs(spark, data_dir)
    met_current = cur.current_met_forecast(g.met, g.route_points, snapped=g.met_spots)
    return grid.weather_grid(g.current, g.scaffold, g.params, g.route_points, sites=g.sites, blend_with=met_current)


def grid_manifest_job(spark: SparkSession, data_dir: str, generated_at=None) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    g = GridInputs(spark, data_dir)
    generated_at = generated_at or newest_issue(spark, data_dir, feeds=("solar", "met"))
    issues = latest_issue_per_feed(g.solar, g.met, g.route_points, solar_spots=g.solar_spots)
    shape = grid.planned_shape(g.sites, g.params, g.route_points)
    return grid.grid_manifest(shape, g.resolved, issues, generated_at)


AUDIT_COLUMNS = ["dni", "dhi", "air_temp_c", "pressure_pa", "wind_ms", "wind_dir_deg",
                 "dni10", "dni90", "dhi10", "dhi90"]


def missing_value_audit(grid_rows: DataFrame, checked: list[str] = AUDIT_COLUMNS) -> DataFrame:
    """Grid rows with at least one empty checked cell: how many and which."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]))
    return grid_rows.select(
        "route_id", "distance_km", "valid_time", names.alias("missing_columns")
    ).where(F.size("missing_columns") > 0).select(
        "route_id", "distance_km", "valid_time",
        F.size("missing_columns").cast("int").alias("n_missing"), "missing_columns",
    )


def log_missing_totals(audit: DataFrame) -> None:
    """Warn with the missing-cell total of each route (one row per route)."""
    import logging

    log = logging.getLogger("gridcast.audit")
    for row in audit.groupBy("route_id").agg(F.sum("n_missing").alias("cells")).collect():
        log.warning("route %s: %d missing values in the weather grid", row.route_id, row.cells)


def missing_value_audit_job(spark: SparkSession, data_dir: str, log: bool = True) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    g = GridInputs(spark, data_dir)
    rows = grid.with_wind_direction(grid.regrid(g.current, g.scaffold, g.params, sites=g.sites))
    audit = session.cut_lineage(missing_value_audit(rows), "audit")
    if log:
        log_missing_totals(audit)
    return audit


def pad_station_ends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    r = routes(spark, data_dir)
    current = cur.current_solar_forecast(solar(spark, data_dir), r).select(
        "route_id", "distance_km", "period_end", "dni", "dhi", "air_temp_c",
        "pressure_hpa", "wind_10m_ms", "wind_dir_deg",
    )
    padded = grid.pad_route_ends(current, r, track_source=True)
    return padded.select(
        "route_id", "distance_km", "period_end", "source_km", "padded", "dni", "dhi",
        "air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg",
    )


def forecast_grid_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    r = routes(spark, data_dir)
    current = cur.current_solar_forecast(solar(spark, data_dir), r)
    pairs = current.groupBy("route_id", "distance_km", "period_end").agg(
        F.count(F.lit(1)).alias("_c"))
    shape = pairs.groupBy("route_id").agg(
        F.count_distinct("distance_km").alias("nj"),
        F.count_distinct("period_end").alias("n_times"),
        F.sum("_c").alias("n_rows"),
        F.max("_c").alias("_max_c"),
    )
    return shape.select(
        "route_id", "nj", "n_times", F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") / F.col("nj")).alias("ni"),
        ((F.col("_max_c") == 1) & (F.col("n_rows") == F.col("nj") * F.col("n_times")))
        .alias("rectangular"),
    )


def dense_station_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-by-time table of dni with explicit empty cells.

    Per route, every time is paired with every station of the route.
    """
    session.prepare(spark)
    r = routes(spark, data_dir)
    current = session.cut_lineage(cur.current_solar_forecast(solar(spark, data_dir), r))
    values = current.select("route_id", "distance_km", "period_end", "dni",
                            F.lit(True).alias("present"))
    return station_time_cells(current).join(
        values, ["route_id", "distance_km", "period_end"], "left").select(
        "route_id", "period_end", "distance_km", "dni",
        F.coalesce("present", F.lit(False)).alias("present"),
    )


def station_time_cells(current: DataFrame) -> DataFrame:
    """Every (route, station, time) cell of a route's station-by-time table.

    A route's stations are few and its times grow with the archive, so the
    stations form one array per route and every time explodes it.
    """
    stations = current.groupBy("route_id").agg(
        F.array_sort(F.collect_set("distance_km")).alias("_stations"))
    times = current.select("route_id", "period_end").distinct()
    return times.join(stations, "route_id").select(
        "route_id", "period_end", F.explode("_stations").alias("distance_km"))


def plan_fetch_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import grid

    session.prepare(spark)
    sites = grid.sample_route_sites(routes(spark, data_dir), requests(spark, data_dir))
    eps = endpoints(spark, data_dir)
    return sites.crossJoin(eps).select(
        "route_id", "target_index", "site_name", "latitude", "longitude",
        "endpoint", "hours", "period", "max_attempts",
    )


# -- reports ---------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table exactly as stored (NaN kept)."""
    return read_table(spark, data_dir, name)


def sites_per_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.sites_per_run(solar(spark, data_dir))


def run_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.run_completeness(solar(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.late_arrivals(solar(spark, data_dir))


def duplicate_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.duplicate_rows_report(_raw(spark, data_dir, "solar_feed"), "solar").unionByName(
        reports.duplicate_rows_report(_raw(spark, data_dir, "met_feed"), "met"))


def validate_archive_rows_job(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                              clean: str | None = None) -> DataFrame:
    """Split the solar archive: rows that break a rule go to the ``quarantine``
    table, whole and with their reasons, all others unchanged to the ``clean``
    archive. Returns the failing rows' keys and reasons."""
    from gridcast.plans import reports
    from gridcast.sources.sinks import append_archive

    session.prepare(spark)
    checked = reports.validate_archive_rows(_raw(spark, data_dir, "solar_feed"))
    failing = _side_table(checked.where(F.size("reasons") > 0), "row-quarantine", quarantine)
    append_archive(checked.where(F.size("reasons") == 0).drop("reasons"),
                   clean or session.scratch_path(spark, "clean-archive"))
    return failing.select("ingest_seq", "route_id", "prediction_date", "reasons")


def stale_routes_job(spark: SparkSession, data_dir: str, now=None,
                     lookback: str = "2 hours") -> DataFrame:
    session.prepare(spark)
    now = now or newest_issue(spark, data_dir, feeds=("solar", "met"))
    issues = latest_issue_per_feed(solar(spark, data_dir), met(spark, data_dir),
                                   routes(spark, data_dir))
    per_route = issues.groupBy("route_id").agg(
        F.max(F.when(F.col("feed") == "solar", F.col("latest_issue"))).alias("latest_solar_issue"),
        F.max(F.when(F.col("feed") == "met", F.col("latest_issue"))).alias("latest_met_issue"),
    )
    requested = requests(spark, data_dir).select("route_id").distinct()
    cutoff = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {lookback}")
    joined = requested.join(per_route, "route_id", "left")
    return joined.select(
        "route_id", "latest_solar_issue", "latest_met_issue",
        F.coalesce(~(F.col("latest_solar_issue") > cutoff), F.lit(True)).alias("solar_stale"),
        F.coalesce(~(F.col("latest_met_issue") > cutoff), F.lit(True)).alias("met_stale"),
    )


def forecast_revision_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.forecast_revision_spread(solar(spark, data_dir), routes(spark, data_dir))


def latest_two_issues_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.latest_two_issues_change(solar(spark, data_dir), routes(spark, data_dir))


def lead_time_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.lead_time_error(reports.forecast_observation_pairs(solar(spark, data_dir)))


def percentile_band_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.percentile_band_coverage(
        reports.forecast_observation_pairs(solar(spark, data_dir)))


def dni_bias_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.dni_bias_correction(reports.forecast_observation_pairs(solar(spark, data_dir)))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.current_solar_forecast(solar(spark, data_dir), routes(spark, data_dir))


def valid_time_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.valid_time_gaps(_current(spark, data_dir))


def irradiance_daily_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.irradiance_daily_energy(_current(spark, data_dir))


def route_daily_wind_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.route_daily_wind_summary(_current(spark, data_dir))


def met_solar_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    r = routes(spark, data_dir)
    return reports.met_solar_agreement(
        cur.current_solar_forecast(solar(spark, data_dir), r),
        cur.current_met_forecast(met(spark, data_dir), r))


def blend_solar_met_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    r = routes(spark, data_dir)
    return reports.blend_solar_met(
        cur.current_solar_forecast(solar(spark, data_dir), r),
        cur.current_met_forecast(met(spark, data_dir), r))


def centred_solar_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.functions.columns import centre_time

    session.prepare(spark)
    return solar(spark, data_dir).select(
        "ingest_seq", "route_id", "period_end", "period",
        centre_time("period_end", "period").alias("valid_time"))


def harmonise_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.harmonise_feeds(solar(spark, data_dir), met(spark, data_dir))


def route_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.route_quality_report(routes(spark, data_dir))


def archive_partition_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.archive_partition_stats(solar(spark, data_dir), "solar").unionByName(
        reports.archive_partition_stats(met(spark, data_dir), "met"))


def approx_distinct_spots_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.approx_distinct_spots_per_day(solar(spark, data_dir), "solar").unionByName(
        reports.approx_distinct_spots_per_day(met(spark, data_dir), "met"))


def approx_dni_quantiles_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans import reports

    session.prepare(spark)
    return reports.approx_dni_quantiles_by_hour(solar(spark, data_dir))


# -- collectors and raw responses ------------------------------------------------------

FLAT_COLUMNS = ["request_id", "endpoint", "ordinal", "period_end", "period"]


def flatten_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.sources import payloads as pl

    session.prepare(spark)
    flat = pl.flatten(payloads(spark, data_dir))
    return flat.select(*FLAT_COLUMNS, *[F.col(f).alias(f.lower()) for f in pl.NUMERIC_FIELDS])


def fetch_attempt_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.sources import payloads as pl

    session.prepare(spark)
    return pl.attempt_outcomes(payloads(spark, data_dir), endpoints(spark, data_dir))


def payload_quarantine_job(spark: SparkSession, data_dir: str, side_table: str | None = None,
                           periods: str | None = None) -> DataFrame:
    """Quarantined status-200 responses with reasons, also written to a side
    table; the periods of clean responses are flattened into ``periods``."""
    from gridcast.sources import payloads as pl

    session.prepare(spark)
    clean, quarantined = pl.split_payloads(payloads(spark, data_dir))
    _side_table(pl.flatten(clean).drop("payload"), "clean-periods", periods)
    return _side_table(quarantined.select("request_id", "route_id", "endpoint", "status", "reasons"),
                       "payload-quarantine", side_table)


def _collect(spark: SparkSession, data_dir: str, archive_rows, endpoints_wanted: list[str],
             archive: str | None, name: str, schema) -> DataFrame:
    from gridcast.sources import payloads as pl
    from gridcast.sources.sinks import append_archive, write_table
    from gridcast.sources.tables import read_declared

    archive = archive or session.scratch_path(spark, f"{name}-archive")
    raw = payloads(spark, data_dir)
    no_rows = pl.requests_without_rows(raw, endpoints_wanted)
    append_archive(archive_rows(pl.with_row_ids(raw, f"{archive}-row-ids")), archive)
    write_table(no_rows, f"{archive}-requests-without-rows", mode="append")
    return read_declared(spark, archive, schema)


def collect_solar_forecast_job(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Archive rows from solar forecast and live responses, appended to a solar
    archive partitioned by issue time; requests that gave nothing are written
    beside it. Returns the archive as written."""
    from gridcast import schemas
    from gridcast.sources import payloads as pl

    session.prepare(spark)
    return _collect(spark, data_dir, pl.solar_archive_rows, pl.SOLAR_ENDPOINTS, archive,
                    "solar", schemas.SOLAR_FEED)


def collect_solar_live_job(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Archive rows from live responses alone, appended to the solar archive,
    which forecast runs can share, as they do the report of requests without
    rows. Returns the archive's live rows."""
    from gridcast import schemas
    from gridcast.sources import payloads as pl

    session.prepare(spark)
    return _collect(spark, data_dir, lambda raw: pl.solar_archive_rows(raw, ["solar_live"]), ["solar_live"], archive,
                    "solar-live", schemas.SOLAR_FEED).where("is_live")


def collect_met_forecast_job(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    from gridcast import schemas
    from gridcast.sources import payloads as pl

    session.prepare(spark)
    return _collect(spark, data_dir, pl.met_archive_rows, pl.MET_ENDPOINTS, archive,
                    "met", schemas.MET_FEED)


def parse_route_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.sources.route_files import parse_route_files

    session.prepare(spark)
    return parse_route_files(read_table(spark, data_dir, "route_files"))


# -- archive maintenance, streams and publishing -----------------------------------------

def compact_archive(spark: SparkSession, path: str, schema) -> None:
    """Rewrite an archive (see ``sources.versioned``) without rows stored twice.

    Copies share their ``ingest_seq`` and their issue time, so only issue times
    that hold copies are rewritten, each as a whole; readers see the old or the
    new rows of an issue time.
    """
    from gridcast.sources.versioned import read_partitions, replace_partitions

    key = ["prediction_date", "ingest_seq"]
    copied = read_partitions(spark, path, schema, key[:1]).groupBy(*key).count().where("count > 1")
    with_copies = session.cut_lineage(copied.select("prediction_date").distinct(), "with-copies")
    rows = read_partitions(spark, path, schema, key[:1], only=with_copies)
    replace_partitions(rows.dropDuplicates(key), path, key[:1])


def archive_dedupe_compaction_job(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Compact the solar archive at ``archive``. Without a path the stored
    table is first laid out as an archive in the shared checkpoint folder.
    Returns the compacted archive as stored (NaN kept)."""
    from gridcast import schemas
    from gridcast.sources.versioned import read_partitions, replace_partitions

    session.prepare(spark)
    if archive is None:
        archive = session.scratch_path(spark, "solar-archive")
        replace_partitions(_raw(spark, data_dir, "solar_feed"), archive, ["prediction_date"])
    compact_archive(spark, archive, schemas.SOLAR_FEED)
    return read_partitions(spark, archive, schemas.SOLAR_FEED, ["prediction_date"])


def merge_latest_by_spot_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the archive's runs into a per-spot current table: the newer half
    of the issue range first, then the older runs (arriving late), then the
    newer half again (a replay). Returns the final table."""
    from gridcast import schemas
    from gridcast.streaming.incremental import merge_latest_by_spot, read_current

    session.prepare(spark)
    target = target or session.scratch_path(spark, "current-by-spot")
    rows = _raw(spark, data_dir, "solar_feed")
    middle = F.lit(issue_midpoint(spark, data_dir)).cast("timestamp")
    newer = rows.where(F.col("prediction_date") >= middle)
    older = rows.where(F.col("prediction_date") < middle)
    for batch in (newer, older, newer):
        merge_latest_by_spot(spark, batch, target)
    return read_current(spark, target, [f.name for f in schemas.SOLAR_FEED.fields],
                        schemas.SOLAR_FEED)


def ingest_payload_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the raw responses into archives; returns the solar archive rows
    with their endpoint."""
    from gridcast.streaming.incremental import ingest_payload_stream, read_ingested_solar

    session.prepare(spark)
    root = root or session.scratch_path(spark, "ingest")
    ingest_payload_stream(spark, data_dir, root, file_glob="fetch_payloads.parquet")
    return read_ingested_solar(spark, root)


def stream_run_monitor_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from gridcast.streaming.incremental import read_run_tally, stream_run_monitor

    session.prepare(spark)
    root = root or session.scratch_path(spark, "run-monitor")
    stream_run_monitor(spark, data_dir, root, file_glob="solar_feed.parquet")
    return read_run_tally(spark, root)


def stream_current_forecast_upsert_job(spark: SparkSession, data_dir: str,
                                       root: str | None = None) -> DataFrame:
    from gridcast import schemas
    from gridcast.streaming.incremental import read_current, stream_current_forecast_upsert

    session.prepare(spark)
    root = root or session.scratch_path(spark, "current-upsert")
    stream_current_forecast_upsert(spark, data_dir, routes(spark, data_dir), root,
                                   file_glob="solar_feed.parquet")
    return read_current(spark, f"{root}/current", schemas.CURRENT_SOLAR_COLUMNS,
                        schemas.CURRENT_SOLAR)


def combine_weather_grid(spark: SparkSession, data_dir: str, out_root: str,
                         generated_at=None, now=None, lookback: str = "2 hours",
                         only_routes: list | None = None, blend: bool = False) -> dict[str, str]:
    """The whole combine job for every route with a usable request.

    Reads both archives (only runs issued within ``lookback`` before ``now``
    when ``now`` is given), builds the weather grid, logs its missing cells,
    writes the manifest, the ordered text export and the published versions
    under ``out_root``. The grid is materialised once in the shared checkpoint
    folder because four outputs read it. With ``blend`` the met forecast
    fills the solar forecast's gaps before regridding. Returns the output
    locations.
    """
    from gridcast.plans import grid as gp
    from gridcast.sources.sinks import publish_grid, write_grid_text, write_table

    session.prepare(spark)
    generated_at = generated_at or newest_issue(spark, data_dir, feeds=("solar", "met"))
    g = GridInputs(spark, data_dir, only_routes=only_routes, now=now, lookback=lookback)
    met_current = (cur.current_met_forecast(g.met, g.route_points, snapped=g.met_spots)
                   if blend else None)
    grid = session.cut_lineage(gp.weather_grid(g.current, g.scaffold, g.params, g.route_points, sites=g.sites,
                                               blend_with=met_current))
    log_missing_totals(missing_value_audit(grid))
    issues = latest_issue_per_feed(g.solar, g.met, g.route_points, solar_spots=g.solar_spots,
                                   met_spots=g.met_spots)
    manifest = gp.grid_manifest(gp.written_shape(grid, skip_irregular=True), g.resolved, issues, generated_at)
    out = {
        "manifest": f"{out_root}/manifest",
        "text": f"{out_root}/text",
        "published": f"{out_root}/published",
        "quarantine": f"{out_root}/request_quarantine",
    }
    write_table(manifest, out["manifest"])
    write_table(g.quarantine, out["quarantine"])
    write_grid_text(grid, manifest, out["text"])
    publish_grid(grid, out["published"], generated_at, clustered=True)
    return out


def read_published_latest(spark: SparkSession, published: str) -> DataFrame:
    from pyspark.sql.types import StructField, StructType, TimestampType

    from gridcast.sources.versioned import read_partitions

    schema = StructType([
        *[f for f in _grid_schema().fields], StructField("generated_at", TimestampType()),
    ])
    return read_partitions(spark, f"{published}/latest", schema, ["route_id"])


def _grid_schema():
    from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

    from gridcast.plans import grid as gp

    types = {"route_id": StringType(), "valid_time": TimestampType(), "day": IntegerType(),
             "time_hhmm": IntegerType()}
    return StructType([StructField(c, types.get(c, DoubleType())) for c in gp.WEATHER_GRID_COLUMNS])


def combine_weather_grid_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the combine job over the whole archive; returns the published
    latest grids."""
    session.prepare(spark)
    out_root = out_root or session.scratch_path(spark, "combine")
    out = combine_weather_grid(spark, data_dir, out_root)
    return read_published_latest(spark, out["published"])


def grid_text_export_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write each route's grid as ordered text; returns the lines with their
    route."""
    from gridcast.plans import grid as gp
    from gridcast.sources.sinks import write_grid_text

    session.prepare(spark)
    out_root = out_root or session.scratch_path(spark, "grid-text")
    g = GridInputs(spark, data_dir)
    grid = session.cut_lineage(gp.weather_grid(g.current, g.scaffold, g.params, g.route_points, sites=g.sites))
    issues = latest_issue_per_feed(g.solar, g.met, g.route_points, solar_spots=g.solar_spots)
    generated_at = newest_issue(spark, data_dir, feeds=("solar", "met"))
    manifest = gp.grid_manifest(gp.written_shape(grid, skip_irregular=True), g.resolved, issues, generated_at)
    write_grid_text(grid, manifest, out_root)
    return spark.read.text(out_root).select("route_id", F.col("value").alias("line"))


def publish_grid_versions_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish each route's grid twice with the same generation time (a
    replay); returns the latest copies, which the replay leaves unchanged."""
    from gridcast.plans import grid as gp
    from gridcast.sources.sinks import publish_grid

    session.prepare(spark)
    out_root = out_root or session.scratch_path(spark, "published")
    g = GridInputs(spark, data_dir)
    grid = session.cut_lineage(gp.weather_grid(g.current, g.scaffold, g.params, g.route_points, sites=g.sites))
    generated_at = newest_issue(spark, data_dir, feeds=("solar", "met"))
    publish_grid(grid, out_root, generated_at, clustered=True)
    publish_grid(grid, out_root, generated_at, clustered=True)
    return read_published_latest(spark, out_root)


def refresh_grid_stream_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the solar archive; each batch republishes the grids of the
    routes it touches, computed from the whole archive."""
    from gridcast.plans import grid as gp
    from gridcast.streaming.incremental import refresh_grid_stream

    session.prepare(spark)
    out_root = out_root or session.scratch_path(spark, "refresh")

    def build(route_ids: DataFrame) -> DataFrame:
        g = GridInputs(spark, data_dir, only_routes=route_ids)
        return gp.weather_grid(g.current, g.scaffold, g.params, g.route_points, sites=g.sites)

    refresh_grid_stream(spark, data_dir, build, out_root, file_glob="solar_feed.parquet")
    return read_published_latest(spark, out_root)


def forecast_measure_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current solar forecast in long form: one row per route station,
    time and measure, as plotting and quality tools want it. Missing values
    keep their rows."""
    from gridcast.plans.grid import COMPLETE_SLICE_MEASURES

    session.prepare(spark)
    return _current(spark, data_dir).unpivot(
        ["route_id", "distance_km", "period_end"], COMPLETE_SLICE_MEASURES, "measure", "value")


def measure_matrix(current_solar: DataFrame, measure: str = "dni") -> DataFrame:
    """Wide view of one measure: per route and valid time, a map from every
    station distance of the route to the value there (NULL where absent).

    A map keeps routes with different stations in one table; use
    ``route_matrix`` for real columns of a single route.
    """
    cells = station_time_cells(current_solar).join(
        current_solar.select("route_id", "distance_km", "period_end", F.col(measure).alias("_v")),
        ["route_id", "distance_km", "period_end"], "left")
    return cells.groupBy("route_id", "period_end").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("distance_km", "_v"))))
        .alias(measure)
    )


def route_matrix(current_solar: DataFrame, route_id: str, measure: str = "dni") -> DataFrame:
    """One route's measure as a table: a row per valid time, a column per
    station distance (named by the distance). The station list is one
    route's, so it is small enough to hand to ``pivot`` explicitly."""
    one = current_solar.where(F.col("route_id") == route_id)
    stations = sorted(r[0] for r in one.select("distance_km").distinct().collect())
    return one.groupBy("period_end").pivot("distance_km", stations).agg(F.first(measure))


def from_matrix(matrix: DataFrame, measure: str = "dni") -> DataFrame:
    """Back from a one-route wide table (``route_matrix``) to long rows of
    (period_end, distance_km, measure), keeping empty cells as NULL."""
    stations = [c for c in matrix.columns if c != "period_end"]
    long = matrix.unpivot(["period_end"], [F.col(f"`{c}`").alias(c) for c in stations],
                          "distance_km", measure)
    return long.withColumn("distance_km", F.col("distance_km").cast("double"))


def measure_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return measure_matrix(session.cut_lineage(_current(spark, data_dir)), "dni")

"""From current forecasts to a regular distance-by-time weather grid per route.

Stages, each a lazy DataFrame:

* ``resolve_grid_requests`` - newest request per route, defaults filled, local
  window converted to UTC; unusable requests go to a quarantine.
* ``sample_route_sites`` - evenly spaced targets snapped to route vertices.
* ``coverage_extent`` - time span and outer stations of the current forecast.
* ``spine_params`` / ``grid_time_spine`` - ticks from the requested start,
  clamped to the last forecast time.
* ``grid_scaffold`` - every site distance with every tick. Rows are generated
  by exploding a tick sequence per site row, so a route's grid is produced in
  parallel over its sites rather than by a join on the route key.
* ``complete_slices`` - per measure, the times every station has a value.
* ``regrid`` - bilinear interpolation as a time pass per station and a
  distance pass per tick (see ``gridcast.operators.interpolate``).
* ``weather_grid`` - measures, wind direction, sun position and padding to
  the route ends; ``grid_manifest`` - title and zone sizes per route grid.
"""

from __future__ import annotations

import zoneinfo
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import columns as fc
from gridcast.session import cut_lineage
from gridcast.functions.sun import with_sun_position
from gridcast.operators.interpolate import interpolate_steps, lerp, with_neighbours
from gridcast.operators.latest import latest_by
from gridcast.operators.shape import grid_shapes
from gridcast.operators.snap import nearest_by_distance

DEFAULT_STEP_MINUTES = 15
DEFAULT_N_SITES = 300
# Ticks of a route whose cells one task makes, so that a long grid takes several.
TICKS_TOGETHER = 1000

# Source columns whose complete times are reported, in report order.
COMPLETE_SLICE_MEASURES = [
    "dni", "dhi", "dni10", "dni90", "dhi10", "dhi90",
    "air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg",
]

# Interpolated grid measure -> (source column deciding complete times, value).
def _grid_measure_exprs() -> dict[str, tuple[str, object]]:
    return {
        "dni": ("dni", F.col("dni")),
        "dhi": ("dhi", F.col("dhi")),
        "air_temp_c": ("air_temp_c", F.col("air_temp_c")),
        "pressure_pa": ("pressure_hpa", fc.hpa_to_pa("pressure_hpa")),
        "wind_ms": ("wind_10m_ms", fc.wind_at_height("wind_10m_ms")),
        "dni10": ("dni10", F.col("dni10")),
        "dni90": ("dni90", F.col("dni90")),
        "dhi10": ("dhi10", F.col("dhi10")),
        "dhi90": ("dhi90", F.col("dhi90")),
        "wind_x": ("wind_dir_deg", fc.direction_x("wind_dir_deg")),
        "wind_y": ("wind_dir_deg", fc.direction_y("wind_dir_deg")),
    }


SCALAR_MEASURES = ["dni", "dhi", "air_temp_c", "pressure_pa", "wind_ms",
                   "dni10", "dni90", "dhi10", "dhi90"]
GRID_KEY = ["route_id", "distance_km", "valid_time"]


# -- requests -----------------------------------------------------------------

def known_zones(spark: SparkSession) -> DataFrame:
    """IANA zone ids known to the runtime, as a one-column table (a few
    hundred rows)."""
    zones = sorted(zoneinfo.available_timezones())
    # Built from literals so the table is planned in the JVM, not in Python.
    return spark.range(1).select(F.explode(F.array(*[F.lit(z) for z in zones])).alias("zone_id"))


def newest_requests(requests: DataFrame) -> DataFrame:
    """Newest grid request per route (greatest requested_at, then request_id)."""
    return latest_by(requests, ["route_id"], ["requested_at", "request_id"])


def resolve_grid_requests(requests: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (resolved, quarantine).

    Older revisions never fall back in: if the newest request of a route is
    unusable the route has no resolved request.
    """
    newest = newest_requests(requests)
    checked = newest.join(
        zones.select("zone_id", F.lit(True).alias("_known")), "zone_id", "left"
    )
    reason = (
        F.when(F.col("zone_id").isNull(), F.lit("missing_zone"))
        .when(F.col("_known").isNull(), F.lit("unknown_zone"))
        .when(F.col("end_local") < F.col("start_local"), F.lit("window_ends_before_start"))
    )
    checked = checked.withColumn("reason", reason)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "route_id", "request_id", "zone_id", "start_local", "end_local",
        "step_minutes", "n_sites", "requested_at", "reason",
    )
    valid = checked.where(F.col("reason").isNull())
    resolved = valid.select(
        "route_id", "request_id", "zone_id",
        fc.utc_from_wall_clock("start_local", "zone_id").alias("start_utc"),
        fc.utc_from_wall_clock("end_local", "zone_id").alias("end_utc"),
        F.coalesce("step_minutes", F.lit(DEFAULT_STEP_MINUTES)).cast("int").alias("step_minutes"),
        F.coalesce("n_sites", F.lit(DEFAULT_N_SITES)).cast("int").alias("n_sites"),
        "start_local",
    )
    return resolved, quarantine


# -- sites ----------------------------------------------------------------------

def sample_route_sites(route_points: DataFrame, requests: DataFrame) -> DataFrame:
    """n evenly spaced targets per route, each mapped to the nearest vertex.

    n is the newest request's ``n_sites`` (default when absent). Targets are
    generated by exploding a sequence per route; the nearest vertex comes from
    an ordered merge of targets and vertices (no target-by-vertex pairing).
    """
    newest = newest_requests(requests).select("route_id", "n_sites")
    return sites_along(route_points, newest).drop("n_sites")


def sites_along(route_points: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sites of each number ``n_sites`` that ``wanted`` asks of a route.

    A route can have several numbers. Where it has none, or null, the default
    counts. ``wanted`` holds ``route_id`` and ``n_sites``.
    """
    lengths = route_points.groupBy("route_id").agg(F.max("distance_km").alias("_length"))
    per_route = lengths.join(wanted, "route_id", "left").withColumn(
        "_n", F.coalesce("n_sites", F.lit(DEFAULT_N_SITES)).cast("int")
    )
    idx = F.col("target_index")
    targets = per_route.where(F.col("_n") > 0).select(
        "route_id", "_length", "_n",
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("target_index"),
    ).select(
        "route_id", F.col("_n").alias("n_sites"),
        idx.cast("int").alias("target_index"),
        F.when(F.col("_n") == 1, F.lit(0.0))
        .when(idx == F.col("_n") - 1, F.col("_length"))
        .otherwise(F.col("_length") * idx / (F.col("_n") - 1)).alias("target_km"),
    )
    sites = nearest_by_distance(targets, route_points, "target_km")
    return sites.select(
        "route_id", "n_sites", "target_index", "target_km", "distance_km", "seq", "latitude", "longitude",
        F.concat(F.col("route_id"), F.lit("_"), fc.distance_text("distance_km"), F.lit("km"))
        .alias("site_name"),
    )


# -- time axis ------------------------------------------------------------------

def with_valid_time(current: DataFrame) -> DataFrame:
    """Add the centred valid time of each solar row (rows that already carry
    a ``valid_time``, such as blended series, keep it)."""
    if "valid_time" in current.columns:
        return current
    return current.withColumn("valid_time", fc.centre_time("period_end", "period"))


def coverage_extent(current_solar: DataFrame, route_points: DataFrame) -> DataFrame:
    """Per route: centred time span, station count, outer stations and
    whether the route's ends are covered."""
    ext = with_valid_time(current_solar).groupBy("route_id").agg(
        F.min("valid_time").alias("first_valid_time"),
        F.max("valid_time").alias("last_valid_time"),
        F.count_distinct("distance_km").alias("n_stations"),
        F.min("distance_km").alias("min_station_km"),
        F.max("distance_km").alias("max_station_km"),
    )
    ends = route_points.groupBy("route_id").agg(F.max("distance_km").alias("route_end_km"))
    return ext.join(ends, "route_id", "left").select(
        "route_id", "first_valid_time", "last_valid_time", "n_stations",
        "min_station_km", "max_station_km", "route_end_km",
        (F.col("min_station_km") == 0).alias("has_start"),
        (F.col("max_station_km") == F.col("route_end_km")).alias("has_end"),
    )


def spine_params(resolved: DataFrame, coverage: DataFrame) -> DataFrame:
    """One row per route with a grid: start, step, tick count and zone.

    Ticks run from the start while at or before the earlier of the request's
    end and the last forecast time; the start itself is never moved.
    """
    step_us = F.col("step_minutes").cast("long") * 60_000_000
    start_us = F.unix_micros("start_utc")
    clamp_us = F.unix_micros(F.least("end_utc", "last_valid_time"))
    n_ticks = (
        F.when((F.col("step_minutes") > 0) & (clamp_us >= start_us),
               F.floor((clamp_us - start_us) / step_us) + 1)
        .otherwise(F.lit(0))
    ).cast("long")
    return resolved.join(coverage.select("route_id", "last_valid_time"), "route_id").select(
        "route_id", "zone_id", "start_local", "start_utc", "step_minutes",
        n_ticks.alias("n_ticks"),
    )


def _ticks(df: DataFrame) -> DataFrame:
    """Explode ``n_ticks`` ticks per row, adding tick_index and valid_time."""
    exploded = df.where(F.col("n_ticks") > 0).withColumn(
        "tick_index", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_ticks") - 1))
    )
    return exploded.withColumn(
        "valid_time",
        F.timestamp_micros(F.unix_micros("start_utc")
                           + F.col("tick_index") * F.col("step_minutes").cast("long") * 60_000_000),
    )


def _with_clock(df: DataFrame) -> DataFrame:
    local = fc.local_wall_clock("valid_time", "zone_id")
    return df.withColumn("local_time", local).withColumns({
        "day": fc.day_number("local_time", "start_local"),
        "time_hhmm": fc.clock_hhmm("local_time"),
    })


def grid_time_spine(params: DataFrame) -> DataFrame:
    spine = _with_clock(_ticks(params))
    return spine.select(
        "route_id", F.col("tick_index").cast("int").alias("tick_index"),
        "valid_time", "local_time", "day", "time_hhmm",
    )


def spread(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread a small driving table over all shuffle partitions before
    each of its rows is exploded into many, so a busy route's rows are
    generated by many tasks rather than by the one or two that read it.

    The partition count is explicit: adaptive execution would otherwise merge
    this tiny shuffle back into one partition before the explode."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, *keys)


def distinct_places(sites: DataFrame) -> DataFrame:
    """Each site distance of a route once, with its coordinates."""
    return sites.groupBy("route_id", "distance_km").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude")
    )


def grid_scaffold(sites: DataFrame, params: DataFrame) -> DataFrame:
    """Every distinct site distance of a route with every tick of its spine."""
    per_site = spread(distinct_places(sites).join(params, "route_id"), ["route_id", "distance_km"])
    scaffold = _with_clock(_ticks(per_site))
    return scaffold.select(
        "route_id", "distance_km", "valid_time", "latitude", "longitude", "day", "time_hhmm",
    )


# -- completeness and regridding ------------------------------------------------

def complete_times(current_solar: DataFrame, measures: list[str] = COMPLETE_SLICE_MEASURES) -> DataFrame:
    """Per (route, valid_time): one flag per source measure, true when every
    station of the route has a value then.

    Stations are counted, not rows: periods of two lengths can share a centre.
    One shuffle by (route, valid_time) serves both counts."""
    cur = with_valid_time(current_solar).select(
        "route_id", "valid_time", "distance_km", *[F.col(m).isNotNull().alias(m) for m in measures])
    per_station = cur.repartition("route_id", "valid_time").groupBy(
        "route_id", "valid_time", "distance_km").agg(*[F.max(m).alias(m) for m in measures])
    per_time = per_station.groupBy("route_id", "valid_time").agg(
        *[F.count_if(m).alias(f"_n_{m}") for m in measures])
    stations = current_solar.groupBy("route_id").agg(
        F.count_distinct("distance_km").alias("n_stations"))
    return per_time.join(stations, "route_id").select(
        "route_id", "valid_time", "n_stations",
        *[(F.col(f"_n_{m}") == F.col("n_stations")).alias(f"ok_{m}") for m in measures],
    )


def complete_slices(current_solar: DataFrame) -> DataFrame:
    """One row per route, measure and complete valid time."""
    flags = complete_times(current_solar)
    stacked = flags.select(
        "route_id", "valid_time", "n_stations",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(f"ok_{m}").alias("ok"))
            for m in COMPLETE_SLICE_MEASURES
        ])).alias("_m"),
    )
    return stacked.where("_m.ok").select(
        "route_id", F.col("_m.measure").alias("measure"), "valid_time", "n_stations"
    )


def tick_range(params: DataFrame) -> DataFrame:
    """First (``_s``) and last (``_e``) tick of each route with a grid, in microseconds."""
    step_us = F.col("step_minutes").cast("long") * 60_000_000
    return params.where(F.col("n_ticks") > 0).select(
        "route_id", F.unix_micros("start_utc").alias("_s"),
        (F.unix_micros("start_utc") + (F.col("n_ticks") - 1) * step_us).alias("_e"),
    )


def _fold(pick, cols: list[Column]) -> Column:
    """``greatest`` or ``least`` of one or more columns."""
    return cols[0] if len(cols) == 1 else pick(*cols)


def complete_knots(current_solar: DataFrame, params: DataFrame,
                   measures: dict[str, tuple[str, object]]) -> DataFrame:
    """Station knots (route, station, ``_t``) that a route's ticks can use, each
    measure kept only at its complete times.

    All stations of a route share their complete times, so one row per route
    and time settles which part of the forecast matters: from each measure's
    last complete time at or before the first tick to its first one at or
    after the last tick. Only those rows of the forecast go further, however
    long its history is.
    """
    sources = sorted({src for src, _ in measures.values()})
    t, start, end = F.unix_micros("valid_time"), F.col("_s"), F.col("_e")
    times = cut_lineage(
        complete_times(current_solar, sources).where(_fold(F.greatest, [F.col(f"ok_{m}") for m in sources]))
        .join(tick_range(params), "route_id"), "complete-times")
    bounds = times.groupBy("route_id").agg(
        _fold(F.least, [F.max(F.when(F.col(f"ok_{m}") & (t <= start), t)) for m in sources]).alias("_lo"),
        _fold(F.greatest, [F.min(F.when(F.col(f"ok_{m}") & (t >= end), t)) for m in sources]).alias("_hi"),
    )
    usable = cut_lineage(times.join(bounds, "route_id").where(
        (F.col("_lo").isNull() | (t >= F.col("_lo"))) & (F.col("_hi").isNull() | (t <= F.col("_hi")))
    ).select("route_id", "valid_time", *[f"ok_{m}" for m in sources]), "usable-times")
    return with_valid_time(current_solar).join(usable, ["route_id", "valid_time"]).select(
        "route_id", "distance_km", t.alias("_t"),
        *[F.when(F.col(f"ok_{src}"), expr).alias(name) for name, (src, expr) in measures.items()],
    )


def regrid(current_solar: DataFrame, scaffold: DataFrame, params: DataFrame,
           measures: dict[str, tuple[str, object]] | None = None,
           use_complete_slices: bool = True,
           adjust_knots: Callable[[DataFrame], DataFrame] | None = None,
           sites: DataFrame | None = None) -> DataFrame:
    """Bilinear interpolation of ``measures`` from stations and centred times
    onto the scaffold's sites and ticks, holding edge values.

    1. Time pass per (route, station): each knot gives the ticks up to the next one.
    2. Distance pass per (route, tick): each site reads the stations around it.
    Returns one row per scaffold row with the scaffold's columns and measures.
    If the scaffold is that of ``sites`` and ``params`` (see ``grid_scaffold``),
    give ``sites``: its cells are then made next to their stations' values.
    ``adjust_knots`` may change or add knots (route, station, ``_t`` in
    microseconds, measures) before the time pass.
    """
    measures = measures or _grid_measure_exprs()
    names = list(measures)
    stations = current_solar.select("route_id", "distance_km").distinct()
    if use_complete_slices:
        knots = complete_knots(current_solar, params, measures)
    else:
        knots = trim_knots(with_valid_time(current_solar).select(
            "route_id", "distance_km", F.unix_micros("valid_time").alias("_t"),
            *[expr.alias(name) for name, (_, expr) in measures.items()],
        ), params, names)
    if adjust_knots is not None:
        knots = adjust_knots(knots)
    ticks = params.where("n_ticks > 0").select(
        "route_id", F.unix_micros("start_utc").alias("_s"),
        (F.col("step_minutes").cast("long") * 60_000_000).alias("_step"), F.col("n_ticks").alias("_n"))
    at_ticks = interpolate_steps(knots.join(ticks, "route_id"), ["route_id", "distance_km"], "_t", names)

    per_tick = station_arrays(at_ticks, names, use_complete_slices)
    if sites is None:
        places = scaffold.select("route_id", "distance_km").distinct()
        brackets = cut_lineage(station_brackets(stations, places), "brackets")
        cells = scaffold.withColumn("_t", F.unix_micros("valid_time")).join(
            brackets, ["route_id", "distance_km"], "left").join(per_tick, ["route_id", "_t"], "left")
    else:
        cells = _cells_of_ticks(per_tick, stations, distinct_places(sites), params)
    extra = [c for c in scaffold.columns if c not in GRID_KEY]
    return cells.select(*GRID_KEY, *extra, *[_between_stations(m, use_complete_slices).alias(m) for m in names])


def trim_knots(knot_rows: DataFrame, params: DataFrame, names: list[str]) -> DataFrame:
    """Keep only the knots a route's ticks can use.

    A tick's bracketing knots lie inside the tick range, or are a station's
    last knot at or before the first tick or its first knot at or after the
    last tick (per measure). Every knot between the earliest such "before"
    and the latest such "after" is kept, everything outside is dropped, so the
    time pass costs as much as the grid window, not the archive's history.
    Routes without ticks keep no knots.
    """
    rows = cut_lineage(knot_rows.join(tick_range(params), "route_id"), "knots")
    t, start, end = F.col("_t"), F.col("_s"), F.col("_e")
    bounds = rows.groupBy("route_id", "distance_km").agg(
        _fold(F.least, [F.max(F.when(F.col(m).isNotNull() & (t <= start), t))
                       for m in names]).alias("_lo"),
        _fold(F.greatest, [F.min(F.when(F.col(m).isNotNull() & (t >= end), t))
                          for m in names]).alias("_hi"),
    )
    kept = rows.join(cut_lineage(bounds, "knot-bounds"),
                     ["route_id", "distance_km"]).where(
        (F.col("_lo").isNull() | (t >= F.col("_lo"))) & (F.col("_hi").isNull() | (t <= F.col("_hi"))))
    return kept.drop("_s", "_e", "_lo", "_hi")


def station_brackets(stations: DataFrame, sites: DataFrame) -> DataFrame:
    """Per route and site distance: the 1-based positions (in the route's
    stations sorted by distance) and distances of the nearest station at or
    below and at or above the site; NULL where there is none. One ordered
    pass per route over its stations and sites, both small."""
    from pyspark.sql import Window

    ranked = stations.withColumn(
        "_i", F.row_number().over(Window.partitionBy("route_id").orderBy("distance_km")))
    rows = ranked.select("route_id", F.col("distance_km").alias("_d"), "_i",
                         F.lit(False).alias("_site")).unionByName(
        sites.select("route_id", F.col("distance_km").alias("_d"),
                     F.lit(None).cast("int").alias("_i"), F.lit(True).alias("_site")))
    up = Window.partitionBy("route_id").orderBy(F.col("_d").asc(), F.col("_site").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy("route_id").orderBy(F.col("_d").desc(), F.col("_site").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({
        "_i0": F.last("_i", True).over(up),
        "_i1": F.last("_i", True).over(down),
    }).where("_site").select("route_id", F.col("_d").alias("distance_km"), "_i0", "_i1")


def station_arrays(at_ticks: DataFrame, names: list[str], complete: bool) -> DataFrame:
    """Per (route, tick) the values of all its stations, sorted by distance.

    With ``complete`` slices every station has a value for each measure that
    has any. Otherwise each station carries the nearest values at or below and
    at or above it, since it can lack its own."""
    fields = names
    if not complete:
        at_ticks = with_neighbours(at_ticks, ["route_id", "_t"], "distance_km", names)
        fields = [f"_{side}{part}_{m}" for m in names for side in "lh" for part in "pv"]
    return at_ticks.groupBy("route_id", "_t").agg(F.sort_array(F.collect_list(
        F.struct(F.col("distance_km").alias("d"), *fields))).alias("_arr"))


def _between_stations(m: str, complete: bool) -> Column:
    """Measure ``m`` at a cell, read from the stations on both sides of it."""
    lo, hi = F.try_element_at("_arr", F.col("_i0")), F.try_element_at("_arr", F.col("_i1"))
    if complete:
        return lerp(lo["d"], lo[m], hi["d"], hi[m], F.col("distance_km"))
    return lerp(lo[f"_lp_{m}"], lo[f"_lv_{m}"], hi[f"_hp_{m}"], hi[f"_hv_{m}"], F.col("distance_km"))


def _cells_of_ticks(per_tick: DataFrame, stations: DataFrame, places: DataFrame, params: DataFrame) -> DataFrame:
    """Every place of a route at every tick, with the tick's station values.

    Ticks meet their route's places as one array, and only then become cells.
    So the grid itself, by far the largest table, is never shuffled, and a
    task holds the cells of few routes."""
    places = cut_lineage(places, "places")
    brackets = places.join(station_brackets(stations, places), ["route_id", "distance_km"], "left")
    per_route = brackets.groupBy("route_id").agg(
        F.collect_list(F.struct("distance_km", "latitude", "longitude", "_i0", "_i1")).alias("_places"))
    parts = params.where("n_ticks > 0").select("route_id", F.explode(F.sequence(
        F.lit(0).cast("long"), F.expr(f"(n_ticks - 1) div {TICKS_TOGETHER}"))).alias("_part"))
    ticks = _with_clock(_ticks(params)).select(
        "route_id", "valid_time", "day", "time_hhmm", F.unix_micros("valid_time").alias("_t"),
        F.expr(f"tick_index div {TICKS_TOGETHER}").alias("_part"))
    return ticks.join(per_tick, ["route_id", "_t"], "left").join(
        cut_lineage(per_route.join(parts, "route_id"), "route-places").hint("merge"), ["route_id", "_part"]).select(
        "route_id", "valid_time", "day", "time_hhmm", "_arr", F.explode("_places").alias("_place")).select(
        "route_id", "valid_time", "day", "time_hhmm", "_arr", "_place.*")


def with_wind_direction(grid: DataFrame) -> DataFrame:
    x, y = F.col("wind_x"), F.col("wind_y")
    return grid.withColumn(
        "wind_dir_deg", F.when(x.isNotNull() & y.isNotNull(), fc.direction_deg(x, y))
    )


def route_bounds(rows: DataFrame, route_points: DataFrame,
                 position: str = "distance_km") -> DataFrame:
    """Per route: least and greatest ``position`` among ``rows`` and the
    route's end (greatest vertex distance). One small row per route."""
    return rows.groupBy("route_id").agg(
        F.min(position).alias("_lo"), F.max(position).alias("_hi")
    ).join(route_points.groupBy("route_id").agg(F.max("distance_km").alias("_end")), "route_id")


def pad_route_ends(rows: DataFrame, route_points: DataFrame, position: str = "distance_km",
                   track_source: bool = False, bounds: DataFrame | None = None) -> DataFrame:
    """Copy the outermost rows of each route to its start (0) and end (the
    route's greatest distance) when no row lies there. Copies keep all other
    values. With ``track_source`` the output also has ``source_km`` (the
    distance a row was copied from) and ``padded``.

    One pass: each row is joined to its route's bounds (``bounds``, or
    computed from ``rows``) and exploded into itself plus any end copies.
    """
    bounds = bounds if bounds is not None else route_bounds(rows, route_points, position)
    # One row per route: written first, so that Spark knows its size
    # and need not shuffle the grid by route (a busy route would be one task).
    bounds = cut_lineage(bounds, "route-bounds")
    pos, lo, hi, end = F.col(position), F.col("_lo"), F.col("_hi"), F.col("_end")
    versions = F.array_compact(F.array(
        F.struct(pos.alias("d"), F.lit(False).alias("padded")),
        F.when((pos == lo) & (lo > 0), F.struct(F.lit(0.0).alias("d"), F.lit(True).alias("padded"))),
        F.when((pos == hi) & (hi < end), F.struct(end.alias("d"), F.lit(True).alias("padded"))),
    ))
    cols = rows.columns
    exploded = rows.join(bounds, "route_id", "left").select(
        *cols, F.explode(versions).alias("_v"))
    extra = [pos.alias("source_km"), F.col("_v.padded").alias("padded")] if track_source else []
    return exploded.select(
        *[F.col("_v.d").alias(c) if c == position else F.col(c) for c in cols], *extra)


WEATHER_GRID_COLUMNS = [
    "route_id", "distance_km", "valid_time", "day", "time_hhmm", "dni", "dhi",
    "sun_azimuth_deg", "sun_elevation_deg", "air_temp_c", "pressure_pa", "wind_ms",
    "wind_dir_deg", "dni10", "dni90", "dhi10", "dhi90", "latitude", "longitude",
]


def weather_grid(current_solar: DataFrame, scaffold: DataFrame, params: DataFrame,
                 route_points: DataFrame, use_complete_slices: bool = True,
                 blend_with: DataFrame | None = None,
                 adjust_knots: Callable[[DataFrame], DataFrame] | None = None,
                 sites: DataFrame | None = None) -> DataFrame:
    """Full grid rows: measures, wind direction, signed sun azimuth, apparent
    sun elevation, coordinates and local clock, padded to the route ends.

    With ``blend_with`` (the current met forecast) the knots are the blended
    series instead: solar first, met filling solar gaps, the met-only gaps of
    shared measures filled in time. The stations of the two feeds differ, so
    the complete-slice filter is not applied then. ``sites`` is as in ``regrid``.
    """
    source = current_solar
    if blend_with is not None:
        from gridcast.plans.reports import blend_solar_met

        source = blend_solar_met(current_solar, blend_with,
                                 carry=["dni10", "dni90", "dhi10", "dhi90"])
        use_complete_slices = False
    grid = regrid(source, scaffold, params, use_complete_slices=use_complete_slices, adjust_knots=adjust_knots,
                  sites=sites)
    grid = with_wind_direction(grid)
    grid = with_sun_position(grid)
    grid = grid.withColumn("sun_azimuth_deg", fc.signed_azimuth("sun_azimuth_deg"))
    bounds = route_bounds(scaffold if sites is None else sites, route_points)
    return pad_route_ends(grid.select(*WEATHER_GRID_COLUMNS), route_points, bounds=bounds)


def sun_position(scaffold: DataFrame) -> DataFrame:
    sun = with_sun_position(scaffold)
    return sun.select(
        *GRID_KEY, fc.signed_azimuth("sun_azimuth_deg").alias("sun_azimuth_deg"),
        "sun_elevation_deg",
    )


# -- manifest -------------------------------------------------------------------

def planned_shape(sites: DataFrame, params: DataFrame, route_points: DataFrame) -> DataFrame:
    """Ticks (``ni``) and distances (``nj``, copies at the route's ends
    included) of each route's grid, without building it."""
    per_route = sites.groupBy("route_id").agg(
        F.count_distinct("distance_km").alias("_n"),
        F.min("distance_km").alias("_lo"), F.max("distance_km").alias("_hi"))
    ends = route_points.groupBy("route_id").agg(F.max("distance_km").alias("_end"))
    ticks = params.where(F.col("n_ticks") > 0).select("route_id", F.col("n_ticks").alias("ni"))
    added = (F.col("_lo") > 0).cast("long") + (F.col("_hi") < F.col("_end")).cast("long")
    return per_route.join(ends, "route_id").join(ticks, "route_id").select(
        "route_id", "ni", (F.col("_n") + added).alias("nj"))


def written_shape(grid: DataFrame, skip_irregular: bool = False) -> DataFrame:
    """Ticks (``ni``) and distances (``nj``) of each route's finished grid.

    A file header can only describe a rectangle. A route whose grid isn't one is
    an error, or with ``skip_irregular`` has no row; publishing holds it back as well."""
    shapes = grid_shapes(grid, ["route_id"])
    if skip_irregular:
        return shapes.where("rectangular").select("route_id", "ni", "nj")
    irregular = F.raise_error(F.concat(F.lit("the grid isn't rectangular, route "), F.col("route_id")))
    return shapes.select("route_id", F.when(F.col("rectangular"), F.col("ni")).otherwise(irregular).alias("ni"), "nj")


def grid_manifest(shape: DataFrame, resolved: DataFrame, latest_issues: DataFrame,
                  generated_at) -> DataFrame:
    """One row per route grid of ``shape`` (route_id, ni, nj): title, zone
    sizes, newest issues, generation time."""
    gen = generated_at if isinstance(generated_at, Column) else F.lit(generated_at).cast("timestamp")
    issues = latest_issues.groupBy("route_id").agg(
        F.max(F.when(F.col("feed") == "solar", F.col("latest_issue"))).alias("solar_issued_at"),
        F.max(F.when(F.col("feed") == "met", F.col("latest_issue"))).alias("met_issued_at"),
    )
    offset_hours = (
        (F.unix_micros(F.col("start_local").cast("timestamp")) - F.unix_micros("start_utc"))
        / F.lit(3_600_000_000.0)
    )
    joined = shape.join(resolved, "route_id").join(issues, "route_id", "left").withColumn(
        "generated_at", gen
    )
    title = F.concat(
        F.lit("forecast starting at "), F.date_format("start_local", "yyyy-MM-dd"),
        F.lit(" localised to UTC"), fc.signed_hours_text(offset_hours),
        F.lit(", solar forecast from "), fc.instant_text("solar_issued_at"),
        F.lit(", met forecast from "), fc.instant_text("met_issued_at"),
        F.lit(", generated at "), fc.instant_text("generated_at"),
    )
    return joined.select(
        "route_id", title.alias("title"), "ni", "nj", "solar_issued_at", "met_issued_at",
        "generated_at",
    )

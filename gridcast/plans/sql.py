"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a self-contained query over the tables registered as views
under their own names. They are brute-force statements of the results (for
example, snapping pairs every spot with every vertex of its route) and serve
only as checks of the Spark jobs on small data.
"""

from gridcast.functions.sun import EARTH_LONGITUDE_TERMS

SOLAR_DOUBLES = [
    "latitude", "longitude", "dni", "dhi", "dni10", "dni90", "dhi10", "dhi90",
    "air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg", "azimuth", "zenith",
]
MET_DOUBLES = [
    "latitude", "longitude", "air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg",
]
SOLAR_COLUMNS = [
    "route_id", "period_end", "prediction_date", "period", "latitude", "longitude",
    "site_name", "dni", "dhi", "dni10", "dni90", "dhi10", "dhi90", "air_temp_c",
    "pressure_hpa", "wind_10m_ms", "wind_dir_deg", "azimuth", "zenith", "is_live",
    "ingest_seq",
]
MET_COLUMNS = [
    "route_id", "period_end", "prediction_date", "latitude", "longitude", "site_name",
    "air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg", "ingest_seq",
]


def _isnan(c: str) -> str:
    """NaN test that DuckDB cannot fold away from Parquet statistics (which
    omit NaN): compare the value's text."""
    return f"(lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


def _clean(table: str, columns: list[str], doubles: list[str]) -> str:
    cols = ", ".join(
        f"CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END AS {c}" if c in doubles else c
        for c in columns
    )
    return f"SELECT {cols} FROM {table}"


SOLAR_CLEAN = _clean("solar_feed", SOLAR_COLUMNS, SOLAR_DOUBLES)
MET_CLEAN = _clean("met_feed", MET_COLUMNS, MET_DOUBLES)


def _snapped(src: str) -> str:
    """Every distinct spot of ``src`` with its nearest vertex (brute force)."""
    return f"""
    SELECT route_id, latitude, longitude, seq, distance_km, offset_deg,
           coalesce(offset_deg < 0.1, false) AS on_route
    FROM (
      SELECT sp.route_id, sp.latitude, sp.longitude, v.seq, v.distance_km,
             sqrt((sp.latitude - v.latitude) * (sp.latitude - v.latitude)
                  + (sp.longitude - v.longitude) * (sp.longitude - v.longitude)) AS offset_deg,
             row_number() OVER (
               PARTITION BY sp.route_id, sp.latitude, sp.longitude
               ORDER BY sqrt((sp.latitude - v.latitude) * (sp.latitude - v.latitude)
                  + (sp.longitude - v.longitude) * (sp.longitude - v.longitude)) NULLS LAST,
                  v.seq NULLS LAST) AS rn
      FROM (SELECT DISTINCT route_id, latitude, longitude FROM {src}) sp
      LEFT JOIN route_points v ON v.route_id = sp.route_id
    ) WHERE rn = 1"""


CURRENT_SOLAR_COLS = (
    "route_id, distance_km, period_end, prediction_date, period, latitude, longitude, "
    "dni, dhi, dni10, dni90, dhi10, dhi90, air_temp_c, pressure_hpa, wind_10m_ms, "
    "wind_dir_deg, is_live, ingest_seq"
)
CURRENT_MET_COLS = (
    "route_id, distance_km, period_end, prediction_date, latitude, longitude, "
    "air_temp_c, pressure_hpa, wind_10m_ms, wind_dir_deg, ingest_seq"
)


def _current_solar(where: str = "TRUE") -> str:
    return f"""
    SELECT {CURRENT_SOLAR_COLS} FROM (
      SELECT r.*, sn.distance_km,
             row_number() OVER (PARTITION BY r.route_id, sn.distance_km, r.period_end
                                ORDER BY r.prediction_date DESC, r.is_live DESC,
                                         r.ingest_seq DESC) AS rn
      FROM ({SOLAR_CLEAN}) r
      JOIN ({_snapped('solar_feed')}) sn
        ON sn.route_id = r.route_id AND sn.latitude = r.latitude
       AND sn.longitude = r.longitude AND sn.on_route
      WHERE {where}
    ) WHERE rn = 1"""


CURRENT_SOLAR = _current_solar()

CURRENT_MET = f"""
    SELECT {CURRENT_MET_COLS} FROM (
      SELECT r.*, sn.distance_km,
             row_number() OVER (PARTITION BY r.route_id, sn.distance_km, r.period_end
                                ORDER BY r.prediction_date DESC, r.ingest_seq DESC) AS rn
      FROM ({MET_CLEAN}) r
      JOIN ({_snapped('met_feed')}) sn
        ON sn.route_id = r.route_id AND sn.latitude = r.latitude
       AND sn.longitude = r.longitude AND sn.on_route
    ) WHERE rn = 1"""

# Default instants of the parameterised jobs, derived from the data.
NEWEST_SOLAR_ISSUE = "(SELECT max(prediction_date) FROM solar_feed)"
ISSUE_MIDPOINT = (
    "(SELECT make_timestamptz(CAST(floor((epoch_us(min(prediction_date)) "
    "+ epoch_us(max(prediction_date))) / 2) AS BIGINT)) FROM solar_feed)"
)

READ_SOLAR_ARCHIVE_SQL = SOLAR_CLEAN
READ_MET_ARCHIVE_SQL = MET_CLEAN

RECENT_RUNS_SQL = (
    f"SELECT * FROM ({SOLAR_CLEAN}) "
    f"WHERE prediction_date > {NEWEST_SOLAR_ISSUE} - INTERVAL 2 HOURS"
)

CURRENT_SOLAR_FORECAST_SQL = CURRENT_SOLAR
CURRENT_MET_FORECAST_SQL = CURRENT_MET

AS_OF_CURRENT_FORECAST_SQL = _current_solar(f"r.prediction_date <= {ISSUE_MIDPOINT}")

FORECAST_UPDATE_DIFF_SQL = f"""
WITH old AS ({_current_solar(f"r.prediction_date <= {ISSUE_MIDPOINT}")}),
     new AS ({_current_solar(f"r.prediction_date <= {NEWEST_SOLAR_ISSUE}")})
SELECT n.route_id, n.distance_km, n.period_end,
       CASE WHEN o.ingest_seq IS NULL THEN 'added' ELSE 'replaced' END AS change,
       o.prediction_date AS old_issue, n.prediction_date AS new_issue,
       o.dni AS old_dni, n.dni AS new_dni
FROM new n LEFT JOIN old o
  ON o.route_id = n.route_id AND o.distance_km = n.distance_km AND o.period_end = n.period_end
WHERE o.ingest_seq IS NULL OR o.ingest_seq <> n.ingest_seq"""


def _spot_report(feed: str, table: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, sn.route_id, sn.latitude, sn.longitude, sn.seq, sn.distance_km,
           sn.offset_deg, sn.on_route, c.n_rows, c.first_issue, c.last_issue
    FROM ({_snapped(table)}) sn
    JOIN (SELECT route_id, latitude, longitude, count(*) AS n_rows,
                 min(prediction_date) AS first_issue, max(prediction_date) AS last_issue
          FROM {table} GROUP BY ALL) c
      ON c.route_id = sn.route_id AND c.latitude = sn.latitude AND c.longitude = sn.longitude"""


SPOT_REPORT = f"{_spot_report('solar', 'solar_feed')} UNION ALL {_spot_report('met', 'met_feed')}"

SNAP_SPOTS_TO_ROUTE_SQL = f"""
SELECT feed, route_id, latitude, longitude, seq, distance_km, offset_deg, on_route, n_rows
FROM ({SPOT_REPORT})"""

OFF_ROUTE_SPOTS_SQL = f"""
SELECT feed, route_id, latitude, longitude, offset_deg, n_rows, first_issue, last_issue
FROM ({SPOT_REPORT}) WHERE NOT on_route"""


def _latest_issue(feed: str, table: str) -> str:
    return f"""
    SELECT r.route_id, '{feed}' AS feed, max(r.prediction_date) AS latest_issue,
           count(DISTINCT r.prediction_date) AS n_issues
    FROM {table} r JOIN ({_snapped(table)}) sn
      ON sn.route_id = r.route_id AND sn.latitude = r.latitude
     AND sn.longitude = r.longitude AND sn.on_route
    GROUP BY r.route_id"""


LATEST_ISSUE_PER_FEED = f"{_latest_issue('solar', 'solar_feed')} UNION ALL {_latest_issue('met', 'met_feed')}"
LATEST_ISSUE_PER_FEED_SQL = LATEST_ISSUE_PER_FEED


# -- grid ----------------------------------------------------------------------

def _minutes(period: str) -> str:
    """Minutes of a PT{n}M / PT{n}H period, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({period}, 'PT[0-9]+[MH]') "
        f"AND CAST(regexp_extract({period}, '[0-9]+') AS BIGINT) > 0 THEN "
        f"CAST(regexp_extract({period}, '[0-9]+') AS BIGINT) * "
        f"(CASE WHEN right({period}, 1) = 'H' THEN 60 ELSE 1 END) END)"
    )


def _centre(period_end: str, period: str) -> str:
    return f"make_timestamptz(epoch_us({period_end}) - {_minutes(period)} * 30000000)"


NEWEST_REQUEST = """
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY route_id
                                   ORDER BY requested_at DESC, request_id DESC) AS rn
      FROM grid_requests) WHERE rn = 1"""

RESOLVED_REQUESTS = f"""
    SELECT route_id, request_id, zone_id,
           timezone(zone_id, start_local) AS start_utc,
           timezone(zone_id, end_local) AS end_utc,
           CAST(coalesce(step_minutes, 15) AS INTEGER) AS step_minutes,
           CAST(coalesce(n_sites, 300) AS INTEGER) AS n_sites,
           start_local
    FROM ({NEWEST_REQUEST}) q
    WHERE zone_id IS NOT NULL
      AND zone_id IN (SELECT name FROM pg_timezone_names())
      AND end_local >= start_local"""

SITES = f"""
    SELECT route_id, target_index, target_km, distance_km, seq, latitude, longitude,
           route_id || '_' || CAST(distance_km AS VARCHAR) || 'km' AS site_name
    FROM (
      SELECT t.route_id, t.target_index, t.target_km, v.distance_km, v.seq, v.latitude,
             v.longitude,
             row_number() OVER (PARTITION BY t.route_id, t.target_index
                                ORDER BY abs(v.distance_km - t.target_km), v.seq) AS rn
      FROM (
        SELECT r.route_id, CAST(i AS INTEGER) AS target_index,
               CASE WHEN r.n = 1 THEN 0.0 WHEN i = r.n - 1 THEN r.len
                    ELSE r.len * i / (r.n - 1) END AS target_km
        FROM (
          SELECT p.route_id, max(p.distance_km) AS len,
                 CAST(coalesce(any_value(q.n_sites), 300) AS BIGINT) AS n
          FROM route_points p LEFT JOIN ({NEWEST_REQUEST}) q ON q.route_id = p.route_id
          GROUP BY p.route_id) r,
        generate_series(0, r.n - 1) g(i)
        WHERE r.n > 0
      ) t JOIN route_points v ON v.route_id = t.route_id
    ) WHERE rn = 1"""

CURRENT_CENTRED = f"""
    SELECT *, {_centre('period_end', 'period')} AS valid_time FROM ({CURRENT_SOLAR})"""

COVERAGE = f"""
    SELECT c.route_id, min(c.valid_time) AS first_valid_time,
           max(c.valid_time) AS last_valid_time,
           count(DISTINCT c.distance_km) AS n_stations,
           min(c.distance_km) AS min_station_km, max(c.distance_km) AS max_station_km,
           any_value(e.route_end_km) AS route_end_km,
           min(c.distance_km) = 0 AS has_start,
           max(c.distance_km) = any_value(e.route_end_km) AS has_end
    FROM ({CURRENT_CENTRED}) c
    LEFT JOIN (SELECT route_id, max(distance_km) AS route_end_km FROM route_points GROUP BY 1) e
      ON e.route_id = c.route_id
    GROUP BY c.route_id"""

SPINE_PARAMS = f"""
    SELECT q.route_id, q.zone_id, q.start_local, q.start_utc, q.step_minutes,
           CASE WHEN q.step_minutes > 0
                 AND epoch_us(least(q.end_utc, c.last_valid_time)) >= epoch_us(q.start_utc)
                THEN CAST(floor((epoch_us(least(q.end_utc, c.last_valid_time))
                                 - epoch_us(q.start_utc)) / (q.step_minutes * 60000000.0)) AS BIGINT) + 1
                ELSE 0 END AS n_ticks
    FROM ({RESOLVED_REQUESTS}) q JOIN ({COVERAGE}) c ON c.route_id = q.route_id"""

SPINE = f"""
    SELECT route_id, tick_index, valid_time, local_time,
           CAST(date_diff('day', CAST(start_local AS DATE), CAST(local_time AS DATE)) + 1 AS INTEGER) AS day,
           CAST(hour(local_time) * 100 + minute(local_time) AS INTEGER) AS time_hhmm
    FROM (
      SELECT p.route_id, CAST(k AS INTEGER) AS tick_index, p.start_local,
             make_timestamptz(epoch_us(p.start_utc) + k * p.step_minutes * 60000000) AS valid_time,
             timezone(p.zone_id, make_timestamptz(epoch_us(p.start_utc) + k * p.step_minutes * 60000000)) AS local_time
      FROM ({SPINE_PARAMS}) p, generate_series(0, p.n_ticks - 1) g(k)
      WHERE p.n_ticks > 0)"""

SCAFFOLD = f"""
    SELECT s.route_id, s.distance_km, t.valid_time, s.latitude, s.longitude, t.day, t.time_hhmm
    FROM (SELECT route_id, distance_km, any_value(latitude) AS latitude,
                 any_value(longitude) AS longitude
          FROM ({SITES}) GROUP BY route_id, distance_km) s
    JOIN ({SPINE}) t ON t.route_id = s.route_id"""

RESOLVE_GRID_REQUESTS_SQL = f"""
SELECT route_id, request_id, zone_id, start_utc, end_utc, step_minutes, n_sites
FROM ({RESOLVED_REQUESTS})"""
SAMPLE_ROUTE_SITES_SQL = SITES
COVERAGE_EXTENT_SQL = COVERAGE
GRID_TIME_SPINE_SQL = SPINE
GRID_SCAFFOLD_SQL = SCAFFOLD

COMPLETE_MEASURES = ["dni", "dhi", "dni10", "dni90", "dhi10", "dhi90",
                     "air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg"]

COMPLETE_SLICES_SQL = " UNION ALL ".join(
    f"""
    SELECT c.route_id, '{m}' AS measure, c.valid_time, any_value(n.n) AS n_stations
    FROM ({CURRENT_CENTRED}) c
    JOIN (SELECT route_id, count(DISTINCT distance_km) AS n FROM ({CURRENT_SOLAR}) GROUP BY 1) n
      ON n.route_id = c.route_id
    GROUP BY c.route_id, c.valid_time
    HAVING count(DISTINCT c.distance_km) FILTER (WHERE c.{m} IS NOT NULL) = any_value(n.n)"""
    for m in COMPLETE_MEASURES
)

WIND_FACTOR = "(ln(1 / 0.03) / ln(10 / 0.03))"
# Grid measure -> (source column deciding complete times, value expression).
GRID_MEASURES = {
    "dni": ("dni", "dni"),
    "dhi": ("dhi", "dhi"),
    "air_temp_c": ("air_temp_c", "air_temp_c"),
    "pressure_pa": ("pressure_hpa", "pressure_hpa * 100.0"),
    "wind_ms": ("wind_10m_ms", f"wind_10m_ms * {WIND_FACTOR}"),
    "dni10": ("dni10", "dni10"),
    "dni90": ("dni90", "dni90"),
    "dhi10": ("dhi10", "dhi10"),
    "dhi90": ("dhi90", "dhi90"),
    "wind_x": ("wind_dir_deg", "sin(radians(wind_dir_deg))"),
    "wind_y": ("wind_dir_deg", "cos(radians(wind_dir_deg))"),
}


def _lerp(p0, v0, p1, v1, x) -> str:
    return (f"(CASE WHEN {p0} IS NULL THEN {v1} WHEN {p1} IS NULL THEN {v0} "
            f"WHEN {p0} = {p1} THEN {v0} "
            f"ELSE {v0} + ({v1} - {v0}) * CAST({x} - {p0} AS DOUBLE) / CAST({p1} - {p0} AS DOUBLE) END)")


def regrid_ctes(names: list[str]) -> str:
    """CTEs computing each named grid measure on the scaffold (g_<name>)."""
    parts = [
        f"cur AS ({CURRENT_CENTRED})",
        "nst AS (SELECT route_id, count(DISTINCT distance_km) AS n FROM cur GROUP BY 1)",
        f"params AS ({SPINE_PARAMS})",
        f"spine AS ({SPINE})",
        f"scaffold AS ({SCAFFOLD})",
        "stations AS (SELECT DISTINCT route_id, distance_km FROM cur)",
        "st_ticks AS (SELECT s.route_id, s.distance_km, epoch_us(t.valid_time) AS t "
        "FROM stations s JOIN spine t ON t.route_id = s.route_id)",
    ]
    for name in names:
        src, expr = GRID_MEASURES[name]
        parts.append(f"""k_{name} AS (
          SELECT c.route_id, c.distance_km, epoch_us(c.valid_time) AS t, {expr} AS v
          FROM cur c JOIN (
            SELECT c2.route_id, c2.valid_time FROM cur c2 JOIN nst ON nst.route_id = c2.route_id
            GROUP BY c2.route_id, c2.valid_time HAVING count(DISTINCT c2.distance_km) FILTER (WHERE c2.{src} IS NOT NULL) = any_value(nst.n)
          ) ok ON ok.route_id = c.route_id AND ok.valid_time = c.valid_time
          WHERE {expr} IS NOT NULL)""")
        parts.append(f"""t_{name} AS (
          SELECT st.route_id, st.distance_km AS d, st.t,
                 {_lerp('lo.t', 'lo.v', 'hi.t', 'hi.v', 'st.t')} AS v
          FROM st_ticks st
          ASOF LEFT JOIN k_{name} lo
            ON lo.route_id = st.route_id AND lo.distance_km = st.distance_km AND lo.t <= st.t
          ASOF LEFT JOIN k_{name} hi
            ON hi.route_id = st.route_id AND hi.distance_km = st.distance_km AND hi.t >= st.t)""")
        parts.append(f"""g_{name} AS (
          SELECT sc.route_id, sc.distance_km, sc.valid_time,
                 {_lerp('lo.d', 'lo.v', 'hi.d', 'hi.v', 'sc.distance_km')} AS v
          FROM (SELECT *, epoch_us(valid_time) AS t FROM scaffold) sc
          ASOF LEFT JOIN (SELECT * FROM t_{name} WHERE v IS NOT NULL) lo
            ON lo.route_id = sc.route_id AND lo.t = sc.t AND lo.d <= sc.distance_km
          ASOF LEFT JOIN (SELECT * FROM t_{name} WHERE v IS NOT NULL) hi
            ON hi.route_id = sc.route_id AND hi.t = sc.t AND hi.d >= sc.distance_km)""")
    return "WITH " + ",\n".join(parts)


def _measures_select(names: list[str]) -> str:
    cols = ", ".join(f"g_{n}.v AS {n}" for n in names)
    joins = " ".join(
        f"LEFT JOIN g_{n} ON g_{n}.route_id = sc.route_id AND g_{n}.distance_km = sc.distance_km "
        f"AND g_{n}.valid_time = sc.valid_time" for n in names
    )
    return f"SELECT sc.*, {cols} FROM scaffold sc {joins}"


SCALARS = ["dni", "dhi", "air_temp_c", "pressure_pa", "wind_ms", "dni10", "dni90", "dhi10", "dhi90"]

REGRID_DIRECT_IRRADIANCE_SQL = f"""
{regrid_ctes(['dni'])}
SELECT route_id, distance_km, valid_time, dni FROM ({_measures_select(['dni'])})"""

REGRID_MEASURES_SQL = f"""
{regrid_ctes(SCALARS)}
SELECT route_id, distance_km, valid_time, {', '.join(SCALARS)} FROM ({_measures_select(SCALARS)})"""

_WIND_DIR = ("CASE WHEN wind_x IS NOT NULL AND wind_y IS NOT NULL THEN "
             "((degrees(atan2(wind_x, wind_y)) % 360) + 360) % 360 END")

REGRID_WIND_DIRECTION_SQL = f"""
{regrid_ctes(['wind_x', 'wind_y'])}
SELECT route_id, distance_km, valid_time, {_WIND_DIR} AS wind_dir_deg
FROM ({_measures_select(['wind_x', 'wind_y'])})"""


# -- reports ---------------------------------------------------------------------

SITES_PER_RUN_SQL = """
SELECT route_id, prediction_date, count(DISTINCT (latitude, longitude)) AS n_spots,
       count(*) AS n_rows, count(*) FILTER (WHERE is_live) AS n_live_rows,
       min(period_end) AS first_period_end, max(period_end) AS last_period_end
FROM solar_feed GROUP BY route_id, prediction_date"""

RUN_COMPLETENESS_SQL = """
WITH spots AS (SELECT DISTINCT route_id, latitude, longitude FROM solar_feed),
runs AS (SELECT DISTINCT route_id, prediction_date FROM solar_feed),
present AS (SELECT DISTINCT route_id, prediction_date, latitude, longitude FROM solar_feed),
missing AS (
  SELECT r.route_id, r.prediction_date, s.latitude, s.longitude
  FROM runs r JOIN spots s ON s.route_id = r.route_id
  ANTI JOIN present p ON p.route_id = r.route_id AND p.prediction_date = r.prediction_date
   AND p.latitude = s.latitude AND p.longitude = s.longitude)
SELECT r.route_id, r.prediction_date,
       (SELECT count(*) FROM spots s WHERE s.route_id = r.route_id) AS expected_spots,
       (SELECT count(*) FROM present p WHERE p.route_id = r.route_id
          AND p.prediction_date = r.prediction_date) AS present_spots,
       coalesce((SELECT list({'latitude': m.latitude, 'longitude': m.longitude}
                             ORDER BY m.latitude, m.longitude)
                 FROM missing m WHERE m.route_id = r.route_id
                   AND m.prediction_date = r.prediction_date), []) AS missing_spots,
       NOT EXISTS (SELECT 1 FROM missing m WHERE m.route_id = r.route_id
                   AND m.prediction_date = r.prediction_date) AS complete
FROM runs r"""

LATE_ARRIVALS_SQL = """
WITH runs AS (SELECT route_id, prediction_date, min(ingest_seq) AS first_seq
              FROM solar_feed GROUP BY 1, 2)
SELECT a.route_id, a.prediction_date, a.first_seq, count(*) AS newer_before
FROM runs a JOIN runs b ON b.route_id = a.route_id
 AND b.prediction_date > a.prediction_date AND b.first_seq < a.first_seq
GROUP BY a.route_id, a.prediction_date, a.first_seq"""


def _dup_report(feed: str, table: str, columns: list[str]) -> str:
    content = ", ".join(c for c in columns if c != "ingest_seq")
    return f"""
    SELECT '{feed}' AS feed, n.route_id, n.prediction_date, n.n_rows,
           n.n_rows - e.k AS exact_copies, n.n_rows - c.k AS content_copies
    FROM (SELECT route_id, prediction_date, count(*) AS n_rows FROM {table} GROUP BY 1, 2) n
    JOIN (SELECT route_id, prediction_date, count(*) AS k
          FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1, 2) e
      ON e.route_id = n.route_id AND e.prediction_date = n.prediction_date
    JOIN (SELECT route_id, prediction_date, count(*) AS k
          FROM (SELECT DISTINCT {content} FROM {table}) GROUP BY 1, 2) c
      ON c.route_id = n.route_id AND c.prediction_date = n.prediction_date"""


DUPLICATE_ROWS_REPORT_SQL = (
    _dup_report("solar", "solar_feed", SOLAR_COLUMNS) + " UNION ALL "
    + _dup_report("met", "met_feed", MET_COLUMNS)
)


def _nan(c: str) -> str:
    return f"coalesce({_isnan(c)}, false)"


def _neg(c: str) -> str:
    return f"coalesce({c} < 0 AND NOT {_isnan(c)}, false)"


def _gt(a: str, b: str) -> str:
    return f"coalesce({a} > {b} AND NOT {_isnan(a)} AND NOT {_isnan(b)}, false)"


VALIDATE_ARCHIVE_ROWS_SQL = f"""
SELECT ingest_seq, route_id, prediction_date, reasons FROM (
  SELECT ingest_seq, route_id, prediction_date, list_filter([
    CASE WHEN {_minutes('period')} IS NULL THEN 'period' END,
    CASE WHEN {' OR '.join(_nan(c) for c in SOLAR_DOUBLES)} THEN 'nan' END,
    CASE WHEN {' OR '.join(_neg(c) for c in ['dni', 'dhi', 'dni10', 'dni90', 'dhi10', 'dhi90'])}
         THEN 'negative_irradiance' END,
    CASE WHEN {_gt('dni10', 'dni90')} OR {_gt('dhi10', 'dhi90')} THEN 'percentile_order' END,
    CASE WHEN wind_dir_deg IS NOT NULL AND ({_isnan('wind_dir_deg')} OR wind_dir_deg < 0
              OR wind_dir_deg > 360) THEN 'direction' END,
    CASE WHEN is_live AND (dni10 IS NOT NULL OR dni90 IS NOT NULL OR dhi10 IS NOT NULL
              OR dhi90 IS NOT NULL) THEN 'live_percentile' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM solar_feed) WHERE len(reasons) > 0"""

NEWEST_ISSUE_BOTH = (
    "(SELECT max(p) FROM (SELECT max(prediction_date) AS p FROM solar_feed "
    "UNION ALL SELECT max(prediction_date) FROM met_feed))"
)

STALE_ROUTES_SQL = f"""
WITH li AS ({LATEST_ISSUE_PER_FEED}),
per AS (SELECT route_id,
               max(latest_issue) FILTER (WHERE feed = 'solar') AS latest_solar_issue,
               max(latest_issue) FILTER (WHERE feed = 'met') AS latest_met_issue
        FROM li GROUP BY 1)
SELECT r.route_id, p.latest_solar_issue, p.latest_met_issue,
       coalesce(NOT (p.latest_solar_issue > {NEWEST_ISSUE_BOTH} - INTERVAL 2 HOURS), true) AS solar_stale,
       coalesce(NOT (p.latest_met_issue > {NEWEST_ISSUE_BOTH} - INTERVAL 2 HOURS), true) AS met_stale
FROM (SELECT DISTINCT route_id FROM grid_requests) r LEFT JOIN per p ON p.route_id = r.route_id"""

FORECAST_ROWS_ON_ROUTE = f"""
    SELECT r.*, sn.distance_km FROM ({SOLAR_CLEAN}) r
    JOIN ({_snapped('solar_feed')}) sn
      ON sn.route_id = r.route_id AND sn.latitude = r.latitude
     AND sn.longitude = r.longitude AND sn.on_route
    WHERE NOT r.is_live"""

FORECAST_REVISION_SPREAD_SQL = f"""
SELECT route_id, distance_km, period_end, count(DISTINCT prediction_date) AS n_issues,
       min(prediction_date) AS first_issue, max(prediction_date) AS last_issue,
       min(dni) AS min_dni, max(dni) AS max_dni, max(dni) - min(dni) AS dni_range
FROM ({FORECAST_ROWS_ON_ROUTE}) GROUP BY route_id, distance_km, period_end"""

LATEST_TWO_ISSUES_CHANGE_SQL = f"""
WITH per_issue AS (
  SELECT * FROM (
    SELECT route_id, distance_km, period_end, prediction_date, dni,
           row_number() OVER (PARTITION BY route_id, distance_km, period_end, prediction_date
                              ORDER BY ingest_seq DESC) AS rn
    FROM ({FORECAST_ROWS_ON_ROUTE})) WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY route_id, distance_km, period_end
                               ORDER BY prediction_date DESC) AS k,
         count(*) OVER (PARTITION BY route_id, distance_km, period_end) AS n
  FROM per_issue)
SELECT route_id, distance_km, period_end, any_value(n) AS n_issues,
       max(prediction_date) FILTER (WHERE k = 1) AS newest_issue,
       max(prediction_date) FILTER (WHERE k = 2) AS second_issue,
       max(dni) FILTER (WHERE k = 1) - max(dni) FILTER (WHERE k = 2) AS dni_change
FROM ranked WHERE n >= 2 AND k <= 2 GROUP BY route_id, distance_km, period_end"""

PAIRS = f"""
    SELECT f.*, o.dni AS observed,
           CAST(floor((epoch_us(f.period_end) - epoch_us(f.prediction_date)) / 3600000000.0) AS INTEGER) AS lead_hours
    FROM (SELECT DISTINCT * FROM ({SOLAR_CLEAN}) WHERE NOT is_live AND dni IS NOT NULL) f
    JOIN (
      SELECT * FROM (
        SELECT route_id, latitude, longitude, period_end, dni,
               row_number() OVER (PARTITION BY route_id, latitude, longitude, period_end
                                  ORDER BY prediction_date DESC, ingest_seq DESC) AS rn
        FROM ({SOLAR_CLEAN}) WHERE is_live AND dni IS NOT NULL) WHERE rn = 1) o
      ON o.route_id = f.route_id AND o.latitude = f.latitude AND o.longitude = f.longitude
     AND o.period_end = f.period_end
    WHERE epoch_us(f.period_end) >= epoch_us(f.prediction_date)"""

LEAD_TIME_ERROR_SQL = f"""
SELECT route_id, lead_hours, count(*) AS n_pairs, avg(abs(dni - observed)) AS mae,
       avg(dni - observed) AS bias
FROM ({PAIRS}) GROUP BY route_id, lead_hours"""

PERCENTILE_BAND_COVERAGE_SQL = f"""
SELECT route_id, lead_hours, count(*) AS n_pairs,
       avg(CASE WHEN dni10 <= observed AND observed <= dni90 THEN 1.0 ELSE 0.0 END) AS coverage
FROM ({PAIRS}) WHERE dni10 IS NOT NULL AND dni90 IS NOT NULL GROUP BY route_id, lead_hours"""

DNI_BIAS_CORRECTION_SQL = f"""
SELECT route_id, count(*) AS n_pairs,
       CASE WHEN var_pop(dni) = 0 THEN avg(observed)
            ELSE avg(observed) - regr_slope(observed, dni) * avg(dni) END AS intercept,
       CASE WHEN var_pop(dni) = 0 THEN NULL ELSE regr_slope(observed, dni) END AS slope
FROM ({PAIRS}) GROUP BY route_id"""

VALID_TIME_GAPS_SQL = f"""
SELECT route_id, distance_km, period_end AS gap_after, nxt AS gap_before,
       CAST(floor((epoch_us(nxt) - epoch_us(period_end)) / (m * 60000000.0)) - 1 AS BIGINT) AS missing_periods
FROM (SELECT route_id, distance_km, period_end, {_minutes('period')} AS m,
             lead(period_end) OVER (PARTITION BY route_id, distance_km ORDER BY period_end) AS nxt
      FROM ({CURRENT_SOLAR}))
WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(period_end) > m * 60000000"""

IRRADIANCE_DAILY_ENERGY_SQL = f"""
SELECT route_id, distance_km, CAST({_centre('period_end', 'period')} AS DATE) AS day,
       sum(dni * {_minutes('period')} / 60.0) AS energy_wh_m2, count(*) AS n_periods
FROM ({CURRENT_SOLAR}) WHERE dni IS NOT NULL GROUP BY ALL"""

ROUTE_DAILY_WIND_SUMMARY_SQL = f"""
SELECT route_id, day, n_rows, mean_speed_ms,
       CASE WHEN sqrt(x * x + y * y) >= 1e-9 THEN ((degrees(atan2(x, y)) % 360) + 360) % 360 END AS mean_dir_deg
FROM (SELECT route_id, CAST(period_end AS DATE) AS day, count(*) AS n_rows,
             avg(wind_10m_ms) AS mean_speed_ms, avg(sin(radians(wind_dir_deg))) AS x,
             avg(cos(radians(wind_dir_deg))) AS y
      FROM ({CURRENT_SOLAR}) GROUP BY ALL)"""


def _angle(a: str, b: str) -> str:
    d = f"(((({a}) - ({b})) % 360 + 360) % 360)"
    return f"least({d}, 360 - {d})"


MET_SOLAR_AGREEMENT_SQL = f"""
SELECT s.route_id, count(*) AS n_pairs,
       avg(abs(s.air_temp_c - m.air_temp_c)) AS mean_abs_temp_diff,
       avg(abs(s.pressure_hpa - m.pressure_hpa)) AS mean_abs_pressure_diff,
       avg(abs(s.wind_10m_ms - m.wind_10m_ms)) AS mean_abs_wind_diff,
       avg({_angle('s.wind_dir_deg', 'm.wind_dir_deg')}) AS mean_abs_dir_diff
FROM ({CURRENT_SOLAR}) s JOIN ({CURRENT_MET}) m
  ON m.route_id = s.route_id AND m.distance_km = s.distance_km AND m.period_end = s.period_end
GROUP BY s.route_id"""


def _fill(m: str) -> str:
    lo = f"(SELECT struct_pack(p := epoch_us(b.valid_time), v := b.{m}) FROM merged b WHERE b.route_id = a.route_id AND b.distance_km = a.distance_km AND b.valid_time <= a.valid_time AND b.{m} IS NOT NULL ORDER BY b.valid_time DESC LIMIT 1)"
    hi = f"(SELECT struct_pack(p := epoch_us(b.valid_time), v := b.{m}) FROM merged b WHERE b.route_id = a.route_id AND b.distance_km = a.distance_km AND b.valid_time >= a.valid_time AND b.{m} IS NOT NULL ORDER BY b.valid_time ASC LIMIT 1)"
    return f"coalesce(a.{m}, (SELECT {_lerp('l.p', 'l.v', 'h.p', 'h.v', 'epoch_us(a.valid_time)')} FROM (SELECT {lo} AS l, {hi} AS h)))"


BLEND_SOLAR_MET_SQL = f"""
WITH s AS (SELECT route_id, distance_km, {_centre('period_end', 'period')} AS valid_time, *
           FROM ({CURRENT_SOLAR})),
m AS ({CURRENT_MET}),
merged AS (
  SELECT coalesce(s.route_id, m.route_id) AS route_id,
         coalesce(s.distance_km, m.distance_km) AS distance_km,
         coalesce(s.valid_time, m.period_end) AS valid_time,
         CASE WHEN s.route_id IS NOT NULL AND m.route_id IS NOT NULL THEN 'both'
              WHEN s.route_id IS NOT NULL THEN 'solar' ELSE 'met' END AS source,
         s.dni, s.dhi,
         coalesce(s.air_temp_c, m.air_temp_c) AS air_temp_c,
         coalesce(s.pressure_hpa, m.pressure_hpa) AS pressure_hpa,
         coalesce(s.wind_10m_ms, m.wind_10m_ms) AS wind_10m_ms,
         coalesce(s.wind_dir_deg, m.wind_dir_deg) AS wind_dir_deg
  FROM s FULL JOIN m ON m.route_id = s.route_id AND m.distance_km = s.distance_km
   AND m.period_end = s.valid_time)
SELECT a.route_id, a.distance_km, a.valid_time, a.source, a.dni, a.dhi,
       {_fill('air_temp_c')} AS air_temp_c, {_fill('pressure_hpa')} AS pressure_hpa,
       {_fill('wind_10m_ms')} AS wind_10m_ms, a.wind_dir_deg
FROM merged a"""

CENTRED_SOLAR_TIMES_SQL = f"""
SELECT ingest_seq, route_id, period_end, period, {_centre('period_end', 'period')} AS valid_time
FROM solar_feed"""

HARMONISE_FEEDS_SQL = f"""
SELECT 'solar' AS feed, route_id, period_end, prediction_date, latitude, longitude, dni, dhi,
       air_temp_c, pressure_hpa * 100.0 AS pressure_pa, wind_10m_ms * {WIND_FACTOR} AS wind_ms,
       wind_dir_deg, is_live, ingest_seq
FROM ({SOLAR_CLEAN})
UNION ALL
SELECT 'met', route_id, period_end, prediction_date, latitude, longitude, NULL, NULL,
       air_temp_c, pressure_hpa * 100.0, wind_10m_ms * {WIND_FACTOR}, wind_dir_deg, NULL, ingest_seq
FROM ({MET_CLEAN})"""

ROUTE_QUALITY_REPORT_SQL = """
SELECT route_id, count(*) AS n_vertices, max(distance_km) AS length_km,
       arg_min(distance_km, seq) AS first_km,
       count(*) FILTER (WHERE distance_km = pd AND latitude = plat AND longitude = plon) AS n_repeated,
       count(*) FILTER (WHERE distance_km < pd) AS n_decreasing,
       max(distance_km - pd) AS max_step_km
FROM (SELECT *, lag(distance_km) OVER w AS pd, lag(latitude) OVER w AS plat,
             lag(longitude) OVER w AS plon
      FROM route_points WINDOW w AS (PARTITION BY route_id ORDER BY seq))
GROUP BY route_id"""


def _partition_stats(feed: str, table: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, prediction_date, count(*) AS n_rows,
           count(DISTINCT route_id) AS n_routes,
           count(DISTINCT (route_id, latitude, longitude)) AS n_spots,
           min(period_end) AS first_period_end, max(period_end) AS last_period_end
    FROM {table} GROUP BY prediction_date"""


ARCHIVE_PARTITION_STATS_SQL = (
    _partition_stats("solar", "solar_feed") + " UNION ALL " + _partition_stats("met", "met_feed")
)


# -- raw responses ---------------------------------------------------------------------

PAYLOAD_NUMERIC = [
    "dni", "dhi", "dni10", "dni90", "dhi10", "dhi90", "air_temp", "surface_pressure",
    "wind_speed_10m", "wind_direction_10m", "azimuth", "zenith",
    "temperature", "pressureSurfaceLevel", "windSpeed", "windDirection",
]


def _field(name: str) -> str:
    return f"TRY_CAST(json_extract_string(e, '$.{name}') AS DOUBLE)"


def _flat(source: str) -> str:
    """Elements of every payload of ``source`` that is a JSON array."""
    fields = ", ".join(f"{_field(f)} AS {f.lower()}" for f in PAYLOAD_NUMERIC)
    return f"""
    SELECT p.*, CAST(u.i - 1 AS INTEGER) AS ordinal,
           TRY_CAST(json_extract_string(u.e, '$.period_end') AS TIMESTAMPTZ) AS pe,
           json_extract_string(u.e, '$.period') AS pd, {fields.replace('(e,', '(u.e,')}
    FROM (SELECT * FROM {source}
          WHERE json_valid(payload) AND json_type(payload) = 'ARRAY') p,
    LATERAL (SELECT e, i FROM unnest(CAST(json_extract(p.payload, '$[*]') AS JSON[]))
             WITH ORDINALITY AS t(e, i)) u"""


FLATTEN_PAYLOADS_SQL = f"""
SELECT request_id, endpoint, ordinal, pe AS period_end, pd AS period,
       {', '.join(f.lower() for f in PAYLOAD_NUMERIC)}
FROM ({_flat('fetch_payloads')})"""


def _first_copy(where: str, key: str) -> str:
    return f"""
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY request_id) AS rn0
                   FROM fetch_payloads WHERE {where}) WHERE rn0 = 1"""


REQ_KEY = "route_id, endpoint, site_name, latitude, longitude, issued_at"

FETCH_ATTEMPT_OUTCOMES_SQL = f"""
SELECT f.route_id, f.endpoint, f.site_name, f.latitude, f.longitude, f.issued_at, f.request_id,
       f.status, f.attempts,
       f.status = 200 AND coalesce(n.n, 0) > 0 AS ok,
       CAST(coalesce(n.n, 0) AS INTEGER) AS n_periods,
       coalesce(NOT (f.status = 200 AND coalesce(n.n, 0) > 0) AND f.attempts >= e.max_attempts, false) AS exhausted,
       CAST(c.copies AS INTEGER) AS copies
FROM ({_first_copy('TRUE', REQ_KEY)}) f
LEFT JOIN (SELECT request_id, json_array_length(payload) AS n FROM fetch_payloads
           WHERE json_valid(payload) AND json_type(payload) = 'ARRAY') n ON n.request_id = f.request_id
LEFT JOIN feed_endpoints e ON e.endpoint = f.endpoint
JOIN (SELECT {REQ_KEY}, count(*) AS copies FROM fetch_payloads GROUP BY ALL) c
  ON c.route_id = f.route_id AND c.endpoint = f.endpoint AND c.site_name = f.site_name
 AND c.latitude = f.latitude AND c.longitude = f.longitude AND c.issued_at = f.issued_at"""

PAYLOAD_QUARANTINE_SQL = """
SELECT request_id, route_id, endpoint, status, reasons FROM (
  SELECT request_id, route_id, endpoint, status, list_filter([
      CASE WHEN payload IS NULL THEN 'null_payload' END,
      CASE WHEN payload IS NOT NULL AND NOT coalesce(json_valid(payload) AND json_type(payload) = 'ARRAY', false)
           THEN 'unparsable' END,
      CASE WHEN ok AND n = 0 THEN 'empty' END,
      CASE WHEN ok AND n_missing > 0 THEN 'missing_period_end' END,
      CASE WHEN ok AND n_known > n_distinct THEN 'duplicate_period' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM (
    SELECT p.*, coalesce(json_valid(payload) AND json_type(payload) = 'ARRAY', false) AS ok,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN json_array_length(payload) END AS n,
           (SELECT count(*) FILTER (WHERE t IS NULL) FROM (
              SELECT TRY_CAST(json_extract_string(e, '$.period_end') AS TIMESTAMPTZ) AS t
              FROM unnest(CAST(json_extract(CASE WHEN json_valid(p.payload) AND json_type(p.payload) = 'ARRAY' THEN p.payload END, '$[*]') AS JSON[])) AS u(e))) AS n_missing,
           (SELECT count(t) FROM (
              SELECT TRY_CAST(json_extract_string(e, '$.period_end') AS TIMESTAMPTZ) AS t
              FROM unnest(CAST(json_extract(CASE WHEN json_valid(p.payload) AND json_type(p.payload) = 'ARRAY' THEN p.payload END, '$[*]') AS JSON[])) AS u(e))) AS n_known,
           (SELECT count(DISTINCT t) FROM (
              SELECT TRY_CAST(json_extract_string(e, '$.period_end') AS TIMESTAMPTZ) AS t
              FROM unnest(CAST(json_extract(CASE WHEN json_valid(p.payload) AND json_type(p.payload) = 'ARRAY' THEN p.payload END, '$[*]') AS JSON[])) AS u(e))) AS n_distinct
    FROM fetch_payloads p WHERE status = 200)
) WHERE len(reasons) > 0"""


def _solar_rows(endpoints: str) -> str:
    live = "endpoint = 'solar_live'"
    src = f"(SELECT * FROM ({_first_copy(f'endpoint IN ({endpoints})', REQ_KEY)}) WHERE status = 200)"
    return f"""
    SELECT route_id, pe AS period_end, issued_at AS prediction_date, pd AS period, latitude,
           longitude, site_name, dni, dhi,
           CASE WHEN {live} THEN NULL ELSE dni10 END AS dni10,
           CASE WHEN {live} THEN NULL ELSE dni90 END AS dni90,
           CASE WHEN {live} THEN NULL ELSE dhi10 END AS dhi10,
           CASE WHEN {live} THEN NULL ELSE dhi90 END AS dhi90,
           air_temp AS air_temp_c, surface_pressure AS pressure_hpa,
           wind_speed_10m AS wind_10m_ms, wind_direction_10m AS wind_dir_deg, azimuth, zenith,
           {live} AS is_live, request_id * 1000000 + ordinal AS ingest_seq
    FROM ({_flat(src)}) WHERE pe IS NOT NULL"""


COLLECT_SOLAR_FORECAST_SQL = _solar_rows("'solar_forecast', 'solar_live'")
COLLECT_SOLAR_LIVE_SQL = _solar_rows("'solar_live'")

_MET_SRC = ("(SELECT * FROM (" + _first_copy("endpoint = 'met_forecast'",
            "route_id, site_name, latitude, longitude, issued_at") + ") WHERE status = 200)")
COLLECT_MET_FORECAST_SQL = f"""
SELECT route_id, pe AS period_end, issued_at AS prediction_date, latitude, longitude, site_name,
       temperature AS air_temp_c, pressuresurfacelevel AS pressure_hpa, windspeed AS wind_10m_ms,
       winddirection AS wind_dir_deg, request_id * 1000000 + ordinal AS ingest_seq
FROM ({_flat(_MET_SRC)}) WHERE pe IS NOT NULL"""

PARSE_ROUTE_FILES_SQL = r"""
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_id
                                              ORDER BY uploaded_at DESC, file_id DESC) AS rn
                 FROM route_files) WHERE rn = 1),
lines AS (
  SELECT n.route_id, n.file_id, l.i,
         string_split_regex(regexp_replace(regexp_replace(l.line, '\r$', ''),
                                           '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f
  FROM newest n, LATERAL (SELECT line, i FROM unnest(string_split(n.content, chr(10)))
                          WITH ORDINALITY AS t(line, i)) l),
vertices AS (
  SELECT * FROM lines
  WHERE len(f) = 3
    AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND isfinite(TRY_CAST(x AS DOUBLE)))))
SELECT route_id, CAST(row_number() OVER (PARTITION BY route_id ORDER BY i) - 1 AS BIGINT) AS seq,
       CAST(f[1] AS DOUBLE) AS distance_km, CAST(f[2] AS DOUBLE) AS latitude,
       CAST(f[3] AS DOUBLE) AS longitude, file_id
FROM vertices"""


# -- sun position, full grid, manifest -----------------------------------------------------

def _pmod(x: str) -> str:
    return f"((({x}) % 360.0 + 360.0) % 360.0)"


def _sun(source: str) -> str:
    """Adds sun_azimuth_deg (signed) and sun_elevation_deg to ``source``
    (which has valid_time, latitude, longitude)."""
    k = (1013.25 / 1010.0) * (283.0 / (273.0 + 12.0)) * 1.02
    l0, l1, l2 = (
        " + ".join(f"{size * 1e-8} * cos({phase} + {rate / 10} * t)" for size, phase, rate in terms)
        for terms in EARTH_LONGITUDE_TERMS
    )
    return f"""
    SELECT * EXCLUDE (n, t, orbit, ls, lm, om, r, psi, eps, lam, ra, dec, gst, h, e0, e, az),
           CASE WHEN az < 180 THEN az ELSE az - 360 END AS sun_azimuth_deg,
           CASE WHEN e >= -{0.26667 + 0.5667} THEN e + {k} / (60.0 * tan(radians(e + 10.3 / (e + 5.11))))
                ELSE e END AS sun_elevation_deg
    FROM (SELECT *, e0 - (8.794 / 3600.0 / r) * cos(radians(e0)) AS e,
                 {_pmod('degrees(atan2(sin(radians(h)), cos(radians(h)) * sin(radians(latitude)) - tan(radians(dec)) * cos(radians(latitude)))) + 180.0')} AS az
    FROM (SELECT *, degrees(asin(least(1.0, greatest(-1.0,
                   sin(radians(latitude)) * sin(radians(dec))
                   + cos(radians(latitude)) * cos(radians(dec)) * cos(radians(h)))))) AS e0
    FROM (SELECT *, {_pmod('gst + longitude - ra')} AS h
    FROM (SELECT *, degrees(atan2(cos(radians(eps)) * sin(radians(lam)), cos(radians(lam)))) AS ra,
                 degrees(asin(sin(radians(eps)) * sin(radians(lam)))) AS dec,
                 280.46061837 + n * 360.98564736629 + t * t * 0.000387933 + psi * cos(radians(eps)) AS gst
    FROM (SELECT *, orbit + 180.0 + psi - 20.4898 / 3600.0 / r AS lam
    FROM (SELECT *, (-17.2 * sin(radians(om)) - 1.32 * sin(radians(2 * ls))
                     - 0.23 * sin(radians(2 * lm)) + 0.21 * sin(radians(2 * om))) / 3600.0 AS psi,
                 23.439291111 - t * 0.0130041667
                   + (9.2 * cos(radians(om)) + 0.57 * cos(radians(2 * ls))
                      + 0.1 * cos(radians(2 * lm)) - 0.09 * cos(radians(2 * om))) / 3600.0 AS eps
    FROM (SELECT *, degrees({l0} + t / 10 * ({l1} + t / 10 * ({l2}))) AS orbit,
                 280.4665 + t * 36000.7698 AS ls, 218.3165 + t * 481267.8813 AS lm,
                 125.04452 - t * 1934.136261 AS om,
                 1.00014 - 0.01671 * cos(radians(357.52911 + t * 35999.05029))
                   - 0.00014 * cos(radians(2 * (357.52911 + t * 35999.05029))) AS r
    FROM (SELECT *, (n + 69.0 / 86400.0) / 36525.0 AS t
    FROM (SELECT *, epoch_us(valid_time) / 86400000000.0 - 10957.5 AS n
    FROM ({source}))))))))))"""


SUN_POSITION_SQL = f"""
WITH scaffold AS ({SCAFFOLD})
SELECT route_id, distance_km, valid_time, sun_azimuth_deg, sun_elevation_deg
FROM ({_sun('SELECT * FROM scaffold')})"""

ALL_MEASURES = SCALARS + ["wind_x", "wind_y"]

WEATHER_GRID_SQL = f"""
{regrid_ctes(ALL_MEASURES)},
measured AS ({_measures_select(ALL_MEASURES)}),
grid AS (
  SELECT route_id, distance_km, valid_time, day, time_hhmm, dni, dhi, sun_azimuth_deg,
         sun_elevation_deg, air_temp_c, pressure_pa, wind_ms, {_WIND_DIR} AS wind_dir_deg,
         dni10, dni90, dhi10, dhi90, latitude, longitude
  FROM ({_sun('SELECT * FROM measured')})),
b AS (SELECT g.route_id, min(g.distance_km) AS lo, max(g.distance_km) AS hi, any_value(e.l) AS l
      FROM grid g JOIN (SELECT route_id, max(distance_km) AS l FROM route_points GROUP BY 1) e
        ON e.route_id = g.route_id GROUP BY g.route_id)
SELECT * FROM grid
UNION ALL
SELECT g.* REPLACE (0.0 AS distance_km) FROM grid g JOIN b ON b.route_id = g.route_id
WHERE g.distance_km = b.lo AND b.lo > 0
UNION ALL
SELECT g.* REPLACE (b.l AS distance_km) FROM grid g JOIN b ON b.route_id = g.route_id
WHERE g.distance_km = b.hi AND b.hi < b.l"""

AUDIT = ["dni", "dhi", "air_temp_c", "pressure_pa", "wind_ms", "wind_dir_deg",
         "dni10", "dni90", "dhi10", "dhi90"]

MISSING_VALUE_AUDIT_SQL = f"""
{regrid_ctes(ALL_MEASURES)},
measured AS (SELECT *, {_WIND_DIR} AS wind_dir_deg FROM ({_measures_select(ALL_MEASURES)}))
SELECT route_id, distance_km, valid_time, CAST(len(m) AS INTEGER) AS n_missing, m AS missing_columns
FROM (SELECT route_id, distance_km, valid_time,
             list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in AUDIT)}],
                         lambda x: x IS NOT NULL) AS m
      FROM measured) WHERE len(m) > 0"""

GRID_MANIFEST_SQL = f"""
WITH scaffold AS ({SCAFFOLD}),
ends AS (SELECT route_id, max(distance_km) AS route_end FROM route_points GROUP BY 1),
shape AS (SELECT s.route_id, count(DISTINCT valid_time) AS ni,
                 count(DISTINCT distance_km) + CAST(min(distance_km) > 0 AS BIGINT)
                   + CAST(max(distance_km) < any_value(route_end) AS BIGINT) AS nj
          FROM scaffold s JOIN ends ON ends.route_id = s.route_id GROUP BY 1),
li AS ({LATEST_ISSUE_PER_FEED}),
iss AS (SELECT route_id, max(latest_issue) FILTER (WHERE feed = 'solar') AS s,
               max(latest_issue) FILTER (WHERE feed = 'met') AS m FROM li GROUP BY 1),
q AS ({RESOLVED_REQUESTS}),
gen AS (SELECT {NEWEST_ISSUE_BOTH} AS g)
SELECT sh.route_id,
       'forecast starting at ' || strftime(q.start_local, '%Y-%m-%d') || ' localised to UTC'
       || CASE WHEN o.h < 0 THEN '-' ELSE '+' END || CAST(abs(o.h) AS VARCHAR)
       || ', solar forecast from ' || coalesce(strftime(iss.s, '%Y-%m-%dT%H:%M:%S.%fZ'), 'none')
       || ', met forecast from ' || coalesce(strftime(iss.m, '%Y-%m-%dT%H:%M:%S.%fZ'), 'none')
       || ', generated at ' || strftime(gen.g, '%Y-%m-%dT%H:%M:%S.%fZ') AS title,
       sh.ni, sh.nj, iss.s AS solar_issued_at, iss.m AS met_issued_at,
       gen.g AS generated_at
FROM shape sh JOIN q ON q.route_id = sh.route_id
JOIN (SELECT route_id, (epoch_us(start_local) - epoch_us(start_utc)) / 3600000000.0 AS h
      FROM q) o ON o.route_id = sh.route_id
LEFT JOIN iss ON iss.route_id = sh.route_id, gen"""

FORECAST_MEASURE_ROWS_SQL = f"""
SELECT route_id, distance_km, period_end, measure, value
FROM (SELECT route_id, distance_km, period_end, {', '.join(COMPLETE_MEASURES)} FROM ({CURRENT_SOLAR}))
UNPIVOT INCLUDE NULLS (value FOR measure IN ({', '.join(COMPLETE_MEASURES)}))"""

PAD_STATION_ENDS_SQL = f"""
WITH c AS (SELECT route_id, distance_km, period_end, dni, dhi, air_temp_c, pressure_hpa,
                  wind_10m_ms, wind_dir_deg FROM ({CURRENT_SOLAR})),
b AS (SELECT c.route_id, min(c.distance_km) AS lo, max(c.distance_km) AS hi, any_value(e.l) AS l
      FROM c JOIN (SELECT route_id, max(distance_km) AS l FROM route_points GROUP BY 1) e
        ON e.route_id = c.route_id GROUP BY c.route_id)
SELECT route_id, distance_km, period_end, distance_km AS source_km, false AS padded,
       dni, dhi, air_temp_c, pressure_hpa, wind_10m_ms, wind_dir_deg FROM c
UNION ALL
SELECT c.route_id, 0.0, c.period_end, c.distance_km, true, c.dni, c.dhi, c.air_temp_c,
       c.pressure_hpa, c.wind_10m_ms, c.wind_dir_deg
FROM c JOIN b ON b.route_id = c.route_id WHERE c.distance_km = b.lo AND b.lo > 0
UNION ALL
SELECT c.route_id, b.l, c.period_end, c.distance_km, true, c.dni, c.dhi, c.air_temp_c,
       c.pressure_hpa, c.wind_10m_ms, c.wind_dir_deg
FROM c JOIN b ON b.route_id = c.route_id WHERE c.distance_km = b.hi AND b.hi < b.l"""

FORECAST_GRID_SHAPE_SQL = f"""
SELECT route_id, count(DISTINCT distance_km) AS nj, count(DISTINCT period_end) AS n_times,
       count(*) AS n_rows, count(*) / count(DISTINCT distance_km) AS ni,
       count(*) = count(DISTINCT (distance_km, period_end))
         AND count(*) = count(DISTINCT distance_km) * count(DISTINCT period_end) AS rectangular
FROM ({CURRENT_SOLAR}) GROUP BY route_id"""

DENSE_STATION_SERIES_SQL = f"""
WITH c AS ({CURRENT_SOLAR})
SELECT t.route_id, t.period_end, s.distance_km, c.dni, c.route_id IS NOT NULL AS present
FROM (SELECT DISTINCT route_id, period_end FROM c) t
JOIN (SELECT DISTINCT route_id, distance_km FROM c) s ON s.route_id = t.route_id
LEFT JOIN c ON c.route_id = t.route_id AND c.distance_km = s.distance_km
 AND c.period_end = t.period_end"""

PLAN_FETCH_REQUESTS_SQL = f"""
SELECT s.route_id, s.target_index, s.site_name, s.latitude, s.longitude, e.endpoint, e.hours,
       e.period, e.max_attempts
FROM ({SITES}) s, feed_endpoints e"""


# -- maintenance and streams (final states) -------------------------------------------------

ARCHIVE_DEDUPE_COMPACTION_SQL = f"SELECT DISTINCT {', '.join(SOLAR_COLUMNS)} FROM solar_feed"

MERGE_LATEST_BY_SPOT_SQL = f"""
SELECT {', '.join(SOLAR_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id, latitude, longitude, period_end
                               ORDER BY prediction_date DESC, is_live DESC, ingest_seq DESC) AS rn
  FROM ({SOLAR_CLEAN})) WHERE rn = 1"""


def _solar_rows_with_endpoint() -> str:
    base = _solar_rows("'solar_forecast', 'solar_live'")
    return f"""
    SELECT CASE WHEN is_live THEN 'solar_live' ELSE 'solar_forecast' END AS endpoint, *
    FROM ({base})"""


INGEST_PAYLOAD_STREAM_SQL = _solar_rows_with_endpoint()

STREAM_RUN_MONITOR_SQL = """
SELECT route_id, prediction_date, count(*) AS n_rows,
       count(DISTINCT (latitude, longitude)) AS n_spots,
       count(*) FILTER (WHERE is_live) AS n_live_rows,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM solar_feed GROUP BY route_id, prediction_date"""

STREAM_CURRENT_FORECAST_UPSERT_SQL = CURRENT_SOLAR


GRID_REQUEST_QUARANTINE_SQL = f"""
SELECT route_id, request_id, zone_id, start_local, end_local, step_minutes, n_sites,
       requested_at,
       CASE WHEN zone_id IS NULL THEN 'missing_zone'
            WHEN zone_id NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone'
            ELSE 'window_ends_before_start' END AS reason
FROM ({NEWEST_REQUEST}) q
WHERE zone_id IS NULL OR zone_id NOT IN (SELECT name FROM pg_timezone_names())
   OR end_local < start_local"""

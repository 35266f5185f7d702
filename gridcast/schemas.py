"""Declared schemas of every table the jobs read or write.

Tables are always read against these schemas, never inferred: a column a file
lacks comes back NULL, and a column of the wrong type fails the read instead of
silently changing type downstream.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ROUTE_POINTS = _schema(
    ("route_id", StringType()),
    ("seq", LongType()),
    ("distance_km", DoubleType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

ROUTE_FILES = _schema(
    ("file_id", LongType()),
    ("route_id", StringType()),
    ("path", StringType()),
    ("uploaded_at", TimestampType()),
    ("content", StringType()),
)

GRID_REQUESTS = _schema(
    ("request_id", LongType()),
    ("route_id", StringType()),
    ("zone_id", StringType()),
    ("start_local", TimestampNTZType()),
    ("end_local", TimestampNTZType()),
    ("step_minutes", IntegerType()),
    ("n_sites", IntegerType()),
    ("requested_at", TimestampType()),
)

FEED_ENDPOINTS = _schema(
    ("endpoint", StringType()),
    ("provider", StringType()),
    ("hours", IntegerType()),
    ("period", StringType()),
    ("live", BooleanType()),
    ("max_attempts", IntegerType()),
)

# Solar measures in archive order; the percentiles are absent on live rows.
SOLAR_MEASURES = [
    "dni", "dhi", "dni10", "dni90", "dhi10", "dhi90",
    "air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg",
]

SOLAR_FEED = _schema(
    ("route_id", StringType()),
    ("period_end", TimestampType()),
    ("prediction_date", TimestampType()),
    ("period", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("site_name", StringType()),
    ("dni", DoubleType()),
    ("dhi", DoubleType()),
    ("dni10", DoubleType()),
    ("dni90", DoubleType()),
    ("dhi10", DoubleType()),
    ("dhi90", DoubleType()),
    ("air_temp_c", DoubleType()),
    ("pressure_hpa", DoubleType()),
    ("wind_10m_ms", DoubleType()),
    ("wind_dir_deg", DoubleType()),
    ("azimuth", DoubleType()),
    ("zenith", DoubleType()),
    ("is_live", BooleanType()),
    ("ingest_seq", LongType()),
)

MET_MEASURES = ["air_temp_c", "pressure_hpa", "wind_10m_ms", "wind_dir_deg"]

MET_FEED = _schema(
    ("route_id", StringType()),
    ("period_end", TimestampType()),
    ("prediction_date", TimestampType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("site_name", StringType()),
    ("air_temp_c", DoubleType()),
    ("pressure_hpa", DoubleType()),
    ("wind_10m_ms", DoubleType()),
    ("wind_dir_deg", DoubleType()),
    ("ingest_seq", LongType()),
)

FETCH_PAYLOADS = _schema(
    ("request_id", LongType()),
    ("route_id", StringType()),
    ("site_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("endpoint", StringType()),
    ("issued_at", TimestampType()),
    ("status", IntegerType()),
    ("attempts", IntegerType()),
    ("payload", StringType()),
)

# Measures of a published grid, in stored order.
GRID_VERSION_MEASURES = [
    "dni", "dhi", "air_temp_c", "pressure_pa", "wind_ms", "wind_dir_deg", "dni10", "dni90", "dhi10", "dhi90",
]

GRID_VERSIONS = _schema(
    ("route_id", StringType()),
    ("generated_at", TimestampType()),
    ("distance_km", DoubleType()),
    ("valid_time", TimestampType()),
    *[(m, DoubleType()) for m in GRID_VERSION_MEASURES],
)

TABLES = {
    "route_points": ROUTE_POINTS,
    "route_files": ROUTE_FILES,
    "grid_requests": GRID_REQUESTS,
    "feed_endpoints": FEED_ENDPOINTS,
    "solar_feed": SOLAR_FEED,
    "met_feed": MET_FEED,
    "fetch_payloads": FETCH_PAYLOADS,
    "grid_versions": GRID_VERSIONS,
}

# Columns of a current (newest-issue) solar forecast, keyed by station.
CURRENT_SOLAR_COLUMNS = [
    "route_id", "distance_km", "period_end", "prediction_date", "period",
    "latitude", "longitude", *SOLAR_MEASURES, "is_live", "ingest_seq",
]

CURRENT_SOLAR = StructType([
    StructField("distance_km", DoubleType(), True) if c == "distance_km" else SOLAR_FEED[c]
    for c in CURRENT_SOLAR_COLUMNS
])

CURRENT_MET_COLUMNS = [
    "route_id", "distance_km", "period_end", "prediction_date",
    "latitude", "longitude", *MET_MEASURES, "ingest_seq",
]

# Grid measures interpolated from the solar feed, in output order.
GRID_SCALAR_MEASURES = [
    "dni", "dhi", "air_temp_c", "pressure_pa", "wind_ms",
    "dni10", "dni90", "dhi10", "dhi90",
]

# Weather grid columns in export order, with their exported labels.
GRID_EXPORT_COLUMNS = [
    ("day", "Day"),
    ("time_hhmm", "Time (HHMM)"),
    ("distance_km", "Distance (km)"),
    ("dni", "DirectSun (W/m2)"),
    ("dhi", "DiffuseSun (W/m2)"),
    ("sun_azimuth_deg", "SunAzimuth (deg)"),
    ("sun_elevation_deg", "SunElevation (deg)"),
    ("air_temp_c", "AirTemp (degC)"),
    ("pressure_pa", "AirPress (Pa)"),
    ("wind_ms", "WindVel (m/s)"),
    ("wind_dir_deg", "WindDir (deg)"),
    ("dni10", "dni10"),
    ("dni90", "dni90"),
    ("dhi10", "dhi10"),
    ("dhi90", "dhi90"),
    ("latitude", "Latitude"),
    ("longitude", "Longitude"),
]

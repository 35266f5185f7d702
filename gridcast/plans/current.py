"""Current (newest-issue) forecasts per route station.

Spots are snapped to their route once per distinct spot, never per row; rows
of usable spots then take the station's ``distance_km`` through an equi-join
on the spot's exact coordinates (both coordinates, so two spots sharing a
latitude stay apart).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.session import cut_lineage
from gridcast.operators.latest import latest_by
from gridcast.operators.snap import MAX_OFFSET_DEG, nearest_vertex

SPOT = ["route_id", "latitude", "longitude"]
STATION_TIME = ["route_id", "distance_km", "period_end"]
# Newest issue first; live rows win ties with forecast rows; then arrival.
SOLAR_NEWEST = ["prediction_date", "is_live", "ingest_seq"]
MET_NEWEST = ["prediction_date", "ingest_seq"]


def route_vertices(route_points: DataFrame) -> DataFrame:
    return route_points.select("route_id", "seq", "distance_km", "latitude", "longitude")


def snap_spots(feed: DataFrame, route_points: DataFrame,
               max_offset_deg: float = MAX_OFFSET_DEG) -> DataFrame:
    """Every distinct spot of ``feed`` with its nearest vertex, offset and
    ``on_route`` flag (offset strictly below ``max_offset_deg``)."""
    # The spot list is small (one row per fetched place) and the search reads
    # it several times, so it and the result are materialised once.
    spots = cut_lineage(feed.select(*SPOT).distinct())
    snapped = nearest_vertex(spots, route_vertices(route_points))
    return cut_lineage(snapped.withColumn(
        "on_route", F.coalesce(F.col("offset_deg") < F.lit(max_offset_deg), F.lit(False))
    ))


def on_route_rows(feed: DataFrame, route_points: DataFrame,
                  max_offset_deg: float = MAX_OFFSET_DEG,
                  snapped: DataFrame | None = None) -> DataFrame:
    """Rows of spots within ``max_offset_deg`` of their route, each carrying
    its station's ``distance_km``. Rows of other spots are dropped.
    ``snapped`` (from ``snap_spots`` of the same feed) avoids snapping again."""
    snapped = snapped if snapped is not None else snap_spots(feed, route_points, max_offset_deg)
    stations = snapped.where("on_route").select(*SPOT, "distance_km")
    # One row per usable spot, from a written table: Spark knows its size and
    # broadcasts it while it is small.
    return feed.join(stations, SPOT)


def current_solar_forecast(solar: DataFrame, route_points: DataFrame,
                           max_offset_deg: float = MAX_OFFSET_DEG,
                           snapped: DataFrame | None = None) -> DataFrame:
    """Newest solar row per (route, station, period_end), whole row kept."""
    rows = on_route_rows(solar, route_points, max_offset_deg, snapped)
    current = latest_by(rows, STATION_TIME, SOLAR_NEWEST,
                        columns=schemas.CURRENT_SOLAR_COLUMNS)
    return current.select(*schemas.CURRENT_SOLAR_COLUMNS)


def current_met_forecast(met: DataFrame, route_points: DataFrame,
                         max_offset_deg: float = MAX_OFFSET_DEG,
                         snapped: DataFrame | None = None) -> DataFrame:
    """Newest met row per (route, station, period_end), whole row kept.

    Probe spots far from any route are dropped by the same offset rule.
    """
    rows = on_route_rows(met, route_points, max_offset_deg, snapped)
    current = latest_by(rows, STATION_TIME, MET_NEWEST, columns=schemas.CURRENT_MET_COLUMNS)
    return current.select(*schemas.CURRENT_MET_COLUMNS)


def as_of_current_forecast(solar: DataFrame, route_points: DataFrame, as_of) -> DataFrame:
    """The current solar forecast as it stood at ``as_of``: only runs issued at
    or before it count. Spots snap by their own coordinates, so the cutoff does
    not change which station a spot belongs to."""
    cutoff = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return current_solar_forecast(solar.where(F.col("prediction_date") <= cutoff), route_points)


def forecast_update_diff(solar: DataFrame, route_points: DataFrame, t1, t2) -> DataFrame:
    """Station times whose current row changed between instants ``t1`` < ``t2``.

    Rows are snapped once; the two states come from one pass each over the
    rows issued by ``t1`` and by ``t2``.
    """
    c1 = t1 if isinstance(t1, Column) else F.lit(t1).cast("timestamp")
    c2 = t2 if isinstance(t2, Column) else F.lit(t2).cast("timestamp")
    rows = on_route_rows(solar, route_points)
    cols = ["prediction_date", "is_live", "ingest_seq", "dni"]

    def state(cut: Column, tag: str) -> DataFrame:
        cur = latest_by(rows.where(F.col("prediction_date") <= cut), STATION_TIME,
                        SOLAR_NEWEST, columns=cols)
        return cur.select(*STATION_TIME, *[F.col(c).alias(f"{tag}_{c}") for c in cols])

    old, new = state(c1, "old"), state(c2, "new")
    joined = new.join(old, STATION_TIME, "left")
    change = (
        F.when(F.col("old_ingest_seq").isNull(), F.lit("added"))
        .when(F.col("old_ingest_seq") != F.col("new_ingest_seq"), F.lit("replaced"))
    )
    return joined.select(
        *STATION_TIME,
        change.alias("change"),
        F.col("old_prediction_date").alias("old_issue"),
        F.col("new_prediction_date").alias("new_issue"),
        F.col("old_dni").alias("old_dni"),
        F.col("new_dni").alias("new_dni"),
    ).where(F.col("change").isNotNull())

"""Nearest-vertex snapping of forecast spots to route geometry.

A spot is a distinct (route, latitude, longitude). Its station is the route
vertex with the least planar offset in degrees; ties go to the smaller ``seq``.

The search never pairs every spot with every vertex of its route:

1. **Cell join.** Vertices are bucketed into square cells of ``cell_deg``
   degrees and each spot looks in its own cell and the eight around it, an
   equi-join on (route, cell). Any vertex within ``cell_deg`` of the spot lies
   in those nine cells, so a best offset of at most ``cell_deg`` is exact.
2. **Cell summaries** for the few spots left over (far off the route, or in an
   empty neighbourhood). Each occupied cell of a route is summarised by the
   bounding box of its vertices; the spot's bound is the least distance to a
   farthest box corner, and only vertices of boxes that can beat that bound are
   examined. Summaries grow with the route's extent, not its vertex count.

Spots of routes without vertices come back with NULL station columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import offset_deg

DEFAULT_CELL_DEG = 0.1
MAX_OFFSET_DEG = 0.1


def _cell(c, size: float):
    return F.floor(F.col(c) / F.lit(size)).cast("long")


def _best(pairs: DataFrame, spot_key: list[str]) -> DataFrame:
    """Least (offset, seq) per spot, with the winning vertex's distance."""
    return pairs.groupBy(*spot_key).agg(
        F.min(F.struct(
            F.col("_off").alias("offset_deg"), F.col("seq"), F.col("distance_km")
        )).alias("_b")
    ).select(*spot_key, "_b.seq", "_b.distance_km", "_b.offset_deg")


def nearest_vertex(
    spots: DataFrame,
    vertices: DataFrame,
    keys: Sequence[str] = ("route_id",),
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Snap each spot to its nearest vertex.

    ``spots``: distinct rows of (*keys, latitude, longitude).
    ``vertices``: (*keys, seq, distance_km, latitude, longitude).
    Returns the spots with ``seq``, ``distance_km`` and ``offset_deg`` of the
    nearest vertex (NULL when the route has no vertices).
    """
    keys = list(keys)
    spot_key = [*keys, "latitude", "longitude"]
    verts = vertices.select(
        *keys, "seq", "distance_km",
        F.col("latitude").alias("_vlat"), F.col("longitude").alias("_vlon"),
    ).withColumns({"_cy": _cell("_vlat", cell_deg), "_cx": _cell("_vlon", cell_deg)})

    neighbours = F.array(*[
        F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
        for dy in (-1, 0, 1) for dx in (-1, 0, 1)
    ])
    spot_cells = (
        spots.select(*spot_key)
        .withColumn("_n", F.explode(neighbours))
        .withColumns({
            "_cy": _cell("latitude", cell_deg) + F.col("_n.dy"),
            "_cx": _cell("longitude", cell_deg) + F.col("_n.dx"),
        })
        .drop("_n")
    )
    near_pairs = spot_cells.join(verts, [*keys, "_cy", "_cx"]).withColumn(
        "_off", offset_deg("latitude", "longitude", "_vlat", "_vlon")
    )
    near_best = _best(near_pairs, spot_key)
    resolved = near_best.where(F.col("offset_deg") <= F.lit(cell_deg))

    # Spots without a vertex within one cell: search by cell summaries.
    rest = spots.select(*spot_key).join(resolved.select(*spot_key), spot_key, "left_anti")
    boxes = verts.groupBy(*keys, "_cy", "_cx").agg(
        F.min("_vlat").alias("_lat0"), F.max("_vlat").alias("_lat1"),
        F.min("_vlon").alias("_lon0"), F.max("_vlon").alias("_lon1"),
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    gap_lat = F.greatest(F.col("_lat0") - lat, lat - F.col("_lat1"), F.lit(0.0))
    gap_lon = F.greatest(F.col("_lon0") - lon, lon - F.col("_lon1"), F.lit(0.0))
    far_lat = F.greatest(F.abs(lat - F.col("_lat0")), F.abs(lat - F.col("_lat1")))
    far_lon = F.greatest(F.abs(lon - F.col("_lon0")), F.abs(lon - F.col("_lon1")))
    box_pairs = rest.join(boxes, keys).withColumns({
        "_lo": F.sqrt(gap_lat * gap_lat + gap_lon * gap_lon),
        "_hi": F.sqrt(far_lat * far_lat + far_lon * far_lon),
    })
    bound = box_pairs.groupBy(*spot_key).agg(F.min("_hi").alias("_bound"))
    candidate_cells = (
        box_pairs.join(bound, spot_key)
        # A small slack keeps rounding in the bound from excluding the winner.
        .where(F.col("_lo") <= F.col("_bound") * (1 + 1e-9) + 1e-12)
        .select(*spot_key, "_cy", "_cx")
    )
    far_pairs = candidate_cells.join(verts, [*keys, "_cy", "_cx"]).withColumn(
        "_off", offset_deg("latitude", "longitude", "_vlat", "_vlon")
    )
    far_best = _best(far_pairs, spot_key)

    found = resolved.unionByName(far_best)
    return spots.select(*spot_key).join(found, spot_key, "left")


def nearest_by_distance(
    targets: DataFrame,
    vertices: DataFrame,
    target_col: str = "target_km",
    keys: Sequence[str] = ("route_id",),
) -> DataFrame:
    """For each target distance, the vertex whose ``distance_km`` is nearest.

    Ties go to the smaller ``seq``. Vertices are first reduced to one row per
    distinct distance (smallest ``seq``), then targets and distances are merged
    in one ordered pass per route: the last distance at or below and the first
    at or above each target come from running windows, so no target is ever
    paired with all vertices. Returns targets with ``seq``, ``distance_km``,
    ``latitude`` and ``longitude`` of the chosen vertex (NULL without vertices).
    """
    from pyspark.sql import Window

    keys = list(keys)
    per_distance = vertices.groupBy(*keys, "distance_km").agg(
        F.min(F.struct("seq", "latitude", "longitude")).alias("_v")
    )
    target_struct = F.struct(*[F.col(c) for c in targets.columns])
    vert_rows = per_distance.select(
        *keys,
        F.col("distance_km").alias("_pos"),
        F.lit(None).cast(targets.select(target_struct.alias("_t")).schema["_t"].dataType).alias("_t"),
        F.struct(F.col("distance_km"), F.col("_v.seq").alias("seq"),
                 F.col("_v.latitude").alias("latitude"),
                 F.col("_v.longitude").alias("longitude")).alias("_vx"),
    )
    target_rows = targets.select(
        *keys, F.col(target_col).alias("_pos"), target_struct.alias("_t"),
        F.lit(None).cast(vert_rows.schema["_vx"].dataType).alias("_vx"),
    )
    merged = vert_rows.unionByName(target_rows)
    # Vertices sort before targets at equal position so "at or below" sees them.
    kind = F.when(F.col("_t").isNull(), 0).otherwise(1)
    up = Window.partitionBy(*keys).orderBy(F.col("_pos"), kind).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys).orderBy(F.col("_pos").desc(), kind).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    brackets = (
        merged.withColumn("_below", F.last("_vx", ignorenulls=True).over(up))
        .withColumn("_above", F.last("_vx", ignorenulls=True).over(down))
        .where(F.col("_t").isNotNull())
    )
    below, above, pos = F.col("_below"), F.col("_above"), F.col("_pos")
    d_below = pos - below["distance_km"]
    d_above = above["distance_km"] - pos
    pick_below = (
        above.isNull()
        | (below.isNotNull() & ((d_below < d_above)
                                | ((d_below == d_above) & (below["seq"] <= above["seq"]))))
    )
    return brackets.select(
        "_t.*", F.when(pick_below, below).otherwise(above).alias("_v")
    ).select(
        *targets.columns,
        F.col("_v.distance_km").alias("distance_km"),
        F.col("_v.seq").alias("seq"),
        F.col("_v.latitude").alias("latitude"),
        F.col("_v.longitude").alias("longitude"),
    )

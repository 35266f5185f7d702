"""Published versions of weather grids: checking, publishing, comparing and expiring them.

A version is one route's grid as generated at one time. Its cells are keyed by
distance and valid time; cells written twice hold the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridcast import schemas, session
from gridcast.functions.columns import month_stamp
from gridcast.operators.shape import grid_shapes
from gridcast.sources.tables import nan_to_null, read_table
from gridcast.sources.versioned import known_partitions, read_partitions, replace_partitions

VERSION = ["route_id", "generated_at"]
CELL = ["route_id", "distance_km", "valid_time"]
MEASURES = schemas.GRID_VERSION_MEASURES
HISTORY = ["month", "generated_at", "route_id"]


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_versions")


def cells(stored: DataFrame) -> DataFrame:
    """Each version's cells once, with NaN as null.

    All versions of a cell end up in one partition, which also serves what
    compares a cell's versions with each other."""
    return nan_to_null(stored).repartition(*CELL).dropDuplicates([*VERSION, *CELL[1:]])


# -- publishing ---------------------------------------------------------------------

def check_versions(stored: DataFrame) -> DataFrame:
    """The shape of each version, and whether it is its route's newest rectangular one."""
    newest = F.max(F.when(F.col("rectangular"), F.col("generated_at"))).over(Window.partitionBy("route_id"))
    latest = F.col("rectangular") & (F.col("generated_at") == newest)
    return grid_shapes(stored, VERSION).withColumn("latest", F.coalesce(latest, F.lit(False)))


def _add_versions(rows: DataFrame, path: str) -> None:
    """Write the versions that the table at ``path`` has never held."""
    dated = rows.withColumn("month", month_stamp("generated_at"))
    known = known_partitions(rows.sparkSession, path, dated.schema, HISTORY)
    new = session.cut_lineage(dated.select(*HISTORY).distinct().join(known, HISTORY, "left_anti"), "new-versions")
    if not new.isEmpty():
        replace_partitions(dated.join(new, HISTORY, "left_semi"), path, HISTORY, touched=new)


def publish_checked(stored: DataFrame, root: str) -> DataFrame:
    """Publish all rectangular versions and hold the others back.

    Under ``root``, ``history`` has every rectangular version by month,
    ``latest`` a copy of each route's newest one, and ``quarantine`` the
    irregular versions. What is there already isn't written again. Returns the
    shapes, one row per version.
    """
    spark = stored.sparkSession
    shapes = session.cut_lineage(check_versions(stored), "version-shapes")
    _add_versions(stored.join(shapes.where("rectangular"), VERSION, "left_semi"), f"{root}/history")
    _add_versions(stored.join(shapes.where("NOT rectangular"), VERSION, "left_semi"), f"{root}/quarantine")
    current = read_latest(spark, root).select(*VERSION).distinct()
    moved = session.cut_lineage(shapes.where("latest").select(*VERSION).join(current, VERSION, "left_anti"), "moved")
    if not moved.isEmpty():
        replace_partitions(stored.join(moved, VERSION, "left_semi"), f"{root}/latest", ["route_id"])
    return shapes


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    return read_partitions(spark, f"{root}/latest", schemas.GRID_VERSIONS, ["route_id"])


def read_history(spark: SparkSession, root: str, part: str = "history") -> DataFrame:
    """Published versions; ``part`` can also be ``quarantine``."""
    schema = StructType([*schemas.GRID_VERSIONS.fields, StructField("month", StringType())])
    return read_partitions(spark, f"{root}/{part}", schema, HISTORY).drop("month")


def publish_checked_grids_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    session.prepare(spark)
    return publish_checked(versions(spark, data_dir), root or session.scratch_path(spark, "checked-grids"))


# -- expiring -----------------------------------------------------------------------

def replaced_versions(stored: DataFrame, now=None, keep_hours: float = 24) -> DataFrame:
    """When each version was replaced, and whether that is ``keep_hours`` ago.

    A version's own age doesn't count: one made long ago can be a route's
    current one, or have readers that started before it was replaced. ``now``
    is by default the time of the newest version.
    """
    made = session.cut_lineage(stored.select(*VERSION).distinct(), "versions")
    now = now or made.agg(F.max("generated_at")).first()[0]
    replaced = F.lead("generated_at").over(Window.partitionBy("route_id").orderBy("generated_at"))
    limit = F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(keep_hours * 3600.0))
    return made.withColumn("replaced_at", replaced).withColumn("expired", F.coalesce(F.col("replaced_at") <= limit, F.lit(False)))


def expire_versions(spark: SparkSession, root: str, now=None, keep_hours: float = 24) -> DataFrame:
    """Take expired versions out of the published history in one commit.

    Readers no longer find them; ``versioned.unread_folders`` then lists the
    folders that whoever owns the storage can delete. Returns the versions
    that the history held, and which of them went.
    """
    history = read_history(spark, root)
    found = session.cut_lineage(replaced_versions(history, now, keep_hours), "replaced")
    gone = found.where("expired").withColumn("month", month_stamp("generated_at"))
    if not gone.isEmpty():
        rows = history.withColumn("month", month_stamp("generated_at")).limit(0)
        replace_partitions(rows, f"{root}/history", HISTORY, touched=gone)
    return found


def expire_grid_versions_job(spark: SparkSession, data_dir: str, root: str | None = None, now=None,
                             keep_hours: float = 24) -> DataFrame:
    """Publish every stored version, then expire those that were replaced long ago."""
    session.prepare(spark)
    root = root or session.scratch_path(spark, "expiring-grids")
    _add_versions(versions(spark, data_dir), f"{root}/history")
    expire_versions(spark, root, now, keep_hours)
    return replaced_versions(versions(spark, data_dir), now, keep_hours)


# -- comparing ----------------------------------------------------------------------

def _change(measure: str, new: Column, old: Column) -> Column:
    """By how much a measure moved; a wind direction turns the shorter way."""
    change = new[measure] - old[measure]
    return F.pmod(change + 180.0, F.lit(360.0)) - 180.0 if measure == "wind_dir_deg" else change


def version_diff(stored: DataFrame) -> DataFrame:
    """Cells that each version added, removed or changed against the one before.

    One pass over the cells: each looks at the version that held it before and
    at the one that holds it next. If that isn't the route's previous or next
    version, the cell was new or has gone.
    """
    by_time = Window.partitionBy("route_id").orderBy("generated_at")
    order = session.cut_lineage(stored.select(*VERSION).distinct().select(
        *VERSION, F.lag("generated_at").over(by_time).alias("previous_at"),
        F.lead("generated_at").over(by_time).alias("next_at")), "version-order")
    of_cell = Window.partitionBy(*CELL).orderBy("generated_at")
    here = F.struct("generated_at", *MEASURES)
    paired = cells(stored).withColumns({
        "new": here, "old": F.lag(here).over(of_cell), "later": F.lead("generated_at").over(of_cell)}).join(order, VERSION)
    kept = F.col("old.generated_at") == F.col("previous_at")
    new, old = F.col("new"), F.col("old")
    moved = F.array_compact(F.array(*[
        F.when(F.when(new[m].isNull() | old[m].isNull(), ~new[m].eqNullSafe(old[m])).otherwise(_change(m, new, old) != 0), F.lit(m))
        for m in MEASURES]))
    none = F.array().cast("array<string>")
    status = F.when(kept, F.lit("changed")).otherwise("added")
    arrived = F.when(F.col("previous_at").isNotNull(), F.struct(
        F.col("generated_at"), F.col("previous_at"), status.alias("status"), F.when(kept, moved).otherwise(none).alias("changed_measures"),
        *[F.when(kept, _change(m, new, old)).alias(f"{m}_change") for m in MEASURES]))
    left = F.when(F.col("next_at").isNotNull() & ~F.col("next_at").eqNullSafe(F.col("later")), F.struct(
        F.col("next_at").alias("generated_at"), F.col("generated_at").alias("previous_at"), F.lit("removed").alias("status"),
        none.alias("changed_measures"), *[F.lit(None).cast("double").alias(f"{m}_change") for m in MEASURES]))
    events = paired.select(*CELL, F.explode(F.array_compact(F.array(arrived, left))).alias("e"))
    return events.where("e.status <> 'changed' OR size(e.changed_measures) > 0").select(
        "route_id", "e.generated_at", "distance_km", "valid_time", "e.previous_at", "e.status", "e.changed_measures",
        *[f"e.{m}_change" for m in MEASURES])


def grid_version_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return version_diff(versions(spark, data_dir))


def grid_measures_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows per published cell, one for each measure, missing values included."""
    session.prepare(spark)
    return cells(versions(spark, data_dir)).unpivot([*VERSION, *CELL[1:]], MEASURES, "measure", "value")

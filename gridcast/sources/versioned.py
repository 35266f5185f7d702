"""Tables whose partitions are replaced as a whole, safely.

Every replacement writes its rows to a new folder, ``rows/version=...``, and
then appends one small file to ``commits/``: which partitions it replaces, and
with which version. Readers take each partition from its newest commit.

* A writer that stops early leaves rows that no commit names; nobody reads them.
* Readers see a partition's old or new rows, never a mix and never nothing.
* A partition can be replaced by no rows at all.

A table has one writer at a time. Replaced versions stay until whoever owns
the storage deletes them; ``unread_folders`` lists those that can go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _commits(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    fields = [schema[c] for c in partition_by]
    stored = StructType([*fields, StructField("version", StringType()), StructField("commit", LongType())])
    if not path_exists(spark, f"{path}/commits"):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(f"{path}/commits")


def replace_partitions(rows: DataFrame, path: str, partition_by: list[str],
                       touched: DataFrame | None = None, clustered: bool = False) -> None:
    """Replace partitions of the table at ``path`` by ``rows``.

    ``touched`` lists the partitions to replace, those left without rows
    included; by default they are the ones found in ``rows``. ``rows`` may come
    from the table itself, since nothing is overwritten. They are rebalanced by
    partition first unless they are ``clustered`` by it.
    """
    spark = rows.sparkSession
    version = f"v{uuid.uuid4().hex}"
    folder = f"{path}/rows/version={version}"
    (rows if clustered else rows.hint("rebalance", *partition_by)).write.partitionBy(*partition_by).parquet(folder)
    if touched is None:
        touched = spark.read.schema(rows.schema).parquet(folder)
    last = _commits(spark, path, rows.schema, partition_by).agg(F.max("commit")).first()[0]
    (touched.select(*partition_by).distinct()
     .withColumns({"version": F.lit(version), "commit": F.lit((last or 0) + 1).cast("long")})
     .coalesce(1).write.mode("append").parquet(f"{path}/commits"))


def _newest(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """The folder (``version``) that holds each partition's current rows."""
    return _commits(spark, path, schema, partition_by).groupBy(*partition_by).agg(
        F.max_by("version", "commit").alias("version"))


def known_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """Every partition that was ever written, those left without rows included."""
    return _newest(spark, path, schema, partition_by).select(*partition_by)


def unread_folders(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """Folders in which all partitions have been replaced: ``path``, and
    ``replaced_at``, the number of the commit that replaced the last of them.

    A folder's age says nothing, since a partition that was never replaced is
    current however old it is. These folders can go once no reader is left
    that started before that commit.
    """
    commits = _commits(spark, path, schema, partition_by)
    by_age = Window.partitionBy(*partition_by).orderBy("commit")
    replaced = commits.withColumn("by", F.lead("commit").over(by_age)).groupBy("version").agg(
        F.count_if(F.col("by").isNull()).alias("live"), F.max("by").alias("replaced_at"))
    return replaced.where("live = 0").select(F.concat(F.lit(f"{path}/rows/version="), "version").alias("path"), "replaced_at")


def read_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: list[str],
                    only: DataFrame | None = None) -> DataFrame:
    """The current rows of the table at ``path`` (none before its first commit).

    ``only`` lists the partitions wanted. The join on version and partition
    lets Spark skip the folders of all others.
    """
    newest = _newest(spark, path, schema, partition_by)
    if only is not None:
        newest = _matching(newest, only.select(*partition_by).distinct(), partition_by)
    # One name per write that still has current rows; replaced folders aren't even listed.
    folders = [f"{path}/rows/version={r.version}" for r in newest.select("version").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField("version", StringType())])
    rows = spark.read.schema(stored).option("basePath", f"{path}/rows").parquet(*folders)
    return _matching(rows, newest, ["version", *partition_by]).select(*schema.fieldNames())


def _matching(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` equal those of a key, null equal to null."""
    same = [rows[c].eqNullSafe(keys[c]) if c != "version" else rows[c] == keys[c] for c in columns]
    condition = same[0]
    for one in same[1:]:
        condition = condition & one
    return rows.join(keys, condition, "left_semi")

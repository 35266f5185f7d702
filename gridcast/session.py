"""Session settings and shared-storage locations used by the jobs.

Every job computes in UTC: valid and issue times are UTC instants and local
clocks are derived explicitly from a zone id, so the session zone is pinned to
UTC before any plan is built.

Jobs that write intermediate tables or sink outputs place them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so lost executors can be replaced without
losing data another stage still needs.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# What one task reads at most, from files and from a shuffle.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 32 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20}
SCRATCH_CONF = "spark.gridcast.scratch.dir"
RUN_ID = uuid.uuid4().hex[:12]


def builder(app_name: str = "gridcast", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the UI stays off for batch runs.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session zone, dynamic
    partition overwrite, and a shared checkpoint folder.

    Java only compiles methods of up to 8000 bytes. The grids' many measures make
    longer ones, so Spark is told to split those instead of having them interpreted.

    Archive rows and responses take few bytes when stored (some 15 a row), but hundreds
    once they are sorted or grouped. Spark's usual 128 MB would be millions of rows in
    one task's memory, so tasks read less, unless the session already asks for less still.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    for name, most in TASK_BYTES.items():
        spark.conf.set(name, min(most, _bytes(spark, name)))
    checkpoint_root(spark)
    return spark


def _bytes(spark: SparkSession, name: str) -> int:
    """A size setting such as ``64m`` in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster has to name one, since executors and driver share no local disk.
    A local session without the setting gets a private folder, remembered
    under ``spark.gridcast.scratch.dir`` for the rest of the session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(SCRATCH_CONF, None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all of {master} can reach")
        root = tempfile.mkdtemp(prefix="gridcast-ckpt-")
        spark.conf.set(SCRATCH_CONF, root)
    return root.rstrip("/")


def run_folder(spark: SparkSession) -> str:
    """This application's own folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/gridcast-{spark.sparkContext.applicationId}-{RUN_ID}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location in this run's own folder."""
    return f"{run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables this run has written.

    Call it once the results are stored: DataFrames built earlier in the run
    may still read those tables.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(run_folder(spark))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder
    and continue from that table.

    Used where a plan reads and then rewrites the same files, where one
    intermediate feeds several later stages, or where a plan would otherwise
    grow without bound. A written table survives executor loss (unlike a
    cached or locally checkpointed one), is columnar and compressed, and
    carries size statistics for later join planning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

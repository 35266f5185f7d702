"""Scans of the archive and dimension tables with declared schemas.

Each table is a Parquet dataset (a file or a folder of files, possibly
partitioned). Reads never infer a schema; the declared one decides names and
types, and columns a file lacks come back NULL. NaN is converted to NULL on
entry so that comparisons, aggregates and "missing" tests treat both alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from gridcast import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset against a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def nan_to_null_col(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every DOUBLE column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null_col(F.col(c)) for c in doubles})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet tables, as stored."""
    return read_declared(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_solar_archive(spark: SparkSession, path: str) -> DataFrame:
    """The solar archive with declared types and NaN as NULL; copies stay."""
    return nan_to_null(read_declared(spark, path, schemas.SOLAR_FEED))


def read_met_archive(spark: SparkSession, path: str) -> DataFrame:
    """The met archive with declared types and NaN as NULL; copies stay."""
    return nan_to_null(read_declared(spark, path, schemas.MET_FEED))


def recent_runs(df: DataFrame, now, lookback: str = "2 hours") -> DataFrame:
    """Rows of runs issued strictly after ``now - lookback``.

    ``now`` is a UTC instant (a datetime or a timestamp Column). On an archive
    partitioned by ``prediction_date`` the predicate prunes partitions.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return df.where(F.col("prediction_date") > now_col - F.expr(f"INTERVAL {lookback}"))


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project ``df`` to ``columns``, failing with the names that are missing
    instead of silently producing NULL columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"missing columns: {', '.join(missing)}")
    return df.select(*columns)

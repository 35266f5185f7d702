"""Incremental jobs: stopped and restarted streams end where a batch run over
all input ends, whatever the arrival order; merges are idempotent."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from gridcast.plans import reports
from gridcast.sources.tables import  read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _drop(df, path):
    """Add one Parquet file of ``df`` to a stream's source folder."""
    tmp = path + "-staging"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    os.replace(os.path.join(tmp, name), path)


def test_late_arrivals_equals_pairwise_definition(spark):
    solar = read_table(spark, data_dir("odd"), "solar_feed")
    got = {(r.route_id, r.prediction_date): r.newer_before
           for r in reports.late_arrivals(solar).collect()}
    runs = solar.groupBy("route_id", "prediction_date").agg(
        F.min("ingest_seq").alias("s")).collect()
    want = {}
    for a in runs:
        n = sum(1 for b in runs if b.route_id == a.route_id
                and b.prediction_date > a.prediction_date and b.s < a.s)
        if n:
            want[(a.route_id, a.prediction_date)] = n
    assert got == want


def one_cell_grids(routes):
    """A made-up grid of a single cell for each route."""
    return routes.select("route_id", F.lit(0.0).alias("distance_km"), F.lit(dt.datetime(2024, 1, 1)).alias("valid_time"),
                         F.lit(1.0).alias("dni"))

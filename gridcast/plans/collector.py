"""A whole collector run: plan the requests, fetch them, keep the raw
responses, archive their rows and report every request's outcome."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas, session
from gridcast.functions.columns import run_stamp
from gridcast.sources import payloads as pl
from gridcast.sources.fetch import FetchResult, fetch_requests, stamp_responses
from gridcast.sources.versioned import read_partitions, replace_partitions


def collect_run(spark: SparkSession, requests: DataFrame, endpoints: DataFrame,
                fetch: Callable[[dict], FetchResult], issued_at, root: str, parallelism: int = 8,
                sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Run one collection and return its outcomes, one row per request.

    ``requests`` are planned requests (site and endpoint). Tables under
    ``root``, each partitioned by issue time (see ``sources.versioned``):
    ``raw`` responses, ``solar`` and ``met`` archive rows, and ``outcomes``.
    Each request is fetched once and stored before anything reads it. A run
    that was stopped can be repeated with its ``issued_at``: it replaces what
    it had stored.
    """
    issue = spark.range(1).select(run_stamp(F.lit(issued_at).cast("timestamp")).alias("issued_at"))
    day = issue.withColumnRenamed("issued_at", "prediction_date")
    stored = read_partitions(spark, f"{root}/raw", schemas.FETCH_PAYLOADS, ["issued_at"])
    responses = stamp_responses(fetch_requests(requests, fetch, parallelism, sleep=sleep), issued_at, stored)
    replace_partitions(responses.select(*schemas.FETCH_PAYLOADS.fieldNames()), f"{root}/raw", ["issued_at"],
                       touched=issue)
    raw = read_partitions(spark, f"{root}/raw", schemas.FETCH_PAYLOADS, ["issued_at"], only=issue)
    replace_partitions(pl.solar_archive_rows(raw), f"{root}/solar", ["prediction_date"], touched=day)
    replace_partitions(pl.met_archive_rows(raw), f"{root}/met", ["prediction_date"], touched=day)
    outcomes = session.cut_lineage(pl.attempt_outcomes(raw, endpoints), "outcomes")
    replace_partitions(outcomes, f"{root}/outcomes", ["issued_at"], touched=issue)
    return outcomes


def one_request_per_site(requests: DataFrame) -> DataFrame:
    """Planned requests with one row per site name and endpoint of a route:
    targets that share a vertex are fetched once, for the first of them."""
    key = ["route_id", "site_name", "endpoint"]
    rest = [c for c in requests.columns if c not in key]
    return requests.groupBy(*key).agg(F.min_by(F.struct(*rest), "target_index").alias("first")).select(*key, "first.*")


def request_report(requests: DataFrame, outcomes: DataFrame, root: str) -> DataFrame:
    """What became of each planned request of one run: attempts, the last
    status, and the rows it added to the archives under ``root``."""
    spark = outcomes.sparkSession
    run = outcomes.select(F.col("issued_at").alias("prediction_date")).distinct()
    archives = [read_partitions(spark, f"{root}/{name}", schema, ["prediction_date"], only=run).select("ingest_seq")
                for name, schema in (("solar", schemas.SOLAR_FEED), ("met", schemas.MET_FEED))]
    added = archives[0].unionByName(archives[1]).groupBy(
        F.expr(f"ingest_seq div {pl.SEQ_STRIDE}").alias("request_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    stored = outcomes.select("route_id", "site_name", "endpoint", "request_id", "attempts", "status")
    return requests.select("route_id", "target_index", "site_name", "endpoint").join(
        stored, ["route_id", "site_name", "endpoint"]).join(added, "request_id", "left").select(
        "route_id", "target_index", "endpoint", "site_name", "attempts", "status",
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok"), F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"))

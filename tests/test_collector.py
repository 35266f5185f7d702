"""A collector run stores every request's outcome and can be repeated; jobs
that split their input keep both parts."""

from __future__ import annotations

import datetime as dt
import os

from compare import data_dir
from gridcast import schemas
from gridcast.plans import jobs
from gridcast.plans.collector import collect_run
from gridcast.sources.versioned import read_partitions

BODY = '[{"period_end": "2024-01-01T01:00:00Z", "period": "PT60M", "dni": 1.0}]'


def test_each_request_becomes_an_outcome(spark, scratch):
    requests = spark.createDataFrame(
        [("r", s, 0.0, float(i), "solar_forecast", 2) for i, s in enumerate(["good", "retry", "broken", "refused"])],
        "route_id string, site_name string, latitude double, longitude double, endpoint string, max_attempts int")
    endpoints = spark.createDataFrame([("solar_forecast", 2)], "endpoint string, max_attempts int")
    seen = set()

    def fetch(request):  # a provider made up for the test
        site = request["site_name"]
        if site == "broken":
            raise ConnectionError
        if site == "refused" or (site == "retry" and site not in seen):
            seen.add(site)
            return 500, None, None
        return 200, BODY, None

    for _ in range(2):  # the repeated run replaces the first
        out = collect_run(spark, requests, endpoints, fetch, dt.datetime(2024, 1, 1, 0, 0, 30), scratch, parallelism=1)
        got = {r.site_name: (r.status, r.attempts, r.ok, r.exhausted) for r in out.collect()}
        assert got == {"good": (200, 1, True, False), "retry": (200, 2, True, False),
                       "broken": (None, 2, False, True), "refused": (500, 2, False, True)}
        solar = read_partitions(spark, os.path.join(scratch, "solar"), schemas.SOLAR_FEED, ["prediction_date"])
        assert sorted(r.site_name for r in solar.collect()) == ["good", "retry"]


def test_validation_keeps_clean_and_failing_rows(spark, scratch):
    folder = data_dir("odd")
    bad, clean = os.path.join(scratch, "bad"), os.path.join(scratch, "clean")
    failing = jobs.validate_archive_rows_job(spark, folder, quarantine=bad, clean=clean).count()
    assert failing == spark.read.parquet(bad).count() > 0
    assert failing + spark.read.parquet(clean).count() == spark.read.parquet(f"{folder}/solar_feed.parquet").count()


def test_both_collectors_share_an_archive_and_its_report(spark, scratch):
    folder, archive = data_dir("odd"), os.path.join(scratch, "solar")
    both = jobs.collect_solar_forecast_job(spark, folder, archive=archive).count()
    first = spark.read.parquet(f"{archive}-requests-without-rows").count()
    live = jobs.collect_solar_live_job(spark, folder, archive=archive)
    alone = jobs.collect_solar_live_job(spark, folder)
    assert spark.read.parquet(archive).count() == both + alone.count() and live.count() == 2 * alone.count()
    assert spark.read.parquet(f"{archive}-requests-without-rows").count() >= first > 0

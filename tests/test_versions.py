"""Published versions: the gate, the history, and what a republish moved."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from compare import data_dir
from gridcast import schemas
from gridcast.plans import versions
from gridcast.sources.versioned import unread_folders

START = dt.datetime(2024, 6, 1)
MEASURES = schemas.GRID_VERSION_MEASURES


def hour(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def grid(spark, rows):
    """Cells (route, version, distance, tick, dni, wind direction), made up for a test."""
    full = [(r, hour(v), float(d), hour(t), dni, *[1.0] * 4, wind, *[None] * 4) for r, v, d, t, dni, wind in rows]
    return spark.createDataFrame(full, schemas.GRID_VERSIONS)


def square(route, version, dni=5.0, wind=10.0):
    return [(route, version, d, t, dni, wind) for d in (0, 10) for t in (1, 2)]


def test_irregular_versions_are_held_back(spark, scratch):
    bad = [("a", 2, 0, 1, 5.0, 1.0), ("a", 2, 0, 1, 5.0, 1.0), ("a", 2, 0, 2, 5.0, 1.0), ("a", 2, 10, 1, 5.0, 1.0)]
    stored = grid(spark, square("a", 1) + bad + square("b", 1, float("nan"), None))
    for _ in range(2):
        found = {(r.route_id, r.generated_at): r for r in versions.publish_checked(stored, scratch).collect()}
    held = found["a", hour(2)]
    assert (held.n_rows, held.nj, held.ni, held.n_repeated, held.n_absent, held.rectangular, held.latest) == (4, 2, 2, 1, 1, False, False)
    assert found["a", hour(1)].latest and found["b", hour(1)].latest
    latest = versions.read_latest(spark, scratch)
    assert {(r.route_id, r.generated_at) for r in latest.collect()} == {("a", hour(1)), ("b", hour(1))} and latest.count() == 8
    assert versions.read_history(spark, scratch).count() == 8 and versions.read_history(spark, scratch, "quarantine").count() == 4
    for table in ("history", "latest", "quarantine"):  # the repeated run wrote nothing
        assert len([f for f in os.listdir(f"{scratch}/{table}/rows") if f.startswith("version=")]) == 1
    # A newer good version moves the latest copy of its route alone.
    versions.publish_checked(stored.unionByName(grid(spark, square("a", 3))), scratch)
    assert {(r.route_id, r.generated_at) for r in versions.read_latest(spark, scratch).collect()} == {("a", hour(3)), ("b", hour(1))}


def test_what_a_republish_moved(spark):
    rows = square("a", 1, 5.0, 350.0) + [("a", 2, 0, 1, 7.0, 10.0), ("a", 2, 0, 1, 7.0, 10.0), ("a", 2, 0, 2, 5.0, -10.0),
                                       ("a", 2, 10, 1, None, 350.0), ("a", 2, 10, 3, 5.0, 1.0), ("b", 2, 0, 1, 5.0, 1.0)]
    rows += [("a", 3, 10, 2, 5.0, 350.0)]
    found = {(r.generated_at, r.distance_km, r.valid_time): r for r in versions.version_diff(grid(spark, rows)).collect()}
    second = {(d, (t - START).seconds // 3600): r for (v, d, t), r in found.items() if v == hour(2)}
    assert {k: r.status for k, r in second.items()} == {(0, 1): "changed", (10, 1): "changed", (10, 2): "removed", (10, 3): "added"}
    turned = second[0, 1]
    assert turned.changed_measures == ["dni", "wind_dir_deg"] and turned.dni_change == 2 and turned.wind_dir_deg_change == 20
    assert second[10, 1].changed_measures == ["dni"] and second[10, 1].dni_change is None
    assert second[10, 2].changed_measures == [] and all(r.previous_at == hour(1) for r in second.values())
    # A cell that skips a version was removed and is added again.
    third = {(r.distance_km, r.valid_time): r.status for (v, *_), r in found.items() if v == hour(3)}
    assert third == {(0, hour(1)): "removed", (0, hour(2)): "removed", (10, hour(1)): "removed", (10, hour(3)): "removed", (10, hour(2)): "added"}


def test_diff_of_stored_versions(spark):
    folder = data_dir("odd")
    made = {}
    for r in spark.read.parquet(f"{folder}/grid_versions.parquet").collect():
        plain = lambda v: None if v is None or math.isnan(v) else v
        made.setdefault(r.route_id, {}).setdefault(r.generated_at, {})[r.distance_km, r.valid_time] = [plain(r[m]) for m in MEASURES]
    expected = {}
    for route, by_time in made.items():
        order = sorted(by_time)
        for before, after in zip(order, order[1:]):
            old, new = by_time[before], by_time[after]
            for cell in old.keys() | new.keys():
                a, b = old.get(cell), new.get(cell)
                differ = [m for m, x, y in zip(MEASURES, a or [], b or []) if x != y and not (
                    m == "wind_dir_deg" and None not in (x, y) and (x - y) % 360 == 0)] if a and b else []
                if not a or not b or differ:
                    expected[route, after, *cell] = ("added" if not a else "removed" if not b else "changed", differ)
    rows = versions.grid_version_diff_job(spark, folder).collect()
    assert expected and {(r.route_id, r.generated_at, r.distance_km, r.valid_time): (r.status, r.changed_measures) for r in rows} == expected
    assert len(rows) == len(expected)
    long = versions.grid_measures_long_job(spark, folder)
    assert long.count() == 10 * sum(len(v) for by_time in made.values() for v in by_time.values())
    assert long.where(F.isnan("value")).isEmpty() and not long.where("value IS NULL").isEmpty()


def test_replaced_versions_expire(spark, scratch):
    stored = grid(spark, [r for v in (0, 10, 40) for r in square("a", v)] + square("b", 0))
    versions.publish_checked(stored, scratch)
    for _ in range(2):
        found = {(r.route_id, r.generated_at): r.expired for r in versions.expire_versions(spark, scratch, now=hour(50)).collect()}
    # The first was replaced 40 hours ago, the second 10 hours ago; b's only one is current.
    left = {(r.route_id, r.generated_at) for r in versions.read_history(spark, scratch).collect()}
    assert left == {("a", hour(10)), ("a", hour(40)), ("b", hour(0))} == set(found)
    assert versions.read_history(spark, scratch).count() == 12 and not any(found.values())


def test_folders_that_nobody_reads(spark, scratch):
    for version in (1, 2):
        versions.publish_checked(grid(spark, square("a", version) + (square("b", 1) if version == 1 else [])), scratch)
    unread = lambda: [r.path for r in unread_folders(spark, f"{scratch}/latest", schemas.GRID_VERSIONS, ["route_id"]).collect()]
    assert unread() == []  # b is still read from the first folder
    versions.publish_checked(grid(spark, square("b", 2)), scratch)
    assert len(unread()) == 1 and os.path.isdir(unread()[0])

"""Partition replacement: stopped writers, readers in between, empty contents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridcast import schemas
from gridcast.plans.jobs import archive_dedupe_compaction_job
from gridcast.sources.versioned import read_partitions, replace_partitions

SCHEMA = StructType([StructField("v", LongType()), StructField("k", StringType())])


def _table(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _read(spark, path):
    return sorted((tuple(r) for r in read_partitions(spark, path, SCHEMA, ["k"]).collect()), key=repr)


def test_partitions_are_replaced_whole(spark, scratch):
    path = os.path.join(scratch, "t")
    assert _read(spark, path) == []
    replace_partitions(_table(spark, (1, "a"), (2, "b"), (3, None)), path, ["k"])
    before = read_partitions(spark, path, SCHEMA, ["k"])
    replace_partitions(_table(spark, (4, "a"), (5, "a")), path, ["k"])
    assert _read(spark, path) == [(2, "b"), (3, None), (4, "a"), (5, "a")]
    # A reader that started earlier still sees all that it started with.
    assert sorted(r.v for r in before.collect()) == [1, 2, 3]
    replace_partitions(_table(spark), path, ["k"], touched=_table(spark, (0, "a"), (0, None)))
    assert _read(spark, path) == [(2, "b")]


def test_stop_before_the_commit_changes_nothing(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    replace_partitions(_table(spark, (1, "a")), path, ["k"])

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr("gridcast.sources.versioned._commits", stop)
    with pytest.raises(KeyboardInterrupt):
        replace_partitions(_table(spark, (2, "a")), path, ["k"])
    monkeypatch.undo()
    assert len(os.listdir(os.path.join(path, "rows"))) >= 2
    assert _read(spark, path) == [(1, "a")]
    replace_partitions(_table(spark, (2, "a")), path, ["k"])
    assert _read(spark, path) == [(2, "a")]


def test_compaction_rewrites_only_issue_times_with_copies(spark, scratch, data_root):
    solar = spark.read.schema(schemas.SOLAR_FEED).parquet(f"{data_root}/odd/solar_feed.parquet").dropDuplicates(["ingest_seq"])
    first = solar.agg({"prediction_date": "min"}).first()[0]
    copies = solar.where(solar.prediction_date == first)
    path = os.path.join(scratch, "archive")
    replace_partitions(solar.unionByName(copies), path, ["prediction_date"])
    assert archive_dedupe_compaction_job(spark, "", archive=path).count() == solar.count()
    commits = spark.read.parquet(f"{path}/commits")
    assert commits.where("commit = 2").count() == 1

"""The README's example runs in a session without a checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

EXAMPLE = """
import sys
from gridcast import session
from gridcast.plans import jobs
spark = session.builder("plain", master="local[2]").getOrCreate()
assert jobs.read_met_archive_job(spark, sys.argv[1]).count() > 0
folder = session.cut_lineage(spark.range(3)).inputFiles()[0]
session.clear_scratch(spark)
import os
assert not os.path.exists(folder.removeprefix("file://"))
"""


def test_plain_local_session(data_root):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", EXAMPLE, f"{data_root}/sf0.001"], env={**os.environ, "PYTHONPATH": root},
                         capture_output=True, text=True, timeout=200)
    assert run.returncode == 0, run.stderr[-2000:]


def test_long_methods_are_split_so_that_java_compiles_them(spark):
    from gridcast import session

    session.prepare(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_tasks_read_what_their_memory_can_hold(spark):
    from gridcast import session

    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    try:
        for asked, most in (("128m", [32 << 20, 8 << 20]), ("1m", [1 << 20, 1 << 20])):
            for name in names:
                spark.conf.set(name, asked)
            session.prepare(spark)
            assert [int(spark.conf.get(name).removesuffix("b")) for name in names] == most
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

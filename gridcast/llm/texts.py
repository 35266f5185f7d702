"""What the text operators share: table reads, word rules, batches of bytes.

A word is a run of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``. For UTF-8 bytes that is exactly what ``bytes.split()``
without arguments returns, and ``bytes.lower()`` lower-cases A-Z alone, so
tasks work on the column's bytes and never decode them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import session

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Texts reach a Python task in Arrow batches of at most so many rows and bytes,
# so that a run of very long texts cannot exhaust the task's memory.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text jobs, on top of those of all jobs."""
    session.prepare(spark)
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def as_bytes(text: Column | str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def remainder(doc_id: Column | str, parts: int) -> Column:
    """The fold of a document: crc32 of its id's decimal text, modulo ``parts``.

    A null id falls in fold 0.
    """
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % parts, F.lit(0))


def map_batches(
    rows: DataFrame, schema: str, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, list]]]
) -> DataFrame:
    """``mapInArrow`` for functions that yield plain columns by name."""
    out = rows.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(out)

    def run(batches):
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
            )

    return rows.mapInArrow(run, out)

"""Exact deduplication as a stateful stream.

Texts are copies when they are identical after each run of ASCII white space
became one space. Fingerprints stream through keyed state that lives in RocksDB
on the executors' disks and never expires. Per digest the state holds the
smallest document id, the locator of that row's content and the number of rows.
More fingerprints can arrive at any time; a restart continues from the
checkpoint.

A digest hit is only a candidate: the full bytes of both texts are then
compared. Texts that share a digest but differ are told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import session
from gridcast.llm import texts

#: State on disk. A store is closed after each batch, so that the memory of many
#: stores is free for later stages, and doesn't reserve 4 MB of disk in advance.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
# Rows of one group whose texts are compared within one task.
ROWS_PER_SLICE = 200


def normalised(text: Column | str) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), f"{texts.SPACE}+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fingerprints(docs: DataFrame, digest=sha256) -> DataFrame:
    """Digest, id and content locator (the file that holds the row) per row."""
    return docs.select(digest(normalised("text")).alias("digest"), "doc_id", F.input_file_name().alias("content_file"))


def stream_originals(spark: SparkSession, prints: str, root: str) -> DataFrame:
    """Stream the fingerprint table at ``prints`` through the keyed state.

    Returns digest, keep_id, keep_file and group_size per digest. ``root``
    holds the stream's checkpoint and its output; calling this again after
    files were added to ``prints`` only processes those. Every batch appends
    the new state of the keys it touched under its own batch id, so a replayed
    batch replaces its rows instead of repeating them.
    """
    # Rows without an id come last: any row with one is kept before them.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content_file"))
    state = (
        spark.readStream.schema("digest string, doc_id bigint, content_file string").parquet(prints)
        .groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")

    writer = (
        state.writeStream.outputMode("update").foreachBatch(store)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
    )
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        writer.start().awaitTermination()
    finally:  # the caller's own streams keep their settings
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    kept = "digest string, first struct<no_id: boolean, doc_id: bigint, content_file: string>, group_size bigint, batch int"
    # A key's first row only moves down and its count only grows.
    return (
        spark.read.schema(kept).parquet(f"{root}/state")
        .groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))
        .select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.content_file").alias("keep_file"), "group_size")
    )


def false_hits(docs: DataFrame, originals: DataFrame, digest=sha256) -> DataFrame:
    """Rows whose digest equals that of an original with other bytes.

    Returns doc_id, digest and text (normalised). A large group is spread over
    slices, each with its own copy of the original's text.
    """
    shared = originals.where("group_size > 1").withColumn("slices", F.ceil(F.col("group_size") / ROWS_PER_SLICE).cast("int"))
    rows = (
        docs.select("doc_id", normalised("text").alias("text"), F.input_file_name().alias("content_file"))
        .withColumn("digest", digest(F.col("text")))
        .join(shared, "digest")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("content_file") == F.col("keep_file"))
    # Repeated rows of the original's id would give several texts: take one.
    firsts = (
        rows.where(is_first).groupBy("digest").agg(F.min("text").alias("first_text"), F.max("slices").alias("slices"))
        .select("digest", "first_text", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    )
    spread = F.pmod(F.xxhash64("doc_id", "content_file"), F.col("slices").cast("bigint")).cast("int")
    return (
        rows.select("digest", "doc_id", "text", spread.alias("slice"))
        .join(firsts, ["digest", "slice"]).where(F.col("text") != F.col("first_text"))
        .select("doc_id", "digest", "text")
    )


def find_copies(docs: DataFrame, digest=sha256) -> DataFrame:
    """doc_id, digest, keep_id and group_size for every row of ``docs``.

    ``keep_id`` is the smallest id among the rows with an equal text. Columns
    of ``docs`` other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    root = session.scratch_path(spark, "copies")
    prints = f"{root}/prints"
    fingerprints(docs, digest).write.parquet(prints)
    originals = session.cut_lineage(stream_originals(spark, prints, root), "originals")
    rows = spark.read.parquet(prints).select("doc_id", "digest")
    wrong = session.cut_lineage(false_hits(docs, originals, digest), "false-hits")
    if wrong.isEmpty():
        return rows.join(originals, "digest").select("doc_id", "digest", "keep_id", "group_size")
    # The digest failed to separate some texts: for those digests alone, the
    # texts themselves are the keys.
    texts_of = docs.select("doc_id", normalised("text").alias("text")).withColumn("digest", digest(F.col("text")))
    by_text = texts_of.join(wrong.select("digest").distinct(), "digest", "left_semi")
    groups = by_text.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    clean = rows.join(wrong.select("digest").distinct(), "digest", "left_anti").join(originals, "digest")
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    return clean.select(columns).unionByName(by_text.join(groups, "text").select(columns))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Of rows that repeat both id and text, one stays.
    """
    kept = find_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("doc_id", "digest").distinct()
    # The caller's row stays whole in a struct, whatever its columns are called.
    rows = docs.select(F.struct("*").alias("row"), sha256(normalised("text")).alias("text_digest"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_digest") == F.col("digest"))
    nth = F.row_number().over(Window.partitionBy("text_digest", "row.doc_id").orderBy("text_digest"))
    return rows.join(kept, same, "left_semi").withColumn("nth", nth).where("nth = 1").select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text.

    Returns doc_id, keep_id (smallest id with an equal text), group_size,
    kept and text_sha256 (of the normalised text in UTF-8). Null counts as
    the empty text.
    """
    found = find_copies(texts.table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )

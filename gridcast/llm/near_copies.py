"""Near-duplicate detection: one-permutation hashing and star-shaped links.

A document is the set of its distinct word shingles. One pass hashes each set
once: the hash's top bits pick a bin, and the bin keeps its smallest value.
Empty bins borrow from a filled one, found through a fixed random order per bin
(optimal densification). Bands of bins are bucket keys; documents that share a
bucket are candidates.

A bucket never yields all its pairs. Each document is paired with the bucket's
centre alone, the member whose other buckets are fullest. Among copies that
were edited independently this is the least edited one, to which every document
with any close relative is close; relatives that share edits meet in smaller
buckets with centres of their own. Every candidate is confirmed on both full
shingle sets before it counts as a link. Documents with equal sets are
represented by one of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import texts
from gridcast.session import cut_lineage

BINS, BAND = 128, 4
WORDS_KEPT = 400_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_order = np.random.default_rng(11)
#: Per bin, the order in which it looks for a filled bin; itself first.
PROBES = np.stack([np.concatenate([[i], _order.permutation(BINS)]) for i in range(BINS)])


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * FACTORS[1]
    return h ^ (h >> np.uint64(29))


def shingler(width: int) -> Callable[[bytes], np.ndarray]:
    """A function from a text to its sorted distinct shingle hashes.

    A text with fewer than ``width`` words is one shingle; without words, none.
    """
    known: dict[bytes, int] = {}

    def shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        if len(words) < width:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=width)], dtype=np.uint64)
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        h = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        n = len(h) - width + 1
        out = h[:n]
        for i in range(1, width):
            out = mixed(out * FACTORS[0]) + h[i : i + n] * FACTORS[2]
        return np.unique(mixed(out * FACTORS[0]))

    return shingles


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of a non-empty sorted shingle set."""
    shift = np.uint64(64 - BINS.bit_length() + 1)
    starts = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << shift)
    ends = np.append(starts[1:], len(shingles))
    source = PROBES[np.arange(BINS), (starts < ends)[PROBES].argmax(axis=1)]
    lowest = shingles[starts[source]].reshape(-1, BAND)
    key = np.arange(len(lowest), dtype=np.uint64) + np.uint64(1)
    for column in lowest.T:
        key = mixed(key * FACTORS[0] + column)
    return key.astype(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key (null for an empty set) and bucket keys."""
    def work(batches):
        shingles = shingler(width)
        for batch in batches:
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            yield {
                "doc_id": batch.column(0),
                "n_shingles": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "buckets": [band_keys(s) if len(s) else None for s in sets],
            }

    schema = "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>"
    return texts.map_batches(docs.select("doc_id", texts.as_bytes("text").alias("text")), schema, work)


def candidates(classes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of a document and the centre b of a shared bucket."""
    rows = cut_lineage(classes.select("doc_id", F.explode("buckets").alias("bucket")), "buckets")
    full = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = cut_lineage(rows.join(full, "bucket"), "shared-buckets")
    # Logarithms, lest one crowded bucket outweigh all the others.
    weight = shared.groupBy("doc_id").agg(F.round(F.sum(F.log2("members")), 6).alias("weight"))
    centres = (
        shared.join(weight, "doc_id")
        .groupBy("bucket").agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("centre"))
        .select("bucket", (-F.col("centre.col2")).alias("b"))
    )
    return shared.join(centres, "bucket").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    body = docs.select("doc_id", texts.as_bytes("text").alias("text"))
    both = (
        pairs.join(body.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(body.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )

    def work(batches):
        shingles = shingler(width)
        last, centre = None, None
        for batch in batches:
            a, b, text_a, text_b = (c.to_pylist() for c in batch.columns)
            linked = []
            for x, y in zip(text_a, text_b):
                if y != last:
                    last, centre = y, shingles(y)
                own = shingles(x)
                least, most = sorted((len(own), len(centre)))
                common = 0
                if 100 * least >= percent * most and least:
                    at = np.searchsorted(centre, own)
                    common = int((centre[np.minimum(at, len(centre) - 1)] == own).sum())
                linked.append(common > 0 and 100 * common >= percent * (len(own) + len(centre) - common))
            yield {"a": [x for x, ok in zip(a, linked) if ok], "b": [x for x, ok in zip(b, linked) if ok]}

    return texts.map_batches(both, "a bigint, b bigint", work)


def components(links: DataFrame) -> DataFrame:
    """node and label, the smallest id reachable over ``links`` (a, b).

    Labels spread to neighbours and then jump to their label's own label, so
    the number of passes grows with the logarithm of a component's breadth.
    Each pass is a written table; nothing is collected.
    """
    both = cut_lineage(links.union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select(
        "node", F.least("node", "label").alias("label")
    )
    labels = cut_lineage(labels, "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        spread = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("spread"))
        target = labels.select(F.col("node").alias("spread"), F.col("label").alias("jump"))
        moved = cut_lineage(
            spread.join(target, "spread").select("node", F.col("label").alias("old"), F.least("spread", "jump").alias("label")),
            "labels",
        )
        labels = moved.select("node", "label")
        if moved.where("old <> label").isEmpty():
            return labels


def find_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    Documents are linked if their shingle sets share at least ``percent`` per
    cent of their union; component_id is the smallest id reachable over links.
    Texts without a word link to nothing. Rows that share an id count as one
    document; a row without id belongs to the group of its equal set, if any.
    """
    rows = cut_lineage(sketches(docs, width), "sketches")
    classes = cut_lineage(
        rows.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets")), "classes",
    )
    pairs = cut_lineage(candidates(classes.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "buckets")), "pairs")
    labels = components(cut_lineage(confirmed(pairs, docs, width, percent), "confirmed"))
    named = classes.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("label", "first_id").alias("component")
    )
    return rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    found = find_near_copies(docs, width, percent)
    kept = found.where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies over all documents.

    Three-word shingles, linked from 85 % of the union. Returns doc_id,
    n_shingles, component_id (the smallest id reachable) and kept.
    """
    docs = texts.table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_near_copies(docs, width=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

"""Mixing sources to target weights.

Every row gets a random sort key from its content. Within a source, rows are
ordered by that key, and a source's budget of words takes rows from the start:
whole passes over the source first, then the rows up to the exact word where
the budget ends. The order is cut into slices, ranges of the key, so that the
running word count is a prefix sum over slices plus one inside each slice, and
a source with most of the rows is spread over as many tasks as it has slices.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm import texts
from gridcast.session import cut_lineage

ROWS_PER_SLICE = 2000


def word_count(column: str):
    return F.coalesce(F.regexp_count(column, F.lit(texts.WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a weight each: in code point order, null last, the
    given weights in turn, over and over. One row per source is ordered."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    at = F.pmod(place - 1, F.lit(len(weights))) + 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), at.cast("int")))


def with_targets(sources: DataFrame, most_passes: int) -> DataFrame:
    """Add each source's target: its share, by weight, of all words.

    A target stops at ``most_passes`` times the source's words; what is over
    goes to the others by weight until none is above. Filling all sources at
    one rate per weight, those with the lowest ceiling per weight fill first;
    the rate is the highest that any prefix of them leaves for the rest.
    """
    sources = sources.withColumn("ceiling", F.col("source_size") * float(most_passes))
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    rated = sources.withColumn("rate", left / F.sum("weight").over(rest))
    top = F.max("rate").over(everything)
    return rated.withColumn("target", F.least(F.col("weight") * top, "ceiling")).drop("rate", "ceiling")


def with_taken(docs: DataFrame, weights: tuple[float, ...], most_passes: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` (with text and source) plus ``mix``, a struct of size,
    source_size, target and taken: the words the mix takes from the row.

    Null texts have size 0. Equal rows get equal keys and take turns in an
    arbitrary order that changes nothing. Reruns agree.
    """
    key = F.xxhash64("text", *(["doc_id"] if "doc_id" in docs.columns else []), F.lit(seed))
    # The key without its sign bit, as a share of its range.
    share = F.shiftrightunsigned(key, 1) / float(2**63)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.col("source").alias("source"),
                       word_count("text").alias("size"), key.alias("key"), share.alias("share"))
    small = cut_lineage(rows.select("source", "size", "share"), "mixture-sizes")
    totals = small.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = cut_lineage(
        with_targets(cyclic_weights(totals, weights), most_passes)
        .withColumn("slices", F.ceil(F.col("n") / ROWS_PER_SLICE)).withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
        "mixture-sources",
    )
    named = sources.withColumnRenamed("source", "named")
    same = F.col("source").eqNullSafe(F.col("named"))
    slice_no = F.least(F.floor(F.col("share") * F.col("slices")), F.col("slices") - 1).alias("slice")
    sums = small.join(named, same).groupBy("source_no", slice_no).agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(
        sums.select("source_no", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start")), "mixture-slices"
    )
    inside = Window.partitionBy("source_no", "slice").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.join(named, same).select("row", "size", "key", "source_no", "source_size", "target", slice_no)
        .withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, ["source_no", "slice"])
    )
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - passes * F.col("source_size") - F.col("start") - F.col("before")
    taken = F.col("size") * passes + F.greatest(F.lit(0), F.least(last, "size"))
    return placed.select("row.*", F.struct("size", "source_size", "target", taken.cast("bigint").alias("taken")).alias("_mix"))


def first_words(text: bytes, n: int) -> str:
    """The text up to the end of its n-th word, white space unchanged."""
    end = 0
    for end, _ in zip((m.end() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)), range(n)):
        pass
    return text[:end].decode("utf-8", "replace")


def mix(docs: DataFrame, weights: tuple[float, ...], most_passes: int = 3) -> DataFrame:
    """The mixed rows: ``docs`` with each row repeated as often as its source
    needs. The row in which a source's budget ends is cut after that word.
    ``n_chars``, if there is such a column, follows the text."""
    @F.pandas_udf("string")
    def cut(values: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([first_words(v, k) for v, k in zip(values, n)], dtype=object)

    rows = with_taken(docs, weights, most_passes).where("_mix.taken > 0")
    whole = F.floor(F.col("_mix.taken") / F.col("_mix.size")).cast("int")
    rest = F.col("_mix.taken") % F.col("_mix.size")
    full = rows.where(whole > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), whole)))
    part = rows.where(rest > 0).withColumn("text", cut(texts.as_bytes("text"), rest))
    if "n_chars" in docs.columns:
        part = part.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return full.select(docs.columns).unionByName(part.select(docs.columns))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    Sources weigh 5, 2, 1 in turn and together give as many words as there
    are, none more than three times over. Returns doc_id, size, source_size,
    target (of the source) and taken.
    """
    docs = texts.table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return with_taken(docs, (5, 2, 1)).select("doc_id", "_mix.*")

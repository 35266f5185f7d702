"""Phrases whose words stand together more often than they stand apart.

Phrases grow word by word. In each pass over the texts, a task numbers the
symbols of a block (words at first, then frequent phrases) by how often they
occur, so that the matrix of "symbol, next word" pairs splits into tiles: few
full ones near its corner, counted by direct address, and many nearly empty
ones, whose pairs are sorted. Spark adds up the blocks' counts. The pairs
that are frequent over all texts are the next pass's symbols.

Tasks recognise frequent phrases by a bitmap of fixed size. A false hit costs
a few rows of shuffle, never a wrong count: phrases are counted by their words.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import session
from gridcast.llm import texts

LONGEST = 4
LEAST = 30
# Text that one block of a task holds.
BLOCK_BYTES = 8 << 20
# Tiles are this wide; one with a pair for every so many cells is counted by direct address.
TILE = 256
CELLS_PER_PAIR = 16
# The bitmap of frequent phrases has 2 ** FILTER_BITS bits: 16 MB. Spark aggregates it in parts of 2 ** 15.
FILTER_BITS = 27
PART_BITS = 15
HASH_SEED = 42  # that of Spark's xxhash64

# A-Z in lower case; separators become a byte that UTF-8 never has.
BREAK = b"\xff"
SEPARATORS = b".,;:!?\x0a\x0b\x0c\x0d"
FOLD = bytes(BREAK[0] if c in SEPARATORS else c for c in bytes(range(256)).lower())


def turned(value: Column, by: int) -> Column:
    """A 64-bit value with its bits rotated to the left."""
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by)) if by else value


def filter_parts(phrases: DataFrame, size: int) -> DataFrame:
    """The bitmap of ``phrases`` (lang, phrase), as one row per part that isn't empty."""
    words = F.split("phrase", " ")
    hashes = [turned(F.xxhash64(F.get(words, F.lit(at))), 7 * at) for at in range(size)]
    place = reduce(Column.bitwiseXOR, hashes, F.xxhash64("lang")).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    return phrases.groupBy(F.shiftright(place, PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << PART_BITS) - 1))).alias("bits"))


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of two ranked symbols and how often each occurs."""
    if not len(left):
        return left, right, left
    across = int(right.max()) // TILE + 1
    tile = left // TILE * across + right // TILE
    full = np.bincount(tile) * CELLS_PER_PAIR >= TILE * TILE
    slot = np.cumsum(full) - 1
    dense = full[tile]
    cells = np.bincount(slot[tile[dense]] * TILE * TILE + left[dense] % TILE * TILE + right[dense] % TILE)
    at = np.flatnonzero(cells)
    tiles = np.flatnonzero(full)[at // (TILE * TILE)]
    width = int(right.max()) + 1
    pairs, n = np.unique(left[~dense] * width + right[~dense], return_counts=True)
    return (
        np.concatenate([tiles // across * TILE + at // TILE % TILE, pairs // width]),
        np.concatenate([tiles % across * TILE + at % TILE, pairs % width]),
        np.concatenate([cells[at], n]),
    )


def ranked(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of symbols by falling count, and the rank of each."""
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return order, rank


def block_phrases(block: bytes, size: int, lang: str, bitmap: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``size`` words in a block of texts and how often each occurs.

    Phrases whose shorter parts are rare over all texts can be left out.
    """
    import xxhash

    words = pa.array(block.translate(FOLD).replace(BREAK, b" \xff ").split(), pa.binary()).dictionary_encode()
    codes, names = words.indices.to_numpy(), words.dictionary
    tally = np.bincount(codes, minlength=len(names))
    if size == 1:
        is_word = pc.not_equal(names, BREAK)
        return names.filter(is_word), tally[is_word.to_numpy(zero_copy_only=False)]
    order, rank = ranked(tally)
    names, ids = names.take(pa.array(order)), rank[codes]
    seed = np.uint64(xxhash.xxh64_intdigest(lang.encode(), HASH_SEED))
    hashes = np.array([xxhash.xxh64_intdigest(w, HASH_SEED) for w in names.to_pylist()], dtype=np.uint64)

    def frequent(places: np.ndarray) -> np.ndarray:
        places = places & np.uint64((1 << FILTER_BITS) - 1)
        return bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0

    usable = frequent(hashes ^ seed) & pc.not_equal(names, BREAK).to_numpy(zero_copy_only=False)
    symbols, members = ids, np.arange(len(names))[:, None]
    known, place = usable[ids], (hashes ^ seed)[ids]
    for length in range(2, size + 1):
        # Both parts that lack one outer word have to be frequent.
        at = np.flatnonzero(known[:-1] & known[1:])
        left, right = symbols[at], ids[at + length - 1]
        if length == size:
            break
        by = np.uint64(7 * (length - 1))
        place[at] ^= hashes[right] << by | hashes[right] >> (np.uint64(64) - by)
        hit = frequent(place[at])
        at, left, right = at[hit], left[hit], right[hit]
        pairs, inverse, n = np.unique(left * len(names) + right, return_inverse=True, return_counts=True)
        order, rank = ranked(n)
        symbols = np.zeros(len(ids), dtype=np.int64)
        symbols[at] = rank[inverse]
        members = np.column_stack([members[pairs // len(names)], pairs % len(names)])[order]
        known = np.zeros(len(ids), dtype=bool)
        known[at] = True
    left, right, n = count_pairs(left, right)
    columns = [*members[left].T, right]
    return pc.binary_join_element_wise(*[names.take(pa.array(c)) for c in columns], b" "), n


def phrase_counts(docs: DataFrame, size: int, bitmap: np.ndarray) -> DataFrame:
    """lang, phrase and n: how often each phrase of ``size`` words occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)  # of fixed size

    def work(batches):
        held: dict[str, list[bytes]] = {}

        def flush():
            for lang, bodies in held.items():
                phrases, n = block_phrases(BREAK.join(bodies), size, lang, shared.value)
                for at in range(0, len(n), 100_000):
                    part = phrases[at : at + 100_000].cast(pa.string())
                    yield {"lang": [lang] * len(part), "phrase": part, "n": n[at : at + 100_000]}
            held.clear()

        n_bytes = 0
        for batch in batches:
            for lang, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(lang, []).append(body)
                n_bytes += len(body)
                if n_bytes >= BLOCK_BYTES:
                    yield from flush()
                    n_bytes = 0
        yield from flush()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), texts.as_bytes("text").alias("body"))
    parts = texts.map_batches(rows, "lang string, phrase string, n bigint", work)
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur ``least`` times
    or more (lang, phrase, n, size), and the number of words of each language."""
    bitmap = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    found, totals = [], None
    for size in range(1, longest + 1):
        counts = phrase_counts(docs, size, bitmap)
        if size == 1:
            counts = session.cut_lineage(counts, "words")
            totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        frequent = session.cut_lineage(counts.where(F.col("n") >= least), f"phrases-{size}")
        found.append(frequent.withColumn("size", F.lit(size)))
        if size < longest:
            for row in filter_parts(frequent, size).toLocalIterator():  # at most the bitmap's size
                at = row.part << PART_BITS - 3
                bitmap[at : at + len(row.bits)] |= np.frombuffer(row.bits, dtype=np.uint8)
    return reduce(DataFrame.unionByName, found), totals


def part_of(words: Column, start: Column, length: Column) -> Column:
    """``length`` words from number ``start`` (from 1) on, as a phrase."""
    return F.array_join(F.slice(words, start, length), " ")


def scored(frequent: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: lang, phrase, a, l, r, score.

    A cut's score is two million times the phrase's count over the sum of its
    two parts' counts, rounded down; of equal cuts the earliest counts.
    """
    words, cut = F.split("phrase", " "), F.col("cut")
    cuts = frequent.where("size > 1").select(
        "lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    ).select("lang", "phrase", "a", "cut", part_of(words, F.lit(1), cut).alias("left"),
             part_of(words, cut + 1, F.col("size") - cut).alias("right"))
    counts = frequent.select("lang", "phrase", "n")
    both = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    )
    exact = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    weakest = F.min(F.struct(exact.alias("score"), "cut", "l", "r"))
    return both.groupBy("lang", "phrase", "a").agg(weakest.alias("w")).select("lang", "phrase", "a", "w.l", "w.r", "w.score")


def covered(frequent: DataFrame, percent: int) -> DataFrame:
    """Phrases (lang, phrase) that mostly occur within one longer phrase."""
    size, start = F.col("part_size"), F.col("start")
    parts = frequent.where("size > 2").select(
        "lang", "phrase", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size")
    ).select("*", F.explode(F.sequence(F.lit(1), F.col("size") - size + 1)).alias("start"))
    longer = parts.groupBy("lang", part_of(F.split("phrase", " "), start, size).alias("phrase")).agg(F.max("n").alias("most"))
    return frequent.join(longer, ["lang", "phrase"]).where(
        F.col("most") * 100 >= F.col("n") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, top: int = 2000, longest: int = LONGEST, least: int = LEAST, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language. A phrase isn't listed if at least
    ``percent`` per cent of it lies within one longer phrase. Null texts are
    empty, null languages count as ``und``, repeated rows count each time, and
    ties go to the more frequent phrase, then in byte order.
    """
    frequent, totals = frequent_phrases(docs, longest, least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (
        scored(frequent).join(covered(frequent, percent), ["lang", "phrase"], "left_anti")
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    )
    return best.join(totals.withColumnRenamed("total", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(texts.table(spark, data_dir, "documents"))

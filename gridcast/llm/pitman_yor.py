"""Language-model scores from a hierarchical Pitman-Yor model.

The model is a tree of Chinese restaurants. A word is a customer of the
restaurant of its context, the word before it. The first customer at each table
also sits in the parent restaurant, which all contexts share. What is new to the
parent is any of the known words, or the unknown one, with equal probability.
Gibbs sampling draws the number of tables of each word in each restaurant, given
all the rest; the predictive probabilities of several draws are averaged.

Words are known by 64-bit hashes. Pairs of a word and its context lie in a
square of blocks: the word's hash gives the row, the context's the column. So
both the most frequent word and the most frequent context are spread over many
blocks. Texts are read once, in chunks. A chunk sends each block its distinct
pairs with their counts; the block answers with one probability per pair, in the
same order, and the chunk adds them up by text.

What blocks need to know of each other, the customers and tables of each word
and of each context, is summed in slices of the hashes: every block sends a
slice its own sums and gets back those of all blocks. The driver only sees sums
over all words.
"""

from __future__ import annotations

import functools
import uuid
from array import array
from dataclasses import dataclass
from math import ceil, lgamma, sqrt

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import texts
from gridcast.session import cut_lineage

CHUNK_TOKENS = 1_500_000
BYTES_PER_BLOCK = 16 << 20
BURN_IN, DRAWS = 2, 4
#: Rounds in which blocks draw tables and then learn each other's totals.
ROUNDS = 3
DISCOUNT, PARENT_DISCOUNT = 0.5, 0.7
#: Log probabilities travel as whole numbers of this part.
LOG_STEPS = 4096.0
#: Table counts of up to this many customers come from one table per number, up
#: to LARGE from the nearest of SIZES.
EXACT, LARGE = 40, 4096
SIZES = np.unique(np.rint(2.0 ** np.arange(np.log2(EXACT), np.log2(LARGE) + 0.01, 0.25))).astype(int)
#: Strengths of restaurants to choose from.
STRENGTHS = 2.0 ** np.arange(0, 24, 0.5)
END = b""


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def packed(values: np.ndarray) -> bytes:
    """The array's bytes, place by place and compressed: most high ones are 0."""
    places = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(places.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    places = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(size, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def packed_rising(values: np.ndarray) -> bytes:
    """Like ``packed``, for whole numbers in rising order: their steps are small."""
    return packed(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def slices(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` equal slices of all hashes each one is in."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


# --- Restaurants ---------------------------------------------------------


@functools.lru_cache(maxsize=2)
def seating_ways(discount: float) -> dict[int, np.ndarray]:
    """Log generalised Stirling numbers of ``discount`` by number of tables, for
    up to EXACT customers and for each of SIZES."""
    ways, t, out = np.array([0.0]), np.zeros(1), {0: np.array([0.0])}
    for n in range(LARGE):
        with np.errstate(divide="ignore"):
            stay = ways + np.log(np.maximum(n - discount * t, 0)) if n else np.array([-np.inf])
        ways = np.logaddexp(np.append(stay, -np.inf), np.append(-np.inf, ways))
        t = np.arange(n + 2.0)
        if n + 1 <= EXACT or n + 1 in SIZES:
            out[n + 1] = ways
    return out


class Seating:
    """Draws table counts in restaurants with one discount.

    Of ``c`` customers with one dish, where a new table has weight ``a``, t
    tables have probability in proportion to S(c, t) a^t, S being the
    generalised Stirling numbers of the discount.

    The logarithms of ``a`` and of large ``c`` are rounded up or down at random,
    so that the rounding doesn't shift the mean. Beyond LARGE customers only
    the ratio of ``a`` to c^discount matters: the mean of LARGE customers is
    scaled up, and the tables after the first follow a Poisson distribution.
    """

    STEP, LOWEST, LEVELS = 0.25, -30.0, 200

    def __init__(self, discount: float, seed: int):
        self.discount, self.random = discount, np.random.default_rng(seed)
        self.ways = seating_ways(discount)

    def shares(self, customers: int, level: int) -> np.ndarray:
        """The probability of each number of tables."""
        ways = self.ways[customers]
        weight = ways + (self.LOWEST + self.STEP * level) * np.arange(len(ways))
        weight = np.exp(weight - weight.max())
        return weight / weight.sum()

    def draw(self, customers: np.ndarray, weight: np.ndarray) -> np.ndarray:
        tables = np.minimum(customers, 1).astype(np.float64)
        many = np.flatnonzero(customers > 1)
        if not len(many):
            return tables
        c, a = customers[many], np.maximum(weight[many], 1e-13)
        growth = np.maximum(c / LARGE, 1.0) ** self.discount
        dither = self.random.random((2, len(many)))
        level = np.clip(np.floor((np.log(a / growth) - self.LOWEST) / self.STEP + dither[0]), 0, self.LEVELS - 1).astype(int)
        between = np.interp(np.log(c), np.log(SIZES), np.arange(len(SIZES)))
        size = np.where(c <= EXACT, c, SIZES[np.minimum(np.floor(between + dither[1]), len(SIZES) - 1).astype(int)]).astype(int)
        groups, at, n = np.unique(size * self.LEVELS + level, return_inverse=True, return_counts=True)
        members = np.split(np.argsort(at, kind="stable"), np.cumsum(n)[:-1])
        t = np.empty(len(many))
        for group, own in zip(groups.tolist(), members):
            shares = self.shares(*divmod(group, self.LEVELS))
            t[own] = np.searchsorted(np.cumsum(shares), self.random.random(len(own)) * (1 - 1e-12))
            if len(large := own[c[own] > LARGE]):
                mean = shares @ np.arange(len(shares)) - 1
                t[large] = 1 + self.random.poisson(mean * growth[large])
        tables[many] = np.clip(t, 1, c)
        return tables


def fits(discount: float, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """For each of STRENGTHS, the log likelihood of so many tables for so many
    customers in restaurants that share it."""
    used = customers > 0
    c, of_c = np.unique(customers[used], return_counts=True)
    t, of_t = np.unique(np.maximum(tables[used], 1), return_counts=True)

    def likelihood(strength: float) -> float:
        new = strength / discount
        seated = sum(n * (lgamma(new + x) - lgamma(new)) for x, n in zip(t, of_t))
        return seated - sum(n * (lgamma(strength + x) - lgamma(strength)) for x, n in zip(c, of_c))

    return np.array([likelihood(strength) for strength in STRENGTHS])


# --- Chunks of texts -----------------------------------------------------

CHUNK_SCHEMA = (
    "chunk string, block int, words binary, contexts binary, pairs binary, trained binary, "
    "doc_ids array<bigint>, lengths array<int>, held_out array<boolean>, tokens binary"
)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def chunk_rows(numbers: Numbers, tokens: array, doc_ids: list, lengths: list, held: list, side: int) -> dict[str, list]:
    """A row for each block that has pairs of the chunk, and one with the texts
    as indexes of pairs. Pairs are ordered by block, word, context."""
    h = word_hashes(list(numbers))
    order = np.argsort(h)
    rank = np.empty(len(h), dtype=np.int64)
    rank[order] = np.arange(len(h))
    h, n = h[order], len(h)
    part = slices(h, side)
    t = rank[np.frombuffer(tokens, dtype=np.int32)]
    sizes = np.array(lengths)
    # A text starts where the last one ended: after the end token.
    before = np.concatenate([[rank[numbers[END]]], t[:-1]])
    pairs, at = np.unique(((part[t] * side + part[before]) * n + t) * n + before, return_inverse=True)
    trained = np.bincount(at, weights=np.repeat(~np.array(held), sizes), minlength=len(pairs)).astype(np.uint32)
    edges = np.searchsorted(pairs // n // n, np.arange(side * side + 1))
    # Scores are sums, so a text's pairs may be sorted; their steps are small.
    at = np.sort(np.repeat(np.arange(len(sizes)), sizes) * len(pairs) + at) % len(pairs)
    steps = np.diff(at, prepend=0).astype(np.uint32)
    used = [b for b in range(side * side) if edges[b] < edges[b + 1]]
    sent = {"words": [], "contexts": [], "pairs": [], "trained": []}
    for b in used:
        own = pairs[edges[b] : edges[b + 1]]
        words, word = np.unique(own // n % n, return_inverse=True)
        contexts, context = np.unique(own % n, return_inverse=True)
        sent["words"].append(packed_rising(h[words]))
        sent["contexts"].append(packed_rising(h[contexts]))
        sent["pairs"].append(packed_rising(word * len(contexts) + context))
        sent["trained"].append(packed(trained[edges[b] : edges[b + 1]]))
    return {
        "chunk": [uuid.uuid4().hex] * (len(used) + 1), "block": [*used, -1],
        **{name: [*values, None] for name, values in sent.items()},
        **{name: [None] * len(used) + [value] for name, value in (
            ("doc_ids", doc_ids), ("lengths", lengths), ("held_out", held), ("tokens", packed(steps)))},
    }


def chunks(docs: DataFrame, side: int) -> DataFrame:
    """Rows by chunk and block for docs (doc_id, text, held_out)."""
    def work(batches):
        def fresh():
            numbers = Numbers()
            numbers[END]
            return numbers, array("i"), [], [], [], side

        state = fresh()
        for batch in batches:
            for doc_id, text, held in zip(*(c.to_pylist() for c in batch.columns)):
                numbers, tokens, doc_ids, lengths, held_out, _ = state
                words = text.lower().split()
                tokens.extend(map(numbers.__getitem__, words))
                tokens.append(0)
                doc_ids.append(doc_id)
                lengths.append(len(words) + 1)
                held_out.append(held)
                if len(tokens) >= CHUNK_TOKENS:
                    yield chunk_rows(*state)
                    state = fresh()
        if state[2]:
            yield chunk_rows(*state)

    return texts.map_batches(docs.select("doc_id", texts.as_bytes("text").alias("text"), "held_out"), CHUNK_SCHEMA, work)


# --- Blocks of pairs -----------------------------------------------------

BLOCK_SCHEMA = (
    "block int, words binary, contexts binary, pairs binary, counts binary, chunks array<string>, asked array<binary>"
)
PART_SCHEMA = "side string, slice int, block int, hashes binary, customers binary, tables binary"
SUM_SCHEMA = "side string, slice int, block int, customers binary, tables binary, sums array<double>"
ANSWER_SCHEMA = "chunk string, block int, counts binary, logs binary"


@dataclass(frozen=True)
class Totals:
    """Sums over all words: tokens, distinct tokens, the parent restaurant's
    customers and tables; and the strengths."""

    tokens: int
    distinct: int
    parent_customers: float
    parent_tables: float
    strength: float
    parent_strength: float

    @property
    def parent_new(self) -> float:
        """Weight of a new table in the parent restaurant, for each known word
        and for all unknown ones together."""
        return (self.parent_strength + PARENT_DISCOUNT * self.parent_tables) / (self.distinct + 1)


def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One block's distinct pairs as a row, with the pairs each chunk asks for."""
    words, contexts = ([unpacked_rising(v) for v in rows[side]] for side in ("words", "contexts"))
    all_words, word = np.unique(np.concatenate(words), return_inverse=True)
    all_contexts, context = np.unique(np.concatenate(contexts), return_inverse=True)
    keys, word_at, context_at = [], 0, 0
    for own_words, own_contexts, data in zip(words, contexts, rows["pairs"]):
        i, k = np.divmod(unpacked_rising(data).astype(np.int64), len(own_contexts))
        keys.append(word[word_at + i] * len(all_contexts) + context[context_at + k])
        word_at, context_at = word_at + len(own_words), context_at + len(own_contexts)
    pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, weights=np.concatenate([unpacked(v, np.uint32) for v in rows["trained"]]), minlength=len(pairs))
    asked = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame({
        "block": key, "words": [packed_rising(all_words)], "contexts": [packed_rising(all_contexts)],
        "pairs": [packed_rising(pairs)], "counts": [packed(counts.astype(np.uint64))],
        "chunks": [list(rows["chunk"])], "asked": [[packed_rising(own) for own in asked]],
    })


class Block:
    """The customers of one block, by word and context."""

    def __init__(self, row: pd.Series):
        self.words, self.contexts = unpacked_rising(row["words"]), unpacked_rising(row["contexts"])
        self.word, self.context = np.divmod(unpacked_rising(row["pairs"]).astype(np.int64), len(self.contexts))
        self.counts = unpacked(row["counts"], np.uint64).astype(float)

    def learn(self, sums: pd.DataFrame) -> None:
        """Take in what all blocks together know of this one's words and contexts."""
        sums = sums.sort_values("slice")
        whole = lambda side, name: np.concatenate([unpacked(v, np.uint64) for v in sums.loc[sums["side"] == side, name]]).astype(float)
        self.word_count, self.tables_elsewhere = whole("words", "customers"), whole("words", "tables")
        self.context_customers, self.context_tables = whole("contexts", "customers"), whole("contexts", "tables")

    def draws(self, totals: Totals, seed: int):
        """After the burn-in, yield tables per pair and the words' parent probability."""
        seats, parents = Seating(DISCOUNT, 2 * seed), Seating(PARENT_DISCOUNT, 2 * seed + 1)
        tables = np.minimum(self.counts, 1)
        new = (totals.strength + DISCOUNT * self.context_tables)[self.context]
        for sweep in range(BURN_IN + DRAWS):
            customers = self.tables_elsewhere + np.bincount(self.word, weights=tables, minlength=len(self.words))
            parent_tables = parents.draw(customers, np.full(len(customers), totals.parent_new))
            held = np.maximum(customers - PARENT_DISCOUNT * parent_tables, 0)
            chance = (held + totals.parent_new) / (totals.parent_strength + totals.parent_customers)
            if sweep >= BURN_IN:
                yield tables, chance
            tables = seats.draw(self.counts, new * chance[self.word])

    def parts(self, block: int, tables: np.ndarray, side: int) -> pd.DataFrame:
        """Customers and tables of each word and each context, by slice."""
        rows = []
        for name, hashes, index in (("words", self.words, self.word), ("contexts", self.contexts, self.context)):
            sums = [np.bincount(index, weights=v, minlength=len(hashes)).astype(np.uint64) for v in (self.counts, tables)]
            used, starts = np.unique(slices(hashes, side * side), return_index=True)
            for i, start, end in zip(used, starts, [*starts[1:], len(hashes)]):
                rows.append((name, i, block, packed_rising(hashes[start:end]), *(packed(v[start:end]) for v in sums)))
        return pd.DataFrame(rows, columns=["side", "slice", "block", "hashes", "customers", "tables"])


def summing(totals: Totals | None, turn: int):
    """Sums one slice's parts of all blocks and answers each block in its order.

    Of a word's tables, a block learns those in other blocks: it draws its own.
    The first row also has the slice's part of the sums over all words.
    """
    def work(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [unpacked_rising(v) for v in rows["hashes"]]
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        _, at = np.unique(np.concatenate(hashes), return_inverse=True)
        own = {name: np.concatenate([unpacked(v, np.uint64) for v in rows[name]]) for name in ("customers", "tables")}
        customers, tables = (np.bincount(at, weights=v) for v in own.values())
        known = tables[at]
        if key[0] == "words":
            known = known - own["tables"]
            parent_tables = np.minimum(tables, 1)
            if totals:
                seats = Seating(PARENT_DISCOUNT, int(key[1]) * ROUNDS + turn)
                parent_tables = seats.draw(tables, np.full(len(tables), totals.parent_new))
            sums = [customers.sum(), (customers > 0).sum(), tables.sum(), parent_tables.sum()]
        else:
            sums = fits(DISCOUNT, customers, tables)
        cut = lambda values: [packed(v) for v in np.split(values.astype(np.uint64), ends)]
        return pd.DataFrame({
            "side": key[0], "slice": key[1], "block": rows["block"], "customers": cut(customers[at]), "tables": cut(known),
            "sums": [list(map(float, sums)), *[None] * (len(rows) - 1)],
        })

    return work


def drawing(totals: Totals, turn: int, side: int):
    def work(key: tuple, rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows.iloc[0])
        block.learn(known)
        for tables, _ in block.draws(totals, int(key[0]) * ROUNDS + turn):
            pass
        return block.parts(key[0], tables, side)

    return work


def find_totals(blocks: DataFrame, side: int) -> tuple[Totals, DataFrame]:
    """Let the blocks draw tables in rounds, each knowing the last totals.

    At first, all customers of a pair share one table. Returns the sums over all
    words, and those by word and context for each block.
    """
    def first_parts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows.iloc[0])
        return block.parts(key[0], np.minimum(block.counts, 1), side)

    blocks, totals, sums = blocks.drop("chunks", "asked"), None, None
    for turn in range(ROUNDS):
        if totals:
            parts = blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(drawing(totals, turn, side), PART_SCHEMA)
        else:
            parts = blocks.groupBy("block").applyInPandas(first_parts, PART_SCHEMA)
        found = cut_lineage(parts.groupBy("side", "slice").applyInPandas(summing(totals, turn), SUM_SCHEMA), "sums")
        sums = found.drop("sums")
        # Four numbers and one per strength.
        over_all = found.where("sums is not null").select("side", F.posexplode("sums")).groupBy("side", "pos").agg(F.sum("col").alias("value"))
        of = {name: part.sort_values("pos")["value"].to_numpy() for name, part in over_all.toPandas().groupby("side")}
        n, distinct, parent_customers, parent_tables = of["words"]
        parent_fits = fits(PARENT_DISCOUNT, np.array([parent_customers]), np.array([parent_tables]))
        totals = Totals(
            int(n), int(distinct), parent_customers, parent_tables,
            float(STRENGTHS[of["contexts"].argmax()]), float(STRENGTHS[parent_fits.argmax()]),
        )
    return totals, sums


def answer(blocks: DataFrame, totals: Totals, sums: DataFrame) -> DataFrame:
    """For each chunk and block: the training counts of the pairs' words and the
    pairs' log10 probabilities, in the order of the chunk's row."""
    def work(key: tuple, rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        block = Block(row)
        block.learn(known)
        new = (totals.strength + DISCOUNT * block.context_tables)[block.context]
        chance = np.zeros(len(block.counts))
        for tables, parent in block.draws(totals, seed=int(key[0])):
            chance += np.maximum(block.counts - DISCOUNT * tables, 0) + new * parent[block.word]
        logs = np.log10(chance / DRAWS / (totals.strength + block.context_customers)[block.context])
        logs = np.rint(logs * -LOG_STEPS).astype(np.uint32)
        counts = block.word_count.astype(np.uint64)[block.word]
        asked = [unpacked_rising(v).astype(np.int64) for v in row["asked"]]
        return pd.DataFrame({
            "chunk": list(row["chunks"]), "block": key[0],
            "counts": [packed(counts[at]) for at in asked], "logs": [packed(logs[at]) for at in asked],
        })

    return blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(work, ANSWER_SCHEMA)


def add_up(bodies: DataFrame, answers: DataFrame, totals: Totals) -> DataFrame:
    """Scores per text from its chunk's answers."""
    n, per_token = totals.tokens, np.log10(totals.tokens + totals.distinct + 1)

    def work(key: tuple, texts_: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("block")
        whole = lambda column, kind: np.concatenate([unpacked(v, kind) for v in found[column]])
        counts = whole("counts", np.uint64)
        body = texts_.iloc[0]
        at = np.cumsum(unpacked(body["tokens"], np.uint32), dtype=np.uint32)
        lengths = np.asarray(body["lengths"])
        starts = np.cumsum(lengths) - lengths
        add = lambda values: np.add.reduceat(values[at], starts)
        return pd.DataFrame({
            "doc_id": pd.array(body["doc_ids"], dtype="Int64"), "held_out": body["held_out"], "n_tokens": lengths,
            "n_known": add((counts > 0).astype(np.int64)), "train_tokens": n,
            "base_score": add(np.log10(counts + 1.0)) - lengths * per_token,
            "score": add(whole("logs", np.uint32) / -LOG_STEPS),
        })

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return bodies.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(work, schema)


def score(docs: DataFrame) -> DataFrame:
    """Score docs (doc_id, text, held_out), learning from those not held out.

    A text's tokens are its words, A-Z in lower case, and an end; null counts
    as empty, which is an end alone. ``score`` is the model's log10 probability
    of all tokens, ``base_score`` that of add-one smoothed word frequencies.
    10 ** (-score / n_tokens) is the perplexity.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = ceil(sqrt(8 + size // BYTES_PER_BLOCK))
    rows = cut_lineage(chunks(docs, side), "chunks")
    by_block = rows.where("block >= 0").select("chunk", "block", "words", "contexts", "pairs", "trained")
    if by_block.isEmpty():
        return docs.sparkSession.createDataFrame([], "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                                 "train_tokens bigint, base_score double, score double")
    blocks = cut_lineage(by_block.groupBy("block").applyInPandas(merged, BLOCK_SCHEMA), "blocks")
    totals, sums = find_totals(blocks, side)
    bodies = rows.where("block < 0").select("chunk", "doc_ids", "lengths", "held_out", "tokens")
    return add_up(bodies, answer(blocks, totals, sums), totals)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from all but one fold."""
    docs = texts.table(spark, data_dir, "documents")
    return score(docs.select("doc_id", "text", (texts.remainder("doc_id", 7) == 2).alias("held_out")))

"""Runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q that holds the period at
least four times, is at least six words long, and can't be extended. All are found at once:

* Two suffix trees, of the words and of their reversal, are built by Ukkonen's
  algorithm. How far the text reads alike from two places is the depth of their
  leaves' lowest common ancestor. An Euler tour and a table of minima give it
  in constant time.
* Every run holds a word sequence that is smaller than all its rotations (a
  Lyndon root) and the longest such sequence from where it begins, in the order
  of words or in its reverse. So there are two candidates per place. Each is
  extended to both sides.

Most texts have no run. In a run, each three consecutive words occur at least three
times. A text is therefore first split where that fails, which no run can
cross, and only the stretches that remain get trees.
"""

from __future__ import annotations

from array import array
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import texts

TIMES = 4
SHORTEST = 6
# Slots in which a batch's word triples are counted; two in one slot only cost time.
SLOT_BITS = 22
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def build_tree(text: list[int], width: int) -> tuple[dict[int, int], array, array]:
    """Ukkonen's suffix tree of ``text``, which ends with a 0 found nowhere else.

    Returns the child of ``node * width + symbol``, and where each node's edge
    starts and stops in the text. Node 0 is the root.
    """
    n = len(text)
    child: dict[int, int] = {}
    start, stop, link = array("i", [0]), array("i", [0]), array("i", [0])
    node = edge = length = pending = 0

    def add(first: int, end: int) -> int:
        start.append(first)
        stop.append(end)
        link.append(0)
        return len(start) - 1

    for i, symbol in enumerate(text):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            key = node * width + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = add(i, n)
                reached = node
            else:
                first = start[below]
                span = stop[below] - first
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if text[first + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                reached = child[key] = add(first, first + length)
                child[reached * width + symbol] = add(i, n)
                start[below] = first + length
                child[reached * width + text[first + length]] = below
            if unlinked:
                link[unlinked] = reached
            unlinked = reached
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return child, start, stop


class CommonPrefix:
    """How far the suffixes of a text agree, and their order."""

    def __init__(self, text: np.ndarray):
        self.n = len(text)
        width = int(text.max()) + 1
        child, start, stop = build_tree([*text.tolist(), 0], width)
        keys = np.fromiter(child.keys(), dtype=np.int64, count=len(child))
        order = np.argsort(keys)
        self.children = np.fromiter(child.values(), dtype=np.int64, count=len(child))[order].tolist()
        self.first = np.searchsorted(keys[order] // width, np.arange(len(start) + 1)).tolist()
        self.start, self.stop = start, stop
        self.rank, between = self.tour(backwards=False)
        self.minima = [between]  # over 1, 2, 4... entries
        while 2 << len(self.minima) - 1 <= len(between):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def tour(self, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each suffix in the order of words, or in its reverse,
        and how many words each suffix by rank shares with the one before it.

        That is the depth of the shallowest node on the way between their
        leaves. The end of the text comes before all words in both orders.
        """
        children, first, start, stop = self.children, self.first, self.start, self.stop
        suffixes, shared = array("i"), array("i")
        stack, low = [(0, 0)], 0
        while stack:
            node, depth = stack.pop()
            low = depth if low is None else low
            depth += stop[node] - start[node]
            a, b = first[node], first[node + 1]
            if a == b:
                suffixes.append(self.n + 1 - depth)
                shared.append(low)
                low = None
            elif not backwards:
                stack += [(children[at], depth) for at in range(b - 1, a - 1, -1)]
            elif start[children[a]] == self.n:
                stack += [(children[at], depth) for at in (*range(a + 1, b), a)]
            else:
                stack += [(children[at], depth) for at in range(a, b)]
        rank = np.empty(self.n + 1, dtype=np.int64)
        rank[np.frombuffer(suffixes, dtype=np.int32)] = np.arange(self.n + 1)
        return rank, np.frombuffer(shared, dtype=np.int32)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that agree from places ``a`` and ``b`` on; no pair is equal."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] + 1 - (1 << k)])
        return out


def lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: before the next smaller suffix."""
    ranks = rank.tolist()
    ends = [len(ranks)] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):
        j = i + 1
        while ranks[j] > ranks[i]:
            j = ends[j]
        ends[i] = j
    return np.array(ends[:-1])


def tree_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of numbered words."""
    n = len(words)
    text = np.unique(words, return_inverse=True)[1] + 1
    ahead, back = CommonPrefix(text), CommonPrefix(text[::-1])
    place = np.tile(np.arange(n), 2)
    end = np.concatenate([lyndon_ends(ahead.rank), lyndon_ends(ahead.tour(backwards=True)[0])])
    period = end - place
    # Suffix n is empty and agrees with nothing; so does what lies before the text.
    stop = end + ahead(place, end)
    start = place - back(n - place, n - end)
    found = np.column_stack([start, stop - start, period])
    return np.unique(found[stop - start >= np.maximum(SHORTEST, TIMES * period)], axis=0)


def stretches(often: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words (from, to) whose triples all occur often enough for a run."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]]))).reshape(-1, 2)
    return [(a, b + 2) for a, b in edges.tolist() if b + 2 - a >= SHORTEST]


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a text, given its words as numbers: (start, length, period), sorted."""
    out, open_ = [], [(0, len(words))]
    while open_:
        a, b = open_.pop()
        if b - a < SHORTEST:
            continue
        part = np.unique(words[a:b], return_inverse=True)[1]
        width = int(part.max()) + 1
        triples = np.unique((part[:-2] * width + part[1:-1]) * width + part[2:], return_inverse=True, return_counts=True)
        smaller = stretches(triples[2][triples[1]] >= TIMES - 1)
        if smaller == [(0, b - a)]:
            out += [(a + start, length, period) for start, length, period in tree_runs(part).tolist()]
        else:
            open_ += [(a + c, a + d) for c, d in smaller]
    return sorted((s, n, p) for s, n, p in out)


def suspects(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The texts of a batch in which some words could be part of a run.

    ``codes`` are the words of all texts in a row, ``text`` each one's text number.
    """
    if len(codes) < SHORTEST:
        return np.empty(0, dtype=np.int64)
    mixed = codes.astype(np.uint64)
    mixed = mixed[:-2] * MIX[0] + mixed[1:-1] * MIX[1] + mixed[2:] * MIX[2] + text[:-2].astype(np.uint64) * MIX[3]
    slot = ((mixed ^ mixed >> np.uint64(29)) * MIX[0] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    often = (np.bincount(slot)[slot] >= TIMES - 1) & (text[:-2] == text[2:])
    return np.unique(text[[a for a, _ in stretches(often)]]) if often.any() else np.empty(0, dtype=np.int64)


def strongest(found: list[tuple[int, int, int]]) -> tuple:
    """The run with the most repetitions; of equals the first, then the shortest period."""
    return min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text, and the text without their repetitions.

    Returns doc_id, runs (start, length and period, by start, then period; words
    are numbered from 0), strongest (the run with the greatest length over
    period, or nulls) and collapsed: of each run only the first period stays,
    and words are joined by single spaces. Null texts are empty and have no
    runs. Repeated rows give repeated results; other columns are ignored.
    """

    def work(batches):
        for batch in batches:
            split = [body.split() for body in batch.column(1).to_pylist()]
            sizes = np.array([len(words) for words in split])
            codes = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
            text, ends = np.repeat(np.arange(len(split)), sizes), np.cumsum(sizes)
            found: list[list[tuple]] = [[] for _ in split]
            for i in suspects(codes, text).tolist():
                found[i] = runs(codes[ends[i] - sizes[i] : ends[i]])
                if found[i]:
                    kept = np.ones(sizes[i], dtype=bool)
                    for start, length, period in found[i]:
                        kept[start + period : start + length] = False
                    split[i] = [w for w, k in zip(split[i], kept.tolist()) if k]
            names = ("start", "length", "period")
            yield {
                "doc_id": batch.column(0), "runs": [[dict(zip(names, r)) for r in f] for f in found],
                "strongest": [dict(zip(names, strongest(f))) for f in found],
                "collapsed": [b" ".join(words).decode() for words in split],
            }

    run = "struct<start: bigint, length: bigint, period: bigint>"
    schema = f"doc_id bigint, runs array<{run}>, strongest {run}, collapsed string"
    return texts.map_batches(docs.select("doc_id", texts.as_bytes("text")), schema, work)


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of each text, its strongest one, and digests of the
    list of runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    length, period = F.col("strongest.length"), F.col("strongest.period")
    return find_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", length.alias("length"), period.alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

"""Periodic runs, sequence packing and collocations against brute-force versions.

All texts here are made up. They include null and empty ones, one very long
one, ties, repeated rows and columns whose names the operators also use.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridcast.llm import collocations, packing, periodic_runs, texts

SCHEMA = "doc_id bigint, text string, lang string, n bigint, phrase string, length int, offset string"


def made_up() -> list[tuple]:
    random.seed(11)
    words = ["the", "old", "Mill", "of", "Aa", "río", "日本", "x-y", "new", "york", "city"]
    rows = []
    for i in range(120):
        body = []
        for _ in range(random.choice((0, 3, 40, 120))):
            body += random.choice([["new", "york", "city"], ["Old", "mill"], [random.choice(words)]])
            body[-1] += random.choice(["", "", "", ". ", ",", "\n", "\t"])
        if i % 4 == 0:
            body += random.choices(words, k=random.randint(1, 5)) * random.randint(2, 9)
        rows.append((i, " ".join(body), random.choice(["en", "es", None])))
    rows += [(200, None, "en"), (201, "", None), (202, " \n\t .", "en"), (203, "la la " * 9000, "fr"), rows[5], rows[5], (None, "a b", "en")]
    return [(*r, 7, "x", 1, "y") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    texts.prepare(spark)
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, min(len(words) // 4, 60) + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            if size >= max(6, 4 * q) and not any(words[i : i + size - d] == words[i + d : i + size] for d in range(1, q)):
                found.append((i, size, q))
            i = max(j, i + 1)
    return sorted(found)


def test_runs_of_random_words():
    random.seed(1)
    for k in range(1500):
        words = random.choices(range(random.choice((1, 2, 3, 5))), k=random.randint(0, 50))
        if k % 2:
            words = words[:7] + words[: random.randint(1, 6)] * random.randint(2, 7) + words[:3]
        assert periodic_runs.runs(np.array(words, dtype=np.int64)) == all_runs(words)
        if words:  # the trees alone, without splitting first
            assert sorted(map(tuple, periodic_runs.tree_runs(np.array(words)).tolist())) == all_runs(words)


def test_find_runs(docs, nothing):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = all_runs(words)
        gone = {i for start, size, q in found for i in range(start + q, start + size)}
        return tuple(found), " ".join(w for i, w in enumerate(words) if i not in gone)

    rows = periodic_runs.find_runs(docs).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in rows) == Counter((r[0], *expected(r[1])) for r in made_up())
    assert next(r.strongest for r in rows if r.doc_id == 203) == (0, 18000, 1)
    assert periodic_runs.find_runs(nothing).count() == 0


def test_strongest_run_compares_exactly():
    big = 3 * 10**15
    assert periodic_runs.strongest([(0, big, 3), (5, big + 1, 3), (9, 8, 2)]) == (5, big + 1, 3)
    assert periodic_runs.strongest([(4, 8, 2), (1, 12, 3), (1, 16, 4)]) == (1, 12, 3)
    assert periodic_runs.strongest([]) == (None, None, None)


def fewest(items: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every way."""
    best = len(items)

    def go(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(items):
            best = len(rooms)
            return
        for room in sorted(set(rooms)):
            if room >= items[at]:
                rest = list(rooms)
                rest.remove(room)
                go(at + 1, [*rest, room - items[at]])
        go(at + 1, [*rooms, capacity - items[at]])

    items = sorted(items, reverse=True)
    go(0, [])
    return best


def test_arrangement_against_every_way():
    random.seed(1)
    more = 0
    for k in range(600):
        capacity = random.choice((7, 10, 20, 30))
        items = [random.randint(1 if k % 2 else capacity // 5, capacity) for _ in range(random.randint(0, 9))]
        plan = packing.Arrangement(Counter(items), capacity)
        sequences, rest = defaultdict(list), Counter(items)
        for size, first, count, sequence, each, offset in plan.blocks:
            for t in range(count):
                sequences[sequence + t // each].append((offset + t % each * size, size))
            rest[size] -= count if sequence < plan.n_settled else 0
        assert Counter(size for s in sequences.values() for _, size in s) == Counter(items)
        for parts in sequences.values():
            ends = np.cumsum([size for _, size in sorted(parts)])
            assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
        # What the reduction settles is never worse than the best way.
        assert plan.n_settled + fewest(list(rest.elements()), capacity) == fewest(items, capacity)
        more += plan.n_sequences - fewest(items, capacity)
    assert more <= 3


def test_packed_documents_read_back(spark, docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, vocabulary = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    packed = packing.pack(packing.cut_pieces(docs, vocabulary, length=50), ["doc_id", "piece"], 50)
    rows = packed.collect()
    bodies = defaultdict(list)
    for r in rows:
        bodies[r.doc_id].append((r.start, np.frombuffer(r.ids, dtype="<u4").tolist()))
    for doc_id, text, *_ in made_up():
        if doc_id not in (5, None):  # 5 is there three times
            parts = sorted(bodies[doc_id])
            ids = [i for _, part in parts for i in part]
            assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
            assert [at for at, _ in parts] == list(range(0, len(ids), 50))
    whole = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    total = sum(r.length for r in rows)
    assert sum(len(s.ids) for s in whole.values()) == 4 * total and max(len(s.ids) for s in whole.values()) <= 200
    assert len(whole) <= -(-total // 50) + 1
    for r in rows:
        assert whole[r.sequence_id].ids[4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert packing.pack(packing.cut_pieces(nothing, vocabulary), ["doc_id"]).count() == 0


def strongest_phrases(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        listed = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("top,least,block", [(2000, 30, 8 << 20), (5, 3, 500)])
def test_collocations(docs, nothing, monkeypatch, top, least, block):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    found = collocations.collocations(docs, top=top, least=least).collect()
    expected = list(strongest_phrases([r[1:3] for r in made_up()], top, least))
    assert expected and Counter(map(tuple, found)) == Counter(expected)
    assert collocations.collocations(nothing).count() == 0


def test_pairs_are_counted_in_full_and_in_sparse_tiles():
    rng = np.random.default_rng(4)
    left, right = (np.minimum(rng.zipf(1.3, 200_000), 3000).astype(np.int64) for _ in range(2))
    a, b, n = collocations.count_pairs(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert len(a) == len(set(zip(a.tolist(), b.tolist())))
